"""Shared SQL fragments for the DuckDB reference queries.

They are deliberately independent of the Spark implementation, using cents and basis points as 128-bit integers, and
plain windows and sorts.
"""

from duebook.functions.bands import AMOUNT_BANDS, DAY_BANDS, PROBABILITY_BANDS
from duebook.sources.schemas import MONEY, SOURCE_RECORD, TEXT


def round_half_away(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))))"


def round_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties to even."""
    rounded = round_half_away(numerator, denominator)
    is_tie = (
        f"2 * abs({rounded} * ({denominator}) - ({numerator})) = abs({denominator})"
    )
    return f"({rounded} - if({is_tie}, {rounded} % 2, 0))"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to two decimal places, with ties away from zero."""
    return f"{round_half_away(f'10000 * ({numerator})', denominator)} / 100"


def _make_date(year: str, month: str, day: str) -> str:
    return (
        f"if({year} BETWEEN 1 AND 9999, try(make_date({year}, {month}, {day})), NULL)"
    )


def _parse_int_date(column: str) -> str:
    return _make_date(f"{column} // 10000", f"{column} // 100 % 100", f"{column} % 100")


def _band(labels: tuple[str, ...], *threshold_conditions: str) -> str:
    band_index = " + ".join(f"({condition})::INT" for condition in threshold_conditions)
    return f"{list(labels)}[coalesce(1 + {band_index}, {len(labels)})]"


def _day_band(days: str) -> str:
    return _band(
        DAY_BANDS.labels,
        f"{days} > 30",
        f"{days} > 60",
        f"{days} > 90",
        f"{days} > 180",
    )


def with_derived_columns(table: str) -> str:
    """Return SQL that adds the derived columns, amounts in cents (billed, paid, owed) and `rate` in basis points."""
    return f"""(
    SELECT *,
        descri_cod_apli_prod AS producto,
        descri_cod_trn AS tipo_transaccion,
        (vlr_original::DECIMAL(38, 2) * 100)::HUGEINT AS billed,
        (vlr_pagado::DECIMAL(38, 2) * 100)::HUGEINT AS paid,
        (vlr_pendiente_pago::DECIMAL(38, 2) * 100)::HUGEINT AS owed,
        {round_half_away("10000 * paid", "billed")} AS rate,
        ((owed <= 0) IS TRUE)::INT AS pagado_total,
        ((paid > 0) IS TRUE)::INT AS con_algun_pago,
        ['PENDIENTE', 'PARCIAL', 'PAGADO'][1 + greatest(con_algun_pago, 2 * pagado_total)] AS estado_pago,
        {_parse_int_date("f_creacion")} AS fecha_creacion,
        if(paid > 0, {_parse_int_date("f_ultimo_pago")}, NULL) AS fecha_ultimo_pago,
        {_make_date("year", "month", "day")} AS fecha_corte,
        (fecha_ultimo_pago - fecha_creacion)::INT AS dias_creacion_a_pago,
        (fecha_corte - fecha_creacion)::INT AS antiguedad_dias,
        strftime(fecha_creacion, '%Y-%m') AS periodo_creacion,
        year(fecha_creacion)::INT AS anio_creacion,
        month(fecha_creacion)::INT AS mes_creacion,
        dayofweek(fecha_creacion)::INT AS dia_semana_creacion,
        {_band(AMOUNT_BANDS.labels, "billed >= 100000", "billed >= 500000", "billed >= 2000000")} AS rango_monto,
        {_day_band("antiguedad_dias")} AS rango_antiguedad,
        if(dias_creacion_a_pago IS NULL, 'SIN PAGO', {_day_band("dias_creacion_a_pago")}) AS velocidad_pago
    FROM {table})"""


RECEIVABLES = with_derived_columns("ar_ledger")
MESSAGES = with_derived_columns("(SELECT DISTINCT * FROM ar_feed)")
PUBLISHABLE = (
    f"(FROM {RECEIVABLES} WHERE rate BETWEEN 0 AND 10000 AND antiguedad_dias >= 0)"
)

IS_CURRENT = """
    row_number() OVER (PARTITION BY id_cxc ORDER BY fecha_corte DESC NULLS LAST, feed_seq DESC NULLS LAST) = 1"""
CURRENT_VERSIONS = f"(FROM (FROM {RECEIVABLES} UNION ALL BY NAME FROM {MESSAGES}) QUALIFY {IS_CURRENT})"
LATEST_MESSAGES = f"(FROM {MESSAGES} QUALIFY {IS_CURRENT})"

AMOUNTS = "billed / 100 AS vlr_original, paid / 100 AS vlr_pagado, owed / 100 AS vlr_pendiente_pago"
LEDGER_COLUMNS = f"""id_cxc, cod_apli_prod, descri_cod_apli_prod, num_cta, cod_trn, descri_cod_trn, {AMOUNTS},
    f_creacion, f_ultimo_pago, year, month, day"""

AMOUNT_SUMS = "sum(billed) / 100 AS vlr_original, sum(paid) / 100 AS vlr_pagado, sum(owed) / 100 AS vlr_pendiente"
PAID_PERCENT = percent("sum(pagado_total)", "count(*)")
CORE_KPIS = f"""count(*) AS n_cxc, {AMOUNT_SUMS},
    {percent("sum(paid)", "sum(billed)")} AS pct_recuperacion_valor, {PAID_PERCENT} AS pct_cxc_pagadas"""
MEAN_TICKET = (
    f"{round_half_away('sum(billed)', 'count(billed)')} / 100 AS ticket_promedio"
)
MEAN_DAYS = f"{round_half_away('10 * sum(dias_creacion_a_pago)', 'count(dias_creacion_a_pago)')} / 10 AS dias_promedio_pago"

ACCOUNT_MEASURES = f"""count(*) AS n_cxc_cliente, sum(billed) / 100 AS vlr_total_cliente,
    {round_half_away("sum(rate)", "count(rate)")} / 10000 AS tasa_recuperacion_cliente,
    {round_half_away("10000 * sum(pagado_total)", "count(*)")} / 10000 AS pct_pagadas_cliente"""


def wide_table_sql(subquery: str) -> str:
    """Return SQL that builds the wide table from rows produced by `with_derived_columns`."""
    return f"""(
    WITH item AS {subquery}, account AS (SELECT num_cta AS account_id, {ACCOUNT_MEASURES} FROM item GROUP BY num_cta)
    SELECT id_cxc, cod_apli_prod, producto, num_cta, cod_trn, tipo_transaccion, {AMOUNTS},
        fecha_creacion, fecha_ultimo_pago, fecha_corte, estado_pago, pagado_total, con_algun_pago,
        rate / 10000 AS tasa_recuperacion, dias_creacion_a_pago, antiguedad_dias, periodo_creacion, anio_creacion,
        mes_creacion, dia_semana_creacion, rango_monto, rango_antiguedad, velocidad_pago, account.* EXCLUDE account_id
    FROM item JOIN account ON num_cta IS NOT DISTINCT FROM account_id)"""


WIDE_TABLE = wide_table_sql(RECEIVABLES)


def with_scores(subquery: str) -> str:
    """Add `has_score_row`, the probability (`chance`, in basis points), its band, and `expected`/`at_risk` in cents."""
    threshold_conditions = (
        "chance >= 2000",
        "chance >= 4000",
        "chance >= 6000",
        "chance >= 8000",
    )
    return f"""(
    SELECT *,
        {round_half_even("chance * owed", "10000")} AS expected,
        {round_half_even("(10000 - chance) * owed", "10000")} AS at_risk,
        {_band(PROBABILITY_BANDS.labels, *threshold_conditions)} AS banda_probabilidad
    FROM {subquery}
    LEFT JOIN (SELECT id_cxc, true AS has_score_row, (prob_pago * 10000)::HUGEINT AS chance FROM ar_prior_scores)
    USING (id_cxc))"""


SCORED = with_scores(RECEIVABLES)
OPEN_ITEMS = f"(FROM {SCORED} WHERE owed > 0 AND chance IS NOT NULL)"
SCORE_COLUMNS = """
    chance / 10000 AS prob_pago, expected / 100 AS valor_esperado_recuperar, at_risk / 100 AS valor_en_riesgo"""

_INVALID_NUMBER_CASES = " ".join(
    f"""WHEN cell[{position}] NOT SIMILAR TO '-?[0-9]+{"([.][0-9][0-9]?)?" if field.dataType == MONEY else ""}'
        OR cell[{position}] IS NOT NULL AND try_cast(cell[{position}] AS {field.dataType.simpleString()}) IS NULL
        THEN '{field.name}'"""
    for position, field in enumerate(SOURCE_RECORD, start=1)
    if field.dataType != TEXT
)
VALIDATED_LINES = f"""(
    SELECT *,
        if(well_quoted AND len(cell) = 13, CASE {_INVALID_NUMBER_CASES} END, NULL) AS bad_column,
        CASE WHEN NOT well_quoted THEN 'QUOTING' WHEN len(cell) <> 13 THEN 'FIELD_COUNT'
             WHEN bad_column IS NOT NULL THEN 'BAD_NUMBER' END AS reason
    FROM (
        SELECT *,
            regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
            [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
             FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS cell
        FROM (SELECT *, regexp_replace(line_text, '^' || chr(65279) || '|' || chr(13) || '$', '', 'g') AS record
              FROM ar_extract_lines)
        WHERE record NOT IN ('', '{",".join(SOURCE_RECORD.names)}')))"""
TYPED_FIELDS = ", ".join(
    f"try_cast(cell[{position}] AS {'DOUBLE' if field.dataType == MONEY else field.dataType.simpleString()})"
    f" AS {field.name}"
    for position, field in enumerate(SOURCE_RECORD, start=1)
)
