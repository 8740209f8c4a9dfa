"""Ledger queries for profiling, data quality and derived row-level tables."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import accounts, extracts, profile, quality, versions
from duebook.operators.receivables import assign_receivable_ids, enrich_receivables
from duebook.queries import sql_parts as sql
from duebook.queries.common import cast_decimals_to_double, load_receivables
from duebook.sources.inputs import DataFolder


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with its declared schema, failing if the source or a column is missing."""
    return cast_decimals_to_double(DataFolder(spark, data_dir).ledger())


LEDGER_SCAN_SQL = f"SELECT {sql.LEDGER_COLUMNS} FROM {sql.RECEIVABLES}"


def portfolio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the portfolio: row, account, type and product counts, date range, totals and recovery rate."""
    return cast_decimals_to_double(
        profile.portfolio_profile(DataFolder(spark, data_dir).ledger())
    )


PORTFOLIO_PROFILE_SQL = f"""
SELECT count(*) AS total_registros, count(DISTINCT num_cta) AS clientes_unicos,
    count(DISTINCT cod_trn) AS tipos_transaccion, count(DISTINCT cod_apli_prod) AS productos,
    min(f_creacion) AS f_creacion_min, max(f_creacion) AS f_creacion_max,
    sum(billed) / 100 AS vlr_original_total, sum(paid) / 100 AS vlr_pagado_total,
    sum(owed) / 100 AS vlr_pendiente_total, {sql.percent("sum(paid)", "sum(billed)")} AS pct_recuperado_global
FROM {sql.RECEIVABLES}"""


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per daily snapshot to detect missing or oversized extracts."""
    return profile.snapshot_counts(DataFolder(spark, data_dir).ledger())


SNAPSHOT_COUNTS_SQL = (
    "SELECT year, month, day, count(*) AS registros FROM ar_ledger GROUP BY ALL"
)


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per snapshot, per transaction type and overall, for profiling a very large ledger."""
    return profile.approx_distinct_accounts(DataFolder(spark, data_dir).ledger())


EXACT_DISTINCT_ACCOUNTS_SQL = f"""
SELECT dimension, category, count(*) AS n_cxc, count(DISTINCT num_cta) AS n_accounts
FROM (SELECT num_cta, NULL::VARCHAR AS total, cod_trn::VARCHAR AS cod_trn, fecha_corte::VARCHAR AS fecha_corte
      FROM {sql.RECEIVABLES})
UNPIVOT INCLUDE NULLS (category FOR dimension IN (total, cod_trn, fecha_corte)) GROUP BY ALL"""


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows that violate each of the six audit rules."""
    return quality.quality_audit(DataFolder(spark, data_dir).ledger())


AUDIT_FINDINGS = """
    billed + paid + owed IS NULL AS nulos_en_valores,
    billed < 1 AS vlr_original_no_positivo,
    least(paid, owed) < 0 AS valores_negativos,
    billed - paid - owed NOT BETWEEN -1 AND 1 AS inconsistencia_contable,
    paid > 0 AND f_creacion > f_ultimo_pago AS pago_antes_de_creacion,
    paid = 0 AND f_ultimo_pago > 0 AS fecha_pago_sin_pago"""
QUALITY_AUDIT_SQL = f"""
SELECT sum((COLUMNS(*) IS TRUE)::INT)::BIGINT FROM (SELECT {AUDIT_FINDINGS} FROM {sql.RECEIVABLES})"""


def quality_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger rows that fail an audit or integrity check, with the violated rule."""
    return quality.quality_exceptions(load_receivables(spark, data_dir))


PUBLICATION_FINDINGS = """
    coalesce(rate NOT BETWEEN 0 AND 10000, true) AS rate_range,
    coalesce(antiguedad_dias < 0, true) AS age_non_negative"""
QUALITY_EXCEPTIONS_SQL = f"""
SELECT id_cxc, rule_name, num_cta
FROM (SELECT id_cxc, num_cta, {AUDIT_FINDINGS}, {PUBLICATION_FINDINGS} FROM {sql.RECEIVABLES})
UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (id_cxc, num_cta))))
WHERE broken"""


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wide table's four pre-publication integrity checks on the ledger and the raw feed."""
    inputs = DataFolder(spark, data_dir)

    def run_checks(source: str, df: DataFrame) -> DataFrame:
        return quality.integrity_checks(enrich_receivables(df)).selectExpr(
            f"'{source}' AS source", "*"
        )

    return run_checks("ar_ledger", inputs.ledger()).union(
        run_checks("ar_feed", inputs.feed())
    )


INTEGRITY_CHECKS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS source, check_name, violations, violations = 0 AS passed
FROM (
    SELECT count(*) - count(DISTINCT id_cxc) AS id_unique, count(*) FILTER (rate_range) AS rate_range,
        count(*) - count(estado_pago) AS status_known, count(*) FILTER (age_non_negative) AS age_non_negative
    FROM (SELECT *, {PUBLICATION_FINDINGS} FROM {sql.with_derived_columns(table)}))
UNPIVOT (violations FOR check_name IN (COLUMNS(*)))"""
    for table in ("ar_ledger", "ar_feed")
)


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-null coverage for nine key columns of the wide table."""
    return cast_decimals_to_double(
        quality.field_coverage(load_receivables(spark, data_dir))
    )


FIELD_COVERAGE_SQL = f"""
SELECT campo, no_nulos, {sql.round_half_even("10000 * no_nulos", "total")} / 100 AS cobertura_pct, total
FROM (SELECT count(*) AS total, count(COLUMNS({list(quality.KEY_FIELDS)})) FROM {sql.WIDE_TABLE})
UNPIVOT (no_nulos FOR campo IN (COLUMNS(* EXCLUDE total)))"""

DATE_COLUMNS = (
    "fecha_creacion",
    "fecha_ultimo_pago",
    "fecha_corte",
    "dias_creacion_a_pago",
    "antiguedad_dias",
    "periodo_creacion",
    "anio_creacion",
    "mes_creacion",
    "dia_semana_creacion",
)


def receivable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receivable's parsed dates, age, days to payment and creation date parts."""
    return load_receivables(spark, data_dir).select("id_cxc", *DATE_COLUMNS)


RECEIVABLE_DATES_SQL = (
    f"SELECT id_cxc, {', '.join(DATE_COLUMNS)} FROM {sql.RECEIVABLES}"
)


def payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receivable's payment status (paid, partially paid or unpaid) and recovery rate."""
    df = load_receivables(spark, data_dir)
    return cast_decimals_to_double(
        df.select(
            "id_cxc",
            "estado_pago",
            "pagado_total",
            "con_algun_pago",
            "tasa_recuperacion",
        )
    )


PAYMENT_STATUS_SQL = f"""
SELECT id_cxc, estado_pago, pagado_total, con_algun_pago, rate / 10000 AS tasa_recuperacion FROM {sql.RECEIVABLES}"""


def receivable_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receivable's amount, age and payment speed bands."""
    return load_receivables(spark, data_dir).select(
        "id_cxc", "rango_monto", "rango_antiguedad", "velocidad_pago"
    )


RECEIVABLE_BANDS_SQL = f"SELECT id_cxc, rango_monto, rango_antiguedad, velocidad_pago FROM {sql.RECEIVABLES}"


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receivable with its account's row count, billed total, mean recovery rate and paid rate."""
    wide_df = accounts.build_wide_table(DataFolder(spark, data_dir).ledger())
    return cast_decimals_to_double(
        wide_df.select("id_cxc", "num_cta", *accounts.account_measures())
    )


ACCOUNT_HISTORY_SQL = (
    f"SELECT id_cxc, num_cta, COLUMNS('_cliente$') FROM {sql.WIDE_TABLE}"
)


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 29-column analytical table from all ledger rows, including those that fail quality checks."""
    return cast_decimals_to_double(
        accounts.build_wide_table(DataFolder(spark, data_dir).spread_ledger())
    )


WIDE_TABLE_SQL = f"SELECT * FROM {sql.WIDE_TABLE}"


def latest_snapshot_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate debts across snapshots, keeping the latest record for each."""
    return cast_decimals_to_double(
        versions.deduplicate_snapshot_debts(DataFolder(spark, data_dir).ledger())
    )


LATEST_SNAPSHOT_DEBTS_SQL = f"""
SELECT id_cxc, num_cta, cod_trn, f_creacion, billed / 100 AS vlr_original, owed / 100 AS vlr_pendiente_pago,
    min(fecha_corte) OVER debt AS first_cutoff, max(fecha_corte) OVER debt AS last_cutoff, count(*) OVER debt AS n_rows
FROM {sql.RECEIVABLES}
WINDOW debt AS (
    PARTITION BY num_cta, cod_trn, f_creacion, billed,
        if(billed + num_cta + cod_trn + f_creacion IS NULL, id_cxc, NULL))
QUALIFY row_number() OVER (debt ORDER BY fecha_corte DESC NULLS LAST, id_cxc DESC) = 1"""


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract lines that fail ledger schema validation, with the rejection reason."""
    return extracts.get_rejected_lines(
        extracts.parse_lines(DataFolder(spark, data_dir).extract_lines())
    )


EXTRACT_REJECTS_SQL = f"""
SELECT file_name, line_no, line_text, reason, bad_column FROM {sql.VALIDATED_LINES} WHERE reason IS NOT NULL"""


def receivable_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to valid extract records in snapshot and content order, regardless of how the files are split."""
    valid_df = extracts.get_accepted_lines(
        extracts.parse_lines(DataFolder(spark, data_dir).extract_lines())
    )
    return cast_decimals_to_double(assign_receivable_ids(valid_df))


RECEIVABLE_ID_SQL = f"""
SELECT row_number() OVER () AS id_cxc, * EXCLUDE (year, month, day), year, month, day
FROM (
    SELECT year, month, day, * EXCLUDE (year, month, day)
    FROM (SELECT {sql.TYPED_FIELDS} FROM {sql.VALIDATED_LINES} WHERE reason IS NULL) ORDER BY ALL NULLS FIRST)"""
