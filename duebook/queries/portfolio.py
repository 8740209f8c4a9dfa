"""Portfolio recovery queries: KPIs, distributions and dashboard measures."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import behaviour, dashboard, exploration, kpis, summary
from duebook.queries import sql_parts as sql
from duebook.queries.common import cast_decimals_to_double, load_receivables


def kpi_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, recovery, average ticket and days to payment per transaction type."""
    return cast_decimals_to_double(
        kpis.BY_TRANSACTION.of(load_receivables(spark, data_dir))
    )


KPI_BY_TRANSACTION_SQL = f"""
SELECT cod_trn, tipo_transaccion, {sql.CORE_KPIS}, {sql.MEAN_TICKET}, {sql.MEAN_DAYS}
FROM {sql.RECEIVABLES} GROUP BY ALL"""


def kpi_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, recovery and average ticket per bank product."""
    return cast_decimals_to_double(
        kpis.BY_PRODUCT.of(load_receivables(spark, data_dir))
    )


KPI_BY_PRODUCT_SQL = f"""
SELECT cod_apli_prod, producto, {sql.CORE_KPIS}, {sql.MEAN_TICKET} FROM {sql.RECEIVABLES} GROUP BY ALL"""


def kpi_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and recovery per amount band."""
    return cast_decimals_to_double(
        kpis.BY_AMOUNT_BAND.of(load_receivables(spark, data_dir))
    )


KPI_BY_AMOUNT_BAND_SQL = (
    f"SELECT rango_monto, {sql.CORE_KPIS} FROM {sql.RECEIVABLES} GROUP BY ALL"
)


def kpi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origination and recovery per creation month."""
    return cast_decimals_to_double(kpis.BY_PERIOD.of(load_receivables(spark, data_dir)))


KPI_BY_PERIOD_SQL = (
    f"SELECT periodo_creacion, {sql.CORE_KPIS} FROM {sql.RECEIVABLES} GROUP BY ALL"
)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receivable counts and amounts by payment status."""
    return cast_decimals_to_double(kpis.BY_STATUS.of(load_receivables(spark, data_dir)))


STATUS_DISTRIBUTION_SQL = f"""
SELECT estado_pago, count(*) AS n_cxc, {sql.percent("count(*)", "sum(count(*)) OVER ()")} AS pct_cxc, {sql.AMOUNT_SUMS}
FROM {sql.RECEIVABLES} GROUP BY estado_pago"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of seven numeric wide-table columns."""
    return cast_decimals_to_double(
        summary.numeric_summary(load_receivables(spark, data_dir))
    )


_QUANTILES = ", ".join(
    f"""{sql.round_half_even(f"sum(v * greatest(4 - abs(4 * place - {quartile} * (n - 1)), 0))", "400")} / 100 AS {name}"""
    for quartile, name in enumerate(("minimum", "q25", "q50", "q75", "maximum"))
)
NUMERIC_SUMMARY_SQL = f"""
WITH observed AS (
    FROM (
        SELECT 100 * billed AS vlr_original, 100 * paid AS vlr_pagado, 100 * owed AS vlr_pendiente_pago,
            rate AS tasa_recuperacion, 10000::HUGEINT * dias_creacion_a_pago AS dias_creacion_a_pago,
            10000::HUGEINT * antiguedad_dias AS antiguedad_dias,
            10000::HUGEINT * count(*) OVER (PARTITION BY num_cta) AS n_cxc_cliente
        FROM {sql.RECEIVABLES})
    UNPIVOT (v FOR variable IN (COLUMNS(*)))
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY variable ORDER BY v) - 1 AS place,
        count(*) OVER (PARTITION BY variable) AS n
    FROM observed
)
SELECT variable, count(v) AS n_values, {sql.round_half_even("sum(v)", "100 * count(v)")} / 100 AS mean,
    round_even(stddev_samp(v) / 100, 0) / 100 AS std, {_QUANTILES}
FROM (SELECT unnest({list(summary.VARIABLES)}) AS variable) LEFT JOIN placed USING (variable)
GROUP BY variable"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the `numeric_summary` quartiles (relative rank error 0.001) when exact ones are too expensive."""
    return summary.approx_quartiles(load_receivables(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60-bin histogram of billed amounts, on a log scale because the distribution is long-tailed."""
    return exploration.amount_histogram(load_receivables(spark, data_dir))


def _histogram_sql(values_sql: str, num_bins: int, tolerance: float) -> str:
    return f"""(
    WITH observed AS ({values_sql}),
    span AS (
        SELECT min(v) - (min(v) = max(v))::INT / 2 AS low, max(v) + (min(v) = max(v))::INT / 2 AS high
        FROM observed HAVING count(*) > 0),
    edges AS (
        SELECT bin::INT AS bin, low + (high - low) * (bin - 1) / {num_bins} AS lower_edge,
            low + (high - low) * bin / {num_bins} AS upper_edge
        FROM (SELECT *, unnest(generate_series(1, {num_bins})) AS bin FROM span))
    SELECT bin, lower_edge, upper_edge, count(v) AS n_cxc
    FROM edges LEFT JOIN observed ON v + {tolerance} >= lower_edge AND (v + {tolerance} < upper_edge OR bin = {num_bins})
    GROUP BY ALL)"""


AMOUNT_HISTOGRAM_SQL = f"""
SELECT * REPLACE (pow(10, lower_edge) AS lower_edge, pow(10, upper_edge) AS upper_edge)
FROM {_histogram_sql("SELECT log10(vlr_original) AS v FROM ar_ledger WHERE vlr_original > 0", 60, 1e-14)}"""


def days_to_payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of days to payment, with the exact median."""
    return cast_decimals_to_double(
        exploration.days_to_payment_histogram(load_receivables(spark, data_dir))
    )


_DAYS = f"SELECT dias_creacion_a_pago AS v FROM {sql.RECEIVABLES} WHERE v IS NOT NULL"
DAYS_TO_PAYMENT_HISTOGRAM_SQL = f"""
SELECT *, (SELECT median(v) FROM ({_DAYS})) AS median_days FROM {_histogram_sql(_DAYS, 50, 0)}"""


def top_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten transaction types with the largest outstanding balance."""
    return cast_decimals_to_double(
        exploration.top_outstanding(load_receivables(spark, data_dir))
    )


TOP_OUTSTANDING_SQL = f"""
SELECT tipo_transaccion, (row_number() OVER (ORDER BY sum(coalesce(owed, 0)) DESC, tipo_transaccion))::INT AS ranking,
    sum(coalesce(owed, 0)) / 100 AS pendiente, avg(pagado_total) AS pct_pagadas
FROM {sql.RECEIVABLES} WHERE tipo_transaccion IS NOT NULL GROUP BY tipo_transaccion QUALIFY ranking <= 10"""


def transaction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of the paid percentage across transaction types with more than 100 rows."""
    return cast_decimals_to_double(
        exploration.transaction_spread(load_receivables(spark, data_dir))
    )


TRANSACTION_SPREAD_SQL = f"""
SELECT count(*) AS n_types, min(pct_cxc_pagadas) AS pct_min, max(pct_cxc_pagadas) AS pct_max,
    round(pct_max - pct_min, 2) AS spread
FROM ({KPI_BY_TRANSACTION_SQL}) WHERE n_cxc > 100"""


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment accounts by receivables paid (all, almost none or mixed) and sum each segment's outstanding balance."""
    return cast_decimals_to_double(
        exploration.payer_segments(load_receivables(spark, data_dir))
    )


PAYER_SEGMENTS_SQL = f"""
SELECT segment, count(*) AS n_accounts, {sql.percent("count(*)", "sum(count(*)) OVER ()")} AS pct_accounts,
    sum(n)::BIGINT AS n_cxc, coalesce(sum(debt), 0) / 100 AS saldo
FROM (
    SELECT count(*) AS n, sum(owed) FILTER (owed > 0) AS debt,
        if(min(pagado_total) = 1, 'PAYS_ALL', if(10 * sum(pagado_total) <= n, 'PAYS_ALMOST_NONE', 'MIXED')) AS segment
    FROM {sql.RECEIVABLES} WHERE num_cta IS NOT NULL GROUP BY num_cta)
GROUP BY segment"""


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid percentage by creation month and by creation weekday."""
    return cast_decimals_to_double(
        exploration.seasonality(load_receivables(spark, data_dir))
    )


SEASONALITY_SQL = f"""
SELECT dimension, bucket, count(*) AS n_cxc, {sql.PAID_PERCENT} AS pct_cxc_pagadas
FROM {sql.RECEIVABLES} UNPIVOT (bucket FOR dimension IN (mes_creacion, dia_semana_creacion)) GROUP BY ALL"""


def partial_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovered and outstanding amounts and recovery rates for partially paid receivables."""
    return cast_decimals_to_double(
        exploration.partial_recovery(load_receivables(spark, data_dir))
    )


PARTIAL_RECOVERY_SQL = f"""
SELECT count(*) AS n_cxc, {sql.AMOUNT_SUMS}, {sql.round_half_away("sum(rate)", "count(rate)")} / 10000 AS mean_rate,
    {sql.round_half_away("10000 * sum(paid)", "sum(billed)")} / 10000 AS pooled_rate
FROM {sql.RECEIVABLES} WHERE estado_pago = 'PARCIAL'"""


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's date dimension, from the earliest creation date to the latest cut-off date."""
    return dashboard.build_calendar_table(load_receivables(spark, data_dir))


CALENDAR_TABLE_SQL = f"""
SELECT fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes, strftime(fecha, '%Y-%m') AS periodo,
    dayofweek(fecha)::INT AS dia_semana
FROM (SELECT unnest(generate_series(min(fecha_creacion), max(fecha_corte), INTERVAL 1 DAY))::DATE AS fecha
      FROM {sql.RECEIVABLES})"""


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly origination, recovery and outstanding balance, including months with no receivables."""
    return cast_decimals_to_double(
        dashboard.compute_monthly_trends(load_receivables(spark, data_dir))
    )


CALENDAR_TRENDS_SQL = f"""
SELECT periodo, count(id_cxc) AS n_cxc, sum(coalesce(owed, 0)) / 100 AS saldo,
    100 * sum(coalesce(paid, 0)) / nullif(sum(billed), 0) AS pct_recuperado
FROM ({CALENDAR_TABLE_SQL}) LEFT JOIN {sql.RECEIVABLES} ON fecha = fecha_creacion GROUP BY periodo"""


def portfolio_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures as a cube over the product, amount band, status and period filters."""
    return cast_decimals_to_double(
        dashboard.compute_portfolio_measures(load_receivables(spark, data_dir))
    )


_FILTERS = ", ".join(dashboard.FILTER_COLUMNS)
PORTFOLIO_MEASURES_SQL = f"""
SELECT grouping({_FILTERS})::INT AS rolled_up, {_FILTERS}, {sql.CORE_KPIS}, {sql.MEAN_TICKET}, {sql.MEAN_DAYS}
FROM {sql.RECEIVABLES} GROUP BY CUBE ({_FILTERS}) HAVING count(*) > 0"""


def product_amount_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid percentage per product, pivoted by amount band."""
    return dashboard.build_product_amount_matrix(load_receivables(spark, data_dir))


PRODUCT_AMOUNT_MATRIX_SQL = f"""
SELECT producto,
    100 * avg(pagado_total) FILTER (rango_monto ^@ '1') AS pct_bajo,
    100 * avg(pagado_total) FILTER (rango_monto ^@ '2') AS pct_medio,
    100 * avg(pagado_total) FILTER (rango_monto ^@ '3') AS pct_alto,
    100 * avg(pagado_total) FILTER (rango_monto ^@ '4') AS pct_muy_alto
FROM {sql.RECEIVABLES} GROUP BY producto"""


def history_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time account history as of each receivable's creation, without leaking later outcomes."""
    return cast_decimals_to_double(
        behaviour.history_at_creation(load_receivables(spark, data_dir))
    )


HISTORY_AT_CREATION_SQL = f"""
WITH item AS MATERIALIZED (SELECT id_cxc, num_cta, fecha_creacion, fecha_ultimo_pago, pagado_total, billed
                           FROM {sql.RECEIVABLES}),
pair AS (
    SELECT account, today, id_cxc, billed, (pagado_total = 1 AND fecha_ultimo_pago < today) IS TRUE AS settled
    FROM (SELECT DISTINCT num_cta AS account, fecha_creacion AS today FROM item)
    LEFT JOIN item ON num_cta IS NOT DISTINCT FROM account AND fecha_creacion < today)
SELECT id_cxc, num_cta, fecha_creacion, n_earlier, n_settled, n_settled / nullif(n_earlier, 0) AS settled_share,
    vlr_unsettled
FROM item
LEFT JOIN (SELECT account, today, count(id_cxc) AS n_earlier, count(*) FILTER (settled) AS n_settled,
               coalesce(sum(billed) FILTER (NOT settled), 0) / 100 AS vlr_unsettled
           FROM pair GROUP BY ALL) ON num_cta IS NOT DISTINCT FROM account AND fecha_creacion = today"""


def payment_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves for days to settlement: overall, by amount band and by transaction type."""
    return behaviour.payment_survival(load_receivables(spark, data_dir))


PAYMENT_SURVIVAL_SQL = f"""
SELECT *, product(1 - n_settled / n_at_risk) OVER (PARTITION BY dimension, category ORDER BY days) AS share_unsettled
FROM (
    SELECT dimension, category, days,
        (sum(count(*)) OVER (PARTITION BY dimension, category ORDER BY days DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (owed <= 0) AS n_settled, count(*) FILTER (owed > 0) AS n_open
    FROM (SELECT owed, if(owed <= 0, dias_creacion_a_pago, antiguedad_dias) AS days,
              unnest(['total', 'rango_monto', 'tipo_transaccion']) AS dimension,
              unnest([NULL, rango_monto, tipo_transaccion]) AS category
          FROM {sql.RECEIVABLES} WHERE owed IS NOT NULL)
    WHERE days >= 0 GROUP BY dimension, category, days)"""


def transaction_process_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction type's payment rate with the same accounts' rate on other transaction types."""
    return cast_decimals_to_double(
        behaviour.transaction_process_risk(load_receivables(spark, data_dir))
    )


TRANSACTION_PROCESS_RISK_SQL = f"""
SELECT tipo_transaccion, count(*) AS n_cxc, coalesce(sum(owed) FILTER (owed > 0), 0) / 100 AS saldo,
    count(benchmark) AS n_compared, count(benchmark) FILTER (pagado_total = 1) AS n_paid,
    coalesce(fsum(benchmark), 0) AS expected_paid, n_paid / nullif(expected_paid, 0) AS paid_ratio
FROM (
    SELECT *, avg(pagado_total) OVER (
        PARTITION BY num_cta ORDER BY tipo_transaccion
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS benchmark
    FROM {sql.RECEIVABLES} WHERE num_cta IS NOT NULL AND tipo_transaccion IS NOT NULL)
GROUP BY tipo_transaccion"""
