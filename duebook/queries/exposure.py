"""Exposure, worklist and monthly monitoring queries based on stored payment probabilities."""

from pyspark.sql import DataFrame, SparkSession

from duebook.model.recalibration import recalibrate
from duebook.operators import monitoring, risk, worklists
from duebook.operators.receivables import enrich_receivables
from duebook.queries import sql_parts as sql
from duebook.queries.common import (
    cast_decimals_to_double,
    load_receivables,
    load_scored_receivables,
)
from duebook.sources.inputs import DataFolder


def expected_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each scored receivable's balance into expected recovery and value at risk."""
    inputs = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        risk.build_predictions(inputs.ledger(), inputs.scores())
    )


EXPECTED_RECOVERY_SQL = f"""
SELECT id_cxc, estado_pago, billed / 100 AS vlr_original, owed / 100 AS vlr_pendiente_pago, producto, tipo_transaccion,
    rango_monto, {sql.SCORE_COLUMNS}
FROM {sql.SCORED} WHERE has_score_row"""


def scored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table with each row's probability, recovery and risk estimates, and probability band."""
    inputs = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        risk.build_scored_dataset(inputs.spread_ledger(), inputs.scores())
    )


SCORED_DATASET_SQL = f"""
SELECT * FROM {sql.WIDE_TABLE}
JOIN (SELECT id_cxc, {sql.SCORE_COLUMNS}, banda_probabilidad FROM {sql.SCORED}) USING (id_cxc)"""


def score_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every receivable has a probability, and count null, missing and orphan scores."""
    inputs = DataFolder(spark, data_dir)
    return risk.check_score_completeness(inputs.ledger(), inputs.scores())


SCORE_COMPLETENESS_SQL = f"""
SELECT count(*) AS n_cxc, count(chance) AS n_scored, count(has_score_row) - n_scored AS n_null_score,
    n_cxc - count(has_score_row) AS n_no_score,
    (SELECT count(*) FROM ar_prior_scores ANTI JOIN ar_ledger USING (id_cxc)) AS n_orphan_scores,
    n_scored = n_cxc AS passed
FROM {sql.SCORED}"""


def open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the total open balance into expected recovery and value at risk."""
    return cast_decimals_to_double(
        risk.compute_open_exposure(load_scored_receivables(spark, data_dir))
    )


OPEN_EXPOSURE_SQL = f"""
SELECT count(*) AS n_cxc, coalesce(sum(owed), 0) / 100 AS saldo, coalesce(sum(expected), 0) / 100 AS esperado,
    coalesce(sum(at_risk), 0) / 100 AS en_riesgo, sum(expected) / sum(owed) AS share_esperado,
    sum(at_risk) / sum(owed) AS share_en_riesgo
FROM {sql.OPEN_ITEMS}"""


def exposure_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open receivable count, balance and expected recovery by the five probability bands."""
    return cast_decimals_to_double(
        risk.exposure_by_band(load_scored_receivables(spark, data_dir))
    )


EXPOSURE_BY_BAND_SQL = f"""
SELECT banda_probabilidad, count(*) AS n_cxc, {sql.round_half_even("sum(owed)", "100")}::DOUBLE AS saldo,
    {sql.round_half_even("sum(expected)", "100")}::DOUBLE AS esperado
FROM {sql.OPEN_ITEMS} GROUP BY ALL"""


def risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard risk measures overall and by probability band, product, amount band and transaction type."""
    return cast_decimals_to_double(
        risk.compute_risk_measures(load_scored_receivables(spark, data_dir))
    )


_RISK_MEASURES = """count(*) AS n_open, sum(owed) / 100 AS saldo, sum(expected) / 100 AS esperado,
    sum(at_risk) / 100 AS en_riesgo, 100 * sum(at_risk) / sum(owed) AS pct_en_riesgo,
    sum(chance * owed) / sum(10000 * owed) AS prob_ponderada"""
RISK_MEASURES_SQL = f"""
SELECT dimension, category, {_RISK_MEASURES}
FROM (SELECT *, NULL::VARCHAR AS total FROM {sql.OPEN_ITEMS})
UNPIVOT INCLUDE NULLS (category FOR dimension IN (total, banda_probabilidad, producto, rango_monto, tipo_transaccion))
GROUP BY ALL"""


def risk_composition_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expected recovery and value at risk by probability band for the dashboard chart."""
    return cast_decimals_to_double(
        risk.aggregate_risk_by(
            load_scored_receivables(spark, data_dir), ["banda_probabilidad"]
        )
    )


RISK_COMPOSITION_BY_BAND_SQL = (
    f"SELECT banda_probabilidad, {_RISK_MEASURES} FROM {sql.OPEN_ITEMS} GROUP BY ALL"
)


def ageing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open balance and value at risk by product and age band to show whether older debt is riskier."""
    return cast_decimals_to_double(
        risk.aggregate_risk_by(
            load_scored_receivables(spark, data_dir), ["producto", "rango_antiguedad"]
        )
    )


AGEING_REPORT_SQL = f"SELECT producto, rango_antiguedad, {_RISK_MEASURES} FROM {sql.OPEN_ITEMS} GROUP BY ALL"


def collection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank open receivables by value at risk, with the cumulative risk share and a collection treatment."""
    return cast_decimals_to_double(
        worklists.rank_collection_priority(load_scored_receivables(spark, data_dir))
    )


COLLECTION_PRIORITY_SQL = f"""
SELECT id_cxc, num_cta, at_risk / 100 AS valor_en_riesgo, row_number() OVER queue AS priority,
    sum(at_risk) OVER queue / nullif(sum(at_risk) OVER (), 0) AS cumulative_share,
    CASE WHEN chance >= 6000 THEN 'REMINDER' WHEN chance < 2000 THEN 'ACTIVE' END AS treatment
FROM {sql.OPEN_ITEMS} WINDOW queue AS (ORDER BY at_risk DESC, id_cxc)"""


def first_default_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indebted account's earliest open receivable, open balance and count of later receivables."""
    return cast_decimals_to_double(
        worklists.first_default_alerts(load_receivables(spark, data_dir))
    )


FIRST_DEFAULT_ALERTS_SQL = f"""
WITH dated AS (FROM {sql.RECEIVABLES} WHERE fecha_creacion IS NOT NULL),
alert AS (
    SELECT num_cta, id_cxc AS first_id, fecha_creacion AS first_day FROM dated WHERE owed > 0
    QUALIFY row_number() OVER (PARTITION BY num_cta ORDER BY fecha_creacion, id_cxc) = 1)
SELECT num_cta, first_id AS id_cxc, first_day AS fecha_creacion, count(*) FILTER (owed > 0) AS n_open,
    sum(owed) FILTER (owed > 0) / 100 AS saldo, count(*) FILTER (dated.fecha_creacion > first_day) AS n_later,
    count(*) FILTER (dated.fecha_creacion > first_day AND owed > 0) AS n_later_open
FROM alert JOIN dated USING (num_cta) GROUP BY ALL"""


def calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of stored probabilities by band, before they are used for monetary estimates."""
    return monitoring.compute_calibration_by_band(
        load_scored_receivables(spark, data_dir)
    )


CALIBRATION_BY_BAND_SQL = f"""
SELECT banda_probabilidad, count(*) AS n_cxc, avg(chance) / 10000 AS mean_prob, avg(pagado_total) AS paid_share,
    avg(pow(chance / 10000 - pagado_total, 2)) AS brier
FROM {sql.SCORED} WHERE chance IS NOT NULL GROUP BY ALL"""


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest stored predictions for open receivables against outcomes in later snapshots."""
    feed_df = DataFolder(spark, data_dir).feed()
    return cast_decimals_to_double(
        monitoring.backtest_scores(load_scored_receivables(spark, data_dir), feed_df)
    )


SCORE_BACKTEST_SQL = f"""
WITH observed AS (
    SELECT item.owed, expected, later.paid - item.paid AS rise, later.pagado_total AS settled,
        rank() OVER (ORDER BY chance) + (count(*) OVER (PARTITION BY chance) - 1) / 2 AS midrank
    FROM {sql.OPEN_ITEMS} AS item JOIN {sql.LATEST_MESSAGES} AS later USING (id_cxc)
    WHERE later.fecha_corte > item.fecha_corte)
SELECT count(*) AS n_cxc, count(*) FILTER (settled = 1) AS n_settled, coalesce(sum(owed), 0) / 100 AS saldo,
    coalesce(sum(expected), 0) / 100 AS esperado, coalesce(sum(rise), 0) / 100 AS recuperado,
    (sum(settled * midrank) - n_settled * (n_settled + 1) / 2) / nullif(n_settled * (n_cxc - n_settled), 0) AS auc
FROM observed"""


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear correction on the log-odds to recalibrate the stored probabilities of open receivables."""
    return recalibrate(
        load_scored_receivables(spark, data_dir), DataFolder(spark, data_dir).feed()
    )


LATER_OUTCOMES_SQL = f"""
SELECT chance / 10000 AS probability, later.pagado_total AS settled
FROM {sql.OPEN_ITEMS} AS item JOIN {sql.LATEST_MESSAGES} AS later USING (id_cxc)
WHERE later.fecha_corte > item.fecha_corte"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receivable counts and balances by payment status transition after applying the new snapshots."""
    messages_df = enrich_receivables(DataFolder(spark, data_dir).feed())
    return cast_decimals_to_double(
        monitoring.compute_status_transitions(
            load_receivables(spark, data_dir), messages_df
        )
    )


STATUS_TRANSITIONS_SQL = f"""
SELECT *, n_cxc / sum(n_cxc) OVER (PARTITION BY status_before) AS share
FROM (
    SELECT coalesce(earlier.estado_pago, 'NEW') AS status_before, latest.estado_pago AS status_after, count(*) AS n_cxc,
        sum(coalesce(earlier.owed, 0)) / 100 AS saldo_before, sum(coalesce(latest.owed, 0)) / 100 AS saldo_after
    FROM {sql.CURRENT_VERSIONS} AS latest LEFT JOIN {sql.RECEIVABLES} AS earlier USING (id_cxc) GROUP BY ALL)"""


def large_amount_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open receivables billed at 20,000 or more with their account history, for stricter controls."""
    return cast_decimals_to_double(
        worklists.build_large_amount_watchlist(load_receivables(spark, data_dir))
    )


LARGE_AMOUNT_WATCHLIST_SQL = f"""
SELECT id_cxc, num_cta, producto, tipo_transaccion, estado_pago, vlr_original, vlr_pendiente_pago, antiguedad_dias,
    n_cxc_cliente, vlr_total_cliente, tasa_recuperacion_cliente, pct_pagadas_cliente, n_open_cliente, saldo_cliente
FROM {sql.WIDE_TABLE}
JOIN (SELECT num_cta AS debtor, count(*) AS n_open_cliente, sum(owed) / 100 AS saldo_cliente
      FROM {sql.RECEIVABLES} WHERE owed > 0 GROUP BY ALL) ON num_cta IS NOT DISTINCT FROM debtor
WHERE vlr_original >= 20000 AND vlr_pendiente_pago > 0"""
