"""Jobs that recalibrate stored probabilities against the next month's outcomes and forecast recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    explode,
    lit,
    zeroifnull,
)

from duebook.functions import payments
from duebook.model.partial_recovery import predict_further_recovery
from duebook.model.recalibration import Recalibration, recalibrate
from duebook.operators import risk
from duebook.operators.monitoring import backtest_scores
from duebook.operators.receivables import enrich_receivables
from duebook.operators.versions import merge_versions
from duebook.plans.outputs import Outputs
from duebook.session import run_concurrently, create_small_dataframe
from duebook.sources import schemas
from duebook.sources.scratch import stage_as_parquet
from duebook.sources.stored_table import StoredTable

RECALIBRATED = "recalibrated_cxc"
FORECAST = "recovery_forecast"
FORECAST_ITEMS = "recovery_forecast_cxc"
TOTAL = "TOTAL"
ESTIMATES = ("esperado", "esperado_recalibrado", "esperado_refinado")


def republish_recalibrated(
    ledger: DataFrame, scores: DataFrame, feed: DataFrame, outputs: Outputs
) -> DataFrame:
    """Fit and save the recalibration, then overwrite and return recalibrated predictions for receivables still open.

    Recalibration always starts from `scores`, which are never modified, so no probability is recalibrated twice.
    """
    scored = stage_as_parquet(_get_open_scored_items(ledger, scores))
    fit_summary = recalibrate(scored, feed)
    backtest = backtest_scores(scored, feed)
    calibrator = Recalibration.of(fit_summary)
    calibrator.save(outputs.spark, outputs.recalibration_path)

    current = risk.filter_open_items(
        merge_versions(ledger, feed).join(scores, "id_cxc")
    )
    recalibrated = current.select(
        "id_cxc",
        "vlr_pendiente_pago",
        col("prob_pago").alias("prob_before"),
        calibrator.score(),
    )
    table = StoredTable(outputs.spark, outputs.table_path(RECALIBRATED))
    table.replace(
        risk.with_risk_columns(
            recalibrated.withColumn("prob_pago", bround("score", 4).cast(schemas.SHARE))
        )
    )
    by_band = risk.EXPOSURE_AGGREGATES.of(table.read(), ["banda_probabilidad"]).drop(
        "weighted_probability"
    )
    run_concurrently(
        outputs.spark,
        [
            lambda: outputs.write_report("score_recalibration", fit_summary),
            lambda: outputs.write_report("score_backtest", backtest),
            lambda: outputs.write_report(
                "recalibrated_by_band", by_band.orderBy("banda_probabilidad")
            ),
        ],
    )
    return table.read()


def forecast_recovery(
    ledger: DataFrame, scores: DataFrame, feed: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write three recovery estimates per open, scored receivable; overwrite and return their totals by payment status.

    `esperado` weights the balance by the stored probability, and `esperado_recalibrado` by the recalibrated one. For
    partially paid receivables, `esperado_refinado` uses the partial-recovery model, provided it had training data.
    """
    scored = stage_as_parquet(_get_open_scored_items(ledger, scores))
    recovery_predictions = stage_as_parquet(
        predict_further_recovery(enrich_receivables(ledger), feed)
    )
    is_untrained = recovery_predictions.filter(
        "observed_share IS NOT NULL AND NOT in_holdout"
    ).isEmpty()
    recalibrated = (
        col("vlr_pendiente_pago") * Recalibration.of(recalibrate(scored, feed)).score()
    )
    items_table, totals_table = (
        StoredTable(outputs.spark, outputs.table_path(name))
        for name in (FORECAST_ITEMS, FORECAST)
    )
    items_table.replace(
        scored.join(recovery_predictions, "id_cxc", "left").select(
            "id_cxc",
            col("estado_pago").alias("segment"),
            col("vlr_pendiente_pago").alias("saldo"),
            col("valor_esperado_recuperar").alias("esperado"),
            recalibrated.alias("esperado_recalibrado"),
            (
                recalibrated
                if is_untrained
                else coalesce("expected_extra", recalibrated)
            ).alias("esperado_refinado"),
        )
    )
    totals_table.replace(_totals_by_segment(items_table.read()))
    outputs.write_report(FORECAST, totals_table.read().orderBy("segment"))
    return totals_table.read()


def _get_open_scored_items(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    scored = risk.with_risk_columns(
        enrich_receivables(risk.filter_open_items(ledger.join(scores, "id_cxc")))
    )
    value_columns = *schemas.AMOUNT_COLUMNS, *schemas.SCORE_COLUMNS.names
    return scored.select("id_cxc", "fecha_corte", "estado_pago", *value_columns)


def _totals_by_segment(items: DataFrame) -> DataFrame:
    """Compute totals for both segments and a grand total, filling empty segments with zeros."""
    segments = create_small_dataframe(
        items.sparkSession,
        [(payments.PART_PAID,), (payments.UNPAID,)],
        "segment string",
    )
    padded = items.unionByName(segments, allowMissingColumns=True)
    exploded = padded.withColumn("segment", explode(array("segment", lit(TOTAL))))
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("saldo", *ESTIMATES))
    totals = exploded.groupBy("segment").agg(count("id_cxc").alias("n_cxc"), *sums)
    return totals.withColumn("en_riesgo", col("saldo") - col("esperado_refinado"))
