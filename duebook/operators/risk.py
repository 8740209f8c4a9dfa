"""Expected recovery, value at risk and exposure, derived from payment probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from duebook.errors import ValidationError
from duebook.functions import payments
from duebook.functions.bands import PROBABILITY_BANDS
from duebook.functions.rounding import ratio
from duebook.operators.accounts import build_wide_table
from duebook.operators.receivables import enrich_receivables
from duebook.operators.totals import AdditiveAggregates, unpivot_dimensions
from duebook.sources import schemas

EXPOSURE_AGGREGATES = AdditiveAggregates(
    n_open="count(*)",
    saldo="sum(vlr_pendiente_pago)",
    esperado="sum(valor_esperado_recuperar)",
    en_riesgo="sum(valor_en_riesgo)",
    weighted_probability="sum(prob_pago * vlr_pendiente_pago)",
)
RISK_DIMENSIONS = ("banda_probabilidad", "producto", "rango_monto", "tipo_transaccion")


def with_risk_columns(scored: DataFrame) -> DataFrame:
    """Add expected recovery, value at risk and the probability band to rows that have a `prob_pago`."""
    return _with_probability_band(scored.withColumns(payments.money_estimates()))


def build_predictions(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Build the ten-column predictions dataset for the receivables that have a row in `scores`."""
    return with_risk_columns(
        enrich_receivables(ledger.join(scores, "id_cxc"))
    ).selectExpr(*schemas.PREDICTIONS.names)


def build_scored_dataset(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Build the 33-column dashboard dataset from probabilities. Unscored rows are kept and assigned the last band."""
    return with_risk_columns(build_wide_table(ledger, scores))


def join_predictions(wide_table: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build the 33-column dashboard dataset from predictions that already include monetary estimates."""
    return _with_probability_band(
        wide_table.join(
            predictions.select("id_cxc", *schemas.SCORE_COLUMNS.names), "id_cxc", "left"
        )
    )


def filter_open_items(scored: DataFrame) -> DataFrame:
    """Return the rows that count toward exposure: those with a positive balance and a non-null probability."""
    return scored.filter(payments.is_open()).filter("prob_pago IS NOT NULL")


def check_score_completeness(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row of counts reconciling receivables with scores. Orphan scores do not fail the check."""
    receivables = ledger.selectExpr("id_cxc", "true AS in_ledger")
    joined = receivables.join(
        scores.selectExpr("id_cxc", "prob_pago IS NOT NULL AS usable"), "id_cxc", "full"
    )
    return joined.selectExpr(
        "count(in_ledger) AS n_cxc",
        "count_if(in_ledger AND usable) AS n_scored",
        "count_if(in_ledger AND NOT usable) AS n_null_score",
        "count_if(usable IS NULL) AS n_no_score",
        "count_if(in_ledger IS NULL) AS n_orphan_scores",
    ).withColumn("passed", expr("n_scored = n_cxc"))


def require_scored(scored: DataFrame) -> None:
    """Raise a `ValidationError` if any row has a null probability."""
    unscored_count = scored.filter("prob_pago IS NULL").count()
    if unscored_count:
        raise ValidationError(
            f"{unscored_count} receivables have no payment probability"
        )


def compute_open_exposure(scored: DataFrame) -> DataFrame:
    """Return one row with the open balance, plus expected recovery and value at risk as totals and as shares of it."""
    sums = (
        expr(f"coalesce({name}, 0) AS {name}")
        for name in ("saldo", "esperado", "en_riesgo")
    )
    return EXPOSURE_AGGREGATES.of(filter_open_items(scored)).select(
        col("n_open").alias("n_cxc"),
        *sums,
        ratio("esperado", "saldo").alias("share_esperado"),
        ratio("en_riesgo", "saldo").alias("share_en_riesgo"),
    )


def exposure_by_band(scored: DataFrame) -> DataFrame:
    """Aggregate open receivable count, balance and expected recovery by probability band, in whole currency units."""
    return EXPOSURE_AGGREGATES.of(
        filter_open_items(scored), ["banda_probabilidad"]
    ).selectExpr(
        "banda_probabilidad",
        "n_open AS n_cxc",
        "bround(saldo, 0) AS saldo",
        "bround(esperado, 0) AS esperado",
    )


def aggregate_risk_by(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the dashboard's risk measures for open receivables, grouped by the given columns."""
    return _with_risk_measures(
        EXPOSURE_AGGREGATES.of(filter_open_items(scored), group_by)
    )


def compute_risk_measures(scored: DataFrame) -> DataFrame:
    """Compute the dashboard's risk measures overall and for each category of `RISK_DIMENSIONS` in a single pass."""
    base_totals = EXPOSURE_AGGREGATES.of(
        filter_open_items(scored), RISK_DIMENSIONS
    ).withColumn("total", lit(None))
    unpivoted = unpivot_dimensions(
        base_totals, ("total", *RISK_DIMENSIONS), "dimension", "category"
    )
    return _with_risk_measures(
        EXPOSURE_AGGREGATES.roll_up(unpivoted, ["dimension", "category"])
    )


def _with_risk_measures(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "pct_en_riesgo": ratio("100 * en_riesgo", "saldo"),
            "prob_ponderada": ratio("weighted_probability", "saldo"),
        }
    ).drop("weighted_probability")


def _with_probability_band(scored: DataFrame) -> DataFrame:
    return scored.withColumn("banda_probabilidad", PROBABILITY_BANDS.label("prob_pago"))
