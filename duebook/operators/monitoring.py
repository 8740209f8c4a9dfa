"""Monthly monitoring of portfolio changes and of the performance of stored payment probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from duebook.functions.bands import PROBABILITY_BANDS
from duebook.functions.rounding import ratio
from duebook.operators.risk import filter_open_items
from duebook.operators.versions import get_latest_versions, with_later_version

NEW = "NEW"


def compute_status_transitions(
    receivables: DataFrame, messages: DataFrame
) -> DataFrame:
    """Aggregate receivable counts and balances by payment status before and after merging the messages."""
    state_expr = "struct(fecha_corte, estado_pago, vlr_pendiente_pago)"
    joined = receivables.selectExpr("id_cxc", f"{state_expr} AS before").join(
        get_latest_versions(messages).selectExpr(
            "id_cxc", f"{state_expr} AS delivered"
        ),
        "id_cxc",
        "full",
    )
    # Struct comparison sorts a null cut-off date first instead of evaluating to null.
    should_update = "delivered IS NOT NULL AND struct(delivered.fecha_corte) >= struct(before.fecha_corte)"
    transitions = joined.withColumn(
        "after", expr(f"if({should_update}, delivered, before)")
    ).groupBy(
        expr(f"coalesce(before.estado_pago, '{NEW}') AS status_before"),
        expr("after.estado_pago AS status_after"),
    )
    return transitions.agg(
        expr("count(*) AS n_cxc"),
        expr("coalesce(sum(before.vlr_pendiente_pago), 0) AS saldo_before"),
        expr("coalesce(sum(after.vlr_pendiente_pago), 0) AS saldo_after"),
    ).withColumn("share", expr("n_cxc / sum(n_cxc) OVER (PARTITION BY status_before)"))


def with_score_movements(
    current_scores: DataFrame, previous_scores: DataFrame
) -> DataFrame:
    """Add `prob_before` and a `movement` (NEW, UP, DOWN or SAME, by probability band) to newly scored rows."""
    previous_probs = previous_scores.selectExpr("id_cxc", "prob_pago AS prob_before")
    current_band = PROBABILITY_BANDS.label("prob_pago")
    previous_band = PROBABILITY_BANDS.label("prob_before")
    movement = (
        when(isnull("prob_before"), NEW)
        .when(current_band > previous_band, "UP")
        .when(current_band < previous_band, "DOWN")
        .otherwise("SAME")
    )
    return current_scores.join(previous_probs, "id_cxc", "left").withColumn(
        "movement", movement
    )


def compute_calibration_by_band(scored: DataFrame) -> DataFrame:
    """Compute the mean predicted probability, observed settlement rate and Brier score per probability band."""
    # Probabilities have four decimal places, so pre-aggregate to run exact decimal arithmetic once per distinct value.
    by_probability = scored.filter("prob_pago IS NOT NULL").groupBy("prob_pago")
    outcomes = by_probability.agg(
        expr("count(*) AS n_rows"), expr("sum(pagado_total) AS n_settled")
    )
    squared_error = "n_settled * (1 - prob_pago) * (1 - prob_pago) + (n_rows - n_settled) * prob_pago * prob_pago"
    return outcomes.groupBy(
        PROBABILITY_BANDS.label("prob_pago").alias("banda_probabilidad")
    ).agg(
        expr("sum(n_rows) AS n_cxc"),
        ratio("sum(n_rows * prob_pago)", "sum(n_rows)").alias("mean_prob"),
        ratio("sum(n_settled)", "sum(n_rows)").alias("paid_share"),
        ratio(f"sum({squared_error})", "sum(n_rows)").alias("brier"),
    )


def aggregate_outcomes_by_probability(scored: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate outcomes by stored probability for open receivables that have a later cut-off in the feed.

    Probabilities have five digits of precision, so the result is small regardless of ledger size.
    """
    observed = with_later_version(filter_open_items(scored), feed).filter(
        "later IS NOT NULL"
    )
    return observed.groupBy("prob_pago").agg(
        expr("count(*) AS n_cxc"),
        expr("count_if(later.vlr_pendiente_pago <= 0) AS n_settled"),
        expr("sum(vlr_pendiente_pago) AS saldo"),
        expr("sum(valor_esperado_recuperar) AS esperado"),
        expr("sum(later.vlr_pagado - vlr_pagado) AS recuperado"),
    )


def backtest_scores(scored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row comparing expected and actual recovery of open receivables, with the exact AUC."""
    outcomes = aggregate_outcomes_by_probability(scored, feed).selectExpr(
        "*",
        "n_cxc - n_settled AS n_unsettled",
        "sum(n_cxc - n_settled) OVER (ORDER BY prob_pago) AS unsettled_so_far",
    )
    sum_columns = ("n_cxc", "n_settled", "saldo", "esperado", "recuperado")
    concordant_pairs = "sum(n_settled * (unsettled_so_far - n_unsettled / 2))"
    return outcomes.agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns),
        ratio(concordant_pairs, "double(sum(n_settled)) * sum(n_unsettled)").alias(
            "auc"
        ),
    )
