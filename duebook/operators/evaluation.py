"""Binary classification metrics, computed for any grouping of rows with a `label` of 0 or 1 and a `score`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number, zeroifnull

from duebook.functions import payments
from duebook.functions.rounding import ratio, round_statistic
from duebook.operators.histograms import equal_width_histogram
from duebook.operators.lookup import as_lookup_table, join_group_values
from duebook.operators.ordering import (
    PARTITION_ID,
    range_partition,
    running_total_window,
    with_running_totals,
)
from duebook.operators.totals import AdditiveAggregates
from duebook.sources.scratch import stage_as_parquet

HOLDOUT_FOLD = 0
DEFAULT_THRESHOLD = 0.5

# Stage and metric names used in the metrics report.
VALIDATION_STAGE = "validacion_cruzada_5fold"
HOLDOUT_STAGE = "test_holdout_20pct"
VALIDATION_METRICS = ("auc_cv_media", "auc_cv_desv")
RATE_METRICS = ("precision", "recall", "f1", "accuracy", "brier")
CONFUSION_COUNTS = (
    "verdaderos_negativos",
    "falsos_positivos",
    "falsos_negativos",
    "verdaderos_positivos",
)
HOLDOUT_METRICS = ("auc_roc", *RATE_METRICS, *CONFUSION_COUNTS)


def label_scores(scores: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join scores to their labels from the ledger, dropping invalid scores and unknown receivables.

    Both sides come directly from a scan, so adaptive query execution can split partitions skewed by a frequently
    scored receivable.
    """
    labels = ledger.select(
        "id_cxc", payments.flag(payments.is_settled()).alias("label")
    )
    return scores.filter("score >= 0 AND score <= 1").join(labels, "id_cxc")


def compute_classification_metrics(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, accuracy and Brier score. Scores >= `threshold` predict 1."""
    outcomes = scored.selectExpr(*group_by, "score", "label AS pos", "1 - label AS neg")
    metrics = _with_rate_metrics(
        _confusion_aggregates(threshold).of(outcomes, group_by)
    )
    return metrics.select(*group_by, *CONFUSION_COUNTS, *RATE_METRICS)


def evaluate(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the columns of `roc_auc` and `compute_classification_metrics` in a single pass over the scores.

    ROC AUC is the fraction of correctly ordered positive-negative pairs, with ties counting as half. Pairs are counted
    without being materialized, using a running total within each range partition of the distinct scores and only the
    partition totals across partitions.
    """
    confusion_aggs = _confusion_aggregates(threshold)
    partition_keys = [PARTITION_ID, *group_by]
    label_counts = range_partition(
        _count_labels_by_score(scored, group_by), [*group_by, "score"]
    )
    partition_totals = (
        label_counts.withColumn(
            "neg_so_far",
            F.sum("neg").over(running_total_window(partition_keys, ["score"])),
        )
        .groupBy(*partition_keys)
        .agg(
            expr("sum(pos) AS n_pos"),
            expr("sum(neg) AS n_neg"),
            expr("sum(pos * (neg_so_far - neg / 2)) AS pairs_within"),
            *confusion_aggs.aggregates(),
        )
    )
    group_totals = (
        partition_totals.withColumn(
            "neg_so_far",
            F.sum("n_neg").over(running_total_window(group_by, [PARTITION_ID])),
        )
        .groupBy(*group_by)
        .agg(
            expr("coalesce(sum(n_pos), 0) AS n_pos"),
            expr("coalesce(sum(n_neg), 0) AS n_neg"),
            expr(
                "sum(pairs_within + double(n_pos) * (neg_so_far - n_neg)) AS ordered_pairs"
            ),
            *confusion_aggs.sums(),
        )
    )
    auc = ratio("ordered_pairs", "double(n_pos) * n_neg").alias("auc")
    return _with_rate_metrics(group_totals).select(
        *group_by, "n_pos", "n_neg", auc, *CONFUSION_COUNTS, *RATE_METRICS
    )


def roc_auc(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the class counts and exact ROC AUC. The AUC is null if either class is absent."""
    return evaluate(scored, group_by).select(*group_by, "n_pos", "n_neg", "auc")


def approx_roc_auc(
    scored: DataFrame, group_by: Sequence[str] = (), n_quantiles: int = 1000
) -> DataFrame:
    """Compute exact class counts and ROC AUC to within 1.5 / `n_quantiles`, without sorting the scores.

    Each class is summarized by `n_quantiles` evenly spaced quantiles. Unlike fixed bins, quantiles adapt to the score
    distribution, and they preserve ties because they are observed scores.
    """
    probs = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    class_quantiles = scored.groupBy(*group_by, "label").agg(
        expr("count(*) AS n_rows"),
        expr(
            f"approx_percentile(score, array({probs}), {4 * n_quantiles}) AS quantiles"
        ),
    )
    quantile_scores = class_quantiles.select(
        *group_by, "label", "n_rows", explode("quantiles").alias("score")
    )
    # Each window partition holds only 2 x `n_quantiles` rows.
    window = Window.partitionBy(*group_by)
    negative_count = expr("sum(1 - label)")
    ranked = quantile_scores.withColumns(
        {
            "neg_at_or_below": negative_count.over(window.orderBy("score")),
            "neg_at_or_above": negative_count.over(window.orderBy(desc("score"))),
        }
    )
    auc_df = ranked.groupBy(*group_by).agg(
        expr("max(label * n_rows) AS n_pos"),
        expr("max((1 - label) * n_rows) AS n_neg"),
        expr(
            f"0.5D + sum(label * (neg_at_or_below - neg_at_or_above)) / {2 * n_quantiles * n_quantiles} AS auc"
        ),
    )
    return auc_df.withColumn("auc", expr("if(n_pos > 0 AND n_neg > 0, auc, NULL)"))


def compute_roc_curve(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the false and true positive rates at each distinct score, from the highest threshold down."""
    label_counts = _count_labels_by_score(scored, group_by)
    ranked = with_running_totals(
        label_counts,
        [desc("score")],
        {"points": "1", "pos": "pos", "neg": "neg"},
        group_by,
    )
    return ranked.select(
        *group_by,
        col("running_points").alias("point"),
        col("score").alias("threshold"),
        ratio("running_neg", "total_neg").alias("fpr"),
        ratio("running_pos", "total_pos").alias("tpr"),
    )


def compute_score_density(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a density histogram (area 1) for each `modelo` and label, binned over that class's own score range."""
    keys = ["modelo", "label"]
    values = stage_as_parquet(
        scored.selectExpr(
            *keys,
            "score AS value",
            "1 AS weight",
            "monotonically_increasing_id() AS row",
        )
    )
    ranges = values.groupBy(*keys).agg(
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("count(*) AS n_class"),
    )
    with_ranges = join_group_values(
        values, as_lookup_table(ranges), keys, size="n_class", row_id="row"
    )
    histogram = equal_width_histogram(
        with_ranges, bins, f"(value - low) / (high - low) * {bins}", keys
    )
    density = ratio("n_cxc", "n_group * width").alias("density")
    return histogram.select(*keys, "bin", "lower_edge", "upper_edge", "n_cxc", density)


def rank_candidates(fold_metrics: DataFrame) -> DataFrame:
    """Rank models by mean cross-validation AUC, given the output of `evaluate` grouped by `modelo` and `fold`."""
    cv_by_model = fold_metrics.filter(f"fold != {HOLDOUT_FOLD}").groupBy("modelo")
    return cv_by_model.agg(
        expr("array_sort(collect_list(struct(fold, auc))).auc AS auc_folds"),
        expr("avg(auc) AS auc_cv_media"),
        expr("stddev_pop(auc) AS auc_cv_desv"),
    ).withColumn("ranking", _rank_by_cv_auc())


def build_metrics_report(fold_metrics: DataFrame) -> DataFrame:
    """Build a sorted, long-format report of each model's validation AUC and the best model's holdout metrics.

    `fold_metrics` is the output of `evaluate` grouped by `modelo` and `fold`. Model selection ignores the holdout.
    """
    validation_auc = f"if(fold != {HOLDOUT_FOLD}, auc_roc, NULL)"
    model_metrics = (
        fold_metrics.withColumnRenamed("auc", "auc_roc")
        .groupBy("modelo")
        .agg(
            expr(f"avg({validation_auc}) AS auc_cv_media"),
            expr(f"stddev_pop({validation_auc}) AS auc_cv_desv"),
            expr(f"any(fold = {HOLDOUT_FOLD}) AS has_holdout"),
            *(
                expr(f"max(if(fold = {HOLDOUT_FOLD}, double({name}), NULL)) AS {name}")
                for name in HOLDOUT_METRICS
            ),
        )
        .filter("auc_cv_media IS NOT NULL")
        .withColumn("ranking", _rank_by_cv_auc())
    )
    stages = dict.fromkeys(VALIDATION_METRICS, VALIDATION_STAGE) | dict.fromkeys(
        HOLDOUT_METRICS, HOLDOUT_STAGE
    )
    stack_args = ", ".join(
        f"{line}, '{stage}', '{name}', {name}"
        for line, (name, stage) in enumerate(stages.items())
    )
    return (
        model_metrics.selectExpr(
            "*", f"stack({len(stages)}, {stack_args}) AS (line, etapa, metrica, valor)"
        )
        .filter(f"etapa = '{VALIDATION_STAGE}' OR ranking = 1 AND has_holdout")
        .orderBy("line", "ranking")
        .select(
            "etapa", "modelo", "metrica", round_statistic("valor", 4).alias("valor")
        )
    )


def _rank_by_cv_auc() -> Column:
    # Round so that means differing only by floating-point summation order tie. Ties are broken by model name.
    return row_number().over(
        Window.orderBy(F.round("auc_cv_media", 14).desc(), "modelo")
    )


def _count_labels_by_score(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score, so that frequent scores do not cause skew."""
    return scored.groupBy(*group_by, "score").agg(
        expr("sum(label) AS pos"), expr("sum(1 - label) AS neg")
    )


def _confusion_aggregates(threshold: float) -> AdditiveAggregates:
    """Return confusion matrix and squared error aggregates for rows with a `score` and `pos` and `neg` label counts."""
    return AdditiveAggregates(
        verdaderos_negativos=f"sum(if(score < {threshold}, neg, 0))",
        falsos_positivos=f"sum(if(score >= {threshold}, neg, 0))",
        falsos_negativos=f"sum(if(score < {threshold}, pos, 0))",
        verdaderos_positivos=f"sum(if(score >= {threshold}, pos, 0))",
        squared_error="sum(pos * pow(1 - score, 2) + neg * pow(score, 2))",
    )


def _with_rate_metrics(confusion_counts: DataFrame) -> DataFrame:
    true_neg, false_pos, false_neg, true_pos = CONFUSION_COUNTS
    n_rows = " + ".join(CONFUSION_COUNTS)
    return confusion_counts.withColumns(
        {
            "precision": zeroifnull(ratio(true_pos, f"{true_pos} + {false_pos}")),
            "recall": zeroifnull(ratio(true_pos, f"{true_pos} + {false_neg}")),
            "f1": zeroifnull(
                ratio(f"2 * {true_pos}", f"2 * {true_pos} + {false_pos} + {false_neg}")
            ),
            "accuracy": ratio(f"{true_pos} + {true_neg}", n_rows),
            "brier": ratio("squared_error", n_rows),
        }
    )
