"""Queries that evaluate the stored scores of a model trial against the ledger's outcomes."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import evaluation
from duebook.plans.reports import report_trial_metrics
from duebook.queries.common import create_temporary_outputs
from duebook.sources.inputs import DataFolder

_LABELLED_SCORES = """(
    SELECT modelo, fold, score, ((vlr_pendiente_pago <= 0) IS TRUE)::INT AS label
    FROM ar_trial_scores JOIN ar_ledger USING (id_cxc) WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))"""


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = DataFolder(spark, data_dir)
    return evaluation.label_scores(inputs.trial_scores(), inputs.ledger())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, accuracy and Brier score per model and fold (threshold 0.5)."""
    return evaluation.compute_classification_metrics(
        _load_labelled_scores(spark, data_dir), ["modelo", "fold"]
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT modelo, fold, tn AS verdaderos_negativos, fp AS falsos_positivos, fn AS falsos_negativos,
    tp AS verdaderos_positivos, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + tn) / (tn + fp + fn + tp) AS accuracy, brier
FROM (
    SELECT modelo, fold, avg(pow(score - label, 2)) AS brier,
        count(*) FILTER (score < 0.5 AND label = 0) AS tn, count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (score < 0.5 AND label = 1) AS fn, count(*) FILTER (score >= 0.5 AND label = 1) AS tp
    FROM {_LABELLED_SCORES} GROUP BY ALL)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model and fold."""
    return evaluation.roc_auc(
        _load_labelled_scores(spark, data_dir), ["modelo", "fold"]
    )


ROC_AUC_SQL = f"""
SELECT modelo, fold, sum(label)::BIGINT AS n_pos, count(*) - n_pos AS n_neg,
    (sum(label * midrank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY modelo, fold ORDER BY score)
        + (count(*) OVER (PARTITION BY modelo, fold, score) - 1) / 2 AS midrank
    FROM {_LABELLED_SCORES})
GROUP BY modelo, fold"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.002, for routine monitoring at scale."""
    return evaluation.approx_roc_auc(_load_labelled_scores(spark, data_dir), ["modelo"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, pooled across folds."""
    return evaluation.compute_roc_curve(
        _load_labelled_scores(spark, data_dir), ["modelo"]
    )


ROC_CURVE_SQL = f"""
SELECT DISTINCT modelo, dense_rank() OVER downwards AS point, score AS threshold,
    sum(1 - label) OVER downwards / nullif(sum(1 - label) OVER model, 0) AS fpr,
    sum(label) OVER downwards / nullif(sum(label) OVER model, 0) AS tpr
FROM {_LABELLED_SCORES} WINDOW model AS (PARTITION BY modelo), downwards AS (PARTITION BY modelo ORDER BY score DESC)"""


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a score density histogram per model and class (paid or unpaid) to show class separation."""
    return evaluation.compute_score_density(_load_labelled_scores(spark, data_dir))


SCORE_DENSITY_SQL = f"""
WITH span AS (
    SELECT modelo, label, count(*) AS n, min(score) - (min(score) = max(score))::INT / 2 AS low,
        max(score) + (min(score) = max(score))::INT / 2 AS high
    FROM {_LABELLED_SCORES} GROUP BY ALL),
binned AS (
    SELECT modelo, label, least(1 + floor((score - low) / (high - low) * 40), 40) AS bin, count(*) AS hits
    FROM {_LABELLED_SCORES} JOIN span USING (modelo, label) GROUP BY ALL)
SELECT modelo, label, bin::INT AS bin, low + (high - low) * (bin - 1) / 40 AS lower_edge,
    low + (high - low) * bin / 40 AS upper_edge, coalesce(hits, 0) AS n_cxc, n_cxc * 40 / n / (high - low) AS density
FROM (SELECT *, unnest(generate_series(1, 40)) AS bin FROM span) LEFT JOIN binned USING (modelo, label, bin)"""


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation AUCs and the best model's holdout metrics in long format, and write them as CSV."""
    return report_trial_metrics(
        _load_labelled_scores(spark, data_dir), create_temporary_outputs(spark)
    )


METRICS_REPORT_SQL = f"""
WITH area AS ({ROC_AUC_SQL}),
validation AS (
    SELECT modelo, avg(auc) AS auc_cv_media, stddev_pop(auc) AS auc_cv_desv
    FROM area WHERE fold <> 0 AND auc IS NOT NULL GROUP BY modelo),
held_out AS (
    SELECT modelo, auc AS auc_roc, COLUMNS(* EXCLUDE (modelo, fold, n_pos, n_neg, auc))::DOUBLE
    FROM area JOIN ({CLASSIFICATION_METRICS_SQL}) USING (modelo, fold)
    WHERE fold = 0 AND modelo = (SELECT modelo FROM validation ORDER BY auc_cv_media DESC, modelo LIMIT 1))
SELECT etapa, modelo, metrica, round_even(round(valor * 10000, 8), 0) / 10000 AS valor
FROM (
    SELECT 'validacion_cruzada_5fold' AS etapa, * FROM validation UNPIVOT (valor FOR metrica IN (COLUMNS('^auc_cv')))
    UNION ALL
    SELECT 'test_holdout_20pct', * FROM held_out
    UNPIVOT INCLUDE NULLS (valor FOR metrica IN (COLUMNS(* EXCLUDE modelo))))"""
