"""Payment model maintenance: cross-validation grouped by account, and retraining when performance degrades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from duebook.model.classifiers import BOOSTING, ModelCandidate
from duebook.model.experiment import Experiment, Trial
from duebook.model.features import LABEL, model_features
from duebook.model.grouped_validation import score_unseen_accounts
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import TrainingSet
from duebook.model.sampling import is_holdout
from duebook.operators.evaluation import evaluate, roc_auc
from duebook.operators.receivables import enrich_receivables
from duebook.operators.risk import with_risk_columns
from duebook.operators.versions import merge_versions
from duebook.plans.outputs import Outputs
from duebook.plans.payment_model_job import replace_predictions
from duebook.sources.scratch import stage_as_parquet

MAX_AUC_DROP = 0.02


def validate_by_account(
    receivables: DataFrame, outputs: Outputs, candidate: ModelCandidate = BOOSTING
) -> DataFrame:
    """Report the AUC per account fold with its mean and standard deviation, and return the scores with `auc_fold`."""
    scored = score_unseen_accounts(receivables, candidate)
    fold_aucs = stage_as_parquet(
        roc_auc(
            scored.withColumnRenamed(LABEL, "label").dropna(subset="score"), ["fold"]
        )
    )
    auc_summary = fold_aucs.selectExpr(
        "*", "avg(auc) OVER () AS auc_media", "stddev_pop(auc) OVER () AS auc_desv"
    )
    outputs.write_report("account_grouped_validation", auc_summary.orderBy("fold"))
    auc_lookup = broadcast(fold_aucs.selectExpr("fold", "auc AS auc_fold"))
    return scored.join(auc_lookup, "fold", "left").select(*scored.columns, "auc_fold")


def renew_model(
    ledger: DataFrame,
    feed: DataFrame,
    outputs: Outputs,
    config: Trial = Trial(),
    max_auc_drop: float = MAX_AUC_DROP,
    candidate: ModelCandidate = BOOSTING,
    before: Experiment | None = None,
) -> DataFrame:
    """Evaluate the saved model on the ledger merged with the feed; retrain it if AUC fell by more than `max_auc_drop`.

    The holdout set is the one defined by the `config` used in training, plus the same fraction of new receivables.
    Reports holdout metrics and overwrites the predictions. Returns every receivable with `score_saved` and the active
    model's `score`. An undefined AUC does not trigger retraining. Raises `MissingInputError` if no model is saved.
    If the training experiment for this ledger and `config` is available, pass it as `before` to reuse it.
    """
    saved_model = PaymentModel.load(outputs.spark, outputs.model_path)
    before = before or Experiment(enrich_receivables(ledger), config)
    features = model_features(
        enrich_receivables(stage_as_parquet(merge_versions(ledger, feed)))
    )
    dataset = stage_as_parquet(
        saved_model.score(
            features.join(before.rows.select("id_cxc", "in_holdout"), "id_cxc", "left")
        )
    )
    is_new_holdout = is_holdout(
        dataset.filter("in_holdout IS NULL"), config.holdout_share, config.seed, by="0"
    )
    dataset = dataset.withColumn("in_holdout", coalesce("in_holdout", is_new_holdout))

    def evaluate_holdout(scored: DataFrame, name: str) -> DataFrame:
        holdout = scored.filter("in_holdout").withColumnRenamed(LABEL, "label")
        return stage_as_parquet(
            evaluate(holdout, threshold=config.threshold).select(
                lit(name).alias("modelo"), "*"
            )
        )

    predictions = dataset.withColumn("score_saved", col("score"))
    baseline_metrics = evaluate_holdout(saved_model.score(before.rows), "saved_before")
    current_metrics = evaluate_holdout(predictions, "saved_now")
    baseline_auc = baseline_metrics.first().auc
    current_auc = current_metrics.first().auc
    metrics = baseline_metrics.union(current_metrics)
    should_retrain = (
        None not in (baseline_auc, current_auc)
        and baseline_auc - current_auc > max_auc_drop
    )
    if should_retrain:
        retrained_model = PaymentModel.fit(
            TrainingSet.prepare(dataset.filter("NOT in_holdout")), candidate
        )
        predictions = stage_as_parquet(
            retrained_model.score(predictions.drop("score", "prob_pago"))
        )
        metrics = metrics.union(evaluate_holdout(predictions, "refitted"))
        retrained_model.save(outputs.model_path)
    outputs.write_report("model_renewal", metrics.coalesce(1))
    replace_predictions(with_risk_columns(predictions), outputs)
    decision_columns = {
        "auc_before": lit(baseline_auc).cast("double"),
        "refitted": lit(should_retrain),
    }
    output_columns = (
        "id_cxc",
        LABEL,
        "in_holdout",
        "auc_before",
        "score_saved",
        "refitted",
        "score",
    )
    return predictions.withColumns(decision_columns).select(*output_columns)
