"""Measure how much target leakage inflates holdout metrics.

Account history is computed over the whole ledger before the split. Within an account, a paid row therefore has a
slightly lower leave-one-out paid share than an unpaid one, in both the holdout and the training set, and trees learn to
infer the label from that difference. Receivables that arrive later do not carry this signal.
"""

from pyspark.sql import DataFrame

from duebook.model.classifiers import BOOSTING, ModelCandidate
from duebook.model.experiment import Experiment
from duebook.model.features import (
    LABEL,
    history_totals,
    model_features,
    with_unseen_row_features,
)
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import TrainingSet
from duebook.operators.evaluation import evaluate
from duebook.session import run_concurrently
from duebook.sources.scratch import stage_as_parquet


def evaluate_history_leakage(
    receivables: DataFrame, candidate: ModelCandidate = BOOSTING
) -> DataFrame:
    """Compare holdout AUC, accuracy and Brier score with history from the `whole_ledger` and from the `training_rows`.

    The latter treats holdout rows as receivables that arrive after training, so it estimates performance on new data.
    """
    experiment = Experiment(receivables)

    def score_with_full_history() -> DataFrame:
        scored = experiment.holdout_scores(experiment.fit(candidate))
        return scored.selectExpr("'whole_ledger' AS history", "label", "score")

    def score_with_training_history() -> DataFrame:
        training = receivables.filter(~experiment.in_holdout)
        totals = history_totals(training)
        model = PaymentModel.fit(
            TrainingSet.prepare(stage_as_parquet(model_features(training, totals))),
            candidate,
        )
        scored = model.score(
            with_unseen_row_features(receivables.filter(experiment.in_holdout), totals)
        )
        return scored.selectExpr(
            "'training_rows' AS history", f"{LABEL} AS label", "score"
        )

    leaky_scores, leak_free_scores = run_concurrently(
        receivables.sparkSession, [score_with_full_history, score_with_training_history]
    )
    metrics = evaluate(leaky_scores.union(leak_free_scores), ["history"])
    return metrics.selectExpr(
        "history", "n_pos + n_neg AS n_holdout", "auc", "accuracy", "brier"
    )
