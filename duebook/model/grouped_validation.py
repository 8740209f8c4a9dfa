"""Cross-validation grouped by account, to estimate model performance on unseen customers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.model.classifiers import BOOSTING, ModelCandidate
from duebook.model.features import ALL_PREDICTORS, LABEL, with_model_features
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import TrainingSet
from duebook.model.sampling import FOLDS, assign_account_folds
from duebook.session import run_concurrently
from duebook.sources.scratch import stage_as_parquet


def score_unseen_accounts(
    receivables: DataFrame, candidate: ModelCandidate = BOOSTING
) -> DataFrame:
    """Return each receivable's account `fold` and its `score` from a model and preprocessing fitted on the other folds.

    Validation rows keep their own account's history features. The score is null if the other folds are empty.
    """
    features = stage_as_parquet(
        with_model_features(receivables).select(
            "id_cxc", "num_cta", LABEL, *ALL_PREDICTORS.names
        )
    )
    with_folds = features.withColumn("fold", assign_account_folds(features))

    def fit_and_score(fold: int) -> DataFrame:
        validation = with_folds.filter(f"fold = {fold}")
        training = TrainingSet.prepare(with_folds.filter(f"fold != {fold}"))
        if training.size:
            scored = PaymentModel.fit(training, candidate).score(validation)
        else:
            scored = validation.withColumn("score", lit(None).cast("double"))
        return stage_as_parquet(
            scored.select("id_cxc", "num_cta", LABEL, "fold", "score")
        )

    fold_tasks = (partial(fit_and_score, fold) for fold in range(1, FOLDS + 1))
    return reduce(
        DataFrame.union, run_concurrently(receivables.sparkSession, fold_tasks)
    )
