"""Model interpretation: logistic regression coefficients and tree feature importances."""

from pyspark.sql import DataFrame

from duebook.model.classifiers import LogisticBaseline
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import TrainingSet
from duebook.session import create_small_dataframe


def logistic_weights(features: DataFrame) -> DataFrame:
    """Fit a logistic regression on all of `features` and return the intercept (term 0) and each feature's coefficient.

    If only one class is present, there is no finite optimum and the weights are null.
    """
    training = TrainingSet.prepare(features, out_of_fold=False)
    terms = [("intercept", None), *training.preprocessing.layout()]
    weights = [None] * len(terms)
    if training.has_both_labels:
        # Rare categories' coefficients converge long after the loss, so use a tighter tolerance than for scoring.
        (regression,) = LogisticBaseline(tolerance=1e-9).fit(training).stages
        weights = [regression.intercept, *regression.coefficients.toArray().tolist()]
    rows = [
        (index, *term, weight)
        for index, (term, weight) in enumerate(zip(terms, weights, strict=True))
    ]
    return create_small_dataframe(
        features.sparkSession,
        rows,
        "term int, predictor string, category string, weight double",
    )


def predictor_importance(model: PaymentModel) -> DataFrame:
    """Rank a tree model's predictors by normalized impurity-based feature importance.

    One-hot indicators are summed per predictor. If the model has no splits, all predictors get equal importance.
    """
    (tree_model,) = model.classifier.stages
    feature_importances = tree_model.featureImportances.toArray().tolist()
    importance_by_predictor: dict[str, float] = {}
    for (predictor, _), importance in zip(
        model.preprocessing.layout(), feature_importances, strict=True
    ):
        importance_by_predictor[predictor] = (
            importance_by_predictor.get(predictor, 0.0) + importance
        )
    total = sum(importance_by_predictor.values())
    ranked = sorted(
        importance_by_predictor,
        key=lambda predictor: (-importance_by_predictor[predictor], predictor),
    )
    rows = [
        (
            predictor,
            importance_by_predictor[predictor] / total if total else 1 / len(ranked),
            ranking,
        )
        for ranking, predictor in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        model.spark, rows, "predictor string, importance double, ranking int"
    )
