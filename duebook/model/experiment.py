"""Model training, evaluation and selection on a fixed split of the receivables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from duebook.errors import ValidationError
from duebook.functions.rounding import round_statistic
from duebook.model.classifiers import BOOSTING, CANDIDATES, ModelCandidate
from duebook.model.features import ALL_PREDICTORS, LABEL, Predictors, model_features
from duebook.model.payment_model import PaymentModel
from duebook.model.preprocessing import TrainingSet
from duebook.model.sampling import FOLDS, HOLDOUT_SHARE, SEED, assign_holdout_and_folds
from duebook.operators.evaluation import (
    DEFAULT_THRESHOLD,
    HOLDOUT_FOLD,
    evaluate,
    build_metrics_report,
    rank_candidates,
)
from duebook.session import run_concurrently
from duebook.sources.schemas import SHARE
from duebook.sources.scratch import materialize, stage_as_parquet


@dataclass(frozen=True)
class Trial:
    """Evaluation settings: the holdout fraction, the classification threshold and the split seed."""

    holdout_share: Fraction = HOLDOUT_SHARE
    threshold: float = DEFAULT_THRESHOLD
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (0 < self.holdout_share < 1 and 0 <= self.threshold <= 1):
            raise ValidationError(
                "the holdout share and the threshold must lie between 0 and 1"
            )


@dataclass(frozen=True)
class SelectionResult:
    """The refitted best model, and a report of its holdout metrics and all cross-validation metrics."""

    winner: PaymentModel
    report: DataFrame


class Experiment:
    """The feature table split into a holdout and folds. The holdout is never used for training or model selection.

    `rows` contains the feature columns, `fold` and `in_holdout`. The `in_holdout` attribute is the same predicate as
    a Column that applies to any receivable. Pass precomputed `history_totals` as `totals` if available.
    """

    def __init__(
        self,
        receivables: DataFrame,
        trial: Trial = Trial(),
        totals: DataFrame | None = None,
    ):
        self._spark = receivables.sparkSession
        self._threshold = trial.threshold
        features = stage_as_parquet(model_features(receivables, totals))
        fold = assign_holdout_and_folds(features, trial.holdout_share, seed=trial.seed)
        self.in_holdout = fold == HOLDOUT_FOLD
        self.rows = features.withColumns({"fold": fold, "in_holdout": self.in_holdout})
        self._models: dict[tuple[ModelCandidate, Predictors], PaymentModel] = {}
        self._locks: dict[tuple[ModelCandidate, Predictors], Lock] = {}

    def fit(
        self,
        candidate: ModelCandidate = BOOSTING,
        predictors: Predictors = ALL_PREDICTORS,
    ) -> PaymentModel:
        """Fit a model on all training rows and cache it. Concurrent callers requesting the same model share one fit."""
        key = (candidate, predictors)
        with self._locks.setdefault(key, Lock()):
            if key not in self._models:
                training = TrainingSet.prepare(
                    self.rows.filter("NOT in_holdout"), predictors
                )
                self._models[key] = PaymentModel.fit(training, candidate)
        return self._models[key]

    def holdout_scores(self, model: PaymentModel) -> DataFrame:
        """Score the holdout, using the schema that the evaluation operators expect."""
        return self._fold_scores(model, HOLDOUT_FOLD)

    def cross_validate(
        self, candidates: Sequence[ModelCandidate] = CANDIDATES
    ) -> DataFrame:
        """Run k-fold cross-validation and return one row of metrics per candidate and fold."""
        fold_tasks = (
            partial(self._validation_scores, fold, candidates)
            for fold in range(1, FOLDS + 1)
        )
        scores = reduce(DataFrame.union, run_concurrently(self._spark, fold_tasks))
        return evaluate(scores, ["modelo", "fold"], self._threshold)

    def select_best(
        self, candidates: Sequence[ModelCandidate] = CANDIDATES
    ) -> SelectionResult:
        """Refit the candidate with the best cross-validated AUC on all training rows and evaluate it on the holdout."""
        cv_metrics = materialize(self.cross_validate(candidates))
        best_name = rank_candidates(cv_metrics).filter("ranking = 1").first().modelo
        best_model = self.fit(
            next(candidate for candidate in candidates if candidate.name == best_name)
        )
        holdout_metrics = materialize(
            evaluate(
                self.holdout_scores(best_model), ["modelo", "fold"], self._threshold
            )
        )
        return SelectionResult(
            best_model, build_metrics_report(cv_metrics.unionByName(holdout_metrics))
        )

    def history_ablation(self, candidate: ModelCandidate = BOOSTING) -> DataFrame:
        """Return one row with the candidate's holdout AUC without and with account history, and the AUC gain."""
        variants = {
            "auc_sin_historial_loo": ALL_PREDICTORS.without_history(),
            "auc_con_historial_loo": ALL_PREDICTORS,
        }
        models = run_concurrently(
            self._spark,
            (
                partial(self.fit, candidate, predictors)
                for predictors in variants.values()
            ),
        )
        scores = (
            self.holdout_scores(replace(model, name=name))
            for name, model in zip(variants, models)
        )
        metrics = evaluate(reduce(DataFrame.union, scores), ["modelo"])
        pivoted = metrics.withColumn(
            "auc", round_statistic("auc", 4).cast(SHARE)
        ).selectExpr(
            "max(n_pos + n_neg) AS n_holdout",
            *(f"max(if(modelo = '{name}', auc, NULL)) AS {name}" for name in variants),
        )
        return pivoted.withColumn(
            "gain", expr("auc_con_historial_loo - auc_sin_historial_loo")
        )

    def _validation_scores(
        self, fold: int, candidates: Sequence[ModelCandidate]
    ) -> DataFrame:
        training = TrainingSet.prepare(
            self.rows.filter(f"fold NOT IN ({HOLDOUT_FOLD}, {fold})")
        ).stored()

        def fit_and_score(candidate: ModelCandidate) -> DataFrame:
            # Materialize the scores so that the models are not serialized into downstream tasks.
            return materialize(
                self._fold_scores(PaymentModel.fit(training, candidate), fold)
            )

        return reduce(
            DataFrame.union,
            run_concurrently(
                self._spark,
                (partial(fit_and_score, candidate) for candidate in candidates),
            ),
        )

    def _fold_scores(self, model: PaymentModel, fold: int) -> DataFrame:
        scored = model.score(self.rows.filter(f"fold = {fold}"))
        return scored.select(
            lit(model.name).alias("modelo"), "fold", col(LABEL).alias("label"), "score"
        )
