"""The three candidate classifiers. Their field defaults are the production hyperparameters.

Each produces an MLlib model. For large training sets, trees are trained on binned blocks using the same algorithm.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duebook.model.binning import BLOCK_ROWS, Binning
from duebook.model.large_boosting import BoostedTreeTrainer
from duebook.model.large_forest import ForestGrowth
from duebook.model.preprocessing import TrainingSet, repartition_and_sort_by_id
from duebook.model.sampling import SEED, is_holdout
from duebook.model.tree_export import LazyForestModel, to_gbt_model, to_forest_model
from duebook.model.tree_scoring import BatchScoredTrees, TreeScorer


class ModelCandidate(Protocol):
    """A trainable classifier. The fitted model is wrapped in a pipeline so that all model types load the same way."""

    name: str

    def fit(self, training: TrainingSet) -> PipelineModel: ...


@dataclass(frozen=True)
class LogisticBaseline:
    """Interpretable baseline. Minimizes summed log loss plus the L2 penalty 0.5 * ||w||^2, intercept unpenalized."""

    name: str = "regresion_logistica"
    max_iterations: int = 2000
    tolerance: float = 1e-7

    def fit(self, training: TrainingSet) -> PipelineModel:
        # MLlib averages the loss over the rows, so divide the penalty by the row count too.
        estimator = LogisticRegression(
            maxIter=self.max_iterations,
            tol=self.tolerance,
            regParam=1 / training.size,
            standardization=False,
        )
        if not training.has_both_labels:
            # On single-class data, MLlib's binomial fit treats the label as 1 regardless of its value.
            estimator.setFamily("multinomial")
        return PipelineModel([estimator.fit(training.vectors)])


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return LazyForestModel(java_model)


@dataclass(frozen=True)
class RandomForest:
    """A random forest in which each tree bootstraps from all training rows and tries sqrt(n_features) per split.

    Max depth is independent of dataset size. Each extra level doubles the histograms every task builds and shuffles.
    """

    name: str = "random_forest"
    trees: int = 400
    min_rows_per_leaf: int = 5
    max_depth: int = 6
    seed: int = SEED

    def fit(self, training: TrainingSet) -> PipelineModel:
        estimator = _LazyForestClassifier(
            numTrees=self.trees,
            minInstancesPerNode=self.min_rows_per_leaf,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )
        if not training.is_large:
            return PipelineModel([estimator.fit(training.vectors)])
        df, n_rows = training.inputs, training.size
        binning = Binning.fit(
            df,
            n_rows,
            training.preprocessing.input_categories(),
            estimator.getMaxBins(),
            self.seed,
        )
        # Sampling depends on a row's position in its block. Leave headroom so each partition yields exactly one block.
        sorted_df = repartition_and_sort_by_id(
            df, n_rows, BLOCK_ROWS * 4 // 5
        ).withColumn("set_aside", lit(False))
        trainer = ForestGrowth(
            binning, self.max_depth, self.min_rows_per_leaf, self.seed
        )
        trees = trainer.grow(binning.pack(sorted_df, n_rows, BLOCK_ROWS), self.trees)
        model = to_forest_model(
            df.sparkSession, trees, len(binning.entry_columns), estimator
        )
        return BatchScoredTrees(
            [model],
            TreeScorer.of([(tree, 1.0) for tree in trees], binning, boosted=False),
        )


@dataclass(frozen=True)
class GradientBoosting:
    """Gradient-boosted trees with log loss and at most 32 leaves per tree.

    A stratified 10% of the training rows is held out for early stopping. Boosting stops once the relative improvement
    in validation loss from another tree falls below `min_improvement`.
    """

    name: str = "gradient_boosting"
    max_trees: int = 300
    learning_rate: float = 0.08
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    bins: int = 255
    min_improvement: float = 0.001
    seed: int = SEED

    def fit(self, training: TrainingSet) -> PipelineModel:
        estimator = GBTClassifier(
            maxIter=self.max_trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            maxBins=self.bins,
            validationTol=self.min_improvement,
            seed=self.seed,
        )
        if not training.has_both_labels:
            # One tree is enough for single-class data, and there may be too few rows for a validation split.
            return PipelineModel([estimator.setMaxIter(1).fit(training.vectors)])
        holdout = is_holdout(
            training.labels, Fraction(1, 10), self.seed + 1, by="int(label)"
        )
        estimator.setValidationIndicatorCol("set_aside")
        if not training.is_large:
            return PipelineModel(
                [estimator.fit(training.vectors.withColumn("set_aside", holdout))]
            )
        df = training.inputs.withColumn("set_aside", holdout)
        cardinalities = training.preprocessing.input_categories()
        binning = Binning.fit(
            df.filter("NOT set_aside"),
            training.size * 9 // 10,
            cardinalities,
            self.bins,
            self.seed,
        )
        trainer = BoostedTreeTrainer(
            binning,
            self.max_depth,
            self.min_rows_per_leaf,
            self.learning_rate,
            self.min_improvement,
        )
        trees = trainer.grow(binning.pack(df, training.size), self.max_trees)
        model = to_gbt_model(
            df.sparkSession, trees, len(binning.entry_columns), estimator
        )
        return BatchScoredTrees([model], TreeScorer.of(trees, binning, boosted=True))


BOOSTING = GradientBoosting()
CANDIDATES = (LogisticBaseline(), RandomForest(), BOOSTING)


def with_score(df: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Replace the `features` array column with `score`, the predicted probability of label 1."""
    predictions_df = classifier.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    passthrough_cols = (name for name in df.columns if name != "features")
    return predictions_df.select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("score")
    )
