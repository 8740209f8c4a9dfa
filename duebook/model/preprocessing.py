"""Transform the feature table into feature vectors for the classifiers."""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat

from duebook.model.encoders import (
    OneHotEncoder,
    CategoryLabelCounts,
    Scaler,
    TargetEncoder,
)
from duebook.model.features import ALL_PREDICTORS, LABEL, Predictors
from duebook.model.sampling import assign_encoding_folds
from duebook.session import run_concurrently
from duebook.sources.scratch import materialize, stage_as_parquet

# MLlib stores per-row objects and a bootstrap count per row and tree. Above this row count, that overhead exceeds the
# cost of starting Python tasks, so trees are trained on packed rows instead.
MAX_UNPACKED_ROWS = 200_000
ROWS_PER_TASK = 20_000

# Declaring both classes saves MLlib a pass over the data, and keeps P(label = 1) defined even if a class is absent.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Preprocessing:
    """The fitted encoders for a set of predictors."""

    scaler: Scaler
    one_hot: OneHotEncoder
    target_encoder: TargetEncoder

    @classmethod
    def fit(cls, df: DataFrame, predictors: Predictors = ALL_PREDICTORS) -> Self:
        """Fit all encoders on `df`. Each encoder scans it once, so it should be staged first."""
        fit_tasks = (
            lambda: Scaler.fit(df, predictors.numeric),
            lambda: OneHotEncoder.fit(
                df, predictors.one_hot, predictors.max_categories
            ),
            lambda: TargetEncoder.fit(df, predictors.target_encoded),
        )
        return cls(*run_concurrently(df.sparkSession, fit_tasks))

    def layout(self) -> list[tuple[str, str | None]]:
        """Return (predictor, category) for each vector element. The category is None except for one-hot indicators."""
        numeric = [(name, None) for name in self.scaler.means]
        indicators = [
            (name, value)
            for name, values in self.one_hot.categories.items()
            for value in values
        ]
        return [*numeric, *indicators, (self.target_encoder.column, None)]

    def transform(self, df: DataFrame, row_id: str = "id_cxc") -> DataFrame:
        """Add `features`, an array of non-null doubles in `layout` order."""
        return self.assemble(self.target_encoder.transform(df, row_id))

    def assemble(self, encoded: DataFrame) -> DataFrame:
        """Like `transform`, for rows that already have their target encoding in the column `encoded`."""
        inputs = self.inputs()
        return (
            encoded.withColumns(inputs)
            .withColumn("features", self.vector())
            .drop(*inputs)
        )

    def inputs(self) -> dict[str, Column]:
        """Return the feature vector's input columns: scaled numeric values, category indices and `encoded`."""
        return {
            **self.scaler.columns(),
            **self.one_hot.positions(),
            "encoded": col("encoded"),
        }

    def input_categories(self) -> dict[str, int | None]:
        """Map each of the `inputs` to its number of one-hot categories, or None if it is numeric."""
        cardinalities = map(len, self.one_hot.categories.values())
        return dict.fromkeys(self.inputs()) | dict(
            zip(self.one_hot.positions(), cardinalities)
        )

    def vector(self) -> Column:
        """Build the array of doubles in `layout` order. Requires the `inputs` columns."""
        indicators = (self.one_hot.indicators(name) for name in self.one_hot.categories)
        return concat(array(*self.scaler.columns()), *indicators, array("encoded"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.scaler.save(spark, f"{path}/scaler.json")
        self.one_hot.save(spark, f"{path}/one_hot.json")
        self.target_encoder.save(spark, f"{path}/target_encoder")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            Scaler.load(spark, f"{path}/scaler.json"),
            OneHotEncoder.load(spark, f"{path}/one_hot.json"),
            TargetEncoder.load(spark, f"{path}/target_encoder"),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (id, `label` and inputs) with their fitted preprocessing. Reusable across classifiers.

    `labels` contains only the ids and labels, so it is cheaper to read.
    """

    preprocessing: Preprocessing
    inputs: DataFrame
    labels: DataFrame
    size: int
    has_both_labels: bool
    is_large: bool

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        predictors: Predictors = ALL_PREDICTORS,
        *,
        out_of_fold: bool = True,
    ) -> Self:
        """Fit the preprocessing on `df` only and transform it, using out-of-fold target encoding by default.

        MLlib seeds its sampling by position, so a small set is partitioned and sorted by id, then checkpointed.
        This makes training reproducible, even after executor loss.
        """
        scaler, one_hot, label_counts = run_concurrently(
            df.sparkSession,
            [
                lambda: Scaler.fit(df, predictors.numeric),
                lambda: OneHotEncoder.fit(
                    df, predictors.one_hot, predictors.max_categories
                ),
                lambda: CategoryLabelCounts.count(
                    df,
                    predictors.target_encoded,
                    assign_encoding_folds(df) if out_of_fold else None,
                ),
            ],
        )
        preprocessing = Preprocessing(scaler, one_hot, TargetEncoder.of(label_counts))
        encoded = (
            label_counts.encode_out_of_fold()
            if out_of_fold
            else preprocessing.target_encoder.transform(df)
        )
        columns = preprocessing.inputs()
        label = col(LABEL).cast("double").alias("label")
        inputs = encoded.withColumns(columns).select("id_cxc", label, *columns)
        labels = df.select("id_cxc", label)
        n_rows = label_counts.n_rows
        is_large = label_counts.n_rows > MAX_UNPACKED_ROWS
        if not is_large:
            inputs = materialize(
                repartition_and_sort_by_id(inputs, n_rows, ROWS_PER_TASK)
            )
            labels = inputs.select(*labels.columns)
        return cls(
            preprocessing,
            inputs,
            labels,
            n_rows,
            0 < label_counts.n_paid < n_rows,
            is_large,
        )

    def stored(self) -> Self:
        """Return this set with its inputs staged as Parquet if large, to avoid re-encoding them for each classifier."""
        return (
            replace(self, inputs=stage_as_parquet(self.inputs))
            if self.is_large
            else self
        )

    @property
    def vectors(self) -> DataFrame:
        """The rows in MLlib's input format. Vectors are never stored, as they are several times wider than `inputs`."""
        label = col("label").alias("label", metadata=BINARY_LABEL_METADATA)
        return self.inputs.select(
            "id_cxc",
            label,
            array_to_vector(self.preprocessing.vector()).alias("features"),
        )


def repartition_and_sort_by_id(
    df: DataFrame, n_rows: int, rows_per_task: int
) -> DataFrame:
    """Hash-partition by id and sort within partitions, so that training produces the same trees on any cluster."""
    return df.repartition(
        max(1, math.ceil(n_rows / rows_per_task)), "id_cxc"
    ).sortWithinPartitions("id_cxc")
