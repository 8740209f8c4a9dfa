"""Feature encoders: standard scaling, one-hot encoding and target encoding.

Each is fitted on training data, can be saved to a new path and reloaded, and can then be applied to any rows.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    when,
)

from duebook.model.features import LABEL, Predictors
from duebook.model.sampling import assign_encoding_folds
from duebook.operators.lookup import join_group_values
from duebook.operators.totals import AdditiveAggregates, unpivot_dimensions
from duebook.sources.files import HadoopPath
from duebook.sources.scratch import materialize

FOLD_COLUMN = "encoding_fold"
OUTCOME_TOTALS = AdditiveAggregates(n_rows="count(*)", n_paid=f"sum({LABEL})")


class _JsonPersistable:
    """JSON save/load mixin for encoders whose fields are small, JSON-serializable values."""

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopPath(spark, path).create_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**HadoopPath(spark, path).read_json())


@dataclass(frozen=True)
class Scaler(_JsonPersistable):
    """Standardizes numeric columns by their training mean and population standard deviation. Nulls are mean-imputed."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        moments = df.selectExpr(
            *(f"array(avg(double({name})), stddev_pop({name}))" for name in columns)
        ).first()
        return cls(
            means={name: mean or 0.0 for name, (mean, _) in zip(columns, moments)},
            deviations={
                name: stddev or 1.0 for name, (_, stddev) in zip(columns, moments)
            },
        )

    def columns(self) -> dict[str, Column]:
        """Return a non-null z-score expression for each column, keyed by `<name>_z`."""
        return {
            f"{name}_z": expr(
                f"coalesce((double({name}) - {mean!r}D) / {self.deviations[name]!r}D, 0D)"
            )
            for name, mean in self.means.items()
        }


@dataclass(frozen=True)
class OneHotEncoder(_JsonPersistable):
    """One-hot encodes categories, sorted as strings by code point with null last. Unseen values encode as all zeros."""

    categories: dict[str, list[str | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_categories: int = Predictors.max_categories,
    ) -> Self:
        """Collect each column's categories. Raise `ValueError` if there are more than `max_categories` in total."""
        pairs_df = unpivot_dimensions(
            df.select(*columns).distinct(), columns, "name", "category"
        ).select("name", "category")
        observed = (
            pairs_df.distinct()
            .orderBy(asc_nulls_last("category"))
            .take(max_categories + 1)
        )
        if len(observed) > max_categories:
            raise ValueError(
                f"{', '.join(columns)} have more than {max_categories} categories"
            )
        return cls(
            {
                column: [category for name, category in observed if name == column]
                for column in columns
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a one-hot integer array column, `<name>_hot`, for each input column."""
        positions = self.positions()
        one_hot_cols = {
            f"{name}_hot": self.indicators(name).cast("array<int>")
            for name in self.categories
        }
        return df.withColumns(positions).withColumns(one_hot_cols).drop(*positions)

    def positions(self) -> dict[str, Column]:
        """Return an expression for each column's 1-based category index, which is 0 for unseen values."""
        return {f"{name}_position": self._position(name) for name in self.categories}

    def indicators(self, name: str) -> Column:
        """Return a column's one-hot array. Requires the `positions` columns. Index 0 (unseen) is sliced off."""
        size = len(self.categories[name])
        position = f"int({name}_position)"
        padded_one_hot = f"concat(array_repeat(0D, {position}), array(1D), array_repeat(0D, {size} - {position}))"
        return expr(f"slice({padded_one_hot}, 2, {size})")

    def _position(self, name: str) -> Column:
        categories = self.categories[name]
        vocabulary = lit(
            [category for category in categories if category is not None]
        ).cast("array<string>")
        null_position = len(categories) if None in categories else 0
        return coalesce(
            array_position(vocabulary, expr(f"string({name})")), lit(null_position)
        )


@dataclass(frozen=True)
class CategoryLabelCounts:
    """Total and paid counts of the training `rows`, grouped by `column` and fold.

    This single aggregation provides the training set size, the target encoder and the out-of-fold encoding.
    """

    rows: DataFrame
    column: str
    counts: DataFrame
    folds: list[Row]

    @classmethod
    def count(cls, df: DataFrame, column: str, fold: Column | None = None) -> Self:
        """Aggregate label counts by category and fold. If `fold` is omitted, all rows share one fold."""
        with_fold_df = df.withColumn(FOLD_COLUMN, lit(1) if fold is None else fold)
        counts_df = materialize(OUTCOME_TOTALS.of(with_fold_df, [column, FOLD_COLUMN]))
        return cls(
            with_fold_df,
            column,
            counts_df,
            OUTCOME_TOTALS.roll_up(counts_df, [FOLD_COLUMN]).collect(),
        )

    @property
    def n_rows(self) -> int:
        return sum(fold.n_rows for fold in self.folds)

    @property
    def n_paid(self) -> int:
        return sum(fold.n_paid for fold in self.folds)

    def by_category(self) -> DataFrame:
        return (
            materialize(OUTCOME_TOTALS.roll_up(self.counts, [self.column]))
            if len(self.folds) > 1
            else self.counts
        )

    def encode_out_of_fold(self) -> DataFrame:
        """Return the rows with `encoded` computed from the other folds only, to prevent target leakage.

        Out-of-fold counts are the totals minus the current fold's counts.
        """
        priors = (
            when(
                col(FOLD_COLUMN) == fold_id,
                (self.n_paid - n_paid) / (self.n_rows - n_rows),
            )
            for fold_id, n_rows, n_paid in self.folds
            if n_rows < self.n_rows
        )
        out_of_fold_df = self.counts.withColumns(
            {
                "other_rows": expr(
                    f"sum(n_rows) OVER (PARTITION BY {self.column}) - n_rows"
                ),
                "other_paid": expr(
                    f"sum(n_paid) OVER (PARTITION BY {self.column}) - n_paid"
                ),
                "prior": coalesce(*priors, lit(None).cast("double")),
            }
        )
        lookup_df = out_of_fold_df.select(
            self.column,
            FOLD_COLUMN,
            "n_rows",
            _smoothed_rate("other_rows", "other_paid"),
        )
        return join_group_values(
            self.rows, lookup_df, [self.column, FOLD_COLUMN], size="n_rows"
        ).drop("n_rows")


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its paid rate, with stronger shrinkage towards the overall rate for rarer categories.

    `table` has one row per category with its `n_rows` and `encoded` value. It stays distributed, so there is no limit
    on cardinality.
    """

    column: str
    table: DataFrame
    overall_rate: float | None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Self:
        return cls.of(CategoryLabelCounts.count(df, column))

    @classmethod
    def of(cls, label_counts: CategoryLabelCounts) -> Self:
        """Build an encoder from `label_counts`, aggregated across all folds."""
        overall_rate = (
            label_counts.n_paid / label_counts.n_rows if label_counts.n_rows else None
        )
        totals_df = label_counts.by_category().withColumn(
            "prior", lit(overall_rate).cast("double")
        )
        lookup_df = totals_df.select(
            label_counts.column, "n_rows", _smoothed_rate("n_rows", "n_paid")
        )
        return cls(label_counts.column, lookup_df, overall_rate)

    def transform(self, df: DataFrame, row_id: str = "id_cxc") -> DataFrame:
        """Add the `encoded` column. Categories unseen in training fall back to the overall rate."""
        joined_df = join_group_values(df, self.table, [self.column], row_id=row_id)
        return joined_df.withColumn(
            "encoded", coalesce("encoded", lit(self.overall_rate))
        ).drop("n_rows")

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.parquet(f"{path}/table")
        HadoopPath(spark, f"{path}/encoder.json").create_json(
            {"column": self.column, "overall_rate": self.overall_rate}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            table=spark.read.parquet(f"{path}/table"),
            **HadoopPath(spark, f"{path}/encoder.json").read_json(),
        )


def encode_out_of_fold(
    df: DataFrame, column: str, fold_col: str = FOLD_COLUMN
) -> DataFrame:
    """Assign training rows to folds in `fold_col`, and add their out-of-fold target encoding as `encoded`."""
    return (
        CategoryLabelCounts.count(df, column, assign_encoding_folds(df))
        .encode_out_of_fold()
        .withColumnRenamed(FOLD_COLUMN, fold_col)
    )


def _smoothed_rate(n_rows_col: str, n_paid_col: str) -> Column:
    """Apply empirical Bayes shrinkage to a category's rate, towards the `prior` column (Micci-Barreca, 2001)."""
    rate = f"try_divide({n_paid_col}, {n_rows_col})"
    scaled_variance = f"{n_rows_col} * prior * (1 - prior)"
    weight = f"try_divide({scaled_variance}, {scaled_variance} + {rate} * (1 - {rate}))"
    return expr(
        f"coalesce({weight} * {rate} + (1 - {weight}) * prior, prior) AS encoded"
    )
