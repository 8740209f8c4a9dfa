"""Additive counts and sums that can be rolled up or updated incrementally without rescanning the source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


class AdditiveAggregates:
    """A named set of additive SQL aggregates. Ratios and means are derived from them afterwards."""

    def __init__(self, **aggregates: str):
        self._aggregates = aggregates

    @property
    def names(self) -> list[str]:
        return list(self._aggregates)

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that compute totals from source rows."""
        return [expr(f"{sql} AS {name}") for name, sql in self._aggregates.items()]

    def of(self, df: DataFrame, group_by: Sequence[Column | str] = ()) -> DataFrame:
        """Compute the totals for each group in `df`."""
        return df.groupBy(*group_by).agg(*self.aggregates())

    def sums(self) -> list[Column]:
        """Return the aggregate expressions that sum pre-aggregated totals."""
        return [expr(f"sum({name}) AS {name}") for name in self._aggregates]

    def roll_up(
        self, totals: DataFrame, group_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Roll up pre-aggregated totals to a coarser grain."""
        return totals.groupBy(*group_by).agg(*self.sums())


def unpivot_dimensions(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    value_column: str,
    value_type: str = "string",
) -> DataFrame:
    """Unpivot `columns` into `name_column` and `value_column`, keeping all original columns.

    Grouping the result by the two new columns gives several breakdowns in one aggregation.
    """
    stack_args = ", ".join(
        f"'{column}', cast({column} AS {value_type})" for column in columns
    )
    return df.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS ({name_column}, {value_column})"
    )
