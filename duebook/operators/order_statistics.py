"""Compute order statistics by iterative histogram refinement, without a global sort.

The first pass counts rows in coarse buckets to locate the bucket containing each rank. Later passes split only those
buckets, until a single value remains. Only counts are shuffled and collected, a few thousand per rank regardless of
the row count, and heavily duplicated values add no cost.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SPLITS_PER_PASS = 4096

type Value = int | float


class ValueRange(NamedTuple):
    """A bucket of `size` rows in a group, with values from `low` to `high`. Both bounds occur in the data."""

    group: int
    low: Value
    high: Value
    size: int


@dataclass
class _RankSearch:
    """Search state for one rank: the target value is at the zero-based `position` within `span`."""

    position: int
    span: ValueRange

    def narrow(self, spans: Sequence[ValueRange]) -> None:
        current = self.span
        buckets = [
            span
            for span in spans
            if span.group == current.group and current.low <= span.low <= current.high
        ]
        cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
        index = bisect_right(cumulative_counts, self.position)
        self.span = buckets[index]
        self.position -= cumulative_counts[index] - self.span.size


class OrderStatisticFinder:
    """Finds order statistics in rows with non-null `grp` (integer), `value` (bigint or double) and `weight` columns.

    `coarse_bucket_expr` is a SQL expression that is non-decreasing in `value` and has at most a few thousand distinct
    values. `whole` holds the size, minimum and maximum of each group.
    """

    def __init__(self, values: DataFrame, coarse_bucket_expr: str):
        self._values = values
        self._coarse = _count_spans(values, coarse_bucket_expr)
        self.whole: dict[int, ValueRange] = {}
        for span in self._coarse:
            group_span = self.whole.get(span.group, span._replace(size=0))
            self.whole[span.group] = group_span._replace(
                high=span.high, size=group_span.size + span.size
            )

    def at(
        self, positions: Mapping[int, Sequence[int]], rank_error: float = 0
    ) -> dict[int, list[Value]]:
        """Return the values at the given zero-based positions in each group's sort order.

        A positive `rank_error` saves passes by allowing each rank to be off by that fraction of the group's size.
        """
        searches = [
            _RankSearch(position, self.whole[group])
            for group in positions
            for position in positions[group]
        ]
        pending, spans = searches, self._coarse
        while pending:
            for search in pending:
                search.narrow(spans)
            pending = [
                search
                for search in pending
                if not self._is_narrow(search.span, rank_error)
            ]
            if pending:
                spans = self._split(sorted({search.span for search in pending}))
        return {
            group: [
                search.span.low for search in searches if search.span.group == group
            ]
            for group in positions
        }

    def _is_narrow(self, span: ValueRange, rank_error: float) -> bool:
        return (
            span.low == span.high
            or span.size <= rank_error * self.whole[span.group].size
        )

    def _split(self, spans: Sequence[ValueRange]) -> list[ValueRange]:
        group_branches = (
            f"WHEN {group} THEN CASE {' '.join(map(_bucket_case_branch, group_spans))} END"
            for group, group_spans in groupby(spans, key=lambda span: span.group)
        )
        bucket_expr = f"CASE grp {' '.join(group_branches)} END"
        # `explode` drops rows outside the spans. A filter would re-evaluate `value` for every comparison.
        return _count_spans(
            self._values.selectExpr("*", f"explode({bucket_expr}) AS part"), "part"
        )


def _bucket_case_branch(span: ValueRange) -> str:
    """Build the CASE branch that splits a span into equal-width buckets, or one per value if it has few rows."""
    low = _sql_literal(span.low)
    high = _sql_literal(span.high)
    bucket = (
        f"floor((value - {low}) / ({high} - {low}) * {SPLITS_PER_PASS})"
        if span.size > SPLITS_PER_PASS
        else "value"
    )
    return f"WHEN value >= {low} AND value <= {high} THEN array(array({low}, {bucket}))"


def _count_spans(values: DataFrame, value_range: str) -> list[ValueRange]:
    spans = values.groupBy("grp", expr(value_range)).agg(
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("sum(weight) AS size"),
    )
    return sorted(
        ValueRange(*row) for row in spans.select("grp", "low", "high", "size").collect()
    )


def _sql_literal(value: Value) -> str:
    return f"{value!r}D" if isinstance(value, float) else f"{value}L"
