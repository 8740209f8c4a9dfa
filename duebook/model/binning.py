"""Feature binning for tree training: rows are encoded as compact bin codes, in blocks that stay on the executors."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duebook.shipping import ship_package
from duebook.sources.scratch import materialize

# A block's intermediate arrays should roughly fit in the CPU cache.
BLOCK_ROWS = 125_000
# Below MIN_ROWS_PER_TASK, task startup costs more than a pass over the task's rows.
MIN_ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 10_000_000

# Sampling is only used for the bin edges. As in MLlib, the sample size is max(bins**2, MIN_EDGE_SAMPLE).
MIN_EDGE_SAMPLE = 10_000

# One array of bin codes per feature.
type Codes = np.ndarray | Sequence[np.ndarray]


class TrainingBlock(NamedTuple):
    """A block of training rows. `codes` has one array per feature, and `key` seeds random sampling from the block."""

    key: int
    codes: np.ndarray
    labels: np.ndarray
    set_aside: np.ndarray


class Split(NamedTuple):
    """Rows go right if feature vector element `entry` > `threshold`, i.e. their `column` code is in [`low`, `high`]."""

    entry: int
    threshold: float
    column: int
    low: int
    high: int

    def goes_right(self, codes: Codes) -> np.ndarray:
        column_codes = codes[self.column]
        return (
            column_codes == self.low
            if self.low == self.high
            else column_codes >= self.low
        )


@dataclass(frozen=True)
class Binning:
    """Encodes numeric values by bin index and categories by position, so a column's one-hot indicators share one code.

    `columns` maps each input column, in feature vector order, to its bin edges or its number of categories.
    A histogram has one cell per code of each column.
    """

    columns: dict[str, np.ndarray | int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_rows: int,
        cardinalities: dict[str, int | None],
        bins: int,
        seed: int,
    ) -> Self:
        """Fit bin edges for the numeric columns (cardinality None). `n_rows` is the approximate row count of `df`."""
        numeric_cols = [name for name, count in cardinalities.items() if count is None]
        sample_filter = f"pmod(xxhash64('edges', {seed}, id_cxc), {n_rows}) < {max(bins**2, MIN_EDGE_SAMPLE)}"
        sample = df.filter(sample_filter).select(*numeric_cols).toArrow()
        return cls(
            cardinalities
            | {name: _edges(sample[name].to_numpy(), bins) for name in numeric_cols}
        )

    @cached_property
    def cells(self) -> list[slice]:
        """The histogram slice for each column."""
        widths = (
            1 + (spec if isinstance(spec, int) else len(spec))
            for spec in self.columns.values()
        )
        return [slice(*bounds) for bounds in pairwise(accumulate(widths, initial=0))]

    @cached_property
    def entry_columns(self) -> np.ndarray:
        """The input column index for each element of the feature vector."""
        widths = [
            spec if isinstance(spec, int) else 1 for spec in self.columns.values()
        ]
        return np.repeat(np.arange(len(widths)), widths)

    @cached_property
    def splits(self) -> list[Split]:
        """All candidate splits for a tree node."""
        splits = []
        for column, spec in enumerate(self.columns.values()):
            entry = int(np.searchsorted(self.entry_columns, column))
            if isinstance(spec, int):
                splits += [
                    Split(entry + index, 0.5, column, index + 1, index + 1)
                    for index in range(spec)
                ]
            else:
                splits += [
                    Split(entry, edge, column, low, len(spec))
                    for low, edge in enumerate(spec.tolist(), 1)
                ]
        return splits

    @cached_property
    def split_entries(self) -> np.ndarray:
        return np.array([split.entry for split in self.splits], dtype=int)

    @cached_property
    def _right_cells(self) -> np.ndarray:
        bounds = [
            [self.cells[split.column].start + i for i in (split.low - 1, split.high)]
            for split in self.splits
        ]
        return np.array(bounds, dtype=int).reshape(-1, 2).T

    def right(self, histogram: np.ndarray) -> np.ndarray:
        """Return the histogram totals for the right child of each candidate in `splits`."""
        cumulative, (lower, upper) = histogram.cumsum(axis=-1), self._right_cells
        return cumulative.take(upper, axis=-1) - cumulative.take(lower, axis=-1)

    def whole(self, histogram: np.ndarray) -> np.ndarray:
        """Return the histogram totals over all rows by summing the first column's cells."""
        return histogram[..., self.cells[0]].sum(axis=-1)

    def pack(
        self, df: DataFrame, n_rows: int, min_rows_per_task: int = MIN_ROWS_PER_TASK
    ) -> RDD[TrainingBlock]:
        """Encode all `n_rows` rows of `df` as blocks, in about one partition per core to keep passes cheap.

        `df` must have `label` and `set_aside` columns.
        """
        spark = df.sparkSession
        dtype = np.min_scalar_type(
            max(span.stop - span.start for span in self.cells) - 1
        )
        columns = self.columns
        n_columns = len(self.columns)
        ship_package(spark)

        def encode_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _batches_to_tables(batches):
                codes = np.empty((n_columns, len(table)), dtype)
                labels, is_validation, *features = to_feature_major(
                    table["values"].combine_chunks()
                )
                for column_codes, spec, values in zip(
                    codes, columns.values(), features
                ):
                    column_codes[:] = (
                        values
                        if isinstance(spec, int)
                        else np.searchsorted(spec, values)
                    )
                arrays = codes, labels.astype(np.int8), is_validation.astype(bool)
                fields = [
                    table["id_cxc"][0].as_py(),
                    *(array.tobytes() for array in arrays),
                ]
                yield pa.record_batch(
                    [[field] for field in fields], names=TrainingBlock._fields
                )

        def decode_block(row: tuple) -> TrainingBlock:
            key, code_bytes, labels, is_validation, _ = row
            codes = np.frombuffer(code_bytes, dtype).reshape(n_columns, -1)
            return TrainingBlock(
                key % 2**64,
                codes,
                np.frombuffer(labels, np.int8),
                np.frombuffer(is_validation, bool),
            )

        input_df = df.select(
            "id_cxc",
            as_array(map(col, ["label", "set_aside", *columns])).alias("values"),
        )
        blocks_df = input_df.mapInArrow(
            encode_blocks, "key long, codes binary, labels binary, set_aside binary"
        )
        cores = spark.sparkContext.defaultParallelism
        n_tasks = min(
            math.ceil(n_rows / min_rows_per_task),
            cores * math.ceil(n_rows / cores / MAX_ROWS_PER_TASK),
        )
        # Every pass waits for its slowest task, so distribute each partition's blocks round-robin to avoid skew.
        task_id = expr(
            f"int((spark_partition_id() + monotonically_increasing_id() % {2**33}) % {n_tasks})"
        )
        return materialize(
            blocks_df.withColumn("task", task_id).repartitionById(n_tasks, "task")
        ).rdd.map(decode_block)


class FeatureBundles:
    """Packs adjacent low-cardinality columns into one byte so they are scanned and aggregated together."""

    def __init__(self, binning: Binning):
        self._shapes: list[list[int]] = []
        for width in (span.stop - span.start for span in binning.cells):
            if self._shapes and math.prod(self._shapes[-1]) * width < 2**7:
                self._shapes[-1].append(width)
            else:
                self._shapes.append([width])
        self.cells = [
            slice(*bounds)
            for bounds in pairwise(accumulate(map(math.prod, self._shapes), initial=0))
        ]
        self.of_column = np.repeat(
            np.arange(len(self._shapes)), list(map(len, self._shapes))
        )

    def lines(self, codes: Codes) -> list[np.ndarray]:
        """Combine per-column codes into one array of joint codes per bundle."""
        columns = iter(codes)
        return [
            np.ravel_multi_index([next(columns) for _ in shape], shape).astype(
                np.min_scalar_type(math.prod(shape) - 1)
            )
            for shape in self._shapes
        ]

    def codes(self, bundles: list[np.ndarray]) -> Codes:
        """Unpack joint codes into per-column codes. This is the inverse of `lines`."""
        codes = []
        for joint_codes, shape in zip(bundles, self._shapes):
            for axis in range(1, len(shape)):
                stride = math.prod(shape[axis:])
                codes.append(joint_codes // stride)
                joint_codes = joint_codes - codes[-1] * stride
            codes.append(joint_codes)
        return codes

    def by_column(self, histogram: np.ndarray) -> np.ndarray:
        """Marginalize a per-bundle histogram into a per-column histogram."""
        marginals = []
        for span, shape in zip(self.cells, self._shapes):
            joint = histogram[..., span].reshape(*histogram.shape[:-1], *shape)
            axes = range(-len(shape), 0)
            marginals += [
                joint.sum(axis=tuple(other for other in axes if other != axis))
                for axis in axes
            ]
        return np.concatenate(marginals, axis=-1)


def as_array(columns: Iterable[Column]) -> Column:
    """Combine numeric columns into an array of doubles, which Spark sends to Python faster than separate columns."""
    return F.array(*(column.cast("double") for column in columns))


def to_feature_major(arrays: pa.ListArray) -> np.ndarray:
    """Convert `as_array` values to a contiguous matrix of shape (n_columns, n_rows)."""
    return np.ascontiguousarray(
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1).T
    )


def _batches_to_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return edges for at most `bins` roughly equal-frequency bins, at midpoints between adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edges = []
    for midpoint, (cum_count, next_cum_count) in zip(
        midpoints, pairwise(counts.cumsum().tolist())
    ):
        target_count = (len(edges) + 1) * len(sample) / bins
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            edges.append(midpoint)
    return np.array(edges)
