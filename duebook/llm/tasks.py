"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from duebook.llm.arrays import lengths_to_offsets
from duebook.llm.text import decode_texts
from duebook.shipping import ship_package

# Intermediate arrays use tens of bytes per byte of text. At this chunk size they roughly fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with this package shipped to the executors."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_memory_cleanup(func(batches)), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow` with this package shipped to the executors. The caller must bound the group sizes."""
    prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in chunks that never split a text."""
    prepare_session(spark)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(decode_texts(texts[chunk]))
                for chunk in iter_chunk_slices(byte_lengths(texts))
            ]
        )

    return text_udf(col("text").cast("string"))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, or a single oversized row."""
    for batch in batches:
        for chunk in iter_chunk_slices(byte_lengths(batch[column]), max_bytes):
            yield batch[chunk]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `min_bytes`. The last batch may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def iter_chunk_slices(
    lengths: np.ndarray, max_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose lengths sum to at most `max_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(
    values: pa.Array | pa.ChunkedArray, row_overhead: int = 128
) -> np.ndarray:
    """Return the byte length of each value plus a fixed per-row overhead."""
    return (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_overhead
    )


def _with_memory_cleanup[T](results: Iterable[T]) -> Iterator[T]:
    """Release unused memory when a task ends. Workers are reused, and Arrow's default pool would retain it."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield from results
    pa.system_memory_pool().release_unused()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package and, unless already configured, cap the Arrow batch size, since batches are held off-heap."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    ship_package(spark)
