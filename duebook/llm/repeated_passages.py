"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A *window* is a substring of `min_bytes` bytes. The job finds the first occurrence of each window and treats all others
as duplicates. This makes every step an aggregation, so a passage shared by a third of the corpus is reduced map-side
instead of being shuffled to a single task.

The corpus is too large for one suffix array, so windows are partitioned by their *anchor* (minimizer): the fixed-length
substring with the lowest hash. Identical windows have the same anchor. Adjacent windows usually do too, and are
shuffled together as one *piece*.

1. Windows with a unique anchor are first occurrences. This step shuffles hashes rather than text.
2. The remaining pieces are deduplicated, keeping the earliest. One suffix array is then built per anchor, in which
   identical windows are adjacent.
3. If an anchor has too many distinct pieces, they are deferred and repartitioned by a longer anchor. The final anchor
   is the whole window, which guarantees termination.

Hashes only determine where bytes are compared, so collisions affect performance but never correctness.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    shiftleft,
    sort_array,
    struct,
    when,
)

from duebook.llm.arrays import SliceHashes, lengths_to_offsets, find_runs
from duebook.llm.frames import materialize, text_or_empty, unique_column_name
from duebook.llm.suffix_array import build_suffix_arrays
from duebook.llm.tasks import (
    CHUNK_BYTES,
    byte_lengths,
    coalesce_batches,
    map_batches,
    split_batches,
)

# Anchor lengths as fractions of the window size, in the order they are tried.
ANCHOR_SHARES = (0.37, 0.85)
MAX_PIECES_PER_ARRAY = 16
SORT_BATCH_BYTES = 2**20
PIECES_PER_BATCH = 20_000

# `variant` distinguishes texts that share an id. Each row represents the windows starting in [`start`, `end`).
DOCUMENT_KEY = ["doc_id", "variant"]
SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
SEGMENTS_SCHEMA = "doc_id long, variant int, start int, end int, bytes binary"
RESULT_SCHEMA = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary, kept_text string"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every UTF-8 byte of `text` covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means in a smaller `doc_id`, or at a smaller offset in the same text. Matches may overlap, never span
    documents, and are computed on the original input. All rows and columns are kept, and these are added or replaced:

    - `removed_spans`: the maximal runs of removed bytes, as `start` and exclusive `end`;
    - `kept_bytes`: exactly the remaining bytes;
    - `kept_text`: the remaining bytes decoded as text, dropping any partially removed characters.

    Null, empty and short texts have nothing removed. Duplicate rows count as one document and get the same result.
    Different texts with the same id are ordered by hash. Rows with a null id cannot be ordered and are left unchanged.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    content = text_or_empty().cast("binary")
    texts = docs.select(
        col("doc_id").cast("long"),
        F.hash(content).alias("variant"),
        content.alias("bytes"),
    )
    first_occurrences = _find_first_occurrences(
        texts.filter(isnotnull("doc_id") & (length("bytes") >= min_bytes)), min_bytes
    )

    temp_cols = id_col, variant_col, spans_col = [
        unique_column_name(docs, name) for name in ("first_id", "variant", "places")
    ]
    spans_by_doc = (
        first_occurrences.groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(array("start", "end"))))
        .toDF(*temp_cols)
    )
    joined = docs.join(
        spans_by_doc,
        (col("doc_id") == col(id_col)) & (F.hash(content) == col(variant_col)),
        "left",
    )
    full_span = array(array(lit(0), length(content)))

    @arrow_udf(RESULT_SCHEMA)
    def remove_repeats(
        contents: pa.Array, first_occurrence_spans: pa.Array
    ) -> pa.Array:
        return _remove_repeated_spans(contents, first_occurrence_spans, min_bytes)

    result = remove_repeats(
        content, when(isnull("doc_id"), full_span).otherwise(col(spans_col))
    )
    fields = {
        name: col(spans_col)[name]
        for name in ("removed_spans", "kept_bytes", "kept_text")
    }
    return joined.withColumn(spans_col, result).withColumns(fields).drop(*temp_cols)


def _find_first_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of start offsets at which windows occur for the first time."""
    anchor_lengths = [max(1, round(share * window)) for share in ANCHOR_SHARES]
    # In each step, rows with null bytes are confirmed first occurrences. Rows with bytes are deferred to the next step.
    steps = [_split_by_anchor_uniqueness(texts, window, anchor_lengths[0])]
    for anchor_length in anchor_lengths:
        pieces = _deduplicate_pieces(steps[-1], window, anchor_length)
        partitioned = pieces.repartitionByRange(
            "anchor", *SPAN_COLUMNS
        ).sortWithinPartitions("anchor", *SPAN_COLUMNS)
        steps.append(
            materialize(
                map_batches(
                    partitioned,
                    partial(_sort_suffixes_by_anchor, window=window),
                    SEGMENTS_SCHEMA,
                )
            )
        )
    resolved = [step.filter(isnull("bytes")) for step in steps] + [
        _deduplicate_pieces(steps[-1], window, window)
    ]
    return reduce(DataFrame.union, (df.select(*SPAN_COLUMNS) for df in resolved))


def _split_by_anchor_uniqueness(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Drop exact duplicate texts and split the rest into segments with unique anchors and segments that may repeat."""
    earliest = texts.groupBy(sha2("bytes", 256), "variant").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduped = texts.join(
        earliest.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    ).withColumn("start", lit(0))
    unique_spans = (
        _split_into_pieces(deduped, window, anchor_length, with_bytes=False)
        .groupBy("anchor")
        .agg(
            count("*").alias("n_pieces"),
            *(F.min(name).alias(name) for name in SPAN_COLUMNS),
        )
        .filter("n_pieces = 1")
        .select(
            *DOCUMENT_KEY,
            (shiftleft(col("start").cast("long"), 32) + col("end")).alias("place"),
        )
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("place").alias("lone"))
    )
    return materialize(
        map_batches(
            deduped.join(unique_spans, DOCUMENT_KEY, "left"),
            partial(_build_segments, window=window),
            SEGMENTS_SCHEMA,
        )
    )


def _deduplicate_pieces(
    segments: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    pieces = _split_into_pieces(
        segments.filter(isnotnull("bytes")), window, anchor_length, with_bytes=True
    )
    return (
        pieces.groupBy("anchor", "bytes")
        .agg(F.min(struct(*SPAN_COLUMNS)).alias("at"))
        .select("anchor", "at.*", "bytes")
    )


def _split_into_pieces(
    segments: DataFrame, window: int, anchor_length: int, with_bytes: bool
) -> DataFrame:
    """Return one row per run of windows that share the same occurrence of an anchor."""

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            data, offsets = _flatten_bytes(batch["bytes"])
            for hashes, positions, counts in _iter_anchor_runs(
                data, offsets, window, anchor_length
            ):
                rows = np.searchsorted(offsets, positions, "right") - 1
                starts = batch["start"].to_numpy()[rows] + positions - offsets[rows]
                columns = {
                    "anchor": hashes.view(np.int64),
                    **_build_span_columns(batch, rows, starts, starts + counts),
                }
                if with_bytes:
                    columns["bytes"] = _slice_bytes(
                        data, positions, counts + window - 1
                    )
                yield pa.record_batch(columns)

    schema = f"anchor long, {SEGMENTS_SCHEMA if with_bytes else SEGMENTS_SCHEMA.removesuffix(', bytes binary')}"
    return map_batches(
        segments.select(*DOCUMENT_KEY, "start", "bytes"), iter_pieces, schema
    )


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each piece's anchor hash, start position and window count. Only very long texts need multiple blocks."""
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[offsets[1:, None] - np.arange(1, window)] = False
    for block_start in range(0, len(data) - window + 1, CHUNK_BYTES):
        hashes = SliceHashes(
            data[block_start : block_start + CHUNK_BYTES + window - 1]
        ).sliding(anchor_length)
        # Pack the position into the low 32 bits so the sliding minimum picks the lowest hash, leftmost on ties.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, window - anchor_length + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        valid_mask = is_valid_start[block_start : block_start + len(minima)]
        starts, counts = find_runs(minima, valid_mask)
        (valid_runs,) = valid_mask[starts].nonzero()
        for chunk in np.array_split(
            valid_runs, len(valid_runs) // PIECES_PER_BATCH + 1
        ):
            yield hashes[minima[starts[chunk]].astype(np.uint32)], block_start + starts[
                chunk
            ], counts[chunk]


def _build_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's unique-anchor pieces (`lone`) into segments, and emit the gaps between them with bytes."""
    for batch in split_batches(batches, "bytes", 8 * CHUNK_BYTES):
        data, offsets = _flatten_bytes(batch["bytes"])
        row_bases = np.arange(len(batch)) << 32
        span_bases = row_bases.repeat(
            batch["lone"].value_lengths().fill_null(0).to_numpy()
        )
        packed_spans = batch["lone"].flatten().to_numpy()
        # The symmetric difference drops boundaries shared by two pieces, or by a piece and its text.
        unique_bounds = np.setxor1d(
            span_bases + (packed_spans >> 32),
            span_bases + packed_spans.astype(np.int32),
            assume_unique=True,
        )
        text_bounds = np.concatenate(
            [row_bases, row_bases + np.diff(offsets) - window + 1]
        )
        for bounds in (
            unique_bounds,
            np.setxor1d(unique_bounds, text_bounds, assume_unique=True),
        ):
            rows = bounds[0::2] >> 32
            starts = bounds[0::2].astype(np.int32)
            ends = bounds[1::2].astype(np.int32)
            if bounds is unique_bounds:
                content = pa.nulls(len(rows), pa.binary())
            else:
                content = _slice_bytes(
                    data, offsets[rows] + starts, ends - starts + window - 1
                )
            yield pa.record_batch(
                {**_build_span_columns(batch, rows, starts, ends), "bytes": content}
            )


def _sort_suffixes_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find the first occurrences for each anchor in a sorted partition, one batch at a time.

    Skewed anchors are deferred, as are the first and last anchors of a batch, which may have pieces in another batch.
    """
    for pieces in coalesce_batches(split_batches(batches, "bytes"), SORT_BATCH_BYTES):
        group_starts, group_sizes = find_runs(pieces["anchor"].to_numpy())
        is_resolvable = group_sizes <= MAX_PIECES_PER_ARRAY
        is_resolvable[[0, -1]] = False
        yield pieces.filter(~is_resolvable.repeat(group_sizes)).drop_columns("anchor")
        # Each window in a piece has the anchor at a different offset, so a single piece cannot contain duplicates.
        singletons = pieces.select(SPAN_COLUMNS).take(
            group_starts[is_resolvable & (group_sizes == 1)]
        )
        needs_dedup = is_resolvable & (group_sizes > 1)
        for resolved in (
            singletons,
            _deduplicate_windows(
                pieces.filter(needs_dedup.repeat(group_sizes)),
                group_sizes[needs_dedup],
                window,
            ),
        ):
            yield resolved.append_column("bytes", pa.nulls(len(resolved), pa.binary()))


def _deduplicate_windows(
    pieces: pa.RecordBatch, group_sizes: np.ndarray, window: int
) -> pa.RecordBatch:
    """Keep each window's first occurrence, using one suffix array per group. Each group must be in corpus order."""
    if not len(pieces):
        return pieces.select(SPAN_COLUMNS)
    data, offsets = _flatten_bytes(pieces["bytes"])
    piece_ids = np.arange(len(pieces), dtype=np.int32).repeat(np.diff(offsets))
    suffix_array = build_suffix_arrays(
        data, np.diff(offsets[lengths_to_offsets(group_sizes)])
    )
    suffix_array = suffix_array[
        suffix_array + window <= offsets[1:][piece_ids[suffix_array]]
    ]
    windows = sliding_window_view(data, window)
    differs_from_prev = np.ones(len(suffix_array), bool)
    for i in range(0, len(suffix_array) - 1, PIECES_PER_BATCH):
        neighbours = windows[suffix_array[i : i + PIECES_PER_BATCH + 1]]
        differs_from_prev[i + 1 : i + len(neighbours)] = (
            neighbours[1:] != neighbours[:-1]
        ).any(axis=1)
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(differs_from_prev))] = (
        True
    )
    positions, counts = find_runs(is_first, piece_ids)
    positions, counts = positions[is_first[positions]], counts[is_first[positions]]
    rows = piece_ids[positions]
    starts = pieces["start"].to_numpy()[rows] + positions - offsets[rows]
    return pa.record_batch(_build_span_columns(pieces, rows, starts, starts + counts))


def _remove_repeated_spans(
    contents: pa.Array, first_occurrence_spans: pa.Array, window: int
) -> pa.Array:
    results = []
    for content, first_spans in zip(
        contents, first_occurrence_spans.to_pylist(), strict=True
    ):
        content, removed, cursor = content.as_py(), [], 0
        for start, end in [*(first_spans or []), (len(content) - window + 1, None)]:
            if cursor < start:
                merged_start = (
                    removed.pop()[0] if removed and removed[-1][1] >= cursor else cursor
                )
                removed.append((merged_start, start + window - 1))
            cursor = end
        bounds = [0, *(bound for span in removed for bound in span), len(content)]
        kept_chunks = [
            content[start:end]
            for start, end in zip(bounds[0::2], bounds[1::2], strict=True)
        ]
        results.append(
            (
                removed,
                b"".join(kept_chunks),
                b"".join(
                    chunk.decode(errors="ignore").encode() for chunk in kept_chunks
                ),
            )
        )
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.array(
        results,
        pa.struct(
            {
                "removed_spans": spans_type,
                "kept_bytes": pa.binary(),
                "kept_text": pa.string(),
            }
        ),
    )


def _build_span_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    key_columns = {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY}
    return {
        **key_columns,
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    offsets = lengths_to_offsets(byte_lengths(values, row_overhead=0))
    return (
        np.frombuffer(pa.concat_arrays([values]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    content = data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
    return pa.array([content[start:end] for start, end in bounds], pa.binary())
