"""Detect test set contamination in training documents with per-passage BM25 retrieval and an n-gram overlap check.

BM25 can miss an excerpt that is only a small part of its item, so long n-grams are also looked up by exact match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    pmod,
    regexp_extract,
    substr,
    trim,
    when,
    xxhash64,
)

from duebook.llm.arrays import SliceHashes, lengths_to_offsets, concat_ranges, find_runs
from duebook.llm.bm25 import FULL_SCORE, Bm25Index, CollectionStats
from duebook.llm.frames import materialize, text_or_empty, unique_column_name
from duebook.llm.tasks import (
    byte_lengths,
    iter_chunk_slices,
    map_batches,
    split_batches,
)
from duebook.llm.text import TextBatch, decode_texts

LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, bm25_share double, question_overlap double, answer_overlap double"
ENTRIES_SCHEMA = (
    "item_id long, n_bytes long, question_words long, entries array<array<long>>"
)
SEARCH_BATCH_SIZE = 1_000
FILTER_SLOTS_PER_NGRAM = 8


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for leak detection. Words are lowercased alphanumeric sequences.

    Items are indexed in entries of up to `entry_words` words. Passages are twice as long and overlap by half, so a
    copied entry always fits in one. An entry is retrieved if a passage reaches `min_bm25_share` of its full score.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length `phrase_words` that
    also occur in the document near that passage. An item has leaked if both overlaps, or the overall overlap, reach
    `min_overlap`. Regardless of its length, it has also leaked if the document contains `min_run_words` consecutive
    words from it. Items shorter than `min_item_words` words are skipped because they could match by chance.
    """

    entry_words: int = 64
    min_bm25_share: float = 0.5
    phrase_words: int = 4
    min_overlap: float = 0.6
    min_item_words: int = 6
    min_run_words: int = 13


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split (item_id, text) into `question` and `answer` (text after the last question mark, or the last sentence)."""
    text = trim(text_or_empty())
    prefix = regexp_extract(text, r"(?s)^(.*\?)\s+\S", 1)
    question = when(prefix != "", prefix).otherwise(
        regexp_extract(text, r"(?s)^(.*[.!](?=\s+\S)|.*)", 1)
    )
    return items.select(
        "item_id",
        question.alias("question"),
        substr(text, length(question) + 1).alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return one row per document and leaked item from `items` (item_id, question, answer).

    The index is broadcast to avoid shuffling the documents. Items are sized first, then hash-partitioned into index
    shards of about `max_index_bytes` of text, each requiring one pass over the documents. Document frequencies and the
    mean entry length are computed over all items, so the result does not depend on the number of shards.

    A null question or answer is treated as empty, with an overlap of 1. Duplicate rows in either table count once.
    Null ids are preserved, and `text_hash` distinguishes different texts with the same id.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        _text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    )
    items = (
        items.selectExpr("bigint(item_id)", "string(question)", "string(answer)")
        .fillna("")
        .distinct()
    )
    items = materialize(
        map_batches(items, partial(_split_into_entries, rule=rule), ENTRIES_SCHEMA)
    )
    total_bytes, n_entries, n_words = items.selectExpr(
        "sum(n_bytes)", "sum(size(entries))", "sum(size(flatten(entries)))"
    ).first()
    if not n_entries:
        return docs.sparkSession.createDataFrame([], LEAKS_SCHEMA)
    n_shards = math.ceil(total_bytes / max_index_bytes)
    items = items.withColumn("shard", pmod(xxhash64("*"), lit(n_shards)))
    entries = items.select("shard", explode("entries").alias("entry"))
    postings = entries.select("shard", explode(array_distinct("entry")).alias("word"))
    term_stats = postings.groupBy("word").agg(
        count("*").alias("n_listed"), collect_set("shard").alias("shards")
    )
    term_stats = materialize(term_stats)

    def build_index(shard: int) -> _IndexedItems:
        shard_terms = (
            term_stats.filter(array_contains("shards", shard)).drop("shards").toArrow()
        )
        doc_freqs = shard_terms["n_listed"].to_numpy()[
            shard_terms["word"].to_numpy().view(np.uint64).argsort()
        ]
        global_stats = CollectionStats(n_entries, n_words / n_entries, doc_freqs)
        return _IndexedItems(
            items.filter(col("shard") == shard).toArrow(), global_stats, rule
        )

    hits = reduce(
        DataFrame.union,
        (_search_leaks(texts, build_index(shard)) for shard in range(n_shards)),
    )
    return hits.groupBy(*hits.columns[:3]).agg(
        *(F.max(name).alias(name) for name in hits.columns[3:])
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving all other rows unchanged."""
    id_col, hash_col = (
        unique_column_name(docs, name) for name in ("leaked_id", "leaked_hash")
    )
    leaked = materialize(
        find_leaks(docs, items, rule).select("doc_id", "text_hash").distinct()
    ).toDF(id_col, hash_col)
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        _text_hash() == col(hash_col)
    )
    return docs.join(leaked, join_condition, "left_anti")


class _NgramIndex:
    """An index from the hash of each `width`-word n-gram in an item to the entry where it starts."""

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, entries: np.ndarray, width: int
    ):
        self.width = width
        starts, hashes = self._runs(words, lengths)
        order = np.lexsort((entries[starts], hashes))
        distinct = order[find_runs(hashes[order], entries[starts[order]])[0]]
        self.hashes = hashes[distinct]
        self.entries = entries[starts[distinct]]
        # Prefilter on the leading hash bits so that most document n-grams skip the binary search.
        bits = (FILTER_SLOTS_PER_NGRAM * len(distinct) + 1).bit_length()
        self.shift = 64 - bits
        self.occupied = np.zeros(2**bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def find(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and entry of each matching n-gram in concatenated texts of the given lengths."""
        starts, hashes = self._runs(words, lengths)
        (candidates,) = self.occupied[hashes >> self.shift].nonzero()
        left, right = (
            np.searchsorted(self.hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        return (
            starts[candidates].repeat(right - left),
            self.entries[concat_ranges(left, right - left)],
        )

    def _runs(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = concat_ranges(
            lengths_to_offsets(lengths)[:-1], np.maximum(lengths - self.width + 1, 0)
        )
        return starts, SliceHashes(words).sliding(self.width)[starts]


class _IndexedItems:
    """The word hashes of one shard of items, with their BM25 and n-gram indexes."""

    def __init__(self, items: pa.Table, global_stats: CollectionStats, rule: LeakRule):
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        chunks = pc.list_flatten(items["entries"])
        n_entries = pc.list_value_length(items["entries"]).to_numpy()
        self.words = pc.list_flatten(chunks).to_numpy().view(np.uint64)
        sizes = pc.list_value_length(chunks).to_numpy()
        offsets = lengths_to_offsets(sizes)[lengths_to_offsets(n_entries)]
        self.field_offsets = offsets.repeat(2)[:-1]
        self.field_offsets[1::2] += items["question_words"].to_numpy()

        entries = np.arange(len(chunks)).repeat(sizes)
        self.item_of = np.arange(len(items)).repeat(n_entries)
        self.index = (
            Bm25Index(entries, self.words, global_stats) if len(entries) else None
        )
        self.verbatim = _NgramIndex(
            self.words, np.diff(offsets), entries, rule.min_run_words
        )

    def leaks(
        self, texts: list[str]
    ) -> Iterator[tuple[int, int | None, float, float, float]]:
        """Yield (row, item id, normalized BM25 score, question overlap, answer overlap) for each passage match."""
        words = TextBatch(texts).words()
        stride = self.rule.entry_words
        offsets = lengths_to_offsets(words.per_row)
        n_passages = np.maximum((words.per_row - 1) // stride, 1)
        rows = np.arange(len(texts)).repeat(n_passages)
        starts = offsets[rows] + concat_ranges(0, n_passages) * stride
        lengths = np.minimum(offsets[rows + 1] - starts, 2 * stride)
        terms = self.index.terms_of(words.hashes)
        scores = {
            (passage, entry): score
            for passage, entry, score in self._retrieve(terms, starts, lengths)
        }
        ngram_starts, ngram_entries = self.verbatim.find(words.hashes, words.per_row)
        ngram_passages = np.searchsorted(starts, ngram_starts, "right") - 1
        exact_matches = set(
            zip(ngram_passages.tolist(), ngram_entries.tolist(), strict=True)
        )
        for passage, entry in exact_matches - scores.keys():
            scores[passage, entry] = self.index.score_of(
                entry, terms[starts[passage] :][: lengths[passage]]
            )
        for (passage, entry), score in scores.items():
            row, item = rows[passage], self.item_of[entry]
            start, answer_start, end = self.field_offsets[2 * item : 2 * item + 3]
            window = starts[passage] + np.array([start - end, 2 * stride + end - start])
            context = words.hashes[
                slice(*np.clip(window, offsets[row], offsets[row + 1]))
            ]
            question_overlap = self._overlap(self.words[start:answer_start], context)
            answer_overlap = self._overlap(self.words[answer_start:end], context)
            item_overlap = (
                question_overlap * (answer_start - start)
                + answer_overlap * (end - answer_start)
            ) / (end - start)
            if (passage, entry) in exact_matches or max(
                min(question_overlap, answer_overlap), item_overlap
            ) >= self.rule.min_overlap:
                yield row, self.ids[item], min(
                    score / FULL_SCORE, 1.0
                ), question_overlap, answer_overlap

    def _retrieve(
        self, terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[list[int]]:
        for passages in np.array_split(
            np.arange(len(starts)), len(starts) // SEARCH_BATCH_SIZE + 1
        ):
            queries = passages.repeat(lengths[passages])
            query_terms = terms[concat_ranges(starts[passages], lengths[passages])]
            yield from self.index.search(
                queries[query_terms >= 0],
                query_terms[query_terms >= 0],
                self.rule.min_bm25_share,
            ).tolist()

    def _overlap(self, field: np.ndarray, context: np.ndarray) -> float:
        width = min(self.rule.phrase_words, len(field))
        if not width:
            return 1.0
        matched = np.isin(
            SliceHashes(field).sliding(width), SliceHashes(context).sliding(width)
        )
        return float(np.convolve(matched, np.ones(width, bool)).mean())


def _split_into_entries(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    """Split each item's word hashes into entries of roughly equal length, dropping items that are too short."""
    for batch in batches:
        n_bytes = byte_lengths(batch["question"], row_overhead=4) + byte_lengths(
            batch["answer"], row_overhead=4
        )
        for rows in iter_chunk_slices(n_bytes):
            fields = zip(
                decode_texts(batch["question"][rows]),
                decode_texts(batch["answer"][rows]),
                strict=True,
            )
            words = TextBatch([field for pair in fields for field in pair]).words()
            question_words = words.per_row[0::2]
            lengths = words.per_row.reshape(-1, 2).sum(axis=1)
            n_entries = -(-lengths // rule.entry_words)
            chunk_idx = (
                concat_ranges(0, lengths)
                * n_entries.repeat(lengths)
                // lengths.repeat(lengths)
            )
            sizes = np.bincount(
                lengths_to_offsets(n_entries)[:-1].repeat(lengths) + chunk_idx
            )
            chunks = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), words.hashes.view(np.int64)
            )
            columns = {
                "item_id": batch["item_id"][rows],
                "n_bytes": n_bytes[rows],
                "question_words": question_words,
                "entries": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_entries), chunks
                ),
            }
            yield pa.record_batch(columns).filter(lengths >= rule.min_item_words)


def _search_leaks(texts: DataFrame, items: _IndexedItems) -> DataFrame:
    if items.index is None:
        return texts.sparkSession.createDataFrame([], LEAKS_SCHEMA)
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            if leaks := list(broadcast_items.value.leaks(decode_texts(batch["text"]))):
                rows, item_ids, *metrics = map(list, zip(*leaks, strict=True))
                doc_columns = batch.select(["doc_id", "text_hash"]).take(rows).columns
                columns = [*doc_columns, pa.array(item_ids, pa.int64()), *metrics]
                yield pa.record_batch(
                    columns, [field.split()[0] for field in LEAKS_SCHEMA.split(", ")]
                )

    return map_batches(texts, search_partition, LEAKS_SCHEMA)


def _text_hash() -> Column:
    return xxhash64(text_or_empty())
