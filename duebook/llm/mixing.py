"""Mix data sources to target weights by allocating fixed-size blocks of words proportionally.

Each source's documents are concatenated in seeded order and split into blocks. The Sainte-Laguë highest-quotient
method allocates each source a whole number of blocks (seats) per shard, so every shard stays close to the target
weights. A seeded permutation then assigns blocks to those seats, and a source repeats only after it is exhausted.
"""

import heapq
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    first,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    xxhash64,
)

from duebook.llm.frames import materialize, text_or_empty
from duebook.session import create_small_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"

# The block size is reduced if a source would get fewer blocks than this, keeping rounding error under 1% of its target.
MIN_BLOCKS_PER_SOURCE = 256
SLICE_BITS = 12

DOCUMENT_KEY = ["doc_id", "source", "text_hash"]
SOURCE_PLAN_SCHEMA = "name string, source_size long, target double, n_blocks long, stride long, shift long, seats array<long>"

# Maps the list of all source names (sorted by code point, null last) to their weights.
type Weights = Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix sized at `share` of the total word count, using each source at most `max_repeats` times.

    The plan has one row per source and is built on the driver, so exceeding `max_sources` raises an error.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 2048
    n_shards: int = 32
    max_sources: int = 100_000
    seed: int = 42


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document: `size` in words, its source's `source_size` and `target`, and the selected `spans`.

    A span is a document's overlap with one selected block: `shard`, `seat` (the block's position in the source's
    allocation), `first_word` (zero-based) and `n_words`. Null sources and ids are treated as regular values, and rows
    are deduplicated on id, source and text. Null and blank texts have size 0 and no spans. If `max_repeats` leaves too
    few words to reach `share`, the mix is smaller.
    """
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    doc_sizes = (
        _select_hashed_texts(docs)
        .select(*DOCUMENT_KEY, word_count.alias("size"))
        .distinct()
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("draw", xxhash64(*DOCUMENT_KEY, lit(config.seed)))
    )
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .limit(config.max_sources + 1)
        .collect()
    )
    if len(source_sizes) > config.max_sources:
        raise ValueError(
            f"more than max_sources = {config.max_sources} sources; group them or raise the limit"
        )
    block_size, plan_rows = _plan_sources(dict(source_sizes) or {None: 0}, config)
    source_plan = broadcast(
        create_small_dataframe(docs.sparkSession, plan_rows, SOURCE_PLAN_SCHEMA)
    )

    start_sql = f"greatest(offset, block * {block_size})"
    end_sql = f"least(offset + size, (block + 1) * {block_size})"
    block_seats_sql = f"""filter(
        transform(sequence(0, {config.max_repeats - 1}),
                  pass -> pass * n_blocks + pmod(stride * block + shift * (pass + 1), n_blocks)),
        seat -> seat < element_at(seats, -1))"""
    spans_sql = f"""flatten(transform(
        sequence(offset div {block_size}, (offset + size - 1) div {block_size}),
        block -> transform({block_seats_sql}, seat -> named_struct(
            'shard', size(filter(seats, filled -> filled <= seat)), 'seat', seat,
            'first_word', int({start_sql} - offset), 'n_words', int({end_sql} - {start_sql})))))"""
    planned_docs = _with_offsets(doc_sizes).join(source_plan, expr("source <=> name"))
    return planned_docs.selectExpr(
        *DOCUMENT_KEY,
        "size",
        "source_size",
        "target",
        f"if(size > 0, {spans_sql}, array()) AS spans",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix: one row per `plan_mix` span, with `doc_id`, `source` and its `text` (whitespace preserved)."""
    plan = plan_mix(docs, config).select(*DOCUMENT_KEY, "spans")
    # Union and group instead of joining: this pairs each text with its spans and also deduplicates rows.
    grouped = (
        _select_hashed_texts(docs)
        .unionByName(plan, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
    )
    docs_with_spans = grouped.agg(
        *(first(name, ignorenulls=True).alias(name) for name in ("text", "spans"))
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN + WHITESPACE_PATTERN), 0)
    spans = docs_with_spans.select(
        "doc_id", "source", "spans", words.alias("words")
    ).select("*", inline("spans"))
    text = expr("array_join(slice(words, first_word + 1, n_words), '')")
    return spans.withColumn("text", text).drop("spans", "words")


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: int
) -> np.ndarray:
    """Allocate `total` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    limits = max_repeats * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        words_per_weight = (total - limits[is_capped].sum()) / (
            weights[~is_capped].sum() or 1
        )
        targets = np.where(is_capped, limits, weights * words_per_weight)
        if (targets <= limits).all():
            return targets
        is_capped |= targets > limits


def allocate_sainte_lague(
    weights: np.ndarray, n_seats: int, limits: np.ndarray
) -> np.ndarray:
    """Allocate `n_seats` one at a time by highest quotient weight / (2 * seats + 1), among sources below their limit."""
    # Warm start: divisor rounding gives an intermediate state of the same sequence, at most one seat per source short.
    seats_per_weight = max(n_seats - len(weights) / 2, 0) / (weights.sum() or 1)
    seats = np.minimum(
        np.floor(weights * seats_per_weight + 0.5).astype(np.int64), limits
    )
    (eligible_sources,) = ((seats < limits) & (weights > 0)).nonzero()
    heap = [
        (-weights[source] / (2 * seats[source] + 1), source)
        for source in eligible_sources
    ]
    heapq.heapify(heap)
    for _ in range(min(n_seats, limits[weights > 0].sum()) - seats.sum()):
        _, source = heapq.heappop(heap)
        seats[source] += 1
        if seats[source] < limits[source]:
            heapq.heappush(heap, (-weights[source] / (2 * seats[source] + 1), source))
    return seats


def _plan_sources(
    source_sizes: dict[str | None, int], config: MixConfig
) -> tuple[int, list[tuple]]:
    """Return the block size and SOURCE_PLAN_SCHEMA rows. `seats` holds a source's cumulative block count by shard."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    sizes = np.array([source_sizes[name] for name in names])
    weights = np.array(config.weights(names), float)
    if (
        weights.shape != sizes.shape
        or not (np.isfinite(weights) & (weights >= 0)).all()
    ):
        raise ValueError("each source needs one finite weight that is not negative")
    targets = compute_capped_targets(
        sizes, weights, config.share * sizes.sum(), config.max_repeats
    )
    uncapped_targets = targets[(targets > 0) & (targets < config.max_repeats * sizes)]
    block_size = int(
        np.clip(
            uncapped_targets.min(initial=np.inf) / MIN_BLOCKS_PER_SOURCE,
            1,
            config.block_words,
        )
    )
    n_blocks = -(-sizes // block_size)
    target_blocks = targets / np.maximum(sizes, 1) * n_blocks
    cumulative_totals = (
        round(target_blocks.sum() * (shard + 1) / config.n_shards)
        for shard in range(config.n_shards)
    )
    seats = np.column_stack(
        [
            allocate_sainte_lague(target_blocks, total, config.max_repeats * n_blocks)
            for total in cumulative_totals
        ]
    )
    rows = zip(
        names,
        sizes.tolist(),
        targets.tolist(),
        n_blocks.tolist(),
        seats.tolist(),
        strict=True,
    )
    return block_size, [
        (name, *stats, n, *_choose_permutation(n, f"{config.seed} {name}"), allocation)
        for name, *stats, n, allocation in rows
    ]


def _choose_permutation(n_blocks: int, seed: str) -> tuple[int, int]:
    """Return a stride and shift such that (stride * block + shift) mod n_blocks is a permutation and cannot overflow."""
    rng = random.Random(seed)
    n_blocks = max(n_blocks, 1)
    stride = rng.randint(1, min(n_blocks, 2**62 // n_blocks))
    while math.gcd(stride, n_blocks) != 1:
        stride -= 1
    return stride, rng.randrange(n_blocks)


def _with_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` per source in `draw` order, summing hash buckets separately."""
    bucketed = doc_sizes.withColumn("slice", shiftright("draw", 64 - SLICE_BITS))
    bucket_sizes = bucketed.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    preceding_words = F.sum("size").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("size")
    bucket_offsets = bucket_sizes.select("source", "slice", preceding_words).toDF(
        "of_source", "of_slice", "origin"
    )
    bucket_window = Window.partitionBy("source", "slice").orderBy("draw", *DOCUMENT_KEY)
    local_offsets = bucketed.withColumn(
        "offset", F.sum("size").over(bucket_window) - col("size")
    )
    joined = local_offsets.join(
        bucket_offsets, expr("source <=> of_source AND slice = of_slice")
    )
    return joined.selectExpr(*DOCUMENT_KEY, "size", "origin + offset AS offset")


def _select_hashed_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        "doc_id", col("source").cast("string"), text_or_empty().alias("text")
    )
    return texts.withColumn("text_hash", xxhash64("text"))
