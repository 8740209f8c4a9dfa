"""DataFrame helpers shared by the operators: materialization, skew joins and bounded sampling."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from duebook.sources.scratch import stage_as_parquet

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A hot key has at least HOT_KEY_ROWS rows and at least 1 / MAX_HOT_KEYS of all rows, which bounds the hot key count.
HOT_KEY_ROWS = 200
MAX_HOT_KEYS = 20_000

# Size of the bitmap in `bitmap_semi_join`, in 64-bit words.
BITMAP_WORDS = 2**20


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, letting Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage_as_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def skew_join_summary(df: DataFrame, summary: DataFrame, join_key: str) -> DataFrame:
    """Inner join `df` with `summary`, which has one row per `join_key` and that key's `df` row count in `n_rows`.

    Hot keys use a broadcast join against at most `MAX_HOT_KEYS` summary rows, so their rows are never shuffled.
    Both inputs are read more than once and should be materialized.
    """
    total_rows, max_key_rows = summary.agg(F.sum("n_rows"), F.max("n_rows")).first()
    hot_key_threshold = max(HOT_KEY_ROWS, (total_rows or 0) / MAX_HOT_KEYS)
    if (max_key_rows or 0) < hot_key_threshold:
        return df.join(summary, join_key)
    hot_summary = summary.filter(col("n_rows") >= hot_key_threshold)
    non_hot_joined = df.join(broadcast(hot_summary), join_key, "left_anti").join(
        summary, join_key
    )
    return df.join(broadcast(hot_summary), join_key).unionByName(non_hot_joined)


def bitmap_semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Run a selective semi join on wide rows, using a fixed-size bitmap to drop most non-matches before the shuffle."""
    word_index = pmod(xxhash64(join_key), lit(BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, pmod(hash({join_key}), 64))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    in_bitmap = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), in_bitmap, "left_semi").join(
        keys_df.select(join_key), join_key, "left_semi"
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest seeded hash of `key`, independent of partitioning."""
    sample_hash = pmod(xxhash64(key, lit(seed)), lit(2**52))
    # Pre-filter so that each task does not send its own `max_rows` rows to the final top-k task.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * 2**52))
        .orderBy(sample_hash, key)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` documents labelled 0 or 1 in `labels` (doc_id, label).

    Other label values are ignored and multiple labels for a document are averaged. Duplicate ids are resolved by
    taking the minimum text.
    """
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(bounded_sample(matched_labels, "doc_id", max_rows, seed))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def collect_within_budget(
    sample: DataFrame, size: Column, max_size: int, seed: int
) -> pa.Table:
    """Collect a bounded sample in seeded order, skipping rows that would push the total size over `max_size`."""
    hashed_sample = materialize(
        sample.withColumn("draw", xxhash64(*sample.columns, lit(seed)))
    )
    skipped_hashes = []
    for row_hash, row_size in sorted(hashed_sample.select("draw", size).collect()):
        if row_size <= max_size:
            max_size -= row_size
        else:
            skipped_hashes.append(f"{row_hash}L")
    selected_rows = (
        hashed_sample.filter(f"draw NOT IN ({', '.join(skipped_hashes)})")
        if skipped_hashes
        else hashed_sample
    )
    return selected_rows.toArrow().sort_by("draw").drop_columns("draw")
