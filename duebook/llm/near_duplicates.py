"""Near-duplicate document clustering using LSH on DartMinHash signatures, followed by exact verification.

Documents that share a band hash fall into the same *bucket*. A skewed bucket may hold a third of the corpus, so the job
avoids enumerating its candidate pairs, without missing any pair that affects the result:

1. Exact duplicates are collapsed into the document with the smallest id.
2. Every bucket member is compared with the bucket's first member. This merges most near-duplicate clusters.
3. If a bucket still holds several clusters, members outside its largest cluster are compared with all other members.
   Texts with too much unique content to reach the threshold are pruned first, which empties the large buckets caused
   by a common passage.

Comparisons run in tiles of bounded size, and each tile emits only the edges needed to connect its matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from duebook.llm.arrays import count_distinct, mix_hash
from duebook.llm.components import LINKS_SCHEMA, connected_components
from duebook.llm.dart_minhash import dart_min_hash
from duebook.llm.frames import (
    skew_join_summary,
    bitmap_semi_join,
    materialize,
    text_or_empty,
    unique_column_name,
)
from duebook.llm.tasks import map_groups, apply_text_udf
from duebook.llm.text import TextBatch, decode_texts

# A tile is a pair of blocks. Each block holds about this many shingles, with short texts counted as MIN_WEIGHT.
BLOCK_WEIGHT = 100_000
MIN_WEIGHT = 500
LOAD_EXPR = f"sum(greatest(weight, {MIN_WEIGHT})) AS load"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection by Jaccard similarity of count-weighted shingles.

    Texts are lowercased and tokenized on whitespace. With the default banding, the false negative rate for a pair
    exactly at the threshold is 3 in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return count_distinct(
            *TextBatch(texts).spaced_words().shingles(self.shingle_words)
        )

    def sketch(self, texts: list[str]) -> pa.Array:
        """Compute the total shingle weight and LSH band hashes of each text."""
        rows, shingles, counts = self.shingles(texts)
        n_hashes = self.bands * self.band_size
        signatures = mix_hash(
            dart_min_hash(rows, shingles, counts, len(texts), n_hashes),
            np.arange(n_hashes),
        )
        band_hashes = signatures.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        bands = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, band_hashes
        )
        return pa.StructArray.from_arrays(
            [np.bincount(rows, counts).astype(np.int64), bands], ["weight", "bands"]
        )

    def listed_shingles(self, texts: list[str]) -> pa.Array:
        rows, shingles, counts = self.shingles(texts)
        entries = pa.StructArray.from_arrays(
            [shingles.view(np.int64), counts], ["shingle", "weight"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), entries
        )

    def merge_classes(self, tile: pa.Table) -> pa.Table:
        """Compute each probe's exact similarity to all texts in the tile and return edges between matching clusters."""
        rows, shingles, counts = self.shingles(decode_texts(tile["text"]))
        vocab, term_ids = np.unique(shingles, return_inverse=True)
        offsets = np.searchsorted(rows, np.arange(len(tile) + 1))
        weights = np.bincount(rows, counts)
        initial_ids = tile["class_id"].to_numpy()
        cluster_ids = initial_ids.copy()
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_counts = np.zeros(len(vocab), counts.dtype)
            probe_counts[term_ids[probe_slice]] = counts[probe_slice]
            intersection = np.add.reduceat(
                np.minimum(probe_counts[term_ids], counts), offsets[:-1]
            )
            matched_ids = cluster_ids[
                intersection / (weights + weights[probe] - intersection)
                >= self.threshold
            ]
            cluster_ids[np.isin(cluster_ids, matched_ids)] = matched_ids.min()
            if (cluster_ids == cluster_ids[0]).all():
                break
        return pa.table({"node": initial_ids, "root": cluster_ids}).filter(
            initial_ids != cluster_ids
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id`, the smallest id in its cluster, and `kept` if the two are equal.

    Clusters are the connected components of near-duplicate pairs. A text shorter than a shingle is treated as a single
    shingle, so it only matches the same words. Null, empty and blank texts form one cluster. Duplicate rows count as
    one document, an id with several texts can match through any of them, and rows with a null id are dropped.
    """
    ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    clusters = ids.join(
        _find_duplicates(docs, config), col("doc_id") == col("node"), "left"
    )
    return clusters.select(
        "doc_id",
        coalesce("root", "doc_id").alias("class_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster (see `cluster_near_duplicates`), plus all rows with a null id."""
    duplicate_ids = _find_duplicates(docs, config).select(col("node").alias("doc_id"))
    rank_col = unique_column_name(docs, "rank")
    id_window = Window.partitionBy("doc_id").orderBy(
        xxhash64(struct("*").cast("string"))
    )
    deduped = docs.filter(isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduped = (
        deduped.withColumn(rank_col, row_number().over(id_window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter(isnull("doc_id")).unionByName(deduped)


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each duplicate document (`node`) to the smallest id in its cluster (`root`), omitting the roots."""
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    sketch = apply_text_udf(
        docs.sparkSession, config.sketch, "weight long, bands array<long>"
    )
    sketches = materialize(
        texts.select(
            "doc_id", unhex(sha2("text", 256)).alias("digest"), sketch.alias("sketch")
        )
    )
    unique_docs = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("root"),
            count("*").alias("n_rows"),
            first("sketch").alias("sketch"),
        )
    )
    exact_groups = unique_docs.drop("sketch").filter("n_rows > 1")
    exact_edges = skew_join_summary(
        sketches.selectExpr("digest", "doc_id AS node"), exact_groups, "digest"
    ).select("node", "root")

    members = _find_candidate_buckets(unique_docs)
    texts = materialize(bitmap_semi_join(texts, members, "doc_id").distinct())
    edges = connected_components(
        _compare_candidates(_plan_first_member_probes(members), texts, config)
    )

    unresolved = _filter_multi_cluster_buckets(
        members.filter("n_rows > 2 AND doc_id != first"), edges
    )
    if not unresolved.isEmpty():
        unresolved = materialize(_prune_candidates(unresolved, texts, config))
        edges = edges.union(
            _compare_candidates(_plan_cross_cluster_probes(unresolved), texts, config)
        )
    return connected_components(edges.union(exact_edges))


def _find_candidate_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the members and smallest id (`first`) of each non-singleton bucket, deduplicating identical buckets."""
    members = unique_docs.selectExpr(
        "explode(sketch.bands) AS band", "root AS doc_id", "sketch.weight"
    )
    buckets = members.groupBy("band").agg(
        count("*").alias("n_rows"),
        F.min("doc_id").alias("first"),
        bit_xor(xxhash64("doc_id")).alias("bucket"),
    )
    return materialize(
        skew_join_summary(members, materialize(buckets.filter("n_rows > 1")), "band")
        .drop("band")
        .distinct()
    )


def _filter_multi_cluster_buckets(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with their current `class_id`."""
    labelled = members.join(edges, col("doc_id") == col("node"), "left")
    labelled = materialize(
        labelled.selectExpr(
            "bucket", "doc_id", "weight", "coalesce(root, doc_id) AS class_id"
        )
    )
    is_multi_cluster = expr("min(class_id) < max(class_id) AS mixed")
    buckets = labelled.groupBy("bucket").agg(
        count("*").alias("n_rows"), is_multi_cluster
    )
    return materialize(
        skew_join_summary(
            labelled, materialize(buckets.filter("mixed")), "bucket"
        ).select(labelled.columns)
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop texts that would miss the threshold even if a single candidate contained all their shared shingles."""
    shingles = apply_text_udf(
        texts.sparkSession,
        config.listed_shingles,
        "array<struct<shingle: long, weight: long>>",
    )
    unshared_weights = (
        texts.join(members, "doc_id", "left_semi")
        # If an id has several texts, treat all their shingles as shared so that one text cannot get another pruned.
        .withColumn("n_texts", count("*").over(Window.partitionBy("doc_id")))
        .select("doc_id", "n_texts", inline(shingles))
        .groupBy("shingle")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            F.min("doc_id").alias("doc_id"),
            F.min("weight").alias("weight"),
        )
        .filter("n_texts = 1")
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("unshared"))
    )
    max_similarity = (col("weight") - coalesce("unshared", lit(0))) / col("weight")
    return (
        members.join(unshared_weights, "doc_id", "left")
        .filter(max_similarity >= config.threshold)
        .drop("unshared")
    )


def _plan_first_member_probes(members: DataFrame) -> DataFrame:
    """Merge buckets that have the same first member and plan their blocks with that member as the only probe."""
    regrouped = materialize(
        members.selectExpr(
            "first AS bucket", "doc_id", "weight", "doc_id AS class_id"
        ).distinct()
    )
    sizes = regrouped.groupBy("bucket").agg(count("*").alias("n_rows"), expr(LOAD_EXPR))
    layout = sizes.select(
        "bucket",
        "n_rows",
        lit(1).alias("probe_blocks"),
        _block_count("n_rows", "load", "other_blocks"),
    )
    return skew_join_summary(regrouped, materialize(layout), "bucket").withColumn(
        "is_probe", expr("doc_id = bucket")
    )


def _plan_cross_cluster_probes(members: DataFrame) -> DataFrame:
    """Plan each bucket's blocks, using all members outside its largest cluster as probes."""
    clusters = members.groupBy("bucket", "class_id").agg(
        count("*").alias("n_rows"), expr(LOAD_EXPR)
    )
    totals = (F.sum(name).alias(name) for name in ("n_rows", "load"))
    sizes = clusters.groupBy("bucket").agg(
        *totals, F.max(struct("n_rows", "load", "class_id")).alias("largest")
    )
    layout = sizes.filter("largest.n_rows < n_rows").select(
        "*",
        _block_count("n_rows - largest.n_rows", "load - largest.load", "probe_blocks"),
        _block_count("largest.n_rows", "largest.load", "other_blocks"),
    )
    plan = skew_join_summary(members, materialize(layout), "bucket")
    return plan.withColumn("is_probe", expr("class_id != largest.class_id"))


def _block_count(n_rows_expr: str, load_expr: str, alias: str) -> Column:
    return expr(
        f"least({n_rows_expr}, ceil(({load_expr}) / {BLOCK_WEIGHT})) AS {alias}"
    )


def _compare_candidates(
    plan: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from comparing each bucket's probes with its members, pairing each probe block with all others."""
    block_expr = "if(is_probe, pmod(xxhash64(doc_id), probe_blocks), probe_blocks + pmod(xxhash64(doc_id), other_blocks))"
    paired_blocks_expr = "array_remove(sequence(0, probe_blocks + if(is_probe, other_blocks, 0) - 1), block)"
    tiles = (
        plan.withColumn("block", expr(block_expr))
        .join(texts, "doc_id")
        .withColumn("partner", explode(expr(paired_blocks_expr)))
        .selectExpr(
            "bucket",
            "sort_array(array(block, partner)) AS blocks",
            "class_id",
            "is_probe",
            "text",
        )
    )
    return map_groups(tiles, ["bucket", "blocks"], config.merge_classes, LINKS_SCHEMA)
