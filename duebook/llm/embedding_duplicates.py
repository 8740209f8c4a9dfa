"""Near-duplicate detection for embeddings, using a product-quantised index with exact cosine verification.

Each vector is an encoded *member* of one inverted list and a *query* against the lists it probes. To handle skew, each
list is split into tiles with a bounded number of members and queries, so even a cluster holding a third of all vectors
is spread over many tasks. A tile returns per-vector link counts and a spanning forest instead of all matching pairs.

A large cluster spans many lists, so no fixed probe count covers it. The *core* of a list is the set of members within
the maximum link distance of its centroid, and a vector probes every list whose core could contain a match. By the
triangle inequality, no link with an endpoint in a core is missed. To find the remaining links, each vector also probes
its nearest lists, with the probe count calibrated on a sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    first,
    inline,
    lit,
    percentile,
    posexplode,
    size,
    struct,
    xxhash64,
)

from duebook.llm.components import connected_components, find_local_roots
from duebook.llm.frames import bounded_sample, skew_join_summary, materialize
from duebook.llm.product_quantizer import ProductQuantizer, split_row_blocks
from duebook.llm.tasks import map_batches, map_groups

TILE_MEMBERS = 512
TILE_QUERIES = 1024
CALIBRATION_PAIRS = 2_000
SUBSPACE_DIMENSIONS = 8
# Tolerance added to distance bounds because the index computes in single precision.
ROUNDING_TOLERANCE = 1e-3

INDEXED_VECTORS_SCHEMA = "vec_id long, copies long, vector array<double>, probes array<int>, codes array<tinyint>, error float"
ROLES_SCHEMA = (
    "array<struct<is_member: boolean, member_block: long, query_block: long>>"
)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index over all vectors, fitted on a seeded sample of at most `max_sample_values` scalar values.

    The index has `lists_per_root` * sqrt(vector count) lists, capped to leave at least 8 sampled vectors per list.
    The probe count is chosen to reach `recall` both on random pairs exactly at the threshold and on the non-core links
    between sampled vectors and the full dataset.
    """

    max_sample_values: int = 2_000_000
    lists_per_root: float = 2.0
    recall: float = 0.99
    seed: int = 42


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link the vectors (vec_id, embedding) that the index matches at a double-precision cosine >= `min_cosine`.

    Returns one row per id with `n_links` (number of directly linked vectors), `component_id` (smallest id in the
    connected component) and `kept` (whether the row has that id). Vectors that are null, empty, all zero or contain a
    null or non-finite value have no links, and vectors of different lengths never link. Rows with a null id are
    dropped, and duplicate ids are resolved by taking the maximum vector.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id)", "cast(embedding AS array<double>) AS vector"
    )
    vectors = (
        vectors.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    valid_vectors = vectors.filter(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    valid_vectors = materialize(
        valid_vectors.withColumn(
            "digest", struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
        )
    )
    distinct_vectors = materialize(
        valid_vectors.groupBy("digest").agg(
            F.min("vec_id").alias("node"),
            count("*").alias("n_rows"),
            first("vector").alias("vector"),
        )
    )
    links = _find_similarity_links(
        distinct_vectors.selectExpr("node AS vec_id", "n_rows AS copies", "vector"),
        min_cosine,
        settings,
    )
    link_summary = (
        distinct_vectors.drop("vector")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links), "node", "left")
    )
    linked = skew_join_summary(
        valid_vectors.drop("vector"), materialize(link_summary), "digest"
    )
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(n_rows - 1, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


@dataclass(frozen=True)
class _VectorIndex:
    quantizer: ProductQuantizer
    n_probes: int
    reaches: np.ndarray
    min_cosine: float

    def add(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's probe lists (assigned list first), its codes in that list and its quantisation error."""
        for batch, points in _iter_projected_batches(batches, self.quantizer):
            probes = pa.array(
                self.quantizer.probes(points, self.n_probes, self.reaches)
            )
            codes, errors = self.quantizer.encode(
                points, pc.list_element(probes, 0).to_numpy()
            )
            index_columns = probes, pa.array(list(codes.view(np.int8))), errors
            yield pa.record_batch(
                [*batch.columns, *index_columns],
                [*batch.column_names, "probes", "codes", "error"],
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the link count and smallest connected id for each vector that has a link in this tile."""
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        members, queries = self._pairs(tile)
        nodes, node_indices = np.unique(ids, return_inverse=True)
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, node_indices[members], copies[queries])
        np.add.at(n_links, node_indices[queries], copies[members])
        roots = nodes[
            find_local_roots(len(nodes), node_indices[members], node_indices[queries])
        ]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    def _pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the member and query row indices of the links owned by this tile."""
        ids = tile["vec_id"].to_numpy()
        is_member = tile["is_member"].to_numpy()
        unit_vectors = _normalize_vectors(tile["vector"])
        codes = _to_matrix(tile["codes"]).view(np.uint8)
        members = np.flatnonzero(is_member)
        queries = np.flatnonzero(~is_member)
        points = _project_to_index_space(
            unit_vectors[queries], self.quantizer.centroids.shape[1]
        )
        approx_distances = self.quantizer.distances(
            points, tile["list_id"][0].as_py(), codes[members]
        )
        # By the triangle inequality, quantisation adds at most the member's error to a distance, so no link is pruned.
        is_candidate = (
            approx_distances
            <= _max_link_distance(self.min_cosine)
            + tile["error"].to_numpy()[members, None]
            + ROUNDING_TOLERANCE
        )
        is_candidate &= ids[members, None] != ids[queries]
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        members, queries = members[rows], queries[columns]
        is_linked = is_candidate[rows][:, columns] & (
            unit_vectors[members] @ unit_vectors[queries].T >= self.min_cosine
        )
        # Vectors that probe each other's lists are paired twice. Keep the pair whose member has the lower id.
        probes = tile["probes"].take(members)
        is_probed = np.zeros((len(members), len(self.reaches)), bool)
        is_probed[
            pc.list_parent_indices(probes).to_numpy(),
            pc.list_flatten(probes).to_numpy(),
        ] = True
        is_mutual = is_probed[:, pc.list_element(tile["probes"], 0).to_numpy()[queries]]
        rows, columns = (
            is_linked & (~is_mutual | (ids[members, None] < ids[queries]))
        ).nonzero()
        return members[rows], queries[columns]


def _find_similarity_links(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Index the vectors and return the (node, root, n_links) rows from all tiles."""
    if vectors.isEmpty():
        return vectors.selectExpr(
            "vec_id AS node", "vec_id AS root", "copies AS n_links"
        )
    index = vectors.sparkSession.sparkContext.broadcast(
        _fit_index(vectors, min_cosine, settings)
    )
    indexed = materialize(
        map_batches(
            vectors, lambda batches: index.value.add(batches), INDEXED_VECTORS_SCHEMA
        )
    )
    exploded_probes = indexed.select("*", posexplode("probes").alias("rank", "list_id"))
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    block_counts = exploded_probes.groupBy("list_id").agg(
        ceil(count_if(col("rank") == 0) / TILE_MEMBERS).alias("member_blocks"),
        ceil(count("*") / TILE_QUERIES).alias("query_blocks"),
    )
    query_roles_sql = "transform(sequence(0, member_blocks - 1), block -> (false, block, pmod(hash(vec_id), query_blocks)))"
    member_roles_sql = "transform(sequence(0, query_blocks - 1), block -> (true, pmod(hash(vec_id), member_blocks), block))"
    roles = concat(
        expr(query_roles_sql).cast(ROLES_SCHEMA),
        expr(f"if(rank = 0, {member_roles_sql}, array())").cast(ROLES_SCHEMA),
    )
    tiles = exploded_probes.join(
        broadcast(block_counts.filter("member_blocks > 0")), "list_id"
    ).select(*indexed.columns, "list_id", size("vector").alias("length"), inline(roles))
    # A query can have many probes, but a tile only needs the first (its assigned list).
    tiles = tiles.withColumn(
        "probes", expr("if(is_member, probes, slice(probes, 1, 1))")
    )
    tile_keys = ["list_id", "length", "member_block", "query_block"]
    return materialize(
        map_groups(
            tiles,
            tile_keys,
            lambda tile: index.value.link(tile),
            "node long, root long, n_links long",
        )
    )


def _fit_index(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> _VectorIndex:
    """Fit on vectors of the most common length. Others are truncated or padded, which never increases a distance."""
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    length, n_vectors = length_counts.orderBy(desc("count"), "length").first()
    same_length_vectors = vectors.filter(size("vector") == length)
    sample = bounded_sample(
        same_length_vectors,
        "vec_id",
        max(settings.max_sample_values // length, 1),
        settings.seed,
    ).toArrow()
    n_subspaces = math.ceil(length / SUBSPACE_DIMENSIONS)
    rng = np.random.default_rng(settings.seed)
    points = _project_to_index_space(
        _normalize_vectors(sample["vector"]), n_subspaces * SUBSPACE_DIMENSIONS
    )
    # Training vectors lie unusually close to their centroids, so calibrate the probe count on a holdout set.
    n_holdout = min(CALIBRATION_PAIRS, len(points) // 3)
    train_points = points[n_holdout:]
    holdout_points = points[: max(n_holdout, 1)]
    n_lists = max(
        1,
        min(
            round(settings.lists_per_root * math.sqrt(n_vectors)),
            len(train_points) // 8,
        ),
    )
    quantizer = ProductQuantizer.fit(train_points, n_lists, n_subspaces, rng)
    calibration_points = np.resize(holdout_points, (CALIBRATION_PAIRS, points.shape[1]))
    holdout_ids = sample["vec_id"].to_numpy()[: len(holdout_points)]
    n_probes = max(
        quantizer.sufficient_probes(
            calibration_points, min_cosine, settings.recall, rng
        ),
        _calibrate_probe_count(
            same_length_vectors,
            holdout_ids,
            holdout_points,
            quantizer,
            min_cosine,
            settings.recall,
        ),
    )
    return _VectorIndex(
        quantizer,
        n_probes,
        _compute_search_radii(vectors, quantizer, min_cosine),
        min_cosine,
    )


def _compute_search_radii(
    vectors: DataFrame, quantizer: ProductQuantizer, min_cosine: float
) -> np.ndarray:
    """Return the radius around each list's centroid that covers all matches of its core, or -inf for an empty core."""

    def find_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, points in _iter_projected_batches(batches, quantizer):
            list_ids, radii = quantizer.assign(points)
            yield pa.record_batch({"list_id": list_ids, "radius": radii}).filter(
                radii <= _max_link_distance(min_cosine)
            )

    core_radii = (
        map_batches(vectors, find_core_members, "list_id int, radius float")
        .groupBy("list_id")
        .max("radius")
    )
    search_radii = np.full(len(quantizer.centroids), -np.inf)
    for list_id, radius in core_radii.collect():
        search_radii[list_id] = (
            radius + _max_link_distance(min_cosine) + ROUNDING_TOLERANCE
        )
    return search_radii


def _calibrate_probe_count(
    vectors: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    quantizer: ProductQuantizer,
    min_cosine: float,
    recall: float,
) -> int:
    """Return the minimum probe count that reaches `recall` on the non-core links between `queries` and `vectors`."""
    is_outside_core = quantizer.assign(queries)[1] > _max_link_distance(min_cosine)
    query_ids, queries = query_ids[is_outside_core], queries[is_outside_core]

    def count_required_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, points in _iter_projected_batches(batches, quantizer):
            match_rows, query_rows = (points @ queries.T >= min_cosine).nonzero()
            is_non_core_link = quantizer.assign(points)[1][
                match_rows
            ] > _max_link_distance(min_cosine)
            is_non_core_link &= (
                batch["vec_id"].to_numpy()[match_rows] != query_ids[query_rows]
            )
            match_rows = match_rows[is_non_core_link]
            query_rows = query_rows[is_non_core_link]
            for block in split_row_blocks(
                len(match_rows), max(quantizer.centroids.shape)
            ):
                yield pa.record_batch(
                    {
                        "n_probes": quantizer.probes_needed(
                            points[match_rows[block]], queries[query_rows[block]]
                        )
                    }
                )

    return math.ceil(
        map_batches(vectors, count_required_probes, "n_probes long")
        .agg(percentile("n_probes", recall))
        .first()[0]
        or 1
    )


def _iter_projected_batches(
    batches: Iterator[pa.RecordBatch], quantizer: ProductQuantizer
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield equal-length vectors and their projections, in chunks sized to compare with all centroids or queries."""
    n_lists, dimensions = quantizer.centroids.shape
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length_group in (
            batch.filter(lengths == length) for length in np.unique(lengths)
        ):
            for chunk in (
                length_group[block]
                for block in split_row_blocks(
                    len(length_group), max(n_lists, CALIBRATION_PAIRS)
                )
            ):
                yield chunk, _project_to_index_space(
                    _normalize_vectors(chunk["vector"]), dimensions
                )


def _max_link_distance(min_cosine: float) -> float:
    """Return the maximum Euclidean distance between two linked unit vectors."""
    return math.sqrt(2 - 2 * min_cosine)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise in double precision, scaling by the maximum absolute value first to avoid overflow and underflow."""
    scaled = _to_matrix(vectors)
    scaled = scaled / np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _project_to_index_space(unit_vectors: np.ndarray, dimensions: int) -> np.ndarray:
    points = np.zeros((len(unit_vectors), dimensions), np.float32)
    points[:, : unit_vectors.shape[1]] = unit_vectors[:, :dimensions]
    return points


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
