"""Distributed connected components, and spanning edges for graphs that fit in a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from duebook.llm.frames import skew_join_summary, materialize
from duebook.llm.tasks import coalesce_batches, map_batches

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000
CONTRACTION_BATCH_BYTES = 16 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (node, root), map each non-root node to its `root`, the smallest node in its component.

    Each task first contracts a bounded number of edges. Large-star and small-star steps (Kiveris et al., 2014) then
    alternate until only stars remain. No step increases the edge count, and a chain of n nodes takes about log n steps.
    """
    edges = materialize(edges.select("node", "root"))
    contracted = materialize(
        map_batches(
            edges.coalesce(math.ceil((edges.count() + 1) / LINKS_PER_TASK)),
            _contract_links,
            LINKS_SCHEMA,
        )
    )
    while True:
        symmetric_edges = contracted.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        min_neighbours = _find_min_neighbours(symmetric_edges)
        if min_neighbours.filter("lowest < centre AND n_rows > 1").isEmpty():
            return contracted
        larger_neighbours = skew_join_summary(
            symmetric_edges.filter("neighbour > centre"),
            materialize(min_neighbours),
            "centre",
        )
        large_star = materialize(
            larger_neighbours.selectExpr(
                "neighbour AS centre", "least(centre, lowest) AS neighbour"
            ).distinct()
        )
        smaller_neighbours = skew_join_summary(
            large_star, materialize(_find_min_neighbours(large_star)), "centre"
        )
        small_star = smaller_neighbours.selectExpr(
            "if(neighbour = lowest, centre, neighbour) AS node", "lowest AS root"
        )
        contracted = materialize(small_star.distinct())


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, CONTRACTION_BATCH_BYTES):
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_min_neighbours(neighbours: DataFrame) -> DataFrame:
    return neighbours.groupBy("centre").agg(
        F.min("neighbour").alias("lowest"), count("*").alias("n_rows")
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to n_nodes - 1 and edges (`left`, `right`)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
