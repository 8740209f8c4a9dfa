"""Gradient boosting on packed rows, with the loss, step sizes and early stopping rule of MLlib's `GBTClassifier`."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from duebook.model.binning import Binning, TrainingBlock, FeatureBundles, Codes
from duebook.model.trees import ROOT, Tree
from duebook.shipping import settle_worker

# Quantizing targets to this step makes their sums exact up to 2**31 rows, and independent of partitioning.
TARGET_QUANTIZATION_STEP = 2.0**-20
# Adding `COUNT_UNIT` to each target packs both the count and the target sum of up to this many rows into one double.
ROWS_PER_SUM = 2**14
COUNT_UNIT = 2.0**18

# Every pass rereads all rows, and chunks of this size stay in the CPU cache after being read.
ROWS_PER_CHUNK = 65_000

TREES_PER_CHECKPOINT = 20
MAX_DIRECT_REDUCE_PARTITIONS = 64


class _RowChunk(NamedTuple):
    """Rows stored as one array per feature bundle, with their current margins (None before the first tree).

    Row order encodes the split and label. `sizes` counts the unpaid and paid training rows, then the validation ones.
    """

    lines: list[np.ndarray]
    sizes: list[int]
    margins: np.ndarray | None

    @property
    def n_learned(self) -> int:
        return sum(self.sizes[:2])

    def signs(self) -> np.ndarray:
        return np.concatenate(
            [
                np.full(size, sign, np.int8)
                for size, sign in zip(self.sizes, (-1, 1, -1, 1))
            ]
        )


@dataclass(frozen=True)
class BoostedTreeTrainer:
    """Fits the first tree to the -1/+1 labels with weight 1, and each later tree to the loss's negative gradient."""

    binning: Binning
    max_depth: int
    min_rows_per_leaf: int
    learning_rate: float
    min_improvement: float

    def grow(
        self, blocks: RDD[TrainingBlock], max_trees: int
    ) -> list[tuple[Tree, float]]:
        """Train and return (tree, weight) pairs, stopping early once the validation loss no longer improves enough."""
        bundles = FeatureBundles(self.binning)
        trees = []
        best_loss = math.inf
        chunks = previous_chunks = blocks.flatMap(
            partial(_split_into_chunks, bundles)
        ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            root_histogram, _ = _aggregate_chunks(
                chunks, partial(_compute_root_histogram_and_loss, bundles)
            )
            while len(trees) < max_trees:
                tree, weight = self._next_tree(chunks, bundles, root_histogram), (
                    self.learning_rate if trees else 1.0
                )
                previous_chunks = chunks
                chunks = previous_chunks.map(
                    partial(_update_margins, bundles, tree, weight)
                )
                chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                if (len(trees) + 1) % TREES_PER_CHECKPOINT == 0:
                    chunks.checkpoint()
                root_histogram, (n_validation, total_loss) = _aggregate_chunks(
                    chunks, partial(_compute_root_histogram_and_loss, bundles)
                )
                previous_chunks.unpersist()
                loss = total_loss / n_validation
                if best_loss - loss < self.min_improvement * max(loss, 0.01):
                    break
                trees.append((tree, weight))
                best_loss = loss
        finally:
            previous_chunks.unpersist()
            chunks.unpersist()
        return trees

    def _next_tree(
        self,
        chunks: RDD[_RowChunk],
        bundles: FeatureBundles,
        root_histogram: np.ndarray,
    ) -> Tree:
        """Grow a tree using histogram subtraction: aggregate the smaller sibling and subtract it from the parent."""
        histograms = {ROOT: bundles.by_column(root_histogram)}
        tree = Tree(totals={ROOT: self.binning.whole(histograms[ROOT]).tolist()})
        for depth in range(self.max_depth):
            nodes = tree.level(depth)
            smaller_siblings = [
                min(pair, key=tree.totals.get) for pair in zip(nodes[::2], nodes[1::2])
            ]
            if smaller_siblings:
                sibling_histograms = _aggregate_chunks(
                    chunks,
                    partial(_compute_node_histograms, bundles, tree, smaller_siblings),
                )
                for node, histogram in zip(
                    smaller_siblings, map(bundles.by_column, sibling_histograms)
                ):
                    histograms |= {
                        node: histogram,
                        node ^ 1: histograms[node // 2] - histogram,
                    }
            for node in nodes:
                tree.grow(
                    node,
                    self.binning.splits,
                    self.binning.right(histograms[node]),
                    self.min_rows_per_leaf,
                )
        return tree


def _split_into_chunks(
    bundles: FeatureBundles, block: TrainingBlock
) -> Iterator[_RowChunk]:
    bundle_codes = bundles.lines(block.codes)
    group_ids = 2 * block.set_aside.view(np.int8) + block.labels
    for indices in np.array_split(
        np.argsort(group_ids, kind="stable"), math.ceil(len(group_ids) / ROWS_PER_CHUNK)
    ):
        yield _RowChunk(
            [codes.take(indices) for codes in bundle_codes],
            np.bincount(group_ids.take(indices), minlength=4).tolist(),
            None,
        )


def _aggregate_chunks(
    parts: RDD[_RowChunk], sums_of: Callable[[_RowChunk], list[np.ndarray]]
) -> list[np.ndarray]:
    chunk_sums = parts.mapPartitions(partial(_map_chunks, sums_of))
    return (
        chunk_sums.reduce(_add_elementwise)
        if parts.getNumPartitions() <= MAX_DIRECT_REDUCE_PARTITIONS
        else chunk_sums.treeReduce(_add_elementwise)
    )


def _map_chunks(
    sums_of: Callable[[_RowChunk], list[np.ndarray]], parts: Iterable[_RowChunk]
) -> Iterator[list[np.ndarray]]:
    settle_worker()
    return map(sums_of, parts)


def _add_elementwise(
    first: list[np.ndarray], second: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, first, second))


def _compute_histogram(
    bin_slices: list[slice],
    bundle_codes: Codes,
    signs: np.ndarray,
    margins: np.ndarray | None,
) -> np.ndarray:
    """Compute per-bin counts and target sums over the first `len(signs)` rows of `bundle_codes`."""
    histogram = np.zeros((2, bin_slices[-1].stop))
    for start in range(0, len(signs), ROWS_PER_SUM):
        batch = slice(start, min(start + ROWS_PER_SUM, len(signs)))
        targets = signs[batch].astype(float)
        if margins is not None:
            targets = (
                np.rint(
                    4
                    / TARGET_QUANTIZATION_STEP
                    * targets
                    / (1 + np.exp(2 * targets * margins[batch]))
                )
                * TARGET_QUANTIZATION_STEP
            )
        targets += COUNT_UNIT
        packed_sums = np.concatenate(
            [
                np.bincount(codes[batch], targets, bins.stop - bins.start)
                for codes, bins in zip(bundle_codes, bin_slices)
            ]
        )
        counts = np.rint(packed_sums / COUNT_UNIT)
        histogram[0] += counts
        histogram[1] += packed_sums - counts * COUNT_UNIT
    return histogram


def _compute_node_histograms(
    bundles: FeatureBundles, tree: Tree, nodes: list[int], part: _RowChunk
) -> list[np.ndarray]:
    histograms, signs = {}, part.signs()
    for node, indices in tree.rows_in(
        nodes, bundles.codes([codes[: part.n_learned] for codes in part.lines])
    ):
        bundle_codes = [codes.take(indices, mode="clip") for codes in part.lines]
        margins = (
            None if part.margins is None else part.margins.take(indices, mode="clip")
        )
        histograms[node] = _compute_histogram(
            bundles.cells, bundle_codes, signs.take(indices, mode="clip"), margins
        )
    return [histograms[node] for node in nodes]


def _compute_root_histogram_and_loss(
    bundles: FeatureBundles, part: _RowChunk
) -> list[np.ndarray]:
    """Compute the next tree's root histogram, and the count and total log loss of the validation rows."""
    training_signs, validation_signs = np.split(part.signs(), [part.n_learned])
    signed_margins = validation_signs * (
        0.0 if part.margins is None else part.margins[part.n_learned :]
    )
    loss_stats = np.array(
        [len(signed_margins), 2 * np.logaddexp(0, -2 * signed_margins).sum()]
    )
    return [
        _compute_histogram(bundles.cells, part.lines, training_signs, part.margins),
        loss_stats,
    ]


def _update_margins(
    bundles: FeatureBundles, tree: Tree, weight: float, part: _RowChunk
) -> _RowChunk:
    leaf_values = np.array([weight * tree.mean(leaf) for leaf in tree.leaves()])
    updates = leaf_values.take(tree.leaf_places(bundles.codes(part.lines)), mode="clip")
    return part._replace(
        margins=updates if part.margins is None else part.margins + updates
    )
