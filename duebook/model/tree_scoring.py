"""Batch scoring of tree ensembles directly from feature columns, without assembling a feature vector per row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from duebook.model.binning import Binning, as_array, to_feature_major
from duebook.model.trees import Tree
from duebook.shipping import ship_package


@dataclass(frozen=True)
class TreeScorer:
    """A JSON-serializable scorer for a tree ensemble.

    Each entry in `tests` is a split condition: the feature name, whether it is categorical, and the category index or
    threshold that routes a row to the right child. Each tree holds its leaves as (node, weighted value) pairs and its
    internal nodes as (node, test index) pairs, with children before their parents.
    """

    tests: list[tuple[str, bool, float]]
    trees: list[tuple[list[tuple[int, float]], list[tuple[int, int]]]]
    boosted: bool

    @classmethod
    def of(
        cls,
        weighted_trees: Sequence[tuple[Tree, float]],
        binning: Binning,
        *,
        boosted: bool
    ) -> Self:
        columns = list(binning.columns.items())
        tests = {}
        trees = []
        for tree, weight in weighted_trees:
            internal_nodes = []
            for node, split in sorted(tree.splits.items(), reverse=True):
                name, bin_spec = columns[split.column]
                test = (
                    (name, True, split.low)
                    if isinstance(bin_spec, int)
                    else (name, False, split.threshold)
                )
                internal_nodes.append((node, tests.setdefault(test, len(tests))))
            trees.append(
                (
                    [(leaf, weight * tree.mean(leaf)) for leaf in tree.leaves()],
                    internal_nodes,
                )
            )
        return cls(list(tests), trees, boosted)

    def column(self, spark: SparkSession, features: Mapping[str, Column]) -> Column:
        """Return a column with the predicted probability of label 1."""
        ship_package(spark)
        feature_names = list(features)

        @arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                self._probabilities(
                    dict(zip(feature_names, to_feature_major(batch))), len(batch)
                )
            )

        return probability(as_array(features.values()))

    def _probabilities(
        self, features: Mapping[str, np.ndarray], batch_size: int
    ) -> np.ndarray:
        @cache
        def goes_right(test_index: int) -> np.ndarray:
            name, is_categorical, value = self.tests[test_index]
            return (
                features[name] == value if is_categorical else features[name] > value
            ).view(np.uint8)

        raw_scores = np.zeros(batch_size)
        for leaves, internal_nodes in self.trees:
            index_type = np.min_scalar_type(len(leaves)).type
            leaf_indices_by_node = {
                leaf: index_type(index) for index, (leaf, _) in enumerate(leaves)
            }
            for node, test_index in internal_nodes:
                left = leaf_indices_by_node.pop(2 * node)
                right = leaf_indices_by_node.pop(2 * node + 1)
                # A branchless select is several times faster than `np.where`.
                leaf_indices_by_node[node] = left ^ (
                    goes_right(test_index) * (left ^ right)
                )
            (leaf_indices,) = leaf_indices_by_node.values()
            raw_scores += np.array([value for _, value in leaves]).take(leaf_indices)
        return (
            1 / (1 + np.exp(-2 * raw_scores))
            if self.boosted
            else raw_scores / len(self.trees)
        )


class BatchScoredTrees(PipelineModel):
    """A pipeline with a single MLlib tree model and a `scorer` that computes the same probabilities faster in bulk."""

    def __init__(self, stages: list[Transformer], scorer: TreeScorer):
        super().__init__(stages)
        self.scorer = scorer
