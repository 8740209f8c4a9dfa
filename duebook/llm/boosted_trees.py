"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array: the children of node i are 2i + 1 and 2i + 2.

    A node that does not split has an infinite threshold and routes all rows to its left child.
    """

    base_logit: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of `values`, traversing all trees level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return sigmoid(
            self.base_logit + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingTrainer:
    """Training hyperparameters. `prior` acts as one pseudo-observation and is the prediction if there is no data."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 255
    l2: float = 1.0
    min_gain: float = 1.0
    prior: float = 0.8

    def fit(self, values: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit trees by Newton boosting on log loss, building one histogram per node and feature at each level."""
        rate = (labels.sum() + self.prior) / (len(labels) + 1)
        shape = self.n_trees, 2**self.depth - 1
        leaves = np.zeros((self.n_trees, 2**self.depth))
        model = BoostedTrees(
            np.log(rate / (1 - rate)),
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            leaves,
        )
        edges = np.array([self._edges(column) for column in values.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, values.T, strict=True)]
        )
        rows = np.arange(len(labels))
        logits = np.full(len(labels), model.base_logit)
        for tree in range(self.n_trees):
            probs = sigmoid(logits)
            gradients, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for n_nodes in (2**level for level in range(self.depth)):
                features, split_bins = self._best_splits(
                    bins, nodes, n_nodes, gradients, hessians
                )
                model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
                model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (bins[features[nodes], rows] > split_bins[nodes])
            grad_sum, hess_sum = (
                np.bincount(nodes, stat, 2**self.depth)
                for stat in (gradients, hessians)
            )
            leaves[tree] = self.learning_rate * grad_sum / (hess_sum + self.l2)
            logits += leaves[tree, nodes]
        return model

    def _edges(self, column: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as midpoints between adjacent values, at quantiles and in the widest gaps."""
        distinct, counts = np.unique(column, return_counts=True)
        midpoints = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
        n_gaps = self.n_bins // 8
        quantiles = np.searchsorted(
            counts.cumsum(), np.linspace(0, len(column), self.n_bins - n_gaps)
        )
        edges = midpoints[
            np.union1d(
                quantiles, np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
            )
        ]
        return np.pad(edges, (0, self.n_bins - len(edges)), constant_values=np.inf)

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        hist_ids = bins + nodes * self.n_bins
        grad_sum, hess_sum = (
            np.stack(
                [
                    np.bincount(ids, stat, n_nodes * self.n_bins).reshape(n_nodes, -1)
                    for ids in hist_ids
                ],
                1,
            ).cumsum(2)
            for stat in (gradients, hessians)
        )
        left_score = grad_sum**2 / (hess_sum + self.l2)
        right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + self.l2
        )
        gains = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), self.n_bins)
        return features, np.where(
            gains.max(axis=1) >= self.min_gain, split_bins, self.n_bins - 1
        )
