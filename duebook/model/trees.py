"""A decision tree grown level-wise from histograms that Spark aggregates over all training rows."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from duebook.model.binning import Codes, Split

ROOT = 1


@dataclass
class Tree:
    """A binary tree where node n has children 2n and 2n + 1. `totals` holds each node's row count and target sum."""

    splits: dict[int, Split] = field(default_factory=dict)
    totals: dict[int, list[float]] = field(default_factory=dict)

    def mean(self, node: int) -> float:
        count, target_sum = self.totals[node]
        return target_sum / max(count, 1)

    def gain(self, node: int) -> float:
        """Return the reduction in target variance from a node's split."""
        return float(_split_gain(self.totals[2 * node], self.totals[2 * node + 1]))

    def level(self, depth: int) -> list[int]:
        return (
            [node for node in self.totals if node >> depth == ROOT] if depth else [ROOT]
        )

    def leaves(self) -> list[int]:
        return [node for node in self.totals if node not in self.splits]

    def grow(
        self,
        node: int,
        splits: Sequence[Split],
        right_totals: np.ndarray,
        min_rows: int,
    ) -> None:
        """Split a node on the best of `splits`, if any has a positive gain.

        `right_totals` holds the right child's row count and target sum for each candidate split.
        """
        left_totals = np.array(self.totals[node])[:, None] - right_totals
        valid_indices = np.flatnonzero(
            np.minimum(left_totals[0], right_totals[0]) >= min_rows
        )
        gains = _split_gain(
            left_totals.take(valid_indices, axis=1),
            right_totals.take(valid_indices, axis=1),
        )
        if gains.any():
            best = valid_indices[gains.argmax()]
            self.splits[node] = splits[best]
            self.totals |= {
                2 * node: left_totals[:, best].tolist(),
                2 * node + 1: right_totals[:, best].tolist(),
            }

    def leaf_places(self, codes: Codes) -> np.ndarray:
        """Return each row's leaf as an index into `leaves()`."""
        leaves = self.leaves()
        leaf_indices_by_node = dict(
            zip(leaves, np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves))))
        )
        for node, split in sorted(self.splits.items(), reverse=True):
            left = leaf_indices_by_node.pop(2 * node)
            right = leaf_indices_by_node.pop(2 * node + 1)
            leaf_indices_by_node[node] = left ^ (
                split.goes_right(codes).view(np.uint8) * (left ^ right)
            )
        return np.broadcast_to(leaf_indices_by_node[ROOT], len(codes[0]))

    def rows_in(
        self, nodes: Collection[int], codes: Codes
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of `nodes` with the indices of the rows that reach it. No node may be an ancestor of another."""
        ancestors = {
            node >> steps for node in nodes for steps in range(1, node.bit_length())
        }
        stack = [(ROOT, np.ones(len(codes[0]), bool))]
        while stack:
            node, mask = stack.pop()
            if node in ancestors:
                right_mask = mask & self.splits[node].goes_right(codes)
                stack += [(2 * node, mask ^ right_mask), (2 * node + 1, right_mask)]
            elif node in nodes:
                yield node, mask.nonzero()[0]


def _split_gain(
    left: np.ndarray | list[float], right: np.ndarray | list[float]
) -> np.ndarray | float:
    (n_left, sum_left), (n_right, sum_right) = left, right
    return (
        n_left
        * n_right
        * ((sum_left / n_left - sum_right / n_right) / (n_left + n_right)) ** 2
    )
