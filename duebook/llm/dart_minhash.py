"""DartMinHash (Christiani, 2020): signatures whose per-coordinate collision rate is the weighted Jaccard similarity.

Each element seeds a Poisson process of points ("darts") on a weight-by-rank plane. A dart hits a weighted set if it
falls below its element's weight. Every dart is assigned to one coordinate, and the signature stores the minimum rank
of the hits per coordinate. Only darts up to a small rank need to be generated, so the cost is the number of elements
plus k log k, not their product.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from duebook.llm.arrays import mix_hash, concat_ranges

# Lookup table of Poisson-distributed dart counts for a unit-area cell, indexed by 16 bits of the cell's hash.
_POISSON_BOUNDS = np.cumsum(
    [1 / (math.e * math.factorial(n_darts)) for n_darts in range(12)]
)
DARTS_PER_CELL = np.searchsorted(
    _POISSON_BOUNDS, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def dart_min_hash(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    size: int,
) -> np.ndarray:
    """Compute `n_sets` signatures of length `size` from parallel arrays of (set id, element hash, positive weight)."""
    total_weights = np.bincount(set_ids, weights, n_sets)
    min_ranks = np.full((n_sets, size), np.inf)
    target_darts = size * (math.log(size) + 2)
    while len(set_ids):
        for element_idx, darts, ranks in _generate_darts(
            elements, weights, target_darts / total_weights[set_ids]
        ):
            coordinates = ((darts >> 16 & 0xFFFF) * size >> 16).view(np.int64)
            np.minimum.at(
                min_ranks.ravel(), set_ids[element_idx] * size + coordinates, ranks
            )
        retry = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[retry]
        elements = elements[retry]
        weights = weights[retry]
        target_darts = 2 * target_darts
    return min_ranks.view(np.uint64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element index, hash and rank of each dart within an element's weight and rank limits.

    Both axes are split into regions at 1, 3, 7, etc., and each region into unit-area cells with the same aspect ratio.
    A high-weight element with a low rank limit therefore visits as few cells as a low-weight one with a high limit.
    """
    candidates = np.arange(len(elements))
    for region_height in (2**level for level in count()):
        active = candidates = candidates[weights[candidates] > region_height - 1]
        if not len(candidates):
            return
        for region_width in (2**level for level in count()):
            active = active[max_ranks[active] > region_width - 1]
            if not len(active):
                break
            # Extents within the region, in cells. Rows follow the weight axis and columns the rank axis.
            weight_extent = (weights[active] - (region_height - 1)) * (
                region_width / region_height
            )
            rank_extent = (max_ranks[active] - (region_width - 1)) * (
                region_height / region_width
            )
            n_cols = np.minimum(np.ceil(rank_extent), region_height).astype(np.intp)
            n_cells = (
                np.minimum(np.ceil(weight_extent), region_width).astype(np.intp)
                * n_cols
            )
            active_idx = np.arange(len(active)).repeat(n_cells)
            rows, cols = np.divmod(concat_ranges(0, n_cells), n_cols[active_idx])
            seeds = mix_hash(
                elements[active][active_idx],
                (region_width + rows) << 32 | (region_height + cols),
            )

            n_darts = DARTS_PER_CELL[(seeds >> 48).view(np.int64)].astype(np.intp)
            cells = np.arange(len(seeds)).repeat(n_darts)
            darts = mix_hash(seeds[cells], concat_ranges(0, n_darts))
            active_idx = active_idx[cells]
            rank_pos = cols[cells] + (darts >> 32).view(np.int64) / 2**32
            weight_pos = rows[cells] + (darts & 0xFFFF).view(np.int64) / 2**16
            (hit,) = (
                (weight_pos < weight_extent[active_idx])
                & (rank_pos < rank_extent[active_idx])
            ).nonzero()
            yield active[active_idx[hit]], darts[hit], region_width - 1 + rank_pos[
                hit
            ] * (region_width / region_height)
