"""NumPy utilities for ragged arrays: many short lists stored contiguously in one flat array."""

from functools import cache

import numpy as np

# Increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Each worker caches hash powers for this many symbols; powers for longer texts are computed on demand and not cached.
POWER_CACHE_SIZE = 2**19


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Each `salt` gives an independent hash of the same value."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * GOLDEN_RATIO_64
    )
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    ends = lengths.cumsum(dtype=np.int64)
    return (starts - ends + lengths).repeat(lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[0] = is_boundary[size] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def count_distinct(
    row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row index, top 48 hash bits, count) for each distinct hash per row. Supports up to 65,536 rows."""
    keys = np.sort(row_indices.astype(np.uint64) << 48 | hashes >> 16)
    run_starts, counts = find_runs(keys)
    keys = keys[run_starts]
    return (keys >> 48).astype(np.intp), keys & np.uint64(2**48 - 1), counts


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class SliceHashes:
    """Polynomial rolling hashes of slices of an unsigned array, in O(1) per slice. Equal slices have equal hashes."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        powers, self._inverse_powers = (
            _get_cached_powers() if size <= POWER_CACHE_SIZE else _compute_powers(size)
        )
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of every sliding window of `window_size` symbols."""
        differences = self._sums[window_size:] - self._sums[:-window_size]
        return differences * self._inverse_powers[: len(differences)]


def _compute_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(GOLDEN_RATIO_64), -1, 2**64)
    return np.cumprod(np.full(size, GOLDEN_RATIO_64)) * GOLDEN_RATIO_64, np.cumprod(
        np.full(size, inverse, np.uint64)
    )


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(POWER_CACHE_SIZE)
