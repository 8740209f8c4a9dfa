"""Reproducible stratified splits with exact sizes, computed without sorting or shuffling rows.

Each receivable gets a seeded 64-bit hash of its id, which is unique per id. Ordering a class by hash and splitting it
at given ranks yields exact split sizes. Only the hashes at those boundaries are needed, and a few counting passes find
them. A row's split is then a deterministic expression of its id and class, unaffected by row order, partitioning or
executor loss.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duebook.model.features import LABEL
from duebook.operators.evaluation import HOLDOUT_FOLD
from duebook.operators.order_statistics import OrderStatisticFinder
from duebook.sources.scratch import stage_as_parquet

SEED = 42
FOLDS = 5
HOLDOUT_SHARE = Fraction(1, 5)

type PartSizes = Callable[[dict[int, int]], dict[int, list[int]]]


def assign_holdout_and_folds(
    df: DataFrame,
    holdout_share: Fraction = HOLDOUT_SHARE,
    n_folds: int = FOLDS,
    seed: int = SEED,
    by: str = LABEL,
) -> Column:
    """Assign 0 to holdout rows and 1 to `n_folds` to training rows, in equal-sized folds stratified on `by`.

    The holdout contains `holdout_share` of the rows, rounded up, and does not depend on the number of folds.
    """

    def get_split_sizes(class_counts: dict[int, int]) -> dict[int, list[int]]:
        holdout_counts = _allocate_largest_remainder(
            math.ceil(holdout_share * sum(class_counts.values())), class_counts
        )
        return {
            label: [
                holdout_counts[label],
                *_split_evenly(n - holdout_counts[label], n_folds),
            ]
            for label, n in class_counts.items()
        }

    return _assign_stratified_splits(
        df, by, f"xxhash64('holdout', {seed}, id_cxc)", get_split_sizes
    )


def is_holdout(
    df: DataFrame,
    holdout_share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
    by: str = LABEL,
) -> Column:
    """Return a predicate matching the holdout rows of `assign_holdout_and_folds`."""
    return assign_holdout_and_folds(df, holdout_share, 1, seed, by) == HOLDOUT_FOLD


def assign_encoding_folds(
    df: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Assign equal-sized folds 1 to `n_folds`, stratified by label and independent of `assign_holdout_and_folds`."""
    hash_expr = f"xxhash64('encoding', {seed}, id_cxc)"
    return (
        _assign_stratified_splits(
            df,
            LABEL,
            hash_expr,
            lambda counts: {
                label: _split_evenly(n, n_folds) for label, n in counts.items()
            },
        )
        + 1
    )


def assign_account_folds(
    df: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Assign folds 1 to `n_folds`, keeping each account's rows together and spreading accounts evenly across folds."""
    accounts = stage_as_parquet(df.select("num_cta").distinct())
    hash_expr = f"xxhash64('account', {seed}, num_cta)"
    return (
        _assign_stratified_splits(
            accounts,
            "0",
            hash_expr,
            lambda counts: {
                label: _split_evenly(n, n_folds) for label, n in counts.items()
            },
        )
        + 1
    )


def _assign_stratified_splits(
    df: DataFrame, by: str, hash_expr: str, get_split_sizes: PartSizes
) -> Column:
    """Return each row's zero-based split index. `get_split_sizes` maps class counts to per-class split sizes."""
    finder = OrderStatisticFinder(
        df.selectExpr(f"{by} AS grp", f"{hash_expr} AS value", "1 AS weight"),
        "shiftright(value, 54)",
    )
    class_counts = {label: span.size for label, span in finder.whole.items()}
    start_ranks = {
        label: [start for start in accumulate(sizes) if start < class_counts[label]]
        for label, sizes in get_split_sizes(class_counts).items()
    }
    boundaries = finder.at(start_ranks)
    # Nest with the first boundary outermost so that evaluation short-circuits: rows in the first split are hashed once.
    split_expr = max_boundaries = max(map(len, boundaries.values()), default=0)
    for index in reversed(range(max_boundaries)):
        when_clauses = " ".join(
            f"WHEN {label} THEN {bounds[index]}L"
            for label, bounds in boundaries.items()
            if index < len(bounds)
        )
        split_expr = (
            f"if({hash_expr} >= CASE {by} {when_clauses} END, {split_expr}, {index})"
        )
    return expr(str(split_expr))


def _split_evenly(total: int, n_splits: int) -> list[int]:
    return [total // n_splits + (index < total % n_splits) for index in range(n_splits)]


def _allocate_largest_remainder(total: int, sizes: dict[int, int]) -> dict[int, int]:
    """Allocate `total` in proportion to `sizes` using the largest remainder method."""
    quotas = {
        label: Fraction(total * size, sum(sizes.values()))
        for label, size in sizes.items()
    }
    allocations = {label: math.floor(quota) for label, quota in quotas.items()}
    for label in sorted(quotas, key=lambda label: allocations[label] - quotas[label])[
        : total - sum(allocations.values())
    ]:
        allocations[label] += 1
    return allocations
