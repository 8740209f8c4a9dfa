"""Skew-aware joins that broadcast only tables known to be small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, isnull, lit

from duebook.sources.scratch import materialize

# Maximum size of a table that is broadcast in full, as estimated by `fits_broadcast`.
MAX_BROADCAST_BYTES = 96 * 2**20

# A key is hot if it has at least this many rows. The most frequent hot keys are broadcast; any key beyond that limit
# holds at most 1 / MAX_HOT_KEYS of the table, which is about one task's share on a large cluster.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000


def as_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is auto-broadcastable, so that sizing it and joining it do not compute it twice."""
    return df if _is_auto_broadcastable(df) else materialize(df)


def join_group_values(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str | None = None,
    row_id: str = "id_cxc",
) -> DataFrame:
    """Left join the non-key columns of `lookup_df` to `df`, using null-safe key equality.

    `lookup_df` must have one row per key. Its size is estimated first (see `as_lookup_table`). If it is small enough,
    it is broadcast and `df` is not shuffled.

    Otherwise, a window or plain join would send all rows of a hot key to one task. To avoid that skew, those rows get
    their values from a broadcast of just the hot keys and pass through the shuffle join unmatched, salted by `row_id`.
    Hot keys are found by counting rows in `df`, unless `lookup_df` was aggregated from `df` and `size` names its row
    count column.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    key_hash = f"xxhash64({', '.join(keys)})"
    hashed = lookup_df.withColumn("hash", expr(key_hash))

    def join_condition(prefix: str, hash_expr: str) -> Column:
        # Written so that the hash is the only equi-join key: a single bigint is fastest to sort and probe.
        keys_equal = (
            f"coalesce({key} = {prefix}{key}, {key} IS NULL AND {prefix}{key} IS NULL)"
            for key in keys
        )
        return expr(" AND ".join([f"{hash_expr} = {prefix}hash", *keys_equal]))

    if fits_broadcast(lookup_df):
        joined = df.join(
            broadcast(_prefix_columns(hashed, "_any_")),
            join_condition("_any_", key_hash),
            "left",
        )
        return joined.selectExpr(
            *df.columns, *(f"_any_{name} AS {name}" for name in value_cols)
        )

    if size:
        hot_lookup = _get_hot_keys(hashed, size)
    else:
        counts = (
            df.groupBy(*keys)
            .agg(expr("count(*) AS _rows"))
            .withColumn("hash", expr(key_hash))
        )
        hot_keys = _get_hot_keys(counts, "_rows").join(
            _prefix_columns(hashed, "_any_"), join_condition("_any_", "hash"), "left"
        )
        hot_lookup = hot_keys.selectExpr(
            *keys, "hash", *(f"_any_{name} AS {name}" for name in value_cols)
        )
    is_hot = "_hot_hash IS NOT NULL"
    return (
        df.join(
            broadcast(_prefix_columns(hot_lookup, "_hot_")),
            join_condition("_hot_", key_hash),
            "left",
        )
        .join(
            _prefix_columns(hashed, "_any_"),
            join_condition("_any_", f"if({is_hot}, xxhash64({row_id}), {key_hash})"),
            "left",
        )
        .selectExpr(
            *df.columns,
            *(
                f"if({is_hot}, _hot_{name}, _any_{name}) AS {name}"
                for name in value_cols
            ),
        )
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key is in the single-column `keys_df`, using null-safe equality.

    The key range is pushed down to the scan of `df` to skip files and row groups outside it. If `keys_df` is small
    enough to broadcast, `df` is not shuffled. Otherwise both sides are, so use `semi_join_skewed_keys` if the key may
    be skewed.
    """
    if not _is_auto_broadcastable(df):
        (key,) = keys_df.columns
        min_key, max_key, has_null = keys_df.selectExpr(
            f"min({key})", f"max({key})", f"any({key} IS NULL)"
        ).first()
        df = df.filter(
            col(key).between(min_key, max_key) | (isnull(key) & lit(bool(has_null)))
        )
    return _filter_by_keys(df, keys_df, "left_semi")


def semi_join_skewed_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like `semi_join_keys`, for a key that may be skewed in `df`, such as the account. `keys_df` must be distinct."""
    flagged = join_group_values(
        df, keys_df.withColumn("_wanted", lit(True)), keys_df.columns
    )
    return flagged.filter("_wanted").drop("_wanted")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key is not in `keys_df`, the complement of `semi_join_keys`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    (key,) = keys_df.columns
    lookup_df = keys_df.toDF("_listed")
    lookup_df = (
        broadcast(lookup_df) if fits_broadcast(keys_df) else lookup_df.distinct()
    )
    return df.join(lookup_df, expr(f"{key} <=> _listed"), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, based on its estimated size as a hash table.

    Each row counts as one hash entry, plus 16 bytes per column and the byte length of its strings.
    """
    if _is_auto_broadcastable(df):
        return True
    string_lengths = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join([f"{_entry_bytes(len(df.columns))}L", *string_lengths])
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def keys_fit_broadcast(n_keys: int) -> bool:
    """Like `fits_broadcast`, for a single numeric column with a known row count. Does not trigger a Spark job."""
    return n_keys * _entry_bytes(1) <= MAX_BROADCAST_BYTES


def _entry_bytes(n_columns: int) -> int:
    return 16 * (n_columns + 1)


def _get_hot_keys(df: DataFrame, size: str) -> DataFrame:
    return (
        df.filter(f"{size} >= {HOT_KEY_ROWS}")
        .orderBy(desc(size), "hash")
        .limit(MAX_HOT_KEYS)
    )


def _is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the plan's size estimate is within the auto-broadcast threshold. Does not trigger a Spark job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))
