"""Parquet tables with atomic overwrite, append and upsert, so readers never see a partial write."""

import math
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from duebook.operators.lookup import (
    fits_broadcast,
    keys_fit_broadcast,
    semi_join_keys,
    anti_join_keys,
)
from duebook.sources.commit_log import (
    SUBFOLDER_PREFIX,
    Commit,
    CommitLog,
    new_subfolder_name,
)
from duebook.sources.files import HadoopPath
from duebook.sources.scratch import staged

# Above this many update or append folders, compact them into one, or into the base at this fraction of its size.
MAX_UPDATE_FOLDERS = 8
REWRITE_SHARE = 0.2

# The base of a keyed table is hash-partitioned by key into clusters, so lookups can prune unneeded subfolders.
CLUSTER_COLUMN = "key_cluster"
ROWS_PER_CLUSTER = 50_000
MAX_CLUSTERS = 200_000
# When sizing the clusters of a key-only table, count this many keys as one row to avoid creating many small files.
BARE_KEYS_PER_ROW = 16


class StoredTable:
    """A merge-on-read Parquet table made up of the base and update folders listed in the latest commit.

    An upsert writes only changed rows, so its cost scales with the batch size rather than the table size. Superseded
    folders are retained for in-flight readers. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, path)

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._log.version

    def exists(self) -> bool:
        return self.version > 0

    def size(self) -> int:
        """Return the size in bytes of the current snapshot's files."""
        content = self._log.require_latest()
        return self._size(content["base"] + content["updates"])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._log.require_latest())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, pruning clusters if the base is clustered by that key."""
        content = self._log.require_latest()
        return semi_join_keys(
            self._rows(content, _count_keys_per_cluster(keys_df, content)), keys_df
        )

    def unknown(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the input rows whose `key` is null or not in the table. Prunes clusters as `lookup` does."""
        content = self._log.require_latest()
        keys_df = rows.select(key)
        cluster_counts = _count_keys_per_cluster(keys_df, content)
        existing_keys_df = self._rows(content, cluster_counts).select(key)
        # Pre-filtering with a key set too large to broadcast would shuffle both sides twice instead of once.
        if cluster_counts is None or keys_fit_broadcast(sum(cluster_counts.values())):
            existing_keys_df = semi_join_keys(existing_keys_df, keys_df)
        return rows.join(existing_keys_df, key, "left_anti")

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        key: str | None = None,
    ) -> None:
        """Overwrite the table. `check` validates the written rows before the commit and can raise to abort it.

        If `key` is given, rows must be unique on it. They are counted first, then clustered for `lookup`.
        """
        previous_commit = self._log.latest()
        content = self._new_base(rows, key)
        if check:
            check(self._rows(content))
        self._log.commit(content, after=previous_commit)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows to an unkeyed table, creating it if needed. Empty input leaves an existing table unchanged."""
        previous_commit = self._log.latest()
        new_folder = self._write(rows, partition_by)
        content = previous_commit or {
            "schema": rows.schema.jsonValue(),
            "base": [],
            "updates": [],
        }
        if previous_commit and self._scan(new_folder, content).isEmpty():
            return
        folders = [*content["base"], new_folder]
        if len(folders) > 1 + MAX_UPDATE_FOLDERS:
            retained = (
                folders[:1]
                if self._size(folders[1:]) < REWRITE_SHARE * self._size(folders[:1])
                else []
            )
            folders = [
                *retained,
                self._write(
                    self._rows(content | {"base": folders[len(retained) :]}),
                    partition_by,
                ),
            ]
        self._log.commit(content | {"base": folders}, after=previous_commit)

    def upsert(self, rows: DataFrame, key: str, delete_if: str = "false") -> None:
        """Insert or update rows, which must be unique on `key`, creating the table if needed.

        A row matching the SQL predicate `delete_if` is a tombstone for its key. Use the same `key` and `delete_if` for
        all upserts into a table. `rows` may add columns to the schema; these are null for existing rows.
        """
        previous_commit = self._log.latest()
        if previous_commit is None:
            with staged(rows.filter(f"NOT ({delete_if})")) as initial_df:
                self.replace(initial_df, key=key)
            return
        updates = [*previous_commit["updates"], self._write(rows)]
        content = previous_commit | {
            "schema": rows.schema.jsonValue(),
            "key": key,
            "delete_if": delete_if,
            "updates": updates,
        }
        self._log.commit(self._compacted(content), after=previous_commit)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which are safe to delete only when no job is using the table."""
        content = self._log.require_latest()
        folders = (
            name
            for name in HadoopPath(self.spark, self.path).child_names()
            if name.startswith(SUBFOLDER_PREFIX)
        )
        return [
            f"{self.path}/{name}"
            for name in folders
            if name not in content["base"] + content["updates"]
        ]

    def _compacted(self, content: Commit) -> Commit:
        too_many_folders = len(content["updates"]) > MAX_UPDATE_FOLDERS
        needs_rewrite = too_many_folders and self._size(
            content["updates"]
        ) >= REWRITE_SHARE * self._size(content["base"])
        # If the updated keys are too large to broadcast, every subsequent read would shuffle the entire base.
        if needs_rewrite or not fits_broadcast(self._updated_keys(content)):
            return content | self._new_base(self._rows(content), content["key"])
        return (
            content | {"updates": [self._write(self._updated_rows(content))]}
            if too_many_folders
            else content
        )

    def _new_base(self, rows: DataFrame, key: str | None) -> Commit:
        cluster_size = ROWS_PER_CLUSTER * (
            BARE_KEYS_PER_ROW if rows.columns == [key] else 1
        )
        num_clusters = (
            min(math.ceil(rows.count() / cluster_size), MAX_CLUSTERS) if key else 1
        )
        if num_clusters > 1:
            folder = self._write(
                rows.withColumn(CLUSTER_COLUMN, _cluster_id(key, num_clusters)),
                [CLUSTER_COLUMN],
            )
        else:
            folder = self._write(rows)
        return {
            "schema": rows.schema.jsonValue(),
            "base": [folder],
            "updates": [],
            "key": key,
            "clusters": num_clusters,
        }

    def _rows(
        self, content: Commit, clusters: Collection[int] | None = None
    ) -> DataFrame:
        base_df = reduce(
            DataFrame.union,
            (self._scan(folder, content, clusters) for folder in content["base"]),
        )
        if not content["updates"]:
            return base_df
        updates_df = self._updated_rows(content).filter(f"NOT ({content['delete_if']})")
        return anti_join_keys(base_df, self._updated_keys(content)).union(updates_df)

    def _updated_keys(self, content: Commit) -> DataFrame:
        key_dfs = (
            self._scan(folder, content).select(content["key"])
            for folder in content["updates"]
        )
        return reduce(DataFrame.union, key_dfs)

    def _updated_rows(self, content: Commit) -> DataFrame:
        update_dfs = [self._scan(folder, content) for folder in content["updates"]]
        if len(update_dfs) == 1:
            return update_dfs[0]
        combined_df = reduce(
            DataFrame.union,
            (df.withColumn("_layer", lit(i)) for i, df in enumerate(update_dfs)),
        )
        rank = expr(
            f"row_number() OVER (PARTITION BY {content['key']} ORDER BY _layer DESC)"
        )
        return (
            combined_df.withColumn("_rank", rank)
            .filter("_rank = 1")
            .drop("_layer", "_rank")
        )

    def _scan(
        self, folder: str, content: Commit, clusters: Collection[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(content["schema"])
        path = f"{self.path}/{folder}"
        if clusters is not None:
            path = f"{path}/{CLUSTER_COLUMN}={{{','.join(map(str, clusters))}}}"
            if not HadoopPath(self.spark, path).has_match():
                return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(path).selectExpr(*schema.names)

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = new_subfolder_name()
        if partition_by:
            # Unlike repartition, rebalance splits skewed partitions across multiple tasks.
            rows = rows.hint("rebalance", *partition_by)
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=list(partition_by))
        return folder

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            HadoopPath(self.spark, f"{self.path}/{folder}").size() for folder in folders
        )


def get_or_create_lookup_table(rows: DataFrame, key: str, path: str) -> StoredTable:
    """Return the table at `path`. If it does not exist, create it from `rows`, clustered for lookups by `key`."""
    table = StoredTable(rows.sparkSession, path)
    if not table.exists():
        table.replace(rows, key=key)
    return table


def _count_keys_per_cluster(
    keys_df: DataFrame, content: Commit
) -> dict[int, int] | None:
    """Return the number of keys per cluster ID, or None if the table is not clustered by that key."""
    (key,) = keys_df.columns
    if content.get("key") != key or content.get("clusters", 1) <= 1:
        return None
    return dict(
        keys_df.groupBy(_cluster_id(key, content["clusters"])).count().collect()
    )


def _cluster_id(key: str, clusters: int) -> Column:
    return pmod(xxhash64(key), lit(clusters))
