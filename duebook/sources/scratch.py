"""Staging storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Each task sorts its rows by bucket, using about ten times their Parquet size in memory. Small splits avoid spills.
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BUCKETING_SPLIT_SIZE = "32m"

_bucketing_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may fall back on a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir(), "duebook").path
    )
    return spark.sparkContext.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique subdirectory of the checkpoint directory that is retained until the application ends."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark), purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Reliably checkpoint `rows` to avoid recomputation, preserving partitioning and sort order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Stage `rows` as Parquet. Prefer this to `materialize` for large tables that benefit from column pruning."""
    return write_and_reread(
        rows, f"{create_work_folder(rows.sparkSession, 'staged')}/rows"
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage_as_parquet`, but clean up on exit so long-running streams do not fill the checkpoint directory."""
    with TemporaryFolder(
        rows.sparkSession, get_checkpoint_folder(rows.sparkSession), "staged"
    ) as staging_dir:
        yield write_and_reread(rows, f"{staging_dir}/rows")


@contextmanager
def staged_in_buckets(rows: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """Like `staged`, but bucketed by `key`. Identically bucketed tables can be joined repeatedly without a shuffle.

    Wide rows are much smaller in Parquet than in row-oriented shuffle files.
    """
    spark = rows.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    with TemporaryFolder(spark, get_checkpoint_folder(spark), "staged") as staging_dir:
        with _use_small_splits(spark):
            rows.write.bucketBy(buckets, key).saveAsTable(
                table_name, "parquet", path=f"{staging_dir}/rows", compression="zstd"
            )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def write_and_reread(
    rows: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame that reads the written files."""
    rows.write.parquet(path, mode=mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the input split size to `BUCKETING_SPLIT_SIZE`, unless the user has configured one."""
    with _bucketing_lock:
        configured_size = spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
        spark.conf.set(MAX_PARTITION_BYTES_KEY, configured_size or BUCKETING_SPLIT_SIZE)
        try:
            yield
        finally:
            if not configured_size:
                spark.conf.unset(MAX_PARTITION_BYTES_KEY)
