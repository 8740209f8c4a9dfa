"""Spark session setup and utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Stores streaming state on executor disks, so it is not limited by executor memory.
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "duebook", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint folder come from `spark-submit` or `conf`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # Cap the size of generated methods, because the JVM interprets larger ones instead of JIT-compiling them.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(conf or {})})
        .getOrCreate()
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Results are returned in the order of `actions`. If any fail, the first exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, zip(*rows), strict=True))), schema
    )
