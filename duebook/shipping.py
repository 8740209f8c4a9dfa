"""Utilities for distributing the package to Spark's Python workers."""

import gc
import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from duebook.sources.files import HadoopPath
from duebook.sources.scratch import create_work_folder

REUSED_BYTES = 16 * 2**20

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).resolve().parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        zip_path = f"{create_work_folder(spark, 'code')}/{package_dir.name}-code.zip"
        HadoopPath(spark, zip_path).create(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


@cache
def settle_worker() -> None:
    """Speed up short tasks by excluding imported modules from the garbage collection a worker runs after each task."""
    gc.collect()
    gc.freeze()
    # After freeing a block this large, glibc reuses memory for smaller allocations instead of faulting in new pages.
    bytes(REUSED_BYTES)
