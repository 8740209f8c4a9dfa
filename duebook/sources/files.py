"""Lightweight metadata operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API, using the Spark session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted names of the files and subfolders in this folder."""
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def has_match(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        return bool(self._file_system.globStatus(self._path))

    def read_json(self) -> dict[str, Any]:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def create_json(self, content: dict[str, Any]) -> None:
        self.create(json.dumps(content).encode())

    def create(self, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(
                f"another writer created {self._path.toString()} first"
            )


class TemporaryFolder(HadoopPath):
    """A folder that is created on construction and deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create_folder()
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
