"""A commit log for atomically switching readers from one set of files to the next."""

import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from duebook.errors import MissingInputError
from duebook.sources.files import HadoopPath

SUBFOLDER_PREFIX = "data-"

type Commit = dict[str, Any]


class CommitLog:
    """A log of versioned JSON commit files, where the latest commit describes the folder's current contents.

    Writers write data to new subfolders before committing, so a failure at any point leaves the previous state intact.
    Concurrency is optimistic: if two writers start from the same commit, the second fails instead of undoing the first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if there are no commits."""
        commit = self.latest()
        return commit["version"] if commit else 0

    def latest(self) -> Commit | None:
        """Return the latest commit, including its `version` key, or None if there are no commits."""
        # Versions are contiguous, so exponential search finds the latest one without listing a long history.
        upper = 1
        while self._note(upper).exists():
            upper *= 2
        next_version = bisect_left(
            range(upper), True, upper // 2 + 1, key=lambda v: not self._note(v).exists()
        )
        return self._note(next_version - 1).read_json() if next_version > 1 else None

    def require_latest(self) -> Commit:
        """Return the latest commit. Raise `MissingInputError` if there is none, even if the folder contains files."""
        commit = self.latest()
        if commit is None:
            raise MissingInputError([self.path])
        return commit

    def commit(self, metadata: Commit, after: Commit | None) -> None:
        """Commit `metadata` as the version that follows the commit `after`."""
        version = after["version"] + 1 if after else 1
        self._note(version).create_json(metadata | {"version": version})

    def _note(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/_commits/{version:010d}.json")


def new_subfolder_name() -> str:
    """Generate a subfolder name that is unique across previous and concurrent write attempts."""
    return SUBFOLDER_PREFIX + uuid.uuid4().hex
