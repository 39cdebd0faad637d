"""Utilities for small metadata files on any file system that Spark supports."""

import json
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on one of the session's Hadoop file systems: local, HDFS or an object store.

    Methods take paths relative to this folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.handle().getFileSystem(spark._jsc.hadoopConfiguration())

    def handle(self, name: str = "") -> Any:
        """Return the Hadoop ``Path`` for a relative path."""
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self.file_system.mkdirs(self.handle())

    def has(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self.file_system.exists(self.handle(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self.file_system.globStatus(self.handle(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self.file_system.open(self.handle(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file, failing if it already exists."""
        temp_path = self.handle(f"{name}.{uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(temp_path, self.handle(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


def find_next_free_number(after: int, is_taken: Callable[[int], bool]) -> int:
    """Find the first free number above ``after`` by exponential search, assuming no gaps."""
    step = 1
    while is_taken(after + step):
        after, step = after + step, 2 * step
    candidates = range(after + 1, after + step)
    return candidates.start + bisect_left(
        candidates, True, key=lambda number: not is_taken(number)
    )


class AtomicPointer:
    """A JSON value that is updated atomically, even on file systems without atomic overwrite.

    Each update writes a new versioned file, and the highest version holds the current value.
    """

    def __init__(self, root: Folder, name: str):
        self._root = root
        self._name = name
        self._seen = 0
        self._read = lru_cache(maxsize=1)(root.read_json)

    def get(self) -> dict[str, Any]:
        """Return the current value, or an empty dict if none has been written."""
        version = self._last_number()
        return dict(self._read(self._file(version))) if version else {}

    def move(self, value: dict[str, Any], version: int | None = None) -> None:
        """Commit a new value, failing if another writer has already committed ``version``."""
        self._root.create_json(self._file(version or self._last_number() + 1), value)

    def _last_number(self) -> int:
        self._seen = (
            find_next_free_number(
                self._seen, lambda version: self._root.has(self._file(version))
            )
            - 1
        )
        return self._seen

    def _file(self, version: int) -> str:
        return f"{self._name}/{version:09d}.json"
