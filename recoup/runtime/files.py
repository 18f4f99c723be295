"""Directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def holds(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern relative to this directory."""
        statuses = self._system.globStatus(self._entry(pattern))
        return sorted(status.getPath().getName() for status in statuses or [])

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = self._make_subfolder(prefix)
        self._system.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a subdirectory that is deleted on context exit, and yield its path."""
        name = self._make_subfolder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(self._entry(name), True)

    def _make_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        return name

    def _entry(self, name: str):
        return self._hadoop_path(self.path, name)


class Journal:
    """A commit log of JSON files versioned sequentially from 1. The latest entry is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._latest: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` if the log is empty.

        Uses exponential search, since a stream writes too many entries to list on every call.
        """
        version, step = self._latest[0], 1
        while step:
            if self._folder.holds(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._latest[0]:
            self._latest = (
                version,
                json.loads(self._folder.read_text(self._name(version))),
            )
        return self._latest

    def publish(self, base_version: int, entry: dict) -> None:
        """Commit ``entry`` as ``base_version + 1``; fail if another writer committed first."""
        self._folder.publish_text(self._name(base_version + 1), json.dumps(entry))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
