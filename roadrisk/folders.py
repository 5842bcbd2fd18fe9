"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def matches(self) -> list[StoragePath]:
        """Expand this path as a glob pattern and return the matching files and directories."""
        statuses = self._files.globStatus(self._path) or []
        return [
            StoragePath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def rename(self, path: str) -> None:
        """Rename the file to ``path``. Never overwrites an existing file."""
        target = StoragePath(self._spark, path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(str(self))
