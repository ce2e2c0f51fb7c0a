"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system, resolved from its path. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._resolve(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        entries = self._system.listStatus(self._resolve(relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def has_data_files(self, relative_path: str) -> bool:
        """Return whether the path contains a file, at any depth, that Spark does not treat as hidden."""
        if not self.exists(relative_path):
            return False
        files = self._system.listFiles(self._resolve(relative_path), True)
        while files.hasNext():
            if not files.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self._resolve(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(relative_path) or not self._system.rename(
            temp_path, self._resolve(relative_path)
        ):
            raise FileExistsError(f"{self.path}/{relative_path}")

    def move(self, relative_path: str, destination: str) -> None:
        """Move a file or folder to `destination`, a full path that must not already exist."""
        old_path = self._resolve(relative_path)
        new_path = self._hadoop_path(destination)
        if self._system.exists(new_path) or not self._system.rename(old_path, new_path):
            raise OSError(
                f"Could not move {self.path}/{relative_path} to {destination}"
            )

    @contextmanager
    def temporary_subfolder(self, name: str | None = None) -> Iterator[str]:
        """Create a new subfolder, yield its path, and delete only that subfolder on exit."""
        name = name or f"touchline-{uuid.uuid4().hex}"
        temp_dir = self._resolve(name)
        if self._system.exists(temp_dir) or not self._system.mkdirs(temp_dir):
            raise OSError(f"Could not make a new folder in {self.path}")
        try:
            yield f"{self.path}/{name}"
        finally:
            self._system.delete(temp_dir, True)
