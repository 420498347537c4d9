"""Path and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessible from every node in the cluster."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, as required by the catalog."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._list(pattern))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob."""
        return len(self._list(pattern)) > 0

    def _list(self, pattern: str) -> Sequence[Any]:
        fs, path = self._resolve()
        glob_filter = self._hadoop("GlobFilter")(pattern)
        return fs.listStatus(path, glob_filter) if fs.exists(path) else []

    def make_folder(self) -> Location:
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_json(self, value: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A directory created by this process, and therefore the only kind it may delete."""

    @classmethod
    def create(cls, parent: Location, prefix: str) -> TemporaryFolder:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        temp_dir = cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        fs, path = temp_dir._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    def subfolder(self, name: str) -> TemporaryFolder:
        """Return a subdirectory, creating it if needed."""
        return TemporaryFolder(self.spark, (self / name).make_folder().path)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
