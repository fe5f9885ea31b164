"""Path utilities and I/O for small JSON files on any file system supported by Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API, which also supports HDFS and object stores."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def unique(self, prefix: str) -> Location:
        """Return a child path with a random suffix to avoid collisions between writers."""
        return self / f"{prefix}-{uuid.uuid4().hex[:12]}"

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def signature(self) -> tuple[int, int, int]:
        """Return the file count, total bytes and modification time, used to detect table rewrites."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return (
            summary.getFileCount(),
            summary.getLength(),
            fs.getFileStatus(path).getModificationTime(),
        )

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a JSON file in place, overwriting any existing content."""
        fs, path = self._resolve()
        _write_document(fs, path, document)

    def commit_json(self, document: Any) -> None:
        """Create a JSON file atomically by renaming a temporary file. Fails if it already exists."""
        fs, path = self._resolve()
        temp_path = self._hadoop_path(
            path.getParent(), f".{path.getName()}.{uuid.uuid4().hex}"
        )
        _write_document(fs, temp_path, document)
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was committed by another writer")

    def temporary_child(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self.unique(prefix)
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[Location]:
        """Yield a unique subdirectory path without creating it, and delete it when the context exits."""
        child = self.unique(prefix)
        fs, path = child._resolve()
        try:
            yield child
        finally:
            fs.delete(path, True)

    def copy_to(self, target: Location) -> None:
        """Copy this file or directory to ``target``, which must not exist yet."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            *self._resolve(),
            *target._resolve(),
            False,
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def _hadoop_path(self, *parts: str | JavaObject) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(*parts)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop_path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def _write_document(fs: JavaObject, path: JavaObject, document: Any) -> None:
    content = bytearray(json.dumps(document, indent=1, default=str).encode())
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
