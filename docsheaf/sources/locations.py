"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A local path or a URI such as ``hdfs://...``."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path).rstrip("/")
        # Caches the Hadoop FileSystem and Path class, shared with all child locations.
        self._java: list = path._java if isinstance(path, Location) else []

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        child = Location(self._spark, self)
        child._text = f"{self._text}/{name}"
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    @contextmanager
    def scratch_folder(self) -> Iterator[Location]:
        """Create a temporary subdirectory and delete it when the context exits."""
        folder = self / f"docsheaf-scratch-{uuid.uuid4().hex}"
        folder.make_folder()
        try:
            yield folder
        finally:
            file_system, path = folder._resolve()
            file_system.delete(path, True)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        file_system, path = self._resolve()
        _, temp_path = Location(
            self._spark, f"{self._text}.{uuid.uuid4().hex}.draft"
        )._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self._text)

    def move_once(self, target: Location) -> None:
        """Move this file or directory idempotently, doing nothing if the target already exists."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        if file_system.exists(target_path):
            return
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path) and not file_system.exists(
            target_path
        ):
            raise OSError(f"cannot move {self} to {target}")

    def _resolve(self) -> tuple:
        if not self._java:
            path_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
            hadoop_conf = self._spark._jsc.hadoopConfiguration()
            self._java[:] = (
                path_class(self._text).getFileSystem(hadoop_conf),
                path_class,
            )
        file_system, path_class = self._java
        return file_system, path_class(self._text)
