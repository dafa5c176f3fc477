"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    path: str
    size: int
    modified: int


class FileSystemClient:
    def __init__(self, spark: SparkSession):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._open(location)
        return fs.exists(path)

    def absolute_path(self, location: str) -> str:
        """Return the absolute path, without scheme or host."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toUri().getPath()

    def children(self, folder: str) -> list[str]:
        fs, path = self._open(folder)
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def walk(self, pattern: str) -> Iterator[FileStatus]:
        """Recursively list the files at a path or glob pattern, skipping children that Spark treats as hidden."""
        fs, path = self._open(pattern)
        if not (pending := list(fs.globStatus(path) or [])):
            raise FileNotFoundError(f"There is nothing at {pattern}.")
        while pending:
            status = pending.pop()
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                pending += [
                    child
                    for child in children
                    if not child.getPath().getName().startswith((".", "_"))
                ]
            else:
                yield FileStatus(
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )

    def read_text(self, location: str) -> str:
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        fs, path = self._open(location)
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {location}")
