"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def make_directory(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern, in sorted order."""
    fs, path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or ()]


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, path = _resolve_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, content: str) -> None:
    """Create or overwrite a small file. Not atomic: a concurrent reader may see an empty file."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(content.encode())


def create_if_absent(spark: SparkSession, location: str, content: str) -> bool:
    """Create a file atomically by renaming a temporary file. Return ``False`` if it already exists."""
    fs, path = _resolve_path(spark, location)
    temp_suffix = f".{uuid.uuid4().hex}.draft"
    write_text(spark, location + temp_suffix, content)
    return not fs.exists(path) and fs.rename(path.suffix(temp_suffix), path)


class TemporaryDirectory:
    """A uniquely named directory that is deleted by ``remove()`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent}/work-{uuid.uuid4().hex}"
        self._system, self._path = _resolve_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
