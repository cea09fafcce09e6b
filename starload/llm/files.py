"""Stream binary files directly from tasks, since Spark's readers load each file fully into memory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of matching files, in partitions of similar total size."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads, given its full URI as reported by Spark."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that a retried task simply overwrites the output."""
    filesystem, path = _resolve_filesystem(address)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    if address.startswith("file:"):
        return LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(address.replace("s3a://", "s3://", 1), safe=":/@"))
