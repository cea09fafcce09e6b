"""The source interface for jobs and its usual implementation: Parquet extracts, read in batch or as streams."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starload import filesystem
from starload.errors import MissingTableError
from starload.scratch import get_scratch_dir
from starload.specs import TableSpec


class Source(Protocol):
    """Interface for reading tables by spec from extracts, a database or a warehouse."""

    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's declared columns. Raises on a schema mismatch."""


class Snapshot:
    """A source wrapper that copies each table to the scratch directory on first read.

    Loads scan their input more than once. The snapshot ensures that a live database is queried only once and
    that every scan sees the same rows.
    """

    def __init__(self, source: Source) -> None:
        self.spark = source.spark
        self._source = source
        self._copies: dict[TableSpec, DataFrame] = {}

    def read(self, spec: TableSpec) -> DataFrame:
        if spec not in self._copies:
            temp_dir = filesystem.TemporaryDirectory(
                self.spark, get_scratch_dir(self.spark)
            )
            self._source.read(spec).write.parquet(temp_dir.location, mode="append")
            self._copies[spec] = self.spark.read.schema(spec.schema).parquet(
                temp_dir.location
            )
        return self._copies[spec]


class Extracts:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._checked: set[TableSpec] = set()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def discover(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        if not filesystem.exists(self.spark, self.path(name)):
            raise MissingTableError(f"{self.location} has no table {name}")
        return self.spark.read.parquet(self.path(name))

    def read(self, spec: TableSpec) -> DataFrame:
        self._check(spec)
        return self.spark.read.schema(spec.schema).parquet(self.path(spec.name))

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        self._check(spec)
        reader = self.spark.readStream.schema(spec.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory unless the path is a glob, so wrap the name in braces.
        return reader.parquet(self.path(f"{{{spec.name}}}"))

    def _check(self, spec: TableSpec) -> None:
        # With an explicit schema, Spark would silently fill missing columns with nulls.
        if spec not in self._checked:
            spec.check_schema(self.discover(spec.name).schema)
            self._checked.add(spec)
