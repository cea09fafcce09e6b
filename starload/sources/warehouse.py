"""The warehouse: the root directory for all job output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starload import filesystem
from starload.model import (
    FACT_SALE,
    META_TABLES,
    STAGE_SALE,
    STAGE_TABLES,
    timestamp_field,
    number,
    text,
)
from starload.sources.extracts import Source
from starload.sources.tables import Table
from starload.specs import Field, TableSpec

_QUARANTINE_FIELDS = (
    number("row_id"),
    text("reason"),
    text("record", limit=None, json=True),
    number("fingerprint"),
    text("job"),
    timestamp_field("load_time"),
)


class Warehouse:
    """A collection of tables stored under ``<location>/<namespace>/<name>``.

    Args:
        seed: fallback source for staging and metadata tables that have never been written, so loads
            can start from existing extracts without copying them first.
        sale_buckets: number of buckets, by key, for new sale staging and fact tables. Bucketing adds one
            shuffle to a full write, but later upserts never shuffle the existing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: Source | None = None,
        sale_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.seed = seed
        self.sale_buckets = sale_buckets

    def table(self, spec: TableSpec) -> Table:
        """Open the table at its latest committed version."""
        return self._open(Table, spec)

    def read(self, spec: TableSpec, version: int | None = None) -> DataFrame:
        """Read the latest version of the table, or time travel to an earlier ``version``."""
        return self._open(Table, spec, version).read()

    def quarantine(self, spec: TableSpec) -> Table:
        """Open the table's quarantine, which stores each rejected row's id or ``seq``, reason and JSON record."""
        return self.table(
            TableSpec(
                "quarantine",
                spec.name,
                _QUARANTINE_FIELDS,
                key=("row_id", "fingerprint"),
            )
        )

    def save(
        self, namespace: str, name: str, df: DataFrame, key: Sequence[str] = ()
    ) -> Table:
        """Overwrite a table with a derived result, taking the schema from ``df``."""
        fields = tuple(Field(column.name, column.dataType) for column in df.schema)
        table = self.table(TableSpec(namespace, name, fields, key=tuple(key)))
        table.replace(df).commit()
        return table

    def unused_paths(self) -> list[str]:
        """List the paths that a retention job may delete, across all tables in the warehouse."""
        return [
            path
            for namespace in filesystem.glob_names(self.spark, f"{self.location}/*")
            for name in filesystem.glob_names(
                self.spark, f"{self.location}/{namespace}/*"
            )
            if (
                table := self.table(TableSpec(namespace, f"{namespace}_{name}", ()))
            ).exists
            for path in table.unused_paths()
        ]

    def _open(
        self, table_cls: type[Table], spec: TableSpec, version: int | None = None
    ) -> Table:
        seed_reader = (
            self.seed.read
            if self.seed is not None and spec in (*STAGE_TABLES, *META_TABLES)
            else None
        )
        num_buckets = self.sale_buckets if spec in (STAGE_SALE, FACT_SALE) else None
        location = f"{self.location}/{spec.namespace}/{spec.short_name}"
        return table_cls(self.spark, location, spec, seed_reader, num_buckets, version)
