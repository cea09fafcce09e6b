"""Table specifications: columns, keys, defaults and length limits.

Parquet does not enforce these constraints, so the loads read them from here and enforce them in Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from starload.errors import SchemaMismatchError


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points; ``default`` is used when the column is omitted."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: object = None
    json: bool = False


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table by applying ``rule`` to ``column``. Each partition can be rewritten independently.

    If ``follows_from_key`` is false, an upsert has to look up which partitions contain its keys.
    """

    name: str
    column: str
    rule: Callable[[Column], Column]
    follows_from_key: bool = True

    def part(self) -> Column:
        """Return the row's partition value, or 0 if the column is null."""
        return F.coalesce(self.rule(F.col(self.column)), F.lit(0)).cast("bigint")


@dataclass(frozen=True)
class CompositeKey:
    """A key made of ``columns`` and encoded as ``text``. The first column determines the row's partition."""

    columns: tuple[str, ...]
    text: Column


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        key: the primary key columns, on which upserts match.
        update: the columns that an upsert overwrites. All others keep their initial value.
        unique: additional columns that each have a unique constraint.
        division: the partitioning scheme for a large table.
        compact: whether to minimize file size. Avoid for lookup tables that are broadcast based on their size.
    """

    namespace: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    update: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    division: PartitionSpec | None = None
    compact: bool = False

    @property
    def short_name(self) -> str:
        """The table name without its namespace prefix, e.g. ``customer`` for ``stage_customer``."""
        return self.name.removeprefix(f"{self.namespace}_")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def keyed_by(self, composite_key: CompositeKey) -> TableSpec:
        """Return a copy of this spec that drops the key fields and is keyed by the composite key's columns."""
        fields = tuple(field for field in self.fields if field.name not in self.key)
        return replace(self, fields=fields, key=composite_key.columns)

    def check_schema(self, actual_schema: StructType) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"{field.name} should be {field.type.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.fields
            if actual_types.get(field.name) != field.type.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
