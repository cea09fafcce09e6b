"""Helpers for building Spark literals and quoting SQL identifiers."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal that is sent to the JVM in one call and constant-folded by the optimizer."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def quoted_name(identifier: str) -> str:
    """Quote an identifier for SQL statements that cannot be parameterized, such as ``CREATE TABLE``."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_sql_string(value: str) -> str:
    """Escape and quote a string literal for SQL statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
