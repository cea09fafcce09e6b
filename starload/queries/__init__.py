"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of Parquet extracts and is never written to. Jobs that write tables use a new
scratch warehouse and read their result back from it.

Most queries have a matching ``*_SQL`` constant: an independent reference implementation in DuckDB SQL,
over views named after the extracts. The tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starload.queries import (
    audits,
    calendars,
    dependencies,
    metadata,
    models,
    reports,
    staging,
    star,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's modules, keyed by name."""
    return {
        name: function
        for module in (
            staging,
            star,
            calendars,
            metadata,
            dependencies,
            audits,
            reports,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
