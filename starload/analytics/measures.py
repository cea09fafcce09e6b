"""Shared helpers for the reports.

Reports aggregate sales by staging id before joining to the dimensions. This reduces skewed keys, such as
a busy store or the walk-in customer, to a few rows before any join or window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.clock import local_date, in_date_range
from starload.model import STAGE_SALE, DimensionSpec
from starload.plans.calendars import FIRST_DAY, LAST_DAY
from starload.sources.extracts import Source


def sale_aggregates() -> list[Column]:
    """Return the ``sale_count``, ``amount`` and ``value`` aggregates. ``value`` sums price, not price times amount."""
    return [
        F.count("*").alias("sale_count"),
        F.sum("amount").alias("amount"),
        F.sum("price").alias("value"),
    ]


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def get_sales_in_range(
    staging: Source, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return staged sales in a UTC date range, with a ``day`` column. Defaults to the date dimension's range."""
    sale_date = F.col("sale_date")
    return (
        staging.read(STAGE_SALE)
        .filter(in_date_range(sale_date, first_day, last_day))
        .withColumn("day", local_date(sale_date))
    )


def select_members(staging: Source, spec: DimensionSpec, *attributes: str) -> DataFrame:
    """Select a dimension's staging id and natural key, aliased as in sales and reports, plus any ``attributes``."""
    return staging.read(spec.stage).select(
        F.col("id").alias(spec.stage_id),
        F.col("nk_number").alias(spec.feed_key),
        *attributes,
    )


def replace_id_with_natural_key(
    totals: DataFrame, staging: Source, spec: DimensionSpec, *attributes: str
) -> DataFrame:
    """Replace a dimension's staging id with its natural key, dropping unmatched rows. Expects few rows per key."""
    other_columns = [name for name in totals.columns if name != spec.stage_id]
    joined = totals.join(select_members(staging, spec, *attributes), spec.stage_id)
    return joined.select(spec.feed_key, *attributes, *other_columns)


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Return a generator expression that produces one row per ``day`` in the inclusive date range."""
    offsets = F.sequence(F.lit(0), F.lit((last_day - first_day).days))
    return F.explode(
        F.transform(offsets, lambda offset: F.date_add(F.lit(first_day), offset))
    ).alias("day")
