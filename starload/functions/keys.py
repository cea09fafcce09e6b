"""Date and time dimension keys, and dot-separated composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import zero_pad
from starload.functions.time_of_day import hour_of


def date_key(day: Column) -> Column:
    """Convert a date to a ``yyyymmdd`` integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def time_key(minute: Column) -> Column:
    """Convert a minute of the day to an ``hhmm`` integer, e.g. 5 for 00:05."""
    return hour_of(minute) * 100 + minute % 60


def month_key(day_key: Column) -> Column:
    """Convert a date key to a ``yyyymm`` integer."""
    return (day_key / 100).cast("int")


def month_label(month: Column) -> Column:
    """Format a ``yyyymm`` key as a label, e.g. ``2008/02``."""
    return F.concat(
        zero_pad((month / 100).cast("int"), 4), F.lit("/"), zero_pad(month % 100, 2)
    )


def composite_key(*parts: Column, separator: str = ".") -> Column:
    """Concatenate the parts into a string key. Unlike ``concat_ws``, this returns null if any part is null."""
    concat_args = [
        arg for part in parts for arg in (F.lit(separator), part.cast("string"))
    ]
    return F.concat(*concat_args[1:])


def fact_key(
    customer_id: Column,
    article_id: Column,
    store_id: Column,
    day_key: Column,
    minute_key: Column,
) -> Column:
    """Build the natural key of a sales fact, e.g. ``7.12.3.20080229.0905``."""
    return composite_key(
        customer_id, article_id, store_id, zero_pad(day_key, 8), zero_pad(minute_key, 4)
    )
