"""Convert timestamps to the local date and minute in a given time zone.

Spark's ``to_date`` and ``hour`` depend on the session time zone. These functions use epoch
arithmetic instead, so a job produces the same keys on every cluster.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _local_epoch_seconds(timestamp: Column, zone: str) -> Column:
    return F.unix_seconds(
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )


def local_date(timestamp: Column, zone: str = "UTC") -> Column:
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(timestamp, zone) / SECONDS_PER_DAY).cast("int")
    )


def minute_of_day(timestamp: Column, zone: str = "UTC") -> Column:
    """Return whole minutes since local midnight, from 0 to 1439."""
    return (
        F.pmod(_local_epoch_seconds(timestamp, zone), F.lit(SECONDS_PER_DAY)) / 60
    ).cast("int")


def epoch_minute(timestamp: Column, zone: str = "UTC") -> Column:
    """Return minutes since the epoch in local time, which uniquely identifies the local date and minute."""
    return F.floor(_local_epoch_seconds(timestamp, zone) / 60)


def in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls within an inclusive range of UTC dates. Supports predicate pushdown."""
    start, end = (
        datetime.combine(day, time.min, UTC)
        for day in (start_date, end_date + timedelta(days=1))
    )
    return (timestamp >= F.lit(start)) & (timestamp < F.lit(end))


def next_daily_run(timestamp: Column, run_time: time) -> Column:
    """Return the date of the first run at or after ``timestamp`` for a job scheduled daily at ``run_time`` UTC."""
    offset_micros = (
        run_time.hour * 3600 + run_time.minute * 60 + run_time.second
    ) * 1_000_000
    return F.date_add(
        local_date(F.timestamp_micros(F.unix_micros(timestamp) - (offset_micros + 1))),
        1,
    )
