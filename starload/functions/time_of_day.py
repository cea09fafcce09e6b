"""Time-of-day attributes derived from the minute of the day (0 to 1439)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import zero_pad

MINUTES_PER_DAY = 1440

# Time ranges as (label, start, end), with inclusive bounds. All other minutes are labelled "Night".
DAYPARTS = (
    ("Morning", "06:00", "08:29"),
    ("AM", "08:30", "11:59"),
    ("PM", "12:00", "17:59"),
    ("Evening", "18:00", "22:29"),
)
DAYLIGHT = (("Day", "07:00", "19:59"),)


def hour_of(minute: Column) -> Column:
    return (minute / 60).cast("int")


def add_minutes(minute: Column, offset: Column | int) -> Column:
    """Add a positive or negative offset in minutes, wrapping around at midnight."""
    return F.pmod(minute + offset, F.lit(MINUTES_PER_DAY))


def format_time(minute: Column, separator: str = ":") -> Column:
    """Format the minute as a 24-hour time, such as ``08:05``."""
    return F.concat(
        zero_pad(hour_of(minute), 2), F.lit(separator), zero_pad(minute % 60, 2)
    )


def quarter_hour_start(minute: Column) -> Column:
    return minute - minute % 15


def quarter_hour(minute: Column) -> Column:
    """Return the label of the 15-minute interval containing the minute, such as ``08:15 – 08:29``."""
    start = quarter_hour_start(minute)
    return F.concat(
        format_time(start), F.lit(" – "), format_time(add_minutes(start, 14))
    )


def daypart(minute: Column) -> Column:
    return _time_range_label(minute, DAYPARTS)


def day_night(minute: Column) -> Column:
    return _time_range_label(minute, DAYLIGHT)


def _time_range_label(
    minute: Column, time_ranges: Sequence[tuple[str, str, str]]
) -> Column:
    label = F.when(minute.isNull(), None)
    for name, start, end in time_ranges:
        label = label.when(
            minute.between(_parse_minute_of_day(start), _parse_minute_of_day(end)), name
        )
    return label.otherwise("Night")


def _parse_minute_of_day(text: str) -> int:
    parsed = time.fromisoformat(text)
    return parsed.hour * 60 + parsed.minute
