"""Parse the start dates and cron expressions stored as strings in job metadata. Invalid input parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_START_DATE_PATTERN = r"\A\(([1-9][0-9]{3}), *([0-9]{1,2}), *([0-9]{1,2})\)\z"
_DAILY_CRON_PATTERN = r"\A *([0-5]?[0-9]) +([01]?[0-9]|2[0-3]) +\* +\* +\* *\z"


def matches_start_date_format(text: Column) -> Column:
    """Check whether a string has the format ``(2008, 3, 14)``, without validating the date itself."""
    return text.rlike(_START_DATE_PATTERN)


def start_date(text: Column) -> Column:
    return F.when(
        matches_start_date_format(text),
        F.regexp_replace(text, _START_DATE_PATTERN, "$1-$2-$3").try_cast("date"),
    )


def daily_start_minute(cron: Column) -> Column:
    """Return the minute of the day at which a cron expression like ``59 23 * * *`` fires, or null if it is not daily."""
    minute, hour = (
        F.regexp_extract(cron, _DAILY_CRON_PATTERN, group_index).try_cast("int")
        for group_index in (1, 2)
    )
    return hour * 60 + minute
