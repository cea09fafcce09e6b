"""Calendar attributes and labels for date columns. They work for any year and table size, without a join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import zero_pad


@dataclass(frozen=True)
class Period:
    """A named annual date range with inclusive ``mmdd`` bounds. It may cross the year boundary."""

    name: str
    first: str
    last: str

    def __post_init__(self) -> None:
        for day in (self.first, self.last):
            try:
                date.fromisoformat(f"2000{day}")
            except ValueError:
                raise ValueError(
                    f"period {self.name!r}: {day!r} is not a month and day"
                ) from None


# Fixed-date holidays by national calendar, as mmdd.
HOLIDAYS = {
    "american": ("0101", "0704", "1225", "1226"),
    "austrian": ("0101", "0106", "0501", "0815", "1101", "1208", "1225", "1226"),
    "canadian": ("0101", "0701", "1225", "1226"),
}

# Retail seasons. All other days are labelled "Normal".
SEASONS = (
    Period("Summer break", "0701", "0831"),
    Period("Christmas season", "1115", "1225"),
    Period("Winter break", "1226", "0106"),
)


def month_day(day: Column) -> Column:
    """Return the month and day as an ``mmdd`` integer."""
    return F.month(day) * 100 + F.dayofmonth(day)


def month_name(day: Column, language: str = "en") -> Column:
    """Return the full month name. ``language`` is a BCP 47 tag, such as ``de`` or ``de-AT``."""
    return F.get(
        _localized_names(
            [date(2001, month, 1) for month in range(1, 13)], "LLLL", language
        ),
        F.month(day) - 1,
    )


def weekday_name(day: Column, language: str = "en") -> Column:
    monday_to_sunday = [
        date.fromisocalendar(2001, 1, weekday) for weekday in range(1, 8)
    ]
    return F.get(_localized_names(monday_to_sunday, "EEEE", language), F.weekday(day))


def _localized_names(
    sample_dates: Sequence[date], pattern: str, language: str
) -> Column:
    """Format the sample dates into an array of localized names, which the optimizer constant-folds."""
    # date_format only outputs English, so use to_csv, which accepts a locale.
    csv_line = F.to_csv(
        F.struct(*map(F.lit, sample_dates)), {"dateFormat": pattern, "locale": language}
    )
    return F.split(csv_line, ",")


def year_label(day: Column) -> Column:
    return zero_pad(F.year(day), 4)


def formatted_date(day: Column) -> Column:
    """Format a date as day, month and year, e.g. ``29. 02. 2008``."""
    separator = F.lit(". ")
    return F.concat(
        zero_pad(F.dayofmonth(day), 2),
        separator,
        zero_pad(F.month(day), 2),
        separator,
        year_label(day),
    )


def quarter_label(day: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def year_quarter(day: Column) -> Column:
    """Format a date as year and quarter, e.g. ``2008/Q1``."""
    return F.concat(year_label(day), F.lit("/"), quarter_label(day))


def year_month(day: Column) -> Column:
    """Format a date as year and month, e.g. ``2008/02``."""
    return F.concat(year_label(day), F.lit("/"), zero_pad(F.month(day), 2))


def iso_year(day: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), day)


def iso_year_week(day: Column) -> Column:
    """Format a date as ISO year and week, e.g. ``2009/01`` for 2008-12-29."""
    return F.concat(
        zero_pad(iso_year(day), 4), F.lit("/"), zero_pad(F.weekofyear(day), 2)
    )


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def weekend_label(day: Column) -> Column:
    return F.when(is_weekend(day), "Weekend").when(day.isNotNull(), "Weekday")


def is_holiday(day: Column, holidays: Sequence[str]) -> Column:
    return month_day(day).isin([int(holiday) for holiday in holidays])


def holiday_label(day: Column, holidays: Sequence[str]) -> Column:
    return F.when(is_holiday(day, holidays), "Holiday").when(
        day.isNotNull(), "No holiday"
    )


def period_label(day: Column, periods: Sequence[Period] = SEASONS) -> Column:
    """Return the name of the first period that contains the date, or ``Normal`` if none does."""
    mmdd = month_day(day)
    label = F.when(day.isNull(), None)
    for period in periods:
        after_start = mmdd >= int(period.first)
        before_end = mmdd <= int(period.last)
        label = label.when(
            (
                after_start & before_end
                if period.first <= period.last
                else after_start | before_end
            ),
            period.name,
        )
    return label.otherwise("Normal")


def week_start(day: Column) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(day, F.weekday(day))


def week_end(day: Column) -> Column:
    return F.date_add(week_start(day), 6)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def month_end(day: Column) -> Column:
    return F.last_day(day)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
