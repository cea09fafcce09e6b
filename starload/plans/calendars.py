"""Generated date and time dimensions: one row per day, and one row per minute of the day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import calendar, time_of_day
from starload.functions.calendar import HOLIDAYS, SEASONS, Period
from starload.functions.clock import local_date, minute_of_day
from starload.functions.keys import date_key, time_key
from starload.functions.text import zero_pad
from starload.scratch import checkpoint

# Start and end date, both inclusive.
DateRange = tuple[date, date]

# Default date range for the date dimension and the reports.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2009, 12, 31)
DEFAULT_DATE_RANGE = (FIRST_DAY, LAST_DAY)


def date_attributes(
    day: Column,
    language: str = "en",
    holidays: Mapping[str, Sequence[str]] = HOLIDAYS,
    periods: Sequence[Period] = SEASONS,
) -> dict[str, Column]:
    """Return the date dimension's column expressions for a date, in schema order."""
    return {
        "id": zero_pad(date_key(day), 8),
        "year": F.year(day),
        "month": F.month(day),
        "monthname": calendar.month_name(day, language),
        "day": F.dayofmonth(day),
        "dayofyear": F.dayofyear(day),
        "weekdayname": calendar.weekday_name(day, language),
        "calendarweek": F.weekofyear(day),
        "formatteddate": calendar.formatted_date(day),
        "quartal": calendar.quarter_label(day),
        "yearquartal": calendar.year_quarter(day),
        "yearmonth": calendar.year_month(day),
        "yearcalendarweek": calendar.iso_year_week(day),
        "weekend": calendar.weekend_label(day),
        **{
            f"{country}holiday": calendar.holiday_label(day, holiday_dates)
            for country, holiday_dates in holidays.items()
        },
        "period": calendar.period_label(day, periods),
        "cwstart": calendar.week_start(day),
        "cwend": calendar.week_end(day),
        "monthstart": calendar.month_start(day),
        "monthend": calendar.month_end(day).cast("timestamp_ntz"),
    }


def time_attributes(minute: Column) -> dict[str, Column]:
    """Return the time dimension's column expressions for a minute of the day, in schema order."""
    return {
        "id": time_of_day.format_time(minute, separator=""),
        "hour": time_of_day.hour_of(minute),
        "quarterhour": time_of_day.quarter_hour(minute),
        "minute": minute,
        "daytimename": time_of_day.daypart(minute),
        "daynight": time_of_day.day_night(minute),
    }


def dim_date(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY, **label_options
) -> DataFrame:
    """Build one row per day, in order. ``id`` is the date key as a string; ``label_options`` go to ``date_attributes``."""
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )
    return days.withColumns(date_attributes(F.col("date"), **label_options)).drop(
        "date"
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build one row per minute of the day, in order. ``id`` is the time key as four digits."""
    minutes = spark.range(time_of_day.MINUTES_PER_DAY, numPartitions=1).select(
        F.col("id").cast("int").alias("offset")
    )
    return minutes.withColumns(time_attributes(F.col("offset"))).drop("offset")


def build_sales_calendar(sales: DataFrame, language: str) -> DataFrame:
    """Build one row per day of the UTC years from the first sale to the last, with localized names and a sale count."""
    daily_counts = checkpoint(
        sales.filter("sale_date IS NOT NULL")
        .groupBy(local_date(F.col("sale_date")).alias("date"))
        .agg(F.count("*").alias("sale_count"))
    )
    epoch_days = F.sequence(
        F.unix_date(F.trunc(F.min("date"), "year")),
        F.unix_date(F.add_months(F.trunc(F.max("date"), "year"), 12)) - 1,
    )
    date_spine = daily_counts.agg(epoch_days.alias("days")).select(
        F.explode("days").alias("number")
    )
    day = F.col("date")
    return (
        date_spine.select(F.date_from_unix_date("number").alias("date"))
        .join(daily_counts, "date", "left")
        .select(
            zero_pad(date_key(day), 8).alias("id"),
            date_key(day).alias("date_key"),
            calendar.month_name(day, language).alias("monthname"),
            calendar.weekday_name(day, language).alias("weekdayname"),
            F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
        )
    )


def add_calendar_labels(
    sales: DataFrame, time_zone: str, country: str = "austrian"
) -> DataFrame:
    """Return each sale's date and time keys and calendar labels in ``time_zone``; all null if ``sale_date`` is null."""
    sale_date = F.col("sale_date")
    day = F.col("date")
    minute = F.col("minute_of_day")
    return sales.withColumns(
        {
            "date": local_date(sale_date, time_zone),
            "minute_of_day": minute_of_day(sale_date, time_zone),
        }
    ).select(
        "id",
        date_key(day).alias("id_dim_date"),
        time_key(minute).alias("id_dim_time"),
        minute,
        calendar.iso_year_week(day).alias("yearcalendarweek"),
        calendar.week_start(day).alias("cwstart"),
        calendar.month_end(day).alias("monthend"),
        calendar.weekend_label(day).alias("weekend"),
        calendar.holiday_label(day, HOLIDAYS[country]).alias(f"{country}holiday"),
        calendar.period_label(day).alias("period"),
        time_of_day.quarter_hour(minute).alias("quarterhour"),
        time_of_day.daypart(minute).alias("daytimename"),
        time_of_day.day_night(minute).alias("daynight"),
    )
