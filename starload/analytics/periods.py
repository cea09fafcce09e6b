"""Sales aggregated by calendar period, date and time of day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.analytics.measures import get_sales_in_range, sale_aggregates
from starload.functions.calendar import Period, period_label
from starload.functions.clock import local_date, minute_of_day
from starload.functions.keys import date_key, time_key
from starload.model import STAGE_SALE
from starload.plans.calendars import FIRST_DAY, LAST_DAY, dim_date, dim_time
from starload.sources.extracts import Source


def aggregate_sales_by_period(staging: Source, periods: Sequence[Period]) -> DataFrame:
    """Aggregate sales by UTC year and period. If periods overlap, the first one listed takes precedence."""
    day = F.col("day")
    return (
        staging.read(STAGE_SALE)
        .filter("sale_date IS NOT NULL")
        .withColumn("day", local_date(F.col("sale_date")))
        .groupBy(F.year(day).alias("year"), period_label(day, periods).alias("period"))
        .agg(*sale_aggregates())
    )


def aggregate_sales_by_day(
    staging: Source, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return the full date dimension, ordered by id, with sales totals for each UTC day."""
    totals = (
        get_sales_in_range(staging, first_day, last_day)
        .groupBy("day")
        .agg(*sale_aggregates())
    )
    keyed_totals = totals.withColumn("key", date_key(F.col("day"))).drop("day")
    return _join_totals(dim_date(staging.spark, first_day, last_day), keyed_totals)


def aggregate_sales_by_minute(staging: Source, time_zone: str = "UTC") -> DataFrame:
    """Return the full time dimension, ordered by id, with sales totals for each minute of the day across all dates."""
    join_key = time_key(minute_of_day(F.col("sale_date"), time_zone)).alias("key")
    return _join_totals(
        dim_time(staging.spark),
        staging.read(STAGE_SALE).groupBy(join_key).agg(*sale_aggregates()),
    )


def _join_totals(dimension: DataFrame, totals: DataFrame) -> DataFrame:
    joined = dimension.join(totals, F.col("id").cast("int") == F.col("key"), "left")
    return joined.drop("key").fillna(0, ["sale_count", "amount", "value"]).orderBy("id")
