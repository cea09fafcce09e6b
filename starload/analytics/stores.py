"""Store-level sales reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.analytics.measures import (
    replace_id_with_natural_key,
    get_sales_in_range,
    explode_date_range,
    select_members,
    sale_aggregates,
    sum_columns,
)
from starload.functions import calendar
from starload.functions.calendar import HOLIDAYS
from starload.functions.clock import minute_of_day
from starload.functions.time_of_day import daypart, quarter_hour, quarter_hour_start
from starload.model import DIM_STORE, FACT_SALE, STAGE_SALE, STAGE_STORE, STORE
from starload.operators.joins import lookup_join
from starload.plans.calendars import DEFAULT_DATE_RANGE, DateRange, dim_date
from starload.scratch import checkpoint
from starload.sources.extracts import Source

_SALES_IN_PERIOD_SQL = """
SELECT nk, id_store, sale_date, amount, price AS value FROM {sales}
WHERE sale_date >= timestamp_seconds(86400L * unix_date(:first_day))
  AND sale_date < timestamp_seconds(86400L * (unix_date(:last_day) + 1))
"""
_INCLUDED_STORES_SQL = "SELECT id AS id_store, name AS store_name FROM {stores} WHERE name != :excluded_store"


def extract_sales(
    staging: Source, *, first_day: date, last_day: date, excluded_store: str
) -> DataFrame:
    """Extract sales in an inclusive UTC date range for all stores except ``excluded_store``.

    Values are bound as query parameters, never interpolated into the SQL.
    """
    parameters = {
        "first_day": first_day,
        "last_day": last_day,
        "excluded_store": excluded_store,
    }
    if missing := [name for name, value in parameters.items() if value is None]:
        raise ValueError(f"no value for {', '.join(missing)}")
    sales = staging.spark.sql(
        _SALES_IN_PERIOD_SQL, args=parameters, sales=staging.read(STAGE_SALE)
    )
    stores = staging.spark.sql(
        _INCLUDED_STORES_SQL, args=parameters, stores=staging.read(STAGE_STORE)
    )
    return lookup_join(sales, stores, "id_store").select(
        "nk", "store_name", "sale_date", "amount", "value"
    )


def aggregate_store_sales_by_quarter(
    star_schema: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Aggregate sale count, units and value by store and date dimension quarter from a loaded star schema."""
    # Safe to broadcast: the date dimension has one row per day regardless of the fact table's size.
    quarters = F.broadcast(
        dim_date(star_schema.spark, *span).selectExpr(
            "int(id) AS id_dim_date", "yearquartal"
        )
    )
    totals = (
        star_schema.read(FACT_SALE)
        .join(quarters, "id_dim_date")
        .groupBy("id_dim_store", "yearquartal")
        .agg(F.count("*").alias("sale_count"), *sum_columns("amount", "value"))
    )
    stores = star_schema.read(DIM_STORE).selectExpr(
        "id AS id_dim_store", "nk AS store_nk", "name AS store_name"
    )
    return lookup_join(totals, stores, "id_dim_store").select(
        "store_nk", "store_name", "yearquartal", "sale_count", "amount", "value"
    )


def compute_sales_rollup(
    staging: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Roll up totals and exact customer counts by month, quarter, year and overall, per store and across all stores.

    Distinct counts over eight grouping sets would shuffle eight copies of the data. Instead, each customer
    is counted in the month of their first purchase in a period, which turns the distinct count into a sum.
    A customer's window partition has at most one row per store and month.
    """
    month = F.col("month")
    totals = (
        get_sales_in_range(staging, *span)
        .groupBy(
            "id_store", "id_customer", calendar.month_start(F.col("day")).alias("month")
        )
        .agg(*sale_aggregates())
    )
    monthly = lookup_join(totals, select_members(staging, STORE), "id_store")
    lag_columns = {
        "previous_here": F.lag(month).over(
            Window.partitionBy("id_customer", "store_nk").orderBy(month)
        ),
        "previous_anywhere": F.lag(month).over(
            Window.partitionBy("id_customer").orderBy(month, "store_nk")
        ),
    }
    purchases = monthly.repartition("id_customer").withColumns(lag_columns)

    def build_grouping(store: Column, previous_month: Column, grain: str) -> Column:
        period_start = F.lit(span[0]) if grain == "all" else F.trunc(month, grain)
        is_first = F.coalesce(previous_month < period_start, F.lit(True))
        return F.struct(
            store.alias("store"),
            F.lit(grain).alias("grain"),
            period_start.alias("start"),
            is_first.alias("is_first"),
        )

    period_labels = {
        "month": calendar.year_month(F.col("start")),
        "quarter": calendar.year_quarter(F.col("start")),
        "year": calendar.year_label(F.col("start")),
        "all": F.lit("all"),
    }
    store_scopes = (
        (F.col("store_nk"), F.col("previous_here")),
        (F.lit(None).cast("bigint"), F.col("previous_anywhere")),
    )
    groupings = F.array(
        *(
            build_grouping(store, previous_month, grain)
            for store, previous_month in store_scopes
            for grain in period_labels
        )
    )
    period = F.coalesce(
        *(
            F.when(F.col("grain") == grain, label)
            for grain, label in period_labels.items()
        )
    )
    return (
        purchases.select(F.inline(groupings), "sale_count", "amount", "value")
        .groupBy(F.col("store").alias("store_nk"), "grain", "start")
        .agg(
            F.count_if("is_first").alias("customer_count"),
            *sum_columns("sale_count", "amount", "value"),
        )
        .select(
            "store_nk",
            period.alias("period"),
            "grain",
            "sale_count",
            "customer_count",
            "amount",
            "value",
        )
    )


def build_daily_store_series(
    staging: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Build a gap-filled daily series per store, from the first sale date to the last across all stores.

    Includes the 7-day rolling value, the month-to-date value and the number of consecutive days without sales.
    """
    daily, first_day, last_day = _aggregate_daily_totals(staging, span)
    stores = select_members(staging, STORE).select("store_nk")
    store_days = stores.select("*", explode_date_range(first_day, last_day)).filter(
        F.lit(not daily.isEmpty())
    )

    day = F.col("day")
    store_window = Window.partitionBy("store_nk").orderBy(day)
    month_window = Window.partitionBy("store_nk", calendar.month_start(day)).orderBy(
        day
    )
    day_before_start = F.date_sub(F.min(day).over(store_window), 1)
    last_sale_day = F.coalesce(
        F.max(F.when(F.col("sale_count") > 0, day)).over(store_window), day_before_start
    )
    return (
        store_days.join(daily, ["store_nk", "day"], "left")
        .fillna(0, ["sale_count", "value"])
        .withColumns(
            {
                "value_7d": F.sum("value").over(store_window.rowsBetween(-6, 0)),
                "month_to_date": F.sum("value").over(month_window),
                "idle_days": F.date_diff(day, last_sale_day),
            }
        )
    )


def compute_holiday_uplift(
    staging: Source,
    holidays: Mapping[str, Sequence[str]] = HOLIDAYS,
    span: DateRange = DEFAULT_DATE_RANGE,
) -> DataFrame:
    """Compute the ratio of mean daily value on holidays to that on other days, per store and holiday calendar.

    Means cover the first to the last sale date across all stores. Days without sales count as 0.
    """
    daily, first_day, last_day = _aggregate_daily_totals(staging, span)
    holiday_flags = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("calendar"),
                    calendar.is_holiday(F.col("day"), days).alias("is_holiday"),
                )
                for name, days in holidays.items()
            )
        )
    )
    day_counts = (
        staging.spark.range(1, numPartitions=1)
        .select(explode_date_range(first_day, last_day))
        .select(holiday_flags)
        .groupBy("calendar")
        .agg(
            F.expr("int(count_if(is_holiday)) AS holiday_days"),
            F.expr("count_if(NOT is_holiday) AS other_days"),
        )
    )
    value_totals = (
        daily.select("store_nk", "value", holiday_flags)
        .groupBy("store_nk", "calendar")
        .agg(
            F.expr("sum(IF(is_holiday, value, 0)) AS on_holidays"),
            F.expr("sum(IF(is_holiday, 0, value)) AS otherwise"),
        )
    )
    return (
        lookup_join(value_totals, day_counts, "calendar")
        .select(
            "store_nk",
            "calendar",
            "holiday_days",
            F.try_divide("on_holidays", "holiday_days").alias("holiday_mean"),
            F.try_divide("otherwise", "other_days").alias("other_mean"),
        )
        .withColumn("uplift", F.try_divide("holiday_mean", "other_mean"))
    )


def build_store_time_profile(
    staging: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Aggregate each store's sales by weekday/weekend and daypart, including the peak quarter hour."""
    start_minute = F.col("start")
    quarter_hour_totals = (
        get_sales_in_range(staging, *span)
        .groupBy(
            "id_store",
            calendar.weekend_label(F.col("day")).alias("weekend"),
            quarter_hour_start(minute_of_day(F.col("sale_date"))).alias("start"),
        )
        .agg(F.count("*").alias("sales"), F.sum("price").alias("value"))
    )
    # Daypart boundaries are aligned to quarter hours, so each quarter hour belongs to exactly one daypart.
    daypart_totals = quarter_hour_totals.groupBy(
        "id_store", "weekend", daypart(start_minute).alias("daytimename")
    ).agg(
        F.sum("sales").alias("sale_count"),
        F.sum("value").alias("value"),
        (
            F.sum("sales") / F.sum(F.sum("sales")).over(Window.partitionBy("id_store"))
        ).alias("share"),
        quarter_hour(F.max_by(start_minute, F.struct("sales", -start_minute))).alias(
            "peak_quarterhour"
        ),
        F.max("sales").alias("peak_count"),
    )
    return replace_id_with_natural_key(daypart_totals, staging, STORE)


def _aggregate_daily_totals(
    staging: Source, span: DateRange
) -> tuple[DataFrame, date, date]:
    """Return ``sale_count`` and ``value`` per store and day with sales, plus the first and last sale dates."""
    totals = (
        get_sales_in_range(staging, *span)
        .groupBy("id_store", "day")
        .agg(*sale_aggregates())
        .drop("amount")
    )
    daily = checkpoint(replace_id_with_natural_key(totals, staging, STORE))
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).first()
    return daily, first_day or span[0], last_day or span[0]
