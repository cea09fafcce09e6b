"""Forecast daily sale counts per store from calendar features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.analytics.measures import (
    replace_id_with_natural_key,
    get_sales_in_range,
    explode_date_range,
    select_members,
)
from starload.functions import calendar
from starload.functions.calendar import HOLIDAYS
from starload.model import STORE
from starload.operators.joins import lookup_join
from starload.scratch import written
from starload.sources.extracts import Source

# Prior weights, in number of sales, that shrink factors towards 1 so that sparse data has little effect on them.
_CHAIN_PRIOR_WEIGHT = 10
_STORE_PRIOR_WEIGHT = 300
_IPF_ITERATIONS = 2


def forecast_store_sales(
    staging: Source,
    train_from: date,
    forecast_from: date,
    forecast_to: date,
    holidays: Sequence[str] = HOLIDAYS["austrian"],
) -> DataFrame:
    """Return the ``actual`` sale count, ``baseline`` (training mean) and ``forecast`` per store and forecast day.

    The model is multiplicative. Weekday, season, holiday and growth factors are fitted chain-wide; each store
    has its own baseline and weekday adjustment. Only days before ``forecast_from`` are used for training.
    """
    if not train_from < forecast_from <= forecast_to:
        raise ValueError(
            "training must start before the forecast, which needs at least one day"
        )
    training_days = (forecast_from - train_from).days
    sales = (
        get_sales_in_range(staging, train_from, forecast_to)
        .groupBy("id_store", "day")
        .agg(F.count("*").alias("actual"))
    )
    daily = written(replace_id_with_natural_key(sales, staging, STORE))
    history = daily.filter(F.col("day") < F.lit(forecast_from))

    date_spine = staging.spark.range(1, numPartitions=1).select(
        explode_date_range(train_from, forecast_to)
    )
    chain_sales = date_spine.join(
        history.groupBy("day").agg(F.sum("actual").alias("sales")), "day", "left"
    ).fillna({"sales": 0})
    seasonal_index = written(_fit_seasonal_index(chain_sales, forecast_from, holidays))

    weekday = F.weekday("day").alias("weekday")
    weekday_totals = history.groupBy("store_nk", weekday).agg(
        F.sum("actual").alias("on_weekday")
    )
    store_baselines = weekday_totals.groupBy("store_nk").agg(
        (F.sum("on_weekday") / training_days).alias("baseline")
    )
    stores = select_members(staging, STORE).join(store_baselines, "store_nk", "left")
    store_days = stores.select(
        "store_nk", "baseline", explode_date_range(forecast_from, forecast_to)
    )

    baseline = F.col("baseline")
    weekday_factor = (F.col("on_weekday") + _STORE_PRIOR_WEIGHT) / (
        baseline * F.col("weekday_index_sum") + _STORE_PRIOR_WEIGHT
    )
    return (
        lookup_join(store_days.select("*", weekday), seasonal_index, "day")
        .join(weekday_totals, ["store_nk", "weekday"], "left")
        .join(daily, ["store_nk", "day"], "left")
        .fillna(0, ["baseline", "on_weekday", "actual"])
        .select(
            "store_nk",
            "day",
            "actual",
            baseline,
            (baseline * F.col("index") * weekday_factor).alias("forecast"),
        )
    )


def _fit_seasonal_index(
    chain_sales: DataFrame, forecast_from: date, holidays: Sequence[str]
) -> DataFrame:
    """Estimate each day's sales relative to the daily training mean, using iterative proportional fitting.

    ``chain_sales`` has one row per day, so window partition sizes are bounded by the date range.
    """
    day = F.col("day")
    is_training = day < F.lit(forecast_from)
    mean_sales = chain_sales.filter(is_training).agg(F.avg("sales")).first()[0]
    features = {
        "weekday": F.weekday(day),
        "season": calendar.period_label(day),
        "holiday": calendar.is_holiday(day, holidays),
        # Forecast days use the same growth factor as the last 52 weeks of training data.
        "years_back": F.greatest(
            F.floor((F.date_diff(F.lit(forecast_from), day) - 1) / 364), F.lit(0)
        ),
    }

    def training_sum(column: str, feature: str) -> Column:
        ordered_window = Window.partitionBy(feature).orderBy(day)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(F.when(is_training, F.col(column)).otherwise(0)).over(
            unbounded_window
        )

    fitted = chain_sales.withColumns({**features, "index": F.lit(1.0)})
    for feature in [*features] * _IPF_ITERATIONS:
        observed = training_sum("sales", feature)
        expected = training_sum("index", feature) * mean_sales
        factor = (observed + _CHAIN_PRIOR_WEIGHT) / (expected + _CHAIN_PRIOR_WEIGHT)
        fitted = fitted.withColumn("index", F.col("index") * factor)
    return fitted.select(
        day, "index", training_sum("index", "weekday").alias("weekday_index_sum")
    )
