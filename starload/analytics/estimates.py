"""Approximate aggregates from fixed-size sketches, for queries where an exact result would shuffle every sale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.analytics.measures import get_sales_in_range, sum_columns
from starload.functions import calendar
from starload.model import DIMENSION_SPECS, STAGE_SALE
from starload.operators.frequencies import approx_frequent_values
from starload.plans.calendars import DEFAULT_DATE_RANGE, DateRange
from starload.sources.extracts import Source

# 2**13 registers: 8 KB per sketch, for a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def build_customer_sketches(
    staging: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers, plus the exact sale count, per store and month."""
    return (
        get_sales_in_range(staging, *span)
        .groupBy("id_store", calendar.month_start(F.col("day")).alias("month"))
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg("id_customer", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, year and overall, per store and across all stores.

    Only the output of ``build_customer_sketches`` is read.
    """
    month = F.col("month")
    periods = F.array(
        calendar.year_month(month), calendar.year_label(month), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupingSets([["id_store", "period"], ["period"]], "id_store", "period")
        .agg(
            *sum_columns("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
    )


def estimate_price_quantiles(
    staging: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of price by quarter, per store and across all stores."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    price_quantiles = F.approx_percentile(
        "price", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        get_sales_in_range(staging, *span)
        .withColumn("quarter", F.trunc("day", "quarter"))
        .groupingSets([["id_store", "quarter"], ["quarter"]], "id_store", "quarter")
        .agg(
            F.count("*").alias("sale_count"),
            *(
                price_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
        .select(
            "id_store",
            calendar.year_quarter(F.col("quarter")).alias("yearquartal"),
            "sale_count",
            *quantiles,
        )
    )


def find_heavy_hitters(staging: Source, min_share: float = 0.01) -> DataFrame:
    """Find the dimension members that account for at least ``min_share`` of all sales, in a single pass.

    Members below half of ``min_share`` are never returned. The sketch is sized to keep its error under a
    quarter of ``min_share``, and the threshold is set halfway between the two bounds.
    """
    id_columns = [F.col(spec.stage_id) for spec in DIMENSION_SPECS]
    candidates = approx_frequent_values(
        staging.read(STAGE_SALE),
        id_columns,
        top=math.ceil(2 / min_share),
        tracked=math.ceil(16 / min_share),
    )
    role = F.get(F.lit([spec.role for spec in DIMENSION_SPECS]), F.col("column"))
    return (
        candidates.filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .select(role, "value", "count", "total")
        .toDF("role", "member_id", "sale_estimate", "total_sales")
    )
