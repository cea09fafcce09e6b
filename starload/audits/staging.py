"""Data quality checks for the staging tables: duplicate customers and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import normalize_name
from starload.model import STAGE_CUSTOMER, STAGE_SALE
from starload.operators.joins import lookup_join
from starload.operators.ordering import add_running_totals
from starload.scratch import written
from starload.sources.extracts import Source


def find_duplicate_customers(staging: Source) -> DataFrame:
    """Return customers with matching names, ignoring case and whitespace, and the key of the record to keep."""
    name_columns = ["first", "last"]
    customers = (
        staging.read(STAGE_CUSTOMER)
        .select("id", "nk_number", "first_name", "last_name")
        .withColumns(
            {name: normalize_name(F.col(f"{name}_name")) for name in name_columns}
        )
    )
    duplicate_groups = (
        customers.groupBy(*name_columns)
        .agg(
            F.min_by("nk_number", "id").alias("keeper_nk"),
            F.count("*").alias("group_size"),
        )
        .filter(
            (F.col("group_size") > 1) & (F.col("first") != "") & (F.col("last") != "")
        )
    )
    return lookup_join(customers, duplicate_groups, name_columns).drop(
        "id", *name_columns
    )


def compute_median_prices(sales: DataFrame, min_prices: int = 5) -> DataFrame:
    """Return the exact lower median of each article's positive prices, for articles with at least ``min_prices``.

    Uses a global running count over evenly sized range partitions of the distinct (article, price) pairs.
    This avoids skew, since a best seller's prices never have to be processed in a single task.
    """
    price_counts = (
        sales.filter("price > 0")
        .groupBy("id_article", "price")
        .agg(F.count("*").alias("sales"))
    )
    running_counts = written(
        add_running_totals(
            price_counts, ["id_article", "price"], last_place=F.col("sales")
        )
    )
    preceding_count = F.col("last_place") - F.col("sales")
    median_positions = (
        running_counts.groupBy("id_article")
        .agg(F.min(preceding_count).alias("start"), F.sum("sales").alias("prices"))
        .filter(F.col("prices") >= min_prices)
        .selectExpr("id_article", "start + (prices + 1) DIV 2 AS middle")
    )
    is_median = F.col("middle").between(preceding_count + 1, F.col("last_place"))
    return (
        lookup_join(running_counts, median_positions, "id_article")
        .filter(is_median)
        .selectExpr("id_article", "price AS usual_price")
    )


def find_price_outliers(
    staging: Source, factor: int = 10, min_prices: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their article's median price."""
    sales = staging.read(STAGE_SALE).select("id", "id_article", "price")
    price, median_price = (
        F.col(name).cast("decimal(20, 0)") for name in ("price", "usual_price")
    )
    outlier_kind = F.when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    return (
        lookup_join(
            sales, written(compute_median_prices(sales, min_prices)), "id_article"
        )
        .select(*sales.columns, "usual_price", outlier_kind.alias("kind"))
        .filter("kind IS NOT NULL")
    )
