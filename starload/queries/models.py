"""Approximate aggregation, sampling and machine learning queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.analytics import articles, customers, estimates, forecast, recommendations
from starload.analytics.measures import select_members, sale_aggregates
from starload.model import CUSTOMER, STAGE_SALE
from starload.plans import sampling
from starload.queries.common import create_sandbox
from starload.sources.extracts import Extracts


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a distinct-customer sketch per store and month, then merge the sketches to estimate all rollups."""
    source, warehouse = create_sandbox(spark, data_dir)
    sketches = warehouse.save(
        "mart", "customer_sketches", estimates.build_customer_sketches(source)
    )
    return estimates.estimate_distinct_customers(sketches.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per quarter and store."""
    return estimates.estimate_price_quantiles(Extracts(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, articles and stores that each account for at least 1% of sales."""
    return estimates.find_heavy_hitters(Extracts(spark, data_dir))


def sample_stage(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 7
) -> DataFrame:
    """Sample the staging tables and return the sampled customers with their sales totals in the sample."""
    source, sample_warehouse = create_sandbox(spark, data_dir)
    sampling.sample_stage(source, sample_warehouse, share, seed)
    totals = (
        sample_warehouse.read(STAGE_SALE).groupBy("id_customer").agg(*sale_aggregates())
    )
    sampled_customers = select_members(sample_warehouse, CUSTOMER).join(
        totals, "id_customer", "left"
    )
    return sampled_customers.select("customer_nk", "sale_count", "value").fillna(0)


def forecast_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily sales for June 2009, training on the preceding 29 months."""
    return forecast.forecast_store_sales(
        Extracts(spark, data_dir),
        train_from=date(2007, 1, 1),
        forecast_from=date(2009, 6, 1),
        forecast_to=date(2009, 6, 30),
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular customers into four segments by shopping time and purchase quantity."""
    return customers.segment_customers(Extracts(spark, data_dir))


def recommend_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new articles per customer, training on purchases made before 2009."""
    return recommendations.recommend(
        recommendations.get_distinct_purchases(
            Extracts(spark, data_dir), date(2008, 12, 31)
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's price elasticity by fitting a log-log demand curve."""
    return articles.estimate_price_elasticity(Extracts(spark, data_dir))


DEMAND_CURVES_SQL = """
SELECT nk_number AS article_nk, count(*) AS sale_count, regr_slope(ln(amount), ln(price)) AS elasticity,
    regr_intercept(ln(amount), ln(price)) AS intercept, corr(ln(amount), ln(price)) ** 2 AS r_squared
FROM stage_sale JOIN stage_article a ON a.id = id_article WHERE price > 0 AND amount > 0
GROUP BY nk_number HAVING count(*) >= 20 AND count(DISTINCT price) > 1 AND count(DISTINCT amount) > 1
"""
