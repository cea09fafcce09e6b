"""Streaming queries, each run until it has processed all available data in the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.model import (
    ARTICLE,
    DIM_ARTICLE,
    FACT_SALE,
    MASTER_FEED,
    SALE_FEED,
    STAGE_ARTICLE,
    STAGE_SALE,
)
from starload.plans.dimensions import seed_dimension_from_staging
from starload.plans.facts import build_staging_id_maps
from starload.queries.common import (
    CORRECTED_SALES_SQL,
    FACT_KEY_SQL,
    QUARTER_HOUR_SQL,
    SALES_SQL,
    TIME_KEYS_SQL,
    TOTALS_SQL,
    create_sandbox,
)
from starload.queries.staging import ACCEPTED_MEMBERS_SQL, STAGED_ARTICLES_SQL
from starload.streaming import intake, totals, upserts


def stream_stage_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sale feed stream into the sales staging table and return the result."""
    source, warehouse = create_sandbox(spark, data_dir)
    upserts.stream_stage_sale(source.stream(SALE_FEED), warehouse).awaitTermination()
    sales_df = warehouse.table(STAGE_SALE).tracked()
    return sales_df.select(
        "nk",
        "id_customer",
        "id_store",
        "id_article",
        "sale_date",
        "price",
        "amount",
        "last_seq",
    )


STREAMED_SALES_SQL = f"WITH {CORRECTED_SALES_SQL} SELECT * EXCLUDE (id, created_by, action) FROM corrected_sales"


def stream_dim_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the article dimension from staging, upsert the master feed stream and return the result."""
    source, warehouse = create_sandbox(spark, data_dir)
    seed_dimension_from_staging(ARTICLE, source.read(STAGE_ARTICLE), warehouse)
    upserts.stream_dimension(
        ARTICLE, source.stream(MASTER_FEED), warehouse
    ).awaitTermination()
    return (
        warehouse.table(DIM_ARTICLE)
        .tracked()
        .select("nk", "id", "name", "description", "last_seq")
    )


STREAMED_ARTICLES_SQL = f"""
SELECT nk_number AS nk, id, name, description, last_seq
FROM ({STAGED_ARTICLES_SQL})
LEFT JOIN (WITH {ACCEPTED_MEMBERS_SQL} SELECT nk_number, max(seq) AS last_seq FROM accepted_article GROUP BY ALL)
    USING (nk_number)
"""


def stream_fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged sales into the fact table and return the result."""
    source, warehouse = create_sandbox(spark, data_dir)
    upserts.stream_fact_sale(
        source.stream(STAGE_SALE), warehouse, build_staging_id_maps(source)
    ).awaitTermination()
    facts_df = warehouse.table(FACT_SALE).tracked()
    return facts_df.selectExpr(
        "nk", "id_dim_date", "id_dim_time", "last_seq AS sale_id", "amount", "value"
    )


STREAMED_FACTS_SQL = f"""
WITH {SALES_SQL}
SELECT {FACT_KEY_SQL} AS nk, {TIME_KEYS_SQL}, id AS sale_id, amount, price AS value
FROM sales WHERE known AND sold IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY id_customer, id_article, id_store, minute)
"""


def stream_feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sale feed's delivered, duplicate, accepted and rejected records per day and sender."""
    source, warehouse = create_sandbox(spark, data_dir)
    intake.stream_feed_intake(source.stream(SALE_FEED), warehouse).awaitTermination()
    return warehouse.read(intake.INTAKE_COUNTS)


INTAKE_COUNTS_SQL = """
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, created_by, count(*) AS delivered,
    count(*) - count(DISTINCT seq) AS repeats, count(DISTINCT seq) FILTER (complete) AS accepted,
    count(DISTINCT seq) FILTER (NOT complete) AS rejected
FROM (SELECT *, list_count([nk, customer_nk, store_nk, article_nk, price, amount]) = 6 AS complete FROM sale_feed)
GROUP BY ALL
"""


def stream_early_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose customer is missing from staging, with the arrival time and status of the customer record."""
    source, warehouse = create_sandbox(spark, data_dir)
    intake.stream_early_sales(
        source.stream(SALE_FEED), source.stream(MASTER_FEED), warehouse
    ).awaitTermination()
    return intake.early_sales(warehouse).select(
        "seq", "customer_nk", "received_at", "announced_at", "status"
    )


EARLY_SALES_SQL = """
SELECT DISTINCT seq, customer_nk, received_at, announced_at,
    CASE WHEN announced_at IS NULL THEN 'waiting' WHEN announced_at <= received_at THEN 'in_time'
        WHEN announced_at <= received_at + INTERVAL 168 HOUR THEN 'released' ELSE 'overdue' END AS status
FROM sale_feed
LEFT JOIN (
    SELECT customer_nk, min(received_at) AS announced_at FROM master_feed WHERE entity = 'customer' GROUP BY ALL
) USING (customer_nk)
WHERE customer_nk IS NOT NULL AND customer_nk NOT IN (SELECT nk_number FROM stage_customer)
"""


def stream_quarter_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales stream per store and 15-minute window."""
    source, warehouse = create_sandbox(spark, data_dir)
    totals.stream_quarter_hour_sales(
        source.stream(STAGE_SALE), warehouse
    ).awaitTermination()
    return warehouse.read(totals.QUARTER_HOUR_SALES)


QUARTER_HOUR_SALES_SQL = f"""
WITH {SALES_SQL}
SELECT id_store, time_bucket(INTERVAL 15 MINUTE, sold) AT TIME ZONE 'UTC' AS window_start,
    {QUARTER_HOUR_SQL} AS quarterhour, {TOTALS_SQL}
FROM sales WHERE sold IS NOT NULL GROUP BY ALL
"""


def stream_net_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sale feed stream per store and day, net of all corrections."""
    source, warehouse = create_sandbox(spark, data_dir)
    totals.stream_net_store_totals(
        source.stream(SALE_FEED), warehouse
    ).awaitTermination()
    return warehouse.read(totals.NET_STORE_TOTALS)


NET_STORE_TOTALS_SQL = """
WITH current_sales AS (
    SELECT arg_max(store_nk, seq) AS store_nk, arg_max(price, seq) AS price, arg_max(amount, seq) AS amount,
        (first(sale_date ORDER BY seq) AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT seq) AS statements
    FROM sale_feed WHERE list_count([nk, store_nk, price, amount]) = 4 GROUP BY nk
)
SELECT store_nk, day, count(*) AS sale_count, count(*) FILTER (statements > 1) AS corrected_count,
    sum(amount)::BIGINT AS amount, sum(price)::BIGINT AS value
FROM current_sales WHERE day IS NOT NULL GROUP BY ALL
"""


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the sales stream into store visits per customer."""
    source, warehouse = create_sandbox(spark, data_dir)
    totals.stream_customer_visits(
        source.stream(STAGE_SALE), warehouse
    ).awaitTermination()
    return warehouse.read(totals.CUSTOMER_VISITS)


CUSTOMER_VISITS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(sale_date) - lag(epoch_us(sale_date)) OVER shopper > 1800000000 AS after_pause
    FROM stage_sale WHERE sale_date IS NOT NULL
    WINDOW shopper AS (PARTITION BY id_customer, id_store ORDER BY sale_date)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id_customer, id_store ORDER BY sale_date) AS visit
    FROM paused
)
SELECT id_customer, id_store, min(sale_date) AS visit_start, max(sale_date) AS visit_end, {TOTALS_SQL}
FROM numbered GROUP BY id_customer, id_store, visit
"""
