"""Shared query helpers: a sandbox warehouse, load timestamps and SQL fragments."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from starload.scratch import new_scratch_path
from starload.sources.extracts import Extracts
from starload.sources.warehouse import Warehouse

# Nightly load timestamps: the staging extracts were taken at the first, and the feeds end at the second.
FIRST_LOAD = datetime(2009, 6, 30, 23, 59, tzinfo=UTC)
SECOND_LOAD = datetime(2009, 12, 31, 23, 59, tzinfo=UTC)

FIRST_LOAD_SQL = f"TIMESTAMPTZ '{FIRST_LOAD}'"
SECOND_LOAD_SQL = f"TIMESTAMPTZ '{SECOND_LOAD}'"


def create_sandbox(spark: SparkSession, data_dir: str) -> tuple[Extracts, Warehouse]:
    """Return the extracts and a new warehouse in shared scratch storage, with staging and metadata seeded from them."""
    source = Extracts(spark, data_dir)
    return source, Warehouse(spark, new_scratch_path(spark, "warehouse"), seed=source)


SALES_SQL = """
sales AS (
    SELECT *, sale_date AT TIME ZONE 'UTC' AS sold, date_trunc('minute', sold) AS minute, sold::DATE AS day,
        id_customer IN (SELECT id FROM stage_customer) AND id_article IN (SELECT id FROM stage_article)
            AND id_store IN (SELECT id FROM stage_store) AS known
    FROM stage_sale
)"""

CALENDAR_SALES_SQL = f"""{SALES_SQL},
calendar_sales AS (SELECT * FROM sales WHERE year(sold) BETWEEN 2000 AND 2009)"""

LOADED_SALES_SQL = f"""{SALES_SQL},
loaded_sales AS (
    SELECT * FROM sales WHERE known AND sold IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id_customer, id_article, id_store, minute) = 1
)"""

ACCEPTED_FEED_SQL = """
accepted_feed AS (
    SELECT DISTINCT f.*, c.id AS id_customer, s.id AS id_store, a.id AS id_article
    FROM sale_feed f
    JOIN stage_customer c ON c.nk_number = f.customer_nk
    JOIN stage_store s ON s.nk_number = f.store_nk
    JOIN stage_article a ON a.nk_number = f.article_nk
    WHERE f.nk IS NOT NULL AND f.price IS NOT NULL AND f.amount IS NOT NULL
)"""

CORRECTED_SALES_SQL = f"""{ACCEPTED_FEED_SQL},
last_rows AS (
    SELECT * REPLACE (first_value(sale_date) OVER (PARTITION BY nk ORDER BY seq) AS sale_date),
        min(seq) OVER (PARTITION BY nk) AS first_seq
    FROM accepted_feed QUALIFY seq = max(seq) OVER (PARTITION BY nk)
),
corrected_sales AS (
    SELECT nk, id, id_customer, id_store, id_article, sale_date, price, amount, created_by,
        NULL::BIGINT AS last_seq, 'kept' AS action
    FROM stage_sale ANTI JOIN last_rows USING (nk)
    UNION ALL
    SELECT nk, s.id, f.id_customer, f.id_store, f.id_article, s.sale_date, f.price, f.amount, f.created_by,
        seq, 'updated'
    FROM stage_sale s JOIN last_rows f USING (nk)
    UNION ALL
    SELECT nk, (SELECT coalesce(max(id), 0) FROM stage_sale) + row_number() OVER (ORDER BY first_seq),
        id_customer, id_store, id_article, sale_date, price, amount, created_by, seq, 'inserted'
    FROM last_rows ANTI JOIN stage_sale USING (nk)
)"""

TOTALS_SQL = (
    "count(*) AS sale_count, sum(amount)::BIGINT AS amount, sum(price)::BIGINT AS value"
)
TIME_KEYS_SQL = "strftime(minute, '%Y%m%d')::INT AS id_dim_date, strftime(minute, '%H%M')::INT AS id_dim_time"
FACT_KEY_SQL = (
    "concat_ws('.', id_customer, id_article, id_store, strftime(minute, '%Y%m%d.%H%M'))"
)

SEASON_SQL = """CASE
    WHEN strftime(sold, '%m%d') BETWEEN '0701' AND '0831' THEN 'Summer break'
    WHEN strftime(sold, '%m%d') BETWEEN '1115' AND '1225' THEN 'Christmas season'
    WHEN strftime(sold, '%m%d') NOT BETWEEN '0107' AND '1225' THEN 'Winter break'
    WHEN sold IS NOT NULL THEN 'Normal' END"""
WEEKEND_SQL = "CASE WHEN isodow(sold) > 5 THEN 'Weekend' WHEN isodow(sold) <= 5 THEN 'Weekday' END"
DAYPART_SQL = """CASE
    WHEN sold::TIME < '06:00' OR sold::TIME >= '22:30' THEN 'Night'
    WHEN sold::TIME < '08:30' THEN 'Morning'
    WHEN sold::TIME < '12:00' THEN 'AM'
    WHEN sold::TIME < '18:00' THEN 'PM'
    WHEN sold::TIME < '22:30' THEN 'Evening' END"""
QUARTER_HOUR_SQL = """strftime(time_bucket(INTERVAL 15 MINUTE, sold), '%H:%M') || ' – '
    || strftime(time_bucket(INTERVAL 15 MINUTE, sold) + INTERVAL 14 MINUTE, '%H:%M')"""
