"""Data quality checks for the feeds, staging tables, fact load and job metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.audits import facts, feeds, metadata, staging
from starload.audits import warehouse as stored
from starload.model import STAGE_TABLES
from starload.plans.facts import load_fact_sale
from starload.plans.staging import load_stage
from starload.plans.star import load_sale_star
from starload.queries.common import (
    ACCEPTED_FEED_SQL,
    FACT_KEY_SQL,
    FIRST_LOAD,
    LOADED_SALES_SQL,
    SALES_SQL,
    SECOND_LOAD,
    TOTALS_SQL,
    create_sandbox,
)
from starload.sources.extracts import Extracts


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values that would violate a unique constraint or an upsert's one-row-per-key requirement."""
    return feeds.find_duplicate_values(Extracts(spark, data_dir))


REPEATED_VALUES_SQL = """
WITH cells(checked_column, key_value, place) AS (
    SELECT 'stage_customer.first_name', first_name, id FROM stage_customer
    UNION SELECT 'stage_customer.last_name', last_name, id FROM stage_customer
    UNION SELECT 'sale_feed.nk', nk::VARCHAR, seq FROM sale_feed
    UNION SELECT 'master_feed.customer_nk', customer_nk::VARCHAR, seq FROM master_feed
    UNION SELECT 'master_feed.article_nk', article_nk::VARCHAR, seq FROM master_feed
    UNION SELECT 'master_feed.store_nk', store_nk::VARCHAR, seq FROM master_feed
)
SELECT checked_column, key_value, count(*) AS occurrences, min(place) AS first_row, max(place) AS last_row
FROM cells WHERE key_value IS NOT NULL GROUP BY ALL HAVING occurrences > 1
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required feed columns."""
    return feeds.find_missing_values(Extracts(spark, data_dir))


MISSING_VALUES_SQL = """
SELECT 'sale_feed' AS table_name, seq, column_name
FROM sale_feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (nk, customer_nk, store_nk, article_nk, price, amount))
WHERE cell IS NULL
UNION
SELECT 'master_feed', seq, column_name
FROM (SELECT seq, entity, COLUMNS(* EXCLUDE (seq, entity)) IS NULL FROM master_feed)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (seq, entity))))
WHERE missing AND entity || '.' || column_name IN (
    'customer.customer_nk', 'customer.first_name', 'customer.last_name', 'article.article_nk', 'article.name',
    'store.store_nk', 'store.name', 'template.name', 'template.type', 'dag.dag_id', 'dag.dag_start_date',
    'task.name', 'task.cmd', 'link.dag_id', 'schedule.name', 'schedule.execute_at')
"""


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming strings over their length limit, distinguishing those whose excess is only trailing spaces."""
    return feeds.find_length_violations(Extracts(spark, data_dir))


OVERLONG_TEXTS_SQL = """
SELECT DISTINCT seq, column_name, length(cell)::INT AS text_length,
    IF(replace(cell[longest + 1:], ' ', '') = '', 'cut', 'rejected') AS verdict
FROM (
    SELECT *, IF(column_name = 'cmd', 1025, 255) AS longest
    FROM master_feed UNPIVOT (cell FOR column_name IN (
        first_name, last_name, name, description, type, dag_id, dag_start_date, cmd, execute_at, task_conn, created_by))
)
WHERE length(cell) > longest
"""


def check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each incoming task configuration is valid for a JSON column."""
    return feeds.validate_task_configs(Extracts(spark, data_dir))


def metadata_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and dangling foreign keys in the job metadata."""
    return metadata.find_broken_foreign_keys(Extracts(spark, data_dir))


BROKEN_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, id, '{column}' AS column_name, {column} AS ref_value,
        IF({column} IS NULL, 'null', 'unknown') AS problem
    FROM {table} r WHERE NOT EXISTS (SELECT 1 FROM {referenced_table} t WHERE t.id = r.{column})"""
    for table, column, referenced_table in (
        ("meta_dag", "id_template", "meta_template"),
        ("meta_task", "id_template", "meta_template"),
        ("meta_dag_task", "id_dag", "meta_dag"),
        ("meta_dag_task", "id_task", "meta_task"),
        ("meta_schedule", "id_dag", "meta_dag"),
        ("meta_seq_dag_task", "parent", "meta_dag_task"),
        ("meta_seq_dag_task", "child", "meta_dag_task"),
    )
)


def short_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DAG-task links that would collide on the legacy key, which truncates each ID to one character."""
    return metadata.find_legacy_key_collisions(Extracts(spark, data_dir))


SHORT_KEY_COLLISIONS_SQL = """
SELECT left(id_dag::VARCHAR, 1) || '.' || left(id_task::VARCHAR, 1) AS short_key, count(*) AS link_count,
    count(DISTINCT (id_dag, id_task)) AS pair_count, count(DISTINCT id_dag) AS dag_count, min(id) AS first_link
FROM meta_dag_task WHERE short_key IS NOT NULL GROUP BY short_key HAVING pair_count > 1
"""


def reconcile_stage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, then reconcile all staged sales against it by month and load outcome."""
    source, warehouse = create_sandbox(spark, data_dir)
    load_fact_sale(source, warehouse, FIRST_LOAD)
    return facts.reconcile(source, warehouse)


SALE_OUTCOMES_SQL = f"""
WITH {SALES_SQL}
SELECT coalesce(strftime(sold, '%Y/%m'), 'none') AS yearmonth,
    CASE WHEN NOT known THEN 'orphan' WHEN sold IS NULL THEN 'no_date' WHEN sharing > 1 THEN 'collision'
        ELSE 'loaded' END AS outcome,
    {TOTALS_SQL}
FROM (SELECT *, count(*) OVER (PARTITION BY id_customer, id_article, id_store, minute) AS sharing FROM sales)
GROUP BY ALL
"""


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged sales that reference an unknown customer, article or store."""
    return facts.orphan_sales(Extracts(spark, data_dir))


ORPHAN_SALES_SQL = f"""
WITH {SALES_SQL}
SELECT id, nk, id_customer NOT IN (SELECT id FROM stage_customer) AS missing_customer,
    id_article NOT IN (SELECT id FROM stage_article) AS missing_article,
    id_store NOT IN (SELECT id FROM stage_store) AS missing_store, sale_date, amount, price AS value
FROM sales WHERE NOT known
"""


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact keys shared by multiple staged sales."""
    return facts.find_key_collisions(Extracts(spark, data_dir))


FACT_KEY_COLLISIONS_SQL = f"""
WITH {SALES_SQL}
SELECT {FACT_KEY_SQL} AS fact_nk, count(*) AS sale_count, count(DISTINCT (price, amount)) AS variant_count,
    min(id) AS first_sale, max(id) AS last_sale, sum(amount)::BIGINT AS amount, sum(price)::BIGINT AS value
FROM sales WHERE sold IS NOT NULL GROUP BY fact_nk HAVING sale_count > 1
"""


def stale_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected sales that a reload would double-count because their fact key changed."""
    return facts.find_stale_facts(Extracts(spark, data_dir))


STALE_FACTS_SQL = f"""
WITH {SALES_SQL}, {ACCEPTED_FEED_SQL},
corrections AS (
    SELECT nk, seq, concat_ws('.', id_customer, id_article, id_store) AS members FROM accepted_feed
    QUALIFY seq = max(seq) OVER (PARTITION BY nk)
)
SELECT nk, seq, {FACT_KEY_SQL} AS old_fact_nk, members || strftime(minute, '.%Y%m%d.%H%M') AS new_fact_nk,
    amount AS stale_amount, price AS stale_value
FROM sales JOIN corrections USING (nk) WHERE known AND old_fact_nk != new_fact_nk
"""


def id_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales that would be mismatched or dropped if staging IDs were used as dimension surrogate keys."""
    return facts.simulate_staging_id_join(Extracts(spark, data_dir))


ID_JOIN_OUTCOMES_SQL = " UNION ALL ".join(f"""
    SELECT '{role}' AS role,
        CASE WHEN actual.id = literal.id THEN 'same' WHEN actual.id != literal.id THEN 'wrong_member'
            WHEN actual.id IS NOT NULL THEN 'dropped' WHEN literal.id IS NOT NULL THEN 'invented'
            ELSE 'unknown' END AS outcome,
        count(*) AS sale_count, count(DISTINCT id_{role}) AS id_count, sum(price)::BIGINT AS value
    FROM stage_sale
    LEFT JOIN stage_{role} actual ON actual.id = id_{role}
    LEFT JOIN (SELECT id, row_number() OVER (ORDER BY id) AS number FROM stage_{role}) literal ON number = id_{role}
    GROUP BY ALL""" for role in ("customer", "article", "store"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving sales (those that missed their nightly load) by store and month."""
    return facts.find_late_arrivals(Extracts(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {SALES_SQL},
first_loads AS (
    SELECT *, day + TIME '23:59' + to_days((sold::TIME > '23:59')::INT) AS first_load,
        epoch_us(created_at) - epoch_us(first_load) AS delay, IF(delay > 0, (delay - 1) // 86400000000 + 1, 0) AS nights
    FROM sales WHERE sold IS NOT NULL AND created_at IS NOT NULL
)
SELECT id_store, strftime(sold, '%Y/%m') AS yearmonth, count(*) AS sale_count,
    count(*) FILTER (nights > 0) AS late_count,
    sum(IF(nights > 0, price, 0))::BIGINT AS late_value, max(nights)::INT AS max_nights_missed,
    count(*) FILTER (sale_date > created_at) AS future_count
FROM first_loads GROUP BY ALL
"""


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customer records."""
    return staging.find_duplicate_customers(Extracts(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged sales whose price is an outlier relative to the article's median price."""
    return staging.find_price_outliers(Extracts(spark, data_dir))


PRICE_OUTLIERS_SQL = """
WITH usual AS (
    SELECT id_article, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM stage_sale WHERE price > 0 GROUP BY id_article HAVING count(*) >= 5
)
SELECT id, id_article, price, usual_price, IF(price > usual_price, 'high', 'low') AS kind
FROM stage_sale JOIN usual USING (id_article)
WHERE price > 10 * usual_price::HUGEINT OR 10 * price::HUGEINT < usual_price
"""


def template_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced templates with no source text, the wrong type, or unrenderable tags or placeholders."""
    return metadata.find_template_problems(Extracts(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into staging and count the quarantined rows by table, reason and sender."""
    source, warehouse = create_sandbox(spark, data_dir)
    load_stage(source, warehouse, SECOND_LOAD)
    return stored.build_quarantine_report(warehouse, STAGE_TABLES)


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and count the unmatched fact rows for each of its five dimensions."""
    source, warehouse = create_sandbox(spark, data_dir)
    load_sale_star(source, warehouse, FIRST_LOAD)
    return stored.find_unmatched_facts(warehouse)


UNMATCHED_FACTS_SQL = f"""
WITH {LOADED_SALES_SQL},
pointers AS (
    SELECT *, unnest(['id_dim_customer', 'id_dim_article', 'id_dim_store', 'id_dim_date', 'id_dim_time']) AS column_name
    FROM loaded_sales
)
SELECT column_name, count(*) AS fact_count, count(DISTINCT day) FILTER (lost) AS unmatched_ids,
    count(*) FILTER (lost) AS unmatched_facts, coalesce(sum(price) FILTER (lost), 0)::BIGINT AS unmatched_value
FROM (SELECT *, column_name = 'id_dim_date' AND year(sold) NOT BETWEEN 2000 AND 2009 AS lost FROM pointers)
GROUP BY column_name
"""
