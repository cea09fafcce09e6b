"""Queries that run initial, incremental and resumed loads of the star schema."""

from __future__ import annotations

import uuid
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.model import (
    ARTICLE,
    CUSTOMER,
    FACT_SALE,
    MASTER_FEED,
    SALE_FEED,
    STAGE_SALE,
    STAGE_TABLES,
    STAR_TABLES,
    STORE,
    DimensionSpec,
)
from starload.plans import bootstrap, facts, history, nightly, star
from starload.plans.dimensions import build_latest_extract, load_dimension
from starload.plans.staging import stage_sales
from starload.queries.common import (
    CORRECTED_SALES_SQL,
    FACT_KEY_SQL,
    FIRST_LOAD,
    FIRST_LOAD_SQL,
    LOADED_SALES_SQL,
    SALES_SQL,
    SECOND_LOAD,
    SECOND_LOAD_SQL,
    TIME_KEYS_SQL,
    create_sandbox,
)
from starload.session import side_by_side, union_all
from starload.sources.drills import InjectedFailure, FailingWarehouse
from starload.sources.tables import Run
from starload.specs import TableSpec

_FACT_GRAIN = ("customer_nk", "article_nk", "store_nk", "id_dim_date", "id_dim_time")


def _load_dimension_twice(
    spark: SparkSession, data_dir: str, member: DimensionSpec
) -> DataFrame:
    source, warehouse = create_sandbox(spark, data_dir)
    load_dimension(member, source.read(member.stage), warehouse, FIRST_LOAD)
    first_run_ids_df = warehouse.read(member.dimension).select(
        "nk", F.col("id").alias("first_run_id")
    )
    load_dimension(
        member,
        build_latest_extract(member, source.read(MASTER_FEED)),
        warehouse,
        SECOND_LOAD,
    )
    dimension_df = warehouse.read(member.dimension).join(first_run_ids_df, "nk", "left")
    return dimension_df.select(
        "nk", "id", "first_run_id", *member.attributes, "created_at", "created_by"
    )


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension from staging, then upsert the latest feed record for each customer."""
    return _load_dimension_twice(spark, data_dir, CUSTOMER)


def load_dim_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article dimension from staging, then upsert the latest feed record for each article."""
    return _load_dimension_twice(spark, data_dir, ARTICLE)


def load_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store dimension from staging, then upsert the latest feed records, enforcing unique store names."""
    return _load_dimension_twice(spark, data_dir, STORE)


def _twice_loaded_dimension_sql(member: DimensionSpec, valid_condition: str) -> str:
    truncated_columns = ", ".join(
        f"IF(length(rtrim({name}, ' ')) <= 255, {name}[:255], {name}) AS {name}"
        for name in member.attributes
    )

    def unique_name_sql(table: str) -> str:
        if not member.dimension.unique:
            return "true"
        return f"NOT EXISTS (SELECT 1 FROM {table} other WHERE other.name = r.name AND other.nk != r.nk)"

    return f"""
    WITH first_input AS (SELECT id AS place, nk_number AS nk, {truncated_columns} FROM {member.stage.name}),
    second_input AS (
        SELECT DISTINCT seq AS place, {member.feed_key} AS nk, {truncated_columns} FROM master_feed
        WHERE entity = '{member.role}' AND nk IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY nk)
    ),
    first_run AS (
        SELECT *, row_number() OVER (ORDER BY place) AS id FROM first_input r
        WHERE {valid_condition} AND {unique_name_sql("first_input")}
    ),
    second_run AS (
        SELECT *, (SELECT id FROM first_run WHERE nk = r.nk) AS old_id FROM second_input r
        WHERE {valid_condition} AND {unique_name_sql("second_input")} AND {unique_name_sql("first_run")}
    )
    SELECT nk, id, id AS first_run_id, {", ".join(member.attributes)}, {FIRST_LOAD_SQL} AS created_at,
        'etl' AS created_by
    FROM first_run ANTI JOIN second_run USING (nk)
    UNION ALL
    SELECT nk,
        coalesce(old_id, (SELECT count(*) FROM first_run) + row_number() OVER (PARTITION BY old_id ORDER BY place)),
        old_id, {", ".join(member.attributes)}, {SECOND_LOAD_SQL}, 'etl'
    FROM second_run"""


CUSTOMER_DIMENSION_SQL = _twice_loaded_dimension_sql(
    CUSTOMER, "length(first_name) <= 255 AND length(last_name) <= 255"
)
ARTICLE_DIMENSION_SQL = _twice_loaded_dimension_sql(
    ARTICLE, "length(name) <= 255 AND coalesce(length(description), 0) <= 255"
)
STORE_DIMENSION_SQL = _twice_loaded_dimension_sql(STORE, "length(name) <= 255")


def load_fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an initial load that uses the staging tables as its dimensions."""
    source, warehouse = create_sandbox(spark, data_dir)
    facts.load_fact_sale(source, warehouse, FIRST_LOAD)
    return warehouse.read(FACT_SALE).drop("id", "changed_at", "changed_by")


SALES_FACT_SQL = f"""
WITH {LOADED_SALES_SQL}
SELECT {FACT_KEY_SQL} AS nk, id_customer AS id_dim_customer, id_article AS id_dim_article, id_store AS id_dim_store,
    {TIME_KEYS_SQL}, amount, price AS value, {FIRST_LOAD_SQL} AS created_at, 'etl' AS created_by
FROM loaded_sales
"""


def load_sale_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema and return the facts joined to their dimensions."""
    source, warehouse = create_sandbox(spark, data_dir)
    star.load_sale_star(source, warehouse, FIRST_LOAD)
    name_cols = ("customer_last_name", "article_name", "store_name")
    joined_df = star.denormalize_facts(warehouse, *name_cols).select(
        *_FACT_GRAIN, *name_cols, "amount", "value", "nk"
    )
    return joined_df.withColumnsRenamed(
        {"customer_last_name": "last_name", "nk": "fact_nk"}
    )


_DIMENSIONS_SQL = """
dim_customer AS (SELECT *, row_number() OVER (ORDER BY id) AS dim_id FROM stage_customer),
dim_article AS (SELECT *, row_number() OVER (ORDER BY id) AS dim_id FROM stage_article),
dim_store AS (SELECT *, row_number() OVER (ORDER BY id) AS dim_id FROM stage_store)"""

JOINED_STAR_SQL = f"""
WITH {LOADED_SALES_SQL}, {_DIMENSIONS_SQL}
SELECT c.nk_number AS customer_nk, a.nk_number AS article_nk, s.nk_number AS store_nk, {TIME_KEYS_SQL},
    c.last_name, a.name AS article_name, s.name AS store_name, amount, price AS value,
    concat_ws('.', c.dim_id, a.dim_id, s.dim_id, strftime(minute, '%Y%m%d.%H%M')) AS fact_nk
FROM loaded_sales
JOIN dim_customer c ON c.id = id_customer JOIN dim_article a ON a.id = id_article JOIN dim_store s ON s.id = id_store
"""


def load_star_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts treating staging ids as dimension ids, for comparison with a warehouse that does the same."""
    source, warehouse = create_sandbox(spark, data_dir)
    star.load_sale_star(source, warehouse, FIRST_LOAD, match_on="id")
    return star.denormalize_facts(warehouse).selectExpr(
        *_FACT_GRAIN, "amount", "value", "nk AS fact_nk"
    )


FACTS_MATCHED_BY_ID_SQL = f"""
WITH {SALES_SQL}, {_DIMENSIONS_SQL}
SELECT c.nk_number AS customer_nk, a.nk_number AS article_nk, s.nk_number AS store_nk, {TIME_KEYS_SQL},
    amount, price AS value, {FACT_KEY_SQL} AS fact_nk
FROM sales
JOIN dim_customer c ON c.dim_id = id_customer
JOIN dim_article a ON a.dim_id = id_article
JOIN dim_store s ON s.dim_id = id_store
WHERE sold IS NOT NULL QUALIFY count(*) OVER (PARTITION BY fact_nk) = 1
"""


def refresh_sale_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after loading the star schema, upserting the sale feed into staging and reloading."""
    source, warehouse = create_sandbox(spark, data_dir)
    star.load_sale_star(warehouse, warehouse, FIRST_LOAD)
    first_run_ids_df = warehouse.read(FACT_SALE).select(
        *facts.FACT_GRAIN, F.col("id").alias("first_run_id")
    )
    stage_sales(source.read(SALE_FEED), warehouse, Run("load_stage", SECOND_LOAD))
    star.load_sale_star(warehouse, warehouse, SECOND_LOAD)
    reloaded_df = warehouse.read(FACT_SALE).join(
        first_run_ids_df.hint("merge"), list(facts.FACT_GRAIN), "left"
    )
    detail_cols = ("amount", "value", "created_at", "id", "first_run_id")
    joined_df = star.denormalize_facts(
        warehouse, facts=reloaded_df.select(*facts.FACT_GRAIN, *detail_cols)
    )
    return joined_df.select(*_FACT_GRAIN, *detail_cols)


RELOADED_FACTS_SQL = f"""
WITH {CORRECTED_SALES_SQL}, {_DIMENSIONS_SQL},
offered AS (
    SELECT run, c.nk_number AS customer_nk, a.nk_number AS article_nk, s.nk_number AS store_nk,
        date_trunc('minute', sale_date AT TIME ZONE 'UTC') AS minute, amount, price,
        rank() OVER (
            PARTITION BY run
            ORDER BY minute NULLS FIRST, s.dim_id NULLS FIRST, c.dim_id NULLS FIRST, a.dim_id NULLS FIRST
        ) AS place
    FROM (SELECT 1 AS run, * FROM stage_sale UNION ALL BY NAME SELECT 2 AS run, * FROM corrected_sales)
    LEFT JOIN dim_customer c ON c.id = id_customer
    LEFT JOIN dim_article a ON a.id = id_article
    LEFT JOIN dim_store s ON s.id = id_store
),
loaded AS (
    SELECT * FROM offered WHERE list_count([customer_nk, article_nk, store_nk]) = 3 AND minute IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run, customer_nk, article_nk, store_nk, minute) = 1
),
facts AS (
    SELECT customer_nk, article_nk, store_nk, minute, arg_max(amount, run) AS amount, arg_max(price, run) AS value,
        max(run) AS last_run, max(place) AS last_place, max(place) FILTER (run = 1) AS first_run_id
    FROM loaded GROUP BY ALL
)
SELECT customer_nk, article_nk, store_nk, {TIME_KEYS_SQL}, amount, value,
    IF(last_run = 1, {FIRST_LOAD_SQL}, {SECOND_LOAD_SQL}) AS created_at,
    coalesce(first_run_id, last_place + (SELECT coalesce(max(first_run_id), 0) FROM facts)) AS id, first_run_id
FROM facts
"""


def retire_stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, stage the sale feed, and delete facts whose sales now have a changed or duplicate key."""
    source, warehouse = create_sandbox(spark, data_dir)
    star.load_sale_star(warehouse, warehouse, FIRST_LOAD)
    stage_sales(source.read(SALE_FEED), warehouse, Run("load_stage", SECOND_LOAD))
    retired_df = facts.retire_stale_facts(
        warehouse,
        warehouse,
        star.build_dimension_id_maps(warehouse, warehouse),
        SECOND_LOAD,
    )
    return retired_df.selectExpr("nk AS fact_nk", "amount", "value")


RETIRED_FACTS_SQL = f"""
WITH {LOADED_SALES_SQL}, {CORRECTED_SALES_SQL}, {_DIMENSIONS_SQL},
staged_now AS (
    SELECT id_customer, id_article, id_store, date_trunc('minute', sale_date AT TIME ZONE 'UTC') AS minute
    FROM corrected_sales GROUP BY ALL HAVING count(*) = 1
),
stale AS (SELECT * FROM loaded_sales ANTI JOIN staged_now USING (id_customer, id_article, id_store, minute))
SELECT concat_ws('.', c.dim_id, a.dim_id, s.dim_id, strftime(minute, '%Y%m%d.%H%M')) AS fact_nk, amount, price AS value
FROM stale
JOIN dim_customer c ON c.id = id_customer JOIN dim_article a ON a.id = id_article JOIN dim_store s ON s.id = id_store
"""


def resume_sale_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure into the fact load, rerun twice, and report each table's visible state after each attempt."""
    source, warehouse = create_sandbox(spark, data_dir)
    retry_time = datetime(2009, 7, 1, 0, 30, tzinfo=UTC)
    attempts = (
        (FailingWarehouse(warehouse, FACT_SALE), FIRST_LOAD),
        (warehouse, retry_time),
        (warehouse, retry_time),
    )

    status_dfs, committed_snapshots = [], set()
    for attempt, (target, load_time) in enumerate(attempts, start=1):
        with suppress(InjectedFailure):
            star.load_sale_star(source, target, load_time, run_id="drill")
        for spec in STAR_TABLES:
            table = warehouse.table(spec)
            snapshot = (spec, *table.folders)
            status = (
                "stopped"
                if not table.exists
                else "skipped" if snapshot in committed_snapshots else "loaded"
            )
            if table.exists:
                committed_snapshots.add(snapshot)
            status_dfs.append(
                table.read().agg(
                    F.lit(attempt).alias("attempt"),
                    F.lit(f"load_{spec.name}").alias("task"),
                    F.lit(status).alias("status"),
                    F.count("*").alias("visible_rows"),
                    F.max("created_at").alias("loaded_at"),
                )
            )
    return union_all(status_dfs)


RESTART_DRILL_SQL = f"""
WITH {LOADED_SALES_SQL},
dimensions(task, size) AS (
    SELECT 'load_dim_customer', count(*) FROM stage_customer
    UNION ALL SELECT 'load_dim_article', count(*) FROM stage_article
    UNION ALL SELECT 'load_dim_store', count(*) FROM stage_store
),
seen AS (
    SELECT unnest([1, 2, 3]) AS attempt, task, unnest(['loaded', 'skipped', 'skipped']) AS status,
        size AS visible_rows, {FIRST_LOAD_SQL} AS loaded_at
    FROM dimensions
    UNION ALL
    SELECT unnest([1, 2, 3]), 'load_fact_sale', unnest(['stopped', 'loaded', 'skipped']),
        unnest([0, count(*), count(*)]), TIMESTAMPTZ '2009-07-01 00:30:00+00'
    FROM loaded_sales
)
SELECT * REPLACE (IF(visible_rows > 0, loaded_at, NULL) AS loaded_at) FROM seen
"""


def load_fact_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in one atomic batch per store and load day, and return the status of each batch."""
    return facts.load_fact_strict(*create_sandbox(spark, data_dir), FIRST_LOAD)


DELIVERY_VERDICTS_SQL = f"""
WITH {SALES_SQL},
delivered AS (
    SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS load_day,
        count(*) OVER (PARTITION BY id_store, load_day, id_customer, id_article, minute) AS sharing
    FROM sales
)
SELECT id_store, load_day, count(*) AS sale_count, count(*) FILTER (NOT known) AS dropped,
    count(*) FILTER (known AND sold IS NULL) AS null_dates, count(sold) FILTER (known AND sharing > 1) AS colliding,
    IF(null_dates + colliding > 0, 'failed', 'committed') AS status,
    IF(status = 'failed', 0, sale_count - dropped) AS rows_upserted
FROM delivered GROUP BY id_store, load_day
"""


def load_fact_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales staged before June 2009, then the rest, and summarize the second increment's changes by month."""
    source, warehouse = create_sandbox(spark, data_dir)
    cutoff = datetime(2009, 6, 1, tzinfo=UTC)
    facts.load_fact_increment(source, warehouse, load_time=cutoff, until=cutoff)
    facts.load_fact_increment(source, warehouse, load_time=FIRST_LOAD)
    return facts.summarize_monthly_changes(warehouse)


MONTHLY_CHANGES_SQL = f"""
WITH {SALES_SQL},
loaded AS (
    SELECT *, coalesce(created_at >= TIMESTAMPTZ '2009-06-01 00:00:00+00', false) AS later
    FROM sales WHERE known AND sold IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY later, id_customer, id_article, id_store, minute) = 1
),
facts AS (
    SELECT minute, bool_or(NOT later) AS in_first, bool_or(later) AS in_second,
        arg_max(amount, later::INT) AS amount, arg_max(price, later::INT) AS value
    FROM loaded GROUP BY id_customer, id_article, id_store, minute
)
SELECT strftime(minute, '%Y/%m') AS yearmonth, count(*) FILTER (in_first) AS rows_before,
    count(*) FILTER (NOT in_first) AS inserted, count(*) FILTER (in_first AND in_second) AS updated,
    sum(amount)::BIGINT AS amount, sum(value)::BIGINT AS value, bool_or(in_second) AS rewritten
FROM facts GROUP BY yearmonth
"""


def nightly_feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds in full through staging into the star schema and return the nightly run log.

    The pipeline runs for 1 July 2009, 2 July 2009 and the feeds' last load date. The second run hits an injected
    failure in its fact load and is resumed. The last run catches up on all remaining dates.
    """
    source, warehouse = create_sandbox(spark, data_dir)
    load_times = [
        FIRST_LOAD + timedelta(days=1),
        FIRST_LOAD + timedelta(days=2),
        *nightly.get_nightly_load_times(source)[-1:],
    ]
    nightly.run_night(source, warehouse, load_times[0])
    with suppress(InjectedFailure):
        nightly.run_night(source, FailingWarehouse(warehouse, FACT_SALE), load_times[1])
    return nightly.run_backfill(source, warehouse, load_times)


def load_star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD Type 2 star schema and join each sale to the dimension versions valid at the time of sale."""
    source, warehouse = create_sandbox(spark, data_dir)
    history.load_star_history(source, warehouse, SECOND_LOAD)
    key_cols = (
        f"{role}_{suffix}"
        for role in ("customer", "article", "store")
        for suffix in ("nk", "version")
    )
    name_cols = ("customer_last_name AS last_name", "article_name", "store_name")
    return history.denormalize_history(warehouse).selectExpr(
        "nk", *key_cols, *name_cols, "amount", "value"
    )


def _versions_sql(member: DimensionSpec) -> str:
    attributes = ", ".join(member.attributes)
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("nk", *member.attributes)
        if name != "description"
    )
    return f"""
    {member.role}_changes AS (
        SELECT * FROM (
            SELECT nk_number AS nk, {attributes} FROM {member.stage.name}
            UNION BY NAME
            SELECT {member.feed_key} AS nk, {attributes}, received_at, seq FROM master_feed
            WHERE entity = '{member.role}' AND {not_null_sql}
        )
        QUALIFY [{attributes}] IS DISTINCT FROM
            lag([{attributes}]) OVER (PARTITION BY nk ORDER BY received_at NULLS FIRST, seq)
    ),
    {member.role}_at_sale AS (
        SELECT s.nk, version AS {member.role}_version, {attributes}
        FROM sales s JOIN (
            SELECT *, row_number() OVER (PARTITION BY nk ORDER BY received_at NULLS FIRST, seq)::INT AS version
            FROM {member.role}_changes
        ) v ON v.nk = s.{member.feed_key} AND (version = 1 OR received_at <= sale_date)
        QUALIFY version = max(version) OVER (PARTITION BY s.nk)
    )"""


SALES_WITH_VERSIONS_SQL = f"""
WITH statements AS (
    SELECT nk, NULL AS seq, c.nk_number AS customer_nk, a.nk_number AS article_nk, s.nk_number AS store_nk,
        sale_date, price, amount
    FROM stage_sale
    LEFT JOIN stage_customer c ON c.id = id_customer
    LEFT JOIN stage_article a ON a.id = id_article
    LEFT JOIN stage_store s ON s.id = id_store
    UNION
    SELECT nk, seq, customer_nk, article_nk, store_nk, sale_date, price, amount FROM sale_feed
    WHERE list_count([nk, customer_nk, article_nk, store_nk, price, amount]) = 6
),
sales AS (
    SELECT * REPLACE (first_value(sale_date) OVER (PARTITION BY nk ORDER BY seq NULLS FIRST) AS sale_date)
    FROM statements QUALIFY row_number() OVER (PARTITION BY nk ORDER BY seq DESC NULLS LAST) = 1
),
{",".join(map(_versions_sql, (CUSTOMER, ARTICLE, STORE)))}
SELECT nk, customer_nk, customer_version, article_nk, article_version, store_nk, store_version, last_name,
    a.name AS article_name, s.name AS store_name, amount, price AS value
FROM sales JOIN customer_at_sale USING (nk) JOIN article_at_sale a USING (nk) JOIN store_at_sale s USING (nk)
WHERE sale_date IS NOT NULL
"""


def publish_warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query table stats from a new session after each step: publish once, load the star, stage 2009 rows, reload.

    The catalog namespaces get a unique prefix so that a sandbox run never repoints production tables.
    """
    source, warehouse = create_sandbox(spark, data_dir)
    prefix = f"trial_{uuid.uuid4().hex[:8]}_"
    value_exprs = {STAGE_SALE: "sum(price)", FACT_SALE: "sum(value)"}

    def load_staging_tables(condition: Column) -> None:
        def overwrite_table(spec: TableSpec) -> None:
            warehouse.table(spec).replace(source.read(spec).filter(condition)).commit()

        side_by_side(spark, [partial(overwrite_table, spec) for spec in STAGE_TABLES])

    def collect_table_stats(step: int) -> list:
        queries = (
            f"SELECT {step}, '{name.removeprefix(prefix)}', count(*), {value_exprs.get(spec, 'NULL')} FROM {name}"
            for name, spec in published_tables.items()
        )
        return spark.newSession().sql(" UNION ALL ".join(queries)).collect()

    load_staging_tables(
        F.coalesce(F.col("created_at") < datetime(2009, 1, 1, tzinfo=UTC), F.lit(True))
    )
    published_tables = bootstrap.publish_star(
        warehouse, STAGE_TABLES, f"{prefix}stage_fdw", f"{prefix}dwh"
    )
    table_stats = collect_table_stats(1)
    star.load_sale_star(warehouse, warehouse, FIRST_LOAD)
    table_stats += collect_table_stats(2)
    load_staging_tables(F.lit(True))
    table_stats += collect_table_stats(3)
    star.load_sale_star(warehouse, warehouse, SECOND_LOAD)
    table_stats += collect_table_stats(4)
    return spark.createDataFrame(
        table_stats, "step int, table_name string, row_count bigint, value bigint"
    )


_IS_EARLY_SQL = "coalesce(created_at < TIMESTAMPTZ '2009-01-01 00:00:00+00', true)"

CATALOG_STATES_SQL = f"""
WITH steps AS (SELECT unnest([1, 2, 3, 4]) AS step),
staged AS (
    SELECT *, IF({_IS_EARLY_SQL}, 1, 3) AS since FROM (
        SELECT 'customer' AS name, id, created_at, NULL AS price FROM stage_customer
        UNION ALL SELECT 'article', id, created_at, NULL FROM stage_article
        UNION ALL SELECT 'store', id, created_at, NULL FROM stage_store
        UNION ALL SELECT 'sale', id, created_at, price FROM stage_sale
    )
),
loaded AS (
    SELECT step, (id_customer, id_article, id_store, date_trunc('minute', sale_date AT TIME ZONE 'UTC')) AS key, price
    FROM stage_sale x, steps
    WHERE sale_date IS NOT NULL AND IF({_IS_EARLY_SQL}, 1, 3) < step AND step IN (2, 4)
        AND id_customer IN (SELECT id FROM staged WHERE name = 'customer' AND since < step)
        AND id_article IN (SELECT id FROM staged WHERE name = 'article' AND since < step)
        AND id_store IN (SELECT id FROM staged WHERE name = 'store' AND since < step)
    QUALIFY count(*) OVER (PARTITION BY step, key) = 1
),
visible AS (
    SELECT step, 'stage_fdw.' || name AS table_name, price FROM staged JOIN steps ON since <= step
    UNION ALL SELECT step, 'dwh.dim_' || name, NULL FROM staged JOIN steps ON since < step
    UNION ALL
    SELECT s.step, 'dwh.fact_sale', arg_max(price, l.step) FROM loaded l JOIN steps s ON l.step <= s.step
    GROUP BY s.step, key
),
names AS (
    SELECT unnest(['stage_fdw.customer', 'stage_fdw.article', 'stage_fdw.store', 'stage_fdw.sale',
        'dwh.dim_customer', 'dwh.dim_article', 'dwh.dim_store', 'dwh.fact_sale']) AS table_name
)
SELECT step, table_name, count(visible.step) AS row_count, sum(price)::BIGINT AS value
FROM (FROM steps, names) LEFT JOIN visible USING (step, table_name) GROUP BY ALL
"""
