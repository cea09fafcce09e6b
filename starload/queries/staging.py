"""Queries that bootstrap a warehouse and load its staging tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.model import (
    ARTICLE,
    CUSTOMER,
    MASTER_FEED,
    META_TABLES,
    SALE_FEED,
    STAGE_SALE,
    STAGE_TABLES,
    STORE,
    DimensionSpec,
)
from starload.plans import bootstrap, staging
from starload.queries.common import (
    CORRECTED_SALES_SQL,
    SECOND_LOAD,
    SECOND_LOAD_SQL,
    create_sandbox,
)
from starload.session import union_all
from starload.sources.catalog import describe_columns, import_schema
from starload.sources.extracts import Extracts
from starload.sources.tables import Run


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from the extracts and list its tables and views.

    The catalog namespaces get a unique prefix so that a sandbox run never repoints production tables.
    """
    return bootstrap.bootstrap_warehouse(
        *create_sandbox(spark, data_dir), prefix=f"trial_{uuid.uuid4().hex[:8]}_"
    )


WAREHOUSE_INVENTORY_SQL = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{spec.namespace}' AS namespace, '{spec.short_name}' AS name, 'table' AS kind,
                (SELECT count(*)::INT FROM (DESCRIBE {spec.name})) AS column_count, count(*) AS row_count
            FROM {spec.name}"""
            for spec in (*STAGE_TABLES, *META_TABLES)
        ),
        """SELECT 'dwh', * FROM (VALUES
            ('dim_customer', 'table', 8, 0), ('dim_article', 'table', 8, 0), ('dim_store', 'table', 7, 0),
            ('fact_sale', 'table', 13, 0), ('dim_date', 'view', 22, 3653), ('dim_time', 'view', 6, 1440))""",
    ]
)


def import_stage_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four staging extracts as ``stage_fdw_*`` views and describe their columns."""
    allowed_tables = ("article", "customer", "store", "sale")
    views = import_schema(
        Extracts(spark, data_dir),
        allowed_tables,
        local_prefix="stage_fdw_",
        source_prefix="stage_",
    )
    return union_all(describe_columns(spark, view) for view in views)


IMPORTED_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT 'stage_fdw_{spec.short_name}' AS local_name, (cid + 1)::INT AS position, name AS column_name,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(type) END AS column_type,
        (SELECT count(*) FROM {spec.name}) AS row_count, filled_count
    FROM pragma_table_info('{spec.name}')
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {spec.name}) ON COLUMNS(*) INTO NAME field VALUE filled_count)
        ON field = name""" for spec in STAGE_TABLES)


def _load_staged_member(
    spark: SparkSession, data_dir: str, member: DimensionSpec
) -> DataFrame:
    source, warehouse = create_sandbox(spark, data_dir)
    staging.stage_member(
        member, source.read(MASTER_FEED), warehouse, Run("load_stage", SECOND_LOAD)
    )
    staged_df = warehouse.table(member.stage).tracked()
    return staged_df.select(
        "nk_number", "id", *member.attributes, "created_at", "created_by", "action"
    )


def load_stage_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the master feed and return the staged rows with their merge action."""
    return _load_staged_member(spark, data_dir, CUSTOMER)


def load_stage_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles from the master feed into staging. A null description overwrites the existing value."""
    return _load_staged_member(spark, data_dir, ARTICLE)


def load_stage_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stores from the master feed into staging, rejecting any name that another store has ever used."""
    return _load_staged_member(spark, data_dir, STORE).drop("created_at")


ACCEPTED_MEMBERS_SQL = """
accepted_customer AS (
    SELECT DISTINCT seq, customer_nk AS nk_number, first_name[:255] AS first_name, last_name[:255] AS last_name,
        created_by
    FROM master_feed
    WHERE entity = 'customer' AND customer_nk IS NOT NULL
        AND length(rtrim(first_name, ' ')) <= 255 AND length(rtrim(last_name, ' ')) <= 255
),
accepted_article AS (
    SELECT DISTINCT seq, article_nk AS nk_number, name[:255] AS name, description[:255] AS description, created_by
    FROM master_feed
    WHERE entity = 'article' AND article_nk IS NOT NULL
        AND length(rtrim(name, ' ')) <= 255 AND coalesce(length(rtrim(description, ' ')), 0) <= 255
),
valid_store AS (
    SELECT DISTINCT seq, store_nk AS nk_number, name[:255] AS name, created_by
    FROM master_feed WHERE entity = 'store' AND store_nk IS NOT NULL AND length(rtrim(name, ' ')) <= 255
),
accepted_store AS (
    SELECT * FROM valid_store v
    WHERE NOT EXISTS (SELECT 1 FROM stage_store s WHERE s.name = v.name AND s.nk_number != v.nk_number)
    QUALIFY nk_number = first_value(nk_number) OVER (PARTITION BY name ORDER BY seq)
)"""


def _staged_member_sql(member: DimensionSpec) -> str:
    table = member.stage.name
    attributes = ", ".join(f"r.{name}" for name in member.attributes)
    return f"""
    WITH {ACCEPTED_MEMBERS_SQL},
    last_rows AS (
        SELECT *, min(seq) OVER (PARTITION BY nk_number) AS first_seq FROM accepted_{member.role}
        QUALIFY seq = max(seq) OVER (PARTITION BY nk_number)
    )
    SELECT nk_number, id, {attributes}, created_at, created_by, 'kept' AS action
    FROM {table} r ANTI JOIN last_rows USING (nk_number)
    UNION ALL
    SELECT nk_number, id, {attributes}, created_at, r.created_by, 'updated'
    FROM {table} JOIN last_rows r USING (nk_number)
    UNION ALL
    SELECT nk_number, (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY first_seq),
        {attributes}, {SECOND_LOAD_SQL}, created_by, 'inserted'
    FROM last_rows r ANTI JOIN {table} USING (nk_number)"""


STAGED_CUSTOMERS_SQL = _staged_member_sql(CUSTOMER)
STAGED_ARTICLES_SQL = _staged_member_sql(ARTICLE)
STAGED_STORES_SQL = f"SELECT * EXCLUDE (created_at) FROM ({_staged_member_sql(STORE)})"


def load_stage_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sale feed into staging and return the staged rows with their merge action."""
    source, warehouse = create_sandbox(spark, data_dir)
    staging.stage_sales(
        source.read(SALE_FEED), warehouse, Run("load_stage", SECOND_LOAD)
    )
    sales_df = warehouse.table(STAGE_SALE).tracked()
    return sales_df.select(
        "nk",
        "id",
        "id_customer",
        "id_store",
        "id_article",
        "sale_date",
        "price",
        "amount",
        "created_by",
        "action",
    )


STAGED_SALES_SQL = (
    f"WITH {CORRECTED_SALES_SQL} SELECT * EXCLUDE (last_seq) FROM corrected_sales"
)


def load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the master and sale feeds into staging and return a load summary for each table."""
    return staging.load_stage(*create_sandbox(spark, data_dir), SECOND_LOAD)


STAGING_SUMMARY_SQL = f"""
WITH {ACCEPTED_MEMBERS_SQL},
staged AS (
    SELECT 'customer' AS table_name, nk_number AS key FROM stage_customer
    UNION ALL SELECT 'article', nk_number FROM stage_article
    UNION ALL SELECT 'store', nk_number FROM stage_store
    UNION ALL SELECT 'sale', nk FROM stage_sale
),
fed_members AS (
    SELECT 'customer' AS table_name, nk_number AS key FROM accepted_customer
    UNION ALL SELECT 'article', nk_number FROM accepted_article
    UNION ALL SELECT 'store', nk_number FROM accepted_store
),
present AS (SELECT * FROM staged UNION SELECT * FROM fed_members),
fed AS (
    SELECT * FROM fed_members
    UNION ALL
    SELECT 'sale', nk FROM (SELECT DISTINCT * FROM sale_feed)
    WHERE nk IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL
        AND customer_nk IN (SELECT key FROM present WHERE table_name = 'customer')
        AND article_nk IN (SELECT key FROM present WHERE table_name = 'article')
        AND store_nk IN (SELECT key FROM present WHERE table_name = 'store')
),
statements AS (SELECT entity, seq FROM master_feed WHERE entity != 'sale' UNION SELECT 'sale', seq FROM sale_feed),
keys AS (
    SELECT table_name, key, bool_or(NOT is_fed) AS was_staged, count(*) FILTER (is_fed) AS accepted
    FROM (SELECT *, false AS is_fed FROM staged UNION ALL SELECT *, true FROM fed) GROUP BY ALL
)
SELECT table_name, count(*) FILTER (NOT was_staged) AS inserted,
    count(*) FILTER (was_staged AND accepted > 0) AS updated,
    (SELECT count(*) FROM statements WHERE entity = table_name) - coalesce(sum(accepted), 0)::BIGINT AS rejected,
    count(key) AS rows_after
FROM (VALUES ('customer'), ('article'), ('store'), ('sale')) tables(table_name) LEFT JOIN keys USING (table_name)
GROUP BY table_name
"""


def upsert_atomic_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each article batch in the master feed atomically and return the status of each batch."""
    return staging.apply_atomic_batches(
        ARTICLE, *create_sandbox(spark, data_dir), SECOND_LOAD
    )


BATCH_VERDICTS_SQL = """
WITH fed AS (SELECT DISTINCT seq, batch_id, article_nk, name, description FROM master_feed WHERE entity = 'article'),
batches AS (
    SELECT batch_id, count(*) AS row_count,
        CASE WHEN bool_or(article_nk IS NULL OR name IS NULL) THEN 'null_value'
            WHEN bool_or(length(rtrim(name, ' ')) > 255 OR length(rtrim(description, ' ')) > 255) THEN 'too_long'
            WHEN count(DISTINCT article_nk) < count(*) THEN 'repeated_key' ELSE 'applied' END AS status
    FROM fed GROUP BY batch_id
),
inserts AS (
    SELECT min(batch_id) AS batch_id FROM fed JOIN batches USING (batch_id)
    WHERE status = 'applied' AND article_nk NOT IN (SELECT nk_number FROM stage_article) GROUP BY article_nk
)
SELECT batch_id, status, row_count, count(inserts.batch_id) AS inserted,
    IF(status = 'applied', row_count - inserted, 0) AS updated
FROM batches LEFT JOIN inserts USING (batch_id) GROUP BY batch_id, status, row_count
"""


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sale's natural key to a surrogate key, reusing staged ids and assigning new ones in arrival order."""
    return staging.assign_sale_ids(Extracts(spark, data_dir))


SALE_IDS_SQL = """
SELECT nk, id, false AS is_new FROM stage_sale
UNION ALL
SELECT nk, (SELECT coalesce(max(id), 0) FROM stage_sale) + row_number() OVER (ORDER BY min(seq)), true
FROM sale_feed ANTI JOIN stage_sale USING (nk) WHERE nk IS NOT NULL GROUP BY nk
"""


def resolve_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each incoming sale's foreign keys to staging ids, with a status of ``ok`` or the rejection reason."""
    source = Extracts(spark, data_dir)
    return staging.resolve_sale_keys(source.read(SALE_FEED), source).select(
        "seq",
        "nk",
        "id_customer",
        "id_store",
        "id_article",
        F.coalesce("reason", F.lit("ok")).alias("status"),
    )


RESOLVED_SALE_KEYS_SQL = """
SELECT seq, nk, c.id AS id_customer, s.id AS id_store, a.id AS id_article,
    CASE WHEN list_count([nk, price, amount, customer_nk, store_nk, article_nk]) < 6 THEN 'missing_value'
        WHEN c.id IS NULL THEN 'unknown_customer' WHEN s.id IS NULL THEN 'unknown_store'
        WHEN a.id IS NULL THEN 'unknown_article' ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM sale_feed)
LEFT JOIN stage_customer c ON c.nk_number = customer_nk
LEFT JOIN stage_store s ON s.nk_number = store_nk
LEFT JOIN stage_article a ON a.nk_number = article_nk
"""
