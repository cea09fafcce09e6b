"""Table definitions for the retail warehouse: feeds, staging, the sales star schema and job metadata."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starload.functions.clock import local_date
from starload.functions.keys import date_key, month_key
from starload.specs import PartitionSpec, Field, TableSpec

# Maximum string column lengths, in code points.
MAX_TEXT_LENGTH = 255
MAX_COMMAND_LENGTH = 1025


def text(name: str, *, limit: int | None = MAX_TEXT_LENGTH, **options) -> Field:
    return Field(name, StringType(), max_length=limit, **options)


def number(name: str, **options) -> Field:
    return Field(name, LongType(), **options)


def timestamp_field(name: str, **options) -> Field:
    return Field(name, TimestampType(), **options)


def partition_by_month(column: str, follows_from_key: bool = True) -> PartitionSpec:
    """Return a spec that partitions by the UTC month of a timestamp column."""
    return PartitionSpec(
        "yearmonth",
        column,
        lambda ts: month_key(date_key(local_date(ts))),
        follows_from_key,
    )


def _with_audit_columns(*fields: Field) -> tuple[Field, ...]:
    """Prepend a surrogate id and append the four audit columns to ``fields``."""
    return (
        number("id", required=True),
        *fields,
        timestamp_field("created_at"),
        text("created_by", required=True, default="admin"),
        Field("changed_at", TimestampNTZType()),
        text("changed_by"),
    )


_CUSTOMER_FIELDS = (text("first_name", required=True), text("last_name", required=True))
_ARTICLE_FIELDS = (text("name", required=True), text("description"))
_STORE_FIELDS = (text("name", required=True),)
_ACTIVE_FIELD = Field("active", BooleanType(), required=True, default=True)

# Feeds are unvalidated upsert logs. Rows are applied in ``seq`` order, and rows
# with the same ``seq`` are duplicate deliveries of one statement.

SALE_FEED = TableSpec(
    "feed",
    "sale_feed",
    (
        number("seq", required=True),
        timestamp_field("received_at", required=True),
        number("nk"),
        number("customer_nk"),
        number("store_nk"),
        number("article_nk"),
        timestamp_field("sale_date"),
        number("price"),
        number("amount"),
        text("created_by", required=True),
    ),
)

MASTER_FEED = TableSpec(
    "feed",
    "master_feed",
    (
        number("seq", required=True),
        number("batch_id", required=True),
        timestamp_field("received_at", required=True),
        text("entity", limit=None, required=True),
        number("customer_nk"),
        number("article_nk"),
        number("store_nk"),
        text("first_name"),
        text("last_name"),
        text("name"),
        text("description"),
        text("type"),
        text("template_src", limit=None),
        text("dag_id"),
        text("dag_start_date"),
        text("cmd", limit=MAX_COMMAND_LENGTH),
        text("execute_at"),
        Field("task_names", ArrayType(StringType())),
        text("task_conn"),
        text("config", limit=None, json=True),
        text("created_by", required=True),
    ),
)

# Requests to remove the direct dependency between two links.
REMOVAL_FEED = TableSpec(
    "feed",
    "removal_feed",
    (
        number("seq", required=True),
        timestamp_field("received_at", required=True),
        number("parent"),
        number("child"),
        text("created_by", required=True),
    ),
)

# Columns that must be non-null for a feed row to be applied, listed per entity for the master feed.
SALE_FEED_REQUIRED_COLUMNS = (
    "nk",
    "customer_nk",
    "store_nk",
    "article_nk",
    "price",
    "amount",
)
MASTER_FEED_REQUIRED_COLUMNS = {
    "customer": ("customer_nk", "first_name", "last_name"),
    "article": ("article_nk", "name"),
    "store": ("store_nk", "name"),
    "template": ("name", "type"),
    "dag": ("dag_id", "dag_start_date"),
    "task": ("name", "cmd"),
    "link": ("dag_id",),
    "schedule": ("name", "execute_at"),
}

# Staging holds the current state of the source systems.

STAGE_CUSTOMER = TableSpec(
    "stage",
    "stage_customer",
    _with_audit_columns(number("nk_number", required=True), *_CUSTOMER_FIELDS),
    key=("nk_number",),
    update=("first_name", "last_name", "created_by"),
)

STAGE_ARTICLE = TableSpec(
    "stage",
    "stage_article",
    _with_audit_columns(number("nk_number", required=True), *_ARTICLE_FIELDS),
    key=("nk_number",),
    update=("name", "description", "created_by"),
)

STAGE_STORE = TableSpec(
    "stage",
    "stage_store",
    _with_audit_columns(number("nk_number", required=True), *_STORE_FIELDS),
    key=("nk_number",),
    update=("name", "created_by"),
    unique=("name",),
)

STAGE_SALE = TableSpec(
    "stage",
    "stage_sale",
    _with_audit_columns(
        number("nk", required=True),
        number("id_customer", required=True),
        number("id_store", required=True),
        number("id_article", required=True),
        timestamp_field("sale_date"),
        number("price", required=True),
        number("amount", required=True),
    ),
    key=("nk",),
    update=("id_customer", "id_store", "id_article", "price", "amount", "created_by"),
    division=partition_by_month("sale_date", follows_from_key=False),
    compact=True,
)

# Star schema: three SCD Type 1 dimensions (overwritten in place) and a fact table with one row per
# customer, article, store and minute.

DIM_CUSTOMER = TableSpec(
    "dwh",
    "dim_customer",
    _with_audit_columns(number("nk", required=True), *_CUSTOMER_FIELDS),
    key=("nk",),
    update=("first_name", "last_name", "created_at", "created_by"),
)

# For warehouses in which no two customers may share a first name or a last name.
STRICT_DIM_CUSTOMER = replace(DIM_CUSTOMER, unique=("first_name", "last_name"))

DIM_ARTICLE = TableSpec(
    "dwh",
    "dim_article",
    _with_audit_columns(number("nk", required=True), *_ARTICLE_FIELDS),
    key=("nk",),
    update=("name", "description", "created_at", "created_by"),
)

DIM_STORE = TableSpec(
    "dwh",
    "dim_store",
    _with_audit_columns(number("nk", required=True), *_STORE_FIELDS),
    key=("nk",),
    update=("name", "created_at", "created_by"),
    unique=("name",),
)

FACT_SALE = TableSpec(
    "dwh",
    "fact_sale",
    _with_audit_columns(
        text("nk", required=True),
        number("id_dim_customer", required=True),
        number("id_dim_article", required=True),
        number("id_dim_store", required=True),
        Field("id_dim_date", IntegerType(), required=True),
        Field("id_dim_time", IntegerType(), required=True),
        number("amount", required=True),
        number("value", required=True),
    ),
    key=("nk",),
    update=("amount", "value", "created_at", "created_by"),
    division=PartitionSpec("yearmonth", "id_dim_date", month_key),
    compact=True,
)

# Job metadata. A DAG is a named job, a link (``dag_task``) assigns a task to a DAG, and the closure
# table (``seq_dag_task``) records the execution order between links.

META_TEMPLATE = TableSpec(
    "meta",
    "meta_template",
    _with_audit_columns(
        text("nk", required=True),
        text("type", required=True),
        text("template_src", limit=None),
    ),
    key=("nk",),
    update=("type", "template_src", "created_by"),
)

META_DAG = TableSpec(
    "meta",
    "meta_dag",
    _with_audit_columns(
        text("dag_id", required=True),
        text("dag_start_date", required=True),
        number("id_template"),
    ),
    key=("dag_id",),
    update=("id_template", "created_by"),
)

META_TASK = TableSpec(
    "meta",
    "meta_task",
    _with_audit_columns(
        text("name", required=True),
        number("id_template"),
        text("cmd", limit=MAX_COMMAND_LENGTH, required=True),
    ),
    key=("name",),
    update=("id_template", "created_by"),
)

META_LINK = TableSpec(
    "meta",
    "meta_dag_task",
    _with_audit_columns(
        number("id_dag"),
        number("id_task"),
        text("nk", required=True),
        text("task_conn"),
        text("config", limit=None, json=True),
        _ACTIVE_FIELD,
    ),
    key=("nk",),
    update=("id_dag", "id_task", "task_conn", "created_by"),
)

META_CLOSURE = TableSpec(
    "meta",
    "meta_seq_dag_task",
    _with_audit_columns(
        text("nk", required=True),
        number("parent", required=True, default=0),
        number("child", required=True, default=0),
        number("depth", required=True, default=0),
    ),
    key=("nk",),
    update=("parent", "child", "created_by"),
)

META_SCHEDULE = TableSpec(
    "meta",
    "meta_schedule",
    _with_audit_columns(
        text("name", required=True),
        number("id_dag"),
        _ACTIVE_FIELD,
        text("execute_at", required=True),
    ),
    key=("name",),
    update=("id_dag", "execute_at", "created_by"),
)

# (table, foreign key column, referenced table). These constraints are not enforced.
FOREIGN_KEYS = (
    (META_DAG, "id_template", META_TEMPLATE),
    (META_TASK, "id_template", META_TEMPLATE),
    (META_LINK, "id_dag", META_DAG),
    (META_LINK, "id_task", META_TASK),
    (META_SCHEDULE, "id_dag", META_DAG),
    (META_CLOSURE, "parent", META_LINK),
    (META_CLOSURE, "child", META_LINK),
)

STAGE_TABLES = (STAGE_CUSTOMER, STAGE_ARTICLE, STAGE_STORE, STAGE_SALE)
STAR_TABLES = (DIM_CUSTOMER, DIM_ARTICLE, DIM_STORE, FACT_SALE)
META_TABLES = (
    META_TEMPLATE,
    META_DAG,
    META_TASK,
    META_LINK,
    META_CLOSURE,
    META_SCHEDULE,
)
WAREHOUSE_TABLES = (*STAGE_TABLES, *STAR_TABLES, *META_TABLES)


@dataclass(frozen=True)
class DimensionSpec:
    """One of the three dimensions that a sale references, with its tables and key columns in each layer."""

    role: str
    stage: TableSpec
    dimension: TableSpec
    attributes: tuple[str, ...]

    @property
    def feed_key(self) -> str:
        """The feed column that holds this dimension's natural key."""
        return f"{self.role}_nk"

    @property
    def stage_id(self) -> str:
        """The foreign key column in staged sales that references this dimension's staging table."""
        return f"id_{self.role}"

    @property
    def dimension_id(self) -> str:
        """The foreign key column in the fact table that references this dimension."""
        return f"id_dim_{self.role}"


CUSTOMER = DimensionSpec(
    "customer", STAGE_CUSTOMER, DIM_CUSTOMER, ("first_name", "last_name")
)
ARTICLE = DimensionSpec("article", STAGE_ARTICLE, DIM_ARTICLE, ("name", "description"))
STORE = DimensionSpec("store", STAGE_STORE, DIM_STORE, ("name",))
DIMENSION_SPECS = (CUSTOMER, ARTICLE, STORE)
STRICT_CUSTOMER = replace(CUSTOMER, dimension=STRICT_DIM_CUSTOMER)
