"""Warehouse initialization and registration of its tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.model import META_TABLES, STAGE_TABLES, STAR_TABLES, WAREHOUSE_TABLES
from starload.operators.constraints import enforce_keys
from starload.plans.calendars import DEFAULT_DATE_RANGE, DateRange, dim_date, dim_time
from starload.session import side_by_side, union_all
from starload.sources.catalog import (
    create_namespace,
    list_objects,
    publish_table,
    publish_view,
)
from starload.sources.extracts import Source
from starload.sources.warehouse import Warehouse
from starload.specs import TableSpec

NAMESPACES = ("stage", "dwh", "meta")


def bootstrap_warehouse(
    source: Source,
    warehouse: Warehouse,
    prefix: str = "",
    date_range: DateRange = DEFAULT_DATE_RANGE,
) -> DataFrame:
    """Load staging and metadata from a source, register all tables and calendar views, and return an inventory.

    Tables that already exist are not reloaded, so the job is idempotent. The catalog
    namespaces are ``<prefix>stage``, ``<prefix>dwh`` and ``<prefix>meta``.
    """

    def load_if_missing(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if not table.exists:
            df = source.read(spec)
            enforce_keys(df, spec)
            table.replace(df).commit()

    side_by_side(
        warehouse.spark,
        [partial(load_if_missing, spec) for spec in (*STAGE_TABLES, *META_TABLES)],
    )
    publish_warehouse(warehouse, prefix, date_range)
    return list_catalog_inventory(warehouse.spark, prefix)


def publish_warehouse(
    warehouse: Warehouse, prefix: str = "", date_range: DateRange = DEFAULT_DATE_RANGE
) -> None:
    """Register all tables in the catalog, with a date dimension over ``date_range``. The tables reflect later loads."""
    spark = warehouse.spark
    calendars = {"dim_date": dim_date(spark, *date_range), "dim_time": dim_time(spark)}
    for namespace in NAMESPACES:
        create_namespace(spark, prefix + namespace, f"{warehouse.location}/{namespace}")

    def publish(spec: TableSpec) -> None:
        publish_table(warehouse.table(spec), prefix + spec.namespace)

    def publish_calendar(name: str) -> None:
        publish_view(warehouse.save("dwh", name, calendars[name]), f"{prefix}dwh")

    table_tasks = [partial(publish, spec) for spec in WAREHOUSE_TABLES]
    side_by_side(
        spark, [*table_tasks, *(partial(publish_calendar, name) for name in calendars)]
    )


def publish_star(
    warehouse: Warehouse,
    imported_tables: Sequence[TableSpec] = STAGE_TABLES,
    import_namespace: str = "stage_fdw",
    star_namespace: str = "dwh",
) -> dict[str, TableSpec]:
    """Register only the star schema and an allow-list of staging tables, and return their specs by qualified name.

    This only needs to run once: catalog entries reflect every later commit and never expose data from an aborted load.
    """
    published = {}
    for namespace, specs in (
        (import_namespace, imported_tables),
        (star_namespace, STAR_TABLES),
    ):
        create_namespace(
            warehouse.spark, namespace, f"{warehouse.location}/{namespace}"
        )
        for spec in specs:
            publish_table(warehouse.table(spec), namespace)
            published[f"{namespace}.{spec.short_name}"] = spec
    return published


def list_catalog_inventory(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return one row per table and view in the three namespaces, with column and row counts read via the catalog."""

    def describe_object(namespace: str, name: str, kind: str) -> DataFrame:
        df = spark.table(f"{prefix}{namespace}.{name}")
        return df.agg(
            F.lit(namespace).alias("namespace"),
            F.lit(name).alias("name"),
            F.lit(kind).alias("kind"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_all(
        describe_object(namespace, name, kind)
        for namespace in NAMESPACES
        for name, kind in list_objects(spark, prefix + namespace).items()
    )
