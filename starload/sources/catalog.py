"""Register tables and views in the Spark catalog for SQL users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import filesystem
from starload.functions.literals import quoted_name, quote_sql_string
from starload.sources.database import Database
from starload.sources.extracts import Extracts
from starload.sources.tables import Table


def import_schema(
    source: Extracts | Database,
    tables: Sequence[str],
    local_prefix: str,
    source_prefix: str = "",
) -> list[str]:
    """Register an allow-list of source tables as temporary views and return the view names.

    Table ``<source_prefix><name>`` becomes view ``<local_prefix><name>``, replacing any existing view. Schemas
    are inferred and no data is copied. If any table is missing, no views are registered.
    """
    views = {
        f"{local_prefix}{name}": source.discover(f"{source_prefix}{name}")
        for name in tables
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def import_external_tables(
    source: Extracts, tables: Sequence[str], namespace: str, source_prefix: str = ""
) -> list[str]:
    """Like ``import_schema``, but register external tables in a namespace, which persist across sessions.

    Database sources are not supported, because the catalog would have to store their credentials.
    """
    spark = source.spark
    schemas = {
        name: source.discover(f"{source_prefix}{name}").schema for name in tables
    }
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted_name(namespace)}")
    for name, schema in schemas.items():
        qualified_name = f"{quoted_name(namespace)}.{quoted_name(name)}"
        location = quote_sql_string(
            filesystem.qualify_path(spark, source.path(f"{source_prefix}{name}"))
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    return [f"{namespace}.{name}" for name in tables]


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per column of a catalog table or view, with its data type and non-null count."""
    df = spark.table(name)
    column_stats = (
        F.struct(
            F.lit(name).alias("local_name"),
            F.lit(position).alias("position"),
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType.simpleString()).alias("column_type"),
            F.count("*").alias("row_count"),
            F.count(quoted_name(column.name)).alias("filled_count"),
        )
        for position, column in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    quoted_location = quote_sql_string(filesystem.qualify_path(spark, location))
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted_name(namespace)} LOCATION {quoted_location}"
    )


def list_objects(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Map each object name in a namespace to its type, ``table`` or ``view``."""
    tables, views = (
        spark.sql(f"SHOW {kind} IN {quoted_name(namespace)}").collect()
        for kind in ("TABLES", "VIEWS")
    )
    view_names = {view.viewName for view in views if not view.isTemporary}
    return {
        row.tableName: "view" if row.tableName in view_names else "table"
        for row in tables
        if not row.isTemporary
    }


def publish_table(table: Table, namespace: str) -> None:
    """Register an external catalog table with the declared schema, updated on every subsequent commit."""
    table.publish(f"{quoted_name(namespace)}.{quoted_name(table.spec.short_name)}")


def publish_view(table: Table, namespace: str) -> None:
    """Create or replace a catalog view over the table's current version."""
    name = f"{quoted_name(namespace)}.{quoted_name(table.spec.short_name)}"
    columns = ", ".join(map(quoted_name, table.spec.columns))
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.{quoted_name(table.files)}"
    )
