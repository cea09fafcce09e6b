"""Post-load checks of the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import FACT_SALE, DIMENSION_SPECS
from starload.plans.calendars import DEFAULT_DATE_RANGE, DateRange, dim_date, dim_time
from starload.session import union_all
from starload.sources.extracts import Source
from starload.sources.warehouse import Warehouse
from starload.specs import TableSpec


def find_unmatched_facts(
    star: Source, date_range: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Summarize, per dimension, the facts with no matching row. Reports that join to the dimension drop these facts."""
    dimensions = {dim.dimension_id: star.read(dim.dimension) for dim in DIMENSION_SPECS}
    dimensions |= {
        "id_dim_date": dim_date(star.spark, *date_range),
        "id_dim_time": dim_time(star.spark),
    }
    dimension_keys = union_all(
        df.select(
            F.lit(column).alias("column_name"),
            F.col("id").cast("bigint"),
            F.lit(True).alias("known"),
        )
        for column, df in dimensions.items()
    )
    referenced_keys = (
        star.read(FACT_SALE)
        .unpivot("value", list(dimensions), "column_name", "id")
        .groupBy("column_name", "id")
        .agg(F.count("*").alias("facts"), F.sum("value").alias("value"))
    )
    is_unmatched = F.col("known").isNull()
    return (
        referenced_keys.join(dimension_keys, ["column_name", "id"], "left")
        .groupBy("column_name")
        .agg(
            F.sum("facts").alias("fact_count"),
            F.count_if(is_unmatched).alias("unmatched_ids"),
            F.sum(F.when(is_unmatched, F.col("facts")).otherwise(0)).alias(
                "unmatched_facts"
            ),
            F.sum(F.when(is_unmatched, F.col("value")).otherwise(0)).alias(
                "unmatched_value"
            ),
        )
    )


def build_quarantine_report(
    warehouse: Warehouse, tables: Iterable[TableSpec]
) -> DataFrame:
    """Return the count and id range of quarantined rows by table, reason and ``created_by``."""
    quarantined = union_all(
        warehouse.quarantine(spec).read().withColumn("table_name", F.lit(spec.name))
        for spec in tables
    )
    created_by = F.get_json_object("record", "$.created_by").alias("created_by")
    return quarantined.groupBy("table_name", "reason", created_by).agg(
        F.count("*").alias("row_count"),
        F.min("row_id").alias("first_row"),
        F.max("row_id").alias("last_row"),
    )
