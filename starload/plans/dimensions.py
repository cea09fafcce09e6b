"""Load the customer, article and store dimensions as SCD Type 1: rows are overwritten and no history is kept."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import DimensionSpec
from starload.operators.constraints import (
    filter_accepted,
    reject_where,
    filter_rejected,
    validate_rows,
)
from starload.operators.joins import lookup_join
from starload.operators.upsert import add_audit_columns
from starload.plans.loading import commit_load, write_upsert
from starload.plans.staging import select_member_rows
from starload.sources.tables import Run, Table
from starload.sources.warehouse import Warehouse


def load_dimension(
    spec: DimensionSpec,
    extract: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    run_id: str | None = None,
) -> None:
    """Validate an extract and load it into a dimension, quarantining invalid rows.

    The extract has one row per ``nk_number`` with the dimension's attributes, and an ``id`` that sets the order in
    which new rows get surrogate keys. Every loaded row is stamped with the load time, even if it is unchanged.
    """
    run = Run("load_dimension", load_time, run_id)
    table = warehouse.table(spec.dimension)
    if table.has_finished(run):
        return
    columns = ["nk_number", *spec.attributes]
    validated = validate_rows(extract.select("id", *columns), spec.stage, columns)
    for column in spec.dimension.unique:
        validated = _reject_unique_conflicts(validated, table.read(), column)
    commit_load(
        warehouse,
        table,
        lambda: write_dimension(spec, filter_accepted(validated), table, run),
        filter_rejected(validated),
        "id",
        run,
    )


def write_dimension(
    spec: DimensionSpec, staged: DataFrame, table: Table, run: Run
) -> Table:
    """Upsert valid rows into a dimension without committing."""
    changes = staged.select(
        F.col("id").alias("stage_id"), F.col("nk_number").alias("nk"), *spec.attributes
    )
    return write_upsert(
        table, add_audit_columns(changes, run.load_time), run, id_order=["stage_id"]
    )


def seed_dimension_from_staging(
    spec: DimensionSpec, staged: DataFrame, warehouse: Warehouse
) -> None:
    """Initialize a dimension as a copy of its staging table, including ids, if it does not exist yet."""
    table = warehouse.table(spec.dimension)
    if not table.exists:
        table.replace(staged.withColumnRenamed("nk_number", "nk")).commit()


def build_latest_extract(spec: DimensionSpec, master_feed: DataFrame) -> DataFrame:
    """Return the latest master feed record per natural key, valid or not, with its ``seq`` as ``id``."""
    return (
        select_member_rows(spec, master_feed)
        .filter("nk_number IS NOT NULL")
        .groupBy("nk_number")
        .agg(
            F.max("seq").alias("id"),
            *(F.max_by(name, "seq").alias(name) for name in spec.attributes),
        )
    )


def _reject_unique_conflicts(
    validated: DataFrame, dimension: DataFrame, column: str
) -> DataFrame:
    """Reject rows whose ``column`` value is also used by another natural key in the extract or the dimension."""
    value_key_pairs = validated.select(column, "nk_number").union(
        dimension.select(column, "nk")
    )
    conflicts = (
        value_key_pairs.groupBy(column)
        .agg((F.min("nk_number") != F.max("nk_number")).alias("contested"))
        .filter("contested")
    )
    flagged = lookup_join(validated, conflicts, column, "left")
    return reject_where(flagged, F.col("contested"), f"{column}_taken").drop(
        "contested"
    )
