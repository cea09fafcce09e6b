"""Star schema with SCD Type 2 history: one dimension row per member version, and one fact per sale.

Every sale references the versions that were valid at its sale date, so a report on last year shows last year's
names. The schema is loaded directly from staging and the feeds, and does not modify the main star schema.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from starload.model import (
    MASTER_FEED,
    MASTER_FEED_REQUIRED_COLUMNS,
    DIMENSION_SPECS,
    SALE_FEED,
    STAGE_SALE,
    DimensionSpec,
    timestamp_field,
    number,
)
from starload.operators.constraints import filter_accepted, filter_rejected
from starload.operators.joins import star_join
from starload.operators.versions import point_in_time_join, build_scd2_versions
from starload.plans.loading import commit_load, quarantine_rows, write_upsert
from starload.plans.staging import validate_sale_rows
from starload.scratch import discarding_work_tables, written, materialize_compact
from starload.session import side_by_side, union_by_name
from starload.sources.extracts import Source
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse
from starload.specs import Field, TableSpec

SALE_HISTORY = TableSpec(
    "history",
    "fact_sale_history",
    (
        number("nk"),
        *(number(member.dimension_id) for member in DIMENSION_SPECS),
        timestamp_field("sale_date"),
        number("amount"),
        number("value"),
    ),
    key=("nk",),
    compact=True,
)


def versioned_dimension(member: DimensionSpec) -> TableSpec:
    """Return a dimension's SCD2 table spec. A member's first version also covers all time before its ``valid_from``."""
    update_fields = (
        *(
            field
            for field in member.dimension.fields
            if field.name in member.attributes
        ),
        timestamp_field("valid_from"),
        timestamp_field("valid_to"),
        Field("is_current", BooleanType()),
    )
    return TableSpec(
        "history",
        f"dim_{member.role}_history",
        (
            number("id"),
            number("nk"),
            Field("version_number", IntegerType()),
            *update_fields,
        ),
        key=("nk", "version_number"),
        update=tuple(field.name for field in update_fields),
    )


@discarding_work_tables()
def load_star_history(
    source: Source, warehouse: Warehouse, load_time: datetime, run_id: str | None = None
) -> None:
    """Load the three SCD2 dimensions and then the fact table. A reload preserves every version's surrogate key.

    Incomplete feed rows are quarantined, as are sales without a date or without a matching dimension version.
    """
    run = Run("load_star_history", load_time, run_id)
    table = warehouse.table(SALE_HISTORY)
    if table.has_finished(run):
        return
    dimension_loads = (
        partial(_load_versions, member, source, warehouse, run)
        for member in DIMENSION_SPECS
    )
    sales, *_ = side_by_side(
        warehouse.spark,
        [partial(_get_current_sales, source, warehouse, run), *dimension_loads],
    )

    validity_periods = {
        member.feed_key: warehouse.read(versioned_dimension(member)).selectExpr(
            f"nk AS {member.feed_key}",
            "id",
            "version_number AS version",
            "valid_from",
            "valid_to",
        )
        for member in DIMENSION_SPECS
    }
    joined = point_in_time_join(sales, validity_periods, "sale_date", "nk")
    # Unlike a filter on the reason, plain null checks let the scan skip files that contain no rejected sales.
    has_nulls = " OR ".join(
        f"{name} IS NULL"
        for name in ("nk", "sale_date", *(f"{key}_id" for key in validity_periods))
    )
    # A sale without a natural key gets null dimension ids.
    id_exprs = [
        f"IF(nk IS NULL, NULL, {member.feed_key}_id) AS {member.dimension_id}"
        for member in DIMENSION_SPECS
    ]
    is_orphan = F.expr(
        " OR ".join(f"{member.dimension_id} IS NULL" for member in DIMENSION_SPECS)
    )
    reason = F.when(F.col("sale_date").isNull(), "no_date").when(is_orphan, "orphan")

    def add_ids_and_reason(df: DataFrame) -> DataFrame:
        return df.selectExpr(*sales.columns, *id_exprs).withColumn("reason", reason)

    facts = filter_accepted(add_ids_and_reason(joined))
    rejected = filter_rejected(add_ids_and_reason(joined.filter(has_nulls)))
    commit_load(warehouse, table, partial(table.replace, facts), rejected, "nk", run)


def denormalize_history(warehouse: Warehouse) -> DataFrame:
    """Return the facts joined to each dimension's natural key, version and attributes, such as ``article_name``."""

    def read_prefixed_dimension(member: DimensionSpec) -> DataFrame:
        prefixed_columns = (
            F.col(name).alias(f"{member.role}_{name}")
            for name in ("nk", "version", *member.attributes)
        )
        dimension = warehouse.read(versioned_dimension(member)).withColumnRenamed(
            "version_number", "version"
        )
        return dimension.select(
            F.col("id").alias(member.dimension_id), *prefixed_columns
        )

    return star_join(
        warehouse.read(SALE_HISTORY),
        {
            member.dimension_id: read_prefixed_dimension(member)
            for member in DIMENSION_SPECS
        },
    )


def _load_versions(
    member: DimensionSpec, source: Source, warehouse: Warehouse, run: Run
) -> None:
    table = warehouse.table(versioned_dimension(member))
    if table.has_finished(run):
        return
    is_incomplete = " OR ".join(
        f"{name} IS NULL" for name in MASTER_FEED_REQUIRED_COLUMNS[member.role]
    )
    columns = (
        f"{member.feed_key} AS nk",
        *member.attributes,
        f"IF({is_incomplete}, 'null_value', NULL) AS reason",
    )
    feed_rows = (
        source.read(MASTER_FEED)
        .filter(F.col("entity") == member.role)
        .selectExpr("seq", "received_at", *columns)
    )

    def write() -> None:
        staged = source.read(member.stage).selectExpr(
            "nk_number AS nk", *member.attributes
        )
        updates = filter_accepted(feed_rows).selectExpr(
            *staged.columns, "received_at AS valid_from", "(received_at, seq) AS place"
        )
        # Staged rows have a null sort key (place), so they sort before all feed updates.
        versions = build_scd2_versions(
            union_by_name([updates, staged]), "nk", "place", member.attributes
        )
        write_upsert(
            table, written(versions.withColumnRenamed("version", "version_number")), run
        )

    commit_load(
        warehouse, table, write, filter_rejected(feed_rows).distinct(), "seq", run
    )


def _get_current_sales(source: Source, warehouse: Warehouse, run: Run) -> DataFrame:
    """Return one row per sale with its original date and its latest dimension natural keys and measures."""
    natural_key_lookups = {
        member.stage_id: source.read(member.stage)
        .select("id", "nk_number")
        .toDF(member.stage_id, member.feed_key)
        for member in DIMENSION_SPECS
    }
    feed_rows = validate_sale_rows(source.read(SALE_FEED))
    quarantine_rows(
        warehouse, SALE_FEED, filter_rejected(feed_rows).distinct(), "seq", run
    )
    update_columns = [
        *(member.feed_key for member in DIMENSION_SPECS),
        "amount",
        "price",
    ]
    change_log = union_by_name(
        [
            star_join(source.read(STAGE_SALE), natural_key_lookups, "left"),
            filter_accepted(feed_rows),
        ]
    )
    # Staged sales have a null seq, so they sort before all feed rows.
    sort_key = F.struct("seq")
    current = change_log.groupBy("nk").agg(
        F.min_by("sale_date", sort_key).alias("sale_date"),
        F.max_by(F.struct(*update_columns), sort_key).alias("last"),
    )
    return materialize_compact(
        current.select("nk", "sale_date", "last.*").withColumnRenamed("price", "value")
    )
