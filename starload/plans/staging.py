"""Load the raw feeds into staging: dimension members first, then the sales that reference them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import (
    ARTICLE,
    CUSTOMER,
    MASTER_FEED,
    DIMENSION_SPECS,
    SALE_FEED,
    SALE_FEED_REQUIRED_COLUMNS,
    STAGE_SALE,
    STORE,
    DimensionSpec,
    number,
    text,
)
from starload.operators.constraints import (
    filter_accepted,
    reject_where,
    filter_rejected,
    validate_rows,
)
from starload.operators.joins import lookup_join, star_join
from starload.operators.upsert import MIN_PLACEHOLDER_ID, assign_ids, highest_id
from starload.plans.loading import apply_log, summarize_load
from starload.scratch import written, materialize_compact
from starload.session import side_by_side, union_all
from starload.sources.extracts import Source
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse
from starload.specs import TableSpec


def load_stage(
    feeds: Source, warehouse: Warehouse, load_time: datetime, run_id: str | None = None
) -> DataFrame:
    """Apply both feeds to the four staging tables, and return one summary row per table."""
    run = Run("load_stage", load_time, run_id)
    master_feed = feeds.read(MASTER_FEED)
    sale_feed = feeds.read(SALE_FEED)
    validated = stage_members(
        master_feed, warehouse, run, get_max_referenced_ids(warehouse)
    )
    validated[STAGE_SALE] = stage_sales(sale_feed, warehouse, run)
    summaries = (
        summarize_load(
            warehouse.table(spec), filter_rejected(rows).select("seq").distinct()
        )
        for spec, rows in validated.items()
    )
    return union_all(summaries)


def get_max_referenced_ids(staging: Source) -> dict[str, int]:
    """Return the highest member id referenced by a staged sale, keyed by dimension role.

    Placeholder ids are ignored, since id assignment never reaches them.
    """
    id_columns = {member.role: F.col(member.stage_id) for member in DIMENSION_SPECS}
    max_ids = (
        F.max(F.when(id_column < MIN_PLACEHOLDER_ID, id_column)).alias(role)
        for role, id_column in id_columns.items()
    )
    return staging.read(STAGE_SALE).agg(*max_ids).fillna(0).first().asDict()


def stage_members(
    master_feed: DataFrame,
    warehouse: Warehouse,
    run: Run,
    max_referenced_ids: Mapping[str, int],
) -> dict[TableSpec, DataFrame]:
    """Run ``stage_member`` for customers, articles and stores concurrently.

    New ids are greater than ``max_referenced_ids`` (see ``get_max_referenced_ids``), so an orphaned sale is
    never attributed to a new member.
    """
    steps = {
        member.stage: partial(
            stage_member,
            member,
            master_feed,
            warehouse,
            run,
            max_referenced_ids[member.role],
        )
        for member in DIMENSION_SPECS
    }
    return dict(zip(steps, side_by_side(warehouse.spark, steps.values()), strict=True))


def stage_member(
    member: DimensionSpec,
    master_feed: DataFrame,
    warehouse: Warehouse,
    run: Run,
    ids_after: int = 0,
) -> DataFrame:
    """Upsert one entity of the master feed into its staging table, and return its feed rows with their ``reason``."""
    validated = validate_member_rows(member, master_feed)
    for column in member.stage.unique:
        validated = _reject_unique_conflicts(
            validated, column, member.stage, warehouse, run
        )
    apply_log(warehouse, member.stage, validated, run, ids_after=ids_after)
    return validated


def select_member_rows(member: DimensionSpec, master_feed: DataFrame) -> DataFrame:
    """Select the master feed rows for one dimension, using the column names of its staging table."""
    return master_feed.filter(F.col("entity") == member.role).select(
        "seq",
        "batch_id",
        "received_at",
        F.col(member.feed_key).alias("nk_number"),
        *member.attributes,
        "created_by",
    )


def validate_member_rows(member: DimensionSpec, master_feed: DataFrame) -> DataFrame:
    return validate_rows(
        select_member_rows(member, master_feed),
        member.stage,
        ["nk_number", *member.attributes],
    )


def _reject_unique_conflicts(
    validated: DataFrame, column: str, spec: TableSpec, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Reject rows whose ``column`` value is owned by another key. The first key to use a value owns it permanently.

    Because values are never reassigned, a row's outcome does not depend on the outcome of earlier rows,
    so the feed needs no sequential replay. Owners are persisted because a rename removes the old value
    from staging. A value shared by several staged keys has no owner and is rejected for every key.
    """
    owner_table = warehouse.table(
        TableSpec(
            spec.namespace,
            f"{spec.name}_{column}_owner",
            (text(column), number("owner")),
            key=(column,),
        )
    )
    if not owner_table.has_finished(run):
        sole_owner = F.when(F.count("*") == 1, F.min("nk_number"))
        staged = warehouse.read(spec).groupBy(column).agg(sole_owner.alias("owner"))
        incoming = (
            filter_accepted(validated)
            .groupBy(column)
            .agg(F.min_by("nk_number", "seq").alias("owner"))
        )
        candidates = (
            rows.withColumn("rank", F.lit(rank))
            for rank, rows in enumerate([owner_table.read(), staged, incoming])
        )
        owners = (
            union_all(candidates)
            .groupBy(column)
            .agg(F.min_by("owner", "rank").alias("owner"))
        )
        owner_table.replace(owners).commit(run)
    with_owner = lookup_join(validated.distinct(), owner_table.read(), column, "left")
    return reject_where(
        with_owner, ~F.col("owner").eqNullSafe(F.col("nk_number")), f"{column}_taken"
    ).drop("owner")


def stage_sales(sale_feed: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    """Upsert sales into staging, and return the deduplicated feed rows with their ``reason``.

    A correction updates a sale's dimension keys and measures, but never its date.
    """
    validated = materialize_compact(resolve_sale_keys(sale_feed, warehouse))
    apply_log(warehouse, STAGE_SALE, validated, run)
    return validated


def resolve_sale_keys(sale_feed: DataFrame, staging: Source) -> DataFrame:
    """Deduplicate the feed, look up its members' staging ids, and set ``reason`` on rows that cannot be staged."""
    id_lookups = {
        member.feed_key: staging.read(member.stage).select(
            F.col("nk_number").alias(member.feed_key),
            F.col("id").alias(member.stage_id),
        )
        for member in DIMENSION_SPECS
    }
    reason = F.coalesce(
        F.col("reason"),
        *(
            F.when(F.col(member.stage_id).isNull(), f"unknown_{member.role}")
            for member in (CUSTOMER, STORE, ARTICLE)
        ),
    )
    return star_join(
        validate_sale_rows(sale_feed.distinct()), id_lookups, "left"
    ).withColumn("reason", reason)


def validate_sale_rows(sale_feed: DataFrame) -> DataFrame:
    """Set ``reason`` to ``missing_value`` on rows with a null key or measure."""
    has_missing_value = " OR ".join(
        f"{name} IS NULL" for name in SALE_FEED_REQUIRED_COLUMNS
    )
    return sale_feed.withColumn(
        "reason", F.when(F.expr(has_missing_value), "missing_value")
    )


def assign_sale_ids(source: Source) -> DataFrame:
    """Return the surrogate id of every staged or incoming sale. New ids are assigned sequentially in arrival order."""
    staged = source.read(STAGE_SALE).select("nk", "id")
    incoming = (
        source.read(SALE_FEED)
        .filter("nk IS NOT NULL")
        .groupBy("nk")
        .agg(F.min("seq").alias("seq"))
    )
    new_sales = assign_ids(
        incoming.join(staged.select("nk"), "nk", "anti"),
        ["seq"],
        after=highest_id(staged),
    )
    return staged.withColumn("is_new", F.lit(False)).union(
        new_sales.select("nk", "id", F.lit(True))
    )


def apply_atomic_batches(
    member: DimensionSpec,
    feeds: Source,
    warehouse: Warehouse,
    load_time: datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert a dimension's feed rows, applying each ``batch_id`` atomically.

    Whether a batch fails depends only on its own rows, so all batches are validated in one pass and the
    valid ones are applied together in ``batch_id`` order. Returns one row per batch with its ``status``,
    its row count, and the number of keys it inserted and updated.
    """
    if member.stage.unique:
        raise ValueError(
            f"{member.stage.name} has unique columns, which tie its batches to each other"
        )
    rows = written(validate_member_rows(member, feeds.read(MASTER_FEED)).distinct())
    batch_status = written(_compute_batch_status(rows))
    with_status = lookup_join(
        rows, batch_status.select("batch_id", "status"), "batch_id"
    )
    validated = reject_where(with_status, F.col("status") != "applied", "batch_failed")
    apply_log(
        warehouse,
        member.stage,
        validated,
        Run("apply_atomic_batches", load_time, run_id),
        order="batch_id",
    )

    new_keys = (
        warehouse.table(member.stage)
        .tracked()
        .filter("action = 'inserted'")
        .select("nk_number")
    )
    insert_counts = (
        filter_accepted(validated)
        .groupBy("nk_number")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(new_keys, "nk_number", "semi")
        .groupBy("batch_id")
        .agg(F.count("*").alias("inserted"))
    )
    return (
        batch_status.join(insert_counts, "batch_id", "left")
        .fillna({"inserted": 0})
        .withColumn(
            "updated", F.expr("IF(status = 'applied', row_count - inserted, 0)")
        )
    )


def _compute_batch_status(validated: DataFrame) -> DataFrame:
    key_counts = validated.groupBy("batch_id", "nk_number", "reason").agg(
        F.count("*").alias("statements")
    )
    status = (
        F.when(F.bool_or(F.col("reason") == "null_value"), "null_value")
        .when(F.bool_or(F.col("reason") == "too_long"), "too_long")
        .when(F.max("statements") > 1, "repeated_key")
        .otherwise("applied")
    )
    return key_counts.groupBy("batch_id").agg(
        status.alias("status"), F.sum("statements").alias("row_count")
    )
