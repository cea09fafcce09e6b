"""Streaming upserts into staging, dimension and fact tables, using the same rules as the batch loads.

Each stored row tracks the feed sequence numbers applied to it, so the target tables are the streams' only state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.model import FACT_SALE, DimensionSpec
from starload.operators.constraints import filter_accepted, filter_rejected
from starload.operators.upsert import collapse_changes, add_audit_columns
from starload.plans.facts import (
    IdMaps,
    add_fact_keys,
    get_latest_per_key,
    get_rejected_sales,
    write_facts,
)
from starload.plans.loading import commit_load, write_upsert
from starload.plans.staging import validate_member_rows, stage_sales
from starload.plans.star import build_dimension_id_maps
from starload.scratch import written
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse
from starload.streaming.batches import start_stream


def stream_stage_sale(
    sale_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the sale feed into staging, looking up dimension members as they are staged when each row arrives."""

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        stage_sales(batch_df, warehouse, run)

    return start_stream("stream_stage_sale", sale_feed, warehouse, load_batch, interval)


def stream_dimension(
    member: DimensionSpec,
    master_feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the master feed rows for ``member`` directly into its dimension table."""
    if member.dimension.unique:
        raise ValueError(
            f"{member.dimension.name} has unique columns, so its content would depend on arrival order"
        )

    def load_batch(validated_df: DataFrame, run: Run) -> None:
        table = warehouse.table(member.dimension)

        def write() -> None:
            valid_df = filter_accepted(validated_df).select(
                "seq", F.col("nk_number").alias("nk"), *member.attributes
            )
            changes_df = add_audit_columns(
                written(collapse_changes(valid_df, member.dimension)), run.load_time
            )
            write_upsert(table, changes_df, run, ["first_seq"])

        if not table.has_finished(run):
            commit_load(
                warehouse,
                table,
                write,
                filter_rejected(validated_df).distinct(),
                "seq",
                run,
            )

    stream_name = f"stream_{member.dimension.name}"
    return start_stream(
        stream_name,
        validate_member_rows(member, master_feed),
        warehouse,
        load_batch,
        interval,
    )


def stream_fact_sale(
    sales: DataFrame,
    warehouse: Warehouse,
    id_maps: IdMaps | None = None,
    zone: str = "UTC",
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a fact row for each sale as it arrives in staging.

    A stream cannot know whether a later sale will have the same fact key, so duplicates resolve to the sale with
    the highest id. That id is stored as the fact's ``last_seq``. If ``id_maps`` is omitted, each batch is joined to
    the warehouse's dimensions as of processing time.
    """

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        table = warehouse.table(FACT_SALE)
        if table.has_finished(run):
            return
        keyed_df = written(
            add_fact_keys(
                batch_df, id_maps or build_dimension_id_maps(warehouse, warehouse), zone
            )
        )

        def write() -> None:
            write_facts(
                table,
                get_latest_per_key(keyed_df.withColumnRenamed("id", "seq"), "seq"),
                run,
            )

        commit_load(warehouse, table, write, get_rejected_sales(keyed_df), "id", run)

    return start_stream("stream_fact_sale", sales, warehouse, load_batch, interval)
