"""Run the nightly load from the raw feeds through staging to the star schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.clock import epoch_minute, next_daily_run
from starload.model import (
    MASTER_FEED,
    DIMENSION_SPECS,
    SALE_FEED,
    STAGE_SALE,
    STAGE_TABLES,
    STAR_TABLES,
    timestamp_field,
    number,
    text,
)
from starload.operators.joins import semi_join
from starload.plans.loading import apply_log, summarize_run
from starload.plans.staging import (
    get_max_referenced_ids,
    resolve_sale_keys,
    stage_members,
)
from starload.plans.star import load_sale_star
from starload.scratch import discarding_work_tables, written, materialize_compact
from starload.session import side_by_side
from starload.sources.extracts import Source
from starload.sources.inbox import claim_rows
from starload.sources.tables import Run, Table
from starload.sources.warehouse import Warehouse
from starload.specs import TableSpec

# Start time of the nightly load, in UTC.
LOAD_START_TIME = time(23, 59)

# Sales that reference a late-arriving dimension member. They are retried every night instead of being rejected.
PENDING_SALES = TableSpec("stage", "stage_held_sale", SALE_FEED.fields, key=("seq",))

LOAD_JOURNAL = TableSpec(
    "meta",
    "meta_load_journal",
    (
        timestamp_field("load_time"),
        text("table_name"),
        number("inserted"),
        number("updated"),
        number("rejected"),
        number("rows_after"),
    ),
    key=("load_time", "table_name"),
)

# A DST change can repeat a local minute, but the two occurrences are never further apart than this.
_DST_MARGIN = timedelta(hours=3)


@discarding_work_tables()
def run_night(
    feeds: Source, warehouse: Warehouse, load_time: datetime, zone: str = "UTC"
) -> DataFrame:
    """Stage the unprocessed feed rows received up to ``load_time``, then update the star schema.

    Progress is tracked per claimed row, so a late-arriving file is picked up by the next run and nights can be
    skipped. The first run is a full load. Later runs reload the dimensions and only the facts whose sales have
    changed. An interrupted run resumes at the first unfinished table, and a run that is not later than the last
    finished run is a no-op. Returns the load journal, with one row per run and table.
    """
    journal = warehouse.table(LOAD_JOURNAL)
    checkpoint = journal.notes
    if journal.exists and datetime.fromisoformat(checkpoint["load_time"]) >= load_time:
        return journal.read()

    run = Run("nightly", load_time)
    staged_sales = warehouse.table(STAGE_SALE)
    # Reprocess all staged sales if another job has written to the table since the last nightly run.
    is_incremental = checkpoint.get("staged_version") == str(
        staged_sales.version - staged_sales.has_finished(run)
    )
    max_referenced_ids = (
        json.loads(checkpoint["named_ids"])
        if is_incremental
        else get_max_referenced_ids(warehouse)
    )

    def claim_due_rows(feed: TableSpec) -> DataFrame:
        is_due = F.col("received_at") <= F.lit(load_time)
        return claim_rows(
            warehouse,
            f"nightly_{feed.name}",
            feeds.read(feed),
            "seq",
            is_due,
            journal.version + 1,
            run,
        )

    master_rows, sale_rows = side_by_side(
        warehouse.spark,
        [partial(claim_due_rows, MASTER_FEED), partial(claim_due_rows, SALE_FEED)],
    )
    _stage_nightly_batch(master_rows, sale_rows, max_referenced_ids, warehouse, run)
    staged_sales = warehouse.table(STAGE_SALE)
    affected_sales = (
        _sales_affected_by_last_commit(staged_sales, zone) if is_incremental else None
    )
    load_sale_star(
        warehouse,
        warehouse,
        load_time,
        zone,
        run_id=f"nightly/{run.token}",
        only_sales=affected_sales,
    )

    summary = summarize_run(
        warehouse, (*STAGE_TABLES, PENDING_SALES, *STAR_TABLES), load_time
    )
    journal.append(
        written(summary.withColumn("load_time", F.lit(load_time)).coalesce(1))
    )
    journal.commit(
        run,
        load_time=run.token,
        staged_version=str(staged_sales.version),
        named_ids=json.dumps(max_referenced_ids),
    )
    return journal.read()


def get_nightly_load_times(feeds: Source) -> list[datetime]:
    """Return the load time of every night from the earliest to the latest row received in either feed."""
    received = (
        feeds.read(MASTER_FEED)
        .select("received_at")
        .union(feeds.read(SALE_FEED).select("received_at"))
    )
    first, last = received.agg(
        *(
            next_daily_run(agg_fn("received_at"), LOAD_START_TIME)
            for agg_fn in (F.min, F.max)
        )
    ).first()
    days = range((last - first).days + 1) if first else ()
    return [
        datetime.combine(first + timedelta(days=day), LOAD_START_TIME, UTC)
        for day in days
    ]


def run_backfill(
    feeds: Source,
    warehouse: Warehouse,
    load_times: Iterable[datetime] | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Run the load for each of ``load_times`` in order (default: ``get_nightly_load_times``) and return the journal."""
    for load_time in (
        get_nightly_load_times(feeds) if load_times is None else sorted(load_times)
    ):
        run_night(feeds, warehouse, load_time, zone)
    return warehouse.read(LOAD_JOURNAL)


def _stage_nightly_batch(
    master_rows: DataFrame,
    sale_rows: DataFrame,
    max_referenced_ids: Mapping[str, int],
    warehouse: Warehouse,
    run: Run,
) -> None:
    """Stage one night's feed rows and retry the sales pending from earlier runs."""
    pending = warehouse.table(PENDING_SALES)
    if not pending.has_finished(run):
        stage_members(master_rows, warehouse, run, max_referenced_ids)
        sales = materialize_compact(
            resolve_sale_keys(sale_rows.unionByName(pending.read()), warehouse)
        )
        has_unknown_member = F.coalesce(
            F.col("reason").startswith("unknown_"), F.lit(False)
        )
        apply_log(warehouse, STAGE_SALE, sales.filter(~has_unknown_member), run)
        pending.replace(sales.filter(has_unknown_member)).commit(run)


def _sales_affected_by_last_commit(staged_sales: Table, zone: str) -> DataFrame:
    """Return the staged sales that match the current or previous fact key of any changed sale.

    This covers the changed sales and all sales they start or stop colliding with. Only the month partitions
    for those keys are read.
    """
    fact_key = [*(member.stage_id for member in DIMENSION_SPECS), "minute"]
    sale_date = F.col("sale_date")
    # Map null sale dates to a sentinel minute so that new undated sales still reach the quarantine.
    minute = F.coalesce(epoch_minute(sale_date, zone), F.lit(2**62))
    columns = ["nk", "sale_date", *(member.stage_id for member in DIMENSION_SPECS)]
    changed = written(
        staged_sales.last_written()
        .filter("action IN ('inserted', 'updated')")
        .select(*columns)
    )
    previous = written(
        semi_join(staged_sales.last_superseded(), changed, ["nk"]).select(*columns)
    )
    affected_keys = changed.union(previous).withColumn("minute", minute)
    months = staged_sales.parts_of(
        *(
            affected_keys.withColumn("sale_date", sale_date + offset)
            for offset in (-_DST_MARGIN, _DST_MARGIN)
        )
    )
    return materialize_compact(
        semi_join(
            staged_sales.read(months).withColumn("minute", minute),
            affected_keys,
            fact_key,
        ).drop("minute")
    )
