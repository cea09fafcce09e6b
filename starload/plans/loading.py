"""Shared load steps: quarantine rejected rows, upsert accepted rows, commit, and summarize."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.constraints import (
    filter_accepted,
    enforce_constraints,
    filter_rejected,
    validate_rows,
)
from starload.operators.joins import anti_join, semi_join, split_by_keys
from starload.operators.upsert import collapse_changes, upsert
from starload.scratch import discarding_work_tables, written
from starload.session import side_by_side, union_all
from starload.sources.tables import Run, Table
from starload.sources.warehouse import Warehouse
from starload.specs import CompositeKey, TableSpec

_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@discarding_work_tables()
def write_upsert(
    table: Table,
    changes: DataFrame,
    run: Run,
    id_order: Sequence[str] = (),
    set_on_all: Mapping[str, Column] | None = None,
    ids_after: int = 0,
    is_sorted: bool = False,
    grain: CompositeKey | None = None,
) -> Table:
    """Upsert ``changes`` into the table and write the result without committing it.

    Rewrites the whole table or only the affected partitions. If the table exists and there is nothing to change,
    nothing is written. When most rows of large partitions are unchanged, they are copied without a shuffle.

    Args:
        set_on_all: column values to overwrite on every written row.
        ids_after: new ids are greater than both this value and all existing ids.
        is_sorted: the changes are already clustered by partition, so an initial load can skip its shuffle.
        grain: the composite key of the table. Lets a large table be merged with changes that carry their ids in a
            single shuffle, which omits the string key and also clusters the rows by partition.
    """
    spec = table.spec
    partitions = None
    ids_after = max(table.highest_id(), ids_after)
    if table.exists and not set_on_all:
        can_change_partition = spec.division and not spec.division.follows_from_key
        partitions = table.parts_of(
            changes,
            *(
                [semi_join(table.read(), changes, spec.key)]
                if can_change_partition
                else []
            ),
        )
        if not partitions and changes.isEmpty():
            return table
    existing = table.tracked(partitions)
    unchanged = None
    overrides = dict(set_on_all or {})
    is_large = table.is_costly_to_gather(existing)
    by_grain = is_large and grain is not None
    row_count = None
    if is_large:
        change_count = sum(partitions.values()) if partitions else changes.count()
        existing_count = table.row_count(partitions)
        if 2 * change_count < existing_count:
            affected, unchanged = split_by_keys(
                existing, changes, grain.columns if by_grain else spec.key
            )
            # Materialize these rows: the upsert reads them more than once and would rescan the whole table each time.
            existing = written(affected)
            unchanged = unchanged.withColumn("action", F.lit("kept")).withColumns(
                overrides
            )
        else:
            row_count = change_count + existing_count
    if by_grain:
        spec, overrides = spec.keyed_by(grain), {spec.key[0]: grain.text, **overrides}
    rows = upsert(
        existing, changes, spec, run.load_time, id_order, ids_after, by_grain, row_count
    )
    return table.replace(
        rows.withColumns(overrides),
        partitions,
        by_grain or (is_sorted and not table.exists),
        unchanged,
    )


def upsert_or_fail(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, load_time: datetime
) -> None:
    """Upsert rows atomically. A duplicate key or other constraint violation raises and leaves the table unchanged."""
    enforce_constraints(rows, spec)
    run = Run("upsert", load_time)
    table = write_upsert(
        warehouse.table(spec),
        filter_accepted(validate_rows(rows, spec, rows.columns)),
        run,
    )
    enforce_constraints(table.read(), spec)
    table.commit()


def quarantine_rows(
    warehouse: Warehouse, spec: TableSpec, rejected: DataFrame, row_id: str, run: Run
) -> None:
    """Append distinct rows with a ``reason`` to a table's quarantine, skipping those already quarantined."""
    quarantine = warehouse.quarantine(spec)
    record = F.to_json(
        F.struct(*sorted(set(rejected.columns) - {"reason"})), _RECORD_JSON_OPTIONS
    )
    entries = rejected.select(
        F.col(row_id).alias("row_id"), "reason", record.alias("record")
    )
    # Compare fingerprints to avoid reading and shuffling the JSON of all existing entries.
    entries = entries.withColumn("fingerprint", F.xxhash64("reason", "record"))
    previous_folders = quarantine.folders
    new_entries = (
        written(anti_join(written(entries), quarantine.read(), quarantine.spec.key))
        if previous_folders
        else entries
    )
    quarantine.append(
        new_entries.withColumns(
            {"job": F.lit(run.job), "load_time": F.lit(run.load_time)}
        )
    )
    if quarantine.folders != previous_folders:
        quarantine.commit(run)


def commit_load(
    warehouse: Warehouse,
    table: Table,
    write: Callable[[], object],
    rejected: DataFrame,
    row_id: str,
    run: Run,
    **commit_metadata: str,
) -> None:
    """Run ``write`` and quarantine the rejected rows concurrently, then commit.

    The table commits last, so a load is only marked as finished once its rejected rows are persisted.
    """
    side_by_side(
        warehouse.spark,
        [write, lambda: quarantine_rows(warehouse, table.spec, rejected, row_id, run)],
    )
    table.commit(run, **commit_metadata)


@discarding_work_tables()
def apply_log(
    warehouse: Warehouse,
    spec: TableSpec,
    screened: DataFrame,
    run: Run,
    order: str = "seq",
    **options,
) -> None:
    """Upsert the accepted rows of a validated feed in the given order, and quarantine the rejected rows.

    ``options`` are passed to ``write_upsert``.
    """
    table = warehouse.table(spec)
    if table.has_finished(run):
        return

    def write() -> None:
        materialize_changes = partial(
            written, collapse_changes(filter_accepted(screened), spec, order)
        )
        changes, _ = side_by_side(
            warehouse.spark, [materialize_changes, table.highest_id]
        )
        write_upsert(table, changes, run, [f"first_{order}"], **options)

    commit_load(
        warehouse, table, write, filter_rejected(screened).distinct(), "seq", run
    )


def summarize_run(
    warehouse: Warehouse, specs: Iterable[TableSpec], load_time: datetime
) -> DataFrame:
    """Return ``summarize_load`` for each table after the load at ``load_time``, excluding rows rejected earlier."""
    is_current_load = F.col("load_time") == F.lit(load_time)
    return union_all(
        summarize_load(
            warehouse.table(spec),
            warehouse.quarantine(spec).read().filter(is_current_load),
        )
        for spec in specs
    )


def summarize_load(table: Table, rejected: DataFrame) -> DataFrame:
    """Summarize the table's last commit in one row: keys inserted and updated, rows rejected, and total row count."""
    outcomes = (
        table.last_written().select("action").union(rejected.select(F.lit("rejected")))
    )
    return outcomes.selectExpr(
        f"'{table.spec.short_name}' AS table_name",
        "count_if(action = 'inserted') AS inserted",
        "count_if(action = 'updated') AS updated",
        "count_if(action = 'rejected') AS rejected",
        f"count_if(action IS DISTINCT FROM 'rejected') + {table.untouched_count()} AS rows_after",
    )
