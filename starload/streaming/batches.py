"""Helpers for writing micro-batches to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.operators.joins import semi_join
from starload.scratch import discarding_work_tables, written
from starload.sources.tables import Run, Table
from starload.sources.warehouse import Warehouse


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    load_batch: Callable[[DataFrame, Run], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``load_batch`` as a separate run.

    After a restart, Spark replays the unfinished batch. It keeps the same run id, so tables that have
    already committed it can detect the replay. With a trigger ``interval`` such as ``"5 minutes"`` the query
    keeps running; without one it stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with discarding_work_tables():
            load_batch(
                batch_df, Run(name, datetime.now(UTC), id=f"{query_id}/{batch_id}")
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/streams/{name}"
    ).start()


def add_to_totals(table: Table, deltas_df: DataFrame, run: Run) -> None:
    """Add signed deltas to an aggregate table, once per run. Rows whose totals all return to 0 are deleted."""
    if table.has_finished(run):
        return
    key_cols = list(table.spec.key)
    measure_cols = [name for name in table.spec.columns if name not in key_cols]
    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
    changes_df = written(deltas_df.groupBy(*key_cols).agg(*sum_exprs))
    existing_df = semi_join(
        table.read(table.parts_of(changes_df)), changes_df, key_cols
    )
    totals_df = existing_df.unionByName(changes_df).groupBy(*key_cols).agg(*sum_exprs)
    nonzero_df = totals_df.filter(" OR ".join(f"{name} != 0" for name in measure_cols))
    table.merge(written(nonzero_df), removed=changes_df).commit(run)
