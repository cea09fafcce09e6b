"""Streaming sales aggregates: per quarter hour, per day net of corrections, and per store visit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from starload.analytics.measures import sale_aggregates
from starload.functions.clock import local_date, minute_of_day
from starload.functions.keys import date_key, month_key
from starload.functions.time_of_day import quarter_hour
from starload.model import partition_by_month, timestamp_field, number, text
from starload.operators.intervals import merge_intervals
from starload.operators.joins import semi_join
from starload.operators.upsert import collapse_changes, upsert
from starload.scratch import written
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse
from starload.specs import PartitionSpec, Field, TableSpec
from starload.streaming.batches import add_to_totals, start_stream

_TOTAL_FIELDS = (number("sale_count"), number("amount"), number("value"))

QUARTER_HOUR_SALES = TableSpec(
    "live",
    "quarter_hour_sales",
    (
        number("id_store"),
        timestamp_field("window_start"),
        text("quarterhour"),
        *_TOTAL_FIELDS,
    ),
    key=("id_store", "window_start"),
    division=partition_by_month("window_start"),
)

# State table holding each sale's current contribution to the net totals.
CURRENT_SALES = TableSpec(
    "live",
    "current_sales",
    (
        number("nk"),
        number("store_nk"),
        timestamp_field("sale_date"),
        number("price"),
        number("amount"),
    ),
    key=("nk",),
    update=("store_nk", "price", "amount"),
    division=partition_by_month("sale_date", follows_from_key=False),
)

NET_STORE_TOTALS = TableSpec(
    "live",
    "net_store_totals",
    (
        number("store_nk"),
        Field("day", DateType()),
        number("sale_count"),
        number("corrected_count"),
        number("amount"),
        number("value"),
    ),
    key=("store_nk", "day"),
    division=PartitionSpec("yearmonth", "day", lambda day: month_key(date_key(day))),
)

CUSTOMER_VISITS = TableSpec(
    "live",
    "customer_visits",
    (
        number("id_customer"),
        number("id_store"),
        timestamp_field("visit_start"),
        timestamp_field("visit_end"),
        *_TOTAL_FIELDS,
    ),
    key=("id_customer", "id_store", "visit_start"),
    division=partition_by_month("visit_start"),
)


def stream_quarter_hour_sales(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``QUARTER_HOUR_SALES``. State size grows with the number of stores and windows, not sales."""
    window_start = F.col("window.start")
    totals_df = (
        sales.filter("sale_date IS NOT NULL")
        .groupBy("id_store", F.window("sale_date", "15 minutes"))
        .agg(*sale_aggregates())
        .withColumns(
            {
                "window_start": window_start,
                "quarterhour": quarter_hour(minute_of_day(window_start)),
            }
        )
    )

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        # The batch holds full totals rather than deltas, so the merge is idempotent on replay.
        warehouse.table(QUARTER_HOUR_SALES).merge(written(batch_df)).commit(run)

    return start_stream(
        "stream_quarter_hour_sales",
        totals_df,
        warehouse,
        load_batch,
        interval,
        output_mode="update",
    )


def stream_net_store_totals(
    sale_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``NET_STORE_TOTALS``, retracting a corrected sale from the store and day it was counted under."""

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        state_table = warehouse.table(CURRENT_SALES)
        if state_table.has_finished(run):
            return
        changes_df = written(collapse_changes(batch_df, CURRENT_SALES))
        before_df = written(semi_join(state_table.tracked(), changes_df, ["nk"]))
        after_df = written(upsert(before_df, changes_df, CURRENT_SALES, run.load_time))
        # Commit the totals first: updating the state table overwrites the values that need to be retracted.
        deltas_df = _compute_signed_deltas(after_df, 1).union(
            _compute_signed_deltas(before_df, -1)
        )
        add_to_totals(warehouse.table(NET_STORE_TOTALS), deltas_df, run)
        state_table.merge(after_df, removed=before_df).commit(run)

    valid_df = sale_feed.dropna(subset=["nk", "store_nk", "price", "amount"]).select(
        "seq", *CURRENT_SALES.columns
    )
    return start_stream(
        "stream_net_store_totals", valid_df, warehouse, load_batch, interval
    )


def _compute_signed_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
    return sales_df.filter("sale_date IS NOT NULL").select(
        "store_nk",
        local_date(F.col("sale_date")).alias("day"),
        F.lit(sign).alias("sale_count"),
        F.when(F.col("first_seq") != F.col("last_seq"), sign)
        .otherwise(0)
        .alias("corrected_count"),
        (F.col("amount") * sign).alias("amount"),
        (F.col("price") * sign).alias("value"),
    )


def stream_customer_visits(
    sales: DataFrame,
    warehouse: Warehouse,
    max_gap: timedelta = timedelta(minutes=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize sales into ``CUSTOMER_VISITS`` by customer and store, with at most ``max_gap`` between sales.

    Spark's session windows require a watermark, which would drop late sales. Instead, each batch is merged with
    nearby stored visits, so an arbitrarily late sale can extend a visit or merge two. The table metadata records
    the longest visit duration, which determines how many earlier monthly partitions have to be read.
    """
    group_cols = ["id_customer", "id_store"]
    key_cols = list(CUSTOMER_VISITS.key)

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        table = warehouse.table(CUSTOMER_VISITS)
        if table.has_finished(run):
            return
        max_visit_days = int(table.notes.get("longest_visit_days", 0))
        nearby_df = table.read(
            _get_months_in_window(
                batch_df, max_visit_days + max_gap.days + 1, max_gap.days + 1
            )
        )
        before_df = written(semi_join(nearby_df, batch_df, group_cols))
        sum_cols = [field.name for field in _TOTAL_FIELDS]
        after_df = written(
            merge_intervals(
                before_df.unionByName(batch_df),
                group_cols,
                "visit_start",
                "visit_end",
                max_gap,
                sum_cols,
            )
        )
        visit_days = F.date_diff(
            local_date(F.col("visit_end")), local_date(F.col("visit_start"))
        )
        max_visit_days = max(
            max_visit_days, after_df.agg(F.max(visit_days)).first()[0] or 0
        )
        upserts_df = after_df.join(before_df, [*key_cols, "sale_count"], "anti")
        deletes_df = before_df.join(after_df, key_cols, "anti")
        table.merge(written(upserts_df), removed=written(deletes_df)).commit(
            run, longest_visit_days=str(max_visit_days)
        )

    single_sale_visits_df = sales.filter("sale_date IS NOT NULL").selectExpr(
        *group_cols,
        "sale_date AS visit_start",
        "sale_date AS visit_end",
        "1L AS sale_count",
        "amount",
        "price AS value",
    )
    return start_stream(
        "stream_customer_visits", single_sale_visits_df, warehouse, load_batch, interval
    )


def _get_months_in_window(
    visits_df: DataFrame, days_before: int, days_after: int
) -> set[int]:
    day = local_date(F.col("visit_start"))
    ranges_df = visits_df.select(
        F.trunc(day - days_before, "month"), F.trunc(day + days_after, "month")
    ).toDF("first", "last")
    months_df = ranges_df.distinct().selectExpr(
        "explode(sequence(first, last, INTERVAL 1 MONTH)) AS day"
    )
    return {
        month
        for (month,) in months_df.select(month_key(date_key(F.col("day"))))
        .distinct()
        .collect()
    }
