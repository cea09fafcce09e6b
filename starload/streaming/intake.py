"""Raw feed ingestion: deduplicate records and buffer early-arriving sales until their customer is known."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from starload.functions.clock import local_date
from starload.model import (
    SALE_FEED,
    STAGE_CUSTOMER,
    partition_by_month,
    timestamp_field,
    number,
    text,
)
from starload.operators.constraints import filter_accepted, filter_rejected
from starload.operators.joins import lookup_join, semi_join
from starload.plans.loading import commit_load
from starload.plans.staging import validate_sale_rows
from starload.scratch import checkpoint, written
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse
from starload.specs import Field, TableSpec
from starload.streaming.batches import add_to_totals, start_stream

CLEAN_SALE_FEED = TableSpec("intake", "clean_sale_feed", SALE_FEED.fields, key=("seq",))

INTAKE_COUNTS = TableSpec(
    "intake",
    "intake_counts",
    (
        Field("received_day", DateType()),
        text("created_by"),
        number("delivered"),
        number("repeats"),
        number("accepted"),
        number("rejected"),
    ),
    key=("received_day", "created_by"),
)

ANNOUNCEMENTS = TableSpec(
    "intake",
    "customer_announcements",
    (number("customer_nk"), timestamp_field("announced_at")),
    key=("customer_nk",),
)
WAITING_SALES = TableSpec(
    "intake",
    "waiting_sales",
    SALE_FEED.fields,
    key=("seq",),
    division=partition_by_month("received_at"),
)
RELEASED_SALES = TableSpec(
    "intake",
    "released_sales",
    (*SALE_FEED.fields, timestamp_field("announced_at"), text("status")),
    key=("seq",),
    division=partition_by_month("received_at"),
)


def stream_feed_intake(
    sale_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the sale feed so each record is ingested exactly once, even if redelivered or late.

    Valid records are appended to ``CLEAN_SALE_FEED`` and incomplete ones to its quarantine table.
    ``INTAKE_COUNTS`` tracks record counts per day and sender.
    """

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        table = warehouse.table(CLEAN_SALE_FEED)
        if table.has_finished(run):
            return
        seen_df = (
            table.read()
            .select("seq")
            .union(warehouse.quarantine(CLEAN_SALE_FEED).read().select("row_id"))
        )
        # Filter to the batch's seq range so Parquet statistics let the scan skip most of the history.
        seen_df = seen_df.filter(
            F.col("seq").between(*batch_df.agg(F.min("seq"), F.max("seq")).first())
        )
        validated_df = checkpoint(
            validate_sale_rows(
                batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("delivered"))
            )
            .join(
                semi_join(seen_df, batch_df, ["seq"]).withColumn(
                    "is_new", F.lit(False)
                ),
                "seq",
                "left",
            )
            .fillna({"is_new": True})
        )
        # Commit the counts first: once the records are stored, a retry would no longer see them as new.
        add_to_totals(
            warehouse.table(INTAKE_COUNTS), _compute_intake_counts(validated_df), run
        )
        new_df = validated_df.filter("is_new").drop("is_new", "delivered")
        commit_load(
            warehouse,
            table,
            lambda: table.append(filter_accepted(new_df)),
            filter_rejected(new_df),
            "seq",
            run,
        )

    return start_stream(
        "stream_feed_intake", sale_feed, warehouse, load_batch, interval
    )


def _compute_intake_counts(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        "received_day", local_date(F.col("received_at"))
    ).selectExpr(
        "received_day",
        "created_by",
        "delivered",
        "delivered - int(is_new) AS repeats",
        "int(is_new AND reason IS NULL) AS accepted",
        "int(is_new AND reason IS NOT NULL) AS rejected",
    )


def stream_early_sales(
    sale_feed: DataFrame,
    master_feed: DataFrame,
    warehouse: Warehouse,
    grace: timedelta = timedelta(days=7),
    interval: str | None = None,
) -> StreamingQuery:
    """Buffer sales whose customer is not in staging until the master feed announces that customer.

    A sale stays in ``WAITING_SALES`` with no timeout, then moves to ``RELEASED_SALES``. Its status is ``in_time``
    if the announcement was received first, ``released`` if it was received within ``grace``, and ``overdue``
    otherwise. A late-arriving announcement with an earlier timestamp corrects the status.
    """
    customers_df = master_feed.filter("entity = 'customer'").selectExpr(
        "customer_nk", "received_at AS announced_at"
    )
    events_df = sale_feed.unionByName(customers_df, allowMissingColumns=True).filter(
        "customer_nk IS NOT NULL"
    )

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        waiting_table = warehouse.table(WAITING_SALES)
        released_table = warehouse.table(RELEASED_SALES)
        if waiting_table.has_finished(run):
            return
        announced_df = _upsert_announcements(
            batch_df.filter("seq IS NULL"), warehouse, run
        )

        staged_df = warehouse.read(STAGE_CUSTOMER).select(
            F.col("nk_number").alias("customer_nk")
        )
        incoming_df = (
            batch_df.filter("seq IS NOT NULL").select(*SALE_FEED.columns).distinct()
        )
        unmatched_df = lookup_join(incoming_df, staged_df, "customer_nk", "anti")
        existing_df = waiting_table.read().union(
            released_table.read().select(*SALE_FEED.columns)
        )
        sales_df = unmatched_df.unionByName(
            lookup_join(existing_df, announced_df, "customer_nk", "semi")
        ).distinct()
        sales_df = checkpoint(
            lookup_join(sales_df, warehouse.read(ANNOUNCEMENTS), "customer_nk", "left")
        )

        is_announced = F.col("announced_at").isNotNull()
        released_table.merge(
            sales_df.filter(is_announced).withColumn("status", _release_status(grace))
        ).commit(run)
        waiting_table.merge(
            sales_df.filter(~is_announced), removed=sales_df.filter(is_announced)
        ).commit(run)

    return start_stream(
        "stream_early_sales", events_df, warehouse, load_batch, interval
    )


def early_sales(warehouse: Warehouse) -> DataFrame:
    """Return all sales buffered by ``stream_early_sales``, whether released or still ``waiting``."""
    waiting_df = warehouse.read(WAITING_SALES).withColumn("status", F.lit("waiting"))
    return warehouse.read(RELEASED_SALES).unionByName(
        waiting_df, allowMissingColumns=True
    )


def _upsert_announcements(
    announcements_df: DataFrame, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Upsert each customer's earliest announcement and return the customer keys announced in this batch."""
    min_announced_at = F.min("announced_at").alias("announced_at")
    incoming_df = written(announcements_df.groupBy("customer_nk").agg(min_announced_at))
    table = warehouse.table(ANNOUNCEMENTS)
    combined_df = (
        table.read().join(incoming_df, "customer_nk", "semi").union(incoming_df)
    )
    table.merge(
        written(combined_df.groupBy("customer_nk").agg(min_announced_at))
    ).commit(run)
    return incoming_df.select("customer_nk")


def _release_status(grace: timedelta) -> Column:
    wait_micros = F.unix_micros("announced_at") - F.unix_micros("received_at")
    grace_micros = grace // timedelta(microseconds=1)
    return (
        F.when(wait_micros <= 0, "in_time")
        .when(wait_micros <= grace_micros, "released")
        .otherwise("overdue")
    )
