"""Data quality checks for the fact load: dropped, duplicated and misattributed sales."""

from __future__ import annotations

from datetime import time
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.analytics.measures import sale_aggregates, sum_columns
from starload.errors import ReconciliationError
from starload.functions.calendar import month_start, year_month
from starload.functions.clock import local_date, next_daily_run
from starload.functions.keys import fact_key, month_key, month_label
from starload.model import (
    FACT_SALE,
    DIMENSION_SPECS,
    SALE_FEED,
    STAGE_SALE,
    DimensionSpec,
)
from starload.operators.constraints import filter_accepted
from starload.operators.ordering import add_row_numbers
from starload.operators.upsert import collapse_changes
from starload.plans.facts import (
    FACT_GRAIN,
    SALE_COLUMNS,
    date_and_time_keys,
    add_fact_keys,
    build_staging_id_maps,
)
from starload.plans.nightly import LOAD_START_TIME
from starload.plans.staging import resolve_sale_keys
from starload.scratch import checkpoint
from starload.session import side_by_side, union_all
from starload.sources.extracts import Source

_MEMBER_ID_COLUMNS = [dim.stage_id for dim in DIMENSION_SPECS]


def reconcile(staging: Source, warehouse: Source, zone: str = "UTC") -> DataFrame:
    """Summarize staged sales by month and load outcome, and raise if the fact table totals differ.

    Outcomes are computed by aggregation, independently of the load's own collision detection.
    """
    totals_by_key = (
        add_fact_keys(staging.read(STAGE_SALE), build_staging_id_maps(staging), zone)
        .groupBy(*FACT_GRAIN, "reason")
        .agg(*sale_aggregates())
    )
    outcome = F.coalesce(
        "reason", F.when(F.col("sale_count") > 1, "collision").otherwise("loaded")
    )
    month = month_key(F.col("id_dim_date")).alias("yearmonth")
    summary = checkpoint(
        totals_by_key.groupBy(month, outcome.alias("outcome")).agg(
            *sum_columns("sale_count", "amount", "value")
        )
    )

    staged_totals = F.array("sale_count", "amount", "value").alias("staged")
    stored_totals = F.array(F.count("*"), F.sum("amount"), F.sum("value")).alias(
        "stored"
    )
    expected = summary.filter("outcome = 'loaded'").select("yearmonth", staged_totals)
    actual = warehouse.read(FACT_SALE).groupBy(month).agg(stored_totals)
    mismatches = expected.join(actual, "yearmonth", "full").filter(
        "staged IS DISTINCT FROM stored"
    )
    mismatched_months = sorted(
        label
        for (label,) in mismatches.select(month_label(F.col("yearmonth"))).collect()
    )
    if mismatched_months:
        raise ReconciliationError(
            f"the fact table differs from staging in {', '.join(mismatched_months)}"
        )
    return summary.withColumn(
        "yearmonth", F.coalesce(month_label(F.col("yearmonth")), F.lit("none"))
    )


def orphan_sales(staging: Source) -> DataFrame:
    """Return sales that reference an unknown customer, article or store."""
    keyed_sales = add_fact_keys(
        staging.read(STAGE_SALE), build_staging_id_maps(staging), keep=["nk"]
    )
    missing_flags = (
        F.col(dim.dimension_id).isNull().alias(f"missing_{dim.role}")
        for dim in DIMENSION_SPECS
    )
    orphans = keyed_sales.filter("reason = 'orphan'")
    return orphans.select(
        "id", "nk", *missing_flags, "sale_date", "amount", F.col("price").alias("value")
    )


def find_key_collisions(staging: Source, zone: str = "UTC") -> DataFrame:
    """Return fact keys shared by multiple sales. A ``variant_count`` of 1 suggests an item was scanned twice."""
    key_columns = [*_MEMBER_ID_COLUMNS, "id_dim_date", "id_dim_time"]
    return (
        staging.read(STAGE_SALE)
        .filter("sale_date IS NOT NULL")
        .withColumns(date_and_time_keys(zone))
        .groupBy(*key_columns)
        .agg(
            *sale_aggregates(),
            F.count_distinct("price", "amount").alias("variant_count"),
            F.min("id").alias("first_sale"),
            F.max("id").alias("last_sale"),
        )
        .filter("sale_count > 1")
        .withColumn("fact_nk", _build_fact_key(_MEMBER_ID_COLUMNS))
        .select(
            "fact_nk",
            "sale_count",
            "variant_count",
            "first_sale",
            "last_sale",
            "amount",
            "value",
        )
    )


def find_stale_facts(source: Source, zone: str = "UTC") -> DataFrame:
    """Return loaded sales that the feed reassigns to another dimension member. A reload leaves the old fact in place."""
    corrections = filter_accepted(
        resolve_sale_keys(source.read(SALE_FEED), source)
    ).select("seq", "nk", *_MEMBER_ID_COLUMNS)
    new_id_columns = {name: f"new_{name}" for name in _MEMBER_ID_COLUMNS}
    latest = collapse_changes(corrections, STAGE_SALE).withColumnsRenamed(
        new_id_columns
    )
    is_reassigned = F.array(*new_id_columns) != F.array(*new_id_columns.values())
    reassigned = checkpoint(
        source.read(STAGE_SALE)
        .select("nk", *SALE_COLUMNS)
        .join(latest, "nk")
        .filter(is_reassigned)
    )
    keyed_sales = add_fact_keys(
        reassigned,
        build_staging_id_maps(source),
        zone,
        keep=["nk", "last_seq", *new_id_columns.values()],
    )
    return filter_accepted(keyed_sales).select(
        "nk",
        F.col("last_seq").alias("seq"),
        _build_fact_key(list(new_id_columns)).alias("old_fact_nk"),
        _build_fact_key(list(new_id_columns.values())).alias("new_fact_nk"),
        F.col("amount").alias("stale_amount"),
        F.col("price").alias("stale_value"),
    )


def simulate_staging_id_join(staging: Source) -> DataFrame:
    """Report how sales would match if staging ids were used as the surrogate keys of newly numbered dimensions."""
    sales = staging.read(STAGE_SALE)

    def classify_ids(dim: DimensionSpec) -> DataFrame:
        numbered = add_row_numbers(
            staging.read(dim.stage).select("id"), ["id"], "number"
        )
        totals_by_id = (
            sales.groupBy(F.col(dim.stage_id).alias("id"))
            .agg(*sale_aggregates())
            .join(numbered, "id", "left")
        )
        is_staged = F.col("number").isNotNull()
        in_key_range = F.col("id").between(1, numbered.count())
        outcome = (
            F.when(F.col("number") == F.col("id"), "same")
            .when(is_staged & in_key_range, "wrong_member")
            .when(is_staged, "dropped")
            .when(in_key_range, "invented")
            .otherwise("unknown")
        )
        return totals_by_id.select(
            F.lit(dim.role).alias("role"),
            outcome.alias("outcome"),
            "sale_count",
            "value",
        )

    outcome_dfs = side_by_side(
        staging.spark, [partial(classify_ids, dim) for dim in DIMENSION_SPECS]
    )
    return (
        union_all(outcome_dfs)
        .groupBy("role", "outcome")
        .agg(
            *sum_columns("sale_count"),
            F.count("*").alias("id_count"),
            *sum_columns("value"),
        )
    )


def find_late_arrivals(
    staging: Source, load_start_time: time = LOAD_START_TIME
) -> DataFrame:
    """Summarize, per store and month, the sales that reached staging too late for their expected nightly load."""
    sold_at = F.col("sale_date")
    arrived_at = F.col("created_at")
    expected_run = next_daily_run(sold_at, load_start_time)
    actual_run = next_daily_run(arrived_at, load_start_time)
    nights_missed = F.greatest(F.date_diff(actual_run, expected_run), F.lit(0))
    is_late = F.col("nights_missed") > 0
    return (
        staging.read(STAGE_SALE)
        .filter(sold_at.isNotNull() & arrived_at.isNotNull())
        .withColumn("nights_missed", nights_missed)
        .groupBy("id_store", month_start(local_date(sold_at)).alias("yearmonth"))
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(is_late).alias("late_count"),
            F.sum(F.when(is_late, F.col("price")).otherwise(0)).alias("late_value"),
            F.max("nights_missed").alias("max_nights_missed"),
            F.count_if(sold_at > arrived_at).alias("future_count"),
        )
        .withColumn("yearmonth", year_month(F.col("yearmonth")))
    )


def _build_fact_key(id_columns: list[str]) -> Column:
    return fact_key(*map(F.col, [*id_columns, "id_dim_date", "id_dim_time"]))
