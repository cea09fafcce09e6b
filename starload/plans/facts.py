"""Load the sales fact table, whose grain is one row per customer, article, store and minute.

A staged sale is rejected, with a reason, if a dimension member is unknown (``orphan``), if it has no date
(``no_date``), or if another sale in the load has the same fact key (``collision``). Sales are never
summed, and ``value`` is the unmodified price.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.errors import ConstraintViolationError
from starload.functions.clock import epoch_minute, local_date, minute_of_day
from starload.functions.keys import date_key, fact_key, month_key, month_label, time_key
from starload.model import FACT_SALE, DIMENSION_SPECS, STAGE_SALE, DimensionSpec
from starload.operators.constraints import (
    MAX_ERROR_EXAMPLES,
    filter_accepted,
    reject_where,
    filter_rejected,
)
from starload.operators.joins import fits_broadcast, lookup_join, semi_join, star_join
from starload.operators.ordering import (
    flag_hot_keys,
    number_and_flag_duplicates,
    add_row_numbers,
)
from starload.operators.upsert import add_audit_columns
from starload.plans.loading import commit_load, write_upsert
from starload.scratch import discarding_work_tables, written
from starload.sources.extracts import Source
from starload.sources.inbox import claim_rows
from starload.sources.tables import Run, Table
from starload.sources.warehouse import Warehouse
from starload.specs import CompositeKey

# The columns of the fact key, date first: facts are numbered and stored in this order.
FACT_GRAIN = (
    "id_dim_date",
    "id_dim_time",
    "id_dim_store",
    "id_dim_customer",
    "id_dim_article",
)

# The staged sale columns that a fact load reads.
SALE_COLUMNS = (
    "id",
    "id_customer",
    "id_article",
    "id_store",
    "sale_date",
    "price",
    "amount",
)

_INCREMENTS = "increments"
_MIN_DAY_SENTINEL = -(2**31)

# Per dimension, a lookup table from the staging id used by sales to the dimension id used by facts.
IdMaps = Mapping[DimensionSpec, DataFrame]


def build_identity_id_map(spec: DimensionSpec, members: DataFrame) -> DataFrame:
    """Build the id map of a dimension that reuses staging ids. ``members`` may be the staging or dimension table."""
    return members.select(
        F.col("id").alias(spec.stage_id), F.col("id").alias(spec.dimension_id)
    )


def build_staging_id_maps(staging: Source) -> IdMaps:
    """Build identity id maps that treat the staging tables as the dimensions."""
    return {
        spec: build_identity_id_map(spec, staging.read(spec.stage))
        for spec in DIMENSION_SPECS
    }


def build_natural_key_id_map(
    spec: DimensionSpec, staged: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build the id map of a dimension with its own surrogate keys by joining to staging on the natural key."""
    natural_keys = staged.select(
        F.col("id").alias(spec.stage_id), F.col("nk_number").alias("nk")
    )
    return written(
        natural_keys.join(
            dimension.select("nk", F.col("id").alias(spec.dimension_id)), "nk"
        ).drop("nk")
    )


def date_and_time_keys(zone: str = "UTC") -> dict[str, Column]:
    """Return the expressions for a sale's ``id_dim_date`` and ``id_dim_time``."""
    sale_date = F.col("sale_date")
    return {
        "id_dim_date": date_key(local_date(sale_date, zone)),
        "id_dim_time": time_key(minute_of_day(sale_date, zone)),
    }


def add_fact_keys(
    sales: DataFrame, id_maps: IdMaps, zone: str = "UTC", keep: Sequence[str] = ()
) -> DataFrame:
    """Add the five fact key columns to staged sales, and a rejection ``reason`` if any is missing."""
    lookups = {spec.stage_id: id_map for spec, id_map in id_maps.items()}
    joined = star_join(sales.select(*SALE_COLUMNS, *keep), lookups, "left")
    is_orphan = F.expr(
        " OR ".join(f"{spec.dimension_id} IS NULL" for spec in DIMENSION_SPECS)
    )
    reason = F.when(is_orphan, "orphan").when(F.col("sale_date").isNull(), "no_date")
    return joined.withColumns({**date_and_time_keys(zone), "reason": reason})


def validate_sales(
    sales: DataFrame, id_maps: IdMaps, zone: str = "UTC", within: Sequence[str] = ()
) -> DataFrame:
    """Apply ``add_fact_keys`` and also reject sales that are duplicates on the fact key and ``within`` columns.

    The result is materialized, sorted by fact key, and has each sale's ``position`` in that order. Rejected sales
    are stored in separate files, so quarantining them does not scan the accepted ones.
    """
    with_minute = sales.withColumn("minute", epoch_minute(F.col("sale_date"), zone))
    flagged = flag_hot_keys(
        with_minute, [*(spec.stage_id for spec in DIMENSION_SPECS), "minute", *within]
    )
    keyed = add_fact_keys(flagged, id_maps, zone, keep=["is_shared", *within])
    # Incomplete keys compare equal, so treat them as hot keys too, to avoid skewing a single task.
    keyed = keyed.withColumn("is_shared", F.expr("is_shared OR reason IS NOT NULL"))
    row_count = 0 if fits_broadcast(sales) else sales.count()
    numbered = number_and_flag_duplicates(
        keyed, [*FACT_GRAIN, *within], row_id="id", row_count=row_count
    )
    # A row is rejected exactly when is_shared is set. Testing that first lets a filter on the reason prune files.
    with_reason = reject_where(numbered, F.lit(True), "collision")
    return with_reason.withColumn(
        "reason", F.when(F.col("is_shared"), F.col("reason"))
    ).drop("is_shared")


def get_latest_per_key(keyed: DataFrame, order: str) -> DataFrame:
    """Return the latest accepted sale by ``order`` for each fact key, with its ``position``."""
    measures = (F.max_by(name, order).alias(name) for name in ("amount", "price"))
    order_bounds = (
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
    )
    return add_row_numbers(
        filter_accepted(keyed).groupBy(*FACT_GRAIN).agg(*measures, *order_bounds),
        FACT_GRAIN,
    )


def write_facts(table: Table, numbered: DataFrame, run: Run) -> Table:
    """Upsert sales with unique keys and positions into the fact table without committing.

    Every sale in a load is allocated an id by its position, as with a database sequence. The ids of updated and
    rejected sales go unused, which avoids sorting the new facts a second time.
    """
    key_columns = (
        F.col(name)
        for name in (
            *(spec.dimension_id for spec in DIMENSION_SPECS),
            "id_dim_date",
            "id_dim_time",
        )
    )
    grain = CompositeKey(FACT_GRAIN, fact_key(*key_columns))
    facts = numbered.withColumns(
        {
            "id": F.col("position") + table.highest_id(),
            "nk": grain.text,
            "value": F.col("price"),
        }
    )
    return write_upsert(
        table, add_audit_columns(facts, run.load_time), run, is_sorted=True, grain=grain
    )


def get_rejected_sales(keyed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected sales with the columns that are written to quarantine."""
    return filter_rejected(keyed).select(*SALE_COLUMNS, *extra_columns, "reason")


def upsert_facts(
    validated: DataFrame, warehouse: Warehouse, table: Table, run: Run, **notes: str
) -> None:
    """Upsert the output of ``validate_sales``, rewriting only the affected months, and quarantine rejected sales."""
    write = partial(write_facts, table, filter_accepted(validated), run)
    commit_load(
        warehouse, table, write, get_rejected_sales(validated), "id", run, **notes
    )


def raise_on_invalid_sales(validated: DataFrame) -> None:
    """Raise, with examples, if any sale has no date or a duplicate fact key. Orphans are not an error."""
    invalid_sales = (
        validated.filter("reason IN ('no_date', 'collision')")
        .orderBy("id")
        .take(MAX_ERROR_EXAMPLES)
    )
    if invalid_sales:
        examples = "; ".join(
            f"{sale.reason} at sale id {sale.id}" for sale in invalid_sales
        )
        raise ConstraintViolationError(f"{FACT_SALE.name}: {examples}")


@discarding_work_tables()
def load_fact_sale(
    staging: Source,
    warehouse: Warehouse,
    load_time: datetime,
    zone: str = "UTC",
    run_id: str | None = None,
) -> None:
    """Load all staged sales into the fact table, using staging ids as dimension ids."""
    run = Run("load_fact_sale", load_time, run_id)
    table = warehouse.table(FACT_SALE)
    if not table.has_finished(run):
        upsert_facts(
            validate_sales(
                staging.read(STAGE_SALE), build_staging_id_maps(staging), zone
            ),
            warehouse,
            table,
            run,
        )


@discarding_work_tables()
def load_fact_increment(
    staging: Source,
    warehouse: Warehouse,
    load_time: datetime,
    until: datetime | None = None,
    id_maps: IdMaps | None = None,
    zone: str = "UTC",
) -> None:
    """Incrementally load unprocessed sales; with ``until``, only those whose ``created_at`` is earlier or null.

    Progress is tracked per sale rather than by a time watermark, so late-arriving sales are picked up by the next
    increment. An increment is complete once the fact table commits, and an interrupted one is safe to rerun.
    """
    run = Run("load_fact_increment", load_time)
    table = warehouse.table(FACT_SALE)
    increment = int(table.notes.get(_INCREMENTS, 0)) + 1
    is_due = (
        F.lit(True)
        if until is None
        else F.coalesce(F.col("created_at") < F.lit(until), F.lit(True))
    )
    sales = claim_rows(
        warehouse,
        "fact_increment",
        staging.read(STAGE_SALE),
        "id",
        is_due,
        increment,
        run,
    )
    validated = validate_sales(sales, id_maps or build_staging_id_maps(staging), zone)
    upsert_facts(validated, warehouse, table, run, **{_INCREMENTS: str(increment)})


def retire_stale_facts(
    staging: Source,
    warehouse: Warehouse,
    id_maps: IdMaps,
    load_time: datetime,
    zone: str = "UTC",
) -> DataFrame:
    """Move facts that no longer match a valid staged sale to quarantine, and return them.

    Loads never delete, so a sale whose customer, article or store was corrected is double-counted until
    this runs. Colliding sales do not count as a match. ``id_maps`` and ``zone`` must be those used by the loads.
    """
    table = warehouse.table(FACT_SALE)
    valid_sales = filter_accepted(
        validate_sales(staging.read(STAGE_SALE), id_maps, zone)
    )
    # Anti-join on the key columns only, then fetch full rows for the few stale facts.
    stale_keys = written(
        table.read()
        .select(*FACT_GRAIN)
        .join(valid_sales.hint("merge"), list(FACT_GRAIN), "anti")
    )
    stale_facts = written(
        semi_join(table.read(), stale_keys, FACT_GRAIN).select(*FACT_SALE.columns)
    )

    def delete_stale_facts() -> None:
        # Record the id high-water mark first, so that the ids of deleted facts are not reused.
        table.highest_id()
        table.merge(stale_facts.limit(0), removed=stale_facts)

    run = Run("retire_stale_facts", load_time)
    commit_load(
        warehouse,
        table,
        delete_stale_facts,
        stale_facts.withColumn("reason", F.lit("stale")),
        "id",
        run,
    )
    return stale_facts


def summarize_monthly_changes(warehouse: Warehouse) -> DataFrame:
    """Return the last load's change counts and the current totals for each month of the fact table."""
    return (
        warehouse.table(FACT_SALE)
        .tracked()
        .groupBy(month_key(F.col("id_dim_date")).alias("yearmonth"))
        .agg(
            F.count_if(F.col("action") != "inserted").alias("rows_before"),
            F.count_if(F.col("action") == "inserted").alias("inserted"),
            F.count_if(F.col("action") == "updated").alias("updated"),
            F.sum("amount").alias("amount"),
            F.sum("value").alias("value"),
        )
        .withColumns(
            {
                "yearmonth": month_label(F.col("yearmonth")),
                "rewritten": F.expr("inserted + updated > 0"),
            }
        )
    )


def load_fact_strict(
    staging: Source,
    warehouse: Warehouse,
    load_time: datetime,
    id_maps: IdMaps | None = None,
    zone: str = "UTC",
    run_id: str | None = None,
) -> DataFrame:
    """Load the fact table atomically per delivery, which is the batch that one store sent on one UTC day.

    Orphans are dropped without failing the delivery; a missing date or a duplicate fact key fails all of it.
    Where committed deliveries share a fact key, the later day takes precedence. Returns one row per delivery.
    """
    run = Run("load_fact_strict", load_time, run_id)
    sales = staging.read(STAGE_SALE).withColumn(
        "load_day", local_date(F.col("created_at"))
    )
    validated = validate_sales(
        sales, id_maps or build_staging_id_maps(staging), zone, within=["load_day"]
    )
    validated = validated.withColumn(
        "delivery", F.coalesce(F.unix_date("load_day"), F.lit(_MIN_DAY_SENTINEL))
    )
    deliveries = written(_compute_delivery_status(validated))

    table = warehouse.table(FACT_SALE)
    if not table.has_finished(run):
        failed_deliveries = deliveries.filter("status = 'failed'").select(
            "id_store", "delivery", "status"
        )
        with_status = lookup_join(
            validated, failed_deliveries, ["id_store", "delivery"], "left"
        )
        with_status = reject_where(
            with_status, F.col("status").isNotNull(), "delivery_failed"
        )

        def write() -> None:
            write_facts(table, get_latest_per_key(with_status, "delivery"), run)

        commit_load(
            warehouse,
            table,
            write,
            get_rejected_sales(with_status, "load_day"),
            "id",
            run,
        )
    return deliveries.drop("delivery")


def _compute_delivery_status(validated: DataFrame) -> DataFrame:
    counts = validated.groupBy("id_store", "load_day", "delivery").agg(
        F.count("*").alias("sale_count"),
        F.count_if(F.col("reason") == "orphan").alias("dropped"),
        F.count_if(F.col("reason") == "no_date").alias("null_dates"),
        F.count_if(F.col("reason") == "collision").alias("colliding"),
    )
    is_failed = F.col("null_dates") + F.col("colliding") > 0
    return counts.withColumns(
        {
            "status": F.when(is_failed, "failed").otherwise("committed"),
            "rows_upserted": F.when(is_failed, 0).otherwise(
                F.col("sale_count") - F.col("dropped")
            ),
        }
    )
