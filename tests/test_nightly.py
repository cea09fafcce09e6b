"""End-to-end tests of nightly loads from the feeds into the star schema. All names are fictional."""

from __future__ import annotations

from datetime import timedelta

import pytest

from starload import Extracts
from starload.audits.facts import reconcile
from starload.model import FACT_SALE, SALE_FEED, STAGE_CUSTOMER, STAGE_SALE
from starload.plans.facts import retire_stale_facts
from starload.plans.loading import upsert_or_fail
from starload.plans.nightly import (
    PENDING_SALES,
    run_backfill,
    get_nightly_load_times,
    run_night,
)
from starload.plans.staging import load_stage
from starload.plans.star import (
    denormalize_facts,
    build_dimension_id_maps,
    load_sale_star,
)
from starload.sources.drills import InjectedFailure, FailingWarehouse
from tests.builders import (
    NIGHT_1,
    NIGHT_2,
    NIGHT_3,
    NO_BROADCAST_CONF,
    add_extract_file,
    parse_utc,
    make_feed_sale,
    make_dimension_rows,
    get_physical_plan,
    records,
    make_staged_sale,
    settings,
    work_done,
)


def collect_facts(warehouse) -> list[tuple]:
    return records(
        denormalize_facts(warehouse), "value", "customer_nk", "store_nk", "created_at"
    )


def test_nightly_load_is_incremental_and_resumes_after_failure(extracts, seeded):
    new_customer = {
        "entity": "customer",
        "customer_nk": 103,
        "first_name": "Ida",
        "last_name": "Voss",
    }
    source = extracts(
        **make_dimension_rows(),
        stage_sale=[
            make_staged_sale(price=1),
            make_staged_sale(price=2),
            make_staged_sale("2009-04-01 09:00", price=3),
        ],
        master_feed=[new_customer | {"received_at": NIGHT_2}],
        sale_feed=[
            make_feed_sale(7, price=7, customer_nk=103, received_at=NIGHT_1),
            make_feed_sale(
                2,
                price=2,
                store_nk=302,
                received_at=parse_utc("2009-07-01 23:59:00.000001"),
            ),
            make_feed_sale(7, seq=0, price=-7, received_at=NIGHT_3),
        ],
    )
    warehouse = seeded(source, sale_buckets=2)

    # Sales 1 and 2 collide on the fact key, and sale 7 stays pending until its customer arrives.
    run_night(source, warehouse, NIGHT_1)
    assert collect_facts(warehouse) == [(3, 101, 301, NIGHT_1)]
    assert records(warehouse.read(PENDING_SALES), "nk") == [7]

    # Sale 2 changes store, which resolves the collision with sale 1, and the missing customer arrives.
    with pytest.raises(InjectedFailure):
        run_night(source, FailingWarehouse(warehouse, FACT_SALE), NIGHT_2)
    run_night(source, warehouse, NIGHT_2)
    expected = [
        (1, 101, 301, NIGHT_2),
        (2, 101, 302, NIGHT_2),
        (3, 101, 301, NIGHT_1),
        (7, 103, 301, NIGHT_2),
    ]
    assert collect_facts(warehouse) == expected
    assert (
        warehouse.read(PENDING_SALES).isEmpty()
        and not warehouse.quarantine(STAGE_SALE).exists
    )

    # An out-of-order update does not overwrite newer values, and rerunning a completed load is a no-op.
    run_night(source, warehouse, NIGHT_3)
    journal_df = run_night(source, warehouse, NIGHT_2).filter(
        "table_name = 'fact_sale'"
    )
    assert collect_facts(warehouse) == [*expected[:3], (7, 103, 301, NIGHT_3)]
    assert records(journal_df.drop("table_name")) == [
        (NIGHT_1, 1, 0, 2, 1),
        (NIGHT_2, 3, 0, 0, 4),
        (NIGHT_3, 0, 1, 0, 4),
    ]


def test_nightly_load_picks_up_changes_from_other_jobs(extracts, seeded):
    source = extracts(**make_dimension_rows(), stage_sale=[make_staged_sale(price=1)])
    warehouse = seeded(source)
    run_night(source, warehouse, NIGHT_1)
    upsert_or_fail(
        warehouse,
        STAGE_SALE,
        extracts(stage_sale=[make_staged_sale(price=5)]).read(STAGE_SALE),
        NIGHT_1,
    )
    run_night(source, warehouse, NIGHT_2)
    assert collect_facts(warehouse) == [(5, 101, 301, NIGHT_2)]


def test_incremental_loads_match_full_load(spark, odd_dir, seeded):
    source = Extracts(spark, odd_dir)
    incremental = seeded(source)
    full_load = seeded(source)
    load_times = get_nightly_load_times(source)
    run_backfill(
        source,
        incremental,
        [
            load_times[len(load_times) // 3],
            load_times[2 * len(load_times) // 3],
            load_times[-1],
        ],
    )
    retire_stale_facts(
        incremental,
        incremental,
        build_dimension_id_maps(incremental, incremental),
        load_times[-1],
    )
    load_stage(source, full_load, NIGHT_1)
    load_sale_star(full_load, full_load, NIGHT_1)

    stage_columns = ("nk", "sale_date", "price", "amount")
    assert records(incremental.read(STAGE_SALE), *stage_columns) == records(
        full_load.read(STAGE_SALE), *stage_columns
    )
    fact_columns = (
        "customer_nk",
        "article_nk",
        "store_nk",
        "id_dim_date",
        "id_dim_time",
        "amount",
        "value",
    )
    assert records(denormalize_facts(incremental), *fact_columns) == records(
        denormalize_facts(full_load), *fact_columns
    )
    reconcile(incremental, incremental)


def test_late_files_are_ingested_exactly_once_even_between_failure_and_retry(
    extracts, seeded
):
    on_time_sale, late_sale, later_sale = (
        make_feed_sale(nk, f"2009-07-01 0{nk}:00", seq=nk, price=nk) for nk in (3, 2, 1)
    )
    source = extracts(**make_dimension_rows(), sale_feed=[on_time_sale])
    warehouse = seeded(source)
    run_backfill(source, warehouse)
    add_extract_file(
        source.location,
        SALE_FEED,
        [late_sale, on_time_sale, make_feed_sale(None, seq=9)],
    )
    with pytest.raises(InjectedFailure):
        run_night(source, FailingWarehouse(warehouse, FACT_SALE), NIGHT_2)
    add_extract_file(source.location, SALE_FEED, [later_sale])
    run_backfill(source, warehouse, [NIGHT_2, NIGHT_3])
    assert records(warehouse.read(FACT_SALE), "value", "created_at") == [
        (1, NIGHT_3),
        (2, NIGHT_2),
        (3, NIGHT_1),
    ]
    assert records(warehouse.quarantine(STAGE_SALE).read(), "row_id") == [9]


def test_nightly_load_scans_once_and_does_not_reuse_orphaned_ids(
    spark, extracts, seeded
):
    historical_sales = [
        make_staged_sale("2008-01-01")
        | {"sale_date": parse_utc("2008-01-01") + timedelta(minutes=5 * n)}
        for n in range(20_000)
    ]
    new_customer = {
        "entity": "customer",
        "customer_nk": 103,
        "first_name": "Ida",
        "last_name": "Voss",
    }
    source = extracts(
        **make_dimension_rows(),
        stage_sale=[
            make_staged_sale(price=1),
            make_staged_sale(customer=3),
            *historical_sales,
        ],
        master_feed=[new_customer | {"received_at": NIGHT_2}],
        sale_feed=[make_feed_sale(1, price=-5, received_at=NIGHT_2)],
    )
    warehouse = seeded(source)
    # Warm up with two runs: the second does a one-time count of the rows written by the first.
    run_backfill(source, warehouse, [NIGHT_1 - timedelta(days=1), NIGHT_1])
    with work_done(spark) as metrics:
        run_night(source, warehouse, NIGHT_2)
    assert (
        len(historical_sales) <= metrics["rows_read"] < 1.1 * len(historical_sales)
        and metrics["rows_shuffled"] < 1000
    )
    assert records(warehouse.table(FACT_SALE).read([200903]), "value") == [-5]
    assert records(warehouse.read(STAGE_CUSTOMER), "id") == [1, 2, 4]
    with settings(spark, NO_BROADCAST_CONF):
        assert "Join" not in get_physical_plan(warehouse.read(FACT_SALE))
