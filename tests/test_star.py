"""Tests for loading and reloading the dimension and fact tables. All names are fictitious."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.audits.facts import reconcile
from starload.errors import ConstraintViolationError, ReconciliationError
from starload.model import (
    DIM_ARTICLE,
    DIM_CUSTOMER,
    FACT_SALE,
    STAGE_CUSTOMER,
    STAGE_SALE,
    STAR_TABLES,
    STORE,
    STRICT_CUSTOMER,
)
from starload.plans.dimensions import load_dimension
from starload.plans.facts import (
    load_fact_increment,
    load_fact_sale,
    load_fact_strict,
    retire_stale_facts,
)
from starload.plans.history import (
    SALE_HISTORY,
    denormalize_history,
    load_star_history,
    versioned_dimension,
)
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
    add_extract_file,
    parse_utc,
    make_dimension_rows,
    records,
    make_staged_sale,
)


def collect_quarantined_rows(warehouse, spec=FACT_SALE) -> list[tuple]:
    return records(warehouse.quarantine(spec).read(), "row_id", "reason")


def test_reload_preserves_ids_and_applies_corrections_without_deleting(
    extracts, warehouse
):
    initial_dimensions = make_dimension_rows() | {
        "stage_article": [{"nk_number": 201, "description": "Oak"}, {"nk_number": 202}]
    }
    sales = [
        make_staged_sale("2005-03-14 00:05", article=2, price=70, amount=3),
        make_staged_sale("2005-04-01 09:00", price=5, amount=-1),
    ]
    load_sale_star(extracts(**initial_dimensions, stage_sale=sales), warehouse, NIGHT_1)
    assert records(warehouse.read(FACT_SALE)) == [
        (
            1,
            "1.2.1.20050314.0005",
            1,
            2,
            1,
            20050314,
            5,
            3,
            70,
            NIGHT_1,
            "etl",
            None,
            None,
        ),
        (
            2,
            "1.1.1.20050401.0900",
            1,
            1,
            1,
            20050401,
            900,
            -1,
            5,
            NIGHT_1,
            "etl",
            None,
            None,
        ),
    ]

    corrected_sales = [sales[0] | {"price": 60}, sales[1] | {"id_store": 2}]
    updated_source = extracts(
        **make_dimension_rows(customers=1, articles=3), stage_sale=corrected_sales
    )
    load_sale_star(updated_source, warehouse, NIGHT_2)
    assert records(warehouse.read(DIM_CUSTOMER), "id", "created_at") == [
        (1, NIGHT_2),
        (2, NIGHT_1),
    ]
    assert records(warehouse.read(DIM_ARTICLE), "id", "description") == [
        (1, None),
        (2, None),
        (3, None),
    ]
    assert records(warehouse.read(FACT_SALE), "id", "nk", "value", "created_at") == [
        (1, "1.2.1.20050314.0005", 60, NIGHT_2),
        (2, "1.1.1.20050401.0900", 5, NIGHT_1),
        (4, "1.1.2.20050401.0900", 5, NIGHT_2),
    ]

    retire_stale_facts(
        updated_source,
        warehouse,
        build_dimension_id_maps(updated_source, warehouse),
        NIGHT_3,
    )
    assert records(warehouse.read(FACT_SALE), "id") == [1, 4]
    assert collect_quarantined_rows(warehouse) == [(2, "stale")]


@pytest.fixture(scope="module")
def faulty(extracts):
    """Return extracts with a valid sale, an orphan, a sale with no date, and two sales in the same minute."""
    sales = [
        make_staged_sale(),
        make_staged_sale(None, store=9),
        make_staged_sale(None),
        make_staged_sale("2009-03-15 10:00:00"),
        make_staged_sale("2009-03-15 10:00:59"),
    ]
    return extracts(**make_dimension_rows(), stage_sale=sales)


def test_rejected_sales_are_quarantined_once_and_reload_only_updates_created_at(
    faulty, warehouse
):
    load_fact_sale(faulty, warehouse, NIGHT_1)
    before_df = warehouse.read(FACT_SALE)
    load_fact_sale(faulty, warehouse, NIGHT_2)
    assert records(warehouse.read(FACT_SALE)) == records(
        before_df.withColumn("created_at", F.lit(NIGHT_2))
    )
    assert collect_quarantined_rows(warehouse) == [
        (2, "orphan"),
        (3, "no_date"),
        (4, "collision"),
        (5, "collision"),
    ]


def test_strict_load_fails_without_writing_facts(faulty, warehouse):
    with pytest.raises(
        ConstraintViolationError, match="no_date at sale id 3; collision at sale id 4"
    ):
        load_sale_star(faulty, warehouse, NIGHT_1, strict=True)
    assert [warehouse.table(spec).exists for spec in STAR_TABLES] == [
        True,
        True,
        True,
        False,
    ]


def test_invalid_staging_data_fails_load_before_any_write(extracts, warehouse):
    with pytest.raises(ConstraintViolationError, match="price is null at nk 1"):
        load_sale_star(
            extracts(
                **make_dimension_rows(), stage_sale=[make_staged_sale(price=None)]
            ),
            warehouse,
            NIGHT_1,
        )
    assert not any(warehouse.table(spec).exists for spec in STAR_TABLES)


def test_resumed_load_writes_only_missing_tables(faulty, warehouse):
    with pytest.raises(InjectedFailure):
        load_sale_star(
            faulty, FailingWarehouse(warehouse, DIM_ARTICLE), NIGHT_1, run_id="night"
        )
    assert not warehouse.table(FACT_SALE).exists
    load_sale_star(faulty, warehouse, NIGHT_2, run_id="night")
    assert [warehouse.table(spec).version for spec in STAR_TABLES] == [1, 1, 1, 1]
    assert records(warehouse.read(FACT_SALE), "nk") == ["1.1.1.20090314.0900"]


@pytest.mark.parametrize(
    ("match_on", "credited"), [("number", [(103, 3), (104, 4)]), ("id", [(104, 3)])]
)
def test_matching_on_id_misattributes_sales_after_id_gap(
    extracts, warehouse, match_on, credited
):
    customers = {
        "stage_customer": [{"id": id_, "nk_number": 100 + id_} for id_ in (1, 3, 4)]
    }
    source = extracts(
        **make_dimension_rows() | customers,
        stage_sale=[
            make_staged_sale(customer=3, price=3),
            make_staged_sale(customer=4, price=4),
        ],
    )
    load_sale_star(source, warehouse, NIGHT_1, match_on=match_on)
    assert records(denormalize_facts(warehouse), "customer_nk", "value") == credited


def test_keys_and_collisions_use_configured_time_zone(extracts, warehouse):
    sales = [
        make_staged_sale("2001-01-01 23:30"),
        make_staged_sale("2008-10-26 00:30"),
        make_staged_sale("2008-10-26 01:30"),
    ]
    load_fact_sale(
        extracts(**make_dimension_rows(), stage_sale=sales),
        warehouse,
        NIGHT_1,
        zone="Europe/Berlin",
    )
    assert records(warehouse.read(FACT_SALE), "id_dim_date", "id_dim_time") == [
        (20010102, 30)
    ]
    assert collect_quarantined_rows(warehouse) == [(2, "collision"), (3, "collision")]


def test_strict_customer_dimension_rejects_duplicate_names(extracts, warehouse):
    names = [("Ida", "Voss"), ("Ida", "Lind"), ("Tom", "Berg"), ("Uwe", "x" * 256)]
    source = extracts(
        stage_customer=[
            {"first_name": first, "last_name": last} for first, last in names
        ]
    )
    load_dimension(STRICT_CUSTOMER, source.read(STAGE_CUSTOMER), warehouse, NIGHT_1)
    assert records(warehouse.read(DIM_CUSTOMER), "id", "first_name") == [(1, "Tom")]
    assert collect_quarantined_rows(warehouse, DIM_CUSTOMER) == [
        (1, "first_name_taken"),
        (2, "first_name_taken"),
        (4, "too_long"),
    ]


def test_incremental_load_recovers_from_failure_and_preserves_other_partitions(
    extracts, warehouse
):
    early = {"created_at": parse_utc("2009-07-01 12:00")}
    late = {"created_at": NIGHT_1}
    sales = [
        make_staged_sale("2009-05-01 09:00"),
        make_staged_sale("2009-06-01 09:00", **early),
        make_staged_sale("2009-06-01 09:00", **late),
    ]
    source = extracts(
        **make_dimension_rows(),
        stage_sale=[
            *sales,
            make_staged_sale("2009-07-01 09:00", **late),
            make_staged_sale(None, **late),
        ],
    )
    load_fact_increment(source, warehouse, NIGHT_1, until=NIGHT_1)
    may_files = warehouse.table(FACT_SALE).read([200905]).inputFiles()

    with pytest.raises(InjectedFailure):
        load_fact_increment(source, FailingWarehouse(warehouse, FACT_SALE), NIGHT_2)
    load_fact_increment(source, warehouse, NIGHT_2)
    load_fact_increment(source, warehouse, NIGHT_3)
    assert records(warehouse.read(FACT_SALE), "value", "created_at") == [
        (1, NIGHT_1),
        (3, NIGHT_2),
        (4, NIGHT_2),
    ]
    assert warehouse.table(FACT_SALE).read([200905]).inputFiles() == may_files
    assert collect_quarantined_rows(warehouse) == [(5, "no_date")]


def test_incremental_load_processes_all_sales_regardless_of_arrival_time(
    extracts, warehouse
):
    source = extracts(
        **make_dimension_rows(),
        stage_sale=[make_staged_sale(price=1, created_at=parse_utc("2030-01-01"))],
    )
    load_fact_increment(source, warehouse, NIGHT_1)
    new_sales = [
        make_staged_sale("2009-04-01 09:00", id=-2, price=2, created_at=NIGHT_2),
        make_staged_sale("2009-04-02 09:00", id=3, price=3, created_at=None),
        make_staged_sale(None, id=4, created_at=parse_utc("1999-01-01")),
    ]
    add_extract_file(source.location, STAGE_SALE, new_sales)
    with pytest.raises(InjectedFailure):
        load_fact_increment(source, FailingWarehouse(warehouse, FACT_SALE), NIGHT_2)
    load_fact_increment(source, warehouse, NIGHT_2, until=NIGHT_1)
    load_fact_increment(source, warehouse, NIGHT_3)
    assert records(warehouse.read(FACT_SALE), "value", "created_at") == [
        (1, NIGHT_1),
        (2, NIGHT_2),
        (3, NIGHT_2),
    ]
    assert collect_quarantined_rows(warehouse) == [(4, "no_date")]


def test_fact_matched_only_by_colliding_sales_is_retired(extracts, warehouse):
    load_sale_star(
        extracts(**make_dimension_rows(), stage_sale=[make_staged_sale(price=100)]),
        warehouse,
        NIGHT_1,
    )
    updated_source = extracts(
        **make_dimension_rows(),
        stage_sale=[
            make_staged_sale(store=2, price=100),
            make_staged_sale(price=7),
            make_staged_sale(price=8),
        ],
    )
    load_sale_star(updated_source, warehouse, NIGHT_2)
    retire_stale_facts(
        updated_source,
        warehouse,
        build_dimension_id_maps(updated_source, warehouse),
        NIGHT_3,
    )
    assert records(warehouse.read(FACT_SALE), "id_dim_store", "value") == [(2, 100)]
    reconcile(updated_source, warehouse)


def test_deliveries_load_atomically_and_latest_takes_precedence(extracts, warehouse):
    sales = [
        make_staged_sale(created_at=NIGHT_2, price=22),
        make_staged_sale(created_at=NIGHT_1, price=11),
        make_staged_sale(created_at=NIGHT_3, price=33),
        make_staged_sale(None, created_at=NIGHT_3),
    ]
    load_fact_strict(
        extracts(**make_dimension_rows(), stage_sale=sales), warehouse, NIGHT_3
    )
    assert records(warehouse.read(FACT_SALE), "value") == [22]
    assert collect_quarantined_rows(warehouse) == [
        (3, "delivery_failed"),
        (4, "no_date"),
    ]


def test_reconciliation_reports_mismatched_months(extracts, warehouse):
    march, april, may = (
        make_staged_sale(f"2009-0{month}-01 09:00", price=1, amount=1)
        for month in (3, 4, 5)
    )
    load_fact_sale(
        extracts(**make_dimension_rows(), stage_sale=[march, april, may]),
        warehouse,
        NIGHT_1,
    )
    with pytest.raises(ReconciliationError, match="in 2009/04, 2009/05$"):
        reconcile(
            extracts(**make_dimension_rows(), stage_sale=[march, april | {"price": 2}]),
            warehouse,
        )


def test_history_load_joins_sales_to_dimension_versions_and_is_idempotent(
    extracts, warehouse
):
    store_renames = [
        {"entity": "store", "store_nk": 301, "name": name, "received_at": NIGHT_1}
        for name in ("Old", "New")
    ]
    sales = [
        make_staged_sale("2009-07-01 23:58"),
        make_staged_sale("2009-07-01 23:59"),
        make_staged_sale(None),
        make_staged_sale(store=9),
    ]
    source = extracts(
        **make_dimension_rows(stores=1), stage_sale=sales, master_feed=store_renames
    )
    for load_time in (NIGHT_2, NIGHT_3):
        load_star_history(source, warehouse, load_time)
        assert records(
            warehouse.read(versioned_dimension(STORE)), "id", "version_number"
        ) == [(1, 1), (2, 2), (3, 3)]
        assert records(denormalize_history(warehouse), "nk", "store_name") == [
            (1, "name 1"),
            (2, "New"),
        ]
        assert collect_quarantined_rows(warehouse, SALE_HISTORY) == [
            (3, "no_date"),
            (4, "orphan"),
        ]
