"""Test how many rows large loads read and shuffle. All names are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from starload.model import CUSTOMER, FACT_SALE, SALE_FEED, STAGE_SALE
from starload.operators.constraints import filter_accepted
from starload.operators.versions import point_in_time_join
from starload.plans import facts
from starload.plans.dimensions import write_dimension
from starload.plans.staging import stage_sales
from starload.sources.tables import Run
from tests.builders import (
    NIGHT_1,
    NIGHT_2,
    parse_utc,
    make_feed_sale,
    make_dimension_rows,
    records,
    make_staged_sale,
    settings,
    work_done,
)

NUM_SALES = 5000


def make_hourly_sales(first: int = 0, **overrides) -> list[dict]:
    return [
        make_staged_sale(**overrides)
        | {"sale_date": parse_utc("2009-01-01") + timedelta(hours=first + n)}
        for n in range(NUM_SALES)
    ]


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def test_reload_shuffles_existing_and_incoming_facts_once(spark, extracts, warehouse):
    facts.load_fact_sale(
        extracts(**make_dimension_rows(), stage_sale=make_hourly_sales(price=1)),
        warehouse,
        NIGHT_1,
    )
    first_fact, *other_facts = records(warehouse.read(FACT_SALE), "id", "nk")
    reload_source = extracts(
        **make_dimension_rows(), stage_sale=make_hourly_sales(first=1, price=2)
    )
    validated_df = facts.validate_sales(
        reload_source.read(STAGE_SALE), facts.build_staging_id_maps(reload_source)
    )
    with work_done(spark) as metrics:
        facts.upsert_facts(
            validated_df, warehouse, warehouse.table(FACT_SALE), Run("reload", NIGHT_2)
        )
    assert metrics["rows_shuffled"] < 2.1 * NUM_SALES
    assert records(
        warehouse.table(FACT_SALE).tracked(),
        "id",
        "nk",
        "value",
        "created_at",
        "action",
    ) == [
        (*first_fact, 1, NIGHT_1, "kept"),
        *((*fact, 2, NIGHT_2, "updated") for fact in other_facts),
        (2 * NUM_SALES, "1.1.1.20090728.0800", 2, NIGHT_2, "inserted"),
    ]


def test_reload_counts_facts_without_extra_scans(spark, extracts, warehouse):
    source = extracts(**make_dimension_rows(), stage_sale=make_hourly_sales())
    facts.load_fact_sale(source, warehouse, NIGHT_1)
    with work_done(spark) as metrics:
        facts.load_fact_sale(source, warehouse, NIGHT_2)
    assert metrics["rows_read"] < 13.5 * NUM_SALES
    assert (
        records(warehouse.table(FACT_SALE).tracked(), "action")
        == ["updated"] * NUM_SALES
    )


def test_full_extract_is_not_rescanned_for_new_dimension_members(
    spark, extracts, warehouse
):
    initial_df, reload_df = (
        extracts(**make_dimension_rows(customers=count)).read(CUSTOMER.stage)
        for count in (NUM_SALES, NUM_SALES + 1)
    )
    table = warehouse.table(CUSTOMER.dimension)
    write_dimension(CUSTOMER, initial_df, table, Run("load", NIGHT_1)).commit()
    with work_done(spark) as metrics:
        write_dimension(CUSTOMER, reload_df, table, Run("load", NIGHT_2)).commit()
    assert metrics["rows_read"] < 7 * NUM_SALES
    assert records(table.tracked().filter("action != 'updated'"), "id", "nk") == [
        (NUM_SALES + 1, NUM_SALES + 101)
    ]


def test_small_upsert_looks_up_matching_rows_once(spark, extracts, seeded):
    staged_sales = [
        *make_hourly_sales(price=1),
        make_staged_sale(None, nk=1, price=1),
        make_staged_sale(None, nk=None, price=1),
    ]
    source = extracts(
        **make_dimension_rows(),
        stage_sale=staged_sales,
        sale_feed=[make_feed_sale(1), make_feed_sale(-1, None), make_feed_sale(None)],
    )
    warehouse = seeded(source)
    with work_done(spark) as metrics:
        stage_sales(source.read(SALE_FEED), warehouse, Run("load_stage", NIGHT_1))
    assert metrics["rows_read"] < 4.5 * NUM_SALES
    table = warehouse.table(STAGE_SALE)
    assert records(
        table.tracked().filter("action != 'kept' OR nk IS NULL"),
        "id",
        "nk",
        "price",
        "action",
    ) == [
        (1, 1, 10, "updated"),
        (NUM_SALES + 1, 1, 10, "updated"),
        (NUM_SALES + 2, None, 1, "kept"),
        (NUM_SALES + 3, -1, 10, "inserted"),
    ]
    partitions = table.parts_of(
        table.read().filter("sale_date IS NULL"), table.read().filter("id = 1")
    )
    assert partitions == {0: 3, 200901: 0}
    assert (table.row_count(partitions), table.row_count()) == (
        3 + 31 * 24,
        NUM_SALES + 3,
    )


def test_reading_rejected_sales_skips_accepted_rows(spark, extracts):
    invalid_sales = [
        make_staged_sale(None),
        make_staged_sale(customer=None),
        make_staged_sale(customer=9),
        *[make_staged_sale("2009-03-14 09:30", id=-1)] * 2,
    ]
    source = extracts(
        **make_dimension_rows(), stage_sale=[*invalid_sales, *make_hourly_sales()]
    )
    sales_df = source.read(STAGE_SALE)
    id_maps = facts.build_staging_id_maps(source)
    validated_df = facts.validate_sales(sales_df, id_maps)
    with work_done(spark) as metrics:
        rejected = records(facts.get_rejected_sales(validated_df), "id", "reason")
    assert rejected == [
        (-1, "collision"),
        (-1, "collision"),
        (1, "no_date"),
        (2, "orphan"),
        (3, "orphan"),
    ]
    assert records(
        filter_accepted(validated_df), "count(*)", "count(DISTINCT position)"
    ) == [(NUM_SALES, NUM_SALES)]
    assert metrics["rows_read"] == len(invalid_sales)
    assert (
        records(facts.validate_sales(sales_df.filter("id = 0"), id_maps), "reason")
        == []
    )


def test_point_in_time_join_shuffles_events_once_unless_history_is_long(spark):
    version_counts = {-1: 70, 0: 200, 1: 1, 2: 3}
    versions_df = spark.createDataFrame(
        [
            (key, n, n == count)
            for key, count in version_counts.items()
            for n in range(1, count + 1)
        ],
        "key bigint, version int, is_last boolean",
    ).selectExpr(
        "*",
        "(key + 1) * 1000 + version AS id",
        "timestamp_seconds(version * 20) AS valid_from",
        "IF(is_last, NULL, timestamp_seconds(version * 20 + 20)) AS valid_to",
    )
    events = [
        (n, n % 3 + 1 if n % 100 else -(n // 100 % 2), n) for n in range(NUM_SALES)
    ]
    events += [(-1, 0, None), (-2, 2, None), (-3, None, 5), (-4, 0, 39), (-5, 0, 40)]
    events_df = spark.createDataFrame(events, "event bigint, key bigint, second bigint")
    with work_done(spark) as metrics:
        joined_df = point_in_time_join(
            events_df.selectExpr("*", "timestamp_seconds(second) AS at"),
            {"key": versions_df},
            "at",
            "event",
        )
        actual = records(joined_df, "event", "key_id")

    def expected_version_id(key: int | None, second: int | None) -> int | None:
        if key not in version_counts or second is None:
            return None
        return (key + 1) * 1000 + min(max(second // 20, 1), version_counts[key])

    assert actual == sorted(
        (event, expected_version_id(key, second)) for event, key, second in events
    )
    assert metrics["rows_shuffled"] < 1.6 * NUM_SALES
