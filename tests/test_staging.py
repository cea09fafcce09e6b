"""Test loading the feeds into the staging tables. All names are fictional."""

from __future__ import annotations

import json

import pytest

from starload import Extracts
from starload.audits.warehouse import build_quarantine_report
from starload.model import (
    ARTICLE,
    MASTER_FEED,
    STAGE_ARTICLE,
    STAGE_SALE,
    STAGE_STORE,
    STAGE_TABLES,
    STORE,
)
from starload.plans.staging import apply_atomic_batches, load_stage, stage_member
from starload.sources.drills import InjectedFailure, FailingWarehouse
from starload.sources.tables import Run
from tests.builders import (
    NIGHT_1,
    NIGHT_2,
    parse_utc,
    make_feed_sale,
    make_dimension_rows,
    records,
    make_staged_sale,
)


def snapshot_staging_tables(warehouse) -> dict:
    """Return the loaded and quarantined rows of each staging table, keyed by table name."""
    return {
        spec.name: (
            records(warehouse.read(spec)),
            records(warehouse.quarantine(spec).read()),
        )
        for spec in STAGE_TABLES
    }


@pytest.fixture(scope="module")
def staged(extracts, seeded):
    source = extracts(
        **make_dimension_rows(),
        stage_sale=[make_staged_sale(None, id=40, nk=1)],
        master_feed=[
            {
                "entity": "customer",
                "customer_nk": 103,
                "first_name": "Ida",
                "last_name": "Voss",
            },
            {
                "entity": "article",
                "article_nk": 203,
                "name": "x" * 256,
                "created_by": "buyer",
            },
        ],
        sale_feed=[
            make_feed_sale(1, customer_nk=103, price=11),
            make_feed_sale(2, "2009-07-01 08:00", price=None, created_by="till"),
            make_feed_sale(2, "2009-07-01 09:00"),
            make_feed_sale(2, "2009-07-01 10:00", store_nk=302, price=12),
            *[make_feed_sale(2, seq=5, article_nk=203, created_by="till")] * 2,
        ],
    )
    warehouse = seeded(source)
    load_stage(source, warehouse, NIGHT_1)
    return warehouse


def test_upsert_updates_foreign_keys_and_measures_but_not_sale_date(staged):
    columns = (
        "id",
        "nk",
        "id_customer",
        "id_store",
        "sale_date",
        "price",
        "created_at",
    )
    assert records(staged.read(STAGE_SALE), *columns) == [
        (40, 1, 3, 1, None, 11, None),
        (41, 2, 1, 2, parse_utc("2009-07-01 09:00"), 12, NIGHT_1),
    ]


def test_rejected_rows_are_quarantined_once_with_full_record(staged):
    quarantined_rows = records(
        staged.quarantine(STAGE_SALE).read(), "row_id", "reason", "record"
    )
    assert [row[:2] for row in quarantined_rows] == [
        (2, "missing_value"),
        (5, "unknown_article"),
    ]
    record = json.loads(quarantined_rows[0][2])
    assert (record["nk"], record["price"], record["sale_date"]) == (
        2,
        None,
        "2009-07-01T08:00:00.000000Z",
    )
    assert records(build_quarantine_report(staged, STAGE_TABLES)) == [
        ("stage_article", "too_long", "buyer", 1, 2, 2),
        ("stage_sale", "missing_value", "till", 1, 2, 2),
        ("stage_sale", "unknown_article", "till", 1, 5, 5),
    ]


def test_load_is_idempotent_across_failures_and_reruns(spark, odd_dir, seeded):
    source = Extracts(spark, odd_dir)
    baseline, retried = seeded(source), seeded(source)
    load_stage(source, baseline, NIGHT_1)

    for spec in (STAGE_STORE, STAGE_SALE):
        with pytest.raises(InjectedFailure):
            load_stage(source, FailingWarehouse(retried, spec), NIGHT_1)
        assert records(retried.read(spec)) == records(source.read(spec))
    load_stage(source, retried, NIGHT_1)
    load_stage(source, retried, NIGHT_2)
    assert snapshot_staging_tables(retried) == snapshot_staging_tables(baseline)


def test_store_name_stays_reserved_for_first_store_across_loads(extracts, seeded):
    warehouse = seeded(extracts(stage_store=[{"nk_number": 1, "name": "North"}]))
    changes_by_load_time = {
        NIGHT_1: [(1, 1, "Harbour")],
        NIGHT_2: [(2, 2, "North"), (3, 3, "north"), (4, 4, "north")],
    }
    for load_time, changes in changes_by_load_time.items():
        feed = [
            {"entity": "store", "seq": seq, "store_nk": nk, "name": name}
            for seq, nk, name in changes
        ]
        stage_member(
            STORE,
            extracts(master_feed=feed).read(MASTER_FEED),
            warehouse,
            Run("test", load_time),
        )
    assert records(warehouse.read(STAGE_STORE), "nk_number", "name") == [
        (1, "Harbour"),
        (3, "north"),
    ]
    quarantined_rows = records(
        warehouse.quarantine(STAGE_STORE).read(), "row_id", "reason"
    )
    assert quarantined_rows == [(2, "name_taken"), (4, "name_taken")]


def test_batches_apply_atomically_in_batch_id_order(extracts, seeded):
    changes = [
        (3, 201, "Third"),
        (1, 201, "First"),
        (2, 202, "Lost"),
        (2, 203, None),
        (4, 204, "A"),
        (4, 204, "B"),
    ]
    feed = [
        {"entity": "article", "batch_id": batch_id, "article_nk": nk, "name": name}
        for batch_id, nk, name in changes
    ]
    source = extracts(**make_dimension_rows(), master_feed=feed)
    warehouse = seeded(source)
    apply_atomic_batches(ARTICLE, source, warehouse, NIGHT_1)
    assert records(warehouse.read(STAGE_ARTICLE), "nk_number", "name") == [
        (201, "Third"),
        (202, "name 2"),
    ]
    assert records(warehouse.quarantine(STAGE_ARTICLE).read(), "row_id") == [3, 4, 5, 6]
