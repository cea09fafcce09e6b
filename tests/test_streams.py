"""Tests that each stream produces the expected table despite out-of-order, chunked input and a mid-run failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from starload import Extracts, Warehouse
from starload.model import (
    ARTICLE,
    DIM_ARTICLE,
    FACT_SALE,
    MASTER_FEED,
    SALE_FEED,
    STAGE_ARTICLE,
    STAGE_SALE,
    STORE,
)
from starload.plans.dimensions import seed_dimension_from_staging
from starload.plans.facts import build_staging_id_maps
from starload.queries import streams
from starload.sources.drills import FailingWarehouse
from starload.specs import TableSpec
from starload.streaming import intake, totals, upserts
from tests.builders import add_extract_file, read_rows, records
from tests.compare import assert_matches_sql

NUM_CHUNKS = 3


@pytest.fixture
def warehouse(spark, odd_dir, seeded) -> Warehouse:
    return seeded(Extracts(spark, odd_dir))


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, warehouse):
    """Return a runner that streams the edge-case extracts in chunks.

    It processes the first chunk, fails on the second before a table commits, then restarts and runs to completion.
    """

    def add_chunk(specs: Sequence[TableSpec], chunk_index: int) -> None:
        for spec in specs:
            rows = read_rows(odd_dir, spec)
            Random(9).shuffle(rows)
            add_extract_file(tmp_path, spec, rows[chunk_index::NUM_CHUNKS])

    def run_with_restart(
        start_stream: Callable,
        specs: Sequence[TableSpec],
        failing_spec: TableSpec,
        **options,
    ) -> None:
        def process_available(target: Warehouse) -> None:
            inputs = (
                Extracts(spark, str(tmp_path)).stream(spec, files_per_batch=1)
                for spec in specs
            )
            start_stream(*inputs, target, **options).awaitTermination()

        add_chunk(specs, 0)
        process_available(warehouse)
        for chunk_index in range(1, NUM_CHUNKS):
            add_chunk(specs, chunk_index)
        with pytest.raises(StreamingQueryException, match="stopped while writing"):
            process_available(FailingWarehouse(warehouse, failing_spec))
        process_available(warehouse)

    return run_with_restart


def assert_nonempty_and_unique(values: list) -> None:
    assert values and len(values) == len(set(values))


def test_staged_sales(deliver, warehouse, odd_dir):
    deliver(upserts.stream_stage_sale, [SALE_FEED], STAGE_SALE)
    columns = (
        "nk",
        "id_customer",
        "id_store",
        "id_article",
        "sale_date",
        "price",
        "amount",
        "last_seq",
    )
    assert_matches_sql(
        warehouse.table(STAGE_SALE).tracked().select(*columns),
        streams.STREAMED_SALES_SQL,
        odd_dir,
    )
    assert_nonempty_and_unique(records(warehouse.read(STAGE_SALE), "id"))
    assert_nonempty_and_unique(
        records(warehouse.quarantine(STAGE_SALE).read(), "row_id")
    )


def test_article_dimension(deliver, warehouse, odd_dir):
    seed_dimension_from_staging(ARTICLE, warehouse.read(STAGE_ARTICLE), warehouse)
    deliver(
        lambda feed, target: upserts.stream_dimension(ARTICLE, feed, target),
        [MASTER_FEED],
        DIM_ARTICLE,
    )
    articles_df = warehouse.table(DIM_ARTICLE).tracked()
    # Exclude ids from the comparison: the id assigned to a new article depends on arrival order.
    expected_sql = f"SELECT * EXCLUDE (id) FROM ({streams.STREAMED_ARTICLES_SQL})"
    assert_matches_sql(
        articles_df.select("nk", "name", "description", "last_seq"),
        expected_sql,
        odd_dir,
    )
    staged_keys = records(warehouse.read(STAGE_ARTICLE), "id", "nk_number")
    assert records(articles_df, "id", "nk")[: len(staged_keys)] == staged_keys
    assert_nonempty_and_unique(records(articles_df, "id"))


def test_dimension_with_unique_name_constraint_cannot_be_streamed(
    spark, warehouse, odd_dir
):
    with pytest.raises(ValueError, match="arrival order"):
        upserts.stream_dimension(
            STORE, Extracts(spark, odd_dir).stream(MASTER_FEED), warehouse
        )


def test_facts(deliver, warehouse, odd_dir):
    deliver(
        upserts.stream_fact_sale,
        [STAGE_SALE],
        FACT_SALE,
        id_maps=build_staging_id_maps(warehouse),
    )
    columns = (
        "nk",
        "id_dim_date",
        "id_dim_time",
        "last_seq AS sale_id",
        "amount",
        "value",
    )
    assert_matches_sql(
        warehouse.table(FACT_SALE).tracked().selectExpr(*columns),
        streams.STREAMED_FACTS_SQL,
        odd_dir,
    )
    assert_nonempty_and_unique(records(warehouse.read(FACT_SALE), "id"))
    assert_nonempty_and_unique(
        records(warehouse.quarantine(FACT_SALE).read(), "row_id")
    )


def test_feed_intake(deliver, warehouse, odd_dir):
    deliver(intake.stream_feed_intake, [SALE_FEED], intake.CLEAN_SALE_FEED)
    assert_matches_sql(
        warehouse.read(intake.INTAKE_COUNTS), streams.INTAKE_COUNTS_SQL, odd_dir
    )
    valid_seqs = records(warehouse.read(intake.CLEAN_SALE_FEED), "seq")
    rejected_seqs = records(
        warehouse.quarantine(intake.CLEAN_SALE_FEED).read(), "row_id"
    )
    assert sorted(valid_seqs + rejected_seqs) == sorted(
        {row["seq"] for row in read_rows(odd_dir, SALE_FEED)}
    )


def test_early_sales(deliver, warehouse, odd_dir):
    deliver(intake.stream_early_sales, [SALE_FEED, MASTER_FEED], intake.WAITING_SALES)
    early_sales_df = intake.early_sales(warehouse).select(
        "seq", "customer_nk", "received_at", "announced_at", "status"
    )
    assert_matches_sql(early_sales_df, streams.EARLY_SALES_SQL, odd_dir)


def test_quarter_hour_totals(deliver, warehouse, odd_dir):
    deliver(totals.stream_quarter_hour_sales, [STAGE_SALE], totals.QUARTER_HOUR_SALES)
    assert_matches_sql(
        warehouse.read(totals.QUARTER_HOUR_SALES),
        streams.QUARTER_HOUR_SALES_SQL,
        odd_dir,
    )


def test_net_store_totals(deliver, warehouse, odd_dir):
    deliver(totals.stream_net_store_totals, [SALE_FEED], totals.CURRENT_SALES)
    assert_matches_sql(
        warehouse.read(totals.NET_STORE_TOTALS), streams.NET_STORE_TOTALS_SQL, odd_dir
    )


def test_customer_visits(deliver, warehouse, odd_dir):
    deliver(totals.stream_customer_visits, [STAGE_SALE], totals.CUSTOMER_VISITS)
    assert_matches_sql(
        warehouse.read(totals.CUSTOMER_VISITS), streams.CUSTOMER_VISITS_SQL, odd_dir
    )
