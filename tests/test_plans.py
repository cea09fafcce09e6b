"""Test the physical plan properties that determine performance on large tables."""

from __future__ import annotations

import re

import pytest

from starload.queries import audits, calendars, metadata, models, reports
from tests.builders import get_physical_plan, settings


@pytest.fixture
def plan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query: get_physical_plan(query(spark, data_dir))


def find_sales_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "stage_sale.parquet" in line
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.sales_by_parameters, "nk id_store sale_date price amount"),
        (reports.weekly_article_trend, "id_article sale_date price amount"),
        (reports.store_time_profile, "id_store sale_date price"),
        (reports.customer_cohorts, "id_customer sale_date price"),
        (models.approx_price_quantiles, "id_store sale_date price"),
    ],
)
def test_sales_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    plan, query, columns
):
    (scan,) = find_sales_scans(plan(query))
    assert "GreaterThanOrEqual(sale_date" in scan and "LessThan(sale_date" in scan
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()


@pytest.mark.parametrize(
    "query",
    [
        calendars.sale_calendar_labels,
        reports.sales_by_parameters,
        audits.orphan_sales,
        metadata.dag_tasks,
    ],
)
def test_no_shuffle_when_lookup_tables_are_small(plan, query):
    assert not re.search(r"\bExchange", plan(query))


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan(reports.season_top_articles))


def test_heavy_hitters_for_all_dimensions_use_single_scan(plan):
    assert len(find_sales_scans(plan(models.approx_heavy_keys))) == 1
