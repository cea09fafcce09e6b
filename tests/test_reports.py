"""Test report parameters and boundary conditions. All names are fictional."""

from __future__ import annotations

from datetime import date

import pytest

from starload.analytics.articles import classify_articles_abc, compute_weekly_trend
from starload.analytics.stores import (
    extract_sales,
    compute_sales_rollup,
    aggregate_store_sales_by_quarter,
)
from starload.audits.staging import find_price_outliers
from starload.plans.bootstrap import bootstrap_warehouse
from starload.plans.star import load_sale_star
from tests.builders import NIGHT_1, make_dimension_rows, records, make_staged_sale

ONE_DAY = {"first_day": date(2009, 3, 14), "last_day": date(2009, 3, 14)}


def test_parameters_are_safe_from_sql_injection(extracts):
    injection_payload = "x' OR name = name -- {stores} :first_day"
    sales = [
        make_staged_sale("2009-03-14 23:59:59.999999", store=store) for store in (1, 2)
    ]
    source = extracts(
        stage_store=[{"name": injection_payload}, {"name": "x"}],
        stage_sale=[*sales, make_staged_sale("2009-03-15", store=2)],
    )
    assert records(
        extract_sales(source, **ONE_DAY, excluded_store=injection_payload), "nk"
    ) == [2]


def test_missing_parameter_raises(extracts):
    with pytest.raises(TypeError, match="excluded_store"):
        extract_sales(extracts(), **ONE_DAY)
    with pytest.raises(ValueError, match="excluded_store"):
        extract_sales(extracts(), **ONE_DAY, excluded_store=None)


def test_article_on_abc_threshold_gets_lower_class(extracts):
    sales = [
        make_staged_sale(article=n, price=price * 10**16)
        for n, price in enumerate((80, 15, 5, -3), start=1)
    ]
    abc_df = classify_articles_abc(
        extracts(**make_dimension_rows(articles=5), stage_sale=sales)
    )
    assert records(abc_df, "position", "abc_class") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
        (4, "unsold"),
        (5, "C"),
    ]


def test_week_53_has_no_prior_year_match(extracts):
    days = ("2008-12-22", "2008-12-29", "2009-12-21", "2009-12-28")
    trend_df = compute_weekly_trend(
        extracts(
            **make_dimension_rows(), stage_sale=[make_staged_sale(day) for day in days]
        )
    )
    assert records(
        trend_df,
        "yearcalendarweek",
        "amount",
        "previous_week_amount",
        "last_year_amount",
    ) == [
        ("2008/52", 1, 0, 0),
        ("2009/01", 2, 1, 0),
        ("2009/52", 3, 0, 1),
        ("2009/53", 4, 3, 0),
    ]


def test_price_on_threshold_is_not_an_outlier(extracts):
    prices = (0, 9, 10, 100, 101, 1000, 1001)
    outliers_df = find_price_outliers(
        extracts(stage_sale=[make_staged_sale(price=price) for price in prices])
    )
    assert records(outliers_df, "price", "usual_price", "kind") == [
        (0, 100, "low"),
        (9, 100, "low"),
        (1001, 100, "high"),
    ]


def test_custom_date_range_includes_recent_sale(spark, extracts, warehouse):
    source = extracts(
        **make_dimension_rows(), stage_sale=[make_staged_sale("2024-05-06 07:08")]
    )
    date_range = (date(2024, 1, 1), date(2024, 12, 31))
    bootstrap_warehouse(source, warehouse, "recent_", date_range)
    load_sale_star(warehouse, warehouse, NIGHT_1)
    assert records(
        aggregate_store_sales_by_quarter(warehouse, date_range), "yearquartal"
    ) == ["2024/Q2"]
    assert (
        records(
            compute_sales_rollup(source, date_range).filter("grain = 'month'"), "period"
        )
        == ["2024/05"] * 2
    )
    assert (
        spark.sql(
            "FROM recent_dwh.fact_sale JOIN recent_dwh.dim_date d ON d.id = id_dim_date SELECT 1"
        ).count()
        == 1
    )
