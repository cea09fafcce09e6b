"""Test approximations against exact results and ML models against held-out data. All sales are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload import Extracts
from starload.analytics import customers, estimates
from starload.analytics.forecast import forecast_store_sales
from starload.analytics.recommendations import get_distinct_purchases, recommend
from starload.model import STAGE_ARTICLE, STAGE_CUSTOMER, STAGE_SALE
from starload.plans.sampling import is_sampled, sample_stage
from tests.builders import (
    parse_utc,
    make_df,
    make_dimension_rows,
    read_rows,
    records,
    make_staged_sale,
)

PURCHASE_SCHEMA = "customer_nk bigint, article_nk bigint"


@pytest.fixture(scope="module")
def busy_dir(extracts) -> str:
    """Return an extract directory with enough long-tailed sales to push the sketches out of exact mode."""
    rng = Random(2)
    sales = [
        make_staged_sale(
            rng.choice(
                [
                    None,
                    "1999-12-31 23:59",
                    "2008-12-31 23:59",
                    "2009-01-01 00:00",
                    "2009-02-03 12:00",
                ]
            ),
            customer=rng.choice([0, rng.randrange(10**6), rng.randrange(2**40)]),
            article=int(rng.paretovariate(0.3)) % 2**50,
            store=rng.randrange(3),
            price=round(rng.lognormvariate(5, 2)) - 10,
        )
        for _ in range(40_000)
    ]
    return extracts(stage_sale=sales).location


@pytest.fixture(params=["busy_dir", "odd_dir"])
def source(request, spark) -> Extracts:
    return Extracts(spark, request.getfixturevalue(request.param))


def group_by_store_and_period(
    source: Extracts, get_periods, column: str
) -> dict[tuple, list]:
    """Group a sales column's values by (store, period), with store None as the rollup over all stores."""
    groups = defaultdict(list)
    for row in read_rows(source.location, STAGE_SALE):
        if row["sale_date"] and 2000 <= row["sale_date"].year <= 2009:
            for period in get_periods(row["sale_date"]):
                groups[row["id_store"], period].append(row[column])
                groups[None, period].append(row[column])
    return groups


def test_distinct_customer_estimates_are_within_tolerance(source):
    customer_ids = group_by_store_and_period(
        source, lambda ts: (f"{ts:%Y/%m}", f"{ts:%Y}", "all"), "id_customer"
    )
    actual = records(
        estimates.estimate_distinct_customers(estimates.build_customer_sketches(source))
    )
    assert {row[:2]: row[2] for row in actual} == {
        group: len(ids) for group, ids in customer_ids.items()
    }
    for store, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(customer_ids[store, period])), rel=0.05, abs=2
        )


def test_price_quantiles_are_within_rank_error(source):
    prices = group_by_store_and_period(
        source, lambda ts: [f"{ts.year}/Q{(ts.month + 2) // 3}"], "price"
    )
    actual = records(estimates.estimate_price_quantiles(source))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values) for group, values in prices.items()
    }
    for store, quarter, count, *quantiles in actual:
        sorted_prices = sorted(prices[store, quarter])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert value in sorted_prices[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(source):
    sales = read_rows(source.location, STAGE_SALE)
    counts = Counter(
        (role, row[f"id_{role}"])
        for row in sales
        for role in ("customer", "article", "store")
    )
    heavy_hitters = {
        row[:2]: row[2] for row in records(estimates.find_heavy_hitters(source))
    }
    assert set(heavy_hitters) >= {
        key for key, count in counts.items() if count >= 0.01 * len(sales)
    }
    for key, estimate in heavy_hitters.items():
        assert counts[key] >= 0.005 * len(sales) >= abs(estimate - counts[key])


def test_sampling_is_uniform_and_depends_only_on_key_and_seed(spark):
    def sample_keys(keys_df, seed: int) -> list[int]:
        return records(keys_df.filter(is_sampled(F.col("id"), 0.1, seed)))

    all_keys = sample_keys(spark.range(20_000), 7)
    low_keys = sample_keys(spark.range(10_000).repartition(3), 7)
    assert (
        low_keys
        == [key for key in all_keys if key < 10_000]
        != sample_keys(spark.range(10_000), 8)
    )
    assert len(low_keys) == pytest.approx(1000, abs=150) and len(all_keys) - len(
        low_keys
    ) == pytest.approx(1000, abs=150)


def test_sample_includes_all_sales_and_referenced_articles_of_sampled_customers(
    spark, odd_dir, warehouse
):
    source = Extracts(spark, odd_dir)
    sample_stage(source, warehouse, share=0.5)
    sampled_ids = records(warehouse.read(STAGE_CUSTOMER), "id")
    sales_df = source.read(STAGE_SALE).filter(F.col("id_customer").isin(sampled_ids))
    articles_df = source.read(STAGE_ARTICLE).filter(
        F.col("id").isin(set(records(sales_df, "id_article")))
    )
    assert 0 < len(sampled_ids) < source.read(STAGE_CUSTOMER).count()
    assert records(warehouse.read(STAGE_SALE)) == records(sales_df)
    assert records(warehouse.read(STAGE_ARTICLE)) == records(articles_df)


def test_forecast_learns_weekly_seasonality_without_data_leakage(extracts):
    rng = Random(4)
    start_date = date(2009, 1, 1)
    holdout_start = date(2009, 6, 1)
    end_date = date(2009, 6, 30)
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    sales = [
        make_staged_sale(f"{day} 10:00", store=store)
        for day in days
        for store in (1, 2)
        for _ in range(
            round(
                store * (8, 8, 8, 10, 14, 20, 1)[day.weekday()] * rng.uniform(0.8, 1.2)
            )
        )
    ]

    def run_forecast(rows: list[dict]) -> np.ndarray:
        forecast_df = forecast_store_sales(
            extracts(**make_dimension_rows(stores=3), stage_sale=rows),
            start_date,
            holdout_start,
            end_date,
        )
        return np.array([row[2:] for row in records(forecast_df)]).T

    actual, baseline, predicted = run_forecast(sales)
    assert ((actual - predicted) ** 2).sum() < 0.2 * ((actual - baseline) ** 2).sum()
    assert len(predicted) == 90 and not predicted[60:].any()
    assert (
        run_forecast(
            [row for row in sales if row["sale_date"] < parse_utc("2009-06-01")]
        )[2]
        == predicted
    ).all()


def test_segmentation_recovers_four_known_clusters_regardless_of_row_order(extracts):
    rng = Random(6)
    profiles = [
        ("2009-03-09 08", 1),
        ("2009-03-14 11", 9),
        ("2009-03-10 16", 9),
        ("2009-03-15 20", 1),
    ]
    sales = [
        make_staged_sale(
            f"{profiles[n % 4][0]}:{rng.randrange(60):02}",
            customer=n,
            amount=profiles[n % 4][1] + rng.randrange(2),
        )
        for n in range(1, 121)
        for _ in range(5 if n < 120 else 4)
    ]
    for rows in (sales, sales[::-1]):
        segments_df = customers.segment_customers(
            extracts(**make_dimension_rows(customers=120), stage_sale=rows)
        )
        assert records(segments_df, "customer_nk", "segment") == [
            (100 + n, n % 4) for n in range(1, 120)
        ]


def test_customers_with_identical_features_form_one_segment(extracts):
    source = extracts(
        **make_dimension_rows(),
        stage_sale=[
            make_staged_sale(customer=n, amount=3) for n in (1, 2) for _ in range(4 + n)
        ],
    )
    assert records(customers.segment_customers(source), "segment") == [0, 0]


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(spark):
    rng = Random(8)
    train, holdout = {}, {}
    for customer in range(300):
        preferred_articles = rng.sample(
            range(customer % 5 * 12, customer % 5 * 12 + 12), 8
        )
        train[customer], holdout[customer] = {
            *preferred_articles[:5],
            rng.randrange(60),
        }, set(preferred_articles[5:])
    train_pairs = [
        (customer, article)
        for customer, articles in train.items()
        for article in articles
    ]

    recommendations = records(recommend(make_df(spark, PURCHASE_SCHEMA, train_pairs)))
    assert [row[:2] for row in recommendations] == [
        (customer, rank) for customer in train for rank in range(1, 6)
    ]
    assert all(
        a[3] >= b[3]
        for a, b in zip(recommendations, recommendations[1:], strict=False)
        if a[0] == b[0]
    )
    recommended_pairs = {
        (customer, article) for customer, _, article, _ in recommendations
    }
    assert len(recommended_pairs) == len(
        recommendations
    ) and recommended_pairs.isdisjoint(train_pairs)

    best_sellers = [
        article
        for article, _ in Counter(article for _, article in train_pairs).most_common()
    ]
    baseline_hits = sum(
        len(holdout[c] & set([a for a in best_sellers if a not in train[c]][:5]))
        for c in train
    )
    assert (
        sum(article in holdout[customer] for customer, article in recommended_pairs)
        > 2 * baseline_hits
    )


def test_recommend_returns_all_candidates_when_fewer_than_top_k(extracts):
    purchases = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 3), (3, 3)]
    excluded_sales = [
        make_staged_sale("2009-03-15 00:00", 2, 2),
        make_staged_sale(None, 2, 4),
        make_staged_sale(customer=2, article=4, amount=-1),
    ]
    source = extracts(
        **make_dimension_rows(3, 4),
        stage_sale=[
            *(make_staged_sale(customer=c, article=a) for c, a in purchases),
            *excluded_sales,
        ],
    )
    recommendations_df = recommend(get_distinct_purchases(source, date(2009, 3, 14)))
    assert records(recommendations_df, "customer_nk", "article_nk") == [
        (102, 202),
        (102, 203),
        (103, 201),
        (103, 202),
    ]
