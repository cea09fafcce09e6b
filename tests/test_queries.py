"""Run every query on sample, edge-case and empty extracts, and compare it with its reference SQL, if any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starload.queries import (
    all_queries,
    audits,
    calendars,
    dependencies,
    metadata,
    models,
    reports,
    staging,
    star,
    streams,
)
from tests.builders import NO_BROADCAST_CONF, get_physical_plan, settings
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    staging.bootstrap_warehouse: staging.WAREHOUSE_INVENTORY_SQL,
    staging.import_stage_schema: staging.IMPORTED_COLUMNS_SQL,
    staging.load_stage_customer: staging.STAGED_CUSTOMERS_SQL,
    staging.load_stage_article: staging.STAGED_ARTICLES_SQL,
    staging.load_stage_store: staging.STAGED_STORES_SQL,
    staging.load_stage_sale: staging.STAGED_SALES_SQL,
    staging.load_stage: staging.STAGING_SUMMARY_SQL,
    staging.upsert_atomic_batches: staging.BATCH_VERDICTS_SQL,
    staging.assign_surrogate_keys: staging.SALE_IDS_SQL,
    staging.resolve_sale_keys: staging.RESOLVED_SALE_KEYS_SQL,
    star.load_dim_customer: star.CUSTOMER_DIMENSION_SQL,
    star.load_dim_article: star.ARTICLE_DIMENSION_SQL,
    star.load_dim_store: star.STORE_DIMENSION_SQL,
    star.load_fact_sale: star.SALES_FACT_SQL,
    star.load_sale_star: star.JOINED_STAR_SQL,
    star.load_star_by_id: star.FACTS_MATCHED_BY_ID_SQL,
    star.refresh_sale_star: star.RELOADED_FACTS_SQL,
    star.retire_stale_facts: star.RETIRED_FACTS_SQL,
    calendars.dim_time_sales: calendars.SALES_BY_MINUTE_SQL,
    star.resume_sale_star: star.RESTART_DRILL_SQL,
    star.load_fact_strict: star.DELIVERY_VERDICTS_SQL,
    star.load_fact_increment: star.MONTHLY_CHANGES_SQL,
    star.load_star_history: star.SALES_WITH_VERSIONS_SQL,
    star.publish_warehouse_catalog: star.CATALOG_STATES_SQL,
    calendars.dim_date_localized: calendars.GERMAN_CALENDAR_SQL,
    calendars.sale_calendar_labels: calendars.LOCAL_SALE_LABELS_SQL,
    calendars.custom_period_sales: calendars.TRADING_PERIOD_SALES_SQL,
    metadata.load_metadata: metadata.LOADED_METADATA_SQL,
    metadata.assign_default_templates: metadata.DEFAULT_TEMPLATES_SQL,
    metadata.link_dag_tasks: metadata.REQUESTED_LINKS_SQL,
    metadata.closure_self_rows: metadata.CLOSURE_WITH_SELF_ROWS_SQL,
    metadata.closure_fan_in: metadata.CLOSURE_WITH_FAN_IN_SQL,
    metadata.closure_anchor: metadata.DAG_ANCHORS_SQL,
    metadata.active_dags: metadata.ACTIVE_DAGS_SQL,
    metadata.dag_tasks: metadata.DAG_TASKS_SQL,
    metadata.dependency_edges: metadata.ANCHORED_DEPENDENCIES_SQL,
    metadata.lost_dependencies: metadata.LOST_DEPENDENCIES_SQL,
    metadata.dag_manifest: metadata.DAG_MANIFEST_SQL,
    metadata.dag_start_dates: metadata.DAG_START_DATES_SQL,
    metadata.schedule_connection_load: metadata.CONNECTION_LOAD_SQL,
    dependencies.closure_build: dependencies.FULL_CLOSURE_SQL,
    dependencies.closure_add_edges: dependencies.SHORTENED_PAIRS_SQL,
    dependencies.closure_remove_edges: dependencies.LENGTHENED_PAIRS_SQL,
    dependencies.closure_audit: dependencies.CLOSURE_PROBLEMS_SQL,
    dependencies.task_waves: dependencies.TASK_WAVES_SQL,
    dependencies.dependency_cycles: dependencies.DEPENDENCY_CYCLES_SQL,
    dependencies.redundant_edges: dependencies.REDUNDANT_EDGES_SQL,
    dependencies.blocked_tasks: dependencies.BLOCKED_TASKS_SQL,
    dependencies.dag_families: dependencies.DAG_FAMILIES_SQL,
    audits.check_unique: audits.REPEATED_VALUES_SQL,
    audits.check_not_null: audits.MISSING_VALUES_SQL,
    audits.check_length: audits.OVERLONG_TEXTS_SQL,
    audits.metadata_integrity: audits.BROKEN_FOREIGN_KEYS_SQL,
    audits.short_key_collisions: audits.SHORT_KEY_COLLISIONS_SQL,
    audits.reconcile_stage_fact: audits.SALE_OUTCOMES_SQL,
    audits.orphan_sales: audits.ORPHAN_SALES_SQL,
    audits.fact_key_collisions: audits.FACT_KEY_COLLISIONS_SQL,
    audits.stale_fact_rows: audits.STALE_FACTS_SQL,
    audits.id_join_audit: audits.ID_JOIN_OUTCOMES_SQL,
    audits.late_arrivals: audits.LATE_ARRIVALS_SQL,
    audits.price_outliers: audits.PRICE_OUTLIERS_SQL,
    audits.star_integrity: audits.UNMATCHED_FACTS_SQL,
    reports.store_quarter_sales: reports.STORE_QUARTER_SALES_SQL,
    reports.sales_by_parameters: reports.CHRISTMAS_TRADE_SQL,
    reports.sales_rollup: reports.SALES_ROLLUP_SQL,
    reports.daily_store_series: reports.DAILY_STORE_SERIES_SQL,
    reports.holiday_uplift: reports.HOLIDAY_UPLIFT_SQL,
    reports.store_time_profile: reports.STORE_TIME_PROFILE_SQL,
    reports.weekly_article_trend: reports.WEEKLY_TREND_SQL,
    reports.season_top_articles: reports.SEASON_TOP_ARTICLES_SQL,
    reports.article_abc: reports.ABC_CLASSES_SQL,
    reports.basket_rules: reports.BASKET_RULES_SQL,
    reports.article_history: reports.ARTICLE_VERSIONS_SQL,
    reports.customer_rfm: reports.RFM_SCORES_SQL,
    reports.customer_cohorts: reports.COHORTS_SQL,
    streams.stream_stage_sale: streams.STREAMED_SALES_SQL,
    streams.stream_dim_article: streams.STREAMED_ARTICLES_SQL,
    streams.stream_fact_sale: streams.STREAMED_FACTS_SQL,
    streams.stream_feed_intake: streams.INTAKE_COUNTS_SQL,
    streams.stream_early_sales: streams.EARLY_SALES_SQL,
    streams.stream_quarter_hour_sales: streams.QUARTER_HOUR_SALES_SQL,
    streams.stream_net_store_totals: streams.NET_STORE_TOTALS_SQL,
    streams.stream_customer_visits: streams.CUSTOMER_VISITS_SQL,
    models.price_elasticity: models.DEMAND_CURVES_SQL,
}

# Physical operators that do not scale to large tables.
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check(spark, query, folder: str, session_settings: dict[str, str]) -> None:
    session = spark.newSession()
    with settings(session, session_settings):
        result_df = query(session, folder)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
        if query in SQL_BY_QUERY:
            assert_matches_sql(result_df, SQL_BY_QUERY[query], folder)
        else:
            result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, odd_dir, empty_dir):
    """Run all selected cases concurrently, since query planning dominates the runtime on such small inputs."""
    # Disable broadcasts for the edge-case extracts to also cover the code paths for large tables.
    inputs = {
        "sample": (data_dir, {}),
        "odd": (odd_dir, NO_BROADCAST_CONF),
        "empty": (empty_dir, {}),
    }
    cases = [item for item in request.session.items if item.function is test_query]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case.nodeid: pool.submit(
            check,
            spark,
            case.callspec.params["query"],
            *inputs[case.callspec.params["rows"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("rows", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", all_queries().values(), ids=all_queries())
def test_query(request, outcomes, query, rows):
    outcomes[request.node.nodeid].result()


def test_every_query_is_documented():
    docs_text = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text()
    assert [
        name
        for name, query in all_queries().items()
        if not query.__doc__ or f"`{name}`" not in docs_text
    ] == []
