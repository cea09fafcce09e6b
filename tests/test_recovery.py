"""Test that results stay correct when Spark recomputes partitions after executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from starload.queries import dependencies, staging, star
from tests.builders import NO_COALESCE_CONF, settings
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as happens when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        spark_env.blockManager().removeRdd(rdd.id())


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss repeatedly, with exponential backoff so that jobs finish even on slow machines."""
    stop_event = Event()

    def inject_failures() -> None:
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            simulate_executor_loss(spark)
            delay_seconds *= 1.05

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(staging.assign_surrogate_keys, staging.SALE_IDS_SQL, id="ids"),
        pytest.param(star.load_sale_star, star.JOINED_STAR_SQL, id="star"),
        pytest.param(
            dependencies.closure_build, dependencies.FULL_CLOSURE_SQL, id="closure"
        ),
    ],
)
def test_jobs_recover_from_lost_shuffle_output(spark, data_dir, query, sql):
    with settings(spark, NO_COALESCE_CONF), losing_executors(spark):
        result_df = query(spark, data_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, sql, data_dir)
