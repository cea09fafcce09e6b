"""Test how many event rows a point-in-time join reads."""

from __future__ import annotations

import pytest

from starload.operators.versions import point_in_time_join
from tests.builders import make_df, records, work_done

NUM_EVENTS = 20_000


@pytest.fixture
def tie(spark):
    """Return a function that point-in-time joins events to a fixed version history.

    Key 0 has 100 versions at 20-second intervals, with ids starting at 1. Key 1 has one version, with id 101.
    """
    versions_df = spark.range(1, 102).selectExpr(
        "id DIV 101 AS key",
        "id",
        "IF(id = 101, 1, id) AS version",
        "timestamp_seconds(id * 20) AS valid_from",
        "IF(id < 100, timestamp_seconds(id * 20 + 20), NULL) AS valid_to",
    )
    return lambda df: point_in_time_join(
        df.selectExpr("*", "timestamp_seconds(second) at"),
        {"key": versions_df},
        "at",
        "event",
    )


def test_resolved_events_are_not_rescanned_for_long_histories_or_missing_versions(
    spark, tie
):
    edge_case_rows = [
        (-1, 0, 45),
        (-1, 0, 45),
        (-2, 0, None),
        (-3, None, 45),
        (-4, 7, 45),
        (None, 0, 9999),
    ]
    regular_df = spark.range(NUM_EVENTS).selectExpr(
        "id AS event", "1L AS key", "id AS second"
    )
    with work_done(spark) as metrics:
        joined_df = tie(
            regular_df.union(
                make_df(
                    spark, "event bigint, key bigint, second bigint", edge_case_rows
                )
            )
        )
        assert records(joined_df.filter("key_id IS NULL"), "event") == [-4, -3, -2]
    assert metrics["rows_read"] < 1.1 * NUM_EVENTS
    assert records(joined_df.filter("key = 0"), "event", "key_id") == [
        (None, 100),
        (-2, None),
        (-1, 2),
        (-1, 2),
    ]
    assert records(joined_df.filter("key = 1"), "key_id") == [101] * NUM_EVENTS


def test_sparse_long_history_events_do_not_trigger_full_rescan(spark, tie):
    events_df = spark.range(NUM_EVENTS).selectExpr(
        "id AS event", "IF(id % 1000 = 0, 0L, 1L) AS key", "45L AS second"
    )
    with work_done(spark) as metrics:
        joined_df = tie(events_df)
    assert metrics["rows_read"] < 1.1 * NUM_EVENTS
    assert records(joined_df, "key_id") == [2] * 20 + [101] * (NUM_EVENTS - 20)
    assert records(tie(events_df.limit(0)), "key_id") == []
