"""Test that operators stay correct and partitions stay balanced when one key holds a third or more of the rows."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.cooccurrence import frequent_pairs
from starload.operators.joins import (
    anti_join,
    fits_broadcast,
    skew_join,
    lookup_join,
    star_join,
)
from starload.operators.ordering import (
    flag_hot_keys,
    number_and_flag_duplicates,
    add_row_numbers,
    add_running_totals,
)
from starload.scratch import written
from tests.builders import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    make_df,
    get_physical_plan,
    records,
    settings,
    work_done,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 in half the rows and a few null keys, with broadcasts and coalescing disabled."""
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        yield spark.range(NUM_ROWS).selectExpr(
            "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 99 > 0 THEN id END AS key"
        )


def largest_partition_share(df: DataFrame, partition_col) -> float:
    sizes = records(
        df.select(partition_col.alias("part")).groupBy("part").count(), "count"
    )
    return sizes[-1] / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(1000).selectExpr("int(id DIV 2) AS key", "id AS found")
    salted_df = lookup_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert records(salted_df) == records(skewed.join(lookup_df, "key", how))


def test_star_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS found")
    assert (
        largest_partition_share(skewed.join(lookup_df, "key"), F.spark_partition_id())
        > 0.5
    )
    assert (
        largest_partition_share(
            star_join(skewed, {"key": lookup_df}), F.spark_partition_id()
        )
        < 0.25
    )


def test_skew_join_handles_hot_keys_on_either_side(spark, skewed):
    right_df = spark.range(NUM_ROWS).selectExpr(
        "IF(id % 2 = 1, 1, id) AS key", "id AS other"
    )
    assert (
        largest_partition_share(
            skew_join(skewed, right_df, ["key"]), F.spark_partition_id()
        )
        < 0.25
    )
    assert records(skew_join(skewed, right_df, ["key"])) == records(
        skewed.join(right_df, "key")
    )


def test_skew_join_emits_each_pair_once_when_key_is_hot_on_both_sides(spark, skewed):
    left_df, right_df = (
        spark.range(1200).selectExpr("0 AS key", f"id AS {side}") for side in "ab"
    )
    joined_df = skew_join(left_df, right_df, ["key"])
    assert largest_partition_share(joined_df, F.spark_partition_id()) < 0.25
    assert records(joined_df, "count(*)", "count(DISTINCT a, b)") == [
        (1200**2, 1200**2)
    ]


def test_only_tables_within_threshold_are_broadcast(spark):
    df = spark.range(10**6)
    small_df = written(spark.range(100))
    large_df = written(spark.range(50_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_physical_plan(lookup_join(df, small_df, "id"))
        assert "Broadcast" not in get_physical_plan(lookup_join(df, large_df, "id"))
        tiny_df = spark.range(49_998, 50_002)
        assert "Broadcast" in get_physical_plan(anti_join(tiny_df, large_df, ["id"]))
        assert records(anti_join(tiny_df, large_df, ["id"])) == [50_000, 50_001]


@pytest.mark.parametrize("layout", [1, 7])
def test_row_numbers_are_independent_of_partitioning(skewed, layout):
    numbered_df = add_row_numbers(skewed.repartition(layout), ["key", "id"])
    assert [row[2] for row in records(numbered_df, "key", "id", "position")] == list(
        range(1, NUM_ROWS + 1)
    )
    assert largest_partition_share(numbered_df, F.input_file_name()) < 0.25


def test_running_totals_accumulate_across_range_partitions(skewed):
    totals_df = add_running_totals(skewed, ["id"], so_far=F.col("id") % 7 - 3)
    assert [row[1] for row in records(totals_df, "id", "so_far")] == list(
        accumulate(n % 7 - 3 for n in range(NUM_ROWS))
    )


def test_duplicate_keys_are_flagged_exactly_without_partition_skew(skewed):
    df = skewed.withColumn("key", F.expr("IF(key % 1000 = 3, key - 2, key)"))
    numbered_df = number_and_flag_duplicates(
        flag_hot_keys(df, ["key"]), ["key"], row_id="id"
    )
    actual = records(numbered_df, "position", "key", "is_shared")
    key_counts = Counter(key for _, key, _ in actual)
    assert [position for position, _, _ in actual] == list(range(1, NUM_ROWS + 1))
    assert all(is_duplicate == (key_counts[key] > 1) for _, key, is_duplicate in actual)
    assert largest_partition_share(numbered_df, F.input_file_name()) < 0.25


@pytest.mark.parametrize("ordinary_size", [3, 100])
def test_frequent_pairs_match_brute_force_count(spark, ordinary_size):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(25), size))
        for size in (25, 20, 12, 8, 5, *[1, 2, 3] * 15)
    ]
    basket_items_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert (
        records(frequent_pairs(basket_items_df, ["basket"], 3, ordinary_size))
        == expected
    )


def test_frequent_pairs_avoid_pair_explosion_for_oversized_basket(spark):
    small_baskets_df = make_df(
        spark,
        "basket bigint, item bigint",
        [(1, 4), (1, 9), (2, 4), (2, 9), (3, 4), (3, 5)],
    )
    basket_items_df = written(
        spark.range(200_000)
        .selectExpr("0L AS basket", "id AS item")
        .union(small_baskets_df)
    )
    assert records(frequent_pairs(basket_items_df, ["basket"], 3)) == [(4, 9, 3)]


def test_broadcast_check_accounts_for_scratch_table_compression(spark):
    compressible_df = written(
        spark.range(20_000).selectExpr("repeat('x', 1000) AS text")
    )
    for threshold, should_fit in (("2m", True), ("880k", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert fits_broadcast(compressible_df) == should_fit


def test_hot_key_detection_is_skipped_for_small_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        df = written(spark.range(5000).withColumn("key", F.greatest("id", F.lit(2999))))
        with work_done(spark) as metrics:
            flagged_df = flag_hot_keys(df, ["key"])
        assert metrics["rows_read"] == 0
        assert records(
            number_and_flag_duplicates(flagged_df, ["key"], row_id="id").filter(
                "is_shared"
            ),
            "id",
        ) == list(range(3000))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("key", "is_shuffled"),
    [
        ("id * 3", False),
        ("IF(id = 5, 1L << 40, nullif(id, 7))", False),
        ("id DIV 2", True),
    ],
)
def test_unique_id_map_above_broadcast_threshold_avoids_shuffle(
    spark, how, key, is_shuffled
):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "IF(id = 5, 1L << 40, nullif(id, 9)) AS key"
    )
    id_map_df = spark.range(2000).selectExpr(
        f"{key} AS key", f"nullif(-({key}), -3) AS found"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}), work_done(
        spark
    ) as metrics:
        actual = records(star_join(df, {"key": id_map_df}, how))
    assert actual == records(df.join(id_map_df, "key", how))
    assert (metrics["rows_shuffled"] >= NUM_ROWS) == is_shuffled


def test_large_sort_uses_more_range_partitions_than_session_default(spark):
    df = spark.range(NUM_ROWS).selectExpr("id", "id % 1000 = 0 AS is_shared")
    numbered_df = number_and_flag_duplicates(
        df, ["id"], row_id="id", row_count=40_000_000
    )
    assert largest_partition_share(numbered_df, F.input_file_name()) < 0.06
    assert records(numbered_df, "id", "position") == [
        (n, n + 1) for n in range(NUM_ROWS)
    ]
