"""Test shard load balancing, data movement on resharding, and slot assignment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.sharding import HashRing, assign_shards


def run_sharding(df: DataFrame, num_shards: int) -> pd.DataFrame:
    result = (
        assign_shards(df, num_shards, F.col("key"), F.col("size"))
        .toPandas()
        .sort_values("doc_id")
    )
    for _, slots in result.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    return result.reset_index(drop=True)


def compute_shard_imbalance(result: pd.DataFrame) -> float:
    loads = result.groupby("shard")["size"].sum()
    return (loads.max() - loads.min()) / loads.mean()


def test_shards_are_balanced_and_adding_a_shard_moves_few_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "id DIV 2 AS key", "id % 90 + 1 AS size"
    )
    eight_shards = run_sharding(df, 8)
    nine_shards = run_sharding(df, 9)
    assert (
        compute_shard_imbalance(eight_shards) < 0.002
        and compute_shard_imbalance(nine_shards) < 0.002
    )
    assert (eight_shards["shard"] != nine_shards["shard"]).mean() < 0.25
    assert eight_shards.groupby("key")["shard"].nunique().max() == 1
    assert run_sharding(df.repartition(3), 8).equals(eight_shards)


def test_oversized_key_is_split_across_shards(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, NULL, id) AS key", "10 AS size"
    )
    assert compute_shard_imbalance(run_sharding(df, 8)) < 0.01


def test_only_oversized_key_is_split_despite_hash_collision(spark):
    same_position = "pmod(xxhash64(id), 65536) = pmod(xxhash64(-1L), 65536)"
    colliding_key = spark.range(100_000, 2_000_000).where(same_position).first().id
    key_expr = f"CASE WHEN id < 9000 THEN -1 WHEN id < 9500 THEN {colliding_key} WHEN id < 15000 THEN id DIV 500 ELSE id END"
    result = run_sharding(
        spark.range(30_000).selectExpr(
            "id AS doc_id", f"{key_expr} AS key", "10 AS size"
        ),
        8,
    )
    shards_per_key = result.groupby("key")["shard"].nunique()
    assert shards_per_key.index[shards_per_key > 1].tolist() == [-1]
    assert compute_shard_imbalance(result) < 0.01


def test_splits_only_one_of_nine_large_keys_across_eight_shards(spark):
    result = run_sharding(
        spark.range(27_000).selectExpr("id AS doc_id", "id % 9 AS key", "10 AS size"), 8
    )
    assert (result.groupby("key")["shard"].nunique() > 1).sum() == 1
    assert compute_shard_imbalance(result) < 0.01


def test_positions_move_only_to_new_shard_when_capacity_is_unbounded():
    loads = np.ones(4096, int)
    before, after = (
        HashRing(num_shards, 64, 4096).place(loads, capacity=4096)
        for num_shards in (5, 6)
    )
    assert set(after[before != after]) == {5}


def test_overflow_goes_to_next_shard_clockwise():
    ring = HashRing(4, 1, 4096)
    loads = np.zeros(4096, int)
    primary_shards = ring.place(loads, capacity=1)
    hot_positions = np.flatnonzero(primary_shards == 0)[:2]
    loads[hot_positions] = 2, 1
    next_shard = next(
        shard for shard in np.roll(primary_shards, -hot_positions[1]) if shard != 0
    )
    assert ring.place(loads, capacity=2)[hot_positions].tolist() == [0, next_shard]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, None, "a", "b", 1),
        (1, "k", 10**9, "a", "b", 1),
        *[(2, "k", -5, "a", "b", 1)] * 2,
    ]
    schema = "doc_id bigint, key string, size bigint, position string, shard string, `a.b` int"
    result = run_sharding(spark.createDataFrame(rows, schema).coalesce(1), 3)
    assert list(result.columns) == [
        "doc_id",
        "key",
        "size",
        "position",
        "a.b",
        "shard",
        "slot",
    ]
    assert result["position"].tolist() == ["a"] * 4


def test_space_copies_spreads_duplicates_within_same_shard(spark):
    df = spark.range(0, 12_000, numPartitions=1).select(F.expr("id DIV 3 AS doc_id"))
    options = {"shards": 4, "key": F.col("doc_id"), "size": F.lit(1)}
    baseline = assign_shards(df, **options).toPandas()
    spaced = assign_shards(df, **options, space_copies=True).toPandas()
    for columns in (["doc_id", "shard"], ["shard", "slot"]):
        assert sorted(spaced[columns].values.tolist()) == sorted(
            baseline[columns].values.tolist()
        )
    assert spaced.sort_values("slot").groupby("doc_id")["slot"].diff().min() > 500
