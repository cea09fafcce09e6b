"""Test tree-based nearest neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from starload.llm.neighbours import build_index, search
from starload.llm.queries import PRUNING_FACTOR

SCHEMA = "vec_id bigint, embedding array<double>, shard string"


@pytest.fixture(scope="module")
def clustered(spark):
    """Return an index, queries and exact neighbours for low-dimensional vectors, so that pruning takes effect.

    Vector norms vary widely, and a third of the vectors are identical.
    """
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(12, 4)).repeat(100, axis=0) + rng.normal(size=(1200, 4))
    ) * rng.random((1200, 1))
    vectors[::3] = 2 * vectors[0]
    vectors_df = spark.createDataFrame(
        [(n, vector, "clash") for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    vectors_df = vectors_df.coalesce(2)
    ground_truth = set()
    for query_id in range(0, 1200, 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:10]
        ground_truth |= {
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, start=1)
        }
    return (
        build_index(vectors_df, shard_values=2000, leaf_size=16),
        vectors_df.filter("vec_id % 20 = 0"),
        ground_truth,
    )


def test_search_is_exact_with_pruning_factor_one(clustered):
    index, queries_df, ground_truth = clustered
    assert (
        set(map(tuple, search(index, queries_df, 10, block_values=100).collect()))
        == ground_truth
    )


def test_larger_pruning_factor_reduces_recall(clustered):
    index, queries_df, ground_truth = clustered

    def compute_recall(pruning_factor):
        retrieved = {
            (row.query_id, row.vec_id)
            for row in search(index, queries_df, 10, pruning_factor).collect()
        }
        assert len(retrieved) == len(ground_truth)
        return len(
            retrieved & {(query_id, n) for query_id, _, n, _ in ground_truth}
        ) / len(ground_truth)

    assert compute_recall(100) < (baseline_recall := compute_recall(PRUNING_FACTOR))
    assert baseline_recall >= 0.9


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (2, [-3.0, 1.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(
        [(*row, None) for row in [*rows, *enumerate(invalid_vectors, 10)]], SCHEMA
    ).coalesce(1)
    assert sorted(map(tuple, search(build_index(df), df, 20).collect())) == [
        (1, 1, 2, -3.0),
        (2, 1, 1, -3.0),
    ]
