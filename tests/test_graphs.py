"""Test the graph operators against breadth-first search, using one graph that combines many topologies."""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from random import Random
from unittest.mock import create_autospec

import pytest

from starload.operators.components import (
    connected_components,
    strongly_connected_components,
)
from starload.operators.paths import (
    longest_path_into,
    find_paths_from,
    find_shortened_paths,
    transitive_closure,
)
from starload.scratch import WorkTable, written
from tests.brute_force import shortest_path_lengths
from tests.builders import make_df, records


def generate_graph_edges() -> list[tuple[int, int]]:
    rng = Random(11)
    subgraphs = [
        list(pairwise(range(70))),
        [*pairwise(range(37)), (36, 0), (5, 40), (41, 9)],
        [(0, 0), (0, 1)],
        [(0, 1), (0, 2), (1, 3), (2, 3), (0, 3)],
        [(0, 1), (1, 0), (1, 2), (2, 3), (3, 4), (4, 3), (4, 5), (5, 6), (6, 5)],
        [*((n, 0) for n in range(1, 12)), *((0, n) for n in range(12, 24))],
        *(
            [(rng.randrange(12), rng.randrange(12)) for _ in range(16)]
            for _ in range(8)
        ),
        *(
            [tuple(sorted(rng.sample(range(10), 2))) for _ in range(18)]
            for _ in range(4)
        ),
    ]
    node_ids = rng.sample(range(-5000, 5000), 100 * len(subgraphs))
    return sorted(
        {
            (node_ids[100 * n + a], node_ids[100 * n + b])
            for n, subgraph in enumerate(subgraphs)
            for a, b in subgraph
        }
    )


EDGES = generate_graph_edges()
NODES = sorted({node for edge in EDGES for node in edge})
DISTANCES = shortest_path_lengths(EDGES)
CYCLE_NODES = {parent for parent, child in EDGES if (child, parent) in DISTANCES}
EDGE_SCHEMA = "parent bigint, child bigint"


@pytest.fixture(scope="module")
def edges(spark):
    return written(make_df(spark, EDGE_SCHEMA, EDGES))


def test_transitive_closure(edges):
    assert records(transitive_closure(edges)) == sorted(
        (*pair, depth) for pair, depth in DISTANCES.items() if depth
    )


def test_adding_edges_changes_same_pairs_as_full_rebuild(spark):
    new_edges = EDGES[::4]
    old_distances = shortest_path_lengths(
        [edge for edge in EDGES if edge not in new_edges]
    )
    closure_df = written(
        make_df(
            spark,
            f"{EDGE_SCHEMA}, depth bigint",
            [(*pair, depth) for pair, depth in old_distances.items()],
        )
    )
    expected = [
        (*pair, old_distances.get(pair), new_depth)
        for pair, new_depth in DISTANCES.items()
        if new_depth not in (0, old_distances.get(pair))
    ]
    assert records(
        find_shortened_paths(closure_df, make_df(spark, EDGE_SCHEMA, new_edges))
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [None, 5])
def test_finds_paths_from_start_nodes(spark, edges, radius):
    start_nodes = set(NODES[::7])
    starts_df = make_df(
        spark, "parent bigint, radius bigint", [(node, radius) for node in start_nodes]
    )
    paths_df = find_paths_from(edges, starts_df if radius else starts_df.drop("radius"))
    expected = [
        (*pair, depth)
        for pair, depth in DISTANCES.items()
        if pair[0] in start_nodes and depth <= (radius or depth)
    ]
    assert records(paths_df) == sorted(expected)


def test_longest_path_is_null_in_and_downstream_of_cycles(edges):
    @cache
    def longest_path_length(node: int) -> int | None:
        if any((start, node) in DISTANCES for start in CYCLE_NODES):
            return None
        return max(
            (
                longest_path_length(parent) + 1
                for parent, child in EDGES
                if child == node
            ),
            default=0,
        )

    assert dict(records(longest_path_into(edges))) == {
        child: longest_path_length(child) for _, child in EDGES
    }


def test_cycles_sharing_a_node_form_one_strongly_connected_component(edges):
    expected = {
        a: min(b for b in NODES if (a, b) in DISTANCES and (b, a) in DISTANCES)
        for a in CYCLE_NODES
    }
    assert records(strongly_connected_components(edges)) == sorted(expected.items())


def test_connected_components(edges):
    undirected_distances = shortest_path_lengths(
        [*EDGES, *((child, parent) for parent, child in EDGES)]
    )
    component_ids = {
        a: min(b for b in NODES if (a, b) in undirected_distances) for a in NODES
    }
    actual = records(connected_components(edges), "node", "component")
    assert actual == [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]


def test_high_degree_node_does_not_cause_join_explosion(spark):
    incoming_df, outgoing_df = (
        spark.range(1, 50_001).selectExpr(*endpoints)
        for endpoints in (("-id", "0L"), ("0L", "id"))
    )
    hub_edges_df = written(incoming_df.union(outgoing_df).toDF("parent", "child"))
    assert records(longest_path_into(hub_edges_df).groupBy("length").count()) == [
        (1, 1),
        (2, 50_000),
    ]
    assert (
        find_paths_from(hub_edges_df, make_df(spark, "parent bigint", [(-1,)])).count()
        == 50_002
    )


def test_longest_path_needs_far_fewer_iterations_than_graph_depth(spark, monkeypatch):
    layered_edges = [
        (2 * layer + a, 2 * layer + 2 + b)
        for layer in range(300)
        for a in (0, 1)
        for b in (0, 1)
    ]
    cycle_edges = [(9, -1), (-1, -2), (400, -2), (-2, -1), (-2, -3)]
    edges_df = written(
        make_df(spark, EDGE_SCHEMA, [*layered_edges, *cycle_edges, (-9, 500)])
    )
    save_spy = create_autospec(WorkTable.save, side_effect=WorkTable.save)
    monkeypatch.setattr(WorkTable, "save", save_spy)
    expected = {node: node // 2 for node in range(2, 602)} | dict.fromkeys([-1, -2, -3])
    assert dict(records(longest_path_into(edges_df))) == expected
    assert save_spy.call_count < 30
