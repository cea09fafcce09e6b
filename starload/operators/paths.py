"""Path algorithms for a directed graph given as an edge table of ``parent`` and ``child``.

Cycles are allowed and depth is unbounded. No algorithm collects a connected component into a single task,
and each uses path doubling where possible, so a chain of a thousand edges takes about ten iterations. The
edges are read several times, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import skew_join, lookup_join
from starload.scratch import WorkTable

# Maximum size of a multi-hop table, as a multiple of the edge count.
_TWO_HOP_BUDGET = 16
# Path lengths double indefinitely along a cycle; this cap prevents overflow.
_INFINITE_LENGTH = 2**40
# Most graphs converge within this many cheap iterations.
_STEPS_BEFORE_SQUARING = 8


def transitive_closure(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return all pairs of distinct nodes connected within a group, with the shortest path length as ``depth``.

    Once all depths up to n are known, a pair at depth n+1 to 2n has a node at depth exactly n on its
    shortest path. Extending only those pairs finds each new pair about once, not once per split point.
    """
    work_table = WorkTable()
    pairs = _edges_to_paths(edges, group_cols).filter("parent != child")
    max_depth = 1
    while not (frontier := pairs.filter(F.col("depth") == max_depth)).isEmpty():
        pairs = work_table.save(
            _keep_shortest_paths(
                pairs.unionByName(_concat_paths(frontier, pairs, group_cols)),
                group_cols,
            )
        )
        max_depth *= 2
    return pairs


def find_shortened_paths(
    closure: DataFrame, new_edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the closure pairs that new edges add or shorten, with ``old_depth`` and ``depth``.

    Works like ``transitive_closure``, but only joins two paths if at least one of them has changed.
    """
    pair_key = [*group_cols, "parent", "child"]
    old_paths = closure.filter("depth > 0").select(*pair_key, "depth")

    def filter_improved(paths: DataFrame) -> DataFrame:
        compared = _keep_shortest_paths(paths, group_cols).join(
            old_paths.withColumnRenamed("depth", "old_depth"), pair_key, "left"
        )
        return compared.filter("old_depth IS NULL OR depth < old_depth").select(
            *pair_key, "old_depth", "depth"
        )

    work_table = WorkTable()
    improved = work_table.save(filter_improved(_edges_to_paths(new_edges, group_cols)))
    max_depth = 1
    while True:
        changed = improved.drop("old_depth")
        known_paths = changed.unionByName(old_paths)
        at_max_depth = F.col("depth") == max_depth
        within_max_depth = F.col("depth") <= max_depth
        if known_paths.filter(at_max_depth).isEmpty():
            return improved
        changed_prefix = _concat_paths(
            changed.filter(at_max_depth),
            known_paths.filter(within_max_depth),
            group_cols,
        )
        changed_suffix = _concat_paths(
            old_paths.filter(at_max_depth), changed.filter(within_max_depth), group_cols
        )
        improved = work_table.save(
            filter_improved(
                changed.unionByName(changed_prefix).unionByName(changed_suffix)
            )
        )
        max_depth *= 2


def find_paths_from(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the closure rows that begin at ``start_nodes``, including a depth-0 self-pair for each.

    ``start_nodes`` has distinct ``parent`` values and an optional ``radius`` that limits each one's search depth.
    The search advances in hops of 1, 2, 4 and more edges. Longer hops would blow up the row count around
    a high-degree node, so they are counted first, and the stride stops doubling once they exceed the budget.
    """
    radius_cols = [name for name in start_nodes.columns if name == "radius"]
    hops_table, paths_table = WorkTable(), WorkTable()
    hops = edges.select("parent", "child")
    max_hop_rows = _TWO_HOP_BUDGET * hops.count()
    paths = start_nodes.select(
        *radius_cols,
        "parent",
        F.col("parent").alias("child"),
        F.lit(0).cast("bigint").alias("depth"),
    )
    max_depth, stride, can_double = 0, 1, True
    while True:
        frontier = paths.filter(F.col("depth") > max_depth - stride).withColumnRenamed(
            "child", "_via"
        )
        extended = skew_join(frontier, hops.toDF("_via", "child"), ["_via"]).drop(
            "_via"
        )
        extended = extended.withColumn("depth", F.col("depth") + stride).filter(
            "depth <= radius" if radius_cols else "true"
        )
        paths = paths_table.save(
            paths.unionByName(extended)
            .groupBy(*radius_cols, "parent", "child")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth += stride
        if paths.filter(F.col("depth") == max_depth).isEmpty():
            return paths.drop("radius")
        can_double = can_double and _count_two_hop_paths(hops) <= max_hop_rows
        if can_double:
            doubled_hops = skew_join(
                hops.toDF("parent", "_via"), hops.toDF("_via", "child"), ["_via"]
            )
            hops = hops_table.save(doubled_hops.select("parent", "child").distinct())
            stride = stride * 2


def longest_path_into(edges: DataFrame) -> DataFrame:
    """Return the ``length`` of the longest path into each ``node`` that has a parent.

    The length is null for nodes on or downstream of a cycle. Each row of the loop's state is a lower bound: the path
    into ``child`` is at least ``length`` longer than that into ``parent``, or than 0 if ``parent`` is null. A node
    whose bounds reference at most one parent is substituted into the bounds of its children. This eliminates
    resolved nodes and halves every chain without growing the state. Layers in which every node has several
    parents would take one iteration each, so in a deep graph all nodes are substituted while that fits the budget.
    """
    work_table = WorkTable()
    bounds = edges.select("parent", "child", F.lit(1).cast("bigint").alias("length"))
    for iteration in count(1):
        bounds = work_table.save(_substitute_parents(bounds))
        if bounds.filter("settled_a_parent").isEmpty():
            return _aggregate_bounds_by_node(bounds).select(
                "node", F.expr("IF(parents = 0, at_least, NULL) AS length")
            )
        if (
            iteration >= _STEPS_BEFORE_SQUARING
            and _count_two_hop_paths(bounds) <= _TWO_HOP_BUDGET * edges.count()
        ):
            bounds = work_table.save(_substitute_all(bounds))


def _aggregate_bounds_by_node(bounds: DataFrame) -> DataFrame:
    has_parent = F.col("parent").isNotNull()
    return bounds.groupBy(F.col("child").alias("node")).agg(
        F.count("parent").alias("parents"),
        F.max("parent").alias("grandparent"),
        F.max(F.when(has_parent, F.col("length"))).alias("beyond_grandparent"),
        F.max(F.when(~has_parent, F.col("length"))).alias("at_least"),
    )


def _substitute_parents(bounds: DataFrame) -> DataFrame:
    parent_stats = _aggregate_bounds_by_node(bounds).withColumnRenamed("node", "parent")
    unresolved = lookup_join(
        bounds.filter("parent IS NOT NULL"), parent_stats, "parent", "left"
    ).fillna(0, ["parents", "at_least"])

    constant_bound = F.struct(
        F.lit(None).alias("parent"),
        (F.col("length") + F.col("at_least")).alias("length"),
    )
    inherited_bound = F.struct(
        F.col("grandparent").alias("parent"),
        (F.col("length") + F.col("beyond_grandparent")).alias("length"),
    )
    replacements = (
        F.when(F.col("parents") == 0, F.array(constant_bound))
        .when(F.col("parents") == 1, F.array(constant_bound, inherited_bound))
        .otherwise(F.array(F.struct("parent", "length")))
    )
    substituted = unresolved.select(
        "child",
        F.inline(replacements),
        (F.col("parents") == 0).alias("settled_a_parent"),
    )
    resolved = bounds.filter("parent IS NULL").withColumn(
        "settled_a_parent", F.lit(False)
    )
    return (
        substituted.unionByName(resolved)
        .groupBy("parent", "child")
        .agg(
            F.least(F.max("length"), F.lit(_INFINITE_LENGTH)).alias("length"),
            F.bool_or("settled_a_parent").alias("settled_a_parent"),
        )
    )


def _substitute_all(bounds: DataFrame) -> DataFrame:
    paths = bounds.selectExpr("parent", "child", "length AS depth")
    inherited_bounds = _concat_paths(paths, paths.filter("parent IS NOT NULL"), ())
    # A parent with no bounds of its own has length 0, which is a valid lower bound for every parent.
    constant_bounds = paths.withColumn("parent", F.lit(None))
    max_length = F.least(F.max("depth"), F.lit(_INFINITE_LENGTH)).alias("length")
    return (
        inherited_bounds.union(constant_bounds)
        .groupBy("parent", "child")
        .agg(max_length)
    )


def _edges_to_paths(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.select(
        *group_cols, "parent", "child", F.lit(1).cast("bigint").alias("depth")
    )


def _keep_shortest_paths(paths: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        paths.filter("parent != child")
        .groupBy(*group_cols, "parent", "child")
        .agg(F.min("depth").alias("depth"))
    )


def _concat_paths(
    prefixes: DataFrame, suffixes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Extend each path in ``prefixes`` with every path in ``suffixes`` that starts at its end node."""
    renamed_suffixes = suffixes.withColumnsRenamed(
        {"parent": "_via", "depth": "_onward"}
    )
    joined = skew_join(
        prefixes.withColumnRenamed("child", "_via"),
        renamed_suffixes,
        [*group_cols, "_via"],
    )
    return joined.select(
        *group_cols,
        "parent",
        "child",
        (F.col("depth") + F.col("_onward")).alias("depth"),
    )


def _count_two_hop_paths(hops: DataFrame) -> float:
    endpoints = hops.selectExpr(
        "stack(2, child, true, parent, false) AS (node, arrives)"
    )
    walks_per_node = endpoints.groupBy("node").agg(
        F.expr("double(count_if(arrives)) * count_if(NOT arrives) AS walks")
    )
    return walks_per_node.agg(F.sum("walks")).first()[0] or 0.0
