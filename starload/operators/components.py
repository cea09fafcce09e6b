"""Connected components of a graph given as an edge list with ``parent`` and ``child`` columns.

Both algorithms keep state no larger than the graph and never enumerate the node pairs within a component.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup_join, star_join
from starload.operators.paths import longest_path_into
from starload.scratch import WorkTable, written
from starload.session import side_by_side


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``: the minimum node id connected to it, ignoring edge direction.

    The minimum node of each component is omitted. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    work_table = WorkTable()
    star_edges = edges.filter("parent != child").select(
        F.greatest("parent", "child").alias("node"),
        F.least("parent", "child").alias("other"),
    )
    while True:
        star_edges = work_table.save(
            _small_star(work_table.save(_large_star(star_edges)))
        )
        degrees = (
            _symmetrize_edges(star_edges)
            .groupBy("node")
            .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
        )
        if degrees.filter("lowest < node AND degree > 1").isEmpty():
            return star_edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, "other", "left").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(source_node.alias("node"), F.col("lowest").alias("other"))
        .distinct()
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its ``component``: the minimum mutually reachable node id.

    Each iteration trims the graph to edges with a cycle both upstream and downstream, then labels every node
    with its minimum upstream and downstream node. Nodes on a common cycle share both labels, and where the two
    labels are equal they identify a strongly connected component. An edge whose endpoints have different labels
    is not on a cycle and is dropped. The remaining edges go into the next iteration.
    """
    work_table = WorkTable()
    remaining_edges = edges.select("parent", "child")
    components = remaining_edges.toDF("node", "component").limit(0)
    while not remaining_edges.isEmpty():
        remaining_edges = written(_trim_acyclic_edges(remaining_edges))
        labels = _propagate_min_labels(remaining_edges)
        endpoint_labels = {
            "parent": labels.withColumnRenamed("node", "parent"),
            "child": labels.toDF("child", "child_upstream", "child_downstream"),
        }
        same_label_edges = written(
            star_join(remaining_edges, endpoint_labels).filter(
                "upstream = child_upstream AND downstream = child_downstream"
            )
        )
        new_components = (
            same_label_edges.filter("upstream = downstream")
            .select("child", "upstream")
            .distinct()
        )
        components = work_table.save(components.union(new_components))
        remaining_edges = same_label_edges.filter("upstream != downstream").select(
            "parent", "child"
        )
    return components


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    searches = [
        partial(longest_path_into, edges),
        partial(longest_path_into, edges.toDF("child", "parent")),
    ]
    path_lengths = dict(
        zip(
            ("parent", "child"), side_by_side(edges.sparkSession, searches), strict=True
        )
    )
    unbounded_nodes = {
        endpoint: df.filter("length IS NULL").select(F.col("node").alias(endpoint))
        for endpoint, df in path_lengths.items()
    }
    return star_join(edges, unbounded_nodes, "semi")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a trimmed graph with its minimum ``upstream`` and ``downstream`` node, including itself.

    Uses pointer jumping: each node receives labels from its neighbours and from one ``remote`` node whose
    distance doubles on every iteration.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, parent, child, false, child, parent) AS (forward, origin, node)"
    )
    work_table = WorkTable()
    labels = work_table.save(
        bidirectional_edges.groupBy("forward", "node").agg(
            F.least(F.min("origin"), "node").alias("lowest"),
            F.min(F.nullif("origin", "node")).alias("remote"),
        )
    )
    while True:
        propagation_edges = bidirectional_edges.withColumn(
            "is_remote", F.lit(False)
        ).union(
            labels.filter("remote IS NOT NULL").select(
                "forward", "remote", "node", F.lit(True)
            )
        )
        origin_labels = labels.selectExpr(
            "forward", "node AS origin", "lowest AS offered", "remote AS further"
        )
        labels = work_table.save(
            labels.unionByName(
                lookup_join(propagation_edges, origin_labels, ["forward", "origin"]),
                allowMissingColumns=True,
            )
            .groupBy("forward", "node")
            .agg(
                F.expr("least(min(lowest), min(offered)) AS lowest"),
                F.expr("min(further) FILTER (WHERE is_remote) AS remote"),
                F.expr("min(offered) < min(lowest) AS changed"),
            )
        )
        if labels.filter("changed").isEmpty():
            return labels.groupBy("node").agg(
                F.expr("min(lowest) FILTER (WHERE forward) AS upstream"),
                F.expr("min(lowest) FILTER (WHERE NOT forward) AS downstream"),
            )
