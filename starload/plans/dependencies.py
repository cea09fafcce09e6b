"""Graph analysis of the task dependencies of all DAGs, based on their direct edges.

Nodes are the link rows that reference a DAG. Edges are the depth-1 closure rows between two nodes of the same
DAG; deeper rows of the manually maintained closure table are not trusted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import META_CLOSURE, META_DAG, META_LINK, number
from starload.operators.components import (
    connected_components,
    strongly_connected_components,
)
from starload.operators.joins import skew_join, lookup_join, star_join
from starload.operators.paths import (
    longest_path_into,
    find_paths_from,
    find_shortened_paths,
    transitive_closure,
)
from starload.plans.dags import get_dag_nodes
from starload.scratch import discarding_work_tables, written
from starload.sources.extracts import Source
from starload.sources.warehouse import Warehouse
from starload.specs import PartitionSpec, TableSpec

_CLOSURE_PARTITIONS = 16

# Transitive closure of every DAG: each ancestor-descendant pair with its shortest-path depth.
FULL_CLOSURE = TableSpec(
    "meta",
    "meta_full_closure",
    (number("id_dag"), number("parent"), number("child"), number("depth")),
    key=("parent", "child"),
    division=PartitionSpec(
        "dags",
        "id_dag",
        lambda id_dag: F.pmod(F.xxhash64(id_dag), F.lit(_CLOSURE_PARTITIONS)),
    ),
)


@dataclass(frozen=True)
class TaskGraph:
    """Task dependency graph. ``nodes`` has ``node``, ``id_dag`` and ``active``. ``edges`` has ``id_dag``,
    ``parent``, ``child`` and ``created_at``, which is when the edge was first stored, or null if unknown.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def read(cls, meta: Source) -> TaskGraph:
        nodes = (
            meta.read(META_LINK)
            .filter("id_dag IS NOT NULL")
            .select(F.col("id").alias("node"), "id_dag", "active")
        )
        first_created_at = F.when(
            F.count("created_at") == F.count("*"), F.min("created_at")
        )
        direct_rows = meta.read(META_CLOSURE).filter("depth = 1")
        direct_edges = direct_rows.groupBy("parent", "child").agg(
            first_created_at.alias("created_at")
        )
        endpoints = {
            "parent": nodes.selectExpr("node AS parent", "id_dag"),
            "child": nodes.selectExpr("node AS child", "id_dag AS child_dag"),
        }
        return cls(
            nodes,
            written(
                star_join(direct_edges, endpoints)
                .filter("id_dag = child_dag")
                .drop("child_dag")
            ),
        )

    def split_at(self, cutoff: datetime) -> tuple[TaskGraph, TaskGraph]:
        """Split into two graphs: edges that are undated or created before ``cutoff``, and all other edges."""
        is_new = F.coalesce(F.col("created_at") >= F.lit(cutoff), F.lit(False))
        return TaskGraph(self.nodes, self.edges.filter(~is_new)), TaskGraph(
            self.nodes, self.edges.filter(is_new)
        )

    def self_pairs(self) -> DataFrame:
        return self.nodes.selectExpr(
            "id_dag", "node AS parent", "node AS child", "0L AS depth"
        )

    def closure(self) -> DataFrame:
        """Return all ancestor-descendant pairs, plus a depth-0 self-pair for each node."""
        return self.self_pairs().unionByName(transitive_closure(self.edges, ["id_dag"]))


@discarding_work_tables()
def build_closure(graph: TaskGraph, warehouse: Warehouse) -> DataFrame:
    """Store and return the full transitive closure of every DAG."""
    warehouse.table(FULL_CLOSURE).replace(
        graph.closure(), parts=range(_CLOSURE_PARTITIONS)
    ).commit()
    return warehouse.read(FULL_CLOSURE)


def extend_closure(additions: TaskGraph, warehouse: Warehouse) -> DataFrame:
    """Add new nodes and edges to the stored closure, rewriting only the partitions with changed pairs.

    Returns the pairs of distinct nodes that became reachable or whose depth decreased.
    """
    table = warehouse.table(FULL_CLOSURE)
    affected = lookup_join(
        table.read(), additions.edges.select("id_dag").distinct(), "id_dag", "semi"
    )
    changed = find_shortened_paths(written(affected), additions.edges, ["id_dag"])
    new_nodes = additions.self_pairs().join(
        table.read().filter("depth = 0"), "parent", "anti"
    )
    table.merge(written(changed.drop("old_depth").unionByName(new_nodes))).commit()
    return changed


def shrink_closure(removals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Remove direct ``parent``-``child`` edges from the stored closure, ignoring pairs that are not direct edges.

    Paths are recomputed only from the ancestors of removed edges. Returns the pairs whose depth increased, with
    ``old_depth`` and ``depth``, and those that became unreachable, with a null ``depth``.
    """
    table = warehouse.table(FULL_CLOSURE)
    pair_key = ["parent", "child"]
    removed = written(
        table.read()
        .filter("depth = 1")
        .join(removals.select(*pair_key).distinct(), pair_key, "semi")
    )
    affected = table.read(table.parts_of(removed))
    affected = written(
        lookup_join(affected, removed.select("id_dag").distinct(), "id_dag", "semi")
    )
    upstream = lookup_join(
        affected,
        removed.select(F.col("parent").alias("child")).distinct(),
        "child",
        "semi",
    )
    ancestors = written(upstream.select("parent").distinct())
    new_paths = find_paths_from(
        written(affected.filter("depth = 1").join(removed, pair_key, "anti")), ancestors
    )
    old_paths = lookup_join(affected, ancestors, "parent", "semi").withColumnRenamed(
        "depth", "old_depth"
    )
    changed = written(
        old_paths.join(new_paths, pair_key, "left").filter(
            "depth IS DISTINCT FROM old_depth"
        )
    )
    table.merge(changed.filter("depth IS NOT NULL"), removed=changed).commit()
    return changed.select("id_dag", *pair_key, "old_depth", "depth")


def audit_closure(meta: Source) -> DataFrame:
    """Return the pairs where the manually maintained closure table differs from the closure of its direct edges."""
    stored = (
        meta.read(META_CLOSURE)
        .groupBy("parent", "child")
        .agg(
            F.min("depth").alias("stored_depth"),
            F.max("depth").alias("deepest"),
            F.count("*").alias("stored_rows"),
        )
    )
    expected = (
        TaskGraph.read(meta)
        .closure()
        .select("parent", "child", F.col("depth").alias("true_depth"))
    )
    problem = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("true_depth").isNull(), "unfounded")
        .when(
            F.expr("stored_depth != true_depth OR deepest != true_depth"), "wrong_depth"
        )
        .when(F.col("stored_rows") > 1, "repeated")
    )
    return (
        expected.join(stored, ["parent", "child"], "full")
        .fillna({"stored_rows": 0})
        .select(
            "parent",
            "child",
            problem.alias("problem"),
            "true_depth",
            "stored_depth",
            "stored_rows",
        )
        .filter("problem IS NOT NULL")
    )


def compute_task_levels(graph: TaskGraph) -> DataFrame:
    """Return each task's topological level (``wave``) and that level's size; both are null if it can never start."""
    levels = _compute_topological_levels(graph)
    level_sizes = (
        levels.filter("wave IS NOT NULL")
        .groupBy("id_dag", "wave")
        .agg(F.count("*").alias("wave_size"))
    )
    with_sizes = lookup_join(levels, level_sizes, ["id_dag", "wave"], "left")
    return with_sizes.selectExpr("node AS id_dag_task", "id_dag", "wave", "wave_size")


def _compute_topological_levels(graph: TaskGraph) -> DataFrame:
    path_lengths = longest_path_into(graph.edges).withColumn("has_parent", F.lit(True))
    level = F.when(F.col("has_parent"), F.col("length").cast("int")).otherwise(0)
    return written(
        graph.nodes.join(path_lengths, "node", "left").select(
            "node", "id_dag", level.alias("wave")
        )
    )


def find_dependency_cycles(graph: TaskGraph) -> DataFrame:
    """Return the tasks that are part of a dependency cycle, labeled by strongly connected component."""
    components = strongly_connected_components(graph.edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("cycle_size")
    )
    return (
        lookup_join(components, component_sizes, "component")
        .join(graph.nodes, "node")
        .selectExpr(
            "node AS id_dag_task", "id_dag", "component AS cycle_id", "cycle_size"
        )
    )


def flag_redundant_edges(graph: TaskGraph) -> DataFrame:
    """Return the edges of all cycle-free DAGs, flagging those implied by a longer path.

    Only an edge that skips a topological level can have an indirect path, and the number of skipped levels bounds
    that path's length. This allows a depth-limited search from a few nodes instead of building the full closure.
    """
    levels = _compute_topological_levels(graph)
    cyclic_dags = levels.filter("wave IS NULL").select("id_dag").distinct()
    endpoints = {
        end: levels.selectExpr(f"node AS {end}", f"wave AS {end}_wave")
        for end in ("parent", "child")
    }
    edges = written(
        star_join(
            lookup_join(graph.edges.drop("created_at"), cyclic_dags, "id_dag", "anti"),
            endpoints,
        )
    )

    skipped_levels = F.col("child_wave") - F.col("parent_wave") - 1
    candidates = edges.filter(skipped_levels > 0)
    reachable = find_paths_from(
        edges, candidates.groupBy("parent").agg(F.max(skipped_levels).alias("radius"))
    )
    targets = candidates.select("child").distinct()
    last_hops = lookup_join(edges, targets, "child", "semi").selectExpr(
        "parent AS via", "child"
    )
    indirect_paths = skew_join(
        reachable.filter("depth > 0").selectExpr("parent", "child AS via"),
        last_hops,
        ["via"],
    )
    redundant = indirect_paths.select(
        "parent", "child", F.lit(True).alias("is_redundant")
    ).distinct()
    return (
        edges.join(redundant, ["parent", "child"], "left")
        .fillna({"is_redundant": False})
        .select("id_dag", "parent", "child", "is_redundant")
    )


def find_blocked_tasks(graph: TaskGraph) -> DataFrame:
    """Return the active tasks that depend, directly or transitively, on an inactive task."""
    downstream = find_paths_from(
        graph.edges,
        graph.nodes.filter("NOT active").select(F.col("node").alias("parent")),
    )
    blockers = downstream.groupBy(F.col("child").alias("node")).agg(
        F.count("*").alias("blocker_count"),
        F.min(F.struct("depth", "parent")).alias("nearest"),
    )
    return blockers.join(graph.nodes.filter("active"), "node").selectExpr(
        "node AS id_dag_task",
        "id_dag",
        "blocker_count",
        "int(nearest.depth) AS distance",
        "nearest.parent AS nearest_blocker",
    )


def find_dag_components(meta: Source) -> DataFrame:
    """Return each DAG's connected component (``family_id``), where DAGs are connected by shared tasks.

    Each task connects its DAGs to the one with the lowest id rather than pairwise, so a task shared by
    many DAGs adds no more edges than it has link rows.
    """
    dag_tasks = written(get_dag_nodes(meta).select("id_dag", "id_task").distinct())
    min_dags = dag_tasks.groupBy("id_task").agg(F.min("id_dag").alias("home"))
    edges = written(
        lookup_join(dag_tasks, min_dags, "id_task")
        .selectExpr("home AS parent", "id_dag AS child")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "id_dag")

    task_counts = min_dags.groupBy(F.col("home").alias("id_dag")).agg(
        F.count("*").alias("tasks")
    )
    dags = written(
        meta.read(META_DAG)
        .select(F.col("id").alias("id_dag"), "dag_id")
        .join(components, "id_dag", "left")
        .join(task_counts, "id_dag", "left")
        .selectExpr(
            "id_dag",
            "dag_id",
            "coalesce(component, id_dag) AS family_id",
            "coalesce(tasks, 0) AS tasks",
        )
    )
    component_sizes = dags.groupBy("family_id").agg(
        F.count("*").alias("family_dags"), F.sum("tasks").alias("family_tasks")
    )
    return lookup_join(dags, component_sizes, "family_id").select(
        "id_dag", "dag_id", "family_id", "family_dags", "family_tasks"
    )
