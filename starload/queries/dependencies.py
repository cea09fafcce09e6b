"""Queries over the task dependency graphs of the DAGs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starload.model import REMOVAL_FEED
from starload.plans import dependencies
from starload.plans.dependencies import TaskGraph
from starload.queries.common import create_sandbox
from starload.queries.metadata import NODES_SQL
from starload.sources.extracts import Extracts

_GRAPH_SQL = """
nodes AS (SELECT id, id_dag, active FROM meta_dag_task WHERE id_dag IS NOT NULL),
edges AS (
    SELECT p.id_dag, parent, child,
        bool_or(created_at IS NULL OR created_at < TIMESTAMPTZ '2009-01-01 00:00:00+00') AS is_old
    FROM meta_seq_dag_task JOIN nodes p ON p.id = parent JOIN nodes c ON c.id = child
    WHERE depth = 1 AND p.id_dag = c.id_dag GROUP BY ALL
)"""


def _breadth_first_sql(name: str, usable: str = "true") -> str:
    return f"""
    {name}(id_dag, parent, child, depth) USING KEY (parent, child) AS (
        SELECT id_dag, id, id, 0::BIGINT FROM nodes
        UNION ALL
        SELECT DISTINCT p.id_dag, p.parent, e.child, p.depth + 1 FROM {name} p JOIN edges e ON e.parent = p.child
        WHERE {usable}
            AND NOT EXISTS (SELECT 1 FROM recurring.{name} seen WHERE seen.parent = p.parent AND seen.child = e.child)
    )"""


_PATHS_SQL = f"""RECURSIVE {_GRAPH_SQL}, {_breadth_first_sql("paths")},
on_cycle AS (
    SELECT DISTINCT e.id_dag, e.parent AS id FROM edges e JOIN paths p ON p.parent = e.child AND p.child = e.parent
)"""


def _read_task_graph(spark: SparkSession, data_dir: str) -> TaskGraph:
    return TaskGraph.read(Extracts(spark, data_dir))


def closure_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the transitive closure of every DAG from its direct edges."""
    source, warehouse = create_sandbox(spark, data_dir)
    return dependencies.build_closure(TaskGraph.read(source), warehouse)


FULL_CLOSURE_SQL = f"WITH {_PATHS_SQL} SELECT * FROM paths"


def closure_add_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure as of the end of 2008, add later edges incrementally, and return the changed pairs."""
    source, warehouse = create_sandbox(spark, data_dir)
    initial_graph, additions = TaskGraph.read(source).split_at(
        datetime(2009, 1, 1, tzinfo=UTC)
    )
    dependencies.build_closure(initial_graph, warehouse)
    return dependencies.extend_closure(additions, warehouse)


SHORTENED_PAIRS_SQL = f"""
WITH {_PATHS_SQL}, {_breadth_first_sql("old_paths", usable="is_old")}
SELECT new.id_dag, parent, child, old.depth AS old_depth, new.depth
FROM paths new LEFT JOIN old_paths old USING (parent, child) WHERE new.depth IS DISTINCT FROM old.depth
"""


def closure_remove_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure, apply the edge removal feed, and return the pairs now unreachable or at a greater depth."""
    source, warehouse = create_sandbox(spark, data_dir)
    dependencies.build_closure(TaskGraph.read(source), warehouse)
    return dependencies.shrink_closure(source.read(REMOVAL_FEED), warehouse)


_IS_KEPT_SQL = "NOT EXISTS (SELECT 1 FROM removal_feed r WHERE r.parent = e.parent AND r.child = e.child)"

LENGTHENED_PAIRS_SQL = f"""
WITH {_PATHS_SQL}, {_breadth_first_sql("new_paths", usable=_IS_KEPT_SQL)}
SELECT old.id_dag, parent, child, old.depth AS old_depth, new.depth
FROM paths old LEFT JOIN new_paths new USING (parent, child) WHERE new.depth IS DISTINCT FROM old.depth
"""


def closure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, spurious, wrong-depth and duplicate pairs in the manually maintained closure table."""
    return dependencies.audit_closure(Extracts(spark, data_dir))


CLOSURE_PROBLEMS_SQL = f"""
WITH {_PATHS_SQL},
stored AS (SELECT parent, child, list(depth) AS depths FROM meta_seq_dag_task GROUP BY ALL)
SELECT parent, child,
    CASE WHEN depths IS NULL THEN 'missing' WHEN depth IS NULL THEN 'unfounded'
        WHEN list_distinct(depths) != [depth] THEN 'wrong_depth' WHEN len(depths) > 1 THEN 'repeated' END AS problem,
    depth AS true_depth, list_min(depths) AS stored_depth, coalesce(len(depths), 0) AS stored_rows
FROM paths FULL JOIN stored USING (parent, child) WHERE problem IS NOT NULL
"""


def task_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each DAG's tasks to topological levels; tasks on the same level can run in parallel."""
    return dependencies.compute_task_levels(_read_task_graph(spark, data_dir))


TASK_WAVES_SQL = f"""
WITH {_PATHS_SQL},
stuck AS (SELECT child AS id FROM paths WHERE parent IN (SELECT id FROM on_cycle)),
walks(id, length) AS (
    SELECT id, 0 FROM nodes ANTI JOIN stuck USING (id)
    UNION
    SELECT child, length + 1 FROM walks JOIN edges ON parent = id WHERE child NOT IN (SELECT id FROM stuck)
)
SELECT id AS id_dag_task, id_dag, wave, nullif(count(wave) OVER (PARTITION BY id_dag, wave), 0) AS wave_size
FROM nodes LEFT JOIN (SELECT id, max(length) AS wave FROM walks GROUP BY id) USING (id)
"""


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks with circular dependencies, grouped by strongly connected component."""
    return dependencies.find_dependency_cycles(_read_task_graph(spark, data_dir))


DEPENDENCY_CYCLES_SQL = f"""
WITH {_PATHS_SQL}
SELECT id AS id_dag_task, on_cycle.id_dag, min(there.child) AS cycle_id, count(*) AS cycle_size
FROM on_cycle JOIN paths there ON there.parent = id JOIN paths back ON back.parent = there.child AND back.child = id
GROUP BY ALL
"""


def redundant_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct edges of all cycle-free DAGs, flagging those implied by a longer path."""
    return dependencies.flag_redundant_edges(_read_task_graph(spark, data_dir))


REDUNDANT_EDGES_SQL = f"""
WITH {_PATHS_SQL}
SELECT id_dag, parent, child,
    EXISTS (
        SELECT 1 FROM edges step JOIN paths rest ON rest.parent = step.child
        WHERE step.parent = e.parent AND rest.child = e.child AND rest.depth > 0
    ) AS is_redundant
FROM edges e ANTI JOIN on_cycle USING (id_dag)
"""


def blocked_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active tasks that are downstream of an inactive task."""
    return dependencies.find_blocked_tasks(_read_task_graph(spark, data_dir))


BLOCKED_TASKS_SQL = f"""
WITH {_PATHS_SQL}
SELECT child AS id_dag_task, paths.id_dag, count(*) AS blocker_count, min(depth)::INT AS distance,
    first(parent ORDER BY depth, parent) AS nearest_blocker
FROM paths JOIN nodes blocker ON blocker.id = parent JOIN nodes task ON task.id = child
WHERE task.active AND NOT blocker.active GROUP BY ALL
"""


def dag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group DAGs into connected components, where two DAGs are connected if they share a task."""
    return dependencies.find_dag_components(Extracts(spark, data_dir))


DAG_FAMILIES_SQL = f"""
WITH RECURSIVE {NODES_SQL},
families(id_dag, family_id) USING KEY (id_dag) AS (
    SELECT id, id FROM meta_dag
    UNION ALL
    SELECT there.id_dag, min(f.family_id)
    FROM families f JOIN nodes here USING (id_dag) JOIN nodes there ON there.id_task = here.id_task
    JOIN recurring.families known ON known.id_dag = there.id_dag
    WHERE f.family_id < known.family_id GROUP BY there.id_dag
),
sizes AS (
    SELECT family_id, count(DISTINCT id_dag) AS family_dags, count(DISTINCT id_task) AS family_tasks
    FROM families LEFT JOIN nodes USING (id_dag) GROUP BY family_id
)
SELECT id_dag, dag_id, family_id, family_dags, family_tasks
FROM families JOIN meta_dag ON id = id_dag JOIN sizes USING (family_id)
"""
