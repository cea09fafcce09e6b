"""Queries that maintain the job metadata and generate DAG definitions from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.model import (
    META_CLOSURE,
    META_DAG,
    META_LINK,
    META_SCHEDULE,
    META_TASK,
    META_TEMPLATE,
)
from starload.operators.joins import lookup_join
from starload.plans import dags, generator, metadata
from starload.queries.common import QUARTER_HOUR_SQL, SECOND_LOAD, create_sandbox
from starload.scratch import new_scratch_path
from starload.session import union_all
from starload.sources.extracts import Extracts

NODES_SQL = """
nodes AS (
    SELECT l.*, d.dag_id, t.name AS task_name, t.cmd, t.id_template
    FROM meta_dag_task l JOIN meta_dag d ON d.id = l.id_dag JOIN meta_task t ON t.id = l.id_task
)"""

_ANCHORS_SQL = f"""{NODES_SQL},
anchors AS (
    SELECT id_dag, min(id) AS anchor FROM nodes
    WHERE id IN (SELECT parent FROM meta_seq_dag_task WHERE depth = 0) GROUP BY id_dag
)"""

_STORED_SQL = f"""{_ANCHORS_SQL},
stored AS (
    SELECT e.id, p.id_dag, anchor, p.task_name AS parent, c.task_name AS child, e.depth,
        (SELECT count(*) FROM meta_seq_dag_task r WHERE r.parent = anchor AND r.child = e.child) AS routes
    FROM meta_seq_dag_task e JOIN nodes p ON p.id = e.parent JOIN nodes c ON c.id = e.child
    LEFT JOIN anchors ON anchors.id_dag = p.id_dag
    WHERE e.depth != 0
),
anchored AS (SELECT *, unnest(range(routes)) AS copy FROM stored)"""


def load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master feed and return all templates, DAGs, tasks and schedules."""
    source, warehouse = create_sandbox(spark, data_dir)
    metadata.load_metadata(source, warehouse, SECOND_LOAD)
    dag_names = warehouse.read(META_DAG).select(F.col("id").alias("id_dag"), "dag_id")
    schedules = lookup_join(warehouse.read(META_SCHEDULE), dag_names, "id_dag", "left")
    entities = (
        ("template", warehouse.read(META_TEMPLATE), "nk", "template_src", "type"),
        ("dag", warehouse.read(META_DAG), "dag_id", "dag_start_date", "NULL"),
        ("task", warehouse.read(META_TASK), "name", "cmd", "NULL"),
        ("schedule", schedules, "name", "execute_at", "dag_id"),
    )
    return union_all(
        df.selectExpr(
            f"'{entity}' AS entity",
            f"{key} AS nk",
            f"{body} AS body",
            f"{detail} AS detail",
            "created_by",
        )
        for entity, df, key, body, detail in entities
    )


LOADED_METADATA_SQL = """
WITH fed AS (
    SELECT entity, seq, IF(entity = 'dag', dag_id, name) AS key, dag_id, template_src, created_by,
        CASE entity WHEN 'template' THEN type WHEN 'dag' THEN dag_start_date WHEN 'task' THEN cmd
            WHEN 'schedule' THEN execute_at END AS required,
        IF(entity = 'task', 1025, 255) AS longest
    FROM master_feed
),
valid AS (
    SELECT * REPLACE (key[:255] AS key, required[:longest] AS required) FROM fed
    WHERE length(rtrim(key, ' ')) <= 255 AND length(rtrim(required, ' ')) <= longest
),
history(entity, nk, body, detail, created_by, seq) AS (
    SELECT 'template', nk, template_src, type, created_by, NULL::BIGINT FROM meta_template
    UNION ALL SELECT 'dag', dag_id, dag_start_date, NULL, created_by, NULL FROM meta_dag
    UNION ALL SELECT 'task', name, cmd, NULL, created_by, NULL FROM meta_task
    UNION ALL
    SELECT 'schedule', name, execute_at, dag_id, s.created_by, NULL
    FROM meta_schedule s LEFT JOIN meta_dag d ON d.id = s.id_dag
    UNION ALL
    SELECT entity, key, IF(entity = 'template', template_src, required),
        CASE entity WHEN 'template' THEN required WHEN 'schedule' THEN dag_id END, created_by, seq
    FROM valid
    WHERE entity != 'schedule'
        OR dag_id IN (SELECT dag_id FROM meta_dag UNION SELECT key FROM valid WHERE entity = 'dag')
)
SELECT entity, nk,
    IF(entity IN ('dag', 'task'), first(body ORDER BY seq NULLS FIRST), last(body ORDER BY seq NULLS FIRST)) AS body,
    last(detail ORDER BY seq NULLS FIRST) AS detail, last(created_by ORDER BY seq NULLS FIRST) AS created_by
FROM history GROUP BY entity, nk
"""


def load_all_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full metadata load, from templates to dependencies, and return a per-table report."""
    return metadata.load_all_metadata(*create_sandbox(spark, data_dir), SECOND_LOAD)


def assign_default_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the default templates to all DAGs and tasks, and return their old and new template IDs."""
    source, warehouse = create_sandbox(spark, data_dir)
    metadata.assign_default_templates(warehouse)
    return union_all(
        source.read(spec)
        .select("id", F.col("id_template").alias("old_id_template"))
        .join(warehouse.read(spec), "id")
        .select(
            F.lit(spec.short_name).alias("entity"),
            "id",
            "old_id_template",
            "id_template",
        )
        for spec in (META_DAG, META_TASK)
    )


DEFAULT_TEMPLATES_SQL = """
SELECT 'dag' AS entity, id, id_template AS old_id_template,
    (SELECT id FROM meta_template WHERE nk = 'plain_flow') AS id_template
FROM meta_dag
UNION ALL
SELECT 'task', id, id_template, (SELECT id FROM meta_template WHERE nk = 'call_routine') FROM meta_task
"""


def link_dag_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the DAG-task links requested in the feed and return the link table."""
    source, warehouse = create_sandbox(spark, data_dir)
    metadata.link_dag_tasks(source, warehouse, SECOND_LOAD)
    links = warehouse.table(META_LINK).tracked()
    return links.select(
        "nk",
        "id",
        "id_dag",
        "id_task",
        "task_conn",
        "config",
        "active",
        "created_by",
        "action",
    )


REQUESTED_LINKS_SQL = """
WITH pairs AS (
    SELECT concat_ws('.', d.id, t.id) AS nk, d.id AS id_dag, t.id AS id_task, min(seq) AS first_seq,
        last(task_conn ORDER BY seq) AS task_conn, last(r.created_by ORDER BY seq) AS created_by
    FROM (SELECT *, unnest(task_names) AS task_name FROM master_feed WHERE entity = 'link') r
    JOIN meta_dag d USING (dag_id) JOIN meta_task t ON t.name = task_name
    GROUP BY d.id, t.id
),
named(id) AS (SELECT unnest([parent, child]) FROM meta_seq_dag_task),
taken AS (SELECT id FROM meta_dag_task UNION ALL SELECT id FROM named WHERE id < 1::BIGINT << 62)
SELECT nk, id, id_dag, id_task, task_conn, config, active, created_by, 'kept' AS action
FROM meta_dag_task ANTI JOIN pairs USING (nk)
UNION ALL
SELECT nk, id, p.id_dag, p.id_task, p.task_conn, config, active, p.created_by, 'updated'
FROM meta_dag_task JOIN pairs p USING (nk)
UNION ALL
SELECT nk, (SELECT coalesce(max(id), 0) FROM taken) + row_number() OVER (ORDER BY first_seq, id_dag, id_task),
    id_dag, id_task, task_conn, NULL, true, created_by, 'inserted'
FROM pairs ANTI JOIN meta_dag_task USING (nk)
"""


def closure_self_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a depth-0 self-referencing row for every task of every DAG and return the closure table."""
    _, warehouse = create_sandbox(spark, data_dir)
    metadata.add_closure_self_rows(warehouse, SECOND_LOAD)
    return (
        warehouse.table(META_CLOSURE)
        .tracked()
        .select("nk", "parent", "child", "depth", "action")
    )


def closure_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each requested sink task depend on the other tasks in its DAG and return the closure table."""
    source, warehouse = create_sandbox(spark, data_dir)
    metadata.add_fan_in(source, warehouse, SECOND_LOAD)
    return (
        warehouse.table(META_CLOSURE)
        .tracked()
        .select("nk", "parent", "child", "depth", "action")
    )


_UPSERTED_CLOSURE_SQL = """
SELECT nk, coalesce(new.parent, old.parent) AS parent, coalesce(new.child, old.child) AS child,
    coalesce(old.depth, new.depth) AS depth,
    CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.parent IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM meta_seq_dag_task old FULL JOIN incoming new USING (nk)"""

CLOSURE_WITH_SELF_ROWS_SQL = f"""
WITH {NODES_SQL},
incoming AS (
    SELECT concat_ws('.', id_dag, id_task, id_task) AS nk, min(id) AS parent, min(id) AS child, 0 AS depth
    FROM nodes GROUP BY id_dag, id_task
)
{_UPSERTED_CLOSURE_SQL}
"""

CLOSURE_WITH_FAN_IN_SQL = f"""
WITH {NODES_SQL},
rooted AS (SELECT * FROM nodes WHERE id IN (SELECT parent FROM meta_seq_dag_task WHERE depth = 0 AND parent = child)),
incoming AS (
    SELECT concat_ws('.', id_dag, other.id, sink.id) AS nk, other.id AS parent, sink.id AS child, 1 AS depth
    FROM rooted sink JOIN rooted other USING (id_dag)
    WHERE other.id != sink.id
        AND EXISTS (SELECT 1 FROM master_feed WHERE entity = 'link' AND dag_id = sink.dag_id AND name = sink.task_name)
)
{_UPSERTED_CLOSURE_SQL}
"""


def closure_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DAG's anchor, the node from which its dependencies are resolved."""
    source = Extracts(spark, data_dir)
    return dags.find_dag_anchors(dags.get_dag_nodes(source), source.read(META_CLOSURE))


DAG_ANCHORS_SQL = f"WITH {_ANCHORS_SQL} SELECT * FROM anchors"


def active_dags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active DAGs to generate, one row per schedule."""
    return dags.get_active_dags(Extracts(spark, data_dir)).drop("id_schedule")


ACTIVE_DAGS_SQL = """
SELECT schedule.name AS schedule_name, id_dag, dag_id, dag_start_date, template_src AS template_src_dag, execute_at, nk
FROM meta_schedule schedule
JOIN meta_dag ON meta_dag.id = id_dag
JOIN meta_template ON meta_template.id = id_template
WHERE id_dag IN (SELECT id_dag FROM meta_dag_task WHERE active)
"""


def dag_tasks(
    spark: SparkSession, data_dir: str, id_dag: int | None = None
) -> DataFrame:
    """Return DAG tasks with their connection, command and template, optionally filtered to one DAG."""
    return dags.get_dag_tasks(Extracts(spark, data_dir), id_dag).drop("dag_id")


DAG_TASKS_SQL = f"""
WITH {NODES_SQL}
SELECT nodes.id AS id_dag_task, id_dag, id_task, task_name, task_conn, cmd, template_src AS template_src_task,
    meta_template.nk
FROM nodes JOIN meta_template ON meta_template.id = id_template
"""


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DAG's dependency edges by task name, resolved from its anchor node."""
    return dags.get_dependency_edges(Extracts(spark, data_dir))


ANCHORED_DEPENDENCIES_SQL = (
    f"WITH {_STORED_SQL} SELECT id_dag, anchor, parent, child FROM anchored"
)


def lost_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored dependency, flagging those that cannot be resolved from the DAG's anchor node."""
    return dags.flag_lost_dependencies(Extracts(spark, data_dir))


LOST_DEPENDENCIES_SQL = f"""
WITH {_STORED_SQL}
SELECT id, id_dag, parent, child, depth,
    CASE WHEN anchor IS NULL THEN 'no_anchor' WHEN routes > 0 THEN 'kept' ELSE 'lost' END AS status
FROM stored
"""


def dag_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest and return each schedule with its DAG's tasks and dependencies as newline-delimited text."""
    text_cols = {
        "tasks": F.array_join("tasks.task_name", "\n"),
        "dependencies": F.array_join("dependencies", "\n"),
    }
    return (
        generator.write_manifest(*create_sandbox(spark, data_dir))
        .withColumns(text_cols)
        .select("*", F.inline("schedules"))
        .select(
            "schedule_name", "dag_id", "start_date", "schedule_interval", *text_cols
        )
    )


DAG_MANIFEST_SQL = f"""
WITH {_STORED_SQL},
task_lists AS (
    SELECT id_dag, string_agg(task_name, chr(10) ORDER BY task_name) AS tasks
    FROM nodes WHERE id_template IN (SELECT id FROM meta_template) GROUP BY id_dag
),
dependency_lists AS (
    SELECT id_dag, string_agg(line, chr(10) ORDER BY line) AS dependencies
    FROM (SELECT id_dag, parent || ' >> ' || child AS line FROM anchored) GROUP BY id_dag
)
SELECT schedule_name, dag_id, dag_start_date AS start_date, execute_at AS schedule_interval,
    coalesce(tasks, '') AS tasks, coalesce(dependencies, '') AS dependencies
FROM ({ACTIVE_DAGS_SQL}) LEFT JOIN task_lists USING (id_dag) LEFT JOIN dependency_lists USING (id_dag)
"""


def render_task_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the source code of every task in every DAG."""
    return generator.render_tasks(Extracts(spark, data_dir)).select(
        "id_dag_task", "dag_id", "source"
    )


def generate_dag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a definition file for every active, scheduled DAG to a new directory and list the files."""
    output_dir = new_scratch_path(spark, "dags")
    return generator.generate_dag_files(Extracts(spark, data_dir), output_dir)


def regenerate_dag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DAG files, load the feed's templates and schedules, regenerate in place, and return the diff."""
    source, warehouse = create_sandbox(spark, data_dir)
    output_dir = new_scratch_path(spark, "dags")
    deployed_files = generator.generate_dag_files(warehouse, output_dir)
    metadata.load_templates_and_schedules(source, warehouse, SECOND_LOAD)
    return generator.diff_generated_files(
        deployed_files, generator.generate_dag_files(warehouse, output_dir)
    )


def dag_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each DAG's start date string, yielding a null date if it is invalid."""
    return dags.parse_dag_start_dates(Extracts(spark, data_dir))


DAG_START_DATES_SQL = r"""
SELECT dag_id, IF(well_formed, try(make_date(part[1]::INT, part[2]::INT, part[3]::INT)), NULL) AS start_date,
    strftime(start_date, '%Y%m%d')::INT AS id_dim_date,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN start_date IS NULL THEN 'no_such_day' ELSE 'ok' END AS status
FROM (
    SELECT dag_id, regexp_full_match(dag_start_date, '\([1-9]\d{3}(, *\d\d?){2}\)') AS well_formed,
        regexp_extract_all(dag_start_date, '\d+') AS part
    FROM meta_dag
)
"""


def schedule_connection_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks triggered by daily schedules per connection and 15-minute interval."""
    return dags.compute_connection_load(Extracts(spark, data_dir))


CONNECTION_LOAD_SQL = f"""
WITH split AS (
    SELECT *, regexp_split_to_array(trim(execute_at, ' '), ' +') AS field FROM meta_schedule
    WHERE active AND id_dag IN (SELECT id FROM meta_dag)
),
daily AS (
    SELECT id, id_dag, TRY_CAST(field[1] AS INT) AS minute, TRY_CAST(field[2] AS INT) AS hour FROM split
    WHERE field[3:] = ['*', '*', '*'] AND regexp_full_match(field[1] || ' ' || field[2], '[0-9][0-9]? [0-9][0-9]?')
),
starts AS (
    SELECT *, TIMESTAMP '2000-01-03' + to_minutes(hour * 60 + minute) AS sold FROM daily WHERE minute < 60 AND hour < 24
)
SELECT task_conn, {QUARTER_HOUR_SQL} AS quarterhour, count(*) AS task_starts,
    count(DISTINCT starts.id) AS schedule_count, count(DISTINCT id_dag) AS dag_count
FROM starts JOIN meta_dag_task USING (id_dag) WHERE active GROUP BY ALL
"""
