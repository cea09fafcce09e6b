"""Job metadata queries: which DAGs are active, their tasks, and their task dependencies.

Every function handles all DAGs in one query plan. A *node* is a DAG-task link whose DAG and task both exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import date_key
from starload.functions.schedules import (
    daily_start_minute,
    matches_start_date_format,
    start_date,
)
from starload.functions.time_of_day import quarter_hour
from starload.model import (
    META_CLOSURE,
    META_DAG,
    META_LINK,
    META_SCHEDULE,
    META_TASK,
    META_TEMPLATE,
)
from starload.operators.joins import lookup_join, star_join
from starload.scratch import written
from starload.sources.extracts import Source


def get_dag_nodes(meta: Source) -> DataFrame:
    """Return the links, active or not, whose DAG and task exist, with the columns of both."""
    dags = meta.read(META_DAG).select(F.col("id").alias("id_dag"), "dag_id")
    tasks = meta.read(META_TASK).selectExpr(
        "id AS id_task", "name AS task_name", "cmd", "id_template"
    )
    links = meta.read(META_LINK).select("id", "id_dag", "id_task", "task_conn")
    return star_join(links, {"id_dag": dags, "id_task": tasks})


def get_active_dags(meta: Source) -> DataFrame:
    """Return one row per schedule of each DAG that has a template and an active link.

    Only links determine whether a DAG is active; the schedule's own ``active`` flag is ignored.
    """
    active_dag_ids = meta.read(META_LINK).filter("active").select("id_dag").distinct()
    dags = meta.read(META_DAG).select(
        F.col("id").alias("id_dag"), "dag_id", "dag_start_date", "id_template"
    )
    schedules = meta.read(META_SCHEDULE).select(
        F.col("id").alias("id_schedule"),
        F.col("name").alias("schedule_name"),
        "id_dag",
        "execute_at",
    )
    scheduled_dags = lookup_join(
        schedules, dags.join(active_dag_ids, "id_dag", "semi"), "id_dag"
    )
    return lookup_join(
        scheduled_dags, _read_templates(meta, "template_src_dag"), "id_template"
    ).select(
        "id_schedule",
        "schedule_name",
        "id_dag",
        "dag_id",
        "dag_start_date",
        "template_src_dag",
        "execute_at",
        "nk",
    )


def get_dag_tasks(meta: Source, id_dag: int | None = None) -> DataFrame:
    """Return the nodes whose task has a template, with connection, command and template, optionally for one DAG."""
    nodes = (
        get_dag_nodes(meta)
        if id_dag is None
        else get_dag_nodes(meta).filter(F.col("id_dag") == id_dag)
    )
    return lookup_join(
        nodes, _read_templates(meta, "template_src_task"), "id_template"
    ).select(
        F.col("id").alias("id_dag_task"),
        "id_dag",
        "dag_id",
        "id_task",
        "task_name",
        "task_conn",
        "cmd",
        "template_src_task",
        "nk",
    )


def find_dag_anchors(nodes: DataFrame, closure: DataFrame) -> DataFrame:
    """Return each DAG's ``anchor``: its lowest node id that is the parent of a depth-0 closure row."""
    candidate_ids = (
        closure.filter("depth = 0").select(F.col("parent").alias("id")).distinct()
    )
    return (
        nodes.join(candidate_ids, "id", "semi")
        .groupBy("id_dag")
        .agg(F.min("id").alias("anchor"))
    )


def get_stored_dependencies(meta: Source) -> DataFrame:
    """Return the closure rows of nonzero depth between two nodes, with task names as ``parent`` and ``child``.

    ``id_dag`` and ``anchor`` come from the parent. ``routes`` counts the closure rows from that anchor
    to the child; it is null if there are none. Only stored rows are counted: the graph is not traversed.
    """
    nodes = written(get_dag_nodes(meta).select("id", "id_dag", "task_name"))
    closure = meta.read(META_CLOSURE).select("id", "parent", "child", "depth")
    anchors = written(find_dag_anchors(nodes, closure))
    anchor_paths = lookup_join(
        closure.select(F.col("parent").alias("anchor"), "child"),
        anchors,
        "anchor",
        "semi",
    )
    route_counts = anchor_paths.groupBy("anchor", "child").agg(
        F.count("*").alias("routes")
    )

    endpoint_lookups = {
        "parent": nodes.toDF("parent", "id_dag", "parent_name"),
        "child": nodes.select(
            F.col("id").alias("child"), F.col("task_name").alias("child_name")
        ),
    }
    anchored = lookup_join(
        star_join(closure.filter("depth != 0"), endpoint_lookups),
        anchors,
        "id_dag",
        "left",
    )
    return lookup_join(anchored, route_counts, ["anchor", "child"], "left").selectExpr(
        "id",
        "id_dag",
        "anchor",
        "parent_name AS parent",
        "child_name AS child",
        "depth",
        "routes",
    )


def get_dependency_edges(meta: Source, anchored: bool = True) -> DataFrame:
    """Return the dependency edges used in each DAG's definition.

    If ``anchored``, a dependency appears once per closure row from the DAG's anchor to its child, and is dropped
    if there is none; ``flag_lost_dependencies`` reports those. Otherwise every stored dependency appears once.
    """
    dependencies = get_stored_dependencies(meta)
    if anchored:
        dependencies = dependencies.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(True), F.col("routes").cast("int")))
        )
    return dependencies.select("id_dag", "anchor", "parent", "child")


def flag_lost_dependencies(meta: Source) -> DataFrame:
    """Return every stored dependency with a ``status`` showing whether anchored ``get_dependency_edges`` keeps it."""
    status = (
        F.when(F.col("anchor").isNull(), "no_anchor")
        .when(F.col("routes").isNull(), "lost")
        .otherwise("kept")
    )
    return get_stored_dependencies(meta).select(
        "id", "id_dag", "parent", "child", "depth", status.alias("status")
    )


def parse_dag_start_dates(meta: Source) -> DataFrame:
    """Parse each DAG's start date into a date and a date key, with a ``status`` that explains any parse failure."""
    raw_date = F.col("dag_start_date")
    parsed_date = F.col("start_date")
    status = (
        F.when(parsed_date.isNotNull(), "ok")
        .when(matches_start_date_format(raw_date), "no_such_day")
        .otherwise("malformed")
    )
    return (
        meta.read(META_DAG)
        .withColumn("start_date", start_date(raw_date))
        .select(
            "dag_id",
            parsed_date,
            date_key(parsed_date).alias("id_dim_date"),
            status.alias("status"),
        )
    )


def compute_connection_load(meta: Source) -> DataFrame:
    """Count the tasks that active daily schedules start on each connection in each quarter hour.

    Schedules and links are pre-aggregated per DAG before the join, so a DAG with many of both does not
    cause a row explosion.
    """
    schedule_counts = (
        meta.read(META_SCHEDULE)
        .filter("active")
        .groupBy(
            "id_dag",
            quarter_hour(daily_start_minute(F.col("execute_at"))).alias("quarterhour"),
        )
        .agg(F.count("*").alias("schedules"))
        .dropna()
        .join(meta.read(META_DAG).select(F.col("id").alias("id_dag")), "id_dag", "semi")
    )
    link_counts = (
        meta.read(META_LINK)
        .filter("active")
        .groupBy("id_dag", "task_conn")
        .agg(F.count("*").alias("links"))
    )
    return (
        lookup_join(link_counts, schedule_counts, "id_dag")
        .groupBy("task_conn", "quarterhour")
        .agg(
            F.sum(F.col("links") * F.col("schedules")).alias("task_starts"),
            F.sum("schedules").alias("schedule_count"),
            F.count("*").alias("dag_count"),
        )
    )


def _read_templates(meta: Source, template_col: str) -> DataFrame:
    return meta.read(META_TEMPLATE).selectExpr(
        "id AS id_template", f"template_src AS {template_col}", "nk"
    )
