"""Load the job metadata: templates, DAGs, tasks, schedules, links and closure rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import composite_key
from starload.model import (
    FOREIGN_KEYS,
    MASTER_FEED,
    META_CLOSURE,
    META_DAG,
    META_LINK,
    META_SCHEDULE,
    META_TABLES,
    META_TASK,
    META_TEMPLATE,
)
from starload.operators.constraints import reject_where, validate_rows
from starload.operators.joins import skew_join, lookup_join, star_join
from starload.operators.upsert import (
    LOAD_USER,
    MIN_PLACEHOLDER_ID,
    collapse_changes,
    highest_id,
    fetch_scalar_literal,
)
from starload.plans.dags import get_dag_nodes
from starload.plans.loading import apply_log, write_upsert
from starload.scratch import discarding_work_tables, written
from starload.session import side_by_side, union_all
from starload.sources.extracts import Source
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse
from starload.specs import TableSpec

# Default template names for DAGs and tasks.
DAG_TEMPLATE = "plain_flow"
TASK_TEMPLATE = "call_routine"


def load_all_metadata(
    feeds: Source, warehouse: Warehouse, load_time: datetime, run_id: str | None = None
) -> DataFrame:
    """Run all metadata load steps in order, so that the DAGs described by the feed are ready to generate.

    Returns one row per table, with the number of rows ``inserted`` at this load time and the total row count.
    """
    load_metadata(feeds, warehouse, load_time, run_id=run_id)
    link_dag_tasks(feeds, warehouse, load_time, run_id)
    add_closure_self_rows(warehouse, load_time, run_id)
    add_fan_in(feeds, warehouse, load_time, run_id)
    counts = (
        F.count_if(F.col("created_at") == F.lit(load_time)).alias("inserted"),
        F.count("*").alias("rows_after"),
    )
    return union_all(
        warehouse.read(spec).agg(F.lit(spec.short_name).alias("table_name"), *counts)
        for spec in META_TABLES
    )


def load_metadata(
    feeds: Source,
    warehouse: Warehouse,
    load_time: datetime,
    dag_template: str = DAG_TEMPLATE,
    task_template: str = TASK_TEMPLATE,
    run_id: str | None = None,
) -> None:
    """Upsert templates, then DAGs and tasks, then schedules from the master feed.

    A DAG's start date and a task's command keep their first value. All DAGs and tasks, including existing
    ones, are assigned the given templates. A new DAG or task never gets an id that an existing link or
    schedule already references, so it cannot inherit a dangling reference.
    """
    run = Run("load_metadata", load_time, run_id)
    feed = feeds.read(MASTER_FEED)

    templates = _select_entity_rows(
        feed, "template", F.col("name").alias("nk"), "type", "template_src"
    )
    apply_log(
        warehouse,
        META_TEMPLATE,
        validate_rows(templates, META_TEMPLATE, ["nk", "type"]),
        run,
    )

    def load_with_template(
        spec: TableSpec, columns: list[str], template_id: Column
    ) -> None:
        rows = validate_rows(
            _select_entity_rows(feed, spec.short_name, *columns), spec, columns
        )
        max_referenced_id = _get_max_referenced_id(warehouse, spec)
        apply_log(
            warehouse,
            spec,
            rows,
            run,
            set_on_all={"id_template": template_id},
            ids_after=max_referenced_id,
        )

    side_by_side(
        warehouse.spark,
        [
            partial(
                load_with_template,
                META_DAG,
                ["dag_id", "dag_start_date"],
                _get_template_id(warehouse, dag_template),
            ),
            partial(
                load_with_template,
                META_TASK,
                ["name", "cmd"],
                _get_template_id(warehouse, task_template),
            ),
        ],
    )

    schedules = _select_entity_rows(
        feed, "schedule", "name", "dag_id", "execute_at"
    ).distinct()
    schedules = lookup_join(
        validate_rows(schedules, META_SCHEDULE, ["name", "execute_at"]),
        _read_dag_ids(warehouse),
        "dag_id",
        "left",
    )
    apply_log(
        warehouse,
        META_SCHEDULE,
        reject_where(schedules, F.col("id_dag").isNull(), "unknown_dag"),
        run,
    )


def load_templates_and_schedules(
    feeds: Source, warehouse: Warehouse, load_time: datetime, run_id: str | None = None
) -> None:
    """Upsert only templates and schedules, to roll them out to DAGs that are already deployed.

    DAGs and tasks keep their template assignments. String lengths are not validated.
    """
    run = Run("load_templates_and_schedules", load_time, run_id)
    feed = feeds.read(MASTER_FEED)
    templates = _select_entity_rows(
        feed, "template", F.col("name").alias("nk"), "type", "template_src"
    )
    templates = templates.withColumn(
        "reason", F.expr("IF(nk IS NULL OR type IS NULL, 'null_value', NULL)")
    )
    schedules = _select_entity_rows(
        feed, "schedule", "name", "dag_id", "execute_at"
    ).distinct()
    schedules = schedules.withColumn(
        "reason", F.expr("IF(name IS NULL OR execute_at IS NULL, 'null_value', NULL)")
    )
    schedules = lookup_join(schedules, _read_dag_ids(warehouse), "dag_id", "left")
    schedules = reject_where(schedules, F.col("id_dag").isNull(), "unknown_dag")
    max_referenced_id = _get_max_referenced_id(warehouse, META_TEMPLATE)
    side_by_side(
        warehouse.spark,
        [
            partial(
                apply_log,
                warehouse,
                META_TEMPLATE,
                templates,
                run,
                ids_after=max_referenced_id,
            ),
            partial(apply_log, warehouse, META_SCHEDULE, schedules, run),
        ],
    )


def assign_default_templates(
    warehouse: Warehouse,
    dag_template: str = DAG_TEMPLATE,
    task_template: str = TASK_TEMPLATE,
) -> None:
    """Assign one template to all DAGs and another to all tasks. An unknown name sets the template id to null."""

    def assign_template(spec: TableSpec, template_id: Column) -> None:
        table = warehouse.table(spec)
        table.replace(
            table.tracked().withColumns(
                {"id_template": template_id, "action": F.lit("updated")}
            )
        ).commit()

    template_ids = {
        META_DAG: _get_template_id(warehouse, dag_template),
        META_TASK: _get_template_id(warehouse, task_template),
    }
    side_by_side(
        warehouse.spark,
        [
            partial(assign_template, spec, template_id)
            for spec, template_id in template_ids.items()
        ],
    )


def link_dag_tasks(
    feeds: Source, warehouse: Warehouse, load_time: datetime, run_id: str | None = None
) -> None:
    """Upsert a link for every known task that a ``link`` request in the master feed lists for a known DAG.

    A new link never gets an id that a closure row already references, so it cannot inherit a dangling dependency.
    """
    requests = _select_entity_rows(
        feeds.read(MASTER_FEED), "link", "dag_id", "task_conn", "task_names"
    ).distinct()
    requested_tasks = requests.withColumn("name", F.explode("task_names")).drop(
        "task_names"
    )
    dag_tasks = star_join(
        requested_tasks,
        {"dag_id": _read_dag_ids(warehouse), "name": _read_task_ids(warehouse)},
    )
    links = collapse_changes(
        dag_tasks.withColumn("nk", composite_key(F.col("id_dag"), F.col("id_task"))),
        META_LINK,
    )
    run = Run("link_dag_tasks", load_time, run_id)
    max_referenced_id = _get_max_referenced_id(warehouse, META_LINK)
    _upsert(
        warehouse,
        META_LINK,
        links,
        run,
        ["first_seq", "id_dag", "id_task"],
        max_referenced_id,
    )


def add_closure_self_rows(
    warehouse: Warehouse, load_time: datetime, run_id: str | None = None
) -> None:
    """Upsert the depth-0 closure row for every task of every DAG. For duplicate links, the lowest id is used."""
    links = (
        get_dag_nodes(warehouse)
        .groupBy("id_dag", "id_task")
        .agg(F.min("id").alias("parent"))
    )
    rows = links.select(
        composite_key(F.col("id_dag"), F.col("id_task"), F.col("id_task")).alias("nk"),
        "parent",
        F.col("parent").alias("child"),
        F.lit(LOAD_USER).alias("created_by"),
    )
    _upsert(
        warehouse,
        META_CLOSURE,
        rows,
        Run("add_self_rows", load_time, run_id),
        ["parent"],
    )


@discarding_work_tables()
def add_fan_in(
    feeds: Source, warehouse: Warehouse, load_time: datetime, run_id: str | None = None
) -> None:
    """Make the final task named in a ``link`` request depend on all other tasks of the same DAG.

    Only links with a depth-0 closure row are included. Cycles are not detected.
    """
    self_rows = (
        warehouse.read(META_CLOSURE)
        .filter("depth = 0 AND parent = child")
        .select(F.col("parent").alias("id"))
    )
    nodes = written(
        get_dag_nodes(warehouse)
        .select("id", "id_dag", "id_task")
        .join(self_rows.distinct(), "id", "semi")
    )

    requests = (
        _select_entity_rows(feeds.read(MASTER_FEED), "link", "dag_id", "name")
        .select("dag_id", "name")
        .distinct()
    )
    final_tasks = star_join(
        requests,
        {"dag_id": _read_dag_ids(warehouse), "name": _read_task_ids(warehouse)},
    )
    final_nodes = lookup_join(
        nodes,
        written(final_tasks.select("id_dag", "id_task")),
        ["id_dag", "id_task"],
        "semi",
    )

    parents = nodes.selectExpr("id_dag", "id AS parent")
    children = final_nodes.selectExpr("id_dag", "id AS child")
    edges = skew_join(parents, children, ["id_dag"])
    rows = edges.filter("parent != child").select(
        composite_key(F.col("id_dag"), F.col("parent"), F.col("child")).alias("nk"),
        "parent",
        "child",
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(LOAD_USER).alias("created_by"),
    )
    _upsert(
        warehouse,
        META_CLOSURE,
        rows,
        Run("add_fan_in", load_time, run_id),
        ["child", "parent"],
    )


@discarding_work_tables()
def _upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    changes: DataFrame,
    run: Run,
    id_order: list[str],
    ids_after: int = 0,
) -> None:
    table = warehouse.table(spec)
    if not table.has_finished(run):
        write_upsert(
            table, written(changes), run, id_order, ids_after=ids_after
        ).commit(run)


def _select_entity_rows(
    master_feed: DataFrame, entity: str, *columns: Column | str
) -> DataFrame:
    return master_feed.filter(F.col("entity") == entity).select(
        "seq", *columns, "created_by"
    )


def _get_max_referenced_id(source: Source, target: TableSpec) -> int:
    """Return the highest ``target`` id referenced by a foreign key, ignoring placeholder ids, which are never assigned."""
    referenced_ids = union_all(
        source.read(spec).select(column)
        for spec, column, parent in FOREIGN_KEYS
        if parent == target
    )
    return highest_id(
        referenced_ids.toDF("id").filter(F.col("id") < MIN_PLACEHOLDER_ID)
    )


def _get_template_id(source: Source, name: str) -> Column:
    return fetch_scalar_literal(
        source.read(META_TEMPLATE)
        .filter(F.col("nk") == name)
        .select(F.col("id").alias("id_template"))
    )


def _read_dag_ids(source: Source) -> DataFrame:
    return source.read(META_DAG).select("dag_id", F.col("id").alias("id_dag"))


def _read_task_ids(source: Source) -> DataFrame:
    return source.read(META_TASK).select("name", F.col("id").alias("id_task"))
