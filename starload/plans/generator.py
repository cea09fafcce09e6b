"""Generate scheduler DAG definition files from job metadata. Task commands are never executed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.templates import (
    render_snippets,
    has_markup,
    has_unsupported_tags,
    make_resolver,
    parse_sections,
    parse_snippets,
    strip_trailing_newline,
)
from starload.model import META_TEMPLATE
from starload.operators.joins import lookup_join
from starload.plans.dags import get_active_dags, get_dag_nodes, get_dependency_edges
from starload.scratch import discarding_work_tables, written
from starload.session import union_by_name
from starload.sources.extracts import Source
from starload.sources.text_files import safe_file_name, write_text_files
from starload.sources.warehouse import Warehouse

# Supported template variables, mapped to the SQL expressions that supply their values.
TASK_TEMPLATE_VARS = {
    "task_id": "task_name",
    "task_conn": "coalesce(task_conn, 'None')",
    "cmd": "cmd",
}
DAG_TEMPLATE_VARS = {
    "dag_id": "dag_id",
    "start_date": "dag_start_date",
    "schedule_interval": "execute_at",
}


def render_tasks(meta: Source) -> DataFrame:
    """Render the template of every task of every DAG into ``source``, using ``TASK_TEMPLATE_VARS``.

    Markup other than plain placeholders is left unrendered and flagged in ``has_markup``.
    """
    text = F.col("text")
    parsed_columns = {"snippets": parse_snippets(text), "has_markup": has_markup(text)}
    templates = (
        _read_templates(meta)
        .withColumns(parsed_columns)
        .select("id_template", *parsed_columns)
    )
    source = render_snippets(F.col("snippets"), make_resolver(TASK_TEMPLATE_VARS))
    return lookup_join(get_dag_nodes(meta), templates, "id_template").select(
        F.col("id").alias("id_dag_task"),
        "id_dag",
        "dag_id",
        source.alias("source"),
        "has_markup",
    )


@discarding_work_tables()
def write_manifest(
    meta: Source, warehouse: Warehouse, anchored: bool = True
) -> DataFrame:
    """Store and return one row per active DAG, with its sorted ``schedules``, ``tasks`` and ``dependencies``.

    Tasks reference their template by name, and ``task_templates`` holds each template's text once. A whole DAG must
    fit in one manifest row. ``generate_dag_files`` does not use the manifest, so it has no limit on DAG size.
    """
    active_dags = written(get_active_dags(meta))
    dags = active_dags.selectExpr(
        "id_dag",
        "dag_id",
        "dag_start_date AS start_date",
        "nk AS template",
        "template_src_dag",
    )
    templates = meta.read(META_TEMPLATE).selectExpr(
        "id AS id_template", "nk AS template", "template_src"
    )
    tasks = written(
        lookup_join(get_dag_nodes(meta), templates.drop("template_src"), "id_template")
    )
    used_templates = lookup_join(
        tasks.select("id_dag", "id_template").distinct(), templates, "id_template"
    )
    array_sources = {
        "schedules": (
            active_dags,
            F.struct("schedule_name", F.col("execute_at").alias("schedule_interval")),
        ),
        "tasks": (tasks, F.struct("task_name", "task_conn", "cmd", "template")),
        "task_templates": (used_templates, F.struct("template", "template_src")),
        "dependencies": (get_dependency_edges(meta, anchored), _format_dependency()),
    }
    entries = union_by_name(
        df.select("id_dag", entry.alias(name))
        for name, (df, entry) in array_sources.items()
    )
    aggregated = (
        lookup_join(entries, active_dags.select("id_dag").distinct(), "id_dag", "semi")
        .groupBy("id_dag")
        .agg(
            *(F.sort_array(F.collect_list(name)).alias(name) for name in array_sources)
        )
    )
    return warehouse.save(
        "meta", "dag_manifest", dags.distinct().join(aggregated, "id_dag")
    ).read()


def generate_dag_files(
    meta: Source, folder: str, suffix: str = ".py", anchored: bool = True
) -> DataFrame:
    """Write one definition file per active DAG to ``folder``, overwriting existing ones, and return one row per DAG.

    A DAG template may use ``dag_id``, ``start_date`` and ``schedule_interval``, and loop over ``tasks`` (in
    link order) and ``dependencies`` (sorted). If a DAG has several schedules, the most recently added is used.

    A task whose template has no text renders as an empty string, and its DAG gets the ``status``
    ``written_with_blank_tasks`` instead of ``written``. A DAG is skipped if its own template has no text, or if
    that template or a task's template uses unsupported tags. Files are never deleted.
    """
    templates = _read_templates(meta).select(
        "nk", parse_sections(F.col("text")).alias("sections")
    )
    entries = written(_build_list_entries(meta, anchored))
    dags = written(_plan_dag_files(meta, templates, entries, suffix))

    sections = templates.select(
        "nk", F.posexplode("sections").alias("part", "section")
    ).select(
        "nk",
        "part",
        "section.item",
        "section.list",
        parse_snippets(F.col("section.body")).alias("snippets"),
    )
    dags_to_write = dags.filter("file_name IS NOT NULL")
    dag_sections = lookup_join(dags_to_write, sections.filter("list IS NULL"), "nk")
    loop_sections = lookup_join(
        lookup_join(entries, dags_to_write, "id_dag"), sections, ["nk", "list"]
    )
    fragments = union_by_name([loop_sections, dag_sections])

    resolve_dag_var = make_resolver(DAG_TEMPLATE_VARS)
    text = render_snippets(
        F.col("snippets"),
        lambda name: F.when(name == F.col("item"), F.col("entry")).otherwise(
            resolve_dag_var(name)
        ),
    )
    sort_columns = ["part", "id_dag_task", "entry"]
    files = write_text_files(
        fragments.select("file_name", *sort_columns, text.alias("text")),
        folder,
        sort_columns,
        executable=True,
    )
    return dags.join(files, "file_name", "left").select(
        "dag_id",
        "schedule_name",
        "status",
        "file_name",
        "task_count",
        "blank_tasks",
        "dependency_count",
        "byte_count",
        "sha256",
    )


def diff_generated_files(old_result: DataFrame, new_result: DataFrame) -> DataFrame:
    """Compare two runs into the same folder, returning each file's old and current digest and its change type."""
    old, new = (
        result.filter("sha256 IS NOT NULL").select("dag_id", "sha256")
        for result in (old_result, new_result)
    )
    action = (
        F.when(F.col("old_digest").isNull(), "created")
        .when(F.col("sha256").isNull(), "left_over")
        .when(F.col("sha256") != F.col("old_digest"), "changed")
        .otherwise("unchanged")
    )
    joined = (
        old.toDF("dag_id", "old_digest")
        .join(new, "dag_id", "full")
        .withColumn("action", action)
    )
    return joined.select(
        "dag_id",
        "action",
        "old_digest",
        F.coalesce("sha256", "old_digest").alias("digest"),
    )


def _read_templates(meta: Source) -> DataFrame:
    text = strip_trailing_newline(F.col("template_src"))
    return meta.read(META_TEMPLATE).select(
        F.col("id").alias("id_template"), "nk", text.alias("text")
    )


def _format_dependency() -> Column:
    return F.concat_ws(" >> ", "parent", "child")


def _build_list_entries(meta: Source, anchored: bool) -> DataFrame:
    """Return one row per element of each DAG's ``tasks`` and ``dependencies`` lists."""
    tasks = render_tasks(meta).selectExpr(
        "id_dag", "'tasks' AS list", "source AS entry", "id_dag_task", "has_markup"
    )
    dependencies = get_dependency_edges(meta, anchored).select(
        "id_dag",
        F.lit("dependencies").alias("list"),
        _format_dependency().alias("entry"),
    )
    return union_by_name([tasks, dependencies])


def _plan_dag_files(
    meta: Source, templates: DataFrame, entries: DataFrame, suffix: str
) -> DataFrame:
    """Return one row per active DAG with its latest schedule, task and dependency counts, file name and status."""
    dag_columns = ("schedule_name", "dag_id", "dag_start_date", "execute_at", "nk")
    dags = (
        get_active_dags(meta)
        .groupBy("id_dag")
        .agg(*(F.max_by(name, "id_schedule").alias(name) for name in dag_columns))
    )
    counts = entries.groupBy("id_dag").agg(
        F.count_if(F.col("list") == "tasks").alias("task_count"),
        F.count_if(F.col("list") == "dependencies").alias("dependency_count"),
        F.count_if(F.col("entry").isNull()).alias("blank_tasks"),
        F.bool_or("has_markup").alias("has_task_tags"),
    )
    template_flags = templates.select(
        "nk", has_unsupported_tags(F.col("sections")).alias("unsupported")
    )
    status = (
        F.when(F.col("unsupported").isNull(), "dag_template_without_text")
        .when(F.col("unsupported"), "unsupported_tag")
        .when(F.col("has_task_tags"), "unsupported_task_tag")
        .when(F.col("blank_tasks") > 0, "written_with_blank_tasks")
        .otherwise("written")
    )
    file_name = F.when(
        status.startswith("written"), safe_file_name(F.col("dag_id"), suffix)
    )
    return (
        lookup_join(dags, template_flags, "nk")
        .join(counts, "id_dag", "left")
        .fillna(0, ["task_count", "blank_tasks", "dependency_count"])
        .withColumns({"status": status, "file_name": file_name})
    )
