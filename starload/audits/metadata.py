"""Integrity checks for the job metadata tables, whose foreign keys are not enforced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import composite_key
from starload.functions.templates import (
    has_markup,
    has_unsupported_tags,
    extract_placeholders,
    parse_sections,
)
from starload.functions.text import first_character
from starload.model import FOREIGN_KEYS, META_DAG, META_LINK, META_TASK, META_TEMPLATE
from starload.operators.joins import lookup_join
from starload.plans.generator import DAG_TEMPLATE_VARS, TASK_TEMPLATE_VARS
from starload.session import union_all
from starload.sources.extracts import Source
from starload.specs import TableSpec


def find_broken_foreign_keys(meta: Source) -> DataFrame:
    """Return one row per null or unmatched foreign key. Inner joins silently drop the affected DAGs and tasks."""

    def find_violations(spec: TableSpec, column: str, target: TableSpec) -> DataFrame:
        references = meta.read(spec).select("id", F.col(column).alias("ref_value"))
        return lookup_join(
            references,
            meta.read(target).select(F.col("id").alias("ref_value")),
            "ref_value",
            "anti",
        ).select(
            F.lit(spec.name).alias("table_name"),
            "id",
            F.lit(column).alias("column_name"),
            "ref_value",
        )

    violations = union_all(
        find_violations(*foreign_key) for foreign_key in FOREIGN_KEYS
    )
    return violations.withColumn(
        "problem", F.when(F.col("ref_value").isNull(), "null").otherwise("unknown")
    )


def find_legacy_key_collisions(meta: Source) -> DataFrame:
    """Return legacy keys under which links overwrite each other. These keys use only the first character of each id."""
    short_key = composite_key(
        first_character(F.col("id_dag")), first_character(F.col("id_task"))
    )
    dag_task_pairs = (
        meta.read(META_LINK)
        .dropna(subset=["id_dag", "id_task"])
        .groupBy("id_dag", "id_task")
        .agg(F.count("*").alias("links"), F.min("id").alias("first_link"))
    )
    return (
        dag_task_pairs.groupBy(short_key.alias("short_key"))
        .agg(
            F.sum("links").alias("link_count"),
            F.count("*").alias("pair_count"),
            F.count_distinct("id_dag").alias("dag_count"),
            F.min("first_link").alias("first_link"),
        )
        .filter("pair_count > 1")
    )


def find_template_problems(meta: Source) -> DataFrame:
    """Return the rendering problems of each template in use, with the number of affected DAGs or tasks.

    ``problem`` is one of ``no_text``, ``wrong_type``, ``unsupported_tag`` or ``unknown_placeholder``. The last
    is the easiest to miss, because an unknown ``placeholder`` silently renders as an empty string.
    """
    template_refs = union_all(
        meta.read(spec).select("id_template", F.lit(spec.short_name).alias("used_by"))
        for spec in (META_DAG, META_TASK)
    )
    usage_counts = template_refs.groupBy("id_template", "used_by").agg(
        F.count("*").alias("use_count")
    )
    template_src = F.col("template_src")
    used_by_dag = F.col("used_by") == "dag"

    def build_finding(problem: str, placeholder: Column | None = None) -> Column:
        return F.struct(
            F.lit(problem).alias("problem"),
            F.lit(placeholder).cast("string").alias("placeholder"),
        )

    conditions = {
        "no_text": template_src.isNull(),
        "wrong_type": F.lower("type") != F.col("used_by"),
        "unsupported_tag": F.when(
            used_by_dag, has_unsupported_tags(parse_sections(template_src))
        ).otherwise(has_markup(template_src)),
    }
    unknown_task_placeholders = F.array_except(
        extract_placeholders(template_src), F.lit([*TASK_TEMPLATE_VARS])
    )
    unknown_placeholders = F.when(
        used_by_dag, _unknown_dag_placeholders(template_src)
    ).otherwise(unknown_task_placeholders)
    findings = F.concat(
        F.array_compact(
            F.array(
                *(
                    F.when(condition, build_finding(problem))
                    for problem, condition in conditions.items()
                )
            )
        ),
        F.transform(
            F.coalesce(unknown_placeholders, F.array()),
            lambda name: build_finding("unknown_placeholder", name),
        ),
    )
    templates = meta.read(META_TEMPLATE).withColumnRenamed("id", "id_template")
    return usage_counts.join(templates, "id_template").select(
        "nk", "used_by", F.inline(findings), "use_count"
    )


def _unknown_dag_placeholders(template: Column) -> Column:
    """Return placeholders that are neither a DAG template variable nor the enclosing loop's variable."""
    free_vars = F.transform(
        parse_sections(template),
        lambda section: F.array_except(
            extract_placeholders(section.body), F.array(section["item"])
        ),
    )
    return F.array_except(F.flatten(free_vars), F.lit([*DAG_TEMPLATE_VARS]))
