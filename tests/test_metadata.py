"""Test the metadata pipeline from master feed requests to DAG files. All names and commands are synthetic."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from starload import Extracts
from starload.audits.metadata import find_template_problems
from starload.errors import ConstraintViolationError
from starload.model import (
    META_CLOSURE,
    META_DAG,
    META_LINK,
    META_SCHEDULE,
    META_TABLES,
    META_TASK,
    REMOVAL_FEED,
)
from starload.plans import dags
from starload.plans.dependencies import (
    FULL_CLOSURE,
    TaskGraph,
    build_closure,
    extend_closure,
    shrink_closure,
)
from starload.plans.generator import generate_dag_files, render_tasks, write_manifest
from starload.plans.metadata import (
    assign_default_templates,
    load_all_metadata,
    load_metadata,
)
from starload.queries.dependencies import FULL_CLOSURE_SQL
from starload.queries.metadata import (
    ACTIVE_DAGS_SQL,
    ANCHORED_DEPENDENCIES_SQL,
    DAG_TASKS_SQL,
)
from tests.brute_force import reference_render
from tests.builders import NIGHT_1, NIGHT_2, parse_utc, read_rows, records
from tests.compare import assert_matches_sql, run_sql
from tests.dag_requests import DAG_TEMPLATE, REQUESTS


@pytest.fixture(scope="module")
def described(extracts, seeded):
    """Return an initially empty warehouse loaded with the metadata for three DAGs."""
    warehouse = seeded(None)
    summary = load_all_metadata(extracts(master_feed=REQUESTS), warehouse, NIGHT_1)
    row_counts = {
        "template": 2,
        "dag": 3,
        "task": 3,
        "dag_task": 5,
        "seq_dag_task": 7,
        "schedule": 1,
    }
    assert records(summary) == sorted(
        (name, count, count) for name, count in row_counts.items()
    )
    return warehouse


def test_final_task_depends_only_on_tasks_in_same_dag(described):
    edges = records(
        described.read(META_CLOSURE).filter("depth > 0"),
        "nk",
        "parent",
        "child",
        "depth",
    )
    assert edges == [("1.1.3", 1, 3, 1), ("1.2.3", 2, 3, 1)]


def test_generates_dag_file_from_metadata(described, tmp_path):
    generate_dag_files(described, str(tmp_path))
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "sales.py": "sales from (2009, 1, 2) at 59 23 * * *\n"
        "fetch@main: run fetch\nclean@main: run clean\npublish@main: run publish\n"
        "clean >> publish\nfetch >> publish\n"
    }
    assert os.access(tmp_path / "sales.py", os.X_OK)


def test_every_active_dag_is_written_or_reports_skip_reason(extracts, tmp_path):
    template_texts = [
        "",
        None,
        "{% if dag_id %}{% endif %}",
        "{% for x in nothing %}x{% endfor %}",
    ]
    source = extracts(
        meta_template=[{"template_src": text} for text in template_texts],
        meta_dag=[{"id_template": template} for template in (1, 2, 3, 4, 1)],
        meta_task=[{"id_template": 2}],
        meta_dag_task=[
            *({"id_dag": dag} for dag in (1, 2, 3, 4)),
            {"id_dag": 5, "id_task": 1},
        ],
        meta_schedule=[{"id_dag": dag} for dag in (1, 2, 3, 4, 5)],
    )
    report = records(
        generate_dag_files(source, str(tmp_path)), "dag_id", "status", "byte_count"
    )
    assert [row[1:] for row in report] == [
        ("written", 0),
        ("dag_template_without_text", None),
        ("unsupported_tag", None),
        ("written", 0),
        ("written_with_blank_tasks", 0),
    ]
    assert len(list(tmp_path.iterdir())) == 3


def test_manifest_contains_nested_task_structs(described):
    (manifest,) = write_manifest(described, described).collect()
    assert manifest.schedules == [("late", "59 23 * * *")]
    assert manifest.dependencies == ["clean >> publish", "fetch >> publish"]
    assert manifest.tasks[0][:4] == ("clean", "main", "run clean", "call_routine")


def test_get_dag_tasks_filters_by_dag(described):
    assert records(dags.get_dag_tasks(described, id_dag=2), "task_name") == [
        "clean",
        "publish",
    ]


def test_metadata_load_is_idempotent(extracts, described):
    before = [records(described.read(spec)) for spec in META_TABLES]
    load_all_metadata(extracts(master_feed=REQUESTS), described, NIGHT_2)
    assert [records(described.read(spec)) for spec in META_TABLES] == before


def test_load_preserves_schedule_active_flag_and_backfills_template(extracts, seeded):
    source = extracts(
        meta_dag=[{"id": 8, "dag_id": "old", "id_template": -1}],
        meta_schedule=[{"name": "late", "active": False}],
        master_feed=[
            *REQUESTS,
            REQUESTS[0] | {"name": "new"},
            REQUESTS[0] | {"seq": 99, "dag_id": "nowhere"},
        ],
    )
    warehouse = seeded(source)
    load_metadata(source, warehouse, NIGHT_1)
    assert records(warehouse.read(META_SCHEDULE), "name", "id_dag", "active") == [
        ("late", 9, False),
        ("new", 9, True),
    ]
    assert records(warehouse.read(META_DAG), "id", "id_template") == [
        (8, 1),
        (9, 1),
        (10, 1),
        (11, 1),
    ]
    assert records(warehouse.quarantine(META_SCHEDULE).read(), "row_id", "reason") == [
        (99, "unknown_dag")
    ]


def test_new_dag_does_not_reuse_id_referenced_by_orphaned_schedule(extracts, seeded):
    source = extracts(
        meta_schedule=[{"id_dag": 2}, {"id_dag": 2**63 - 1}], master_feed=REQUESTS
    )
    warehouse = seeded(source)
    load_metadata(source, warehouse, NIGHT_1)
    assert records(warehouse.read(META_DAG), "id") == [3, 4, 5]


def test_ambiguous_template_fails_before_any_table_is_written(extracts, seeded):
    warehouse = seeded(
        extracts(
            meta_template=[{"nk": "call_routine"}] * 2, meta_dag=[{}], meta_task=[{}]
        )
    )
    with pytest.raises(ConstraintViolationError, match="more than one row"):
        assign_default_templates(warehouse)
    assert (
        not warehouse.table(META_DAG).exists and not warehouse.table(META_TASK).exists
    )


def test_anchored_mode_omits_edges_unreachable_from_lowest_node_id(extracts):
    source = extracts(
        meta_dag=[{}],
        meta_task=[{"name": name} for name in "abcd"],
        meta_dag_task=[{"id_dag": 1, "id_task": task} for task in (1, 2, 3, 4)],
        meta_seq_dag_task=[
            {"parent": a, "child": b, "depth": b - a}
            for a, b in ((1, 1), (3, 3), (1, 2), (3, 4))
        ],
    )
    assert records(dags.get_dependency_edges(source), "parent", "child") == [("a", "b")]
    assert records(
        dags.get_dependency_edges(source, anchored=False), "parent", "child"
    ) == [("a", "b"), ("c", "d")]


def test_extend_closure_matches_full_rebuild(spark, odd_dir, warehouse):
    old_graph, new_graph = TaskGraph.read(Extracts(spark, odd_dir)).split_at(
        parse_utc("2008-12-01")
    )
    build_closure(old_graph, warehouse)
    assert not extend_closure(new_graph, warehouse).isEmpty()
    assert_matches_sql(warehouse.read(FULL_CLOSURE), FULL_CLOSURE_SQL, odd_dir)


def test_finds_template_problems(extracts):
    templates = [
        ("fine", "DAG", DAG_TEMPLATE),
        (
            "loose",
            "dag",
            "{{step}} {% for step in tasks %}{{step}} {{owner}}{% endfor %} {{owner}}",
        ),
        ("branching", "task", "{% if cmd %}{{cmd}}{% endif %}"),
        ("blank", "dag", None),
        ("unused", "dag", None),
    ]
    source = extracts(
        meta_template=[
            {"nk": nk, "type": template_type, "template_src": text}
            for nk, template_type, text in templates
        ],
        meta_dag=[{"id_template": template} for template in (1, 2, 2, None)],
        meta_task=[{"id_template": template} for template in (3, 4, -1)],
    )
    assert records(find_template_problems(source)) == [
        ("blank", "task", "no_text", None, 1),
        ("blank", "task", "wrong_type", None, 1),
        ("branching", "task", "unsupported_tag", None, 1),
        ("loose", "dag", "unknown_placeholder", "owner", 2),
        ("loose", "dag", "unknown_placeholder", "step", 2),
    ]


def read_rendered_tasks(folder: str) -> list[tuple[int, int, str | None]]:
    rendered_tasks = []
    for task in run_sql(DAG_TASKS_SQL, folder).to_pylist():
        context = {
            "task_id": task["task_name"],
            "task_conn": str(task["task_conn"]),
            "cmd": task["cmd"],
        }
        text = task["template_src_task"]
        rendered_tasks.append(
            (
                task["id_dag_task"],
                task["id_dag"],
                text and reference_render(text.removesuffix("\n"), context),
            )
        )
    return sorted(rendered_tasks)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_rendered_tasks_match_reference_implementation(spark, folder):
    rendered_tasks = records(
        render_tasks(Extracts(spark, folder)), "id_dag_task", "id_dag", "source"
    )
    assert 0 < len(rendered_tasks) <= len(read_rows(folder, META_LINK))
    assert rendered_tasks == read_rendered_tasks(folder)


def test_dag_files_match_reference_implementation(spark, folder, tmp_path):
    tasks = defaultdict(list)
    edges = defaultdict(list)
    for _, dag, source in read_rendered_tasks(folder):
        tasks[dag].append(source or "")
    for edge in run_sql(ANCHORED_DEPENDENCIES_SQL, folder).to_pylist():
        edges[edge["id_dag"]].append(f"{edge['parent']} >> {edge['child']}")
    schedule_ids = {
        schedule["name"]: schedule["id"]
        for schedule in read_rows(folder, META_SCHEDULE)
    }
    templates = [
        (task["id_dag"], task["template_src_task"])
        for task in run_sql(DAG_TASKS_SQL, folder).to_pylist()
    ]
    dags_with_unsupported_tags = {
        dag
        for dag, text in templates
        if re.search("{[{%#]", re.sub(r"{{ *\w+ *}}", " ", text or ""))
    }

    expected = {}
    for dag in sorted(
        run_sql(ACTIVE_DAGS_SQL, folder).to_pylist(),
        key=lambda row: schedule_ids[row["schedule_name"]],
    ):
        list_context = {
            "tasks": tasks[dag["id_dag"]],
            "dependencies": sorted(edges[dag["id_dag"]]),
        }
        scalar_context = {
            "dag_id": dag["dag_id"],
            "start_date": dag["dag_start_date"],
            "schedule_interval": dag["execute_at"],
        }
        text = dag["template_src_dag"]
        is_renderable = (
            text is not None and dag["id_dag"] not in dags_with_unsupported_tags
        )
        expected[dag["dag_id"]] = (
            reference_render(text.removesuffix("\n"), scalar_context | list_context)
            if is_renderable
            else None
        )

    report = records(
        generate_dag_files(Extracts(spark, folder), str(tmp_path)),
        "dag_id",
        "file_name",
    )
    assert {
        dag: name and (tmp_path / name).read_bytes().decode() for dag, name in report
    } == expected
    assert (
        len(list(tmp_path.iterdir()))
        == sum(text is not None for text in expected.values())
        > 0
    )


def test_writes_dags_with_blank_tasks_and_skips_dags_with_unsupported_tags(
    extracts, tmp_path
):
    template_texts = [
        "{% for task in tasks %}[{{task}}]{% endfor %}",
        None,
        "{% if cmd %}{{ cmd | upper }}{% endif %}{{a b}}",
    ]
    source = extracts(
        meta_template=[{"template_src": text} for text in template_texts],
        meta_dag=[{"dag_id": name, "id_template": 1} for name in ("blank", "tagged")],
        meta_task=[{"id_template": 2}, {"id_template": 3}],
        meta_dag_task=[{"id_dag": n, "id_task": n} for n in (1, 2)],
        meta_schedule=[{"id_dag": 1}, {"id_dag": 2}],
    )
    report = records(
        generate_dag_files(source, str(tmp_path)), "dag_id", "status", "blank_tasks"
    )
    assert report == [
        ("blank", "written_with_blank_tasks", 1),
        ("tagged", "unsupported_task_tag", 0),
    ]
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "blank.py": "[]"
    }
    assert records(render_tasks(source), "source") == template_texts[1:]


def test_shrink_closure_matches_rebuild_from_remaining_edges(extracts, warehouse):
    def make_graph_extracts(*edges, **extra_tables):
        closure = [
            {"parent": parent, "child": child, "depth": 1} for parent, child in edges
        ]
        return extracts(
            meta_dag_task=[{"id_dag": 1}] * 4, meta_seq_dag_task=closure, **extra_tables
        )

    removals = [
        {"parent": parent, "child": child}
        for parent, child in ((1, 3), (3, 4), (2, 4), (None, 1))
    ]
    source = make_graph_extracts((1, 2), (2, 3), (1, 3), (3, 4), removal_feed=removals)
    build_closure(TaskGraph.read(source), warehouse)
    changed_rows = records(
        shrink_closure(source.read(REMOVAL_FEED), warehouse).drop("id_dag")
    )
    assert changed_rows == [
        (1, 3, 1, 2),
        (1, 4, 2, None),
        (2, 4, 2, None),
        (3, 4, 1, None),
    ]
    assert shrink_closure(source.read(REMOVAL_FEED), warehouse).isEmpty()
    stored_rows = records(warehouse.read(FULL_CLOSURE))
    assert stored_rows == records(
        build_closure(TaskGraph.read(make_graph_extracts((1, 2), (2, 3))), warehouse)
    )
