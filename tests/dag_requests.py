"""Synthetic master feed rows that define three DAGs, only one of which is complete."""

DAG_TEMPLATE = (
    "{{dag_id}} from {{start_date}} at {{schedule_interval}}\n"
    "{% for step in tasks %}\n{{step}}\n{% endfor %}\n"
    "{% for edge in dependencies %}\n{{ edge }}\n{% endfor %}\n"
)
TASK_TEMPLATE = "{{task_id}}@{{task_conn}}: {{cmd}}"
TASKS = ["fetch", "clean", "publish"]
REQUESTS = [
    {
        "entity": "schedule",
        "name": "late",
        "dag_id": "sales",
        "execute_at": "59 23 * * *",
    },
    {
        "entity": "template",
        "name": "plain_flow",
        "type": "dag",
        "template_src": DAG_TEMPLATE,
    },
    {
        "entity": "template",
        "name": "call_routine",
        "type": "task",
        "template_src": TASK_TEMPLATE,
    },
    *(
        {"entity": "dag", "dag_id": name, "dag_start_date": "(2009, 1, 2)"}
        for name in ("sales", "stock", "idle")
    ),
    *({"entity": "task", "name": name, "cmd": f"run {name}"} for name in TASKS),
    {"entity": "task", "name": "fetch", "cmd": "a second command, which is ignored"},
    {
        "entity": "link",
        "dag_id": "sales",
        "task_names": TASKS,
        "task_conn": "main",
        "name": "publish",
    },
    {"entity": "link", "dag_id": "stock", "task_names": ["clean", "publish"]},
]
