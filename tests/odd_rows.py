"""Generate source extracts dominated by edge cases. All names and texts are synthetic test data.

Values are sampled from small pools to produce duplicate keys, sale collisions and cyclic dependencies.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests.builders import parse_utc

IDS = [-3, 0, 1, 2, 3, 5, 12, 19, 2**40 + 1]
TEXTS = [
    *(
        "",
        " ",
        "Ann",
        "ann",
        "Ann ",
        "A \tnn",
        "a nn",
        "é",
        "é",
        "İΣ",
        "NULL",
        "it's",
        'a"b\nc',
    ),
    *(
        "{{cmd}} $1 \\",
        "😀" * 255,
        "😀" * 256,
        "x" * 255,
        "x" * 255 + "  ",
        "x" * 255 + "\t",
        " " * 300,
    ),
]
INSTANTS = [
    parse_utc(text)
    for text in (
        "1969-12-31 23:59:59.999999",
        "1999-12-31 23:59:59.999999",
        "2007-12-31 23:30",
        "2008-02-29 08:29:59",
        "2008-03-30 01:00",
        "2008-10-26 00:30",
        "2008-10-26 01:30",
        "2008-11-15 00:00",
        "2008-12-25 23:59",
        "2008-12-29 00:05",
        "2009-01-06 23:59:00.000001",
        "2009-06-01 00:00",
        "2009-12-31 23:59:59",
        "2010-01-01 00:00",
    )
]
START_DATES = [
    "(2008, 3, 14)",
    "(2008,2,29)",
    "(2009, 2, 29)",
    "(2008, 13, 1)",
    "(0999, 1, 1)",
    "(2008, 3, 14)\n",
    "",
]
CRON_EXPRESSIONS = [
    "59 23 * * *",
    " 0  0 * * * ",
    "07 08 * * *",
    "60 1 * * *",
    "5 24 * * *",
    "5 1 * * 1",
    "5\t1 * * *",
]
CONFIGS = [
    None,
    "{}",
    '{"a": 1, "a": 2}',
    " [1, [2]] ",
    "null",
    "",
    "{bad",
    "{} x",
    "01",
]
TEMPLATES = {
    "plain_flow": "{{dag_id}} {{ start_date }} {{owner}}\n{% for t in tasks %}\n{{t}}\n{% endfor %}\n"
    "{% for d in dependencies %}\n- {{d}} in {{dag_id}}\n{% endfor %}\n{{schedule_interval}}\n",
    "call_routine": '{{task_id}} via {{ task_conn }}: "{{cmd}}" {{{CMD}}} {a b}\n\n',
    "Call_Routine": "",
    "draft": None,
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the generated rows of every extract, keyed by table name."""
    rng = Random(seed)
    tables = (
        _generate_staging_tables(rng)
        | _generate_metadata_tables(rng)
        | {
            "sale_feed": _generate_sale_feed(rng),
            "master_feed": _generate_master_feed(rng),
        }
    )
    pairs = tables["meta_seq_dag_task"][::4]
    removals = [
        {
            endpoint: _random_choice_or_null(rng, [pair[endpoint]])
            for endpoint in ("parent", "child")
        }
        for pair in pairs
    ]
    return tables | {"removal_feed": _simulate_delivery(rng, removals)}


def _random_choice_or_null(rng: Random, values: list) -> object:
    return None if rng.random() < 0.08 else rng.choice(values)


def _random_timestamp(rng: Random) -> object:
    timestamp = _random_choice_or_null(rng, INSTANTS)
    return timestamp and timestamp + timedelta(
        seconds=rng.choice([0, 0, 0, 20, 1800, 1801])
    )


def _to_natural_key(member_id: int) -> int:
    return 2**35 - 7 * member_id


def _random_natural_key(rng: Random) -> object:
    return _random_choice_or_null(rng, [*map(_to_natural_key, IDS * 2), 71, 72, 73])


def _generate_staging_tables(rng: Random) -> dict[str, list[dict]]:
    def make_member_rows(*columns: str) -> list[dict]:
        return [
            {"id": id_, "nk_number": _to_natural_key(id_)}
            | {column: rng.choice(TEXTS) for column in columns}
            for id_ in IDS
        ]

    skewed_ids = [*IDS, *[1] * 20, 4]
    sales = [
        {
            "id": 3 * index + (2**33 if index % 2 else -30),
            "nk": 300 - index,
            "id_customer": rng.choice(skewed_ids),
            "id_article": rng.choice([*IDS, *IDS, 4]),
            "id_store": rng.choice(skewed_ids),
            "sale_date": _random_timestamp(rng),
            "created_at": _random_timestamp(rng),
            "price": rng.choice([-5, 0, 9, 10, 100, 100, 100, 110, 1000, 1001, 2**40]),
            "amount": rng.choice([-1, 0, 1, 1, 2, 3, 2**33]),
        }
        for index in range(600)
    ]
    return {
        "stage_customer": make_member_rows("first_name", "last_name"),
        "stage_article": [
            row | {"description": _random_choice_or_null(rng, TEXTS)}
            for row in make_member_rows("name")
        ],
        "stage_store": make_member_rows("name"),
        "stage_sale": sales,
    }


def _generate_metadata_tables(rng: Random) -> dict[str, list[dict]]:
    templates = [
        {"nk": name, "type": "dag", "template_src": text}
        for name, text in TEMPLATES.items()
    ]
    links = []
    for index in range(1, 41):
        dag, task = _random_choice_or_null(
            rng, [1, 1, 1, 2, 12, -3, 77]
        ), _random_choice_or_null(rng, [*IDS, 77])
        is_duplicate = any(link["nk"] == f"{dag}.{task}" for link in links)
        links.append(
            {
                "id_dag": dag,
                "id_task": task,
                "nk": f"again {index}" if is_duplicate else f"{dag}.{task}",
                "task_conn": _random_choice_or_null(rng, ["main", "Main", ""]),
                "active": rng.random() < 0.8,
            }
        )
    closure = {}
    for _ in range(170):
        parent = rng.randrange(42)
        depth = rng.choice([0, 0, 1, 1, 1, 1, 2, -1])
        child = parent if depth == 0 else rng.randrange(max(parent - 2, 0), 42)
        nk = f"{rng.choice([1, 1, 2])}.{parent}.{child}"
        closure[nk] = {
            "nk": nk,
            "parent": parent,
            "child": child,
            "depth": depth,
            "created_at": _random_timestamp(rng),
        }
    return {
        "meta_template": templates,
        "meta_dag": [
            {
                "id": id_,
                "dag_id": f"dag/{id_}",
                "dag_start_date": start_date,
                "id_template": _random_choice_or_null(rng, [1, 1, 1, 4]),
            }
            for id_, start_date in zip(IDS, START_DATES * 2, strict=False)
        ],
        "meta_task": [
            {
                "id": id_,
                "name": f"task {id_}",
                "cmd": rng.choice(TEXTS),
                "id_template": _random_choice_or_null(rng, [2, 2, 3, -1]),
            }
            for id_ in IDS
        ],
        "meta_dag_task": links,
        "meta_seq_dag_task": list(closure.values()),
        "meta_schedule": [
            {
                "id_dag": _random_choice_or_null(rng, [1, 2, 12, -3, 5, 77]),
                "active": rng.random() < 0.8,
                "execute_at": cron,
            }
            for cron in CRON_EXPRESSIONS * 3
        ],
    }


def _simulate_delivery(rng: Random, events: list[dict]) -> list[dict]:
    """Simulate at-least-once, out-of-order delivery: assign sequence numbers, duplicate some events and shuffle."""
    rows = [
        {
            "seq": 2 * index - 9,
            "received_at": parse_utc("2009-07-01 23:59")
            + timedelta(hours=rng.choice([0, 1, 24, 168, 169, 400])),
            "created_by": rng.choice(["till", "Till", ""]),
            **event,
        }
        for index, event in enumerate(events)
    ]
    rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_sale_feed(rng: Random) -> list[dict]:
    events = [
        {
            column: _random_natural_key(rng)
            for column in ("customer_nk", "article_nk", "store_nk")
        }
        | {
            "nk": _random_choice_or_null(rng, [*range(250, 350), *[2**50] * 30]),
            "sale_date": _random_timestamp(rng),
            "price": _random_choice_or_null(rng, [-5, 0, 5, 2**40]),
            "amount": _random_choice_or_null(rng, [-1, 0, 1]),
        }
        for _ in range(400)
    ]
    return _simulate_delivery(rng, events)


def _generate_master_feed(rng: Random) -> list[dict]:
    dags = [f"dag/{id_}" for id_ in (1, 2, 12, -3, 90, 91)]
    tasks = [f"task {id_}" for id_ in (*IDS, 90, 91)]
    names_by_entity = {
        "template": [*TEMPLATES, "new"],
        "task": tasks,
        "link": tasks,
        "schedule": ["name 1", "name 2", "new"],
    }
    events = []
    for _ in range(400):
        entity = rng.choice(
            [
                "customer",
                "article",
                "article",
                "store",
                "dag",
                "Customer",
                *names_by_entity,
            ]
        )
        events.append(
            {
                column: _random_natural_key(rng)
                for column in ("customer_nk", "article_nk", "store_nk")
            }
            | {
                column: _random_choice_or_null(rng, TEXTS)
                for column in (
                    "first_name",
                    "last_name",
                    "description",
                    "type",
                    "template_src",
                )
            }
            | {
                "entity": entity,
                "batch_id": rng.randrange(60),
                "name": _random_choice_or_null(
                    rng, names_by_entity.get(entity, []) * 8 + TEXTS
                ),
                "dag_id": _random_choice_or_null(rng, dags * 8 + TEXTS),
                "dag_start_date": _random_choice_or_null(rng, START_DATES),
                "cmd": _random_choice_or_null(
                    rng, ["run", "y" * 1025 + " ", "y" * 1026]
                ),
                "execute_at": _random_choice_or_null(rng, CRON_EXPRESSIONS),
                "task_names": _random_choice_or_null(
                    rng,
                    [
                        [],
                        [None],
                        rng.choices([*tasks, None], k=3),
                        rng.choices(tasks, k=2),
                    ],
                ),
                "task_conn": _random_choice_or_null(rng, ["main", "other"]),
                "config": rng.choice(CONFIGS),
            }
        )
    return _simulate_delivery(rng, events)
