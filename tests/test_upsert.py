"""Tests for upsert against a dict-based reference implementation that applies changes sequentially."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from starload.errors import ConstraintViolationError
from starload.model import STAGE_ARTICLE, number
from starload.operators.upsert import (
    apply_defaults,
    collapse_changes,
    fetch_scalar_literal,
    upsert,
)
from starload.scratch import checkpoint
from starload.specs import TableSpec
from tests.builders import (
    NIGHT_1,
    NO_BROADCAST_CONF,
    make_df,
    get_physical_plan,
    records,
    settings,
)

TARGET_SPEC = TableSpec(
    "test",
    "things",
    (
        number("id"),
        number("key"),
        number("latest"),
        number("earliest"),
        number("omitted", default=7),
    ),
    key=("key",),
    update=("latest",),
)
TARGET_SCHEMA = "id bigint, key bigint, latest bigint, earliest bigint, omitted bigint"
CHANGE_LOG_SCHEMA = "seq bigint, key bigint, latest bigint, earliest bigint"
KEYS = st.integers(0, 7)
VALUES = st.none() | st.integers(0, 3)


def reference_upsert(target_rows: list[tuple], change_log: list[tuple]) -> list[tuple]:
    rows_by_key = {row[1]: [*row, "kept"] for row in target_rows}
    last_id = max((row[0] for row in target_rows), default=0)
    for _, key, latest, earliest in sorted(set(change_log), key=lambda row: row[0]):
        if key not in rows_by_key:
            last_id += 1
            rows_by_key[key] = [last_id, key, latest, earliest, 7, "inserted"]
        rows_by_key[key][2] = latest
        rows_by_key[key][5] = rows_by_key[key][5].replace("kept", "updated")
    return sorted(map(tuple, rows_by_key.values()))


@examples(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    before=st.dictionaries(KEYS, VALUES),
    statements=st.lists(st.tuples(KEYS, VALUES, VALUES), max_size=20),
)
def test_change_log_upsert_matches_sequential_reference(spark, before, statements):
    target_rows = [
        (10 * key + 3, key, value, value, None) for key, value in before.items()
    ]
    change_log = [(seq, *statement) for seq, statement in enumerate(statements)][
        ::-1
    ] * 2
    changes_df = collapse_changes(
        make_df(spark, CHANGE_LOG_SCHEMA, change_log), TARGET_SPEC
    )
    result_df = upsert(
        make_df(spark, TARGET_SCHEMA, target_rows),
        changes_df,
        TARGET_SPEC,
        NIGHT_1,
        id_order=["first_seq"],
    )
    assert records(result_df) == reference_upsert(target_rows, change_log)


@pytest.mark.parametrize(
    ("session", "join"), [({}, "BroadcastHashJoin"), (NO_BROADCAST_CONF, "FullOuter")]
)
def test_broadcast_and_full_outer_joins_produce_same_result(spark, session, join):
    with settings(spark, session):
        target_df = make_df(
            spark, TARGET_SCHEMA, [(1, 10, 1, 1, 1), (2, 20, 2, 2, None)]
        )
        changes_df = make_df(
            spark, CHANGE_LOG_SCHEMA, [(8, 20, None, 9), (9, 30, 3, None)]
        ).withColumnRenamed("seq", "id")
        result_df = upsert(target_df, changes_df, TARGET_SPEC, NIGHT_1)
        assert join in get_physical_plan(result_df)
        assert records(result_df) == [
            (1, 10, 1, 1, 1, "kept"),
            (2, 20, None, 2, None, "updated"),
            (9, 30, 3, None, 7, "inserted"),
        ]


def test_sequence_tracking_handles_out_of_order_and_replayed_changes(spark):
    rng = Random(3)
    target_rows = [(5, 0, -1, -1, None), (9, 1, -1, None, None)]
    change_log = [
        (seq, rng.randrange(6), rng.choice([None, seq]), rng.choice([None, seq]))
        for seq in range(30)
    ]
    target_df = make_df(
        spark,
        f"{TARGET_SCHEMA}, first_seq bigint, last_seq bigint",
        [(*row, None, None) for row in target_rows],
    )
    for batch in (change_log[20:], change_log[:10], change_log[5:25]):
        changes_df = collapse_changes(
            make_df(spark, CHANGE_LOG_SCHEMA, batch), TARGET_SPEC
        )
        target_df = checkpoint(upsert(target_df, changes_df, TARGET_SPEC, NIGHT_1))
    assert records(target_df, "key", "latest", "earliest") == sorted(
        row[1:4] for row in reference_upsert(target_rows, change_log)
    )
    assert records(target_df, "id") == [5, 9, 10, 11, 12, 13]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    df = make_df(spark, "nk_number bigint, created_by string", [(1, None)])
    audit_columns = ("created_at", "created_by", "changed_by")
    assert records(apply_defaults(df, STAGE_ARTICLE, NIGHT_1), *audit_columns) == [
        (NIGHT_1, None, None)
    ]
    assert records(
        apply_defaults(df.drop("created_by"), STAGE_ARTICLE, NIGHT_1), "created_by"
    ) == ["admin"]


def test_scalar_lookup_requires_at_most_one_row(spark):
    result_df = spark.range(1).select(
        fetch_scalar_literal(spark.range(5, 6)), fetch_scalar_literal(spark.range(0))
    )
    assert tuple(result_df.first()) == (5, None)
    with pytest.raises(ConstraintViolationError, match="more than one row"):
        fetch_scalar_literal(spark.range(2))
