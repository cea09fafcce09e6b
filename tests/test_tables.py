"""Tests for table storage: commit visibility, snapshot isolation and file layout."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from starload import filesystem
from starload.errors import (
    ConcurrentWriteError,
    ConstraintViolationError,
    LoadError,
    MissingTableError,
    SchemaMismatchError,
)
from starload.functions.keys import month_key
from starload.model import META_LINK, STAGE_STORE, number
from starload.operators.joins import semi_join
from starload.plans.loading import upsert_or_fail, write_upsert
from starload.scratch import (
    WorkTable,
    discarding_work_tables,
    get_scratch_dir,
    written,
    materialize_compact,
)
from starload.session import side_by_side
from starload.sources.tables import Run, Table
from starload.specs import PartitionSpec, TableSpec
from tests.builders import (
    NIGHT_1,
    NIGHT_2,
    NO_BROADCAST_CONF,
    make_df,
    get_physical_plan,
    records,
    settings,
    work_done,
)

UNPARTITIONED_SPEC = TableSpec(
    "test", "plain", (number("id"), number("day"), number("value")), key=("id",)
)
MONTHLY_SPEC = replace(
    UNPARTITIONED_SPEC,
    name="monthly",
    division=PartitionSpec("yearmonth", "day", month_key),
)
JANUARY, FEBRUARY = 20090115, 20090215


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from tuples of ``id``, ``day``, ``value`` and an optional ``action``."""
    schema = "id bigint, day bigint, value bigint, action string"
    return lambda *values: make_df(spark, schema, [(*row, None)[:4] for row in values])


def test_write_is_not_visible_until_committed(warehouse, rows):
    warehouse.table(UNPARTITIONED_SPEC).replace(rows((1, JANUARY, 10))).commit()
    snapshot_df = warehouse.read(UNPARTITIONED_SPEC)
    table = warehouse.table(UNPARTITIONED_SPEC).replace(rows((1, JANUARY, 11)))
    assert records(warehouse.read(UNPARTITIONED_SPEC), "value") == [10]
    table.commit()
    assert records(warehouse.read(UNPARTITIONED_SPEC), "value") == [11]
    assert (
        records(snapshot_df, "value")
        == records(warehouse.read(UNPARTITIONED_SPEC, version=1), "value")
        == [10]
    )
    with pytest.raises(MissingTableError, match="no version 3"):
        warehouse.read(UNPARTITIONED_SPEC, version=3)


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    warehouse.table(UNPARTITIONED_SPEC).replace(rows((1, JANUARY, 10))).commit()
    failing_df = spark.range(100).selectExpr(
        "id", "id AS day", "IF(id < 99, id, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.table(UNPARTITIONED_SPEC).replace(failing_df).commit()
    assert records(warehouse.read(UNPARTITIONED_SPEC)) == [(1, JANUARY, 10)]


def test_second_concurrent_writer_is_rejected(warehouse, rows):
    first_writer = warehouse.table(UNPARTITIONED_SPEC)
    second_writer = warehouse.table(UNPARTITIONED_SPEC)
    first_writer.replace(rows((1, JANUARY, 10))).commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(rows((2, JANUARY, 20))).commit()
    assert records(warehouse.read(UNPARTITIONED_SPEC), "id") == [1]
    assert warehouse.table(UNPARTITIONED_SPEC).unused_paths() == [
        f"{second_writer.location}/{second_writer.folders[0]}"
    ]


def test_write_with_mismatched_schema_is_rejected(warehouse, rows):
    with pytest.raises(
        SchemaMismatchError, match="day should be bigint but is missing"
    ):
        warehouse.table(UNPARTITIONED_SPEC).replace(rows().drop("day"))


def test_commit_records_run_and_metadata(warehouse):
    run = Run("job", NIGHT_1)
    warehouse.table(UNPARTITIONED_SPEC).commit(run, until="noon")
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert table.has_finished(run) and not table.has_finished(Run("job", NIGHT_2))
    assert table.notes == {"until": "noon"}
    with pytest.raises(ValueError, match="time zone"):
        Run("job", datetime(2009, 7, 1))


def test_replace_overwrites_only_written_partitions(warehouse, rows):
    warehouse.table(MONTHLY_SPEC).replace(
        rows((1, JANUARY, 10), (2, FEBRUARY, 20))
    ).commit()
    january_files = warehouse.table(MONTHLY_SPEC).read([200901]).inputFiles()
    warehouse.table(MONTHLY_SPEC).replace(rows((3, FEBRUARY, 30))).commit()
    assert records(warehouse.read(MONTHLY_SPEC), "id") == [1, 3]
    assert warehouse.table(MONTHLY_SPEC).read([200901]).inputFiles() == january_files


@pytest.mark.parametrize("buckets", [None, 3])
@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, MONTHLY_SPEC], ids=["plain", "monthly"]
)
def test_merged_rows_replace_existing_rows_and_are_read_without_join(
    spark, tmp_path, rows, spec, buckets
):
    def open_table() -> Table:
        return Table(spark, str(tmp_path / "a table"), spec, buckets=buckets)

    open_table().replace(
        rows((1, JANUARY, 10), (2, JANUARY, 20), (9, FEBRUARY, 90))
    ).commit()
    open_table().merge(
        rows((1, JANUARY, 12), (3, JANUARY, 30)), removed=rows((9, FEBRUARY, 90))
    ).commit()
    open_table().merge(rows((2, JANUARY, 21, "updated"))).commit()
    assert len(open_table().folders) == 1 and "Join" not in get_physical_plan(
        open_table().read()
    )
    assert records(open_table().tracked(), "value", "action") == [
        (12, "kept"),
        (21, "updated"),
        (30, "kept"),
    ]
    assert records(open_table().last_superseded(), "value") == [12, 20, 30]
    assert open_table().merge(rows()).folders == open_table().folders


def test_merge_does_not_rewrite_other_partitions(warehouse, rows):
    warehouse.table(MONTHLY_SPEC).replace(
        rows((1, JANUARY, 10), (2, FEBRUARY, 20))
    ).commit()
    january_files = warehouse.table(MONTHLY_SPEC).read([200901]).inputFiles()
    warehouse.table(MONTHLY_SPEC).merge(rows((2, FEBRUARY, 21))).commit()
    table = warehouse.table(MONTHLY_SPEC)
    assert table.read([200901]).inputFiles() == january_files
    assert (records(table.last_written(), "value"), table.untouched_count()) == (
        [21],
        1,
    )


def test_appended_folders_are_compacted(warehouse, rows):
    for batch in range(18):
        warehouse.table(UNPARTITIONED_SPEC).append(rows((batch, JANUARY, 0))).append(
            rows()
        ).commit()
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert len(table.folders) <= 8 and records(table.read(), "id") == list(range(18))
    stored_paths = {
        str(path)
        for pattern in ("v*", "_versions/*.json")
        for path in Path(table.location).glob(pattern)
    }
    assert (
        len(stored_paths) == 2 * 18
        and len(stored_paths - set(warehouse.unused_paths())) == len(table.folders) + 2
    )


def test_small_folders_of_varying_size_are_compacted_into_one_file(warehouse, rows):
    for size in (256, 128, 64, 32, 16, 8, 4, 2, 1):
        warehouse.table(UNPARTITIONED_SPEC).append(
            rows(*((n, JANUARY, 0) for n in range(size, 2 * size)))
        ).commit()
    table = warehouse.table(UNPARTITIONED_SPEC)
    assert len(table.folders) == 1 and records(table.read(), "id") == list(
        range(1, 512)
    )
    assert len(list(Path(table.location, table.folders[0]).glob("*.parquet"))) == 1


def test_latest_version_is_found_despite_stale_version_hint(spark, warehouse):
    for _ in range(3):
        warehouse.table(UNPARTITIONED_SPEC).commit()
    for hint in ("1", ""):
        filesystem.write_text(
            spark,
            f"{warehouse.table(UNPARTITIONED_SPEC).location}/_versions/latest",
            hint,
        )
        assert warehouse.table(UNPARTITIONED_SPEC).version == 3


def test_unused_paths_exclude_data_referenced_by_published_table(
    spark, warehouse, rows
):
    warehouse.table(UNPARTITIONED_SPEC).replace(rows((1, JANUARY, 10))).commit()
    warehouse.table(UNPARTITIONED_SPEC).publish("followed")
    warehouse.table(UNPARTITIONED_SPEC).replace(rows((1, JANUARY, 11))).commit()
    # Rename the catalog entry so it misses the next commit, simulating a job run without the catalog.
    spark.sql("ALTER TABLE followed RENAME TO left_behind")
    warehouse.table(UNPARTITIONED_SPEC).replace(rows((1, JANUARY, 12))).commit()
    assert records(spark.table("left_behind"), "value") == [11]
    assert [Path(path).name[:9] for path in warehouse.unused_paths()] == ["v00000001"]


def test_semi_join_filters_before_shuffle_when_keys_cannot_be_broadcast(spark):
    with settings(spark, NO_BROADCAST_CONF):
        matched_df = semi_join(
            spark.range(200_000), spark.range(199_998, 200_100), ["id"]
        )
        with work_done(spark) as metrics:
            assert records(matched_df) == [199_998, 199_999]
    assert metrics["rows_shuffled"] < 1000


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, MONTHLY_SPEC], ids=["plain", "monthly"]
)
def test_bucketed_table_is_not_shuffled_in_join(spark, tmp_path, spec):
    source_df = spark.range(1000).selectExpr(
        "id", f"{JANUARY} + id % 2 * 100 AS day", "id AS value"
    )
    Table(spark, str(tmp_path), spec, buckets=8).replace(source_df).commit()
    with settings(spark, NO_BROADCAST_CONF):
        matched_df = (
            Table(spark, str(tmp_path), spec)
            .read()
            .join(spark.range(995, 1005), "id", "semi")
        )
        assert get_physical_plan(matched_df).count(
            "Exchange"
        ) == 1 and "Bucketed: true" in get_physical_plan(matched_df)
        assert records(matched_df, "id") == [995, 996, 997, 998, 999]
    assert not spark.catalog.listTables(pattern="starload_*")


@pytest.mark.parametrize(
    ("statement", "complaint"),
    [
        ([(2, "South"), (2, "East")], "nk_number 2 is repeated"),
        ([(2, "South"), (3, None)], "null_value at nk_number 3"),
        ([(2, "x" * 256)], "too_long at nk_number 2"),
        ([(2, "North")], "name North is repeated"),
    ],
)
def test_invalid_row_fails_entire_upsert(spark, extracts, seeded, statement, complaint):
    warehouse = seeded(extracts(stage_store=[{"name": "North"}]))
    with pytest.raises(ConstraintViolationError, match=complaint):
        upsert_or_fail(
            warehouse,
            STAGE_STORE,
            make_df(spark, "nk_number bigint, name string", statement),
            NIGHT_1,
        )
    assert records(warehouse.read(STAGE_STORE), "nk_number", "name") == [(1, "North")]


def test_upsert_applies_defaults_and_validates_json(spark, warehouse):
    upsert_or_fail(
        warehouse,
        META_LINK,
        make_df(spark, "nk string, config string", [("1.1", "[1]")]),
        NIGHT_1,
    )
    with pytest.raises(ConstraintViolationError, match="invalid_json at nk 1.2"):
        upsert_or_fail(
            warehouse,
            META_LINK,
            make_df(spark, "nk string, config string", [("1.2", "{bad")]),
            NIGHT_2,
        )
    stored_rows = records(
        warehouse.read(META_LINK), "id", "config", "active", "created_at", "created_by"
    )
    assert stored_rows == [(1, "[1]", True, NIGHT_1, "admin")]


def test_work_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    work_table = WorkTable()
    (superseded_file,) = work_table.save(spark.range(1, numPartitions=1)).inputFiles()
    (current_file,) = work_table.save(spark.range(1, numPartitions=1)).inputFiles()
    with discarding_work_tables():
        ((scoped_file,),) = side_by_side(
            spark, [lambda: written(spark.range(1, numPartitions=1)).inputFiles()]
        )
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_posix() in current_file
    assert [
        filesystem.exists(spark, file)
        for file in (superseded_file, current_file, scoped_file)
    ] == [False, True, False]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def long_table(spark, warehouse):
    """Yield a table of 20,000 rows in two monthly partitions, with broadcast joins disabled."""
    source_df = spark.range(20_000).selectExpr(
        "id", f"{JANUARY} + id % 2 * 100 AS day", "id AS value"
    )
    spec = replace(MONTHLY_SPEC, update=("value",), compact=True)
    warehouse.table(spec).replace(
        source_df.selectExpr("*", "'inserted' AS action")
    ).commit()
    with settings(spark, NO_BROADCAST_CONF):
        yield warehouse.table(spec)


def test_upsert_does_not_shuffle_unchanged_rows(spark, long_table, rows):
    changes_df = rows((2, JANUARY, -2), (-1, FEBRUARY, -1)).drop("action")
    with work_done(spark) as metrics:
        write_upsert(long_table, changes_df, Run("test", NIGHT_1)).commit()
    assert metrics["rows_shuffled"] < 1000
    unchanged_rows = [(n, n, "kept") for n in range(20_000) if n != 2]
    expected = sorted([(-1, -1, "inserted"), (2, -2, "updated"), *unchanged_rows])
    assert records(long_table.tracked(), "id", "value", "action") == expected


def test_compact_work_table_stores_same_rows_in_less_space(spark):
    extreme_expr = (
        "IF(id % 2 = 0, 9223372036854775807, -9223372036854775807 - 1) AS extreme"
    )
    source_df = spark.range(50_000).selectExpr(
        "id", "timestamp_micros(nullif(id, 7) * 1001) AS moment", extreme_expr
    )
    plain_df = written(source_df)
    compact_df = materialize_compact(source_df)
    sizes = [
        sum(Path(uri[5:]).stat().st_size for uri in df.inputFiles())
        for df in (plain_df, compact_df)
    ]
    assert records(compact_df) == records(source_df) and sizes[1] < sizes[0] / 2


def test_delete_does_not_shuffle_remaining_rows(spark, long_table, rows):
    with work_done(spark) as metrics:
        long_table.merge(
            rows(), removed=rows((0, JANUARY, 0), (1, FEBRUARY, 1))
        ).commit()
    assert metrics["rows_shuffled"] < 1000
    assert records(long_table.read(), "id") == list(range(2, 20_000))


def test_rows_sorted_by_partition_are_written_without_buffering(spark, warehouse):
    sorted_df = spark.range(20_000).selectExpr(
        "id", f"{JANUARY} + id DIV 7000 * 100 AS day", "id AS value"
    )
    with work_done(spark) as metrics:
        warehouse.table(MONTHLY_SPEC).replace(sorted_df, is_sorted=True).commit()
    assert metrics["memory"] == 0
    assert records(warehouse.table(MONTHLY_SPEC).read([200902]), "id") == list(
        range(7000, 14_000)
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
