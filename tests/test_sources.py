"""Test reading extracts and databases, registering tables in the catalog, and writing text files."""

from __future__ import annotations

import hashlib
import traceback

import pytest
from pyspark.sql import functions as F

from starload import Extracts, Snapshot
from starload.errors import ConstraintViolationError, SchemaMismatchError
from starload.model import FACT_SALE, STAGE_SALE, STAGE_STORE, number, text
from starload.plans.bootstrap import bootstrap_warehouse
from starload.plans.star import load_sale_star
from starload.sources.catalog import import_external_tables
from starload.sources.drills import InjectedFailure, FailingWarehouse
from starload.sources.text_files import safe_file_name, write_text_files
from starload.specs import TableSpec
from tests.builders import (
    NIGHT_1,
    add_extract_file,
    make_df,
    make_dimension_rows,
    records,
    make_staged_sale,
)

SHOPS = TableSpec("stage", "shops", (number("id"), number("size"), text("name")))
SHOP_ROWS = [
    (-5, 2**62, "Süd 😀"),
    (1, None, ""),
    (2, 7, None),
    (2_000_000_000, 8, "it's"),
]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [("* EXCEPT (name)", "name .* is missing"), ("int(id) AS id", "id .* but is int")],
)
def test_extract_with_schema_mismatch_is_rejected(
    spark, empty_dir, tmp_path, columns, complaint
):
    mismatched_df = Extracts(spark, empty_dir).read(STAGE_STORE).selectExpr(columns)
    mismatched_df.write.parquet(str(tmp_path / "stage_store.parquet"))
    source = Extracts(spark, str(tmp_path))
    for read in (source.read, source.stream):
        with pytest.raises(SchemaMismatchError, match=complaint):
            read(STAGE_STORE)


def test_snapshot_stays_readable_after_load_and_is_isolated_from_source_changes(
    extracts, warehouse
):
    source = extracts(**make_dimension_rows(stores=1))
    snapshot = Snapshot(source)
    load_sale_star(snapshot, warehouse, NIGHT_1)
    add_extract_file(source.location, STAGE_STORE, [{"id": 2}])
    assert (snapshot.read(STAGE_STORE).count(), source.read(STAGE_STORE).count()) == (
        1,
        2,
    )


def test_external_table_exposes_appended_rows_to_new_sessions(spark, extracts):
    source = extracts(**make_dimension_rows(stores=1))
    assert import_external_tables(
        source, ["store"], "kept", "stage_"
    ) == import_external_tables(source, ["store"], "kept", "stage_")
    add_extract_file(source.location, STAGE_STORE, [{"id": 2}])
    assert spark.newSession().table("kept.store").count() == 2


def test_bootstrap_resumes_after_failure_and_catalog_reflects_later_loads(
    spark, extracts, warehouse
):
    source = extracts(
        **make_dimension_rows(),
        stage_sale=[
            make_staged_sale("2009-03-14 09:00"),
            make_staged_sale("2009-04-14 19:00"),
        ],
    )
    with pytest.raises(InjectedFailure):
        bootstrap_warehouse(source, FailingWarehouse(warehouse, STAGE_SALE), "again_")
    inventory_df = bootstrap_warehouse(source, warehouse, "again_")
    row_counts = dict(
        records(inventory_df.filter("row_count > 0"), "name", "row_count")
    )
    assert row_counts == {
        "customer": 2,
        "article": 2,
        "store": 2,
        "sale": 2,
        "dim_date": 3653,
        "dim_time": 1440,
    }

    load_sale_star(warehouse, warehouse, NIGHT_1)
    assert spark.table("again_dwh.fact_sale").schema == FACT_SALE.schema
    labels_df = spark.sql(
        "SELECT yearquartal, daytimename FROM again_dwh.fact_sale "
        "JOIN again_dwh.dim_date d ON d.id = id_dim_date JOIN again_dwh.dim_time t ON t.id = id_dim_time"
    )
    assert records(labels_df) == [("2009/Q1", "AM"), ("2009/Q2", "Evening")]


def test_bootstrap_rejects_table_with_constraint_violations(extracts, warehouse):
    source = extracts(stage_store=[{"nk_number": 7}, {"nk_number": 7, "name": None}])
    with pytest.raises(
        ConstraintViolationError,
        match="name is null at nk_number 7; nk_number 7 is repeated",
    ):
        bootstrap_warehouse(source, warehouse, "broken_")
    assert not warehouse.table(STAGE_STORE).exists


def test_each_name_maps_to_unique_file_inside_output_dir(spark, tmp_path):
    names = [
        "plain",
        "../up",
        "a/b",
        "a%2Fb",
        ".hidden",
        "",
        "a b",
        "a+b",
        "*",
        "ü" * 255,
        "ü" * 254,
        "日" * 84,
    ]
    chunks_df = make_df(
        spark,
        "name string, part int, text string",
        [(n, p, f"{p}{n}") for n in names for p in (2, 1)],
    )
    chunks_df = chunks_df.withColumn("file_name", safe_file_name(F.col("name"), ".py"))
    output_dir = tmp_path / "new folder"

    manifest = records(write_text_files(chunks_df, str(output_dir), ["part"]))
    contents = {file.name: file.read_bytes() for file in output_dir.iterdir()}
    assert sorted(contents.values()) == sorted(
        f"1{name}2{name}".encode() for name in names
    )
    assert manifest == sorted(
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in contents.items()
    )
    assert {"plain.py", "a b.py", "日" * 84 + ".py"} <= set(contents) and not any(
        name[0] == "." for name in contents
    )

    (output_dir / "plain.py").write_bytes(b"half")
    (output_dir / "foreign").write_bytes(b"kept")
    write_text_files(chunks_df, str(output_dir), ["part"])
    assert {
        file.name: file.read_bytes() for file in output_dir.iterdir()
    } == contents | {"foreign": b"kept"}
