"""End-to-end tests that run the warehouse through the CLI. All names are synthetic."""

from __future__ import annotations

from starload.cli import main
from starload.model import FACT_SALE, STAGE_SALE
from tests.builders import (
    NIGHT_1,
    NIGHT_2,
    add_extract_file,
    make_feed_sale,
    make_dimension_rows,
    records,
    make_staged_sale,
)
from tests.dag_requests import REQUESTS


def test_end_to_end_loads_facts_and_generates_dag_files(
    spark, extracts, warehouse, tmp_path, capsys
):
    feeds = {
        "sale_feed": [
            make_feed_sale(2, price=2),
            make_feed_sale(1, price=11, received_at=NIGHT_2),
        ],
        "master_feed": REQUESTS,
    }
    source = extracts(
        **make_dimension_rows(), stage_sale=[make_staged_sale(price=1)], **feeds
    ).location

    def run_cli(*args: str) -> str:
        assert main([*args, "--warehouse", warehouse.location]) == 0
        return capsys.readouterr().out

    assert "dim_date" in run_cli("bootstrap", "--source", source, "--prefix", "cli_")
    assert "fact_sale" in run_cli("star", "--load-time", "2009-07-01 23:59")
    assert records(warehouse.read(FACT_SALE), "value", "created_at") == [(1, NIGHT_1)]

    assert "fact_sale" in run_cli(
        "nightly", "--feeds", source, "--load-time", "2009-07-03T01:59+02:00"
    )
    assert "sale" in run_cli("stage", "--feeds", source)
    add_extract_file(
        tmp_path / "arrivals",
        STAGE_SALE,
        [make_staged_sale("2009-07-03 10:00", price=3)],
    )
    run_cli("stream", "fact_sale", "--source", str(tmp_path / "arrivals"))
    assert records(spark.table("cli_dwh.fact_sale"), "value") == [2, 3, 11]
    assert "/stage/sale/v00000001-" in run_cli("unused")

    run_cli("publish", "--prefix", "cli_")

    # Reconciliation fails because the streamed sale was never staged.
    assert main(["reconcile", "--warehouse", warehouse.location]) == 1
    run_cli("retire")
    assert "loaded" in run_cli("reconcile")

    run_cli("metadata", "--feeds", source)
    assert "written" in run_cli(
        "generate", "--folder", str(tmp_path / "dags"), "--suffix", ".yaml"
    )
    assert [file.name for file in (tmp_path / "dags").iterdir()] == ["sales.yaml"]


def test_query_writes_all_rows_to_output(spark, extracts, tmp_path):
    source = extracts(stage_sale=[make_staged_sale()] * 60).location
    assert (
        main(
            [
                "query",
                "orphan_sales",
                "--source",
                source,
                "--output",
                str(tmp_path / "orphans"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "orphans")).count() == 60


def test_error_prints_message_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["query", "orphan_sales", "--source", str(tmp_path)]) == 1
    assert "has no table stage_sale" in capsys.readouterr().err
    assert main(["retire", "--warehouse", str(tmp_path)]) == 1
    assert "no staged sales" in capsys.readouterr().err


def test_jdbc_source_uses_mapped_table_name_and_does_not_leak_password(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("STARLOAD_DB_PASSWORD", "made-up-secret")
    source_args = [
        "--source",
        "jdbc:none://host?password=made-up-secret",
        "--table",
        "stage_sale",
        "till_sales",
    ]
    assert main(["star", *source_args, "--warehouse", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert "cannot read table till_sales" in stderr and "made-up-secret" not in stderr
