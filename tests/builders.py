"""Builders for small test tables, so each test only specifies the columns it needs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload import Extracts
from starload.model import (
    MASTER_FEED,
    META_TABLES,
    REMOVAL_FEED,
    SALE_FEED,
    STAGE_TABLES,
)
from starload.specs import TableSpec

EXTRACT_SPECS = (*STAGE_TABLES, *META_TABLES, SALE_FEED, MASTER_FEED, REMOVAL_FEED)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NIGHT_1, NIGHT_2, NIGHT_3 = (parse_utc(f"2009-07-0{day} 23:59") for day in (1, 2, 3))


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and one tuple per row."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table for ``spec``. Omitted required columns get defaults based on type and row number."""

    def make_defaults(row_num: int) -> dict[str, object]:
        by_type = {
            "bigint": row_num,
            "int": row_num,
            "boolean": True,
            "timestamp": parse_utc("2009-07-01 12:00"),
        }
        required = (field for field in spec.fields if field.required)
        return {
            field.name: by_type.get(
                field.type.simpleString(), f"{field.name} {row_num}"
            )
            for field in required
        }

    filled_rows = [
        make_defaults(row_num) | dict(row) for row_num, row in enumerate(rows, start=1)
    ]
    assert all(
        set(row) <= set(spec.columns) for row in filled_rows
    ), f"unknown column for {spec.name}"
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(spec.schema))


def add_extract_file(
    folder: Path | str, spec: TableSpec, rows: Iterable[Mapping]
) -> None:
    """Add a Parquet part file to a table in an extracts directory."""
    table_dir = Path(folder, f"{spec.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_extracts(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping]
) -> Extracts:
    """Write a complete set of extracts. Omitted tables are written empty."""
    assert set(tables) <= {spec.name for spec in EXTRACT_SPECS}
    for spec in EXTRACT_SPECS:
        add_extract_file(folder, spec, tables.get(spec.name, ()))
    return Extracts(spark, str(folder))


def read_rows(folder: Path | str, spec: TableSpec) -> list[dict]:
    return pq.read_table(Path(folder, f"{spec.name}.parquet")).to_pylist()


def make_dimension_rows(
    customers: int = 2, articles: int = 2, stores: int = 2
) -> dict[str, list[dict]]:
    """Build staged dimension rows with ids from 1 and natural keys offset by 100, 200 and 300 respectively."""
    counts = {
        "stage_customer": (customers, 100),
        "stage_article": (articles, 200),
        "stage_store": (stores, 300),
    }
    return {
        name: [{"nk_number": base + n} for n in range(1, count + 1)]
        for name, (count, base) in counts.items()
    }


def make_staged_sale(
    sold_at: str | None = "2009-03-14 09:00",
    customer: int = 1,
    article: int = 1,
    store: int = 1,
    **overrides,
) -> dict:
    """Build a staged sale row that references its customer, article and store by id."""
    return {
        "id_customer": customer,
        "id_article": article,
        "id_store": store,
        "sale_date": sold_at and parse_utc(sold_at),
        **overrides,
    }


def make_feed_sale(
    nk: int | None, sold_at: str | None = "2009-07-01 09:00", **overrides
) -> dict:
    """Build a sale feed row, defaulting to the first customer, article and store from ``make_dimension_rows``."""
    defaults = {
        "customer_nk": 101,
        "article_nk": 201,
        "store_nk": 301,
        "price": 10,
        "amount": 1,
    }
    return {
        "nk": nk,
        "sale_date": sold_at and parse_utc(sold_at),
        **defaults,
        **overrides,
    }


def records(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as sorted values for a single column. Nulls sort first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is filled on exit with the block's stage metrics: ``rows_read``, ``rows_shuffled``, ``memory``."""
    sc = spark.sparkContext
    metrics = {}
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [
        scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    metrics["rows_read"] = sum(stage.inputRecords() for stage in stages)
    metrics["rows_shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["memory"] = sum(stage.peakExecutionMemory() for stage in stages)
