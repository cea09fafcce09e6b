from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starload import Extracts, Warehouse, build_session
from tests.builders import write_extracts
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test in one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the sample extracts with the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(extracts: Callable[..., Extracts]) -> str:
    return extracts(**generate_edge_case_tables()).location


@pytest.fixture(scope="session")
def empty_dir(extracts: Callable[..., Extracts]) -> str:
    return extracts().location


@pytest.fixture(scope="session")
def extracts(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Extracts]:
    """Return a factory that writes a new set of extracts from row lists keyed by table name."""
    return lambda **tables: write_extracts(
        spark, tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture(scope="session")
def seeded(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that creates a warehouse whose staging and metadata tables are seeded from a source."""
    return lambda source, **options: Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), source, **options
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
