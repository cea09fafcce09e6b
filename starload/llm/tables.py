"""Helpers for reading corpus tables and creating small DataFrames from driver-side data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.sources.extracts import Extracts


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return Extracts(spark, data_dir).discover(name)


def create_local_dataframe(
    spark: SparkSession, schema: str, columns: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from columnar data via Arrow, so Spark can broadcast it without starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(spark_schema)), spark_schema
    )
