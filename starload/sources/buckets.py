"""Read and write Parquet bucketed by key, so that joins on that key avoid a shuffle.

Spark stores bucketing metadata in the catalog rather than in the files, so each read or write briefly
registers an external table over the directories. Dropping that table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starload.functions.literals import quoted_name, quote_sql_string


def write_bucketed(
    df: DataFrame,
    location: str,
    keys: Sequence[str],
    num_buckets: int,
    partition_by: str | None,
) -> None:
    """Write one sorted file per bucket in each ``partition_by`` partition."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(
            name, format="parquet", partitionBy=partition_by, path=location
        )


def read_bucketed(
    spark: SparkSession,
    path_glob: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the directories matching a glob. All must have been written by ``write_bucketed`` with the same bucketing."""
    bucket_spec = (
        f"CLUSTERED BY ({', '.join(map(quoted_name, keys))}) INTO {num_buckets} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION {quote_sql_string(path_glob)}"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"starload_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
