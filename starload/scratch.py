"""Helpers for materializing intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starload.errors import LoadError
from starload.filesystem import TemporaryDirectory
from starload.session import using_setting

# With dictionary encoding disabled, the Parquet v2 writer uses delta encoding.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
# Allowing this many concurrent file writers lets a task write partitioned output without sorting first.
_MAX_OPEN_FILES = 16

_CHECKPOINT_DIR_LOCK = threading.Lock()
_STEP_TEMP_DIRS: ContextVar[list[TemporaryDirectory] | None] = ContextVar(
    "folders_of_step", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise LoadError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starload-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse, preserving its partitions."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


class WorkTable:
    """A temporary table for the state of an iterative algorithm; each ``save`` replaces the previous state.

    A checkpoint retains the optimizer's size estimate, which multiplies with every join until it is useless.
    A materialized table has an actual size, so the next iteration's joins can tell whether it is safe to broadcast.
    Dictionary encoding is disabled because its compression ratio is unbounded; Snappy's is at most about 22:1.
    """

    def __init__(self, compression: str = "snappy") -> None:
        self._compression = compression
        self._folder: TemporaryDirectory | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_dir, self._folder = self._folder, _create_work_dir(spark)
        writer = rows.write.option("parquet.enable.dictionary", "false")
        writer.parquet(
            self._folder.location, mode="append", compression=self._compression
        )
        if previous_dir is not None:
            previous_dir.remove()
        return spark.read.schema(rows.schema).parquet(self._folder.location)


def written(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize ``rows`` as Parquet, giving later steps accurate size statistics and column pruning."""
    return WorkTable(compression).save(rows)


def materialize_compact(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` like ``written``, but using ``write_compact_parquet``.

    Intended for the large side of a join, since the size on disk no longer bounds the broadcast size.
    """
    location = _create_work_dir(rows.sparkSession).location
    write_compact_parquet(rows, location, partition_by, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def written_apart(rows: DataFrame, flag: str) -> DataFrame:
    """Run ``materialize_compact`` partitioned by the boolean column ``flag``, so filters on it prune partitions."""
    with using_setting(
        rows.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        return materialize_compact(rows, flag)


def write_compact_parquet(
    rows: DataFrame,
    location: str,
    partition_by: str | None = None,
    mode: str | None = None,
) -> None:
    """Write Parquet with zstd and delta encoding, which suit large tables of ids, timestamps and amounts."""
    with using_setting(
        rows.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        rows.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(
            location, mode=mode, partitionBy=partition_by
        )


def _create_work_dir(spark: SparkSession) -> TemporaryDirectory:
    temp_dir = TemporaryDirectory(spark, get_scratch_dir(spark))
    if (step_dirs := _STEP_TEMP_DIRS.get()) is not None:
        step_dirs.append(temp_dir)
    return temp_dir


@contextmanager
def discarding_work_tables() -> Iterator[None]:
    """Delete the work tables created in the block when it exits, rather than at application shutdown.

    Can be used as a decorator on jobs that return only persisted tables.
    """
    temp_dirs: list[TemporaryDirectory] = []
    token = _STEP_TEMP_DIRS.set(temp_dirs)
    try:
        yield
    finally:
        _STEP_TEMP_DIRS.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
