"""Global row numbers and running totals without moving all rows to a single partition.

The rows are range-partitioned and materialized, which keeps the sampled range boundaries stable across retries.
Each partition then needs only an offset: the total of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.literals import long_array
from starload.operators.frequencies import find_hot_keys
from starload.operators.joins import fits_broadcast
from starload.scratch import written, written_apart

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
_ROWS_PER_RANGE = 1_000_000


def range_partition(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Range-partition ``df`` by ``key``.

    Uses more partitions than the session default if the estimated ``row_count`` would make them expensive to sort.
    """
    num_partitions = row_count // _ROWS_PER_RANGE
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(num_partitions, *key)
    return df.repartitionByRange(*key)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. If ``order_by`` has no ties, input partitioning does not affect them."""
    return _number_sorted_rows(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), output_col
    )


def flag_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``is_shared``, true for rows whose key is too frequent for a single task.

    This only prepares the input for ``number_and_flag_duplicates``, which flags all other duplicate keys. Input small
    enough to broadcast, such as a low-volume nightly load or a micro-batch, cannot overload a task and is not scanned.
    """
    hot_hashes = (
        {} if fits_broadcast(df) else find_hot_keys(df, [tuple(key)])[tuple(key)]
    )
    if not hot_hashes:
        return df.withColumn("is_shared", F.lit(False))
    # There are at most a few hundred hashes. Count their keys exactly, in case a rare key collides with a hot one.
    candidates = df.filter(F.xxhash64(*key).isin(list(hot_hashes)))
    # Wrap the key in a struct to make the join null-safe.
    key_flags = candidates.groupBy(F.struct(*key).alias("_key")).agg(
        (F.count("*") > 1).alias("is_shared")
    )
    flagged_df = df.withColumn("_key", F.struct(*key)).join(
        F.broadcast(key_flags), "_key", "left"
    )
    return flagged_df.drop("_key").fillna({"is_shared": False})


def number_and_flag_duplicates(
    df: DataFrame, key: Sequence[str], row_id: str, row_count: int = 0
) -> DataFrame:
    """Sort by ``key``, add each row's ``position``, and set ``is_shared`` on rows with a duplicate key.

    All three steps share one shuffle. Rows with ``is_shared`` already set, e.g. by ``flag_hot_keys``, need not be
    co-located and are distributed by ``row_id`` to avoid a skewed window partition. An estimated ``row_count``
    keeps the partitions small. Duplicate and unique rows are written separately so either can be read on its own.
    """
    partition_cols = [*key, "_apart"]
    flagged_df = (
        range_partition(
            df.withColumn("_apart", F.when(F.col("is_shared"), F.col(row_id))),
            partition_cols,
            row_count,
        )
        .withColumn(
            "is_shared",
            F.col("is_shared")
            | (F.count("*").over(Window.partitionBy(*partition_cols)) > 1),
        )
        .sortWithinPartitions(*partition_cols)
    )
    return _number_sorted_rows(
        flagged_df.drop("_apart"), "position", partial(written_apart, flag="is_shared")
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], **amounts: Column
) -> DataFrame:
    """Add a column per keyword argument with the cumulative sum of that integer expression, including the current row."""
    partitioned_df = _materialize_ranges(
        df.withColumns(amounts).repartitionByRange(*order_by)
    )
    offsets = _compute_range_offsets(partitioned_df, [F.sum(name) for name in amounts])
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offset + F.sum(name).over(running_window)
        for name, offset in zip(amounts, offsets, strict=True)
    }
    return partitioned_df.withColumns(totals).drop("_range")


def _number_sorted_rows(
    sorted_df: DataFrame,
    output_col: str,
    materialize: Callable[[DataFrame], DataFrame] = written,
) -> DataFrame:
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    partitioned_df = _materialize_ranges(
        sorted_df.withColumn(output_col, local_row_number), materialize
    )
    (offset,) = _compute_range_offsets(partitioned_df, [F.count("*")])
    return partitioned_df.withColumn(output_col, offset + F.col(output_col)).drop(
        "_range"
    )


def _materialize_ranges(
    partitioned_df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = written
) -> DataFrame:
    return materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))


def _compute_range_offsets(
    partitioned_df: DataFrame, aggregates: Sequence[Column]
) -> list[Column]:
    """Return each aggregate's sum over all preceding range partitions. Collects one row per partition to the driver."""
    if len(partitioned_df.inputFiles()) == 1:
        return [F.lit(0)] * len(aggregates)
    totals = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy("_range").agg(*aggregates).fillna(0).collect()
    }
    ordered_totals = [
        totals.get(partition_id, [0] * len(aggregates))
        for partition_id in range(max(totals, default=0))
    ]
    offsets = []
    for index in range(len(aggregates)):
        prefix_sums = list(
            accumulate((total[index] for total in ordered_totals), initial=0)
        )
        offsets.append(F.get(long_array(prefix_sums), F.col("_range")))
    return offsets
