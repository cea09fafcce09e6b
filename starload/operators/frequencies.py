"""Approximate top-k values and hot key detection in a single pass, without shuffling the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = tuple[str, ...]

# A scan may have a million tasks, so their sketches are merged in groups before the final single-task merge.
_MERGE_GROUPS = 256
# Only the most frequent keys are treated as hot; adaptive query execution handles any remaining skew.
_MAX_HOT_KEYS = 256
_MIN_HOT_KEY_ROWS = 1000


def approx_frequent_values(
    df: DataFrame, columns: Sequence[Column], top: int, tracked: int = 10_000
) -> DataFrame:
    """Estimate the ``top`` most frequent values of each column, with a count error below 3.5 / ``tracked`` of all rows.

    All columns must have the same type. Returns the zero-based ``column`` index, the ``value``, its
    estimated ``count``, and the exact ``total`` row count.
    """
    sketch_size = F.lit(tracked)
    sketches = {
        f"_{i}": F.call_function("approx_top_k_accumulate", column, sketch_size)
        for i, column in enumerate(columns)
    }
    merged_sketches = (
        F.call_function("approx_top_k_combine", F.col(name), sketch_size)
        for name in sketches
    )
    top_values = F.array(
        *(
            F.call_function("approx_top_k_estimate", sketch, F.lit(top))
            for sketch in merged_sketches
        )
    )
    return (
        df.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("total"),
            *(sketch.alias(name) for name, sketch in sketches.items()),
        )
        # Combining zero sketches raises an error, so group by a constant to return no rows for empty input.
        .groupBy(F.lit(True))
        .agg(F.sum("total").alias("total"), top_values.alias("tops"))
        .select("total", F.posexplode("tops").alias("column", "top"))
        .select("column", F.inline("top").alias("value", "count"), "total")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[Key]) -> dict[Key, dict[int, float]]:
    """For each key, map the ``xxhash64`` of each hot value to its size relative to an average shuffle partition."""
    hot_keys: dict[Key, dict[int, float]] = {key: {} for key in keys}
    if not keys:
        return hot_keys
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_hashes = approx_frequent_values(
        df, [F.xxhash64(*key) for key in keys], _MAX_HOT_KEYS
    )
    for key_index, key_hash, count, total in frequent_hashes.filter(
        F.col("count") > _MIN_HOT_KEY_ROWS
    ).collect():
        if (skew_factor := count * num_partitions / total) > 0.25:
            hot_keys[keys[key_index]][key_hash] = skew_factor
    return hot_keys
