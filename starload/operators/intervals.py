"""Merging of overlapping or nearby time intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    Intervals that start in the same time bucket of length ``max_gap`` always merge, so they are pre-aggregated
    before the shuffle. Each key's window then holds at most one row per bucket, however many rows the key has.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    aggregates = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    bucket_start = F.unix_micros(start_col) - F.pmod(
        F.unix_micros(start_col), F.lit(max(gap_micros, 1))
    )
    bucketed_df = intervals.groupBy(*key, bucket_start.alias("_slot")).agg(*aggregates)

    window = Window.partitionBy(*key).orderBy("_slot")
    max_previous_end = F.max(F.unix_micros(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "_after_gap", F.unix_micros(start_col) - max_previous_end > gap_micros
        )
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*key, "_run")
        .agg(*aggregates)
        .drop("_run")
    )
