"""SCD Type 2 versions derived from a log of states, and point-in-time joins against them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup_join, left_join_lookups
from starload.operators.ordering import add_row_numbers, add_running_totals
from starload.scratch import written, written_apart, materialize_compact
from starload.session import union_by_name

# Maximum number of versions per key to collect into a single row. Keys with more are treated as hot keys.
_SHORT_HISTORY_THRESHOLD = 64


def build_scd2_versions(
    states: DataFrame, key: str, order: str, attributes: Sequence[str]
) -> DataFrame:
    """Return a numbered version for each state that differs from its key's previous one, valid until the next.

    ``states`` must also have ``valid_from``; duplicate rows are dropped. Adjacent rows are found by a self-join
    on global row number rather than by a window per key, so a key with a huge log does not cause skew.
    """
    state = F.struct(key, *attributes)
    numbered = add_row_numbers(states.distinct(), [key, order])
    previous_states = numbered.select(
        (F.col("position") + 1).alias("position"), state.alias("previous")
    )
    changes = numbered.join(previous_states, "position", "left").filter(
        ~state.eqNullSafe(F.col("previous"))
    )

    changes = add_row_numbers(changes.drop("previous"), ["position"], "change")
    next_changes = changes.select(
        key,
        (F.col("change") - 1).alias("change"),
        F.col("valid_from").alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    first_changes = changes.groupBy(key).agg(F.min("change").alias("first_change"))
    return (
        lookup_join(changes, first_changes, key)
        .join(next_changes, [key, "change"], "left")
        .fillna({"is_current": True})
        .withColumn("version", F.expr("int(change - first_change + 1)"))
        .select(key, "version", *attributes, "valid_from", "valid_to", "is_current")
    )


def point_in_time_join(
    events: DataFrame,
    dimensions: Mapping[str, DataFrame],
    time_col: str,
    event_id_col: str,
) -> DataFrame:
    """Add ``<key>_id`` to each event for every listed key column: the id of the version valid at ``time_col``.

    ``dimensions`` maps each key column to its ``build_scd2_versions`` output with a positive ``id``. A first version
    has no lower time bound. The id is null if the key has no version or the event time is null. Each version adds its
    id at its start and subtracts it at its end, so the sum up to the event time is the valid id. Short histories are
    joined to events as arrays. For hot keys, events from the first change onward are resolved with a running total,
    which avoids joining each of a key's events to all of its versions.

    The result is materialized, so it can be read several times. Events fully resolved by the lookups are written
    to separate files, which both the running totals and a filter for null ids can skip.
    """
    intervals = {
        key: df.selectExpr(
            key, "id", "IF(version > 1, valid_from, NULL) AS valid_from", "valid_to"
        )
        for key, df in dimensions.items()
    }
    summary_aggs = (
        (F.count("*") > _SHORT_HISTORY_THRESHOLD).alias("_busy"),
        F.sum(F.when(F.col("valid_from").isNull(), F.col("id"))).alias("_first_id"),
        F.min(F.least("valid_from", "valid_to")).alias("_first_change"),
    )
    hot_keys = {
        key: written(df.groupBy(key).agg(*summary_aggs).filter("_busy"))
        for key, df in intervals.items()
    }

    def build_history_lookup(key: str) -> DataFrame:
        history = F.collect_list(F.struct("id", "valid_from", "valid_to")).alias(
            "_history"
        )
        return written(
            union_by_name(
                [
                    lookup_join(intervals[key], hot_keys[key], key, "anti")
                    .groupBy(key)
                    .agg(history),
                    hot_keys[key],
                ]
            )
        )

    def accumulate_interval(acc: Column, interval: Column) -> Column:
        id_if_started = F.when(interval["valid_from"] > F.col(time_col), 0).otherwise(
            interval["id"]
        )
        return (
            acc
            + id_if_started
            - F.when(interval["valid_to"] <= F.col(time_col), interval["id"]).otherwise(
                0
            )
        )

    def resolve_version_id(joined: DataFrame, key: str) -> DataFrame:
        # A null id marks an event that the running total still has to resolve.
        version_id = F.coalesce(
            F.aggregate("_history", F.lit(0).cast("bigint"), accumulate_interval),
            F.lit(0),
        )
        version_id = F.when(F.col(time_col).isNull(), 0).when(
            F.col("_busy").isNull(), version_id
        )
        version_id = version_id.when(
            F.col(time_col) < F.col("_first_change"), F.col("_first_id")
        )
        return joined.withColumn(f"{key}_id", version_id).drop(
            "_history", "_busy", "_first_id", "_first_change"
        )

    enriched = left_join_lookups(
        events,
        {key: build_history_lookup(key) for key in intervals},
        resolve_version_id,
    )
    has_all_ids = reduce(
        and_, (F.coalesce(f"{key}_id", F.lit(0)) != 0 for key in intervals), F.lit(True)
    )
    materialized = written_apart(
        enriched.withColumn("_settled", has_all_ids), "_settled"
    )
    resolved, remaining = (
        materialized.filter(predicate).drop("_settled")
        for predicate in ("_settled", "NOT _settled")
    )
    for key, df in intervals.items():
        id_col = f"{key}_id"
        pending = remaining.filter(F.col(id_col).isNull()).drop(id_col)
        if not pending.isEmpty():
            filled = _forward_fill_version_ids(
                pending,
                lookup_join(df, hot_keys[key], key, "semi"),
                key,
                time_col,
                event_id_col,
            )
            remaining = remaining.filter(F.col(id_col).isNotNull()).unionByName(
                materialize_compact(filled)
            )
    return resolved.unionByName(
        remaining.withColumns(
            {f"{key}_id": F.nullif(f"{key}_id", F.lit(0)) for key in intervals}
        )
    )


def _forward_fill_version_ids(
    events: DataFrame, intervals: DataFrame, key: str, time_col: str, event_id_col: str
) -> DataFrame:
    boundaries = intervals.select(
        key, F.expr("stack(2, valid_from, id, valid_to, -id)").alias(time_col, "_step")
    )
    # Subtract an open-ended version's id after all events of its key, so the running total resets for the next key.
    is_open_end = F.col(time_col).isNull() & (F.col("_step") < 0)
    order = [key, is_open_end, time_col, F.col("_step").isNull(), event_id_col]
    deltas = {f"{key}_id": F.coalesce("_step", F.lit(0))}
    return (
        add_running_totals(union_by_name([events, boundaries]), order, **deltas)
        .filter("_step IS NULL")
        .drop("_step")
    )
