"""Upsert on a natural key, with stable surrogate ids.

A key found only in the target is kept. A key found only in the changes is inserted, with a new id
and defaults for omitted columns. A key found in both keeps its id and takes the incoming values of
the table's ``update`` columns, even where they are null. Rows are never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.errors import ConstraintViolationError
from starload.operators.joins import anti_join, fits_broadcast, has_comparable_key_size
from starload.operators.ordering import range_partition, add_row_numbers
from starload.session import union_by_name
from starload.specs import TableSpec

# The lowest and highest feed sequence number applied to a row.
SEQUENCE_COLUMNS = ("first_seq", "last_seq")

# Ids at or above this value are reserved for placeholders.
MIN_PLACEHOLDER_ID = 2**62

# The audit user recorded by warehouse loads.
LOAD_USER = "etl"


def upsert(
    target: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    load_time: datetime,
    id_order: Sequence[str] = (),
    ids_after: int | None = None,
    partition_by_range: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Apply ``changes`` to the target and add an ``action`` per row: ``inserted``, ``updated`` or ``kept``.

    ``changes`` must be unique by key; ``collapse_changes`` deduplicates it and ``constraints.enforce_constraints``
    validates it. Unless the changes supply an ``id``, new rows get consecutive ids in ``id_order``, then key order,
    starting after ``ids_after`` or the target's highest id.

    If both sides have ``first_seq`` and ``last_seq``, changes may arrive out of order: a late-arriving change
    never overwrites a newer update.

    A small change set is broadcast to avoid shuffling the target. A large one that supplies its own ids is merged
    in a single full outer join. With ``partition_by_range``, that join is used at any size and its output is
    range-partitioned by key; the target must then be unique by key too, and no key may be null. Partitions are
    sized from the combined ``row_count`` of both sides, which costs an extra pass unless it is provided.
    """
    needs_ids = "id" in spec.columns and "id" not in changes.columns
    if not needs_ids and partition_by_range:
        return _merge(target, changes, spec, load_time, "ranges", row_count)
    if not needs_ids and not fits_broadcast(changes):
        return _merge(target, changes, spec, load_time, "full")

    existing_rows = _merge(target, changes, spec, load_time, "left")
    new_rows = anti_join(
        changes,
        target,
        spec.key,
        pick_first=not has_comparable_key_size(changes, target, spec.key),
    )
    if needs_ids:
        new_rows = assign_ids(
            new_rows,
            [*id_order, *spec.key],
            highest_id(target) if ids_after is None else ids_after,
        )
    new_rows = apply_defaults(new_rows, spec, load_time).withColumn(
        "action", F.lit("inserted")
    )
    return existing_rows.unionByName(
        new_rows.drop(*set(new_rows.columns) - set(existing_rows.columns)),
        allowMissingColumns=True,
    )


def _merge(
    target: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    load_time: datetime,
    how: str,
    row_count: int | None = None,
) -> DataFrame:
    """Apply the changes to existing rows and, if ``how`` is ``full`` or ``ranges``, insert the new rows too."""
    columns = [
        *spec.columns,
        *(name for name in SEQUENCE_COLUMNS if name in target.columns),
    ]
    supplied_cols = [
        name for name in columns if name in changes.columns and name not in spec.key
    ]
    incoming = changes.selectExpr(
        *spec.key,
        *(f"{name} AS _new_{name}" for name in supplied_cols),
        "true AS _supplied",
    )
    update_conditions = _build_update_conditions(spec, supplied_cols)
    defaults = _build_default_columns(spec, changes.columns, load_time)
    is_new = F.col("_stored").isNull()

    def merge_column(name: str) -> Column:
        if name in supplied_cols:
            return F.expr(
                f"IF(_stored IS NULL OR {update_conditions.get(name, 'false')}, _new_{name}, {name}) AS {name}"
            )
        if name in defaults:
            return F.when(is_new, defaults[name]).otherwise(F.col(name)).alias(name)
        return F.col(name)

    action = (
        F.when(is_new, "inserted").when(F.col("_supplied"), "updated").otherwise("kept")
    )
    existing = target.withColumn("_stored", F.lit(True))
    key = list(spec.key)
    joined = (
        _full_outer_join_by_range(existing, incoming, key, row_count)
        if how == "ranges"
        else existing.join(incoming, key, how)
    )
    return joined.select(*map(merge_column, columns), action.alias("action"))


def _full_outer_join_by_range(
    left: DataFrame, right: DataFrame, key: Sequence[str], row_count: int | None
) -> DataFrame:
    """Full outer join two tables with unique keys, using range partitioning instead of hash partitioning."""
    combined = union_by_name([left, right])
    value_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name not in key
    )
    return (
        range_partition(
            combined, key, combined.count() if row_count is None else row_count
        )
        .groupBy(*key)
        .agg(*value_aggs)
    )


def _build_update_conditions(
    spec: TableSpec, supplied_cols: Sequence[str]
) -> dict[str, str]:
    """Map each updatable column of an existing row to the SQL condition under which a change overwrites it."""
    if "last_seq" not in supplied_cols:
        return dict.fromkeys(spec.update, "_supplied")
    is_newer = "_supplied AND (last_seq IS NULL OR _new_last_seq > last_seq)"
    # A row that predates the feed has a null first_seq, so no change counts as older than it.
    is_older = "_new_first_seq < first_seq"
    return {
        name: is_newer if name in (*spec.update, "last_seq") else is_older
        for name in supplied_cols
        if name != "id"
    }


def collapse_changes(
    change_log: DataFrame, spec: TableSpec, order: str = "seq"
) -> DataFrame:
    """Deduplicate a log of upserts into one equivalent change per key.

    The ``update`` columns take their last value and all others their first; ``first_<order>`` and
    ``last_<order>`` record the positions of those values. This uses an aggregate rather than a window, so
    hot keys are partially aggregated before the shuffle, and duplicate rows do not affect the result.
    """
    value_cols = [
        column
        for column in spec.columns
        if column in change_log.columns and column not in spec.key
    ]
    return change_log.groupBy(*spec.key).agg(
        *(
            (F.max_by if column in spec.update else F.min_by)(column, order).alias(
                column
            )
            for column in value_cols
        ),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
    )


def highest_id(df: DataFrame) -> int:
    """Return the highest id in use, or 0 if there is none. New ids start after it."""
    return df.agg(F.max("id")).first()[0] or 0


def assign_ids(df: DataFrame, order_by: Sequence[str], after: int) -> DataFrame:
    """Add a consecutive ``id`` in the given order, starting at ``after + 1``."""
    return add_row_numbers(df, order_by, "id").withColumn("id", F.col("id") + after)


def apply_defaults(df: DataFrame, spec: TableSpec, load_time: datetime) -> DataFrame:
    """Add the table's missing columns with their defaults. Nulls in supplied columns are preserved."""
    return df.withColumns(_build_default_columns(spec, df.columns, load_time))


def _build_default_columns(
    spec: TableSpec, supplied_cols: Sequence[str], load_time: datetime
) -> dict[str, Column]:
    return {
        field.name: F.lit(
            load_time if field.name == "created_at" else field.default
        ).cast(field.type)
        for field in spec.fields
        if field.name not in supplied_cols
    }


def add_audit_columns(
    df: DataFrame, load_time: datetime, user: str = LOAD_USER
) -> DataFrame:
    """Set ``created_at`` and ``created_by`` to the load's timestamp and user."""
    return df.withColumns({"created_at": F.lit(load_time), "created_by": F.lit(user)})


def fetch_scalar_literal(lookup: DataFrame) -> Column:
    """Return the value of a one-column lookup as a literal, or null if it is empty. Raise if it has several rows.

    The lookup is evaluated eagerly, so a job that updates several tables fails before it has written any.
    """
    (field,) = lookup.schema
    rows = lookup.take(2)
    if len(rows) > 1:
        raise ConstraintViolationError(
            f"the lookup of {field.name} finds more than one row"
        )
    return F.lit(rows[0][0] if rows else None).cast(field.dataType)
