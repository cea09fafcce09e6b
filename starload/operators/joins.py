"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.literals import long_array
from starload.operators.frequencies import Key, find_hot_keys
from starload.scratch import written

# Salted keys are hash-partitioned, so it takes many small salt buckets to fill the partitions evenly.
_SALTS_PER_PARTITION = 16
# A key bitmap has at most 2^22 64-bit words.
_BITMAP_WORD_BITS = 22
# Maximum size in bytes of an id mapping that is broadcast as packed arrays.
_MAX_PACKED_BYTES = 1 << 27
_IDS_PER_ARRAY = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df`` on identically named columns.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise one pass over the keys of ``df``
    finds the hot keys that would overload a shuffle partition. Their rows are salted across several partitions and
    only their matches in ``lookup_df`` are replicated. The salt is a hash of the row, so exact duplicates should
    be dropped or aggregated beforehand. If the plan of ``df`` contains a join, it is materialized before that pass,
    so chained lookups run each join once. ``how`` is inner, left, semi or anti.
    """
    return _join_all(df, {(on,) if isinstance(on, str) else tuple(on): lookup_df}, how)


def star_join(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply ``lookup_join`` to several tables, given as a mapping from join column to lookup table.

    A table that only maps one id to another uses far less memory as packed arrays than as rows. If its measured size
    is within a fixed limit and broadcasts are enabled, it is broadcast in that form to avoid shuffling ``df``.
    """
    packed_joins = {
        column: join_fn
        for column, lookup_df in lookups.items()
        if (join_fn := _plan_packed_lookup(df, lookup_df, column, how))
    }
    joined_df = _join_all(
        df,
        {
            (column,): lookup_df
            for column, lookup_df in lookups.items()
            if column not in packed_joins
        },
        how,
    )
    if not packed_joins:
        return joined_df
    for join_fn in packed_joins.values():
        joined_df = join_fn(joined_df)
    lookup_columns = (
        name for lookup_df in lookups.values() for name in lookup_df.columns
    )
    return joined_df.select(
        *dict.fromkeys([*reversed(list(lookups)), *df.columns, *lookup_columns])
    )


def left_join_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    post_join: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Run a left ``lookup_join`` per join column, applying ``post_join`` to shrink each result before the next shuffle."""
    return _join_all(
        df,
        {(column,): lookup_df for column, lookup_df in lookups.items()},
        "left",
        post_join,
    )


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames with hot keys on either or both sides, such as high-degree nodes in a graph.

    Unless one side is small enough to broadcast, each is salted on its own hot keys and replicated on the other's.
    """
    key = tuple(on)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(key))
    if fits_broadcast(left):
        return F.broadcast(left).join(right, list(key))
    left_hot_keys, right_hot_keys = (
        find_hot_keys(side, [key])[key] for side in (left, right)
    )
    if left_hot_keys:
        left, right = _salt_join_inputs(left, right, key, left_hot_keys, "_left_salt")
    if right_hot_keys:
        right, left = _salt_join_inputs(right, left, key, right_hot_keys, "_right_salt")
    salt_cols = [name for name in ("_left_salt", "_right_salt") if name in left.columns]
    return left.join(right, [*key, *salt_cols]).drop(*salt_cols)


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of a large ``df`` whose key is in a much smaller ``keys_df``. ``df`` is scanned, not shuffled.

    If the keys are too large to broadcast, ``df`` is prefiltered with a bounded-size bitmap and only the rows that
    pass go on to the exact join. False positives are rare up to tens of millions of keys.
    """
    keys_df = keys_df.select(*key)
    candidates, _ = split_by_keys(df, keys_df, key)
    return (
        candidates
        if fits_broadcast(keys_df)
        else candidates.join(keys_df, list(key), "semi")
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not."""
    key = list(key)
    keys_df = keys_df.select(*key)
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), key, "semi"), df.join(
            F.broadcast(keys_df), key, "anti"
        )
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key)
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _BITMAP_WORD_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, "semi"), df.join(
        F.broadcast(bitmap), is_bit_set, "anti"
    )


def has_comparable_key_size(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> bool:
    """Return whether the key columns of ``left`` are estimated to be at least half the size of those of ``right``.

    Always false if the plan of ``left`` contains a join, because joins inflate the estimate.
    """
    left_stats, right_stats = (
        side.select(*key)._jdf.queryExecution().optimizedPlan().stats()
        for side in (left, right)
    )
    return (
        not _has_join(left)
        and 2 * left_stats.sizeInBytes() >= right_stats.sizeInBytes()
    )


def anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], pick_first: bool = True
) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``.

    Spark can only broadcast the right side of an anti join, so a large ``right`` is prefiltered with a semi join,
    which scans it without shuffling it. This reads ``left`` up to three times; disable ``pick_first``
    when ``right`` is not much larger than ``left``.
    """
    right_keys = right.select(*key)
    if pick_first and not fits_broadcast(right_keys):
        right_keys = semi_join(right_keys, left, key)
    return left.join(right_keys, list(key), "anti")


def _join_all(
    df: DataFrame,
    lookups: Mapping[Key, DataFrame],
    how: str,
    post_join: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not fits_broadcast(lookup_df)
    ]
    if shuffle_keys and _has_join(df):
        df = written(df)
    hot_keys = find_hot_keys(df, shuffle_keys)
    for key, lookup_df in lookups.items():
        if key not in hot_keys:
            df = df.join(F.broadcast(lookup_df), list(key), how)
        elif hot_keys[key]:
            salted_df, replicated_df = _salt_join_inputs(
                df, lookup_df, key, hot_keys[key], "_salt"
            )
            df = salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
        else:
            df = df.join(lookup_df, list(key), how)
        if post_join:
            df = post_join(df, *key)
    return df


def _plan_packed_lookup(
    df: DataFrame, lookup_df: DataFrame, key_col: str, how: str
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a join function that broadcasts ``lookup_df`` as packed arrays.

    Returns None unless ``lookup_df`` is an id mapping that benefits from packing.
    """
    is_id_map = [dtype for _, dtype in lookup_df.dtypes] == ["bigint"] * 2 and (
        key_col,
        "bigint",
    ) in df.dtypes
    broadcast_enabled = lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold() > 0
    if (
        not (is_id_map and broadcast_enabled and how in ("inner", "left"))
        or fits_broadcast(lookup_df)
        or _has_join(lookup_df)
    ):
        return None
    (value_col,) = set(lookup_df.columns) - {key_col}
    pairs = (
        lookup_df.select(key_col, value_col)
        .toDF("key", "value")
        .filter("key IS NOT NULL")
    )
    overflow_checks = (
        f"any({name} IS DISTINCT FROM try_cast({name} AS int))"
        for name in pairs.columns
    )
    row_count, *overflow_flags = pairs.selectExpr("count(*)", *overflow_checks).first()
    if (
        row_count * sum(8 if needs_bigint else 4 for needs_bigint in overflow_flags)
        > _MAX_PACKED_BYTES
    ):
        return None
    key_type, value_type = (
        "bigint" if needs_bigint else "int" for needs_bigint in overflow_flags
    )
    num_buckets = row_count // _IDS_PER_ARRAY + 1
    pair = F.struct(
        F.col("key").cast(key_type).alias("key"),
        F.col("value").cast(value_type).alias("value"),
    )
    packed_df = written(
        pairs.groupBy(F.pmod(F.xxhash64("key"), num_buckets).alias("_slot"))
        .agg(F.collect_list(pair).alias("pairs"))
        .selectExpr("_slot", "pairs.key AS _keys", "pairs.value AS _values")
    )
    # Duplicate keys have multiple matches, which only a regular join can return.
    if not packed_df.filter("size(array_distinct(_keys)) < size(_keys)").isEmpty():
        return None
    key_position = F.array_position("_keys", F.col(key_col).try_cast(key_type)).cast(
        "int"
    )

    def join_packed(source_df: DataFrame) -> DataFrame:
        joined_df = source_df.join(
            F.broadcast(packed_df),
            F.pmod(F.xxhash64(key_col), num_buckets) == F.col("_slot"),
            "left",
        )
        joined_df = joined_df.filter(key_position > 0) if how == "inner" else joined_df
        return joined_df.withColumn(
            value_col, F.get("_values", key_position - 1).cast("bigint")
        ).drop(*packed_df.columns)

    return join_packed


def _has_join(df: DataFrame) -> bool:
    return (
        re.search(
            r"^[ :+-]*Join ",
            df._jdf.queryExecution().optimizedPlan().toString(),
            re.MULTILINE,
        )
        is not None
    )


def _salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: Key,
    hot_keys: Mapping[int, float],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of ``skewed_df`` and replicate each row of ``other_df`` for every salt of its key."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(skewed_df.schema[name].dataType) for name in key)
    )
    salts_per_key = (
        math.ceil(skew_factor * _SALTS_PER_PARTITION)
        for skew_factor in hot_keys.values()
    )
    salt_count = F.coalesce(
        F.try_element_at(
            F.map_from_arrays(long_array(hot_keys), long_array(salts_per_key)), key_hash
        ),
        F.lit(1),
    )
    # Derive the salt only from the row's values so that partitioning is deterministic across task retries.
    salted_df = skewed_df.withColumn(
        salt_col, F.pmod(F.hash(*skewed_df.columns), salt_count)
    )
    return salted_df, other_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
