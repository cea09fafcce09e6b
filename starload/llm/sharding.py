"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard owns many virtual nodes on a hash ring, and each key hashes to a ring position. A position is assigned
to the first node clockwise whose shard has enough remaining capacity, which bounds the load per shard. Keys and
nodes keep their ring locations when a shard is added, so only the new shard's share and any overflow are reassigned.

Spark aggregates the load per position, so placement on the driver only processes a fixed number of totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.functions.literals import long_array
from starload.operators.ordering import add_row_numbers

# A position is considered hot if its load exceeds this multiple of the mean.
_HOT_POSITION_FACTOR = 4
# 2^64 divided by the golden ratio: any number of successive increments spreads about evenly over the 64-bit range.
_GOLDEN_RATIO_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    id_column: str = "doc_id",
    slack: float = 0.0001,
    virtual_nodes: int = 256,
    positions: int = 65_536,
    seed: int = 0,
    space_copies: bool = False,
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the row's contiguous 0-based index in a seeded shuffle of its shard.

    Shard capacity is ``1 + slack`` times the mean shard size. Positions are placed in descending load order, and any
    that fits no shard goes to the least loaded one, so a shard exceeds the mean by at most the slack or one position.
    Use at least a few hundred ``positions`` per shard, and keep ``positions`` unchanged when adding shards.

    Rows with the same key are co-located as long as the load bound allows. Only hot keys that fit no shard are salted
    by id, heaviest first until the bound holds; rows with the same key and id stay co-located even then. Null keys
    and ids are treated as regular values, and null or negative sizes count as 0. Existing ``shard`` and ``slot``
    columns are overwritten. Empty input returns empty output.

    Rows with the same key and id get adjacent slots. With ``space_copies``, duplicates that are consecutive in the
    input, such as the epochs of a mix, get slots far apart within their shard. This requires the input order to be
    the same on every read, as it is for a materialised table.
    """
    if min(shards, virtual_nodes, positions) < 1 or slack < 0:
        raise ValueError(
            "shards, virtual_nodes and positions must be positive, and slack at least 0"
        )
    hashed_df = df.select(
        F.struct(*(df[f"`{name}`"] for name in df.drop("shard", "slot").columns)).alias(
            "row"
        ),
        F.xxhash64(key).alias("key_hash"),
        F.pmod(F.xxhash64(key), F.lit(positions)).cast("int").alias("position"),
        F.xxhash64(F.lit(seed), id_column, key).alias("draw"),
        F.greatest(size, F.lit(0)).cast("bigint").alias("size"),
    )
    ring = HashRing(shards, virtual_nodes, positions)
    loads, row_counts, max_row_size = _collect_position_totals(hashed_df, positions)
    capacity = math.ceil(loads.sum() * (1 + slack) / shards)
    hot_threshold = max(max_row_size, _HOT_POSITION_FACTOR * loads.mean())

    salted_df = hashed_df
    unsalted_loads = loads.copy()
    salted_keys = []
    while oversized_positions := _find_oversized_positions(
        ring, loads, unsalted_loads, capacity, hot_threshold
    ):
        for position, load, key_hash in _find_heaviest_keys(
            hashed_df.where(~F.col("key_hash").isin(salted_keys)), oversized_positions
        ):
            unsalted_loads[position] -= load
            salted_keys.append(key_hash)
        salted_position = F.when(
            F.col("key_hash").isin(salted_keys),
            F.pmod("draw", F.lit(positions)).cast("int"),
        )
        salted_df = hashed_df.withColumn(
            "position", salted_position.otherwise(F.col("position"))
        )
        loads, row_counts, _ = _collect_position_totals(salted_df, positions)
    shard_by_position = ring.place(loads, capacity)

    sharded_df = salted_df.select(
        "row",
        "draw",
        F.get(long_array(shard_by_position.tolist()), "position")
        .cast("int")
        .alias("shard"),
    )
    if space_copies:
        sharded_df = sharded_df.mapInArrow(_rehash_duplicates, sharded_df.schema)
    shard_offsets = accumulate(
        np.bincount(shard_by_position, row_counts, shards).astype(int).tolist(),
        initial=0,
    )
    slot = F.col("number") - 1 - F.get(long_array(list(shard_offsets)), "shard")
    return add_row_numbers(sharded_df, ["shard", "draw"], "number").select(
        "row.*", "shard", slot.alias("slot")
    )


class HashRing:
    """A consistent-hash ring of virtual nodes in clockwise order. A node's location is independent of other shards."""

    def __init__(self, shards: int, virtual_nodes: int, positions: int) -> None:
        nodes = sorted(
            (xxh64_intdigest(f"{shard}/{node}".encode()) / 2**64, shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self._shards = shards
        self._owners = [shard for _, shard in nodes]
        self._next_node = np.searchsorted(
            [point for point, _ in nodes], np.arange(positions) / positions
        ) % len(nodes)

    def place(self, loads: np.ndarray, capacity: int) -> np.ndarray:
        """Return the shard assigned to each ring position."""
        shard_by_position = np.array(self._owners)[self._next_node]
        remaining_capacity = [capacity] * self._shards
        for position in np.argsort(-loads, kind="stable")[
            : np.count_nonzero(loads)
        ].tolist():
            load = int(loads[position])
            node = int(self._next_node[position])
            required_capacity = (
                load
                if load <= remaining_capacity[self._owners[node]]
                else min(load, max(remaining_capacity))
            )
            while remaining_capacity[self._owners[node]] < required_capacity:
                node = (node + 1) % len(self._owners)
            shard_by_position[position] = self._owners[node]
            remaining_capacity[self._owners[node]] -= load
        return shard_by_position


def _find_oversized_positions(
    ring: HashRing,
    loads: np.ndarray,
    unsalted_loads: np.ndarray,
    capacity: int,
    hot_threshold: float,
) -> list[int]:
    """Return the hot positions that fit no shard, heaviest first, until the rest satisfy the load bound.

    Only the unsalted part of a load can be redistributed. Non-hot positions are placed last and never violate the bound.
    """
    loads = loads.copy()
    is_movable = unsalted_loads > hot_threshold
    oversized_positions = []
    while is_movable.any():
        loads[loads <= hot_threshold] = 0
        shard_by_position = ring.place(loads, capacity)
        candidates = np.flatnonzero(
            is_movable
            & (np.bincount(shard_by_position, loads) > capacity + hot_threshold)[
                shard_by_position
            ]
        )
        if not len(candidates):
            break
        # A shard's lightest position was placed last, so it is the one that caused the overflow.
        overflow_positions = (
            pd.Series(loads[candidates], candidates)
            .groupby(shard_by_position[candidates])
            .idxmin()
            .to_numpy()
        )
        position = int(overflow_positions[loads[overflow_positions].argmax()])
        oversized_positions.append(position)
        loads[position] -= unsalted_loads[position]
        is_movable[position] = False
    return oversized_positions


def _find_heaviest_keys(hashed_df: DataFrame, positions: list[int]) -> list[Row]:
    """Return ``(position, load, key_hash)`` for the heaviest key at each of the given positions."""
    grouped_by_key = hashed_df.where(F.col("position").isin(positions)).groupBy(
        "position", "key_hash"
    )
    key_loads_df = grouped_by_key.agg(F.sum("size").alias("load"))
    heaviest_df = key_loads_df.groupBy("position").agg(
        F.max(F.struct("load", "key_hash")).alias("heaviest")
    )
    return heaviest_df.select("position", "heaviest.*").collect()


def _rehash_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offset each ``draw`` by one increment per earlier duplicate in its batch or in a run carried over into it."""
    last_draw, carried_count = 0, 0
    for batch in filter(len, batches):
        draws = batch["draw"].to_numpy()
        duplicate_indices = pd.Series(draws).groupby(
            draws
        ).cumcount().to_numpy() + carried_count * (draws == last_draw)
        last_draw = draws[-1]
        carried_count = duplicate_indices[-1] + 1
        rehashed_draws = (
            draws.view(np.uint64)
            + duplicate_indices.astype(np.uint64) * _GOLDEN_RATIO_INCREMENT
        ).view(np.int64)
        yield batch.set_column(
            batch.schema.get_field_index("draw"),
            batch.schema.field("draw"),
            pa.array(rehashed_draws),
        )


def _collect_position_totals(
    hashed_df: DataFrame, num_positions: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the load and row count per position, and the maximum row size."""
    totals = (
        hashed_df.groupBy("position")
        .agg(F.sum("size"), F.count("*"), F.max("size"))
        .toArrow()
    )
    occupied_positions, *aggregates = (column.to_numpy() for column in totals.columns)
    stats = np.zeros((3, num_positions), np.int64)
    stats[:, occupied_positions] = aggregates
    return stats[0], stats[1], int(stats[2].max())
