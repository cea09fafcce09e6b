"""Near-duplicate detection using SimHash (Charikar 2002) and an exact, tiled Hamming distance comparison.

If two fingerprints are within Hamming distance ``radius``, their popcounts differ by at most ``radius``. The same
bound holds for the sum of their per-segment popcount differences. Distinct fingerprints are therefore bucketed into
cells by segment popcounts, cells are split into tiles, and only tiles from cells within the radius are compared,
using XOR and popcount. This blocking produces no false negatives.

The segment count grows with the corpus so that each cell holds about one tile. At radius 2, a tile is compared with
3 others for one segment, 21 for four (two million documents) and 157 for twelve (thirty billion).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starload.functions.literals import long_array
from starload.llm.batches import map_texts
from starload.llm.words import split_text
from starload.operators.components import connected_components
from starload.operators.joins import skew_join, lookup_join
from starload.scratch import written

_MAX_SEGMENTS = 14
_MAX_NEIGHBOURS = 2000
_SHINGLE_BATCH_SIZE = 60_000
_EDGE_SCHEMA = "node bigint, component bigint"


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    tile_size: int = 1024,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Text is tokenised on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` forms a
    single shingle. Null and blank texts get fingerprint 0 and are matched normally. Duplicate rows are preserved.
    A row with a null id still connects its neighbours but never supplies the component id. Empty input returns
    empty output. ``tile_size`` and ``links_per_task`` bound per-task memory and do not affect the result.
    """
    if shingle_words < 1 or not 0 <= radius <= 64 or tile_size < 1:
        raise ValueError(
            "shingle_words and tile_size must be positive, and radius between 0 and 64"
        )

    def compute_fingerprints(texts):
        return [[compute_simhash(text, shingle_words) for text in texts]]

    id_columns = [F.col(id_column).alias("doc_id")]
    fingerprints_df = written(
        map_texts(
            documents,
            id_columns,
            text_column,
            compute_fingerprints,
            "fingerprint bigint",
        )
    )
    distinct_df = written(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    tile_pairs_df = _build_tile_pairs(
        distinct_df.select("fingerprint"), radius, tile_size
    )
    edges_df = written(
        tile_pairs_df.mapInArrow(
            partial(_compare_tiles, radius=radius, limit=links_per_task), _EDGE_SCHEMA
        )
    )

    roots_df = _connected_components(edges_df, links_per_task).toDF(
        "fingerprint", "root"
    )
    with_roots_df = written(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup_df = lookup_join(with_roots_df, component_ids_df, "root").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints_df, component_lookup_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_simhash(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes (seed 42)."""
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, chain.from_iterable(_iter_shingles(text, shingle_words))),
        repeat(42),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingles(
    text: str, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield, for each chunk of the text, the word shingles that end in that chunk."""
    carryover, num_words = [], 0
    for chunk in split_text(text):
        words = carryover + chunk.encode().lower().split()
        num_words += len(words) - len(carryover)
        yield zip(*(words[offset:] for offset in range(shingle_words)))
        carryover = words[max(len(words) - shingle_words + 1, 0) :]
    if 0 < num_words < shingle_words:
        yield [carryover]


def _build_tile_pairs(
    fingerprints_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return each unordered pair of tiles whose segment popcounts are within ``radius``, as ``left`` and ``right``."""
    widths = _choose_segment_widths(fingerprints_df.count(), radius, tile_size)
    # Pad the base by the radius so that an out-of-range offset cannot collide with another valid cell key.
    base = max(widths) + radius + 1
    key_offsets = [
        sum(delta * base**i for i, delta in enumerate(deltas))
        for deltas in _neighbour_offsets(len(widths), radius)
    ]

    bucketed_df = fingerprints_df.withColumn("cell", _cell_key(widths, base))
    tile_counts_df = written(
        bucketed_df.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiles_df = written(
        lookup_join(bucketed_df, tile_counts_df, "cell")
        .groupBy(
            "cell", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    forward_offsets = F.explode(
        long_array([offset for offset in key_offsets if offset >= 0])
    ).alias("step")
    left_df = tiles_df.select("*", forward_offsets).selectExpr(
        "cell + step AS cell", "step", "tile AS left_tile", "members AS left"
    )
    pairs_df = skew_join(
        left_df, tiles_df.withColumnRenamed("members", "right"), ["cell"]
    )
    # All tiles of a skewed cell land in one join partition, so repartition the pairs to balance the comparisons.
    repartitioned_df = pairs_df.filter("step > 0 OR left_tile <= tile").repartition(
        "cell", "step", "left_tile", "tile"
    )
    return repartitioned_df.select("left", "right")


def _choose_segment_widths(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Return bit widths for the fewest segments at which a random fingerprint's cell holds about one tile."""
    for num_segments in range(1, _MAX_SEGMENTS + 1):
        widths = [(64 + i) // num_segments for i in range(num_segments)]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        next_neighbour_count = sum(
            2**n * math.comb(num_segments + 1, n) * math.comb(radius, n)
            for n in range(radius + 1)
        )
        if (
            num_fingerprints * collision_probability <= tile_size
            or next_neighbour_count > _MAX_NEIGHBOURS
        ):
            break
    return widths


def _neighbour_offsets(num_segments: int, radius: int) -> list[tuple[int, ...]]:
    """Return all per-segment popcount deltas reachable by flipping at most ``radius`` bits."""
    if num_segments == 0:
        return [()]
    return [
        (delta, *rest)
        for delta in range(-radius, radius + 1)
        for rest in _neighbour_offsets(num_segments - 1, radius - abs(delta))
    ]


def _cell_key(widths: list[int], base: int) -> Column:
    """Encode the segment popcounts as the digits of a single integer key in the given base."""
    cell = F.lit(0)
    for i, width in enumerate(widths):
        segment = F.shiftrightunsigned(
            F.shiftleft("fingerprint", sum(widths[:i])), 64 - width
        )
        cell = cell + F.bit_count(segment).cast("bigint") * base**i
    return cell


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Find fingerprints within ``radius`` in each tile pair, and yield only a forest with the same connectivity."""
    edge_buffer, num_matches = [], 0
    for batch in batches:
        for tile_pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            rows, columns = np.divmod(
                np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius),
                len(right),
            )
            edges = np.stack([left[rows], right[columns]]).view(np.int64)
            edge_buffer.append(edges[:, edges[0] != edges[1]])
            num_matches += len(rows)
            if num_matches >= limit:
                yield _to_star_edges(edge_buffer)
                edge_buffer, num_matches = [], 0
    if edge_buffer:
        yield _to_star_edges(edge_buffer)


def _connected_components(edges_df: DataFrame, limit: int) -> DataFrame:
    """Merge the per-task forests: in a single task for up to ``limit`` edges, otherwise with iterative joins."""
    if edges_df.count() > limit:
        return connected_components(edges_df.toDF("parent", "child"))

    def merge_forests(batches):
        if edge_arrays := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            yield _to_star_edges(edge_arrays)

    return edges_df.coalesce(1).mapInArrow(merge_forests, _EDGE_SCHEMA)


def _to_star_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the lowest node in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_non_root], nodes[root[is_non_root]]], names=["node", "component"]
    )
