"""Maximum inner product search using one vantage-point tree (Yianilos 1993) per shard.

The inner product is not a metric, so each shard's vectors are scaled into the unit ball and lifted onto the unit
sphere with an extra coordinate. Queries are normalised, with that coordinate set to zero. In this space the nearest
neighbour has the largest inner product and the triangle inequality holds.

Each tree is stored as rows in pre-order: the vantage point, the inner subtree (the nearer half of the remaining
points), then the outer subtree. The first row of each subtree stores its minimum and maximum distance from the
parent vantage point. Identical vectors are deduplicated into one point with multiple ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.batches import enumerate_groups
from starload.operators.joins import lookup_join
from starload.scratch import written

_QUERY_BATCH_SIZE = 2048
_MAX_DOT_PRODUCTS_PER_BATCH = 1 << 21
# Upper bounds on the floating-point error of distances and cosines on the unit sphere.
_DISTANCE_ERROR, _COSINE_ERROR = 1e-6, 1e-11
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index: ``points`` holds all tree rows, and ``shards`` the shard count (``parts``) per ``dimension``."""

    points: DataFrame
    shards: DataFrame
    leaf_size: int


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_values: int = 1 << 20,
    leaf_size: int = 256,
) -> VectorIndex:
    """Index all valid vectors, hash-partitioned by id into shards of about ``shard_values`` vector elements.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Vectors of different dimensions are indexed separately and never compared. Duplicate rows are indexed once.
    """
    if leaf_size < 2 or shard_values < 1:
        raise ValueError("leaf_size must be at least 2, and shard_values positive")
    sharded_df, shard_counts_df = _assign_partitions(
        _filter_valid_vectors(vectors, id_column, vector_column), shard_values, "shard"
    )

    def build_tree(table: pa.Table) -> pa.Table:
        unique_vectors, first_indices, point_indices = np.unique(
            _to_matrix(table), axis=0, return_index=True, return_inverse=True
        )
        point_indices, ids = np.unique([point_indices, table["id"].to_numpy()], axis=1)
        id_lists = pa.ListArray.from_arrays(
            np.searchsorted(point_indices, np.arange(len(unique_vectors) + 1)), ids
        )
        order, distance_bounds = _build_tree_layout(
            _lift_to_unit_sphere(unique_vectors)[0], leaf_size
        )
        ordered_table = table.drop_columns("id").take(first_indices[order])
        return pa.table(
            [
                *ordered_table.columns,
                id_lists.take(order),
                np.arange(len(order)),
                *distance_bounds.T,
            ],
            names=output_columns,
        )

    tree_fields_ddl = (
        "ids array<bigint>, position bigint, nearest double, farthest double"
    )
    output_columns = [
        *sharded_df.drop("id").columns,
        "ids",
        "position",
        "nearest",
        "farthest",
    ]
    points_df = sharded_df.groupBy("dimension", "shard").applyInArrow(
        build_tree, f"{sharded_df.drop('id').schema.toDDL()}, {tree_fields_ddl}"
    )
    return VectorIndex(written(points_df, "zstd"), shard_counts_df, leaf_size)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A subtree is pruned if ``factor`` times its distance lower bound exceeds the query's current k-th best distance.
    A factor of 1 gives exact results; larger values trade recall for speed. Scores are always exact double-precision
    inner products, with ties broken by lowest id. Queries that are invalid for indexing return no rows. The rest run
    against each shard in blocks of about ``block_values`` vector elements. Duplicate ids keep their highest score.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    query_blocks_df, block_counts_df = _assign_partitions(
        _filter_valid_vectors(queries, id_column, vector_column), block_values, "block"
    )
    leaf_size = index.leaf_size

    def search_block(points: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if points.num_rows:
            tree = _VantagePointTree(points.sort_by("position"), leaf_size)
            for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE):
                results.append(
                    _BatchSearch(
                        tree,
                        query_block.slice(start, _QUERY_BATCH_SIZE),
                        k,
                        factor,
                        skip_own_id,
                    ).run()
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "vec_id", "score"],
        )

    group_keys = ["dimension", "shard", "block"]
    grouped_points = _replicate_across_partitions(
        index.points, block_counts_df, "block"
    ).groupBy(*group_keys)
    candidates_df = grouped_points.cogroup(
        _replicate_across_partitions(query_blocks_df, index.shards, "shard").groupBy(
            *group_keys
        )
    ).applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates_df.withColumn("rank", F.dense_rank().over(rank_window))
        .filter(F.col("rank") <= k)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors_df.filter(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.withColumn("dimension", F.size("vector"))


def _assign_partitions(
    df: DataFrame, values_per_partition: int, partition_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a partition id added, and the partition count (``parts``) per dimension."""
    partition_counts_df = written(
        df.groupBy("dimension").agg(
            F.ceil(F.sum("dimension") / values_per_partition).alias("parts")
        )
    )
    partitioned_df = lookup_join(df, partition_counts_df, "dimension").withColumn(
        partition_column, F.pmod(F.xxhash64("id"), F.col("parts"))
    )
    return partitioned_df.drop("parts"), partition_counts_df


def _replicate_across_partitions(
    df: DataFrame, partition_counts_df: DataFrame, partition_column: str
) -> DataFrame:
    return (
        lookup_join(df, partition_counts_df, "dimension")
        .withColumn(partition_column, F.expr("explode(sequence(0, parts - 1))"))
        .drop("parts")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )


def _norms(matrix: np.ndarray) -> np.ndarray:
    max_abs = np.abs(matrix).max(axis=1)
    return max_abs * np.linalg.norm(matrix / max_abs[:, None], axis=1)


def _lift_to_unit_sphere(matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors lifted onto the unit sphere, and the maximum norm used to scale them."""
    norms = _norms(matrix)
    scale = norms.max()
    return np.column_stack([matrix / scale, np.sqrt(1 - (norms / scale) ** 2)]), scale


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _build_tree_layout(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in pre-order, and each subtree's distance bounds stored at its first position."""
    order = np.arange(len(points))
    distance_bounds = np.zeros((len(points), 2))
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start > leaf_size:
            # Pick the point farthest from the parent's vantage point: boundary points give the widest distance spread.
            order[[start, stop - 1]] = order[[stop - 1, start]]
            descendants = order[start + 1 : stop]
            distances = _cosine_to_euclidean(points[descendants] @ points[order[start]])
            descendants[:] = descendants[np.argsort(distances, kind="stable")]
            distances.sort()
            for child_start, child_stop in _child_ranges(start, stop):
                distance_bounds[child_start] = (
                    distances[child_start - start - 1],
                    distances[child_stop - start - 2],
                )
                stack.append((child_start, child_stop))
    return order, distance_bounds


class _VantagePointTree:
    def __init__(self, points: pa.Table, leaf_size: int) -> None:
        ids = points["ids"].combine_chunks()
        self.ids = ids.flatten().to_numpy()
        self.id_counts = ids.value_lengths().to_numpy()
        self.first_ids = np.cumsum(self.id_counts) - self.id_counts
        self.vectors = _to_matrix(points)
        self.leaf_size = leaf_size
        self.nearest = points["nearest"].to_numpy()
        self.farthest = points["farthest"].to_numpy()
        lifted, self.scale = _lift_to_unit_sphere(self.vectors)
        self.scaled = np.ascontiguousarray(lifted[:, :-1])


class _BatchSearch:
    """Vectorised traversal of one tree for a batch of queries, each visiting its nearer subtree first."""

    def __init__(
        self,
        tree: _VantagePointTree,
        queries: pa.Table,
        k: int,
        factor: float,
        skip_own_id: bool,
    ) -> None:
        self._tree = tree
        self._k = k
        self._factor = factor
        self._skip_own_id = skip_own_id
        self._ids = queries["id"].to_numpy()
        self._vectors = _to_matrix(queries)
        self._norms = _norms(self._vectors)
        self._directions = self._vectors / self._norms[:, None]
        self._best_scores = np.full((len(self._ids), k), -np.inf)
        self._best_ids = np.full((len(self._ids), k), _SENTINEL_ID)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self._visit(0, len(self._tree.vectors), np.arange(len(self._ids)))
        has_result = self._best_scores > -np.inf
        return (
            np.repeat(self._ids, has_result.sum(axis=1)),
            self._best_ids[has_result],
            self._best_scores[has_result],
        )

    def _visit(self, start: int, stop: int, active_queries: np.ndarray) -> None:
        if not len(active_queries):
            return
        if stop - start <= self._tree.leaf_size:
            self._offer(start, stop, active_queries)
            return
        distances = _cosine_to_euclidean(
            self._offer(start, start + 1, active_queries)[:, 0]
        )
        inner, outer = _child_ranges(start, stop)
        is_inside = distances < self._tree.nearest[outer[0]]
        for (child_start, child_stop), visit_mask in (
            (inner, is_inside),
            (outer, True),
            (inner, ~is_inside),
        ):
            lower_bound = np.maximum(
                self._tree.nearest[child_start] - distances,
                distances - self._tree.farthest[child_start],
            )
            is_pruned = (
                lower_bound - _DISTANCE_ERROR
            ) * self._factor > _cosine_to_euclidean(
                self._cosine_to_beat(active_queries)
            )
            self._visit(
                child_start, child_stop, active_queries[visit_mask & ~is_pruned]
            )

    def _cosine_to_beat(self, active_queries: np.ndarray) -> np.ndarray:
        return (
            self._best_scores[active_queries, -1]
            / self._norms[active_queries]
            / self._tree.scale
        )

    def _offer(self, start: int, stop: int, active_queries: np.ndarray) -> np.ndarray:
        """Update the active queries' top-k results with points in [start, stop), and return the query-point cosines."""
        cosines = self._directions[active_queries] @ self._tree.scaled[start:stop].T
        thresholds = self._cosine_to_beat(active_queries)
        if stop - start > self._k + 1 and (is_unset := np.isinf(thresholds)).any():
            thresholds[is_unset] = np.partition(
                cosines[is_unset], -self._k - 1, axis=1
            )[:, -self._k - 1]
        rows, columns = np.nonzero(cosines >= thresholds[:, None] - _COSINE_ERROR)
        query_indices = active_queries[rows]
        point_indices = start + columns
        batch_size = max(_MAX_DOT_PRODUCTS_PER_BATCH // self._vectors.shape[1], 1)
        for offset in range(0, len(query_indices), batch_size):
            self._admit(
                query_indices[offset : offset + batch_size],
                point_indices[offset : offset + batch_size],
            )
        return cosines

    def _admit(self, query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        # Score element-wise: a matrix product may round identical vectors differently and break ties arbitrarily.
        exact_scores = (
            self._vectors[query_indices] * self._tree.vectors[point_indices]
        ).sum(axis=1)
        pair_indices, id_offsets = enumerate_groups(
            np.minimum(self._tree.id_counts[point_indices], self._k + 1)
        )
        candidate_ids = self._tree.ids[
            self._tree.first_ids[point_indices[pair_indices]] + id_offsets
        ]
        if self._skip_own_id:
            is_not_self = candidate_ids != self._ids[query_indices[pair_indices]]
            pair_indices = pair_indices[is_not_self]
            candidate_ids = candidate_ids[is_not_self]
        updated_queries = np.unique(query_indices)
        query_keys = np.concatenate(
            [np.repeat(updated_queries, self._k), query_indices[pair_indices]]
        )
        scores = np.concatenate(
            [self._best_scores[updated_queries].ravel(), exact_scores[pair_indices]]
        )
        ids = np.concatenate([self._best_ids[updated_queries].ravel(), candidate_ids])
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self._best_scores[updated_queries], self._best_ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
