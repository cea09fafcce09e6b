"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size token blocks.

Each block is allocated to the source with the highest quotient ``target / (2 * allocated_blocks + 1)``.
Allocations never decrease as the total grows, so shards are allocated incrementally, giving integer quotas that
track the weights both per shard and overall. Each source's documents are shuffled by seed into one stream, which
is repeated for every epoch and split into blocks. Each shard then fills its quota from the next unused blocks,
so no token is repeated until every token in its source has been sampled once.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import create_local_dataframe
from starload.operators.ordering import add_running_totals
from starload.scratch import written

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Caps the size of the broadcast plan, which has one entry per source and shard.
MAX_QUOTAS = 2_000_000
_MAX_BLOCK_TOKENS = 2048
_BLOCKS_PER_TARGET = 500


@dataclass(frozen=True)
class MixResult:
    """The sampling result of ``mix_sources``.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target`` and the number of tokens ``taken``, including repeats. ``spans`` has the token range [``start``, ``end``)
    sampled per ``shard``, ``doc_id`` and ``epoch``. ``quotas`` has the number of ``blocks`` per ``source`` and ``shard``.
    """

    block_tokens: int
    documents: DataFrame
    spans: DataFrame
    quotas: DataFrame


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    total_tokens: int | None = None,
    max_epochs: int = 3,
    shards: int = 8,
    block_tokens: int | None = None,
    seed: int = 0,
) -> MixResult:
    """Allocate ``total_tokens`` (default: the corpus size) across sources by weight.

    ``weights`` is a mapping from source to weight, or a function of all sources sorted by code point, nulls last.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. The block
    size defaults to the largest power of two, up to 2,048, that keeps each target's rounding error within about 0.1%.

    Null is treated as a regular source, and sources without a weight are not sampled. Null or negative sizes count
    as 0. Duplicate rows and null ids are treated as separate documents. Empty input returns empty output. The result
    is deterministic for given rows and seed. Raises ``ValueError`` if sources times shards exceeds ``MAX_QUOTAS``.
    """
    if min(shards, max_epochs, 1 if block_tokens is None else block_tokens) < 1:
        raise ValueError("shards, max_epochs and block_tokens must be positive")
    doc_sizes_df = written(
        documents.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).cast("string").alias("source"),
            F.greatest(size, F.lit(0)).cast("bigint").alias("size"),
        )
    )
    sources, source_sizes = _collect_source_sizes(doc_sizes_df, MAX_QUOTAS // shards)
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(source, 0) for source in sources]
    )
    token_limits = [max_epochs * tokens for tokens in source_sizes]
    targets = allocate_capped_targets(
        source_weights,
        token_limits,
        sum(source_sizes) if total_tokens is None else total_tokens,
    )
    block_size = block_tokens or _choose_block_size(targets)
    total_blocks = round(sum(targets) / block_size)
    block_limits = [limit // block_size for limit in token_limits]
    cumulative_blocks = [
        apportion_sainte_lague(targets, total_blocks * shard // shards, block_limits)
        for shard in range(shards + 1)
    ]
    plan_df = create_local_dataframe(
        documents.sparkSession,
        "source string, source_size bigint, source_start bigint, target double, cuts array<bigint>",
        [
            sources,
            source_sizes,
            list(accumulate(source_sizes, initial=0))[:-1],
            [float(target) for target in targets],
            [
                [count * block_size for count in counts]
                for counts in zip(*cumulative_blocks)
            ],
        ],
    )

    sort_keys = [
        F.col("source").asc_nulls_last(),
        F.xxhash64(F.lit(seed), "doc_id"),
        "doc_id",
        "size",
    ]
    running_totals_df = add_running_totals(
        doc_sizes_df, sort_keys, stream_end=F.col("size")
    )
    broadcast_plan_df = F.broadcast(plan_df.withColumnRenamed("source", "planned"))
    offsets_df = running_totals_df.join(
        broadcast_plan_df, F.expr("source <=> planned")
    ).withColumn("offset", F.expr("stream_end - size - source_start"))
    quotas_df = plan_df.select(
        "source",
        "cuts",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    blocks_col = F.expr(f"(cuts[shard + 1] - cuts[shard]) DIV {block_size} AS blocks")
    return MixResult(
        block_size,
        _compute_sampled_tokens(offsets_df),
        _explode_epoch_spans(offsets_df, max_epochs),
        quotas_df.select("source", "shard", blocks_col),
    )


def allocate_capped_targets(
    weights: Sequence[float], limits: Sequence[int], total: int
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, capping each target at its limit."""
    exact_weights = [Fraction(weight) for weight in weights]
    if len(exact_weights) != len(limits) or any(weight < 0 for weight in exact_weights):
        raise ValueError("each source needs a weight of at least 0")
    targets = [Fraction(0)] * len(exact_weights)
    remaining_total = Fraction(total)
    remaining_weight = sum(exact_weights)
    for i in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: limits[i] / exact_weights[i],
    ):
        targets[i] = min(
            Fraction(limits[i]), remaining_total * exact_weights[i] / remaining_weight
        )
        remaining_total = remaining_total - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def apportion_sainte_lague(
    weights: Sequence[Fraction], total_blocks: int, limits: Sequence[int]
) -> list[int]:
    """Allocate blocks by highest quotient, capping each source at its limit and breaking ties by lowest index.

    An initial pass with a divisor that cannot over-allocate assigns nearly all blocks, however large the total is.
    """
    total_weight = sum(weights)
    if not total_weight:
        return [0] * len(weights)
    initial_blocks = max(total_blocks - len(weights), 0)
    allocations = [
        min(
            int(Fraction(weight) * initial_blocks / total_weight + Fraction(1, 2)),
            limit,
        )
        for weight, limit in zip(weights, limits)
    ]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(weights[index]) / (2 * allocations[index] + 1), index

    heap = sorted(
        make_heap_entry(index)
        for index, weight in enumerate(weights)
        if weight and allocations[index] < limits[index]
    )
    remaining_blocks = total_blocks - sum(allocations)
    while remaining_blocks and heap:
        _, index = heapq.heappop(heap)
        allocations[index] += 1
        remaining_blocks -= 1
        if allocations[index] < limits[index]:
            heapq.heappush(heap, make_heap_entry(index))
    return allocations


def _collect_source_sizes(
    doc_sizes_df: DataFrame, limit: int
) -> tuple[list[str | None], list[int]]:
    totals = dict(doc_sizes_df.groupBy("source").agg(F.sum("size")).take(limit + 1))
    if len(totals) > limit:
        raise ValueError(
            f"cannot plan for more than {limit} sources; group them, or use fewer shards"
        )
    sources = sorted(totals, key=lambda source: (source is None, source))
    return sources, [totals[source] for source in sources]


def _choose_block_size(targets: Sequence[Fraction]) -> int:
    max_block_size = int(
        min((target for target in targets if target), default=0) / _BLOCKS_PER_TARGET
    )
    return min(2 ** max(max_block_size.bit_length() - 1, 0), _MAX_BLOCK_TOKENS)


def _compute_sampled_tokens(offsets_df: DataFrame) -> DataFrame:
    total_sampled = "element_at(cuts, -1)"
    stream_length = "greatest(source_size, 1)"
    taken_expr = f"({total_sampled} DIV {stream_length}) * size + least(greatest({total_sampled} % {stream_length} - offset, 0), size) AS taken"
    return offsets_df.selectExpr(
        "doc_id", "source", "size", "source_size", "target", taken_expr
    )


def _explode_epoch_spans(offsets_df: DataFrame, max_epochs: int) -> DataFrame:
    overlapping_shards = "filter(sequence(0, size(cuts) - 2), n -> greatest(cuts[n], first) < least(cuts[n + 1], first + size))"
    return (
        offsets_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("first", F.expr("epoch * source_size + offset"))
        .withColumn("shard", F.explode(F.expr(overlapping_shards)))
        .selectExpr(
            "shard",
            "source",
            "doc_id",
            "epoch",
            "greatest(cuts[shard] - first, 0) AS start",
            "least(cuts[shard + 1] - first, size) AS end",
        )
    )
