"""Test Sainte-Lague apportionment against sequential allocation, and the source mix against its token targets."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from starload.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    apportion_sainte_lague,
    word_count,
)

SCHEMA = "doc_id bigint, source string, tokens bigint, target string"
WEIGHTS = {"hot": 1, "plain": 2, "tiny": 5, None: 1}


@given(
    strategies.lists(
        strategies.tuples(strategies.integers(0, 12), strategies.integers(0, 40)),
        max_size=6,
    ),
    strategies.integers(0, 90),
)
def test_apportionment_matches_sequential_allocation(parties, total_seats):
    seats = [0] * len(parties)
    for _ in range(total_seats):
        if eligible := [
            n for n, (votes, limit) in enumerate(parties) if votes and seats[n] < limit
        ]:
            seats[
                max(eligible, key=lambda n: Fraction(parties[n][0], 2 * seats[n] + 1))
            ] += 1
    assert (
        apportion_sainte_lague(
            [votes for votes, _ in parties],
            total_seats,
            [limit for _, limit in parties],
        )
        == seats
    )


def test_redistributes_excess_from_capped_targets():
    assert allocate_capped_targets([5, 2, 1, 0], [10, 50, 1000, 1000], 100) == [
        10,
        50,
        40,
        0,
    ]


@pytest.fixture(scope="module")
def documents(spark):
    sources = (
        ["hot"] * 300 + ["plain"] * 60 + ["tiny"] * 2 + [None] * 50 + ["unweighted"] * 5
    )
    rows = [(n, source, n % 37, "clash") for n, source in enumerate(sources)]
    edge_case_rows = [
        (None, "hot", 9, None),
        (900, "plain", None, None),
        (901, "hot", 3000, None),
        rows[1],
    ]
    return spark.createDataFrame(rows + edge_case_rows, SCHEMA).coalesce(2)


def test_quotas_spans_and_documents_are_consistent(documents):
    mix = mix_sources(documents, WEIGHTS, F.col("tokens"), shards=3, block_tokens=16)
    rows = mix.documents.collect()
    spans = mix.spans.collect()
    assert len(rows) == documents.count()
    assert all(0 <= row.taken <= 3 * row.size for row in rows)

    by_source = Counter()
    by_document = Counter()
    by_span = Counter()
    by_shard = Counter()
    for row in rows:
        by_source[row.source] += row.taken
        by_document[row.doc_id] += row.taken
    for span in spans:
        by_span[span.doc_id] += span.end - span.start
        by_shard[span.source, span.shard] += span.end - span.start
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert targets["unweighted"] == 0
    # The two capped sources can only round down, so their remainder is redistributed to the other sources.
    assert all(
        -16 < by_source[source] - target < 2 * 16 for source, target in targets.items()
    )
    assert abs(by_source.total() - sum(targets.values())) <= 16 / 2
    assert by_span == by_document
    assert by_shard == Counter(
        {
            (quota.source, quota.shard): 16 * quota.blocks
            for quota in mix.quotas.collect()
        }
    )


def test_mix_depends_on_seed_but_not_partitioning(documents):
    def run_mix(df, seed):
        return Counter(
            mix_sources(df, WEIGHTS, F.col("tokens"), seed=seed).documents.collect()
        )

    assert (
        run_mix(documents.repartition(5), 0)
        == run_mix(documents, 0)
        != run_mix(documents, 1)
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    texts_df = spark.createDataFrame(
        [[None], [""], [" a\x0bb\xa0c\r\n"], ["w " * 500_000]], "text string"
    )
    assert [count for (count,) in texts_df.select(word_count("text")).collect()] == [
        0,
        0,
        2,
        500_000,
    ]
