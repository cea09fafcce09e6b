"""Test SimHash fingerprints and near-duplicate groups against reference implementations."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from starload.llm.simhash import compute_simhash, find_near_duplicate_groups

SCHEMA = "doc_id bigint, text string, fingerprint string, root int"


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(texts: list[str | None], radius: int) -> dict[int, int]:
    fingerprints = [reference_fingerprint(text) for text in texts]
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += [
                    n
                    for n, other in enumerate(fingerprints)
                    if (fingerprints[node] ^ other).bit_count() <= radius
                ]
    return component_ids


def generate_near_duplicate_chains() -> list[str]:
    """Generate chains of synthetic texts, each differing from its predecessor by one word, in shuffled order."""
    rng, texts = random.Random(1), []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(400)]
        for _ in range(15):
            words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "two  Words",
        "a b c d",
        "ÄB äb\x0bC\x0cd\xa0e\x1cf\x85g",
        "a b c " * 30_000,
    ],
    ids=lambda text: ascii(text[:12]),
)
def test_fingerprint_matches_reference(text):
    assert compute_simhash(text) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "tile_size", "links_per_task"),
    [(2, 1024, 10**6), (2, 1, 5), (5, 4, 10**6)],
)
def test_groups_match_all_pairs_comparison(spark, radius, tile_size, links_per_task):
    texts = [*generate_near_duplicate_chains(), None, "", *["the same text"] * 90]
    documents_df = spark.createDataFrame(
        [(n, text, "x", 0) for n, text in enumerate(texts)], SCHEMA
    ).coalesce(2)
    groups_df = find_near_duplicate_groups(
        documents_df, radius=radius, tile_size=tile_size, links_per_task=links_per_task
    )
    expected = reference_clusters(texts, radius)
    assert len(set(expected.values())) < len(
        {reference_fingerprint(text) for text in texts}
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b c", None, None),
        (7, "A B C", None, None),
        (7, "A B C", None, None),
        (None, "x", None, None),
    ]
    groups = (
        find_near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).coalesce(1))
        .drop("fingerprint")
        .collect()
    )
    assert sorted(map(tuple, groups), key=str) == [
        (7, 7),
        (7, 7),
        (None, 7),
        (None, None),
    ]
