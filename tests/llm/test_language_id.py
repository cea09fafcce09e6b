"""Test the n-gram models against the Kneser-Ney recursion, and language identification on synthetic languages."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starload.llm.language_id import identify_languages, train_language_identifier

SCHEMA = "doc_id bigint, text string, lang string, score string"
SYLLABLES = {
    "aa": "ta ke mi no ra su",
    "bb": "sch ung ver ein tä",
    "cc": "ка ло ми ту",
    "unknown": "xy zw qu oj",
}


def generate_text(language: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (n, generate_text(language, n), language, "clash")
        for language in ("aa", "bb", "cc")
        for n in range(600)
    ]
    edge_case_rows = [
        (None, None, "aa", None),
        (1, "unlabelled", None, None),
        (2, "123", "digits", None),
    ]
    return spark.createDataFrame(rows + edge_case_rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def identifier(corpus):
    return train_language_identifier(corpus, order=3)


def test_probabilities_match_kneser_ney_reference(identifier):
    texts = [f"  {generate_text('aa', n)} " for n in range(600)]
    counts = {
        3: Counter(text[n : n + 3] for text in texts for n in range(len(text) - 2))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        if not (
            context_counts := [
                count
                for other, count in ngram_counts.items()
                if other[:-1] == ngram[:-1]
            ]
        ):
            return reference_probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * reference_probability(ngram[1:])
        ) / sum(context_counts)

    ngrams = ["  t", "tak", "ke ", "tat", "xta", "taz", "ияю"]
    code_points = np.array(
        [[ord(character) for character in ngram] for ngram in ngrams]
    )
    assert next(identifier.models.probabilities(code_points)) == pytest.approx(
        [reference_probability(ngram) for ngram in ngrams]
    )


def test_pruned_models_respect_max_ngrams_and_stay_normalized(corpus):
    models = train_language_identifier(corpus, order=3, max_ngrams=300).models
    assert sum(len(ngrams.hashes) for ngrams, _ in models.arrays) <= 300
    continuations = np.column_stack(
        [np.full(1 << 16, ord("t")), np.full(1 << 16, ord("a")), np.arange(1 << 16)]
    )
    assert [
        probabilities.sum() for probabilities in models.probabilities(continuations)
    ] == pytest.approx([1, 1, 1])


def count_ngrams(models) -> int:
    return sum(len(ngrams.hashes) for ngrams, _ in models.arrays)


def test_no_pruning_within_max_ngrams(corpus, identifier):
    total = count_ngrams(identifier.models)
    assert (
        count_ngrams(
            train_language_identifier(corpus, order=3, max_ngrams=total).models
        )
        == total
    )


def test_partitioned_models_match_unpartitioned_models(spark, corpus, identifier):
    total = count_ngrams(identifier.models)
    partitioned = train_language_identifier(corpus, order=3, part_ngrams=total // 3 + 1)
    sizes = [count_ngrams(part) for part in partitioned.models.parts()]
    assert len(sizes) == 3 and max(sizes) < 0.6 * total
    assert [*partitioned.tolerance, partitioned.sharpness] == pytest.approx(
        [*identifier.tolerance, identifier.sharpness]
    )

    texts = [
        *(generate_text(language, 1000) for language in SYLLABLES),
        "taка schло xyta",
        None,
        "",
        "12",
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)) * 2, "doc_id bigint, text string"
    ).coalesce(1)
    actual, expected = (
        sorted(identify_languages(documents_df, model).collect())
        for model in (partitioned, identifier)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_unseen_texts_are_identified_or_marked_undetermined(spark, identifier):
    cases = [
        *(
            (generate_text(language, 1000).upper(), language)
            for language in ("aa", "bb", "cc")
        ),
        (f"{generate_text('aa', 1, 50)} {generate_text('bb', 1, 200_000)}", "bb"),
        (generate_text("unknown", 1), "und"),
        *((text, "und") for text in (None, "", "12 + 3 ²", "́")),
    ]
    documents_df = spark.createDataFrame(
        [(None, text, "cc", "clash") for text, _ in cases], SCHEMA
    ).coalesce(1)
    predictions = identify_languages(documents_df, identifier).collect()
    assert [row.language for row in predictions] == [language for _, language in cases]
    assert min(row.score for row in predictions[:4]) > 0.99
    assert predictions[4].closest_language != "und"
    assert {
        (row.closest_language, row.score, row.cross_entropy) for row in predictions[5:]
    } == {("und", 0, None)}
