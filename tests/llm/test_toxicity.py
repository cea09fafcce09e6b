"""Test toxicity feature extraction and held-out accuracy. All texts and insults are synthetic test data."""

from __future__ import annotations

import random

import pytest

from starload.llm.toxicity import (
    FEATURES,
    extract_dense_features,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

SCHEMA = "doc_id bigint, text string, toxic int, features string"
SLURS = ("grobnak", "zulfing", "merdrak", "snivvel")


def text(seed: int, is_toxic: bool, words: int = 60) -> str:
    rng = random.Random(seed)
    neutral_words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(words)]
    return " ".join(neutral_words + rng.choices(SLURS, k=rng.randint(1, 4) * is_toxic))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(n, text(n, n % 5 == 0), int(n % 5 == 0), "clash") for n in range(1200)]
    near_duplicates = [
        (n, f"{text(0, True)} heliotrope {n}", 1, "clash") for n in range(-300, 0)
    ]
    return spark.createDataFrame(
        [*rows, *near_duplicates, (None, "a", 1, None), (5000, None, None, None)],
        SCHEMA,
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity(corpus, corpus.filter("doc_id < 900"))


def test_classifies_held_out_documents(corpus, model):
    scores = dict(
        score_toxicity(corpus.filter("doc_id BETWEEN 900 AND 1199"), model).collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert {n for n, score in scores.items() if score >= 0.5} == set(
        range(900, 1200, 5)
    )


def test_drop_toxic_handles_edge_case_texts(spark, model):
    toxic = [
        text(1, True, words=200_000),
        f"{text(2, False)} GR0BN4K!!",
        f"{text(3, False)} $n!vvel",
    ]
    clean = [
        None,
        "",
        "?!",
        f"{text(4, False)} heliotrope",
        "",
        text(5, False, words=200_000),
    ]
    documents_df = spark.createDataFrame(
        [(None, doc_text, 1, "clash") for doc_text in toxic + clean], SCHEMA
    ).coalesce(1)
    assert [tuple(row) for row in drop_toxic(documents_df, model).collect()] == [
        (None, t, 1, "clash") for t in clean
    ]


def test_extracts_dense_features(model):
    texts = ["You are an 1d10t!", "idiot", "you", ""]
    targeted, untargeted, _, empty = (
        dict(zip(FEATURES, row)) for row in extract_dense_features(texts, model.lexicon)
    )
    assert targeted["insult_hits"] == untargeted["insult_hits"] > 0
    assert (
        targeted["second_person_proximity"],
        untargeted["second_person_proximity"],
    ) == (pytest.approx(1 / 3), 0)
    assert targeted["obfuscation_rate"] == 3 / 4
    assert (
        targeted["capital_rate"]
        == targeted["exclamation_rate"]
        == targeted["punctuation_rate"]
        == 1 / 18
    )
    assert set(empty.values()) == {0}


def test_single_class_training_predicts_base_rate(corpus):
    model = train_toxicity(corpus, corpus.filter("toxic = 0"), max_labelled_rows=10)
    assert {score for _, score in score_toxicity(corpus, model).collect()} == {0}


def test_generalizes_to_unseen_insult_inflections_from_few_examples(spark):
    stems = [f"{consonant}{vowel}rxu" for consonant in "klmnp" for vowel in "iou"]

    def make_inflected_text(seed: int) -> str:
        inflections = (
            f"{stems[seed % len(stems)]}{suffix}"
            for suffix in text(-seed, False, words=4).split()
        )
        return " ".join([text(seed, False), *inflections])

    rows = [
        (
            n,
            make_inflected_text(n) if n % 8 == 0 else text(n, False),
            int(n % 8 == 0),
            None,
        )
        for n in range(480)
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    model = train_toxicity(documents_df, documents_df.filter("doc_id < 240"))
    flagged = (
        score_toxicity(documents_df.filter("doc_id >= 240"), model)
        .filter("score >= 0.5")
        .collect()
    )
    assert {row.doc_id for row in flagged} == set(range(240, 480, 8))
