"""Test WAND retrieval against brute-force scoring, and contamination detection on synthetic documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starload.llm.decontamination import find_contamination, split_question_answer
from starload.llm.wand import InvertedIndex

QUESTION = "Which river runs through the old town of the island that the three painters visited in spring?"
ANSWER = "It is the narrow green river that rises behind the northern hills"
LONG_ITEM = " ".join(f"q{n}" for n in range(700))
STORY = " ".join(f"s{n}" for n in range(50)) + ". So it ends."
CJK_TEXT = "春天的时候三位画家访问了哪一座小岛"


@pytest.mark.parametrize("seed", range(20))
def test_retrieval_matches_brute_force_scoring(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.geometric(0.2, (30, 80)) * (
        rng.random((30, 80)) < rng.random((30, 1)) ** 3
    )
    query_mask = rng.random((25, 34)) < rng.random((25, 1))
    terms, items = np.nonzero(impacts)
    index = InvertedIndex(
        terms, items, impacts[terms, items], block_size=int(rng.integers(1, 9))
    )
    scores = query_mask[:, :30] @ impacts
    threshold = int(rng.integers(1, 60))
    expected = [
        (query, item, scores[query, item])
        for query, item in zip(*np.nonzero(scores >= threshold))
    ]
    assert sorted(zip(*index.search(*np.nonzero(query_mask), threshold))) == expected


def make_filler_text(num_words: int) -> str:
    return " ".join(
        random.Random(num_words).choices(
            [*QUESTION.split(), *(f"w{n}" for n in range(50))], k=num_words
        )
    )


@pytest.mark.parametrize("index_words", [10**6, 400])
def test_detects_injected_items_without_false_positives(spark, index_words):
    cases = [
        (
            f"{make_filler_text(90)} {QUESTION} {ANSWER} {make_filler_text(40)}",
            1,
            "question_and_answer",
        ),
        (QUESTION.upper().replace(" ", "!!\n"), 1, "question"),
        (QUESTION.replace("island", "peninsula"), 1, "question"),
        (f"{make_filler_text(200_000)} {ANSWER}", 1, "answer"),
        *(
            (
                f"{make_filler_text(offset)} {LONG_ITEM} {make_filler_text(900)}",
                2,
                "question",
            )
            for offset in (0, 699, 701, 1399)
        ),
        (
            f"{make_filler_text(30)} {' '.join(STORY.split()[10:24])} {make_filler_text(31)}",
            6,
            "question",
        ),
        (STORY, 6, "question_and_answer"),
        (f"他问{CJK_TEXT}呢", 3, "question"),
        *(
            (text, None, None)
            for text in (
                None,
                "",
                make_filler_text(5000),
                "the old town of the",
                "word",
            )
        ),
    ]
    documents_df = spark.createDataFrame(
        [(n, text, -1) for n, (text, _, _) in enumerate(cases)],
        "doc_id bigint, text string, item_id int",
    )
    item_rows = [(1, f"{QUESTION} {ANSWER}")] * 2 + [
        (2, LONG_ITEM),
        (3, CJK_TEXT),
        (4, None),
        (5, "word"),
        (None, "?"),
    ]
    item_rows.append((6, STORY))
    items_df = split_question_answer(
        spark.createDataFrame(item_rows, "item_id bigint, text string").coalesce(1)
    )
    matches = find_contamination(
        documents_df.coalesce(2), items_df, index_words=index_words
    ).collect()
    expected = [
        (n, item_id, leaked) for n, (_, item_id, leaked) in enumerate(cases) if item_id
    ]
    assert sorted((row.doc_id, row.item_id, row.leaked) for row in matches) == expected
    assert {tuple(row[2:5]) for row in matches if row.item_id == 2} == {(1, 1, None)}


def test_detects_quote_at_any_offset_in_long_item(spark):
    words = [f"w{n}" for n in range(500)]
    items_df = spark.createDataFrame(
        [(7, " ".join(words), "yes")], "item_id long, question string, answer string"
    )
    quotes = [
        (start, f"as they say {' '.join(words[start : start + 13])} and so on")
        for start in range(488)
    ]
    negatives = [(-1, " ".join(words[100:112])), (-2, " ".join(reversed(words)))]
    matches = find_contamination(
        spark.createDataFrame(quotes + negatives, "doc_id long, text string"), items_df
    ).collect()
    assert sorted((row.doc_id, row.item_id, row.leaked) for row in matches) == [
        (n, 7, "question") for n in range(488)
    ]


def test_detects_quote_spanning_question_answer_boundary(spark):
    items, quotes, negatives = [], [], []
    for item_id, answer_length in enumerate((8, 30)):
        words = [f"i{item_id}w{n}" for n in range(30 + answer_length)]
        items.append((item_id, " ".join(words[:30]), " ".join(words[30:])))
        quotes += [
            (start, " ".join(words[start : start + 13]))
            for start in range(len(words) - 12)
        ]
        negatives += [
            (-1, " ".join(words[start : start + 12]))
            for start in range(len(words) - 11)
        ]
    matches = find_contamination(
        spark.createDataFrame(quotes + negatives, "doc_id long, text string").coalesce(
            1
        ),
        spark.createDataFrame(
            items, "item_id long, question string, answer string"
        ).coalesce(1),
    ).collect()
    assert len(matches) == len(quotes)
    assert {(row.item_id, row.doc_id): row.leaked for row in matches} == {
        **{
            (0, start): "question" if start < 21 else "question_and_answer"
            for start in range(24)
        },
        **{(0, start): "answer" for start in (24, 25)},
        **{(1, start): "question" if start < 24 else "answer" for start in range(48)},
    }


def test_retrieves_low_scoring_leaks_of_long_items(spark):
    def make_text(prefix: str, stop: int, start: int = 0) -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, stop))

    items = [
        (0, make_text("a", 90), make_text("b", 10)),
        (1, make_text("c", 10), make_text("d", 200)),
        (2, make_text("e", 90), make_text("f", 20)),
    ]
    items.append((3, make_text("g", 90), "no " * 10))
    items += [
        (item_id, f"{make_text('shared', 13)} {make_text(f'i{item_id}w', 80)}", "yes")
        for item_id in range(4, 24)
    ]
    documents = [
        make_text("b", 10),
        make_text("c", 10),
        f"{make_text('f', 5)} and {make_text('f', 20, 15)}",
        "no " * 10,
    ]
    documents += [make_text("shared", 13), make_text("b", 9), make_text("shared", 12)]
    matches = find_contamination(
        spark.createDataFrame(
            list(enumerate(documents)), "doc_id long, text string"
        ).coalesce(1),
        spark.createDataFrame(
            items, "item_id long, question string, answer string"
        ).coalesce(1),
    ).collect()
    expected = [
        (0, 0, "answer"),
        (1, 1, "question"),
        (2, 2, "answer"),
        (3, 3, "answer"),
    ]
    expected += [(4, item_id, "question") for item_id in range(4, 24)]
    assert sorted((row.doc_id, row.item_id, row.leaked) for row in matches) == expected
    assert all(0 < row.score < 0.25 for row in matches)
