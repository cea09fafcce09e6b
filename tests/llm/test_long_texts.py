"""Test that processing long texts in chunks bounds memory without changing results. All texts are synthetic."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import words
from starload.llm.language_id import CharacterModels, SortedHashTable
from starload.llm.simhash import compute_simhash
from starload.llm.toxicity import Lexicon, extract_dense_features

IDIOT, YOU = np.split(words.hash_words(["idiot you"])[0], 2)
LEXICON = Lexicon(IDIOT, np.array([9.0]), (-3.0, 2.0), IDIOT, YOU)
LETTER_A = SortedHashTable(words.hash_ngrams(np.array([ord("a")]), 1), np.array([0.5]))
UNIGRAM_MODELS = CharacterModels(
    1, ("aa",), ((LETTER_A, SortedHashTable(np.empty(0, np.int64), np.empty(0))),)
)

TEXT_PROCESSORS = {
    "words": lambda texts: np.concatenate(words.hash_words(texts)).tolist(),
    "fingerprints": lambda texts: [
        compute_simhash(text, length) for text in texts for length in (1, 3)
    ],
    "toxicity": lambda texts: extract_dense_features(texts, LEXICON).tolist(),
    "language": lambda texts: np.column_stack(UNIGRAM_MODELS.cross_entropies(texts))
    .round(6)
    .tolist(),
}
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "You", "1d!ot", "É", "春天", "!", " ", " ", "\n", "\xa0"]),
    max_size=30,
).map("".join)


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
@settings(deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4), piece_length=st.integers(1, 9))
def test_results_are_independent_of_chunk_size(reader, texts, piece_length):
    expected = TEXT_PROCESSORS[reader](texts)
    with patch.object(words, "_PIECE_LENGTH", piece_length):
        assert TEXT_PROCESSORS[reader](texts) == expected


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
def test_peak_memory_is_bounded_relative_to_text_size(reader):
    text = "an-uninterruptedly-long-winded sentence " * 25_000
    tracemalloc.start()
    try:
        with patch.object(words, "_PIECE_LENGTH", 10_000):
            TEXT_PROCESSORS[reader]([text])
        assert tracemalloc.get_traced_memory()[1] < 12 * len(text)
    finally:
        tracemalloc.stop()
