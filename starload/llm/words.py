"""Vectorized tokenization: pack a batch of texts into one code point array and hash each word to 64 bits."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and CJK ideographs are written without spaces, so each character is treated as a word.
_CJK_RANGE = (0x3040, 0x9FFF)
_WHITESPACE_PATTERN = re.compile(r"\s", re.ASCII)
# Target segment length in characters. Limits memory use, since the arrays take about 35 bytes per character.
_PIECE_LENGTH = 1 << 19


def split_text(text: str) -> Iterator[str]:
    """Split a text into one or more segments. Each split consumes one whitespace character, so words stay intact."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + _PIECE_LENGTH):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def iter_segment_batches(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield one or more size-bounded batches of ``split_text`` segments, with each segment's source text index."""
    text_indices, segments, length = [], [], 0
    for text_index, text in enumerate(texts):
        for segment in split_text(text):
            if length >= 2 * _PIECE_LENGTH:
                yield np.array(text_indices), segments
                text_indices, segments, length = [], [], 0
            text_indices.append(text_index)
            segments.append(segment)
            length += len(segment)
    yield np.array(text_indices, int), segments


class CodePointBuffer:
    """Concatenated code points of texts. Text ``i`` plus a trailing space is ``codes[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        encoded = " ".join([*texts, ""]).encode("utf-32-le", errors="replace")
        self.codes = np.frombuffer(encoded, "<u4").astype(np.intp)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._present = np.flatnonzero(np.bincount(self.codes))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Apply ``func`` to every character, calling it only once per distinct character."""
        lookup_table = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup_table[self._present] = [func(chr(code)) for code in self._present]
        return lookup_table[self.codes]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(positions, self.bounds)),
        )


def fold(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 for a word delimiter."""
    return (
        ord(character.upper().lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def find_word_spans(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word: a run of non-zero code points, or a single CJK character."""
    in_word = folded != 0
    is_joinable = in_word & ((folded < _CJK_RANGE[0]) | (folded > _CJK_RANGE[1]))
    continues_word = np.concatenate(
        [[False], is_joinable[1:] & is_joinable[:-1], [False]]
    )[: len(folded) + 1]
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of an array in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(values)) * values, out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), len(values))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, ignoring case and punctuation. Return the hashes and each text's offsets into them."""
    hashes = []
    word_counts = np.zeros(len(texts), int)
    for text_indices, segments in iter_segment_batches(texts):
        buffer = CodePointBuffer(
            [unicodedata.normalize("NFKC", segment).casefold() for segment in segments]
        )
        folded = buffer.map(fold, np.uint32)
        starts, ends = find_word_spans(folded)
        hashes.append(SpanHasher(folded)(starts, ends))
        np.add.at(
            word_counts, text_indices, np.diff(np.searchsorted(starts, buffer.bounds))
        )
    return np.concatenate(hashes), np.append(0, np.cumsum(word_counts))


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive values along the last axis."""
    values = values.astype(np.uint64)
    count = max(values.shape[-1] - length + 1, 0)
    hashes = np.full((*values.shape[:-1], count), length, np.uint64)
    for offset in range(length):
        hashes *= np.uint64(_HASH_BASE)
        hashes += values[..., offset : offset + count]
    return _mix_bits(hashes).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes
