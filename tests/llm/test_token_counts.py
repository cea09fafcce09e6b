"""Test token counting on flat binary files containing documents of known lengths."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from starload.llm.token_counts import count_tokens

SEPARATOR_TOKEN_ID = 256


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1 << 20)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "a.bin": ([0, 6, 0, 0, 100, 5, 7, 1], 0),
        "b.bin": ([3], 20),
        "c.bin": ([], 9),
        "empty.bin": ([], 0),
    }
    expected = set()
    for name, (lengths, tail_length) in files.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            expected.add((name, ordinal, len(tokens), length, True))
            # Two adjacent 1 tokens contain the separator's byte pattern at an unaligned offset.
            tokens += [1] * length + [SEPARATOR_TOKEN_ID]
        if tail_length:
            expected.add((name, len(lengths), len(tokens), tail_length, False))
        np.array(tokens + [1] * tail_length, dtype).tofile(tmp_path / name)
    actual = count_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, dtype, block_tokens=block_tokens
    ).collect()
    assert sorted((Path(path).name, *rest) for path, *rest in actual) == sorted(
        expected
    )


def test_file_truncated_mid_token_ends_with_unterminated_document(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(
        np.array([1, SEPARATOR_TOKEN_ID, 1], "<u2").tobytes()[:-1]
    )
    actual = (
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID, block_tokens=2)
        .drop("path")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(0, 0, 1, True), (1, 2, 0, False)]


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(spark, str(tmp_path), 70_000)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).collect() == []
