"""Tests for array-based tokenisation of arbitrary text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from trendlearn.llm import batches
from trendlearn.llm.corpus import ALPHANUMERIC_WORD_PATTERN, WORD_PATTERN
from trendlearn.llm.spans import rewrite_texts
from trendlearn.llm.words import TokenizedTexts, rolling_hashes

pieces = st.sampled_from(
    ["a", "A", "b", "é", "😀", "\0", " ", "\n", ".", " ", "a" * 7, "b" * 16]
)
texts = st.lists(st.none() | st.lists(pieces, max_size=30).map("".join), max_size=6)


@settings(deadline=None)
@given(texts, st.sampled_from([WORD_PATTERN, ALPHANUMERIC_WORD_PATTERN]))
def test_tokens_and_offsets_match_regex(texts, pattern):
    tokens = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:], pattern)
    indices = np.arange(tokens.counts.sum())
    actual = zip(
        tokens.rows,
        tokens.strings(indices).to_pylist(),
        *tokens.places(indices, indices)
    )
    assert list(actual) == [
        (row, match[0], *match.span())
        for row, text in enumerate(texts)
        for match in re.finditer(pattern, text or "")
    ]


@settings(deadline=None)
@given(texts, st.integers(1, 4))
def test_rolling_hashes_match_iff_windows_are_equal(texts, window_size):
    tokens = TokenizedTexts(pa.array(texts * 2, pa.string()), WORD_PATTERN)
    hashes = rolling_hashes(tokens.hashes(), window_size)[
        tokens.windows(window_size)
    ].tolist()
    windows = [
        w
        for text in texts * 2
        for w in by_hand.windows(by_hand.words(text), window_size)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_chunks_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 5)
    monkeypatch.setattr(batches, "CHUNK_ROWS", 3)
    chunks = batches.iter_chunks(
        pa.array(["ab", "cde", "f", "much too long", None, "", None, "g"])
    )
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_overlapping_spans_are_replaced_once():
    fields = ["start", "end", "replacement"]
    spans = [
        dict(zip(fields, span)) for span in [(1, 4, "X"), (2, 5, "Y"), (6, 7, None)]
    ]
    rewritten = rewrite_texts(
        pa.array(["é1234567", None, "kept"]), pa.array([spans, [], None])
    )
    assert rewritten.to_pylist() == ["éX57", None, "kept"]
