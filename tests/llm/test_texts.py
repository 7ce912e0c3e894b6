"""Tests for the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import words
from tillflow.llm.arrays import slice_by_size, sliding_reduce
from tillflow.llm.texts import TextBatch

TEXTS = st.lists(
    st.none() | st.text("ab\0é😀 \t\n\r\x0b\x0c\x1c\x85\xa0", max_size=40), max_size=6
)


@given(TEXTS, st.integers(1, 5))
def test_window_hashes_match_iff_words_match(texts, width):
    batch = TextBatch(pa.array(["skipped", *texts], pa.string())[1:])
    assert batch.n_words.tolist() == [len(words(text)) for text in texts]
    ngrams = [
        tuple(tokens[start : start + width])
        for tokens in map(words, texts)
        for start in range(len(tokens) - width + 1)
    ]
    hashes = batch.windows(width).hashes.tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_reduce_matches_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == expected


@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_slice_by_size_respects_limit_and_covers_input(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(len(chunk) == 1 or sum(chunk) <= limit for chunk in chunks)
