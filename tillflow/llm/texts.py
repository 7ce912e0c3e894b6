"""Arrow text batches as flat NumPy arrays, for vectorised processing without per-word loops."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_bounds,
    splitmix64,
    group_indices,
    slice_by_size,
    concat_ranges,
    sliding_reduce,
    sum_by_group,
)

# Working arrays are tens of times larger than the text; this limit keeps them near CPU cache size.
MAX_SLICE_BYTES = 2**19
NEWLINE = ord("\n")

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_text_slices(
    column: pa.Array, max_size: int = MAX_SLICE_BYTES, overhead: int = 64
) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each up to ``max_size`` bytes (tokens for lists).

    Each text adds ``overhead`` to the size, which also caps the row count. An oversized text gets
    its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return slice_by_size(length_fn(column).fill_null(0).to_numpy() + overhead, max_size)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items and offsets of a list column, treating null lists as empty."""
    return column.flatten(), counts_to_bounds(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


class WordWindows(NamedTuple):
    """Sliding word windows: their hashes, first-word indices and per-text offsets."""

    hashes: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray

    def keyed_by_text(self) -> np.ndarray:
        """Return the hashes salted by text index, so they match only within the same text."""
        return self.hashes + splitmix64(group_indices(self.bounds))


class TextBatch:
    """UTF-8 bytes and word boundaries for a batch of texts. A newline is appended to each text."""

    def __init__(self, column: pa.Array):
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.bounds = flatten_bytes(terminated)
        self.in_word = (self.data != ord(" ")) & (self.data - np.uint8(9) > 4)
        transitions = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.word_starts = transitions[0::2].copy()
        self.word_ends = transitions[1::2].copy()
        self.word_bounds = np.searchsorted(self.word_starts, self.bounds)
        self.n_words = np.diff(self.word_bounds)
        self._word_hashes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.n_words)

    @property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if self._word_hashes is None:
            self._word_hashes = self.hash_spans(self.word_starts, self.word_ends)
        return self._word_hashes

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        strided_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (ends - starts + 7) >> 3
        bounds = counts_to_bounds(chunk_counts)
        span_indices = group_indices(bounds)
        chunk_starts = (starts - 8 * bounds[:-1])[span_indices] + np.arange(
            0, 8 * len(span_indices), 8
        )
        remaining_bytes = ends[span_indices] - chunk_starts
        chunks = strided_view[chunk_starts] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes = np.zeros(len(starts), np.uint64)
        np.add.at(
            hashes,
            span_indices,
            splitmix64(chunks + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER),
        )
        return hashes

    def windows(self, width: int) -> WordWindows:
        """Return all sliding windows of ``width`` words that lie within a single text."""
        counts = np.maximum(self.n_words - width + 1, 0)
        first_words = concat_ranges(self.word_bounds[:-1], counts)
        hashes = sliding_reduce(self.word_hashes, width)[first_words]
        return WordWindows(hashes, first_words, counts_to_bounds(counts))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return sum_by_group(mask, self.bounds, np.int64)
