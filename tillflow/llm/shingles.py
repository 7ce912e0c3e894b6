"""Task-local word shingling: pigeonhole signatures and exact Jaccard similarity."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    Combine,
    counts_to_bounds,
    chain,
    splitmix64,
    group_indices,
    concat_ranges,
    sliding_reduce,
    sum_by_group,
)
from tillflow.llm.texts import TextBatch, build_binary_column

# Maximum set size of each band. Wider bands put fewer sets in two bands but need more segments.
_BAND_UPPER_BOUNDS = np.ceil(16 * 1.5 ** np.arange(48)).astype(np.int64)
_MAX_INCIDENCE_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the Jaccard similarity threshold in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def greatest_distance(
        self, sizes: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference between a set and a similar set in a band.

        Two sets are compared in the size band of the smaller one.
        """
        max_match_sizes = np.where(
            sizes <= upper_bounds, sizes * 100 // self.percent, upper_bounds
        )
        return (sizes + max_match_sizes) * (100 - self.percent) // (100 + self.percent)


class ShingleSets:
    """Hashed shingle sets of a batch, with one *claim* per set and size band that may hold a match.

    Each band partitions the hash space into segments. By the pigeonhole principle, two sets that
    differ in fewer than a claim's ``needed`` shingles agree on at least one of any ``needed``
    segments.
    """

    def __init__(self, column: pa.Array, similarity: SimilarityConfig):
        texts = TextBatch(pc.ascii_lower(column))
        self._hashes, self._bounds = _build_shingles(
            texts, texts.word_hashes, similarity.words, chain
        )
        self.sizes = np.diff(self._bounds)

        min_bands = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-self.sizes * similarity.percent // 100)
        )
        band_counts = (
            np.searchsorted(_BAND_UPPER_BOUNDS, self.sizes) - min_bands + 1
        ) * (self.sizes > 0)
        self.claim_bounds = counts_to_bounds(band_counts)
        self.claim_set = group_indices(self.claim_bounds)
        self.band = concat_ranges(min_bands, band_counts)
        upper_bounds = _BAND_UPPER_BOUNDS[self.band]
        self.needed = (
            similarity.greatest_distance(self.sizes[self.claim_set], upper_bounds) + 1
        )
        # Extra segments let a set skip those that are empty or contain only boilerplate.
        self._segment_counts = (
            similarity.greatest_distance(upper_bounds, upper_bounds) * 9 // 8 + 5
        )
        self._segment_bounds = counts_to_bounds(self._segment_counts)
        self.segment_claim = group_indices(self._segment_bounds)
        self.segment_number = concat_ranges(0, self._segment_counts)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        sets = (self._hashes[start:end] for start, end in pairwise(self._bounds))
        return pa.array(
            [hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets]
        )

    def claim_ids(self, digests: pa.Array) -> np.ndarray:
        """Return a hash of each claim's set and band."""
        digest_prefixes = np.frombuffer(b"".join(digests.to_pylist()), np.uint64)[::2]
        return chain(digest_prefixes[self.claim_set], self.band.view(np.uint64))

    def subsets(self) -> np.ndarray:
        """Return the signature of the shingles in each segment of each claim."""
        return self._signatures(*self._members())

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment and its leave-one-out signature for each shingle of each claim."""
        segments, mixed_hashes = self._members()
        return (
            segments,
            self._signatures(segments, mixed_hashes)[segments] - mixed_hashes,
        )

    def _members(self) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[self.claim_set]
        hashes = self._hashes[concat_ranges(self._bounds[self.claim_set], sizes)]
        segment_numbers = (hashes >> 33).view(np.int64) * np.repeat(
            self._segment_counts, sizes
        ) >> 31
        return segment_numbers + np.repeat(
            self._segment_bounds[:-1], sizes
        ), splitmix64(hashes)

    def _signatures(self, segments: np.ndarray, mixed_hashes: np.ndarray) -> np.ndarray:
        signatures = splitmix64(
            self.segment_number * len(_BAND_UPPER_BOUNDS)
            + self.band[self.segment_claim]
        )
        np.add.at(signatures, segments, mixed_hashes)
        return signatures


def find_exact_jaccard_pairs(
    column: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return the similar pairs in a bounded batch as row indices ``a < b`` and Jaccard similarity.

    Words and shingles are dictionary-encoded, so hash collisions cannot affect the result.
    """
    texts = TextBatch(pc.ascii_lower(column))
    words = build_binary_column(
        texts.data[texts.in_word], counts_to_bounds(texts.word_ends - texts.word_starts)
    )
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    shingles, bounds = _build_shingles(
        texts, word_ids, similarity.words, _dictionary_encode_pairs
    )

    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    rows = group_indices(bounds)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
    intersections = np.zeros((len(texts), len(texts)))
    block_width = _MAX_INCIDENCE_CELLS // len(texts)
    for start in range(0, is_shared.sum(), block_width):
        in_block = (start <= columns) & (columns < start + block_width)
        incidence = np.zeros(
            (len(texts), columns[in_block].max() - start + 1), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += incidence @ incidence.T
    unions = np.add.outer(np.diff(bounds), np.diff(bounds)) - intersections
    a, b = np.nonzero(np.triu(100 * intersections >= similarity.percent * unions, 1))
    return a, b, intersections[a, b] / unions[a, b]


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges ``(src, dst)``."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _build_shingles(
    texts: TextBatch, word_ids: np.ndarray, width: int, combine: Combine
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their bounds, padding short texts to one shingle."""
    padded_lengths = np.maximum(texts.n_words, width)
    starts = counts_to_bounds(padded_lengths)
    padded = np.zeros(starts[-1], word_ids.dtype)
    padded[concat_ranges(starts[:-1], texts.n_words)] = word_ids
    counts = (padded_lengths - width + 1) * (texts.n_words > 0)
    shingles = sliding_reduce(padded, width, combine)[
        concat_ranges(starts[:-1], counts)
    ]
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_bounds(
        sum_by_group(is_first, bounds, np.int64)
    )
