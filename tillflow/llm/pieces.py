"""SentencePiece encoding and decoding using suffix-array matching.

Each task concatenates the distinct words in a batch and builds a suffix array over them. Binary
search finds the occurrences of each piece, which form the edges of a lattice. Edges are sorted by
position and relaxed in that order, vectorized across words. The few very long segments that remain,
such as gene sequences or padding, are finished in a scalar loop.

Unigram models relax edges by score (Viterbi). BPE does not maximize a score: its encoding is the
unique path in which no two adjacent pieces would merge differently (Berglund and van der Merwe,
2023), so an edge is relaxed only if it is compatible with the preceding piece.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from tillflow.functions.columns import ColumnOrName
from tillflow.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_bounds,
    coverage_mask,
    concat_ranges,
)
from tillflow.llm.corpus import ARROW_BATCH_BYTES, Fields, make_text_udf
from tillflow.llm.piece_model import SPACE_MARK, PieceModel, to_code_points
from tillflow.llm.texts import (
    build_binary_column,
    flatten_bytes,
    flatten_lists,
    iter_text_slices,
)

_INDEX_CHARACTERS = 2**18
# Two ranks (or code points) and a position are packed into one sort key.
_RANK_BITS = 21
_MEMO_BITS = 20
# Vectorizing stops paying off once fewer than _FEW_PARTS segments longer than _LONG_PART remain.
_FEW_PARTS, _LONG_PART = 8, 1024

_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]
_Tail = Iterator[tuple[int, int, int]]


def encode(text: ColumnOrName, model: PieceModel) -> Column:
    """Encode the full text as piece ids, matching the reference SentencePiece encoder.

    Null input returns null and empty text returns an empty array. Special tokens such as ``<s>``
    are treated as plain text. Out-of-vocabulary characters use byte fallback, and malformed UTF-8
    is replaced with U+FFFD. Unigram models break score ties by choosing the longer last piece.
    """
    encode_udf = make_text_udf(
        partial(_encode, model), "ids array<int>", ARROW_BATCH_BYTES
    )
    return encode_udf(make_valid_utf8(text))["ids"]


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode piece ids to text. Inverts :func:`encode`, except that U+2581 decodes to a space.

    Null input returns null. Control pieces are dropped, null and out-of-range ids decode as the
    unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_text_udf(partial(_decode, model), "text binary")
    return make_valid_utf8(decode_udf(ids)["text"].cast("string"))


def encode_and_verify(text: ColumnOrName, model: PieceModel) -> Column:
    """Compute ``ids`` and ``round_trip`` (whether they decode to the input text) in one pass."""
    schema = "ids array<int>, round_trip boolean"
    verify_udf = make_text_udf(
        partial(_encode_and_verify, model), schema, ARROW_BATCH_BYTES
    )
    return verify_udf(make_valid_utf8(text))


def build_suffix_array(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``depth`` characters, using prefix doubling."""
    positions = np.arange(len(code_points))
    ranks = code_points.astype(np.int64)
    prefix_len = 1
    while True:
        keys = ranks << 2 * _RANK_BITS | positions
        keys[:-prefix_len] |= ranks[prefix_len:] << _RANK_BITS
        keys.sort()
        order = keys & 2**_RANK_BITS - 1
        prefix_len = 2 * prefix_len
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys >> _RANK_BITS, prepend=0) > 0)


def _encode(model: PieceModel, column: pa.Array) -> Fields:
    texts = pc.replace_substring(column.fill_null(""), SPACE_MARK, " ")
    if model.leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    data, text_bounds = flatten_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    if model.within_words:
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_word_start[text_bounds] = True
    word_bounds = np.flatnonzero(is_word_start)
    words = build_binary_column(data, word_bounds).dictionary_encode()

    lattice = _Lattice(model)
    batches = iter_text_slices(words.dictionary, _INDEX_CHARACTERS, overhead=0)
    encoded_words = [lattice.encode(words.dictionary[batch]) for batch in batches]
    encoded_words = pa.chunked_array(
        encoded_words, pa.list_(pa.int32())
    ).combine_chunks()
    ids, bounds = flatten_lists(encoded_words.take(words.indices))
    offsets = bounds[np.searchsorted(word_bounds, text_bounds)]
    return [pa.ListArray.from_arrays(offsets, ids, mask=column.is_null())]


def _encode_and_verify(model: PieceModel, column: pa.Array) -> Fields:
    [ids] = _encode(model, column)
    decoded = pa.concat_arrays(
        [_decode(model, ids[batch])[0] for batch in iter_text_slices(ids)]
    )
    return ids, pc.equal(decoded, column.cast(decoded.type)).fill_null(True)


def _decode(model: PieceModel, column: pa.Array) -> Fields:
    ids, bounds = flatten_lists(column)
    ids = ids.fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    data, piece_bounds = flatten_bytes(model.surfaces.take(ids))
    texts = build_binary_column(data, piece_bounds[bounds])
    if model.leading_space:
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    return [pc.if_else(column.is_valid(), texts, None)]


class _Lattice:
    """Encodes batches of words, caching piece-pair compatibility in a fixed-size hash table."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._memo = np.full(2**_MEMO_BITS, -1, np.int64)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return a list of piece ids for each word."""
        model = self._model
        data, byte_bounds = flatten_bytes(words)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = np.searchsorted(char_offsets, byte_bounds)
        starts, pieces = self._best_path(
            to_code_points(data.tobytes().decode()), bounds
        )

        is_unknown = pieces == model.unknown
        counts = np.where(is_unknown, np.diff(char_offsets)[starts], 1)
        ids = np.repeat(pieces, counts)
        fallback_bytes = data[
            concat_ranges(char_offsets[starts[is_unknown]], counts[is_unknown])
        ]
        ids[ids == model.unknown] = model.byte_ids[fallback_bytes]
        return pa.ListArray.from_arrays(
            counts_to_bounds(counts)[np.searchsorted(starts, bounds)], ids
        )

    def _best_path(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and piece ids of the best path through the concatenated words."""
        starts, ends, pieces = self._edges(code_points, bounds)
        # Positions that no edge spans split the lattice into independent segments, relaxed together.
        spanned = coverage_mask(starts + 1, ends, len(code_points) + 1)
        splits = np.flatnonzero(~spanned)
        end_offsets = ends - np.repeat(splits[:-1], np.diff(splits)).astype(
            np.int32
        ).take(starts)
        order = np.argsort(
            end_offsets.astype(np.min_scalar_type(end_offsets.max())), kind="stable"
        )
        edges = [array.take(order) for array in (starts, ends, pieces)]
        batch_bounds = counts_to_bounds(
            np.bincount(end_offsets)[: self._reach_of_waves(np.diff(splits)) + 1]
        ).tolist()
        edge_batches = (
            tuple(array[start:end] for array in edges)
            for start, end in pairwise(batch_bounds)
        )
        tail_edges = zip(*(memoryview(array[batch_bounds[-1] :]) for array in edges))
        relax = self._relax_by_merges if self._model.merges else self._relax_by_score
        last_piece = relax(edge_batches, tail_edges, spanned)

        on_path = np.zeros(len(spanned), bool)
        positions = splits[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._model.lengths[last_piece[positions]]
            positions = positions[spanned[positions]]
        pieces = last_piece[on_path]
        return np.flatnonzero(on_path) - self._model.lengths[pieces], pieces

    def _reach_of_waves(self, lengths: np.ndarray) -> int:
        """Return the last segment offset to vectorize. No edge ending past it starts a segment."""
        min_cutoff = max(_LONG_PART, self._model.spellings.shape[1])
        long_lengths = np.sort(lengths[lengths > min_cutoff])
        return (
            long_lengths[-_FEW_PARTS] if len(long_lengths) >= _FEW_PARTS else min_cutoff
        )

    def _edges(self, code_points: np.ndarray, bounds: np.ndarray) -> _Edges:
        """Return all piece matches within words, using the unknown piece at unmatched positions."""
        model, matches = self._model, []
        for offset in range(0, len(code_points), _INDEX_CHARACTERS):
            window = code_points[
                offset : offset + _INDEX_CHARACTERS + model.spellings.shape[1]
            ]
            starts, pieces = self._occurrences(window)
            in_chunk = starts < _INDEX_CHARACTERS
            matches.append((starts[in_chunk] + offset, pieces[in_chunk]))
        unmatched = np.ones(len(code_points), bool)
        for starts, _ in matches:
            unmatched[starts] = False
        matches.append(
            (np.flatnonzero(unmatched), np.full(unmatched.sum(), model.unknown))
        )
        starts, pieces = (
            np.concatenate(chunks, dtype=np.int32) for chunks in zip(*matches)
        )
        ends = starts + model.lengths.take(pieces)
        in_word = ends <= np.repeat(bounds[1:], np.diff(bounds)).astype(np.int32).take(
            starts
        )
        return starts[in_word], ends[in_word], pieces[in_word]

    def _occurrences(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spellings = self._model.spellings
        depth = spellings.shape[1]

        def as_strings(rows: np.ndarray) -> np.ndarray:
            return rows.view(f"<U{depth}").ravel()

        suffix_array = build_suffix_array(code_points, depth).astype(np.int32)
        suffixes = as_strings(
            sliding_window_view(np.pad(code_points, (0, depth)), depth)[suffix_array]
        )
        upper_bounds = np.where(spellings > 0, spellings, np.uint32(2**_RANK_BITS))
        first = np.searchsorted(suffixes, as_strings(spellings))
        counts = np.searchsorted(suffixes, as_strings(upper_bounds), "right") - first
        return suffix_array[concat_ranges(first, counts)], np.repeat(
            self._model.searched, counts
        )

    def _relax_by_merges(
        self, edge_batches: Iterator[_Edges], tail_edges: _Tail, spanned: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the BPE encoding up to each position. Exactly one edge qualifies."""
        last_piece = np.zeros(len(spanned), np.int32)
        for starts, ends, pieces in edge_batches:
            previous = np.where(
                spanned.take(starts), last_piece.take(starts), self._model.unknown
            )
            compatible = self._may_follow(previous.astype(np.int64) << 31 | pieces)
            last_piece[ends[compatible]] = pieces[compatible]

        piece_view = memoryview(last_piece)
        pair_cache = {}
        for start, end, piece in tail_edges:
            pair = piece_view[start] << 31 | piece
            if pair not in pair_cache:
                pair_cache[pair] = self._may_follow(np.array([pair])).item()
            if pair_cache[pair]:
                piece_view[end] = piece
        return last_piece

    def _may_follow(self, pairs: np.ndarray) -> np.ndarray:
        slots = (pairs.view(np.uint64) * HASH_MULTIPLIER >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            compatible = self._model.merges.stay_apart(
                new_pairs >> 31, new_pairs & 2**31 - 1
            )
            self._memo[slots[misses]] = entries[misses] = (new_pairs << 1 | compatible)[
                inverse
            ]
        return entries & 1 == 1

    def _relax_by_score(
        self, edge_batches: Iterator[_Edges], tail_edges: _Tail, spanned: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the highest-scoring path to each position."""
        last_piece = np.zeros(len(spanned), np.int32)
        best_score = np.full(len(spanned), -np.inf)
        for starts, ends, pieces in edge_batches:
            totals = (
                np.where(spanned[starts], best_score[starts], 0)
                + self._model.scores[pieces]
            )
            order = np.lexsort((starts, -totals, ends))
            best = order[np.diff(ends[order], prepend=0) > 0]
            last_piece[ends[best]], best_score[ends[best]] = pieces[best], totals[best]

        piece_view = memoryview(last_piece)
        score_view = memoryview(best_score)
        scores = self._model.scores.tolist()
        lengths = self._model.lengths.tolist()
        for start, end, piece in tail_edges:
            total = score_view[start] + scores[piece]
            if (total, lengths[piece]) > (score_view[end], lengths[piece_view[end]]):
                piece_view[end], score_view[end] = piece, total
        return last_piece
