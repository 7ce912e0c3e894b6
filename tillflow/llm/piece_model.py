"""A SentencePiece model file as the arrays that tasks need. Their size follows the vocabulary."""

import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import counts_to_bounds

SPACE_MARK = "▁"

# Kinds of pieces and of models, as SentencePiece's file format numbers them.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    """An entry of a vocabulary. Its id is its place in the list."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


@dataclass(frozen=True)
class Merges:
    """How byte-pair encoding builds each piece, as a run of states from ``first_states[piece]``.

    A state has the piece's outermost parts so far and the rank of its next merge, if any.
    """

    first_states: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_ranks: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces, written together, are encoded as these two again.

        Both are rebuilt in order of rank, leftmost first, until a merge across them is due.
        """
        verdicts, open_pairs = np.zeros(len(left), bool), np.arange(len(left))
        left, right = self.first_states[left], self.first_states[right]
        while len(open_pairs):
            keys = self.rightmost[left].astype(np.int64) << 32 | self.leftmost[right]
            found = np.searchsorted(self.pair_keys, keys, "right") - 1
            across = np.where(
                self.pair_keys[found] == keys, self.pair_ranks[found], np.inf
            )
            in_left = self.next_ranks[left]
            in_right = self.next_ranks[right]
            apart = (in_left <= across) | (in_right < across)
            built = np.isinf(in_left) & np.isinf(in_right)
            verdicts[open_pairs[apart & built]] = True
            left, right = left + (in_left <= in_right), right + (in_left > in_right)
            open_pairs, left, right = (
                each[apart & ~built] for each in (open_pairs, left, right)
            )
        return verdicts


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with byte fallback. ``merges`` is None for a unigram model.

    ``spellings`` has a row of :func:`code_points` for each of the ``searched`` ids, padded with 0.
    """

    surfaces: pa.Array
    lengths: np.ndarray
    scores: np.ndarray
    searched: np.ndarray
    spellings: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    merges: Merges | None
    leading_space: bool
    within_words: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a local ``.model`` file. Executors need no copy of it.

        Models that do not give back the text they were given, by normalising it, are refused.
        """
        message = list(_fields(Path(path).read_bytes()))
        trainer, normaliser = (
            dict(_fields(dict(message).get(field, b""))) for field in (2, 3)
        )
        kind = trainer.get(3, _UNIGRAM)
        spaces_trail = trainer.get(24, 0)
        rewrites = normaliser.get(2)
        leading_space = normaliser.get(3, True)
        trims = normaliser.get(4, True)
        if kind not in (_UNIGRAM, _BPE) or spaces_trail or rewrites or trims:
            raise ValueError(
                f"{path} is not a unigram or BPE model that keeps text unchanged"
            )
        entries = (dict(_fields(value)) for field, value in message if field == 1)
        pieces = [
            Piece(
                entry[1].decode(),
                _unpack_float(entry.get(2, bytes(4))),
                entry.get(3, NORMAL),
            )
            for entry in entries
        ]
        return cls.of(pieces, bpe=kind == _BPE, leading_space=bool(leading_space))

    @classmethod
    def of(
        cls, pieces: Sequence[Piece], bpe: bool, leading_space: bool = True
    ) -> "PieceModel":
        """Build a model from its pieces. With ``leading_space``, every text gets one in front."""
        kinds = np.array([piece.kind for piece in pieces])
        texts = [piece.text.replace(SPACE_MARK, " ") for piece in pieces]
        ids = {
            texts[number]: number for number in np.flatnonzero(kinds == NORMAL).tolist()
        }
        if (
            set(kinds) - {CONTROL} != {NORMAL, UNKNOWN, BYTE}
            or (kinds == BYTE).sum() != 256
        ):
            raise ValueError(
                "the model must have byte fallback, and no user-defined pieces"
            )
        if not ids.keys() >= set("".join(ids)):
            raise ValueError("every character of a piece must be a piece too")
        scores = np.array([piece.score for piece in pieces], np.float32)
        merges, reachable = (
            _trace_merges(ids, (-scores).tolist()) if bpe else (None, list(ids))
        )
        reachable.sort()
        longest = max(map(len, reachable))
        filled = (
            np.arange(longest) < np.array([len(text) for text in reachable])[:, None]
        )
        spellings = np.zeros(filled.shape, np.uint32)
        spellings[filled] = to_code_points("".join(reachable))
        return cls(
            surfaces=pa.array(
                [
                    _to_surface_bytes(text, kind)
                    for text, kind in zip(texts, kinds.tolist())
                ]
            ),
            lengths=np.where(kinds == NORMAL, [len(text) for text in texts], 1).astype(
                np.int32
            ),
            scores=scores,
            searched=np.array([ids[text] for text in reachable], np.int32),
            spellings=spellings,
            byte_ids=np.array(
                sorted(np.flatnonzero(kinds == BYTE), key=texts.__getitem__)
            ),
            unknown=int(np.argmax(kinds == UNKNOWN)),
            merges=merges,
            leading_space=leading_space,
            within_words=not any(" " in text.lstrip(" ") for text in ids),
        )


def to_code_points(text: str) -> np.ndarray:
    """The code points plus one, which leaves 0 for padding."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint32(1)


def _to_surface_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(text[3:5])
    return {NORMAL: text, UNKNOWN: " ⁇ ", CONTROL: ""}[kind].encode()


def _trace_merges(ids: dict[str, int], ranks: list[float]) -> tuple[Merges, list[str]]:
    """Encode each piece's own text. Also lists the pieces that this yields; no others occur."""
    rank_of = {text: ranks[number] for text, number in ids.items()}
    histories = [[(number, number, math.inf)] for number in range(len(ranks))]
    reachable, pairs = [], {-1: math.inf}
    for text, number in ids.items():
        parts, history = list(text), []
        while len(parts) > 1:
            offers = [
                rank_of.get(left + right, math.inf) for left, right in pairwise(parts)
            ]
            if (rank := min(offers)) == math.inf:
                break
            history.append((ids[parts[0]], ids[parts[-1]], rank))
            at = offers.index(rank)
            pairs[ids[parts[at]] << 32 | ids[parts[at + 1]]] = rank
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 1:
            reachable.append(text)
            histories[number][:0] = history
    states = np.array([state for history in histories for state in history]).T
    keys = sorted(pairs)
    merges = Merges(
        counts_to_bounds([len(history) for history in histories]),
        *states[:2].astype(np.int32),
        states[2].astype(np.float32),
        np.array(keys),
        np.array([pairs[key] for key in keys], np.float32),
    )
    return merges, reachable


def _unpack_float(packed: bytes) -> float:
    return struct.unpack("<f", packed)[0]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a Protocol Buffers message."""
    at = 0

    def integer() -> int:
        nonlocal at
        value = shift = 0
        while message[at] & 0x80:
            value, shift, at = value | (message[at] & 0x7F) << shift, shift + 7, at + 1
        at += 1
        return value | message[at - 1] << shift

    while at < len(message):
        field, encoding = divmod(integer(), 8)
        if encoding == 0:
            yield field, integer()
        else:
            size = integer() if encoding == 2 else {1: 8, 5: 4}[encoding]
            at += size
            yield field, message[at - size : at]
