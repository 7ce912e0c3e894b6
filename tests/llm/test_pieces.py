"""Test tokenization against the SentencePiece library and a brute-force reference."""

import os
import random
from functools import cache
from itertools import pairwise, product

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, read_records
from tillflow.llm import pieces, plans
from tillflow.llm.piece_model import BYTE, UNKNOWN, Piece, PieceModel

BYTE_FALLBACK_PIECES = [
    Piece("<unk>", kind=UNKNOWN),
    *(Piece(f"<0x{n:02X}>", kind=BYTE) for n in range(256)),
]
FRAGMENTS = st.sampled_from([*" ▁\n\0é字", "    ", "<s>", "the", "ing", "==", "aa"])
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=30
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def encode(model, texts):
    return pieces._encode(model, pa.array(texts, pa.string()))[0].to_pylist()


def expected_rows(processor, rows):
    encoded = (
        (doc_id, None if text is None else processor.encode(text))
        for doc_id, text in rows
    )
    return [(doc_id, ids, len(ids or []), True) for doc_id, ids in encoded]


def test_plan_matches_sentencepiece(spark, corpus_dir, library):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(corpus_dir, "documents")
    ]
    assert_rows_equal(plans.piece_ids(spark, corpus_dir), expected_rows(library, rows))


def test_edge_case_rows(odd_docs, no_docs, library):
    assert_rows_equal(
        plans.encoded(odd_docs),
        expected_rows(library, [row[:2] for row in make_edge_case_rows()]),
    )
    assert plans.encoded(no_docs).collect() == []


@settings(max_examples=40, deadline=None)
@given(TEXTS)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(model, library, texts):
    ids = encode(model, texts)
    assert ids == library.encode(texts)
    [decoded] = pieces._decode(model, pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [text.replace("▁", " ").encode() for text in texts]


def test_encodes_words_exceeding_index_size(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_INDEX_CHARACTERS", 100)
    texts = [
        "internationalisation" * 20,
        " " * 333 + "x",
        "-" * 250,
        "日本語のテキスト😀" * 20,
    ]
    assert encode(model, texts) == library.encode(texts)


@pytest.mark.parametrize("alphabet", ["a", " ", "=", ["ha"], "acgt"])
def test_unsplittable_run_takes_few_vectorised_steps(
    model, library, monkeypatch, alphabet
):
    original_may_follow = pieces._Lattice._may_follow
    batch_sizes = []

    def spy_may_follow(lattice, pairs):
        batch_sizes.append(len(pairs))
        return original_may_follow(lattice, pairs)

    monkeypatch.setattr(pieces._Lattice, "_may_follow", spy_may_follow)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=length)) for length in (60_000, 1025, 3000)
    ]
    assert encode(model, texts) == library.encode(texts)
    assert len(batch_sizes) < 6000


def test_encodes_many_long_runs(spark, library):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("acgt", k=1000 + 100 * n))) for n in range(30)]
    assert_rows_equal(
        plans.encoded(documents(spark, rows)), expected_rows(library, rows)
    )


def test_decodes_special_and_invalid_ids(spark, model, library):
    # Synthetic id lists: control tokens, a truncated UTF-8 sequence and out-of-vocabulary ids.
    word_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, lead_byte_id],
        [*word_ids, None, -1, 10**6],
    ]
    ids_df = spark.createDataFrame(enumerate(id_lists), "number int, ids array<int>")
    expected = [None, "", "hello", "hello�", "hello" + " ⁇ " * 3]
    assert_rows_equal(
        ids_df.select("number", pieces.decode("ids", model)), list(enumerate(expected))
    )


@pytest.mark.parametrize("bpe, seed", list(product([True, False], range(8))))
@pytest.mark.parametrize("edge_by_edge", [False, True])
def test_small_vocabularies_with_tied_and_unordered_scores(
    monkeypatch, bpe, seed, edge_by_edge
):
    if edge_by_edge:
        monkeypatch.setattr(pieces, "_LONG_PART", 0)
        monkeypatch.setattr(pieces, "_FEW_PARTS", 1000)
    rng = random.Random(seed)
    ngrams = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab ", repeat=size)
    ]
    scores = {text: -rng.randint(1, 6) for text in [*"ab ", *rng.sample(ngrams, 70)]}
    vocabulary = BYTE_FALLBACK_PIECES + [
        Piece(text.replace(" ", "▁"), score) for text, score in scores.items()
    ]

    def segment_bpe(parts):
        merge_scores = [
            scores.get(left + right, -99) for left, right in pairwise(parts)
        ]
        if max(merge_scores, default=-99) == -99:
            return parts
        pos = merge_scores.index(max(merge_scores))
        return segment_bpe(
            [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]
        )

    @cache
    def segment_unigram(text):
        paths = [
            [*segment_unigram(text[:pos]), text[pos:]]
            for pos in range(len(text))
            if text[pos:] in scores
        ]
        return max(paths, key=lambda path: sum(map(scores.get, path)), default=[])

    texts = ["".join(rng.choices("ab ", k=rng.randint(0, 25))) for _ in range(300)]
    id_lists = encode(PieceModel.of(vocabulary, bpe, leading_space=False), texts)
    actual = [
        [vocabulary[piece_id].text.replace("▁", " ") for piece_id in ids]
        for ids in id_lists
    ]
    assert actual == [
        segment_bpe(list(text)) if bpe else segment_unigram(text) for text in texts
    ]


def test_rejects_lossy_models(tmp_path):
    # An empty file parses as a model with default settings, which include whitespace trimming.
    (tmp_path / "trimming.model").write_bytes(b"")
    with pytest.raises(ValueError, match="unchanged"):
        PieceModel.load(str(tmp_path / "trimming.model"))
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.of([BYTE_FALLBACK_PIECES[0], Piece("a")], bpe=True)
