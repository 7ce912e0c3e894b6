"""Tests for substring deduplication against SQL and pure Python reference implementations."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, generate_words, words
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb
from tillflow.llm import plans
from tillflow.llm.statements import REPEATED_PASSAGES_SQL
from tillflow.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tillflow.llm.texts import TextBatch


def brute_force(rows, width):
    def enumerate_ngrams(text):
        tokens = words(text)
        return enumerate(
            " ".join(tokens[n : n + width]) for n in range(len(tokens) - width + 1)
        )

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for _, ngram in enumerate_ngrams(text if doc_id is not None else None):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        starts = [
            n
            for n, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {start + n for start in starts for n in range(width)}
        remaining_words = [
            word for n, word in enumerate(words(text)) if n not in removed_positions
        ]
        expected.append(
            (doc_id, len(words(text)), len(removed_positions), remaining_words)
        )
    return expected


def run_substring_dedup(docs_df, width):
    rows = remove_repeated_spans(docs_df, width).collect()
    return [(row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in rows]


def test_plan_matches_reference_sql(spark, corpus_dir):
    result_df = plans.repeated_passages(spark, corpus_dir)
    assert_matches_sql(result_df, connect_duckdb(corpus_dir), REPEATED_PASSAGES_SQL)


@pytest.mark.parametrize(
    "width, vocabulary", [(2, ascii_lowercase), (7, "abc"), (12, "ab")]
)
def test_matches_brute_force_on_cyclic_ngram_graphs(spark, width, vocabulary):
    rng = random.Random(width)
    texts = [rng.choices(vocabulary, k=rng.randint(0, 60)) for _ in range(60)]
    texts += [
        rng.choice(texts)[rng.randint(0, 9) :] + rng.choice(texts) for _ in range(40)
    ]
    patterns = [rng.choices(vocabulary, k=rng.randint(1, 4)) for _ in range(40)]
    texts += [pattern * rng.randint(3, 20) for pattern in patterns]
    rows = [(rng.randint(0, 200), " ".join(text)) for text in texts]
    assert_rows_equal(
        run_substring_dedup(documents(spark, rows), width), brute_force(rows, width)
    )


def test_frequent_passage_yields_one_span_per_document(any_spark):
    passage = generate_words(0, 200)
    rows = [
        (n, " ".join(generate_words(n, n) + passage + generate_words(-n - 100, 3)))
        for n in range(1, 60)
    ]
    rows += [
        (70, " ".join(generate_words(70, 49))),
        (71, " ".join([*generate_words(70, 49), "more"])),
    ]
    spans_df = find_repeated_spans(documents(any_spark, rows)).drop("key")
    assert_rows_equal(spans_df, [(n, n, n + 200, 1, 1) for n in range(2, 60)])


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = documents(
        spark, [(1, "b c d"), (2, " a\n\nb  c\td e\n"), (3, "x\tb c d\n"), (4, None)]
    )
    cleaned_df = remove_repeated_spans(docs_df, width=3).select("doc_id", "text")
    assert_rows_equal(
        cleaned_df, [(1, "b c d"), (2, " a\n\ne\n"), (3, "x\t"), (4, None)]
    )


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr(
        TextBatch, "hash_spans", lambda _, starts, ends: np.uint64(ends - starts)
    )
    rows = [(1, "a bb ccc dddd"), (2, "x yy zzz wwww"), (3, "a bb ccc dddd")]
    assert_rows_equal(
        run_substring_dedup(documents(spark, rows), 3), brute_force(rows, 3)
    )


def test_edge_case_rows_empty_input_and_invalid_width(odd_docs, no_docs):
    assert_rows_equal(
        run_substring_dedup(odd_docs, 50), brute_force(make_edge_case_rows(), 50)
    )
    assert run_substring_dedup(no_docs, 50) == []
    with pytest.raises(ValueError):
        find_repeated_spans(no_docs, width=1)
