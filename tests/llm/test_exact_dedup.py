"""Test exact deduplication against SQL and pure-Python reference implementations."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import by_id, documents, make_edge_case_rows
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb
from tillflow.llm import exact_dedup, plans
from tillflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillflow.llm.statements import EXACT_DUPLICATES_SQL

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = (sorted(ids, key=by_id) for ids in groups.values())
    return [
        (doc_id, ids[0], len(ids), n == 0)
        for ids in sorted_groups
        for n, doc_id in enumerate(ids)
    ]


def test_plan_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        plans.exact_copies(spark, corpus_dir),
        connect_duckdb(corpus_dir),
        EXACT_DUPLICATES_SQL,
    )


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, lambda content: length(content) % 2]
)
def test_salts_hot_keys_and_handles_hash_collisions(any_spark, monkeypatch, digest):
    texts = ["hot  text", "hot\ntext", "hot text ", "Hot text", "hot text"]
    rows = [(n, texts[n % 5] if n % 3 else f"rare {n // 9}") for n in range(900)] + [
        (1, texts[1])
    ]
    original_combine = exact_dedup._combine_salt_winners
    salt_counts = []

    def spy_combine(merged_df):
        salt_counts.append(merged_df.filter("content = 'hot text'").count())
        return original_combine(merged_df)

    monkeypatch.setattr(exact_dedup, "_combine_salt_winners", spy_combine)
    result_df = find_exact_duplicates(documents(any_spark, rows).repartition(6), digest)
    assert_rows_equal(result_df.select(*COLUMNS), brute_force(rows))
    assert 1 < salt_counts[0] <= 6


def test_edge_case_rows(any_spark, odd_docs):
    expected = brute_force(make_edge_case_rows())
    assert_rows_equal(find_exact_duplicates(odd_docs).select(*COLUMNS), expected)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(deduped_df.collect()) <= set(
        odd_docs.collect()
    )
    assert_rows_equal(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_keeps_one_row_when_lowest_id_is_duplicated(spark):
    docs = documents(
        spark, [(1, "a", "fr"), (1, "a", "de"), (1, "a", "de"), (2, "a"), (None, "b")]
    )
    assert_rows_equal(
        drop_exact_duplicates(docs), [(1, "a", "de", None), (None, "b", None, None)]
    )


def test_empty_table(no_docs):
    assert (
        find_exact_duplicates(no_docs).count()
        == drop_exact_duplicates(no_docs).count()
        == 0
    )
