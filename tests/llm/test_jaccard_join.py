"""Test the Jaccard join against reference SQL and a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    by_id,
    documents,
    make_edge_case_rows,
    generate_words,
    words,
)
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb
from tillflow.llm import jaccard_join, plans
from tillflow.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tillflow.llm.shingles import SimilarityConfig
from tillflow.llm.statements import NEAR_DUPLICATE_GROUPS_SQL

COLUMNS = ("doc_id", "n_shingles", "component_id")


def get_shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force(rows, similarity):
    """Return shingle-set membership, similar pairs of distinct sets, and connected components."""
    doc_shingles = [(row[0], get_shingles(row[1], similarity.words)) for row in rows]
    set_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(doc_shingles, key=lambda s: by_id(s[0]))[::-1]
        if shingles
    }
    components, pairs = {shingles: {shingles} for shingles in set_ids}, []
    for left, right in combinations(set_ids, 2):
        if 100 * len(left & right) >= similarity.percent * len(left | right):
            pair_ids = sorted((set_ids[left], set_ids[right]), key=by_id)
            pairs.append((*pair_ids, len(left & right) / len(left | right)))
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    component_ids = {
        shingles: min(map(set_ids.get, members), key=by_id)
        for shingles, members in components.items()
    }
    assignments = (
        [
            (doc_id, len(shingles), id_map.get(shingles, doc_id))
            for doc_id, shingles in doc_shingles
        ]
        for id_map in (set_ids, component_ids)
    )
    return next(assignments), pairs, next(assignments)


def link_counts(rows, similarity):
    """Return each row's id and the number of other rows similar to it."""
    shingle_sets = [get_shingles(row[1], similarity.words) for row in rows]

    def is_similar(left, right):
        return 100 * len(left & right) >= similarity.percent * len(left | right)

    counts = [
        sum(is_similar(left, right) for right in shingle_sets) - 1 if left else 0
        for left in shingle_sets
    ]
    return [(row[0], count) for row, count in zip(rows, counts)]


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = generate_words(
            rng.randrange(10**9), rng.randint(0, 1)
        )
    return tokens


def generate_near_duplicates(seed):
    """Generate edit chains of varied sizes, many near the threshold, some with heavy boilerplate."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 4, 7, 11, 16, 19, 24, 27, 36, 40, 55, 60, 83, 125, 190, 420):
        variants = [
            generate_words(rng.randrange(10**9), length)
            + generate_words(0, rng.choice([0, 0, 100]))
        ]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 25)
                )
            )
        texts += variants
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_plan_matches_reference_sql(spark, corpus_dir):
    result_df = plans.near_copy_groups(spark, corpus_dir)
    assert_matches_sql(result_df, connect_duckdb(corpus_dir), NEAR_DUPLICATE_GROUPS_SQL)


@pytest.mark.parametrize(
    "similarity, block_bytes",
    [
        (SimilarityConfig(), 2**21),
        (SimilarityConfig(3, 90), 3 * 4096),
        (SimilarityConfig(1, 55), 8 * 4096),
    ],
)
def test_finds_all_pairs_regardless_of_tiling(
    spark, monkeypatch, similarity, block_bytes
):
    original_cells = jaccard_join._cells
    observed_units = set()

    def spy_cells(selected_df):
        observed_units.update(
            map(tuple, selected_df.select("units", "whole").distinct().collect())
        )
        return original_cells(selected_df)

    monkeypatch.setattr(jaccard_join, "_cells", spy_cells)
    rows = generate_near_duplicates(similarity.percent)
    join = JaccardJoin(documents(spark, rows), similarity, block_bytes)
    membership, pairs, groups = brute_force(rows, similarity)
    assert len(pairs) > 100 and (2, False) in observed_units
    assert_rows_equal(join.membership(), membership)
    assert_rows_equal(join.pairs(), pairs)
    assert_rows_equal(join.link_counts(), link_counts(rows, similarity))
    assert_rows_equal(join.groups().select(*COLUMNS), groups)


def test_similarity_threshold_is_inclusive(spark):
    tokens = generate_words(0, 100)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:90]).title()),
        (3, " ".join(tokens[11:])),
    ]
    rows = [(doc_id, text.replace("É", "é")) for doc_id, text in rows]
    assert_rows_equal(
        JaccardJoin(documents(spark, rows), SimilarityConfig(1, 90)).pairs(),
        [(1, 2, 0.9)],
    )


def test_connecting_large_component_takes_linear_work(spark, monkeypatch):
    tokens, size = generate_words(0, 100), 3000
    near_duplicates = [
        [*tokens[: n % 100], f"edit{n}", *tokens[n % 100 + 1 :]] for n in range(size)
    ]
    original_connect = JaccardJoin._connect
    tile_row_counts = []

    def spy_connect(join, tiles_df):
        tile_row_counts.append(tiles_df.count())
        return original_connect(join, tiles_df)

    monkeypatch.setattr(JaccardJoin, "_connect", spy_connect)
    docs = documents(spark, enumerate(map(" ".join, [*near_duplicates, tokens])))
    groups_df = JaccardJoin(
        docs, SimilarityConfig(3, 90), block_bytes=50 * 4096
    ).groups()
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, size + 1)])
    assert sum(tile_row_counts) < 5 * size


def test_edge_case_rows(odd_docs):
    *_, groups = brute_force(make_edge_case_rows(), SimilarityConfig())
    join = JaccardJoin(odd_docs)
    assert_rows_equal(join.groups().select(*COLUMNS), groups)
    assert_rows_equal(
        join.link_counts(), link_counts(make_edge_case_rows(), SimilarityConfig())
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(deduped_df.collect()) <= set(
        odd_docs.collect()
    )
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id, _, component_id in groups if doc_id == component_id],
    )


def test_empty_table(no_docs):
    join = JaccardJoin(no_docs)
    assert (
        join.groups().count() == join.pairs().count() == join.membership().count() == 0
    )
    assert join.link_counts().count() == 0
