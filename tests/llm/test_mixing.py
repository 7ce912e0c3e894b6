"""Test source mixing against water-filling and fair queueing in pure Python."""

from collections import Counter
from itertools import accumulate, cycle

from tests.llm.corpora import documents, make_edge_case_rows, words
from tests.support import assert_rows_equal, read_records, settings
from tillflow.llm import plans
from tillflow.llm.mixing import build_mixed_corpus, schedule_mix, count_sampled_words

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_source_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((1, 2, 3)))
    )
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3.0 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mixed(result_df, rows):
    """Check sampled word counts against the source targets for ``(doc_id, text, source)`` rows."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = compute_source_targets(sizes)
    actual = result_df.collect()
    sampled_words = Counter()
    expected = [
        (doc_id, len(words(text)), sizes[src], targets[src])
        for doc_id, text, src in rows
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for row in actual:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_words[row.source] += row.taken
    max_doc_size = max(row.size for row in actual)
    assert 0 <= sum(sizes.values()) - sum(sampled_words.values()) < max_doc_size
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size for source in sizes
    )


def test_plan_meets_source_targets(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(corpus_dir, "documents")
    ]
    assert_mixed(plans.source_mix(spark, corpus_dir), rows)


def test_caps_small_sources_at_three_epochs_regardless_of_partitioning(strained):
    sources = ["hot"] * 30 + ["B", "a", "😀", "￿"] + ["é"] * 3 + [None] * 4
    rows = [(n, "word " * (n % 7), sources[n % len(sources)]) for n in range(800)]
    docs = documents(
        strained, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    schedule = plans.build_weighted_schedule(docs)
    assert_mixed(count_sampled_words(schedule), rows)
    assert not schedule.filter("target = 3 * source_size").isEmpty()
    with settings(strained, NO_COALESCE_CONF):
        assert_rows_equal(plans.build_weighted_schedule(docs.repartition(5)), schedule)


def test_every_mix_prefix_matches_target_shares(spark):
    docs = documents(
        spark, [(n, "word " * (1 + n % 5), None, "abcd"[n % 4]) for n in range(400)]
    )
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), ("c", 0.0)], ["source", "weight"]
    )
    with settings(spark, NO_COALESCE_CONF):
        mixed_rows = build_mixed_corpus(
            docs, schedule_mix(docs, weights, budget=700, epochs=2)
        ).collect()
    assert {row.source for row in mixed_rows} == {"a", "b"}
    assert 695 < sum(len(words(row.text)) for row in mixed_rows) <= 700
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 2
    imbalances = accumulate(
        len(words(row.text)) * {"a": 1 / 3, "b": -1}[row.source] for row in mixed_rows
    )
    assert max(map(abs, imbalances)) <= 5 + 1e-9
    reseeded_df = build_mixed_corpus(
        docs, schedule_mix(docs, weights, budget=700, epochs=2, seed=1)
    )
    assert reseeded_df.collect() != mixed_rows


def test_edge_case_rows(odd_docs):
    schedule = plans.build_weighted_schedule(odd_docs)
    counts_df = count_sampled_words(schedule)
    assert_mixed(
        counts_df,
        [(doc_id, text, source) for doc_id, text, _, source in make_edge_case_rows()],
    )
    mixed_df = build_mixed_corpus(odd_docs, schedule)
    assert mixed_df.columns == odd_docs.columns and set(mixed_df.collect()) <= set(
        odd_docs.collect()
    )
    expected = [
        (row.doc_id, row.source)
        for row in counts_df.collect()
        for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


def test_empty_and_blank_corpora(spark, no_docs):
    assert (
        build_mixed_corpus(no_docs, plans.build_weighted_schedule(no_docs)).count() == 0
    )
    counts_df = count_sampled_words(
        plans.build_weighted_schedule(documents(spark, [(1, " ")]))
    )
    assert_rows_equal(counts_df, [(1, 0, 0, 0.0, 0, 0, None)])
