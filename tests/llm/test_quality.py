"""Test the quality classifier on held-out labels and the rules against a pure-Python reference."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, crc32, nullifzero, when, xxhash64

from tests.llm.corpora import documents, make_edge_case_rows, generate_words, words
from tests.support import assert_rows_equal, data_dir, read_records
from tillflow.llm import plans
from tillflow.llm.quality_classifier import (
    estimate_prior,
    fit_quality_model,
    minimise_risk,
    score_quality,
)
from tillflow.llm.quality_rules import (
    apply_quality_rules,
    filter_low_quality,
    fit_ngram_model,
    fit_platt_scaling,
)
from tillflow.llm.training import sigmoid

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def read_tables(spark, sf_dir):
    return (
        spark.read.parquet(f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )


@pytest.fixture(scope="module")
def lenient(spark, no_docs):
    """Fit a model without labels, so that only the fixed thresholds reject documents."""
    return fit_ngram_model(
        no_docs, spark.createDataFrame([], "doc_id long, quality int")
    )


def test_classifier_on_held_out_labels(spark, corpus_dir):
    results_by_id = {
        row.doc_id: row for row in plans.quality_scores(spark, corpus_dir).collect()
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_records(corpus_dir, "documents")
    }
    assert results_by_id.keys() == texts.keys()
    for doc_id, held_out, score, predicted in results_by_id.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for quality in (0, 1):
        ids = [
            row["doc_id"]
            for row in read_records(corpus_dir, "labels")
            if row["quality"] == quality
        ]
        predictions = [
            results_by_id[id_].predicted
            for id_ in ids
            if results_by_id[id_].held_out and texts[id_]
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_classifier_ignores_negative_and_held_out_labels(spark, sample_dir, tmp_path):
    docs, labels = read_tables(spark, sample_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    quality = when(held_out, 1 - col("quality")).otherwise(nullifzero("quality"))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("quality", quality).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        plans.quality_scores(spark, str(tmp_path)),
        plans.quality_scores(spark, sample_dir),
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_prior_and_decision_boundary_without_negatives(prior):
    rng = np.random.default_rng(0)

    def sample_features(labels):
        return np.column_stack(
            [rng.normal(np.where(labels, 2.0, -2.0)), np.ones(len(labels))]
        )

    labels = rng.random(4000) < prior
    positive = sample_features(np.ones(2000, bool))
    unlabelled = sample_features(labels)
    estimate = estimate_prior(positive, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.05)
    assert (
        np.mean(
            (unlabelled @ minimise_risk(positive, unlabelled, estimate) > 0) == labels
        )
        > 0.96
    )


@pytest.mark.parametrize("trusted", ["false", "doc_id = 6", "true"])
def test_classifier_on_edge_case_rows(odd_docs, no_docs, trusted):
    model = fit_quality_model(odd_docs, odd_docs.where(trusted))
    rows = score_quality(odd_docs, model).select("text", "score", "kept").collect()
    assert (
        len(rows) == len(make_edge_case_rows())
        and score_quality(no_docs, model).count() == 0
    )
    for text, score, passthrough in rows:
        assert passthrough == "kept" and (
            0 <= score <= 1 if words(text) else score == 0
        )
        assert trusted != "false" or score in (0, 0.5)


def test_rule_metrics_match_reference(spark, corpus_dir):
    result_df = plans.quality_verdicts(spark, corpus_dir)
    expected = [
        (row["doc_id"], *compute_expected_metrics(row["text"]))
        for row in read_records(corpus_dir, "documents")
    ]
    assert_rows_equal(result_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert result_df.where("kept AND base_failed").isEmpty()


def test_rules_on_edge_case_rows_and_at_thresholds(spark, odd_docs, no_docs, lenient):
    metrics_df = apply_quality_rules(odd_docs, lenient).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *compute_expected_metrics(text))
            for doc_id, text, *_ in make_edge_case_rows()
        ],
    )
    assert_rows_equal(
        filter_low_quality(odd_docs, lenient),
        odd_docs.where(r"text RLIKE '^(\\S+ ){20}'"),
    )
    assert filter_low_quality(no_docs, lenient).count() == 0

    repeated_words = generate_words(3, 15) * 2
    boundary_cases = [
        generate_words(4, 19),
        generate_words(4, 20),
        repeated_words + generate_words(5, 69),
        repeated_words + generate_words(5, 70),
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "a\n \n \na\na \na\r\n\n#*$%&|<>\na",
        "a " * 9,
        "a " * 8,
    ]
    result_df = apply_quality_rules(documents(spark, enumerate(texts)), lenient)
    expected = [
        (n, *compute_expected_metrics(text), n in (1, 3))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(result_df.select("doc_id", *METRIC_COLUMNS, "kept"), expected)


def test_rules_handle_malformed_utf8(spark, lenient):
    # The invalid UTF-8 bytes are synthetic test data.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF20C3' AS string) AS text")
    assert_rows_equal(
        apply_quality_rules(malformed_df, lenient).select("n_words", "word_chars"),
        [(2, 3)],
    )


def test_rule_model_is_accurate_and_calibrated_on_held_out_labels(spark):
    docs, labels = read_tables(spark, data_dir("sf0.1"))
    # Flip 10% of the labels so that a calibrated model cannot be fully confident.
    flipped_label = when(xxhash64("doc_id") % 10 == 0, 1 - col("quality"))
    noisy_labels = labels.withColumn("truth", col("quality"))
    noisy_labels = noisy_labels.withColumn(
        "quality", coalesce(flipped_label, "quality")
    )
    model = fit_ngram_model(docs, noisy_labels.where("doc_id % 2 = 0"))
    held_out_df = docs.join(noisy_labels.where("doc_id % 2 = 1"), "doc_id")
    scored_pdf = (
        apply_quality_rules(held_out_df, model)
        .where("n_words >= 20")
        .drop("text")
        .toPandas()
    )
    assert (scored_pdf["kept"] == scored_pdf["truth"]).groupby(
        scored_pdf["truth"]
    ).mean().min() >= 0.95
    for _, bin_pdf in scored_pdf.groupby(scored_pdf["probability"] >= 0.5):
        assert bin_pdf["probability"].mean() == pytest.approx(
            bin_pdf["quality"].mean(), abs=0.06
        )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 30, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.05 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.05, -1), rel=0.06)
