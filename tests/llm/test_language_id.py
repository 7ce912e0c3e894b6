"""Test language identification: held-out accuracy, gradients, label leakage and determinism."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, min_by, when

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, read_records
from tillflow.llm import language_id, plans
from tillflow.llm.language_id import fit_language_model, identify_languages
from tillflow.llm.training import SampleLimits, sample_labelled_texts


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, steps=300)


def test_held_out_accuracy(spark, corpus_dir):
    predictions = {
        row.doc_id: row for row in plans.document_languages(spark, corpus_dir).collect()
    }
    rows = read_records(corpus_dir, "documents")
    correct = []
    assert len(predictions) == len(rows)
    for row in rows:
        result = predictions[row["doc_id"]]
        assert result.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert (result.lang_pred == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert 0 <= result.score <= 1
        if result.held_out and row["lang"] and row["text"]:
            correct.append(result.lang_pred == row["lang"])
    assert len(correct) > 200 and np.mean(correct) >= 0.98


def test_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, docs, tmp_path
):
    masked_lang = when(crc32(col("doc_id").cast("string")) % 4 == 2, "xx").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = (
        plans.document_languages(spark, sf_dir)
        for sf_dir in (sample_dir, str(tmp_path))
    )
    assert_rows_equal(*results)


def test_predicts_majority_language_of_full_text(spark, docs, model):
    text_by_lang = dict(docs.groupBy("lang").agg(min_by("text", "doc_id")).collect())
    mixed_text = text_by_lang["de"] * 100 + text_by_lang["fr"] * (
        400 * len(text_by_lang["de"]) // len(text_by_lang["fr"])
    )
    [row] = identify_languages(documents(spark, [(1, mixed_text)]), model).collect()
    assert row.lang_pred == "fr" and 0.7 < row.score < 0.9


def test_edge_case_rows(spark, odd_docs, no_docs, model):
    rows = (
        identify_languages(odd_docs, model)
        .select("text", "lang_pred", "score", "key")
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    for text, language, score, passthrough in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (language in model.languages, score > 0, passthrough) == (
            has_letter,
            has_letter,
            "key",
        )
    symbols_df = identify_languages(
        documents(spark, [(1, "12 € — 😀"), (2, "字")]), model
    )
    assert_rows_equal(
        symbols_df.select("doc_id", col("lang_pred") == "und"), [(1, True), (2, False)]
    )
    assert identify_languages(no_docs, model).count() == 0


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("en", ("en", 1.0))])
def test_fits_on_minimal_training_data(spark, lang, expected):
    docs = documents(spark, [(1, "a", lang), (2, "", "de"), (3, None, "fr")])
    result_df = identify_languages(docs.filter("doc_id = 1"), fit_language_model(docs))
    assert_rows_equal(result_df.select("lang_pred", "score"), [expected])


def test_training_sample_is_bounded_and_balanced(docs):
    texts, labels = sample_labelled_texts(
        docs, docs.select("doc_id", "lang"), SampleLimits(200, 50), True
    )
    assert len(texts) == 200 and max(map(len, texts.to_pylist())) == 50
    assert all(30 < count < 70 for count in np.unique(labels, return_counts=True)[1])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = language_id._init_model(["a", "b", "c"], 6, rng)
    float64_params = (
        parameter.astype(float) for parameter in initial_model.parameters()
    )
    model = language_id.LanguageModel(initial_model.languages, *float64_params)
    windows = rng.integers(0, 256, (5, 20), np.uint8)
    classes = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(5), classes]).mean()

    for parameter, gradient in zip(
        model.parameters(), model.gradients(windows, classes)
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        parameter += step
        loss_plus = compute_loss()
        parameter -= 2 * step
        loss_minus = compute_loss()
        parameter += step
        assert (loss_plus - loss_minus) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )
