"""Test end to end that each pipeline stage is applied to the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.corpora import words
from tests.support import assert_rows_equal, data_dir, read_records


def read_stage_results(spark, sf_dir):
    """Run the pipeline and read each stage's output, located via the final stage's path."""
    final_stage_file = corpus_pipeline.run(spark, sf_dir).inputFiles()[0]
    output_dir = final_stage_file.rsplit("/", 2)[0]
    return [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def write_data_folder(spark, docs, path):
    docs.write.parquet(f"{path}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.001')}/labels.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_injected_bad_documents_are_dropped_at_expected_stage(spark, tmp_path):
    rows = read_records(data_dir("sf0.001"), "documents")
    high_quality_ids = {
        row["doc_id"]
        for row in read_records(data_dir("sf0.001"), "labels")
        if row["quality"]
    }
    base_doc = next(
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and len(words(row["text"])) > 300
    )
    doc_words = words(base_doc["text"])[::-1]
    # Synthetic texts: an original, a low-quality text, an exact duplicate and a near-duplicate.
    injected_texts = [
        " ".join(doc_words),
        " | ".join(doc_words),
        "\t".join(doc_words),
        " ".join(doc_words[:100] + doc_words[103:]),
    ]
    rows += [
        base_doc | {"doc_id": 1000 + n, "text": text}
        for n, text in enumerate(injected_texts)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )

    *stage_dfs, tokens_df = read_stage_results(
        spark, write_data_folder(spark, docs, tmp_path)
    )
    stage_rows = [df.collect() for df in stage_dfs]
    for before, after, df in zip([docs.collect(), *stage_rows], stage_rows, stage_dfs):
        assert df.dtypes == docs.dtypes and set(after) < set(before)
    retained_ids = [
        sorted(row.doc_id for row in rows if row.doc_id >= 1000)
        for rows in stage_rows[:3]
    ]
    assert retained_ids == [[1000, 1002, 1003], [1000, 1003], [1000]]
    assert len(high_quality_ids - {row.doc_id for row in stage_rows[0]}) <= 0.05 * len(
        high_quality_ids
    )
    assert len(set(stage_rows[3])) < len(stage_rows[3])
    assert_rows_equal(
        tokens_df.select("doc_id", "round_trip"),
        [(row.doc_id, True) for row in stage_rows[3]],
    )


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_corpora(spark, request, tmp_path, corpus):
    docs = request.getfixturevalue(corpus)
    *stage_dfs, tokens_df = read_stage_results(
        spark, write_data_folder(spark, docs, tmp_path)
    )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert tokens_df.count() == stage_dfs[-1].count()
