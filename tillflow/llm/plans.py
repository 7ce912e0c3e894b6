"""Predefined queries that apply each operator to the full ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    concat,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from tillflow.llm import mixing, pieces
from tillflow.llm.corpus import collapse_whitespace
from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.jaccard_join import JaccardJoin
from tillflow.llm.language_id import fit_language_model, identify_languages
from tillflow.llm.license_rules import FAMILY_RULES
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.piece_model import PieceModel
from tillflow.llm.quality_classifier import fit_quality_model, score_quality
from tillflow.llm.quality_rules import NgramModel, apply_quality_rules, fit_ngram_model
from tillflow.llm.sharding import Layout, reshard, row_size_bytes
from tillflow.llm.shingles import SimilarityConfig
from tillflow.llm.substring_dedup import remove_repeated_spans
from tillflow.sources.tables import get_table_path
from tillflow.workspace import generate_unique_path

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a data mix the size of the corpus."""
    return mixing.count_sampled_words(
        build_weighted_schedule(_read_documents(spark, data_dir))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a positive-unlabelled model, holding out a third of the rows."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    trusted = _labels(spark, data_dir).filter(~held_out & (col("quality") == 1))
    scored = score_quality(docs, fit_quality_model(docs.filter(~held_out), trusted))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    duplicates = find_exact_duplicates(_read_documents(spark, data_dir))
    return duplicates.drop("key").withColumnRenamed("digest", "text_sha256")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into eight shards balanced by bytes and return each row's assignment."""
    old_layout = Layout.of_table(spark, get_table_path(data_dir, "documents"))
    new_layout = reshard(
        spark, old_layout, [1] * SHARDS, generate_unique_path(spark, "shards")
    )
    return new_layout.read(spark).select(
        "doc_id",
        row_size_bytes(col("text")).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and return word counts and a hash of the rest."""
    cleaned = remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. Plain names of the four common families count even if suppressed."""
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(FAMILY_RULES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality rules."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return apply_quality_rules(docs, fit_labelled_ngram_model(spark, data_dir)).drop(
        "text"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids."""
    return encoded(_read_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents at 90% Jaccard similarity of three-word shingles."""
    join = JaccardJoin(
        _read_documents(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )
    return join.groups().select("doc_id", "n_shingles", "component_id")


def fit_labelled_ngram_model(spark: SparkSession, data_dir: str) -> NgramModel:
    """Fit the n-gram model for the quality rules on the labelled documents in ``data_dir``."""
    return fit_ngram_model(_read_documents(spark, data_dir), _labels(spark, data_dir))


def build_weighted_schedule(docs: DataFrame) -> DataFrame:
    """Build a mixing schedule with cyclic source weights 1, 2 and 3 and at most three epochs."""
    return mixing.schedule_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encoded(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row and return ``token_ids``, ``n_tokens`` and a ``round_trip`` check.

    ``model_path`` defaults to ``PIECE_MODEL`` in the directory given by ``TOKENIZER_DIR``.
    """
    model = PieceModel.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return docs.select(
        "doc_id", pieces.encode_and_verify("text", model).alias("encoded")
    ).select(
        "doc_id",
        col("encoded.ids").alias("token_ids"),
        zeroifnull(array_size("encoded.ids")).cast("long").alias("n_tokens"),
        "encoded.round_trip",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
