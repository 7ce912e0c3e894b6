"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``documents`` and ``labels``. All but the last return rows from their input, with the same schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import plans
from tillflow.llm.exact_dedup import drop_exact_duplicates
from tillflow.llm.jaccard_join import drop_near_duplicates
from tillflow.llm.mixing import build_mixed_corpus
from tillflow.llm.quality_rules import filter_low_quality
from tillflow.llm.shingles import SimilarityConfig
from tillflow.sources.tables import get_table_path
from tillflow.workspace import generate_unique_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, fitting the model on the labels in ``sf_dir``."""
    return filter_low_quality(docs, plans.fit_labelled_ngram_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the first document of each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share and return rows in training order."""
    return build_mixed_corpus(docs, plans.build_weighted_schedule(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to the original text."""
    return plans.encoded(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to the shared directory."""
    output_dir = generate_unique_path(spark, "corpus")
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
