"""Batch jobs that publish to a topic, validate its messages and ingest its backlog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tillflow.jobs.report import SalesAnalysis
from tillflow.operators.codec import (
    decode_transactions,
    encode_transactions,
    project_transactions,
)
from tillflow.operators.quality import with_rejection_reason
from tillflow.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from tillflow.sources.archive import scan_archive
from tillflow.sources.files import Location, staged
from tillflow.sources.stored import AppendTable
from tillflow.sources.topics import Topic
from tillflow.streaming.consumer import start_archive
from tillflow.streaming.runtime import BACKLOG_TRIGGER, start_foreach_batch
from tillflow.workspace import generate_unique_path

ACCEPTED = "verdict=accepted"
REJECTED = "verdict=rejected"


def publish_transactions(spark: SparkSession, source: str, topic: Topic) -> None:
    """Publish each row of a transaction table to a topic as a JSON message without a key."""
    topic.publish(encode_transactions(scan_archive(spark, source)))


def round_trip(spark: SparkSession, source: str, topic: Topic) -> DataFrame:
    """Smoke-test a deployment by publishing a table and returning the newly consumed records.

    The consumer runs once before publishing to checkpoint the topic's latest offsets.
    """
    work_dir = generate_unique_path(spark, "round-trip")
    received = AppendTable(spark, f"{work_dir}/received", TRANSACTION_SCHEMA)
    stream = project_transactions(decode_transactions(topic.stream(spark)))
    start_foreach_batch(
        stream, lambda *_: None, f"{work_dir}/checkpoint", BACKLOG_TRIGGER
    ).awaitTermination()
    publish_transactions(spark, source, topic)
    start_foreach_batch(
        stream, received.append, f"{work_dir}/checkpoint", BACKLOG_TRIGGER
    ).awaitTermination()
    return received.read()


def ingest_and_report(
    messages: DataFrame,
    archive: str,
    checkpoint: str,
    report_path: str,
    report_time: datetime | None = None,
) -> SalesAnalysis:
    """Archive the backlog of a message stream, then save the report on the whole archive.

    Rerunning with the same checkpoint ingests only new messages.
    """
    archived = start_archive(messages, archive, checkpoint, BACKLOG_TRIGGER).wait()
    analysis = SalesAnalysis(archived)
    analysis.save(report_path, report_time)
    return analysis


def quarantine_messages(
    messages: DataFrame, known_labels: DataFrame, target: str
) -> None:
    """Route messages to the ``ACCEPTED`` and ``REJECTED`` partitions of ``target``.

    Accepted rows form an archive of typed transactions. Rejected rows keep their topic position,
    raw payload and rejection reason. A single write produces both partitions, so each message is
    decoded and validated once.
    """
    spark = messages.sparkSession
    is_rejected = isnotnull("reason")
    validated = with_rejection_reason(
        decode_transactions(messages), known_labels
    ).withColumns(
        {
            "value": when(is_rejected, col("value")),
            "verdict": when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    with staged(spark, target) as staging_path:
        validated.write.partitionBy("verdict").parquet(staging_path)
        for partition in (ACCEPTED, REJECTED):
            (Location(spark, staging_path) / partition).make_folder()


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Read the rejected messages, including any fields that could be decoded."""
    schema = f"{MESSAGE_SCHEMA}, {TRANSACTION_SCHEMA}, reason string"
    return spark.read.schema(schema).parquet(f"{target}/{REJECTED}")
