"""Plans for decoding, publishing, validating and auditing topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.jobs import messages
from tillflow.operators import codec, delivery
from tillflow.schemas import POSITION_FIELDS, TRANSACTION_FIELDS
from tillflow.sources.tables import read_table, get_table_path
from tillflow.sources.topics import FolderTopic
from tillflow.workspace import generate_unique_path


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed transaction with its topic partition and offset."""
    decoded_df = codec.decode_transactions(read_table(spark, data_dir, "tx_messages"))
    return decoded_df.select(*POSITION_FIELDS, *TRANSACTION_FIELDS)


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a file-based topic and return each payload with its decoded fields."""
    topic = FolderTopic(generate_unique_path(spark, "topic"))
    messages.publish_transactions(spark, get_table_path(data_dir, "tx_archive"), topic)
    decoded_df = codec.decode_transactions(topic.read(spark))
    return decoded_df.select(col("value").cast("string"), *TRANSACTION_FIELDS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason."""
    output_path = generate_unique_path(spark, "quarantine")
    known_labels_df = read_table(spark, data_dir, "known_labels")
    messages.quarantine_messages(
        read_table(spark, data_dir, "tx_messages"), known_labels_df, output_path
    )
    rejected_df = messages.read_quarantine(spark, output_path)
    return rejected_df.select(*POSITION_FIELDS, "transaction_id", "reason")


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the archived transactions in the topic's wire format."""
    return codec.encode_transactions(read_table(spark, data_dir, "tx_archive"))


def reconcile_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the archive to find missing or duplicated transactions."""
    return delivery.reconcile(
        read_table(spark, data_dir, "tx_messages"),
        read_table(spark, data_dir, "tx_archive"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, "tx_messages"))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly latency from event time to broker arrival."""
    return delivery.compute_ingest_latency(read_table(spark, data_dir, "tx_messages"))
