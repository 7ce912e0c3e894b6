"""Message sources and sinks, backed by a Kafka topic or a directory of Parquet files.

Both use the schema ``topic_partition``, ``topic_offset``, ``received_at`` and ``value``, so every
job can run on either.
"""

from ast import literal_eval
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming.listener import SourceProgress

from tillflow.schemas import MESSAGE_SCHEMA
from tillflow.sources.files import Location
from tillflow.sources.tables import stream_parquet


class Topic(Protocol):
    """A partitioned sequence of keyless messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    def publish(self, df: DataFrame) -> None:
        """Append one message per row, using the ``value`` column as the payload."""

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, total_consumed: int
    ) -> int:
        """Return consumer lag in messages, given a batch's progress and the total consumed."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    A new stream begins at ``starting_offsets``; a restarted one resumes from its checkpoint.
    Partitions are read in chunks of ``task_messages`` to spread a hot partition across tasks.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    batch_messages: int = 100_000_000
    task_messages: int = 250_000

    def options(self) -> dict[str, str]:
        """Return the connector options shared by batch and streaming reads."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "maxRecordsPerPartition": str(self.task_messages),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.options(),
            startingOffsets=self.starting_offsets,
            maxOffsetsPerTrigger=self.batch_messages,
        )
        return _kafka_records_to_messages(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        return _kafka_records_to_messages(
            spark.read.format("kafka").options(**self.options()).load()
        )

    def publish(self, df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        records = df.select(col("value").cast("binary"))
        records.write.format("kafka").options(**options).mode("append").save()

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, total_consumed: int
    ) -> int:
        # PySpark reports offsets as a Python dict repr, not as JSON.
        latest_offsets = literal_eval(progress.latestOffset)[self.name]
        end_offsets = literal_eval(progress.endOffset)[self.name]
        return sum(
            latest_offsets[partition] - end_offsets.get(partition, 0)
            for partition in latest_offsets
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, such as a Kafka topic dump. Supports one writer at a time.

    A new stream starts by reading the existing files.
    """

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def publish(self, df: DataFrame) -> None:
        """Append a topic partition per task, so (partition, offset) is unique without a shuffle."""
        spark = df.sparkSession
        Location(spark, self.path).make_folder()
        [(max_partition,)] = self.read(spark).agg(F.max("topic_partition")).collect()
        next_partition = 0 if max_partition is None else max_partition + 1
        offset = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        df.select(
            (spark_partition_id().cast("long") + next_partition).alias(
                "topic_partition"
            ),
            offset.alias("topic_offset"),
            current_timestamp().alias("received_at"),
            col("value").cast("binary"),
        ).write.mode("append").parquet(self.path)

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, total_consumed: int
    ) -> int:
        return self.read(spark).count() - total_consumed


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("received_at"),
        "value",
    )
