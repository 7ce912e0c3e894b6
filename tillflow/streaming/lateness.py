"""Detect late messages that a lateness threshold would drop."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.distributed.running import greatest, with_preceding_aggregates
from tillflow.functions.columns import all_not_null
from tillflow.functions.times import to_micros, micros_between
from tillflow.operators.codec import decode_transactions
from tillflow.schemas import POSITION_FIELDS
from tillflow.sources.stored import AppendTable, KeyedTable
from tillflow.streaming.runtime import Output, store_batches
from tillflow.workspace import cached

_LATE_MESSAGE_SCHEMA = (
    "topic_partition bigint, topic_offset bigint, transaction_id string, "
    "timestamp timestamp, newest_seen timestamp, seconds_late double"
)


def start_late_messages(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    lateness: timedelta = timedelta(minutes=1),
) -> Output:
    """Append messages more than ``lateness`` behind their partition's running max event time.

    Batches must arrive in offset order within each topic partition, as they do from a broker.
    A stateful operator would limit parallelism to one task for each of the few topic partitions.
    Instead, each batch is scanned in slices, and only the max event time per partition is carried
    over to the next batch.
    """
    spark = messages.sparkSession
    timestamped_df = (
        decode_transactions(messages)
        .filter(all_not_null("timestamp"))
        .select(*POSITION_FIELDS, "transaction_id", "timestamp")
    )
    late_table = AppendTable(spark, path, _LATE_MESSAGE_SCHEMA)
    max_event_time_table = KeyedTable(
        spark,
        f"{checkpoint}/newest",
        schema=_get_max_event_time_by_partition(timestamped_df).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The stored max event time has a null offset, so it sorts first in its partition.
            combined_df = batch_df.unionByName(
                max_event_time_table.read(before=batch_id), allowMissingColumns=True
            )
            late_table.append(_filter_late_rows(combined_df, lateness), batch_id)
            max_event_time_table.replace(
                _get_max_event_time_by_partition(combined_df), batch_id
            )

    return Output(
        store_batches(
            timestamped_df, process_batch, path, f"{checkpoint}/query", trigger
        ),
        late_table.read,
    )


def _get_max_event_time_by_partition(df: DataFrame) -> DataFrame:
    return df.groupBy("topic_partition").agg(F.max("timestamp").alias("timestamp"))


def _filter_late_rows(df: DataFrame, lateness: timedelta) -> DataFrame:
    aggregates = {"newest_seen": greatest("timestamp")}
    running_max_df = with_preceding_aggregates(
        df, ["topic_partition"], ["topic_offset"], aggregates
    )
    lag_micros = micros_between("timestamp", "newest_seen")
    return running_max_df.filter(lag_micros > to_micros(lateness)).withColumn(
        "seconds_late", lag_micros / 1e6
    )
