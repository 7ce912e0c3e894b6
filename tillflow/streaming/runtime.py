"""Helpers to start and supervise streaming queries and write their output."""

import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.session import is_local, get_parallelism
from tillflow.sources.stored import DailyTable, KeyedTable, claim

BACKLOG_TRIGGER = "backlog"
"""Trigger that processes all available data, then stops. Any other trigger is an interval."""

LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
"""RocksDB settings for unbounded state. Bounded state is faster in the default on-heap store."""

_POLL_SECONDS = 1
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Output:
    """A running query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its output, or raise if it failed."""
        supervise_queries([self.query])
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query, applying library defaults for any config keys not set on the session.

    A query copies the session config at startup, so the original config is restored afterwards.
    """
    trigger_options = (
        {"availableNow": True}
        if trigger == BACKLOG_TRIGGER
        else {"processingTime": trigger}
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": str(_get_default_state_partitions(spark))
    }
    defaults = partition_settings | (settings or {})
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger_options)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _get_default_state_partitions(spark: SparkSession) -> int:
    """Return the default number of state store partitions, which is fixed once a query starts."""
    return (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_parallelism(spark)
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A batch may be replayed after a crash."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(df.sparkSession, writer, checkpoint, trigger, settings)


def store_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but fail if another stream owns the tables under ``path``."""
    claim(df.sparkSession, path, checkpoint)
    return start_foreach_batch(
        df, write_batch, checkpoint, trigger, output_mode, settings
    )


def append_rows(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str,
    settings: dict[str, str] | None = None,
) -> Output:
    """Append to a Parquet file sink, whose commit log provides exactly-once semantics."""
    spark = df.sparkSession
    claim(spark, path, checkpoint)
    writer = df.writeStream.format("parquet").option("path", path)
    query = start(spark, writer, checkpoint, trigger, settings)
    return Output(query, lambda: spark.read.schema(df.schema).parquet(path))


def upsert_rows(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    path: str,
    checkpoint: str,
    trigger: str,
    settings: dict[str, str] | None = None,
    day: Column | None = None,
) -> Output:
    """Upsert a streaming aggregation into a table, writing only the groups that change.

    Uses a :class:`DailyTable` if ``day`` is given, and a :class:`KeyedTable` otherwise.
    """
    table_args = aggregated_df.sparkSession, path, keys, aggregated_df.schema
    table = KeyedTable(*table_args) if day is None else DailyTable(*table_args, day)
    # No-data batches update no groups. Expired state is evicted by the next non-empty batch.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"} | (
        settings or {}
    )
    query = store_batches(
        aggregated_df, table.upsert, path, checkpoint, trigger, "update", settings
    )
    return Output(query, table.read)


def replace_rows(
    aggregated_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str,
    settings: dict[str, str] | None = None,
) -> Output:
    """Overwrite a :class:`KeyedTable` with the complete aggregation result after every batch."""
    table = KeyedTable(aggregated_df.sparkSession, path, schema=aggregated_df.schema)
    query = store_batches(
        aggregated_df, table.replace, path, checkpoint, trigger, "complete", settings
    )
    return Output(query, table.read)


def supervise_queries(
    queries: Sequence[StreamingQuery],
    on_poll: Callable[[], None] = lambda: None,
    stop: threading.Event | None = None,
    grace_period: timedelta = timedelta(seconds=30),
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception.

    Once ``stop`` is set, the queries get up to ``grace_period`` to finish their current batches.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            if stop and stop.is_set():
                _stop_between_batches(
                    active_queries, time.monotonic() + grace_period.total_seconds()
                )
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            on_poll()
    finally:
        for query in queries:
            query.stop()


def _stop_between_batches(queries: Sequence[StreamingQuery], deadline: float) -> None:
    for query in queries:
        while query.status["isTriggerActive"] and time.monotonic() < deadline:
            time.sleep(0.01)
        query.stop()
