"""Per-batch consumer health metrics: throughput, backlog and end-to-end latency."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, percentile_approx, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillflow.sources.stored import AppendTable
from tillflow.sources.topics import Topic

_OBSERVATION_NAME = "health"
_HEALTH_FIELD_TYPES = {
    "batch_id": "bigint",
    "finished_at": "timestamp",
    "messages": "bigint",
    "duration_seconds": "double",
    "messages_per_second": "double",
    "backlog_messages": "bigint",
    "median_delay_seconds": "double",
    "longest_wait_seconds": "double",
    "falling_behind": "boolean",
}

log = logging.getLogger(__name__)


def observe_health(decoded_df: DataFrame) -> DataFrame:
    """Attach observed metrics to decoded messages, without a second read or a shuffle."""
    return decoded_df.observe(
        _OBSERVATION_NAME,
        count("*").alias("messages"),
        percentile_approx(unix_micros("timestamp"), 0.5, 100).alias("median_event"),
        F.min(unix_micros("received_at")).alias("first_arrival"),
        F.max(unix_micros("received_at")).alias("last_arrival"),
    )


class HealthLog:
    """Stores per-batch metrics for a query using :func:`observe_health`, e.g. the archive query.

    Delay is measured from a transaction's event time to the end of its batch, and wait from its
    arrival at the broker to the end of its batch. The consumer is falling behind, and a warning is
    logged, when a message waited longer than ``max_wait`` or the backlog would take longer than
    that to clear.

    For a ``replayed`` topic, the arrival time of a batch's last message is used as the batch start
    time, so the age of the recording does not count as delay. ``consumed`` is the number of
    messages consumed before this run; it defaults to the total across the recorded batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: Topic,
        max_wait: timedelta = timedelta(minutes=1),
        replayed: bool = False,
        consumed: int | None = None,
    ):
        self._spark = spark
        self._topic = topic
        self._max_wait = max_wait.total_seconds()
        self._replayed = replayed
        self._table = AppendTable(
            spark, path, ", ".join(map(" ".join, _HEALTH_FIELD_TYPES.items()))
        )
        if consumed is None:
            [(consumed,)] = self.read().agg(zeroifnull(F.sum("messages"))).collect()
        self._consumed = consumed

    def poll(self, query: StreamingQuery) -> None:
        """Record batches completed since the last call. Call this while supervising the query."""
        for progress in query.recentProgress:
            if progress.numInputRows and not self._table.has(progress.batchId):
                self._record(self._measure(progress))

    def read(self) -> DataFrame:
        """Return the metrics for all recorded batches."""
        return self._table.read()

    def _measure(self, progress: StreamingQueryProgress) -> dict[str, object]:
        observed = progress.observedMetrics[_OBSERVATION_NAME]
        duration = timedelta(milliseconds=max(progress.batchDuration, 1))
        start_time = datetime.fromisoformat(progress.timestamp)
        start_seconds = (
            observed["last_arrival"] / 1e6 if self._replayed else start_time.timestamp()
        )
        end_seconds = start_seconds + duration.total_seconds()
        throughput = observed["messages"] / duration.total_seconds()
        self._consumed += observed["messages"]
        backlog = self._topic.backlog(self._spark, progress.sources[0], self._consumed)

        def seconds_since(micros: int | None) -> float | None:
            return None if micros is None else end_seconds - micros / 1e6

        longest_wait = seconds_since(observed["first_arrival"])
        return {
            "batch_id": progress.batchId,
            "finished_at": start_time + duration,
            "messages": observed["messages"],
            "duration_seconds": duration.total_seconds(),
            "messages_per_second": throughput,
            "backlog_messages": backlog,
            "median_delay_seconds": seconds_since(observed["median_event"]),
            "longest_wait_seconds": longest_wait,
            "falling_behind": max(longest_wait, backlog / throughput) > self._max_wait,
        }

    def _record(self, metrics: dict[str, object]) -> None:
        if metrics["falling_behind"]:
            log.warning(
                "Falling behind in batch %(batch_id)d: a message waited "
                "%(longest_wait_seconds).0f s and %(backlog_messages)d more are queued",
                metrics,
            )
        columns = (
            lit(metrics[name]).cast(data_type).alias(name)
            for name, data_type in _HEALTH_FIELD_TYPES.items()
        )
        metrics_df = self._spark.range(1, numPartitions=1).select(*columns)
        self._table.append(metrics_df, metrics["batch_id"])
