"""Streaming revenue by event-time window, with different guarantees for late and duplicate rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.distributed.ranking import top_k_per_group
from tillflow.functions.columns import all_not_null
from tillflow.functions.money import euros
from tillflow.functions.times import DAY, hour_start, to_micros, utc_day
from tillflow.operators.totals import merge_incremental_totals, aggregate_sales
from tillflow.operators.trends import compute_window_revenue
from tillflow.schemas import TRANSACTION_FIELDS
from tillflow.sources.stored import DailyTable
from tillflow.streaming.runtime import (
    LARGE_STATE_SETTINGS,
    Output,
    append_rows,
    store_batches,
    upsert_rows,
)
from tillflow.workspace import cached

WINDOW_KEYS = ("window_start", "category")
_EVENT_TIME_OFFSET_MICROS = to_micros(365 * DAY) * 100_000

log = logging.getLogger(__name__)


def start_closed_windows(
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    lateness: str = "1 minute",
) -> Output:
    """Append each one-minute window's revenue once the watermark passes it, and evict its state."""
    return append_rows(
        _aggregate_revenue_with_watermark(transactions, lateness),
        path,
        checkpoint,
        trigger,
    )


def start_window_upsert(
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    lateness: str | None = "1 minute",
) -> Output:
    """Upsert per-minute revenue into a table keyed by ``WINDOW_KEYS``.

    Only windows within ``lateness`` are kept in state, and later rows are dropped; see
    :class:`LateRowCounter`. If ``lateness`` is None, late rows count and state is never evicted.
    """
    revenue = (
        _aggregate_revenue_with_watermark(transactions, lateness)
        if lateness
        else compute_window_revenue(transactions)
    )
    settings = None if lateness else LARGE_STATE_SETTINGS
    day = utc_day("window_start")
    return upsert_rows(revenue, WINDOW_KEYS, path, checkpoint, trigger, settings, day)


def _aggregate_revenue_with_watermark(
    transactions: DataFrame, lateness: str
) -> DataFrame:
    """Aggregate revenue per minute with a watermark.

    The watermark starts at the Unix epoch and would drop pre-1970 rows even if they arrived first.
    It is therefore defined on event time shifted 100,000 years ahead, while each row is still
    aggregated into its original one-minute window.
    """
    bound_micros = lit(_EVENT_TIME_OFFSET_MICROS)
    clamped_micros = least(
        greatest(unix_micros("timestamp"), -bound_micros), bound_micros
    )
    shifted_time = timestamp_micros(clamped_micros + _EVENT_TIME_OFFSET_MICROS)
    shifted_df = transactions.filter(all_not_null("timestamp")).withColumn(
        "clock", shifted_time
    )
    watermarked_df = shifted_df.withWatermark("clock", lateness).withColumn(
        "due", window("clock", "1 minute")
    )
    return compute_window_revenue(watermarked_df, by=["category", "due"]).drop("due")


class LateRowCounter:
    """Logs a warning when a query's watermark drops late rows. Poll it while supervising the query.

    Spark counts dropped rows after partial aggregation, so ``dropped`` is a lower bound.
    """

    def __init__(self, query: StreamingQuery):
        self.dropped = 0
        self._query = query
        self._reported = -1

    def poll(self) -> None:
        """Count and log the late rows dropped by batches completed since the last call."""
        for progress in self._query.recentProgress:
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped and progress.batchId > self._reported:
                log.warning(
                    "Batch %d dropped at least %d late rows", progress.batchId, dropped
                )
                self.dropped += dropped
                self._reported = progress.batchId


def start_trending_categories(
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    duration: str = "15 minutes",
    slide: str = "5 minutes",
    k: int = 3,
) -> Output:
    """Maintain the top ``k`` categories by revenue per sliding window, including late rows.

    Only the windows updated by a batch are re-ranked, and only their daily partitions are read.
    """
    spark = transactions.sparkSession
    keys = [window("timestamp", duration, slide), "category"]
    window_totals = aggregate_sales(
        transactions.filter(all_not_null("category")), keys, ["transactions", "cents"]
    )
    window_totals = window_totals.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "category",
        "transactions",
        zeroifnull("cents").alias("cents"),
    )

    def rank_categories(totals: DataFrame) -> DataFrame:
        top_categories = top_k_per_group(
            totals, ["window_start"], k, desc("cents"), "category"
        )
        metric_columns = (euros().alias("revenue"), "transactions")
        return top_categories.select(
            "window_start", "window_end", "rank", "category", *metric_columns
        )

    day = utc_day("window_start")
    ranking_keys = ["window_start", "rank"]
    totals_table = DailyTable(
        spark, f"{path}/totals", WINDOW_KEYS, window_totals.schema, day
    )
    ranking_table = DailyTable(
        spark,
        f"{path}/leaders",
        ranking_keys,
        rank_categories(window_totals).schema,
        day,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            totals_table.upsert(batch_df, batch_id)
            affected_day_totals = totals_table.read(totals_table.days_of(batch_df))
            ranking_table.upsert(
                rank_categories(
                    affected_day_totals.join(batch_df, "window_start", "left_semi")
                ),
                batch_id,
            )

    query = store_batches(
        window_totals,
        process_batch,
        path,
        checkpoint,
        trigger,
        "update",
        LARGE_STATE_SETTINGS,
    )
    return Output(query, ranking_table.read)


def start_deduplicated_revenue(
    transactions: DataFrame, path: str, checkpoint: str, trigger: str = "30 seconds"
) -> Output:
    """Maintain hourly revenue per payment method, deduplicating identical rows with no time limit.

    Each batch reads and writes only the daily partitions affected by its new rows.
    """
    valid_df = transactions.filter(all_not_null("transaction_id", "timestamp"))
    deduplicated_df = deduplicate_stream(
        valid_df.withColumn("amount", col("amount") + 0.0), TRANSACTION_FIELDS
    )
    keys = ["hour_start", "payment_method"]

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        with_hour_df = df.withColumn("hour_start", hour_start())
        return aggregate_sales(with_hour_df, keys, ["transactions", "cents"])

    table = DailyTable(
        deduplicated_df.sparkSession,
        path,
        keys,
        aggregate_hourly(deduplicated_df).schema,
        utc_day("hour_start"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_hourly(batch_df)) as batch_totals:
            previous_totals = table.read(table.days_of(batch_totals), before=batch_id)
            table.upsert(
                merge_incremental_totals(previous_totals, batch_totals, keys), batch_id
            )

    return Output(
        store_batches(
            deduplicated_df,
            process_batch,
            path,
            checkpoint,
            trigger,
            "update",
            LARGE_STATE_SETTINGS,
        ),
        lambda: table.read().select(*keys, "transactions", euros().alias("revenue")),
    )


def deduplicate_stream(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``fields`` once, in its first batch. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate, so a burst of resends would skew one task.
    Partial aggregation collapses them before the shuffle. The state holds the timestamps of the
    first and last batches containing each row, and the row is new while the two are equal.
    """
    with_batch_time_df = df.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        with_batch_time_df.groupBy(*fields).agg(is_new).filter("is_new").drop("is_new")
    )
