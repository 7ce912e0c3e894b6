"""Streaming job that matches checkouts to their purchases.

A stream-stream join would pair every guest-account checkout with all of that account's purchases in
the time range, and could emit abandoned checkouts only by dropping late data. Instead, both streams
are written to one activity log, partitioned by event day. Each micro-batch recomputes only the
checkouts close in time to its own rows, using previously logged rows from adjacent time buckets.
"""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, timestamp_seconds, when

from tillflow.distributed.joins import broadcast_if_small
from tillflow.functions.columns import all_not_null
from tillflow.functions.times import DAY, time_bucket, utc_day
from tillflow.operators.funnel import PAYMENT_WINDOW, with_payment
from tillflow.sources.stored import DailyTable, KeyedTable
from tillflow.streaming.runtime import Output, store_batches
from tillflow.workspace import cached

_USER_BUCKET_KEYS = ["user_id", "cell"]
_MAX_PUSHDOWN_BUCKETS = 1024


def start_checkout_conversion(
    events: DataFrame,
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "5 minutes",
    within: timedelta = PAYMENT_WINDOW,
) -> Output:
    """Upsert each checkout's ``paid_at`` and ``status`` into a table keyed by ``event_id``.

    A checkout is marked abandoned until its matching purchase arrives, however late.
    """
    spark = events.sparkSession
    checkouts = events.filter(col("event_type") == "checkout").select(
        "event_id", "user_id", "event_time"
    )
    purchases = transactions.select("user_id", col("timestamp").alias("event_time"))
    activity = (
        checkouts.unionByName(purchases, allowMissingColumns=True)
        .filter(all_not_null("user_id", "event_time"))
        .withColumn("cell", time_bucket("event_time", within))
    )
    outcomes = _with_status(checkouts.withColumn("paid_at", col("event_time")))
    table = KeyedTable(spark, path, ["event_id"], outcomes.schema)
    bucket_day = utc_day(timestamp_seconds(col("cell") * int(within.total_seconds())))
    activity_log = DailyTable(
        spark, f"{checkpoint}/activity", activity.columns, activity.schema, bucket_day
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_purchase = isnull("event_id")
        with ExitStack() as stack:
            new_df = candidates_df = stack.enter_context(cached(batch_df.distinct()))
            if batch_id:
                buckets = stack.enter_context(cached(_get_adjacent_buckets(new_df)))
                log_df = _scan_log_for_buckets(
                    buckets, activity_log, within, before=batch_id
                )
                history_df = log_df.join(broadcast_if_small(buckets), _USER_BUCKET_KEYS)
                relevant_df = history_df.filter(is_purchase | col("affected")).drop(
                    "affected"
                )
                candidates_df = stack.enter_context(
                    cached(new_df.unionByName(relevant_df))
                )
            result_df = with_payment(
                candidates_df.select(checkouts.columns), is_purchase, within
            )
            if batch_id:
                # A redelivered checkout is in both the batch and the log. Repartition first so that
                # deduplication runs outside the tasks that hold the sorted timeline.
                result_df = result_df.repartition(*checkouts.columns).distinct()
            table.upsert(_with_status(result_df), batch_id)
            activity_log.upsert(new_df, batch_id)

    return Output(
        store_batches(activity, process_batch, path, f"{checkpoint}/query", trigger),
        table.read,
    )


def _get_adjacent_buckets(df: DataFrame) -> DataFrame:
    """Return, per user, the time buckets within one bucket of that user's rows.

    A row can change checkouts in its own bucket and the previous one, which are flagged as
    ``affected``. Their matching purchases fall at most one bucket later.
    """
    bucket_offset = col("step")
    return (
        df.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy("user_id", (col("cell") + bucket_offset).alias("cell"))
        .agg((F.min(bucket_offset) <= 0).alias("affected"))
    )


def _scan_log_for_buckets(
    buckets: DataFrame, activity_log: DailyTable, bucket_size: timedelta, before: int
) -> DataFrame:
    """Scan the buckets' day partitions once, pushing down a bucket filter if the list is short."""
    bucket_ids = [
        bucket_id for (bucket_id,) in buckets.select("cell").distinct().collect()
    ]
    log_df = activity_log.read(
        {bucket_id * bucket_size // DAY for bucket_id in bucket_ids}, before
    )
    if len(bucket_ids) > _MAX_PUSHDOWN_BUCKETS:
        return log_df
    return log_df.filter(col("cell").isin(bucket_ids))


def _with_status(checkouts: DataFrame) -> DataFrame:
    return checkouts.withColumn(
        "status", when(all_not_null("paid_at"), "paid").otherwise("abandoned")
    )
