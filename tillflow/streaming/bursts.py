"""Sessionize purchases per account to detect bursts, a fraud signal."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillflow.distributed.joins import broadcast_if_small
from tillflow.functions.columns import all_not_null
from tillflow.functions.money import TOTAL_CENTS_TYPE, euros, sum_cents, to_cents
from tillflow.functions.times import (
    DAY,
    to_micros,
    micros_between,
    time_bucket,
    utc_day,
)
from tillflow.sources.stored import DailyTable
from tillflow.streaming.runtime import (
    LARGE_STATE_SETTINGS,
    Output,
    append_rows,
    store_batches,
)
from tillflow.workspace import cached

BURST_GAP = timedelta(minutes=5)
RUN_KEYS = ("user_id", "day", "first_time")
_USER_DAY_KEYS = ["user_id", "day"]


def start_purchase_bursts(
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    gap: timedelta = BURST_GAP,
    min_purchases: int = 3,
    lateness: str | None = None,
) -> Output:
    """Detect per-account runs of at least ``min_purchases``, each within ``gap`` of the previous.

    By default, arbitrarily late rows can extend or merge runs. All runs are stored partitioned by
    day, and a batch merges only with runs for its own users and days; :func:`find_bursts` queries
    that table. If ``lateness`` sets a watermark delay, each burst is instead appended once it is
    final, then evicted from state.
    """
    purchases = transactions.filter(all_not_null("user_id", "timestamp"))
    if lateness:
        session_window = F.session_window("timestamp", f"{to_micros(gap)} microseconds")
        runs = _aggregate_purchases(
            purchases.withWatermark("timestamp", lateness), "user_id", session_window
        )
        # Also merge sessions before the shuffle, reducing a hot key to a few rows per task.
        local_merge_conf = {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }
        bursts = _filter_by_min_purchases(runs, min_purchases)
        return append_rows(
            bursts, path, checkpoint, trigger, LARGE_STATE_SETTINGS | local_merge_conf
        )

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        """Pre-aggregate each ``gap``-sized bucket into one run to bound daily rows per account."""
        bucket = time_bucket("timestamp", gap).alias("cell")
        return _aggregate_purchases(df, "user_id", utc_day().alias("day"), bucket).drop(
            "cell"
        )

    purchases = purchases.select("user_id", "timestamp", "amount")
    spark = purchases.sparkSession
    table = DailyTable(
        spark, path, RUN_KEYS, aggregate_by_bucket(purchases).schema, col("day")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_by_bucket(batch_df)) as new_runs:
            existing_runs = table.read(table.days_of(new_runs), before=batch_id)
            matching_runs = existing_runs.join(
                broadcast_if_small(new_runs.select(_USER_DAY_KEYS)),
                _USER_DAY_KEYS,
                "left_semi",
            )
            table.upsert(
                _merge_new_runs(
                    matching_runs.filter("transactions > 0"), new_runs, gap
                ),
                batch_id,
            )

    query = store_batches(purchases, merge_batch, path, checkpoint, trigger)
    return Output(query, lambda: find_bursts(table.read(), gap, min_purchases))


def find_bursts(
    runs: DataFrame, gap: timedelta = BURST_GAP, min_purchases: int = 3
) -> DataFrame:
    """Find bursts in stored runs. Only runs near midnight are shuffled, to merge across days."""
    runs = runs.filter("transactions > 0").drop("day")
    micros_per_day = lit(to_micros(DAY))
    start_offset, end_offset = (
        pmod(unix_micros(time_col), micros_per_day)
        for time_col in ("first_time", "last_time")
    )
    near_midnight = (start_offset <= to_micros(gap)) | (
        end_offset >= to_micros(DAY - gap)
    )
    numbered_runs = _with_run_number(runs.filter(near_midnight), ["user_id"], gap)
    merged_runs = (
        numbered_runs.groupBy("user_id", "run")
        .agg(*_run_merge_aggregates())
        .drop("run")
    )
    return _filter_by_min_purchases(
        runs.filter(~near_midnight).unionByName(merged_runs), min_purchases
    )


def _merge_new_runs(
    existing_runs: DataFrame, new_runs: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated runs, plus a zero-count tombstone for each superseded run key."""
    all_runs = existing_runs.withColumn("was", col("first_time")).unionByName(
        new_runs, allowMissingColumns=True
    )
    changed_runs = (
        _with_run_number(all_runs, _USER_DAY_KEYS, gap)
        .groupBy(*_USER_DAY_KEYS, "run")
        .agg(
            struct(*_run_merge_aggregates()).alias("merged"),
            collect_list("was").alias("absorbed"),
            bool_or(isnull("was")).alias("changed"),
        )
        .filter("changed")
        .withColumn("starts", array_union("absorbed", array("merged.first_time")))
        .withColumn("first_time", explode("starts"))
    )
    active_run = when(col("first_time") == col("merged.first_time"), col("merged"))
    return changed_runs.select(
        *RUN_KEYS,
        active_run["last_time"].alias("last_time"),
        zeroifnull(active_run["transactions"]).alias("transactions"),
        active_run["cents"].alias("cents"),
    )


def _with_run_number(runs: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_runs = runs.withColumn(
        "opens", micros_between(prev_max_end, "first_time") > to_micros(gap)
    )
    return flagged_runs.withColumn("run", count_if("opens").over(window_spec))


def _aggregate_purchases(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    return purchases.groupBy(*keys).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        count("*").alias("transactions"),
        sum_cents(to_cents()).alias("cents"),
    )


def _run_merge_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("transactions").alias("transactions"),
        F.sum("cents").cast(TOTAL_CENTS_TYPE).alias("cents"),
    ]


def _filter_by_min_purchases(runs: DataFrame, min_purchases: int) -> DataFrame:
    bursts = runs.filter(col("transactions") >= min_purchases)
    revenue = euros().alias("revenue")
    return bursts.select("user_id", "first_time", "last_time", "transactions", revenue)
