"""Delivery audits from producer to archive: missing messages, duplicates and latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    try_add,
    try_subtract,
    when,
)

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.distributed.ranking import exact_percentiles
from tillflow.distributed.running import greatest, with_preceding_aggregates
from tillflow.functions.columns import all_not_null
from tillflow.functions.times import hour_start, to_micros, micros_between
from tillflow.operators.codec import decode_transactions
from tillflow.operators.quality import is_blank
from tillflow.schemas import POSITION_FIELDS, TRANSACTION_FIELDS
from tillflow.workspace import materialize


def reconcile(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the transaction IDs whose record counts differ between the topic and the archive.

    An ID found only in the archive is reported if it is recent enough to still be in the topic.
    Both sides share one aggregation, so duplicate IDs are combined before the shuffle.
    """
    topic_ids = decode_transactions(messages).select(
        "transaction_id", lit(True).alias("sent")
    )
    archive_ids = archive.select(
        "transaction_id", lit(False).alias("sent"), "timestamp"
    )
    id_counts = (
        topic_ids.unionByName(archive_ids, allowMissingColumns=True)
        .filter(~is_blank("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count_if("sent").alias("topic_copies"),
            count_if(~col("sent")).alias("archive_copies"),
            F.max("timestamp").alias("latest"),
        )
    )
    topic_count = col("topic_copies")
    archive_count = col("archive_copies")
    in_retention = (topic_count > 0) | (
        col("latest") >= messages.agg(F.min("received_at")).scalar()
    )
    status = (
        when(archive_count == 0, "not_archived")
        .when(topic_count == 0, "not_in_topic")
        .when(archive_count < topic_count, "too_few")
        .otherwise("too_many")
    )
    mismatches = id_counts.filter(in_retention & (topic_count != archive_count))
    return mismatches.select(
        "transaction_id", topic_count, archive_count, status.alias("status")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep the first received per ID. Messages without an ID are dropped."""
    arrival_order = struct("received_at", *POSITION_FIELDS)
    return (
        decode_transactions(messages)
        .filter(~is_blank("transaction_id"))
        .groupBy("transaction_id")
        .agg(min_by(struct(*TRANSACTION_FIELDS[1:]), arrival_order).alias("first"))
        .select("transaction_id", "first.*")
    )


def find_missing_transactions(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the first message for each ID missing from the archive, decoded as a transaction."""
    archive_ids = archive.select("transaction_id").distinct()
    return deduplicate_messages(messages).join(
        archive_ids, "transaction_id", "left_anti"
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times before and after each gap.

    Only the messages at the boundaries of contiguous runs are sorted, not the whole topic.
    """
    arrivals = messages.select(*POSITION_FIELDS, "received_at")
    boundaries = with_preceding_aggregates(
        materialize(
            skew_aware_lookup_join(
                arrivals,
                materialize(_find_offset_run_boundaries(messages)),
                POSITION_FIELDS,
            )
        ),
        keys=["topic_partition"],
        order=["topic_offset"],
        aggregates={"previous": greatest(struct("topic_offset", "received_at"))},
    )
    offset = col("topic_offset")
    prev_offset = col("previous.topic_offset")
    return boundaries.filter(col("opens_run") & all_not_null(prev_offset)).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        col("previous.received_at").alias("last_seen_at"),
        col("received_at").alias("resumed_at"),
    )


def compute_ingest_latency(
    messages: DataFrame, target_latency: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Compute hourly producer-to-broker latency statistics, with exact percentiles."""
    latency = micros_between("timestamp", "received_at")
    histogram = materialize(
        decode_transactions(messages)
        .groupBy(hour_start("received_at").alias("hour_start"), latency.alias("value"))
        .count()
    )
    count = col("count")
    hourly_stats = histogram.groupBy("hour_start").agg(
        F.sum(count).alias("messages"),
        F.sum(when(all_not_null("value"), count).otherwise(0)).alias("timed"),
        F.sum(when(col("value") > to_micros(target_latency), count).otherwise(0)).alias(
            "slow"
        ),
        F.max("value").alias("max"),
    )
    percentiles = exact_percentiles(
        histogram.filter(all_not_null("value")),
        ["hour_start"],
        {"median": 50, "p95": 95},
    )
    seconds_cols = (
        (col(name) / 1e6).alias(f"{name}_seconds") for name in ("median", "p95", "max")
    )
    joined = hourly_stats.join(percentiles, "hour_start", "left")
    return joined.select("hour_start", "messages", "timed", "slow", *seconds_cols)


def _find_offset_run_boundaries(messages: DataFrame) -> DataFrame:
    """Return the offsets on both sides of each boundary between present and missing offsets.

    Each message toggles a bit at its own offset and at the next. XOR cancels the toggles within a
    contiguous run, leaving only its boundaries. The bitmap packs 64 offsets into one word before
    the shuffle.
    """
    toggle_offsets = explode(
        array("topic_offset", try_add("topic_offset", lit(1)))
    ).alias("at")
    bit_positions = sequence(lit(0), lit(63))
    set_bits = F.filter(bit_positions, lambda bit: bit_get("changes", bit) == 1)
    offset = try_subtract(col("word") * 64 + col("bit"), "before").alias("topic_offset")
    return (
        messages.select("topic_partition", toggle_offsets)
        .groupBy("topic_partition", shiftright("at", 6).alias("word"))
        .agg(expr("bit_xor(shiftleft(1L, int(at & 63)))").alias("changes"))
        .filter(col("changes") != 0)
        .withColumn("bit", explode(set_bits))
        .withColumn("before", explode(lit([0, 1])))
        .groupBy("topic_partition", offset)
        .agg((F.min("before") == 0).alias("opens_run"))
    )
