"""Plans that run the streaming jobs over stored tables until all available data is processed."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from tillflow.functions.times import to_micros
from tillflow.jobs.messages import ingest_and_report
from tillflow.models.fraud import LiveFraudModel
from tillflow.operators.codec import decode_transactions
from tillflow.operators.report import compute_section_totals
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_table, stream_table, get_table_path
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import (
    alerts,
    bursts,
    checkouts,
    consumer,
    documents,
    health,
    lateness,
    panels,
    windows,
)
from tillflow.streaming.runtime import BACKLOG_TRIGGER, Output, supervise_queries
from tillflow.workspace import generate_unique_path

_IMMEDIATE_TRIGGER = "0 seconds"


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to the consumer's three sinks and return revenue per minute."""
    base_dir = generate_unique_path(spark, "consumer")
    paths = (f"{base_dir}/archive", f"{base_dir}/revenue", f"{base_dir}/checkpoints")
    job = consumer.start_consumer(
        _stream_messages(spark, data_dir), *paths, trigger=BACKLOG_TRIGGER
    )
    supervise_queries(job.queries)
    return job.revenue.read()


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to an archive and return the archived rows."""
    return _run_to_completion(consumer.start_archive, _stream_messages(spark, data_dir))


def stream_archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive half the topic, resume from the checkpoint for the rest, then rerun with no new data."""
    replay = _replay_by_arrival(spark, data_dir, instalments=2)
    paths = _make_stream_paths(spark)
    for _ in range(3):
        replay.deliver()
        archive_df = consumer.start_archive(
            replay.stream, *paths, BACKLOG_TRIGGER
        ).wait()
    return archive_df


def ingest_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, save a sales report from that archive and return its totals by section."""
    report_path = f"{generate_unique_path(spark, 'report')}/sales.md"
    analysis = ingest_and_report(
        _stream_messages(spark, data_dir), *_make_stream_paths(spark), report_path
    )
    return compute_section_totals(analysis.by_label)


def stream_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect consumer health metrics over two backlog batches and one steady-state batch."""
    topic = FolderTopic(get_table_path(data_dir, "tx_messages"))
    arrival_micros = unix_micros("received_at")
    backlog_end = F.max(arrival_micros) - to_micros(timedelta(seconds=15))
    [boundaries] = (
        topic.read(spark)
        .agg(percentile_approx(arrival_micros, 0.5), backlog_end)
        .collect()
    )
    replay = Replay(
        topic.read(spark), arrival_micros, [boundary or 0 for boundary in boundaries]
    )
    health_log = health.HealthLog(
        spark, generate_unique_path(spark, "health"), topic, replayed=True, consumed=0
    )
    query = consumer.start_archive(
        replay.stream, *_make_stream_paths(spark), _IMMEDIATE_TRIGGER
    ).query
    replay.feed(query, after_each=lambda: health_log.poll(query))
    return health_log.read()


def stream_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per minute and category from the archive stream without a watermark."""
    start_query = partial(windows.start_window_upsert, lateness=None)
    return _run_to_completion(start_query, stream_table(spark, data_dir, "tx_archive"))


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per minute with the archive's older half arriving last, dropping no rows."""
    replay = Replay(
        read_table(spark, data_dir, "tx_archive"), -unix_micros("timestamp"), 2
    )
    output = windows.start_window_upsert(
        replay.stream, *_make_stream_paths(spark), _IMMEDIATE_TRIGGER, lateness=None
    )
    replay.feed(output.query)
    return output.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in event-time order and return the finalized one-minute windows."""
    replay = Replay(
        read_table(spark, data_dir, "tx_archive"), unix_micros("timestamp"), 2
    )
    output = windows.start_closed_windows(
        replay.stream, *_make_stream_paths(spark), _IMMEDIATE_TRIGGER
    )
    replay.feed(output.query)
    return output.read()


def stream_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revenue per minute from the topic replayed in arrival order.

    Print a lower bound on the number of late rows dropped.
    """
    replay = _replay_by_arrival(spark, data_dir, instalments=3)
    transactions_df = decode_transactions(replay.stream)
    output = windows.start_window_upsert(
        transactions_df, *_make_stream_paths(spark), _IMMEDIATE_TRIGGER
    )
    late_counter = windows.LateRowCounter(output.query)
    replay.feed(output.query, after_each=late_counter.poll)
    print(
        f"Dropped at least {late_counter.dropped} late rows"
        if late_counter.dropped
        else "Dropped no late rows"
    )
    return output.read()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic by offset and return messages over a minute late within their partition."""
    replay = Replay(read_table(spark, data_dir, "tx_messages"), col("topic_offset"), 2)
    output = lateness.start_late_messages(
        replay.stream, *_make_stream_paths(spark), _IMMEDIATE_TRIGGER
    )
    replay.feed(output.query)
    return output.read()


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue per 15-minute window, sliding every 5 minutes."""
    return _run_to_completion(
        windows.start_trending_categories, _stream_transactions(spark, data_dir)
    )


def stream_deduplicated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages and compute hourly revenue per payment method."""
    return _run_to_completion(
        windows.start_deduplicated_revenue, _stream_transactions(spark, data_dir)
    )


def stream_live_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the category, city and payment charts from the archive stream."""
    return _run_to_completion(
        panels.start_live_breakdowns, stream_table(spark, data_dir, "tx_archive")
    )


def stream_dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard KPIs from the archive stream using bounded memory."""
    return _run_to_completion(
        panels.start_dashboard_stats, stream_table(spark, data_dir, "tx_archive")
    )


def stream_ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running message count and the latest message's category and amount."""
    return _run_to_completion(
        panels.start_ingest_progress, _stream_messages(spark, data_dir)
    )


def stream_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 10 largest transactions in the topic."""
    return _run_to_completion(
        panels.start_top_transactions, _stream_messages(spark, data_dir)
    )


def stream_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 20 most recent archived transactions across a query restart."""
    archive_df = read_table(spark, data_dir, "tx_archive")
    return _run_with_restart(panels.start_recent_transactions, archive_df)


def stream_dashboard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the six JSON documents across a query restart, then read back their values."""
    return _run_with_restart(
        documents.start_documents, read_table(spark, data_dir, "tx_archive")
    )


def stream_user_spend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's spend and latest activity and return the stored table."""
    return _run_to_completion(
        panels.start_user_spend, _stream_messages(spark, data_dir)
    )


def stream_high_ticket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each message with an amount above 1000 euros."""
    return _run_to_completion(
        alerts.start_high_ticket_alerts, _stream_messages(spark, data_dir)
    )


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly digest for each analyst-defined alert rule."""
    rules_df = read_table(spark, data_dir, "alert_rules")
    return _run_to_completion(
        alerts.start_rule_digest, _stream_messages(spark, data_dir), rules_df
    )


def stream_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more purchases per account with gaps of at most five minutes."""
    return _run_to_completion(
        bursts.start_purchase_bursts, _stream_transactions(spark, data_dir)
    )


def stream_checkout_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each checkout as paid within 30 minutes or abandoned."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("site_events", "tx_archive")
    )
    return _run_to_completion(checkouts.start_checkout_conversion, *streams)


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model on data predating the first message, then score the topic."""
    messages_df = read_table(spark, data_dir, "tx_messages")
    [(first_arrival_micros,)] = messages_df.agg(
        unix_micros(F.min("received_at"))
    ).collect()
    training_cutoff = timestamp_micros(lit(first_arrival_micros).cast("long"))
    model = LiveFraudModel.train(
        read_table(spark, data_dir, "tx_archive").filter(
            col("timestamp") < training_cutoff
        ),
        read_table(spark, data_dir, "fraud_reviews").filter(
            col("reviewed_at") < training_cutoff
        ),
    )
    model_path = generate_unique_path(spark, "fraud-model")
    model.save(model_path)
    return _run_to_completion(
        alerts.start_fraud_scoring, _stream_messages(spark, data_dir), model_path
    )


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "tx_messages")


def _stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_transactions(_stream_messages(spark, data_dir))


def _replay_by_arrival(spark: SparkSession, data_dir: str, instalments: int) -> Replay:
    messages_df = read_table(spark, data_dir, "tx_messages")
    return Replay(messages_df, unix_micros("received_at"), instalments)


def _make_stream_paths(spark: SparkSession) -> tuple[str, str]:
    base_dir = generate_unique_path(spark, "stream")
    return f"{base_dir}/output", f"{base_dir}/checkpoint"


def _run_to_completion(
    start_query: Callable[..., Output], stream_df: DataFrame, *args: object
) -> DataFrame:
    return start_query(
        stream_df, *args, *_make_stream_paths(stream_df.sparkSession), BACKLOG_TRIGGER
    ).wait()


def _run_with_restart(
    start_query: Callable[..., Output], archive_df: DataFrame
) -> DataFrame:
    """Replay the archive in two out-of-order batches, restarting the query between them."""
    replay = Replay(archive_df, F.hash("timestamp"), [0])
    paths = _make_stream_paths(archive_df.sparkSession)
    for _ in range(2):
        replay.deliver()
        output = start_query(replay.stream, *paths, BACKLOG_TRIGGER)
        supervise_queries([output.query])
    return output.read()
