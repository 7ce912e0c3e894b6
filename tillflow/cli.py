"""Run the shop's streaming and batch jobs."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.jobs import archive, dashboard, messages, report, warehouse
from tillflow.jobs.dimension import CustomerDimension
from tillflow.jobs.retention import RetainedArchive
from tillflow.models.fraud import LiveFraudModel
from tillflow.operators.codec import decode_transactions
from tillflow.plans.catalog import discover_plans
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.session import build_session
from tillflow.sources.archive import NoDataYet, read_archive_stream, scan_archive
from tillflow.sources.synthetic import generate_stream, generate_transactions
from tillflow.sources.tables import stream_parquet
from tillflow.sources.topics import FolderTopic, KafkaTopic, Topic
from tillflow.streaming import (
    alerts,
    bursts,
    checkouts,
    documents,
    lateness,
    panels,
    windows,
)
from tillflow.streaming.consumer import CONSOLE_ROWS, start_consumer
from tillflow.streaming.health import HealthLog
from tillflow.streaming.producer import start_publishing
from tillflow.streaming.runtime import BACKLOG_TRIGGER, supervise_queries

NO_DATA_YET = 3

_MESSAGE_JOBS = {
    "fraud-scoring": alerts.start_fraud_scoring,
    "high-ticket-alerts": alerts.start_high_ticket_alerts,
    "late-messages": lateness.start_late_messages,
    "progress": panels.start_ingest_progress,
    "rule-alerts": alerts.start_rule_digest,
    "top-transactions": panels.start_top_transactions,
    "user-spend": panels.start_user_spend,
}
_TRANSACTION_JOBS = {
    "checkout-conversion": checkouts.start_checkout_conversion,
    "closed-windows": windows.start_closed_windows,
    "deduplicated-revenue": windows.start_deduplicated_revenue,
    "purchase-bursts": bursts.start_purchase_bursts,
    "recent-transactions": panels.start_recent_transactions,
    "trending-categories": windows.start_trending_categories,
    "window-upsert": windows.start_window_upsert,
}

Options = argparse.Namespace
log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status. Failures are raised."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if options.command is list_plans:
        list_plans()
        return 0
    settings = dict(setting.split("=", 1) for setting in options.conf)
    try:
        options.command(spark or build_session(settings=settings), options)
    except NoDataYet as reason:
        log.warning("%s", reason)
        return NO_DATA_YET
    return 0


def consume(spark: SparkSession, options: Options) -> None:
    """Archive and show a topic's transactions, and keep revenue per minute, until stopped."""
    topic = _topic(options)
    archived = scan_archive(spark, options.archive, missing_ok=True).count()
    health = HealthLog(spark, f"{options.output}/health", topic, consumed=archived)
    consumer = start_consumer(
        topic.stream(spark),
        options.archive,
        f"{options.output}/revenue",
        options.checkpoints,
        options.trigger,
        options.console_rows,
        options.by_day,
        options.console_windows,
    )
    _run_until_stopped(
        consumer.queries, on_poll=lambda: health.poll(consumer.archive.query)
    )


def catch_up(spark: SparkSession, options: Options) -> None:
    """Archive a topic's backlog, then print and save the sales report."""
    stream = _topic(options).stream(spark)
    checkpoint = f"{options.checkpoints}/archive"
    messages.ingest_and_report(
        stream, options.archive, checkpoint, options.output
    ).show()


def sales_report(spark: SparkSession, options: Options) -> None:
    """Print the sales tables and save the Markdown report."""
    report.run_sales_report(spark, options.archive, options.output)


def snapshot(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard's six JSON documents."""
    dashboard.publish_dashboard(spark, options.archive, options.output)


def live_snapshot(spark: SparkSession, options: Options) -> None:
    """Keep the dashboard's six JSON documents current from new archive rows, until stopped."""
    locations = options.archive, options.output, f"{options.checkpoints}/documents"
    _run_until_stopped(
        [
            documents.follow_dashboard(
                spark, *locations, **_get_trigger_kwargs(options)
            ).query
        ]
    )


def live_dashboard(spark: SparkSession, options: Options) -> None:
    """Keep the charts and headline figures current as tables, as the archive grows."""
    rows = read_archive_stream(spark, options.archive)
    jobs = {
        "breakdowns": panels.start_live_breakdowns,
        "stats": panels.start_dashboard_stats,
    }
    outputs = (
        start(
            rows,
            f"{options.output}/{name}",
            f"{options.checkpoints}/{name}",
            **_get_trigger_kwargs(options),
        )
        for name, start in jobs.items()
    )
    _run_until_stopped([output.query for output in outputs])


def watch(spark: SparkSession, options: Options) -> None:
    """Run one of the live jobs on a topic, until stopped."""
    rows = _topic(options).stream(spark)
    if options.job in _TRANSACTION_JOBS:
        start = _TRANSACTION_JOBS[options.job]
        inputs = {"transactions": decode_transactions(rows)}
    else:
        start = _MESSAGE_JOBS[options.job]
        inputs = {"messages": rows}
    extras = {
        "events": options.events
        and stream_parquet(spark, options.events, TABLE_SCHEMAS["site_events"]),
        "rules": options.rules and _table(spark, options.rules, "alert_rules"),
        "model_path": options.model_path,
        "lateness": options.lateness,
    }
    inputs |= {name: value for name, value in extras.items() if value is not None}
    inputs |= {
        "path": options.output,
        "checkpoint": f"{options.checkpoints}/{options.job}",
    }
    try:
        inspect.signature(start).bind(**inputs)
    except TypeError as mismatch:
        raise SystemExit(f"The options do not suit {options.job}: {mismatch}") from None
    query = start(**inputs, **_get_trigger_kwargs(options)).query
    _run_until_stopped([query], on_poll=windows.LateRowCounter(query).poll)


def generate(spark: SparkSession, options: Options) -> None:
    """Write a table of made-up transactions."""
    rows = generate_transactions(
        spark, options.rows, datetime.now(UTC), seed=options.seed
    )
    rows.write.parquet(options.output)


def produce(spark: SparkSession, options: Options) -> None:
    """Send made-up transactions to a topic at a steady rate, until stopped."""
    rows = generate_stream(spark, options.rows_per_second, options.seed)
    _run_until_stopped(
        [start_publishing(rows, _topic(options), f"{options.checkpoints}/producer")]
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Send a table of transactions to a topic."""
    messages.publish_transactions(spark, options.archive, _topic(options))


def quarantine(spark: SparkSession, options: Options) -> None:
    """Sort a topic's messages into accepted transactions and rejected messages."""
    known_labels = _table(spark, options.labels, "known_labels")
    messages.quarantine_messages(
        _topic(options).read(spark), known_labels, options.output
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite an archive into a few files per event day."""
    archive.compact_archive(spark, options.archive, options.output).orderBy(
        "day"
    ).show()


def deduplicate(spark: SparkSession, options: Options) -> None:
    """Write the first version of each transaction to a new table."""
    archive.deduplicate_archive(spark, options.archive, options.output)


def backfill(spark: SparkSession, options: Options) -> None:
    """Keep a copy of the archive completed with the transactions that only the topic has."""
    archive.backfill_archive(
        _topic(options).read(spark), options.archive, options.output
    )


def expire(spark: SparkSession, options: Options) -> None:
    """Fold a compacted archive's days before a cut-off into monthly totals, and take them out."""
    RetainedArchive(spark, options.archive, options.output).expire(options.before)


def merge_segments(spark: SparkSession, options: Options) -> None:
    """Merge an increment of the segment log into the customer dimension."""
    entries = _table(spark, options.segments, "shopper_segments")
    CustomerDimension(spark, options.output).merge(entries, options.number)


def train_fraud_model(spark: SparkSession, options: Options) -> None:
    """Learn from reviewed transactions, and save a model for live fraud scoring."""
    reviews = _table(spark, options.reviews, "fraud_reviews")
    LiveFraudModel.train(scan_archive(spark, options.archive), reviews).save(
        options.output
    )


def export(spark: SparkSession, options: Options) -> None:
    """Export the archive as fact and dimension tables."""
    known_labels = _table(spark, options.labels, "known_labels")
    warehouse.export_warehouse(
        scan_archive(spark, options.archive), known_labels, options.output
    )


def run(spark: SparkSession, options: Options) -> None:
    """Run a ready-made plan over a data folder, and save or show its result."""
    result = discover_plans()[options.plan](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def list_plans() -> None:
    """List the ready-made plans."""
    for name, plan in sorted(discover_plans().items()):
        print(f"{name:<30}{plan.__doc__.splitlines()[0]}")


def _run_until_stopped(
    queries: Sequence[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Supervise the queries, turning Ctrl-C and SIGTERM into an orderly stop."""
    stop = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous = {
        number: signal.signal(number, lambda *_: stop.set()) for number in signals
    }
    try:
        supervise_queries(queries, on_poll, stop)
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)


def _get_trigger_kwargs(options: Options) -> dict[str, str]:
    return {"trigger": options.trigger} if options.trigger else {}


def _table(spark: SparkSession, path: str, layout: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[layout]).parquet(path)


def _topic(options: Options) -> Topic:
    if options.brokers:
        return KafkaTopic(options.brokers, options.topic, options.starting_offsets)
    return FolderTopic(options.topic)


_REQUIRED_OPTION_HELP = {
    "topic": "a folder of message files, or the topic's name if --brokers is given",
    "archive": "the Parquet folder of transactions",
    "labels": "the Parquet table of accepted labels",
    "reviews": "the Parquet table of fraud reviews",
    "segments": "a Parquet table of new entries of the segment log",
    "data": "the folder that holds the shop's tables",
    "checkpoints": "where the streams keep their progress",
    "output": "where to write",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[..., None], *required: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for option in required:
            options.add_argument(
                f"--{option}", required=True, help=_REQUIRED_OPTION_HELP[option]
            )
        if "topic" in required:
            options.add_argument("--brokers", help="Kafka bootstrap servers")
            options.add_argument(
                "--starting-offsets", default="latest", help="for a new stream"
            )
        options.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        return options

    consumer = add(consume, "topic", "archive", "output", "checkpoints")
    consumer.add_argument("--console-rows", type=int, default=CONSOLE_ROWS)
    consumer.add_argument(
        "--console-windows", type=int, help="print only the newest windows"
    )
    consumer.add_argument(
        "--by-day", action="store_true", help="divide the archive by event day"
    )
    watcher = add(watch, "topic", "output", "checkpoints")
    watcher.add_argument("job", choices=sorted(_MESSAGE_JOBS | _TRANSACTION_JOBS))
    watcher.add_argument(
        "--lateness", help="for window and burst jobs: give up later rows"
    )
    watcher.add_argument("--rules", help="for rule-alerts: the Parquet table of rules")
    watcher.add_argument(
        "--events", help="for checkout-conversion: the folder of site events"
    )
    watcher.add_argument("--model-path", help="for fraud-scoring: a saved model")
    following = ("archive", "output", "checkpoints")
    followers = (add(job, *following) for job in (live_snapshot, live_dashboard))
    for streaming in (consumer, watcher, *followers):
        streaming.add_argument(
            "--trigger", help=f"an interval, or '{BACKLOG_TRIGGER}' to stop when done"
        )
    add(catch_up, "topic", "archive", "output", "checkpoints").set_defaults(
        starting_offsets="earliest"
    )
    for command in (sales_report, snapshot, compact, deduplicate):
        add(command, "archive", "output")
    add(expire, "archive", "output").add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first UTC day that stays",
    )
    add(merge_segments, "segments", "output").add_argument(
        "--number",
        type=int,
        required=True,
        help="rises with each increment; a retry repeats it",
    )
    add(train_fraud_model, "archive", "reviews", "output")
    add(backfill, "topic", "archive", "output")
    add(export, "archive", "labels", "output")
    add(quarantine, "topic", "labels", "output")
    add(publish, "archive", "topic")
    generator = add(generate, "output")
    producer = add(produce, "topic", "checkpoints")
    generator.add_argument("--rows", type=int, required=True)
    producer.add_argument("--rows-per-second", type=int, default=1)
    for seeded in (generator, producer):
        seeded.add_argument("--seed", type=int, default=0)
    runner = add(run, "data")
    runner.add_argument("plan", choices=discover_plans(), metavar="plan")
    runner.add_argument("--output", help="a new Parquet folder for the result")
    add(list_plans)
    return parser
