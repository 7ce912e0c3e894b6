"""Streaming job tests covering micro-batches, restarts, crash recovery and late data."""

import logging
import threading
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tests.odd_tables import wire, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    cents,
    connect_duckdb,
    make_df,
    measured,
    settings,
)
from tillflow.jobs.dashboard import publish_dashboard, read_dashboard
from tillflow.models.fraud import LiveFraudModel
from tillflow.operators.codec import decode_transactions
from tillflow.plans import streams
from tillflow.plans.sql import build_expected_sql
from tillflow.schemas import TABLE_SCHEMAS
from tillflow.session import BROADCAST_BYTES_KEY
from tillflow.sources.archive import NoDataYet, read_archive_stream, scan_period
from tillflow.sources.replay import Replay
from tillflow.sources.stored import AppendTable, DailyTable, KeyedTable, StaleBatchError
from tillflow.sources.tables import read_table, stream_parquet
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import (
    alerts,
    bursts,
    checkouts,
    consumer,
    documents,
    lateness,
    panels,
    windows,
)
from tillflow.streaming.health import HealthLog
from tillflow.streaming.producer import start_publishing
from tillflow.streaming.runtime import BACKLOG_TRIGGER, supervise_queries


class FileStreamSource:
    """A Parquet streaming source to which tests write one file per batch."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = stream_parquet(spark, str(folder), TABLE_SCHEMAS[table])

    def add(self, rows):
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


@pytest.fixture
def crashes(monkeypatch):
    """Inject one failure per table after batch 1 is written but before the stream commits it."""
    crashed_paths = set()

    def inject_crash(write_method):
        def wrapper(table, df, batch_id):
            write_method(table, df, batch_id)
            if batch_id == 1 and table._root.path not in crashed_paths:
                crashed_paths.add(table._root.path)
                raise OSError("crash made up for the test")

        return wrapper

    upserts = ((KeyedTable, "upsert"), (DailyTable, "upsert"))
    for table_cls, method in (
        *upserts,
        (KeyedTable, "replace"),
        (AppendTable, "append"),
    ):
        monkeypatch.setattr(table_cls, method, inject_crash(getattr(table_cls, method)))
    return crashed_paths


def process_backlog(start_job, *args):
    """Process the backlog, restarting after an injected crash."""
    while True:
        try:
            return start_job(*args, BACKLOG_TRIGGER).wait()
        except StreamingQueryException as error:
            assert "crash made up for the test" in str(error)


def shuffled(spark, data_dir, table):
    """Replay a table in three batches, ignoring event time. Duplicates may span batches."""
    df = read_table(spark, data_dir, table)
    return Replay(df, F.hash(monotonically_increasing_id()), 3)


def decoded(start_job):
    return lambda messages, *args: start_job(decode_transactions(messages), *args)


def make_sale(time, amount, **overrides):
    defaults = {"transaction_id": "t", "user_id": "u", "category": "Maps"}
    return (
        defaults | {"timestamp": at(f"2024-01-01 {time}"), "amount": amount} | overrides
    )


def make_message(offset, transaction, received="2024-01-01 10:00"):
    metadata = {
        "topic_partition": 0,
        "topic_offset": offset,
        "received_at": at(received),
    }
    return metadata | {"value": wire(transaction)}


JOBS = {
    "stream_archive": ("tx_messages", consumer.start_archive),
    "stream_ingest_job": ("tx_messages", consumer.start_revenue_view),
    "stream_ingest_progress": ("tx_messages", panels.start_ingest_progress),
    "stream_top_transactions": ("tx_messages", panels.start_top_transactions),
    "stream_user_spend_upsert": ("tx_messages", panels.start_user_spend),
    "stream_live_breakdowns": ("tx_archive", panels.start_live_breakdowns),
    "stream_recent_transactions": ("tx_archive", panels.start_recent_transactions),
    "stream_dashboard_documents": ("tx_archive", documents.start_documents),
    "stream_high_ticket_alerts": ("tx_messages", alerts.start_high_ticket_alerts),
    "stream_purchase_bursts": ("tx_messages", decoded(bursts.start_purchase_bursts)),
    "stream_trending_categories": (
        "tx_messages",
        decoded(windows.start_trending_categories),
    ),
    "stream_deduplicated_revenue": (
        "tx_messages",
        decoded(windows.start_deduplicated_revenue),
    ),
}


def test_late_messages_across_restarts(spark, odd_dir, folders, crashes):
    replay = Replay(read_table(spark, odd_dir, "tx_messages"), col("topic_offset"), 4)
    while replay.deliver():
        result = process_backlog(lateness.start_late_messages, replay.stream, *folders)
    assert len(crashes) == 2
    assert_matches_sql(
        result, connect_duckdb(odd_dir), build_expected_sql("stream_late_messages")
    )


def test_checkouts_join_purchases_across_batches(any_spark, odd_dir, folders, crashes):
    replays = [
        shuffled(any_spark, odd_dir, table) for table in ("site_events", "tx_archive")
    ]
    inputs = [replay.stream for replay in replays]
    while all([replay.deliver() for replay in replays]):
        result = process_backlog(checkouts.start_checkout_conversion, *inputs, *folders)
    assert crashes
    assert_matches_sql(
        result,
        connect_duckdb(odd_dir),
        build_expected_sql("stream_checkout_conversion"),
    )


def test_live_fraud_scores_equal_batch_scores(
    spark, odd_dir, tmp_path, folders, crashes
):
    training_dfs = (
        read_table(spark, odd_dir, table) for table in ("tx_archive", "fraud_reviews")
    )
    model = LiveFraudModel.train(*training_dfs)
    model_path = str(tmp_path / "model")
    model.save(model_path)
    replay = shuffled(spark, odd_dir, "tx_messages")
    while replay.deliver():
        result = process_backlog(
            alerts.start_fraud_scoring, replay.stream, model_path, *folders
        )
    batch_scores = model.score(
        decode_transactions(read_table(spark, odd_dir, "tx_messages"))
    )
    assert_rows_equal(
        result, batch_scores.dropna(subset="transaction_id").select(result.columns)
    )


ROWS_PER_DAY = 48


def make_high_cardinality_month():
    """Build 30 days of half-hourly sales, each with a unique user, category and payment method."""
    times = (
        at("2024-01-01") + timedelta(minutes=30 * step)
        for step in range(30 * ROWS_PER_DAY)
    )
    fields = ("user_id", "category", "payment_method")
    return [
        make_sale("00:00", 1.0, timestamp=t, **dict.fromkeys(fields, str(t)))
        for t in times
    ]


@pytest.mark.parametrize(
    "name, stored_per_row",
    [
        ("stream_ingest_job", 1),
        ("stream_trending_categories", 3),
        ("stream_deduplicated_revenue", 1),
        ("stream_purchase_bursts", 1),
    ],
)
def test_single_message_io_is_bounded_by_one_day(
    spark, tmp_path, folders, name, stored_per_row
):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    month_sales = make_high_cardinality_month()
    job_kwargs = {"console_rows": 0} if name == "stream_ingest_job" else {}
    for batch in (month_sales * 3, [month_sales[500] | {"amount": 2.0}]):
        source.add([make_message(offset, row) for offset, row in enumerate(batch)])
        with measured(spark) as metrics:
            supervise_queries(
                [
                    JOBS[name][1](
                        source.stream, *folders, BACKLOG_TRIGGER, **job_kwargs
                    ).query
                ]
            )
    stored_per_day = ROWS_PER_DAY * stored_per_row
    assert 0 < max(metrics.read, metrics.written) < 1.5 * stored_per_day
    # A merge shuffles the affected day twice: once by key and once to write the files.
    assert metrics.shuffled < 2.5 * stored_per_day


def test_late_purchase_reads_only_nearby_activity(spark, tmp_path, folders):
    tables = ("site_events", "tx_archive")
    events, sales = (
        FileStreamSource(spark, tmp_path / table, table) for table in tables
    )
    visits = [
        {"user_id": row["user_id"], "event_time": row["timestamp"]}
        for row in make_high_cardinality_month()
    ]
    events.add(
        [
            row | {"event_id": n, "event_type": "checkout"}
            for n, row in enumerate(visits)
        ]
    )
    process_backlog(
        checkouts.start_checkout_conversion, events.stream, sales.stream, *folders
    )
    sales.add(make_high_cardinality_month()[500:501])
    with measured(spark) as metrics:
        outcomes = process_backlog(
            checkouts.start_checkout_conversion, events.stream, sales.stream, *folders
        )
    assert metrics.read < 2 * ROWS_PER_DAY and metrics.written == 2
    assert_rows_equal(outcomes.filter("status = 'paid'").select("event_id"), [(500,)])


def checkout(event_id, event_time, user="u"):
    return {
        "event_id": event_id,
        "event_type": "checkout",
        "user_id": user,
        "event_time": event_time,
    }


def test_checkouts_and_purchases_share_batch_scans(spark, tmp_path, folders):
    events, sales = (
        FileStreamSource(spark, tmp_path / name, name)
        for name in ("site_events", "tx_archive")
    )
    month_sales = make_high_cardinality_month()
    events.add(
        [
            checkout(n, row["timestamp"], row["user_id"])
            for n, row in enumerate(month_sales)
        ]
    )
    sales.add(month_sales)
    # With one partition the cached batch is a single block, so each scan counts as one row read.
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), measured(
        spark
    ) as metrics:
        outcomes = process_backlog(
            checkouts.start_checkout_conversion, events.stream, sales.stream, *folders
        )
    assert metrics.read - 2 * len(month_sales) <= 3
    assert outcomes.filter("paid_at = event_time").count() == len(month_sales)


def test_checkout_conversion_ignores_duplicate_and_incomplete_rows(
    any_spark, tmp_path, folders
):
    tables = ("site_events", "tx_archive")
    events, sales = (
        FileStreamSource(any_spark, tmp_path / table, table) for table in tables
    )
    started_at = at("2024-01-01 23:45")
    deadline = at("2024-01-02 00:15")
    later = at("2024-01-02 01:10")
    just_before = started_at - timedelta(microseconds=1)
    next_bucket = at("2024-01-02 00:45")
    pending = [
        checkout(1, started_at),
        checkout(2, just_before),
        checkout(3, next_bucket),
    ]
    incomplete = [checkout(4, None), checkout(5, started_at, user=None)]
    batches = [
        (
            pending * 2 + incomplete,
            [{"user_id": "u", "timestamp": later}, {"timestamp": started_at}],
        ),
        (pending[:1], [{"user_id": "u", "timestamp": deadline}] * 2),
        (incomplete, [{"user_id": "u"}, {}]),
    ]
    for new_events, new_sales in batches:
        events.add(new_events)
        sales.add(new_sales)
        outcomes = process_backlog(
            checkouts.start_checkout_conversion, events.stream, sales.stream, *folders
        )
    assert_rows_equal(
        outcomes.select("event_id", "paid_at"), [(1, deadline), (2, None), (3, later)]
    )
    changes = any_spark.read.parquet(f"{folders[0]}/changes-1")
    assert_rows_equal(changes.select("event_id"), [(1,), (2,)])


def test_document_refresh_has_bounded_stage_count(spark, tmp_path, folders):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_archive")
    for batch in ([make_sale("10:00", 1.0)], [make_sale("10:01", 2.0, user_id="v")]):
        source.add(batch)
        with measured(spark) as metrics:
            process_backlog(documents.start_documents, source.stream, *folders)
        assert metrics.stages <= 13


def test_documents_match_snapshot_after_empty_null_user_and_duplicate_batches(
    spark, tmp_path, folders
):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_archive")
    snapshot_path = str(tmp_path / "snapshot")
    user_sales = [
        make_sale("10:00", 1.0),
        make_sale("10:00", 1.0),
        make_sale("10:01", None, user_id="", city=""),
    ]
    for batch in (
        [],
        [{}, make_sale("09:00", 2.0, user_id=None)],
        user_sales,
        user_sales,
    ):
        source.add(batch)
        published = process_backlog(documents.start_documents, source.stream, *folders)
        publish_dashboard(spark, str(source.folder), snapshot_path)
        assert_rows_equal(published, read_dashboard(spark, snapshot_path))


def test_scoring_one_message_does_not_shuffle_other_user_profiles(
    spark, tmp_path, folders
):
    training_dfs = make_df(spark, "tx_archive", make_high_cardinality_month()), make_df(
        spark, "fraud_reviews", []
    )
    LiveFraudModel.train(*training_dfs).save(str(tmp_path / "model"))
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    source.add([make_message(0, make_high_cardinality_month()[0])])
    with settings(spark, {BROADCAST_BYTES_KEY: "10000"}), measured(spark) as metrics:
        process_backlog(
            alerts.start_fraud_scoring, source.stream, str(tmp_path / "model"), *folders
        )
    assert metrics.written == 1 and metrics.shuffled < 20


@pytest.mark.parametrize(
    "name", ["stream_user_spend_upsert", "stream_archive", "stream_ingest_job"]
)
def test_reusing_output_with_new_checkpoint_raises(spark, tmp_path, folders, name):
    source, (_, start_job) = (
        FileStreamSource(spark, tmp_path / "inbox", "tx_messages"),
        JOBS[name],
    )
    source.add([make_message(0, make_sale("10:00", 1.0))])
    process_backlog(start_job, source.stream, *folders)
    with pytest.raises(StaleBatchError):
        process_backlog(
            start_job, source.stream, folders[0], str(tmp_path / "another checkpoint")
        )


def test_pre_epoch_windows_close(spark, tmp_path, folders):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_archive")
    source.add(
        [{"timestamp": at(f"1969-07-20 20:0{minute}")} for minute in (0, 1, 2, 5)]
    )
    closed_windows = process_backlog(
        windows.start_closed_windows, source.stream, *folders
    )
    assert_rows_equal(
        closed_windows.select(F.minute("window_start")), [(0,), (1,), (2,)]
    )


LATE_BATCHES = [
    [
        make_sale("10:00:05", 10.0),
        make_sale("10:00:59.999999", 20.0),
        make_sale("10:01:00", 30.0),
    ],
    [make_sale("10:05:00", 40.0)],
    [make_sale("10:04:30", 50.0)],
    [make_sale("10:00:30", 60.0)],
]


@pytest.mark.parametrize(
    "start, limit, revenue_by_minute, dropped, held",
    [
        (windows.start_closed_windows, "1 minute", {0: 30.0, 1: 30.0}, 1, 2),
        (
            windows.start_window_upsert,
            "1 minute",
            {0: 30.0, 1: 30.0, 4: 50.0, 5: 40.0},
            1,
            2,
        ),
        (windows.start_window_upsert, None, {0: 90.0, 1: 30.0, 4: 50.0, 5: 40.0}, 0, 4),
    ],
)
def test_late_rows(
    spark, tmp_path, folders, start, limit, revenue_by_minute, dropped, held
):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_archive")
    with settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        for batch in LATE_BATCHES:
            source.add(batch)
            output = start(source.stream, *folders, BACKLOG_TRIGGER, limit)
            result = output.wait().select(F.minute("window_start"), "total_revenue")
    counter = windows.LateRowCounter(output.query)
    counter.poll()
    counter.poll()
    assert_rows_equal(result, list(revenue_by_minute.items()))
    assert counter.dropped == dropped
    assert output.query.lastProgress.stateOperators[0].numRowsTotal == held


def test_window_upsert_counts_all_on_time_rows(spark, sample_dir):
    decode_sql = build_expected_sql("decode_transactions")
    sql = f"FROM ({decode_sql}) NATURAL JOIN tx_messages ORDER BY received_at"
    rows = [
        row
        for row in pa.table(connect_duckdb(sample_dir).sql(sql)).to_pylist()
        if row["timestamp"]
    ]
    on_time = defaultdict(list)
    late = defaultdict(list)
    max_event_time = at("1900-01-01")
    for _, arrivals in groupby(rows, lambda row: row["received_at"]):
        arrivals = list(arrivals)
        max_event_time = max(max_event_time, *(row["timestamp"] for row in arrivals))
        for row in arrivals:
            group = (
                late
                if max_event_time - row["timestamp"] > timedelta(minutes=1)
                else on_time
            )
            group[
                row["timestamp"].replace(second=0, microsecond=0), row["category"]
            ].append(row)

    output_rows = streams.stream_window_upsert(spark, sample_dir).toArrow().to_pylist()
    actual = {(row["window_start"], row["category"]): row for row in output_rows}
    assert len(actual) == len(output_rows) and on_time.keys() <= actual.keys() <= {
        *on_time,
        *late,
    }
    for key in on_time.keys() - late.keys():
        amounts = [
            amount
            for row in on_time[key]
            if (amount := cents(row["amount"])) is not None
        ]
        rows_with_id = [
            row for row in on_time[key] if row["transaction_id"] is not None
        ]
        assert actual[key]["total_revenue"] == (sum(amounts) / 100 if amounts else None)
        assert actual[key]["num_transactions"] == len(rows_with_id)


def test_late_purchase_merges_two_bursts(spark, tmp_path, folders):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_archive")
    source.add(
        [
            make_sale(time, 1.0)
            for time in ("10:00", "10:00", "10:05", "10:15", "10:15", "10:16")
        ]
    )
    assert (
        bursts.start_purchase_bursts(source.stream, *folders, BACKLOG_TRIGGER)
        .wait()
        .count()
        == 2
    )
    source.add([make_sale("10:10", 1.0), make_sale("10:21:00.000001", 1.0)])
    merged_burst = ("u", at("2024-01-01 10:00"), at("2024-01-01 10:16"), 7, 7.0)
    assert_rows_equal(
        bursts.start_purchase_bursts(source.stream, *folders, BACKLOG_TRIGGER).wait(),
        [merged_burst],
    )


def test_watermarked_bursts_are_appended_once_final(spark, tmp_path, folders):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_archive")
    source.add([make_sale(time, 1.0) for time in ("10:00", "11:00") * 3])
    output = bursts.start_purchase_bursts(
        source.stream, *folders, BACKLOG_TRIGGER, lateness="1 minute"
    )
    assert_rows_equal(
        output.wait(), [("u", at("2024-01-01 10:00"), at("2024-01-01 10:00"), 3, 3.0)]
    )


def test_consumer_runs_three_queries_and_resumes(spark, tmp_path, capsys):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    paths = [str(tmp_path / name) for name in ("archive", "revenue", "checkpoints")]
    long_id = "an-id-that-is-longer-than-twenty-characters"
    for offset in range(2):
        source.add(
            [make_message(offset, make_sale("10:00:05", 12.25, transaction_id=long_id))]
        )
        job = consumer.start_consumer(source.stream, *paths, trigger=BACKLOG_TRIGGER)
        supervise_queries(job.queries)
    stdout = capsys.readouterr().out
    assert stdout.count(long_id) == 2 and "24.5" in stdout
    assert job.archive.read().count() == 2
    assert_rows_equal(
        job.revenue.read().select("total_revenue", "num_transactions"), [(24.5, 2)]
    )


def test_console_output_is_not_silently_truncated(spark, tmp_path, capsys):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    times = [at("2024-01-01") + timedelta(hours=hours) for hours in range(1100)]
    source.add([make_message(n, {"timestamp": time}) for n, time in enumerate(times)])
    paths = (str(tmp_path / name) for name in "abc")
    supervise_queries(
        consumer.start_consumer(source.stream, *paths, trigger=BACKLOG_TRIGGER).queries
    )
    stdout = capsys.readouterr().out
    window_starts = [
        at(line[:19]) for line in stdout.splitlines() if line.startswith("2024")
    ]
    assert window_starts == times[::-1] and "and 1,080 more" in stdout


def test_documents_update_incrementally_from_archive(spark, tmp_path, folders):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    archive_path = str(tmp_path / "archive")
    with pytest.raises(NoDataYet):
        documents.follow_dashboard(spark, archive_path, *folders)
    for users in (range(500), (0, 500)):
        source.add(
            [
                make_message(user, make_sale("10:00", 5.0, user_id=str(user)))
                for user in users
            ]
        )
        process_backlog(
            consumer.start_archive,
            source.stream,
            archive_path,
            f"{archive_path}-progress",
        )
        with measured(spark) as metrics:
            published = process_backlog(
                documents.follow_dashboard, spark, archive_path, *folders
            )
    stats = dict(
        published.filter("document = 'stats'").select("field", "number_value").collect()
    )
    assert (stats["total_transactions"], stats["total_users"]) == (
        502,
        501,
    ) and metrics.read < 200


def test_consumer_sets_trigger_intervals_and_stops_on_request(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    original_conf = spark.conf.getAll
    job = consumer.start_consumer(
        source.stream, *(str(tmp_path / name) for name in "abc")
    )
    try:
        triggers = [query._jsq.streamingQuery().trigger() for query in job.queries]
        assert [trigger.intervalMs() for trigger in triggers] == [
            30_000,
            30_000,
            10_000,
        ]
        assert spark.conf.getAll == original_conf
    finally:
        stop_event = threading.Event()
        stop_event.set()
        supervise_queries(job.queries, stop=stop_event)
    assert not any(query.isActive for query in job.queries)


def test_query_failure_stops_other_queries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(DailyTable, "upsert", lambda *_: 1 / 0)
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    source.add([make_message(0, make_sale("10:00", 1.0))])
    job = consumer.start_consumer(
        source.stream, *(str(tmp_path / name) for name in "abc")
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        supervise_queries(job.queries)
    assert not any(query.isActive for query in job.queries)


@pytest.mark.parametrize("by_day", [False, True])
def test_charts_update_incrementally_from_archive(spark, tmp_path, folders, by_day):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    archive_path = str(tmp_path / "archive")
    for offset, day in enumerate(("2024-01-01", "2024-01-02")):
        source.add([make_message(offset, make_sale("10:00", 5.0, timestamp=at(day)))])
        consumer.start_archive(
            source.stream,
            archive_path,
            f"{archive_path}-progress",
            BACKLOG_TRIGGER,
            by_day,
        ).wait()
        charts = process_backlog(
            panels.start_live_breakdowns,
            read_archive_stream(spark, archive_path),
            *folders,
        )
    assert_rows_equal(charts, [("category", "Maps", 10.0, 2)])
    assert scan_period(spark, archive_path, at(day).date(), at(day).date()).count() == 1


def test_published_stream_round_trips(spark, odd_dir, folders):
    topic = FolderTopic(folders[0])
    replay = shuffled(spark, odd_dir, "tx_archive")
    while replay.deliver():
        supervise_queries(
            [start_publishing(replay.stream, topic, folders[1], BACKLOG_TRIGGER)]
        )
    archive = read_table(spark, odd_dir, "tx_archive")
    assert_rows_equal(
        decode_transactions(topic.read(spark)).select(archive.columns), archive
    )


def test_health_metrics_track_draining_backlog(spark, sample_dir):
    batches = (
        streams.stream_health_metrics(spark, sample_dir).orderBy("batch_id").collect()
    )
    backlog = read_table(spark, sample_dir, "tx_messages").count()
    assert len(batches) == 3
    for batch in batches:
        backlog -= batch["messages"]
        assert batch["backlog_messages"] == backlog
        assert batch["messages_per_second"] > 0 and batch["median_delay_seconds"] > 0
    assert backlog == 0
    assert [batch["falling_behind"] for batch in batches] == [True, True, False]
    messages = read_table(spark, sample_dir, "tx_messages")
    first, last = messages.agg(F.min("received_at"), F.max("received_at")).first()
    assert all(
        timedelta(seconds=batch["longest_wait_seconds"]) < last - first
        for batch in batches
    )


def test_backlog_is_independent_of_arrival_times(spark, tmp_path, folders):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(spark.range(30, numPartitions=1).select(lit("{}").alias("value")))
    replay = Replay(topic.read(spark), col("topic_offset"), [4, 17])
    while replay.deliver():
        health = HealthLog(spark, str(tmp_path / "health"), topic)
        query = consumer.start_archive(replay.stream, *folders, BACKLOG_TRIGGER).query
        supervise_queries([query])
        health.poll(query)
    assert_rows_equal(
        health.read().select("messages", "backlog_messages"),
        [(5, 25), (13, 12), (12, 0)],
    )


@pytest.mark.parametrize(
    "patience, behind", [(timedelta(minutes=1), True), (timedelta.max, False)]
)
def test_health_warns_only_when_falling_behind(
    spark, tmp_path, folders, caplog, patience, behind
):
    source = FileStreamSource(spark, tmp_path / "inbox", "tx_messages")
    source.add([make_message(0, {}, received="2020-01-01")])
    health = HealthLog(
        spark, str(tmp_path / "health"), FolderTopic(str(source.folder)), patience
    )
    query = consumer.start_archive(source.stream, *folders, BACKLOG_TRIGGER).query
    with caplog.at_level(logging.WARNING):
        supervise_queries([query], on_poll=lambda: health.poll(query))
        health.poll(query)
    assert_rows_equal(
        health.read().select("median_delay_seconds", "falling_behind"), [(None, behind)]
    )
    assert caplog.text.count("Falling behind") == behind
