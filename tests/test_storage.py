"""Tests for archives, stored tables, topics and the shared working directory."""

import shutil
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming.listener import SourceProgress

from tests.support import assert_rows_equal, at, measured, settings
from tillflow import workspace
from tillflow.jobs.archive import archive_status
from tillflow.operators.quality import ID_PATTERN
from tillflow.sources import synthetic
from tillflow.sources.archive import NoDataYet, scan_archive
from tillflow.sources.files import Location, staged
from tillflow.sources.stored import AppendTable, DailyTable, KeyedTable, StaleBatchError
from tillflow.sources.tables import read_table, stream_table
from tillflow.sources.topics import FolderTopic, KafkaTopic
from tillflow.streaming.runtime import BACKLOG_TRIGGER, append_rows


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "name string, number int").coalesce(1)


def test_archive_scan_skips_uncommitted_files(spark, odd_dir, tmp_path):
    archive_dir = tmp_path / "archive"
    stream = stream_table(spark, odd_dir, "tx_archive")
    append_rows(
        stream, str(archive_dir), str(tmp_path / "checkpoint"), BACKLOG_TRIGGER
    ).wait()
    shutil.copy(
        next(archive_dir.glob("*.parquet")), archive_dir / "part-uncommitted.parquet"
    )
    assert_rows_equal(
        scan_archive(spark, str(archive_dir)), read_table(spark, odd_dir, "tx_archive")
    )


def test_missing_ok_allows_empty_or_missing_archive(spark, odd_dir, tmp_path):
    for path in (tmp_path, tmp_path / "missing"):
        df = scan_archive(spark, str(path), missing_ok=True)
        assert df.dtypes == read_table(spark, odd_dir, "tx_archive").dtypes
        assert_rows_equal(archive_status(spark, str(path)), [(False, 0, 0.0)])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_archive(spark, str(tmp_path / "missing"))


def test_archive_status_raises_on_corrupt_file(spark, tmp_path):
    # This file is deliberately corrupt.
    (tmp_path / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises((Py4JJavaError, PySparkException), match="FAILED_READ_FILE"):
        archive_status(spark, str(tmp_path)).collect()


def test_keyed_table_upserts_compacts_and_ignores_replays(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["name"], pairs(spark).schema, fold_after=2
    )
    assert table.read().count() == 0
    with pytest.raises(NoDataYet):
        KeyedTable(spark, str(tmp_path)).read()
    expected = {}
    for batch_id, name in enumerate(["a", None, "b", None, "a"]):
        previous_rows = list(expected.items())
        expected[name] = batch_id
        table.upsert(pairs(spark, (name, batch_id)), batch_id)
        table.upsert(pairs(spark, (name, -1)), batch_id)
        assert_rows_equal(
            KeyedTable(spark, str(tmp_path), ["name"]).read(), list(expected.items())
        )
        assert_rows_equal(table.read(before=batch_id), previous_rows)
        assert_rows_equal(table.last_changes(), [(name, batch_id)])
    with pytest.raises(StaleBatchError):
        table.upsert(pairs(spark), 0)


def test_keyed_table_deletes_only_its_own_superseded_snapshots(spark, tmp_path):
    KeyedTable(spark, str(tmp_path)).replace(pairs(spark, ("earlier run", 0)), 0)
    table = KeyedTable(spark, str(tmp_path), retained=1)
    for batch_id in range(1, 5):
        table.replace(pairs(spark, ("this run", batch_id)), batch_id)
    assert Location(spark, str(tmp_path)).names() == [
        "snapshot-0",
        "snapshot-3",
        "snapshot-4",
    ]
    assert_rows_equal(table.read(), [("this run", 4)])


def test_daily_table_upserts_and_compacts_only_affected_partitions(spark, tmp_path):
    month_rows = spark.range(31 * 50).selectExpr(
        "date_from_unix_date(nullif(int(id % 31), 30)) AS day", "id", "0 AS version"
    )
    keys = ["day", "id"]
    table = DailyTable(
        spark, str(tmp_path), keys, month_rows.schema, col("day"), 2, retained=2
    )
    with pytest.raises(NoDataYet):
        DailyTable(spark, str(tmp_path), keys).read()
    table.upsert(month_rows, 0)
    for batch_id in range(1, 8):
        update = spark.sql(
            f"SELECT DATE '1970-01-08' AS day, 7L AS id, {batch_id} AS version"
        )
        with measured(spark) as metrics:
            table.upsert(update, batch_id)
        assert (metrics.read, metrics.written) == ((0, 1) if batch_id % 2 else (52, 51))
        table.upsert(month_rows, batch_id)
        for before, version in ((batch_id, batch_id - 1), (None, batch_id)):
            day_rows = table.read(table.days_of(update), before)
            assert_rows_equal(
                day_rows.agg(count("*"), F.sum("version")), [(50, version)]
            )
    assert table.numbers() == [0, 4, 5, 6, 7] and len(table.days()) == 31
    assert_rows_equal(
        DailyTable(spark, str(tmp_path), keys).read(),
        month_rows.where("id != 7").union(update),
    )
    with pytest.raises(StaleBatchError):
        table.upsert(month_rows, 3)


def test_append_table_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), pairs(spark).schema)
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, ("a", batch_id)), batch_id)
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.append(pairs(spark, ("a", 2)).where("assert_true(number < 2) IS NULL"), 2)
    with pytest.raises(StaleBatchError):
        table.append(pairs(spark), 0)
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def test_staged_write_commits_only_on_success_and_keeps_backup(spark, tmp_path):
    def write_staged(text, fail=False):
        with staged(spark, str(tmp_path)) as staging_dir:
            Location(spark, f"{staging_dir}/part/note").write_text(text)
            if fail:
                raise ValueError

    write_staged("first")
    with pytest.raises(ValueError):
        write_staged("broken", fail=True)
    assert (tmp_path / "part/note").read_text() == "first"
    write_staged("second")
    assert (tmp_path / "part/note").read_text() == "second"
    assert [
        backup.read_text() for backup in tmp_path.glob("_replaced/*/part/note")
    ] == ["first"]


@pytest.mark.parametrize("renames", [1, 2, 3, 4])
def test_next_run_completes_interrupted_commit(spark, tmp_path, monkeypatch, renames):
    completed_renames = []
    original_rename = Location.rename

    def rename_until_crash(source, target):
        if len(completed_renames) == renames:
            raise OSError("crash made up for the test")
        completed_renames.append(original_rename(source, target))

    def write_files(staging_dir, text):
        for name in "ab":
            Location(spark, f"{staging_dir}/{name}/note").write_text(text)

    with staged(spark, str(tmp_path)) as staging_dir:
        write_files(staging_dir, "old")
    with pytest.raises(OSError, match="made up"), staged(
        spark, str(tmp_path)
    ) as staging_dir:
        write_files(staging_dir, "new")
        monkeypatch.setattr(Location, "rename", rename_until_crash)
    monkeypatch.undo()
    with pytest.raises(RuntimeError, match="being replaced"):
        scan_archive(spark, str(tmp_path))
    with staged(spark, str(tmp_path)):
        assert [file.read_text() for file in tmp_path.glob("[ab]/note")] == [
            "new",
            "new",
        ]


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(spark.range(10, numPartitions=3).select(lit("é").alias("value")))
    messages = topic.read(spark).collect()
    assert len({message[:2] for message in messages}) == 20
    assert {bytes(message["value"]) for message in messages} == {"é".encode()}


def test_kafka_records_are_read_as_messages_from_the_latest_offsets(spark, odd_dir):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = spark.createDataFrame([(None, b"{}", 2, 40, at("2024-01-01"))], schema)
    mock_spark = MagicMock()
    options = mock_spark.readStream.format.return_value.options
    options.return_value.load.return_value = records

    messages = KafkaTopic("broker:9092", "sales").stream(mock_spark)
    mock_spark.readStream.format.assert_called_once_with("kafka")
    expected_options = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "sales"}
    assert (
        options.call_args.kwargs.items()
        >= (expected_options | {"startingOffsets": "latest"}).items()
    )
    assert messages.dtypes == read_table(spark, odd_dir, "tx_messages").dtypes
    assert_rows_equal(messages, [(2, 40, at("2024-01-01"), b"{}")])


def test_kafka_messages_are_published_to_the_topic(spark):
    mock_df = MagicMock()
    KafkaTopic("broker:9092", "sales").publish(mock_df)
    writer = mock_df.select.return_value.write
    writer.format.assert_called_once_with("kafka")
    options = writer.format.return_value.options.call_args.kwargs
    assert options == {"kafka.bootstrap.servers": "broker:9092", "topic": "sales"}


def test_kafka_backlog_sums_offset_lag_across_partitions(spark):
    progress_json = {
        "description": "KafkaV2[Subscribe[sales]]",
        "startOffset": None,
        "endOffset": {"sales": {"0": 5, "1": 7}},
        "latestOffset": {"sales": {"0": 9, "1": 7, "2": 3}},
        "numInputRows": 12,
        "inputRowsPerSecond": 0.0,
        "processedRowsPerSecond": 1.0,
    }
    progress = SourceProgress.fromJson(progress_json)
    assert KafkaTopic("broker:9092", "sales").backlog(spark, progress, 0) == 7


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    workspace.get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.CHECKPOINT_DIR: str(tmp_path)}):
            assert workspace.spill(spark.range(3)).count() == 3
            assert workspace.materialize(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("*.parquet")) and list(tmp_path.rglob("rdd-*"))


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_dir(mock_spark)


def test_generated_transactions_are_deterministic_and_valid(spark, odd_dir):
    def generate(seed):
        return synthetic.generate_transactions(spark, 2000, at("2024-01-01"), seed=seed)

    rows = generate(1).toArrow().to_pandas()
    assert_rows_equal(generate(1).repartition(3), generate(1))
    assert generate(1).intersect(generate(2)).isEmpty()
    assert rows["transaction_id"].is_unique
    assert generate(1).where(col("transaction_id").rlike(ID_PATTERN)).count() == 2000
    assert rows["user_id"].str.fullmatch(r"USER_[1-9]\d\d").all()
    assert rows["amount"].between(10, 500).all() and set(rows["quantity"]) == {
        1,
        2,
        3,
        4,
        5,
    }
    assert set(rows["city"]) == set(synthetic.CITIES)
    assert rows["timestamp"].max() == at("2024-01-01 00:33:19")
    for df in (generate(1), synthetic.generate_stream(spark)):
        assert df.dtypes == read_table(spark, odd_dir, "tx_archive").dtypes
