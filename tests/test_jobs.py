"""Tests for batch job output and rerun behaviour."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tests.odd_tables import wire, write_table, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    connect_duckdb,
    make_df,
    measured,
    settings,
)
from tillflow.jobs import archive, dashboard, messages, report, warehouse
from tillflow.jobs.dimension import CustomerDimension
from tillflow.jobs.retention import RetainedArchive
from tillflow.jobs.rollups import DailyRollup
from tillflow.operators.codec import decode_transactions
from tillflow.operators.dashboard import serialize_chart_series, build_city_panel
from tillflow.plans import dashboard as dashboard_plans
from tillflow.plans.archive import backfill_archive_merge
from tillflow.plans.catalog import discover_plans
from tillflow.plans.messages import publish_transactions
from tillflow.plans.report import report_markdown
from tillflow.plans.sql import build_expected_sql
from tillflow.schemas import POSITION_FIELDS, TRANSACTION_FIELDS
from tillflow.sources.archive import NoDataYet, scan_archive, scan_period
from tillflow.sources.files import Location
from tillflow.sources.tables import read_table, stream_table, get_table_path
from tillflow.sources.topics import FolderTopic

REPORT = """\
# RAPPORT E-COMMERCE - 05/03/2024 09:07

## Résumé
- **Transactions** : 1,001
- **Utilisateurs** : 1001
- **Villes** : 2
- **Catégories** : 1

## Statistiques Financières
- Chiffre d'affaires : 1,000,125.00€
- Montant moyen : 1000.13€
- Montant max : 2000.75€
- Montant min : -0.50€

## Performance
- Catégorie #1 : None (1,000,125.00€)
- Ville #1 : {Orléa} (1,000,125.00€)
- Articles vendus : 2,000
"""


def test_report_is_printed_and_overwrites_previous_file(strained, tmp_path, capsys):
    rows = [
        {
            "user_id": f"u{n}",
            "city": "{Orléa}",
            "amount": (2000.75, -0.5)[n % 2],
            "quantity": 2,
        }
        for n in range(1000)
    ]
    source = tmp_path / "archive.parquet"
    report_path = tmp_path / "reports/sales.md"
    write_table(source, "tx_archive", [*rows, {}])
    analysis = report.run_sales_report(strained, str(source), str(report_path))
    analysis.save(str(report_path), at("2024-03-05 09:07:59"))
    assert report_path.read_text(encoding="utf-8") == REPORT
    stdout = capsys.readouterr().out
    assert stdout.startswith(
        "1,001 transactions analysées\n1001 utilisateurs uniques\n"
    )
    assert "Montant moyen            : 1000.13€\n" in stdout
    assert "Quantité moyenne         : 2.00 articles\n" in stdout
    for heading in (
        "par catégorie",
        "par ville",
        "paiement",
        "10 utilisateurs",
        "10 transactions",
    ):
        assert heading in stdout


def write_many_cities(folder):
    """Write an archive with 1,500 cities and return their names in descending revenue order."""
    cities = [f'Ville "{index}" {"é" * (index % 90)}.' for index in range(1500)]
    rows = [
        {"city": city, "amount": 1500.0 - index} for index, city in enumerate(cities)
    ]
    write_table(folder / "tx_archive.parquet", "tx_archive", rows)
    return cities


def test_report_prints_all_groups_without_truncation(any_spark, tmp_path, capsys):
    cities = write_many_cities(tmp_path)
    discover_plans()["report_console"](any_spark, str(tmp_path))
    lines = capsys.readouterr().out.splitlines()
    assert [
        line.split("|")[0].strip() for line in lines if line.startswith("Ville")
    ] == cities


@pytest.mark.parametrize(
    "plan, jobs",
    [("sales_report_job", 19), ("report_markdown", 10), ("dashboard_snapshot", 13)],
)
def test_spark_job_count_is_bounded(spark, sample_dir, plan, jobs):
    with measured(spark) as metrics:
        discover_plans()[plan](spark, sample_dir).collect()
    assert metrics.jobs <= jobs


def test_report_lines_preserve_newlines_in_names(spark, tmp_path):
    write_table(
        tmp_path / "tx_archive.parquet", "tx_archive", [{"city": "Two\n\nlines"}]
    )
    lines = dict(report_markdown(spark, str(tmp_path)).collect())
    assert list(lines) == list(range(1, 16))
    assert lines[1] == "# RAPPORT E-COMMERCE - 02/01/2025 08:00"
    assert lines[14] == "- Ville #1 : Two\n\nlines (None€)"


def test_report_raises_on_missing_archive(spark, tmp_path):
    with pytest.raises(AnalysisException):
        report.run_sales_report(
            spark, str(tmp_path / "missing"), str(tmp_path / "sales.md")
        )
    assert not list(tmp_path.iterdir())


def test_dashboard_overwrites_previous_documents(spark, odd_dir, tmp_path):
    source = tmp_path / "tx_archive.parquet"
    output_dir = tmp_path / "site"
    sale = {"transaction_id": "ff", "category": "Maps", "amount": 0.125}
    write_table(source, "tx_archive", [sale])
    for path in (get_table_path(odd_dir, "tx_archive"), str(source)):
        dashboard.publish_dashboard(spark, path, str(output_dir))
    documents = {
        file.stem: json.loads(file.read_bytes()) for file in output_dir.glob("*.json")
    }
    top_transaction = {"transaction_id": "ff...", "category": "Maps", "amount": 0.13}
    assert documents.pop("stats")["revenue_total"] == 0.13
    assert documents == {
        "categories": {"labels": ["Maps"], "revenue": [0.13], "transactions": [1]},
        "cities": {"labels": [], "revenue": []},
        "payments": {"labels": [], "transactions": [], "revenue": []},
        "top-transactions": [dict.fromkeys(TRANSACTION_FIELDS) | top_transaction],
        "recent-transactions": [],
    }
    [(_, chart_json)] = dashboard_plans.chart_series(spark, str(tmp_path)).collect()
    [(records_json,)] = dashboard_plans.records_payload(spark, str(tmp_path)).collect()
    assert json.loads(chart_json) == documents["categories"]
    assert json.loads(records_json) == documents["top-transactions"]


def test_large_chart_is_serialized_in_chunks(any_spark, tmp_path):
    expected = {
        "labels": write_many_cities(tmp_path),
        "revenue": list(range(1500, 0, -1)),
    }
    dashboard.publish_dashboard(
        any_spark, get_table_path(tmp_path, "tx_archive"), f"{tmp_path}/site"
    )
    assert json.loads((tmp_path / "site/cities.json").read_bytes()) == expected
    panel = build_city_panel(read_table(any_spark, str(tmp_path), "tx_archive"))
    chunk_ids, chunks = zip(
        *sorted(serialize_chart_series(panel, "city", ["revenue"], 700).collect())
    )
    assert chunk_ids == (0, 1, 2, 3, 4) and json.loads("".join(chunks)) == expected


def test_chart_preserves_order_across_partitions(spark, tmp_path):
    expected = {
        "labels": write_many_cities(tmp_path),
        "revenue": list(range(1500, 0, -1)),
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dashboard.publish_dashboard(
            spark, get_table_path(tmp_path, "tx_archive"), f"{tmp_path}/site"
        )
    assert json.loads((tmp_path / "site/cities.json").read_bytes()) == expected


@pytest.mark.parametrize("source", [".", "missing"])
def test_dashboard_raises_on_empty_or_missing_archive(spark, tmp_path, source):
    with pytest.raises(NoDataYet):
        dashboard.publish_dashboard(
            spark, str(tmp_path / source), str(tmp_path / "site")
        )
    assert not list(tmp_path.iterdir())


def test_published_messages_decode_to_their_source_rows(scenario):
    spark, folder = scenario
    published = publish_transactions(spark, folder)
    assert_rows_equal(published.drop("value"), read_table(spark, folder, "tx_archive"))
    assert (
        published.drop("value")
        .exceptAll(read_table(spark, folder, "tx_archive"))
        .isEmpty()
    )
    for row in published.toArrow().to_pylist():
        message = json.loads(row["value"])
        timestamp = row["timestamp"]
        assert tuple(message) == TRANSACTION_FIELDS and message["city"] == row["city"]
        assert message["timestamp"] == (
            timestamp and timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f")
        )


def test_round_trip_returns_only_newly_published_messages(spark, odd_dir, tmp_path):
    source = get_table_path(odd_dir, "tx_archive")
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        assert_rows_equal(
            messages.round_trip(spark, source, topic), scan_archive(spark, source)
        )


def test_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    paths = [str(tmp_path / name) for name in ("archive", "checkpoint", "sales.md")]
    for _ in range(2):
        messages.ingest_and_report(stream_table(spark, odd_dir, "tx_messages"), *paths)
    count = read_table(spark, odd_dir, "tx_messages").count()
    assert f"**Transactions** : {count}\n" in (tmp_path / "sales.md").read_text(
        encoding="utf-8"
    )


def test_every_message_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    raw_messages, labels = (
        read_table(spark, odd_dir, name) for name in ("tx_messages", "known_labels")
    )
    for _ in range(2):
        messages.quarantine_messages(raw_messages, labels, str(tmp_path))
    rejected = messages.read_quarantine(spark, str(tmp_path))
    accepted = scan_archive(spark, str(tmp_path / messages.ACCEPTED))
    valid_messages = raw_messages.join(rejected, list(POSITION_FIELDS), "left_anti")
    assert rejected.select(raw_messages.columns).exceptAll(raw_messages).isEmpty()
    assert 0 < accepted.count() == raw_messages.count() - rejected.count()
    assert_rows_equal(
        accepted, decode_transactions(valid_messages).select(*TRANSACTION_FIELDS)
    )


def test_compaction_caps_rows_per_file_and_overwrites_only_affected_partitions(
    spark, odd_dir, tmp_path
):
    source = get_table_path(odd_dir, "tx_archive")
    target = str(tmp_path / "compacted")
    other_source = tmp_path / "other.parquet"
    write_table(
        other_source, "tx_archive", [{"timestamp": at("1969-12-31 23:59:59.999999")}]
    )
    for path in (str(other_source), source, source):
        archive.compact_archive(spark, path, target, rows_per_file=200)
    assert_rows_equal(
        scan_archive(spark, target), spark.read.parquet(source, str(other_source))
    )
    files = spark.read.parquet(target).groupBy("day", "_metadata.file_path").count()
    for _, row_counts in files.groupBy("day").agg(collect_list("count")).collect():
        assert max(row_counts) <= 200 and len(row_counts) == -(-sum(row_counts) // 200)

    # This file is deliberately corrupt: a scan of another day's partition must not open it.
    (tmp_path / "compacted/day=2024-01-01/broken.parquet").write_text(
        "not a Parquet file"
    )
    assert (
        scan_period(spark, target, date(1969, 12, 31), date(1969, 12, 31)).count() == 1
    )


def test_maintenance_jobs_refuse_to_write_into_another_table(spark, tmp_path):
    write_table(tmp_path / "part-0.parquet", "tx_archive", [{}])
    with pytest.raises(ValueError):
        archive.compact_archive(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(ValueError):
        archive.backfill_archive(
            make_df(spark, "tx_messages", []), str(tmp_path), str(tmp_path)
        )
    with pytest.raises(AnalysisException):
        archive.deduplicate_archive(spark, str(tmp_path), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["part-0.parquet"]


def make_topic_messages(transactions):
    metadata = {"topic_partition": 0, "received_at": at("2024-01-01")}
    return [
        metadata | {"topic_offset": n, "value": wire(row)}
        for n, row in enumerate(transactions)
    ]


def test_repeated_backfill_reads_and_shuffles_topic_once(spark, tmp_path):
    rows = [{"transaction_id": f"t{n}"} for n in range(200)]
    folder = write_tables(
        tmp_path, tx_archive=rows[:50], tx_messages=make_topic_messages(rows)
    )
    with measured(spark) as metrics:
        merged = backfill_archive_merge(spark, folder)
    # Each merge still scans every ID already in the target.
    copied_rows, scanned_ids = 50, 50 + 200
    assert len(rows) <= metrics.read - copied_rows - scanned_ids < 1.5 * len(rows)
    assert metrics.shuffled == scanned_ids + len(rows)
    assert_rows_equal(
        merged.groupBy("origin").count(), [("archive", 50), ("topic", 150)]
    )


def test_backfill_preserves_archive_rows_and_inserts_first_message_per_new_id(
    any_spark, tmp_path
):
    archive_rows = [{"transaction_id": tx_id} for tx_id in ("kept", "kept", "", None)]
    ids = ("new", "new", "New", "kept", "", None)
    topic_rows = make_topic_messages(
        {"transaction_id": tx_id, "quantity": n or None} for n, tx_id in enumerate(ids)
    )
    topic_rows.append(topic_rows[0] | {"topic_partition": 1, "value": None})
    folder = write_tables(tmp_path, tx_archive=archive_rows, tx_messages=topic_rows)
    merged = backfill_archive_merge(any_spark, folder)
    existing = [("archive", row["transaction_id"], None) for row in archive_rows]
    inserted = [("topic", "new", None), ("topic", "New", 2)]
    assert_rows_equal(
        merged.select("origin", "transaction_id", "quantity"), existing + inserted
    )


def test_rollup_merges_each_batch_once_regardless_of_batch_boundaries(
    spark, odd_dir, tmp_path
):
    transactions = decode_transactions(read_table(spark, odd_dir, "tx_messages"))
    for batch_id in (0, 0, 1, 7, 1):
        rollup = DailyRollup(spark, str(tmp_path))
        rollup.merge(transactions.filter(col("topic_partition") == batch_id), batch_id)
    assert_matches_sql(
        rollup.read(), connect_duckdb(odd_dir), build_expected_sql("daily_rollup_merge")
    )

    mtimes_before = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    rollup.merge(make_df(spark, "tx_archive", [{"timestamp": at("2024-01-01")}]), 8)
    new_files = [
        str(file) for file in tmp_path.rglob("*.parquet") if file not in mtimes_before
    ]
    assert mtimes_before == {file: file.stat().st_mtime_ns for file in mtimes_before}
    assert_rows_equal(
        spark.read.parquet(*new_files).select("day"), [(date(2024, 1, 1),)]
    )


def test_rollup_merge_reads_only_affected_days(spark, tmp_path):
    days = [at(f"2024-01-{day:02}") for day in range(1, 31)]
    month_rows = [
        {"timestamp": day, "city": str(city)} for day in days for city in range(40)
    ]
    rollup = DailyRollup(spark, str(tmp_path))
    rollup.merge(make_df(spark, "tx_archive", month_rows), 0)
    with measured(spark) as metrics:
        rollup.merge(make_df(spark, "tx_archive", month_rows[:1]), 1)
    assert metrics.read < 2 * 40 and metrics.written == 1


def test_retention_recovers_from_crash_at_any_rename(spark, tmp_path, monkeypatch):
    timestamps = [
        "1969-12-31",
        "2024-01-30",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2024-02-02",
    ]
    rows = [
        {"timestamp": timestamp, "amount": 1.5}
        for timestamp in (*map(at, timestamps), None)
    ]
    write_table(tmp_path / "source.parquet", "tx_archive", rows)
    archive_path = str(tmp_path / "archive")
    archive.compact_archive(spark, str(tmp_path / "source.parquet"), archive_path)
    retained_archive = RetainedArchive(spark, archive_path, str(tmp_path / "summary"))
    retained_archive.expire(date(2024, 1, 31))
    unexpired = {
        file: file.stat() for file in tmp_path.glob("archive/day=2024-02-02/*.parquet")
    }

    def count_by_tier():
        return dict(
            retained_archive.monthly_sales()
            .groupBy("tier")
            .sum("transactions")
            .collect()
        )

    def rename_and_crash(source, target, original_rename=Location.rename):
        original_rename(source, target)
        if not source.path.endswith(".draft"):
            raise OSError("crash made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Location, "rename", rename_and_crash)
        for summary_count in (2, 2, 4):
            with pytest.raises(OSError, match="made up"):
                retained_archive.expire(date(2024, 2, 2))
            assert count_by_tier() == {
                "summary": summary_count,
                "archive": 6 - summary_count,
            }
    retained_archive.expire(date(2024, 2, 2))
    assert_rows_equal(
        scan_archive(spark, archive_path).select("timestamp"),
        [(at(timestamps[-1]),), (None,)],
    )
    assert unexpired and all(
        file.stat().st_mtime_ns == old_stat.st_mtime_ns
        for file, old_stat in unexpired.items()
    )

    write_table(tmp_path / "late.parquet", "tx_archive", rows[1:2])
    archive.compact_archive(spark, str(tmp_path / "late.parquet"), archive_path)
    retained_archive.expire(date(2024, 2, 2))
    january_sales = retained_archive.monthly_sales().filter("month = '2024-01-01'")
    assert_rows_equal(
        january_sales.select("tier", "transactions", "revenue"), [("summary", 3, 4.5)]
    )


def test_late_arriving_records_split_and_merge_validity_intervals(spark, tmp_path):
    def merge_and_get_history(batch_id, *records):
        rows = [
            (user, segment, at(f"2024-0{month}-01")) for user, segment, month in records
        ]
        dimension = CustomerDimension(spark, str(tmp_path))
        dimension.merge(make_df(spark, "shopper_segments", rows), batch_id)
        user_history = dimension.read().filter("user_id = 'u'").orderBy("version")
        return user_history.select(
            "segment", F.month("valid_from"), F.month("valid_to")
        ).collect()

    assert merge_and_get_history(
        0, ("u", "b", 1), ("u", "b", 5), ("other", None, 1)
    ) == [("b", 1, None)]
    for _ in range(2):
        assert merge_and_get_history(1, ("u", None, 3)) == [
            ("b", 1, 3),
            (None, 3, 5),
            ("b", 5, None),
        ]
    assert merge_and_get_history(2, ("u", "b", 3), ("u", "c", 5)) == [("b", 1, None)]
    assert (
        spark.read.parquet(f"{tmp_path}/changes-[12]")
        .filter("user_id = 'other'")
        .isEmpty()
    )


def test_warehouse_export_fully_overwrites_previous_export(spark, odd_dir, tmp_path):
    labels = read_table(spark, odd_dir, "known_labels")
    warehouse.export_warehouse(
        read_table(spark, odd_dir, "tx_archive"), labels, str(tmp_path)
    )
    single_sale = make_df(
        spark, "tx_archive", [{"city": " BRÛME ", "timestamp": at("2030-05-06")}]
    )
    warehouse.export_warehouse(single_sale, labels, str(tmp_path))
    sales = spark.read.parquet(str(tmp_path / "fact_sales"))
    for field in ("city", "category", "payment_method"):
        sales = sales.join(
            spark.read.parquet(str(tmp_path / f"dim_{field}")), f"{field}_key"
        )
    expected = [(date(2030, 5, 1), "Brume", "Unknown", "Unknown")]
    assert_rows_equal(
        sales.select("month", "city", "category", "payment_method"), expected
    )


@pytest.mark.parametrize("damage", [lambda df: df.union(df), lambda df: df.limit(1)])
def test_export_with_invalid_dimension_keys_is_not_published(
    spark, odd_dir, tmp_path, monkeypatch, damage
):
    build_dimension = warehouse._dimension
    monkeypatch.setattr(
        warehouse, "_dimension", lambda *args: damage(build_dimension(*args))
    )
    tables = (
        read_table(spark, odd_dir, name) for name in ("tx_archive", "known_labels")
    )
    with pytest.raises(RuntimeError, match="dimension member"):
        warehouse.export_warehouse(*tables, str(tmp_path))
    assert not (tmp_path / "fact_sales").exists()
