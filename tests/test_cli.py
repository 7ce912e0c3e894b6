"""End-to-end tests of the command-line interface."""

import json

import pytest

from tillflow.cli import NO_DATA_YET, main
from tillflow.jobs.dimension import CustomerDimension
from tillflow.sources.stored import DailyTable, KeyedTable
from tillflow.sources.tables import get_table_path


def test_pipeline_builds_report_dashboard_and_warehouse(spark, odd_dir, tmp_path):
    def run_cli(command):
        return main(command.replace("@", f"{tmp_path}/").split(), spark)

    label_args = f"--labels {get_table_path(odd_dir, 'known_labels')}"
    backlog_args = "--checkpoints @c --trigger backlog"
    assert run_cli("snapshot --archive @archive --output @site") == NO_DATA_YET
    for command in (
        "generate --rows 300 --output @made",
        "publish --archive @made --topic @topic",
        f"consume --topic @topic --archive @archive --output @now {backlog_args}",
        "publish --archive @made --topic @topic",
        "catch-up --topic @topic --archive @archive --output @first.md --checkpoints @c",
        "sales-report --archive @archive --output @second.md",
        "snapshot --archive @archive --output @site",
        f"live-dashboard --archive @archive --output @now {backlog_args}",
        f"live-snapshot --archive @archive --output @live {backlog_args}",
        f"watch deduplicated-revenue --topic @topic --output @hourly {backlog_args}",
        "compact --archive @archive --output @compacted",
        "expire --archive @compacted --output @summary --before 2001-01-01",
        "deduplicate --archive @compacted --output @unique",
        "backfill --topic @topic --archive @unique --output @repaired",
        f"quarantine --topic @topic {label_args} --output @checked",
        f"export --archive @archive {label_args} --output @star",
        f"run top_users --data {odd_dir} --output @best",
    ):
        assert run_cli(command) == 0

    for report in ("first.md", "second.md"):
        assert "**Transactions** : 600\n" in (tmp_path / report).read_text(
            encoding="utf-8"
        )
    snapshot_stats = json.loads((tmp_path / "site/stats.json").read_bytes())
    live_stats = KeyedTable(spark, f"{tmp_path}/now/stats").read().first()
    assert snapshot_stats["revenue_total"] == live_stats["revenue_total"] > 0
    assert snapshot_stats == json.loads((tmp_path / "live/stats.json").read_bytes())
    hourly_df = DailyTable(
        spark, f"{tmp_path}/hourly", ["hour_start", "payment_method"]
    ).read()
    assert sum(row["transactions"] for row in hourly_df.collect()) == 300
    expected_counts = {"compacted": 600, "unique": 300, "repaired": 300, "checked": 600}
    for table, count in (
        expected_counts | {"star/fact_sales": 600, "best": 10, "now/health": 1}
    ).items():
        assert spark.read.parquet(f"{tmp_path}/{table}").count() == count


def test_jobs_with_additional_inputs(spark, odd_dir, tmp_path):
    def run_cli(command):
        return main(
            command.replace("@", f"{tmp_path}/").replace("#", f"{odd_dir}/").split(),
            spark,
        )

    def run_watch(job, options=""):
        backlog_args = "--topic #tx_messages.parquet --checkpoints @c --trigger backlog"
        return run_cli(f"watch {job} {options} --output @{job} {backlog_args}")

    training_args = "--archive #tx_archive.parquet --reviews #fraud_reviews.parquet"
    run_cli(f"train-fraud-model {training_args} --output @m")
    for job, options in {
        "fraud-scoring": "--model-path @m",
        "rule-alerts": "--rules #alert_rules.parquet",
        "checkout-conversion": "--events #site_events.parquet",
    }.items():
        with pytest.raises(SystemExit, match="missing"):
            run_watch(job)
        assert run_watch(job, options) == 0 and list(
            (tmp_path / job).rglob("*.parquet")
        )
    with pytest.raises(SystemExit, match="lateness"):
        run_watch("user-spend", "--lateness 1")
    output_args = f"--checkpoints {tmp_path} --output {tmp_path}/b"
    io_args = f"--topic {odd_dir}/tx_messages.parquet {output_args}"
    timing_args = ["--trigger", "backlog", "--lateness", "1 minute"]
    assert (
        main(["watch", "purchase-bursts", *io_args.split(), *timing_args], spark) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/b").count() > 0

    run_cli(
        "merge-segments --segments #shopper_segments.parquet --output @dimension --number 0"
    )
    assert CustomerDimension(spark, f"{tmp_path}/dimension").read().count() > 0


def test_list_plans_prints_names_and_descriptions(capsys):
    assert main(["list-plans"]) == 0
    assert "top_users" in (stdout := capsys.readouterr().out) and "spent most" in stdout
