"""Helpers for building small inputs and comparing results."""

import json
import math
import os
import tempfile
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillflow.schemas import TABLE_SCHEMAS
from tillflow.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY

# Makes tiny inputs exceed the single-task and broadcast thresholds, in a time zone far from UTC.
STRESS_CONF = {
    TASK_ROWS_KEY: "20",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def data_dir(name: str) -> str:
    """Return the directory of a sample dataset. Only the edge-case dataset, ``odd``, is optional."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    directory = Path(os.environ["TEST_DATA_DIR"]) / name
    if name == "odd" and not directory.exists():
        pytest.skip(f"{directory} does not exist")
    return str(directory)


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(directory).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured(spark):
    """Collect Spark execution metrics for a block.

    The yielded object is populated on exit with the number of ``jobs`` and ``stages``
    and the number of rows ``read``, ``written`` and ``shuffled``.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(
            Path(log_dir).as_uri()
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", *listener_args, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.jobs = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    metrics.stages = sum(
        event["Event"] == "SparkListenerStageCompleted" for event in events
    )
    metrics.read = sum(task["Input Metrics"]["Records Read"] for task in task_metrics)
    metrics.written = sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )
    metrics.shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def read_records(directory: str, table_name: str) -> list[dict]:
    """Read a table as a list of dicts, for use in brute-force reference implementations."""
    return pq.read_table(Path(directory) / f"{table_name}.parquet").to_pylist()


def make_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the named table's schema. Missing fields are null."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name])


def cents(amount: float | None) -> int | None:
    if amount is None or not abs(amount) < 1e16:
        return None
    return int((Decimal(repr(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP))


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | datetime)
        ]
        timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
        floats = [value for value in row if isinstance(value, float)]
        return (
            exact_values,
            timestamps,
            [(True, 0) if math.isnan(x) else (False, x) for x in floats],
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = (
        sort_rows(result) if isinstance(result, list) else collect_sorted_rows(result)
    )
    expected = (
        sort_rows(expected)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result_df, connection, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = result_df.toArrow()
    expected = pa.table(connection.sql(sql))
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows_equal(actual, expected)


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-10)
    return left == right
