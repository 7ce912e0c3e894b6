"""Consumer that archives messages, previews them on the console and tracks revenue per minute."""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from tillflow.console import print_rows, iter_text_rows
from tillflow.functions.times import utc_day
from tillflow.operators.codec import decode_transactions, project_transactions
from tillflow.operators.trends import compute_window_revenue
from tillflow.sources.archive import scan_archive
from tillflow.sources.stored import DailyTable, claim
from tillflow.streaming.health import observe_health
from tillflow.streaming.runtime import (
    LARGE_STATE_SETTINGS,
    Output,
    start_foreach_batch,
    start,
    store_batches,
)
from tillflow.streaming.windows import WINDOW_KEYS

CONSOLE_ROWS = 20
_DAYS_PER_PAGE = 32


@dataclass(frozen=True)
class Consumer:
    """The three streaming queries of a running consumer."""

    archive: Output
    revenue: Output
    console: StreamingQuery

    @property
    def queries(self) -> list[StreamingQuery]:
        """Return all three queries so they can be supervised together."""
        return [self.archive.query, self.revenue.query, self.console]


def start_consumer(
    messages: DataFrame,
    archive_path: str,
    revenue_path: str,
    checkpoint_dir: str,
    trigger: str | None = None,
    console_rows: int = CONSOLE_ROWS,
    by_day: bool = False,
    console_windows: int | None = None,
) -> Consumer:
    """Start three concurrent queries, each with its default interval unless ``trigger`` is set."""
    trigger_kwargs = {"trigger": trigger} if trigger else {}
    with ExitStack() as on_failure:
        archive_output = start_archive(
            messages,
            archive_path,
            f"{checkpoint_dir}/archive",
            by_day=by_day,
            **trigger_kwargs,
        )
        on_failure.callback(archive_output.query.stop)
        revenue_output = start_revenue_view(
            messages,
            revenue_path,
            f"{checkpoint_dir}/revenue",
            console_rows=console_windows,
            **trigger_kwargs,
        )
        on_failure.callback(revenue_output.query.stop)
        console_query = start_console_preview(
            messages,
            f"{checkpoint_dir}/rows",
            console_rows=console_rows,
            **trigger_kwargs,
        )
        on_failure.pop_all()
    return Consumer(archive_output, revenue_output, console_query)


def start_archive(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    by_day: bool = False,
) -> Output:
    """Decode and archive every message, including late, duplicate and malformed ones.

    With ``by_day``, the archive is partitioned by event day.
    """
    spark = messages.sparkSession
    claim(spark, path, checkpoint)
    transactions = project_transactions(observe_health(decode_transactions(messages)))
    writer = transactions.writeStream
    if by_day:
        writer = transactions.withColumn("day", utc_day()).writeStream.partitionBy(
            "day"
        )
    query = start(
        spark, writer.format("parquet").option("path", path), checkpoint, trigger
    )
    return Output(query, lambda: scan_archive(spark, path))


def start_console_preview(
    messages: DataFrame,
    checkpoint: str,
    trigger: str = "10 seconds",
    console_rows: int = CONSOLE_ROWS,
) -> StreamingQuery:
    """Print each micro-batch's first rows, untruncated, and the number of remaining rows.

    Spark's console sink would first collect the whole batch to the driver.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"New transactions, batch {batch_id}")
        preview_df = project_transactions(
            decode_transactions(batch_df.limit(console_rows))
        )
        print_rows(preview_df.columns, iter_text_rows(preview_df))
        if (remaining_count := batch_df.count() - console_rows) > 0:
            print(f"... and {remaining_count:,} more, which are all archived")

    return start_foreach_batch(
        messages.select("value"), print_batch, checkpoint, trigger
    )


def start_revenue_view(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    console_rows: int | None = None,
) -> Output:
    """Upsert revenue per minute and category, and print the table, newest rows first.

    There is no watermark, so arbitrarily late rows update their windows. State grows with the
    distinct minutes and categories, not the row count. A batch rewrites only the affected day
    partitions. The whole table is printed unless ``console_rows`` limits it to the newest rows.
    """
    spark = messages.sparkSession
    revenue = compute_window_revenue(decode_transactions(messages))
    day = utc_day("window_start")
    table = DailyTable(spark, path, WINDOW_KEYS, revenue.schema, day, fold_after=1)

    def upsert_and_print(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch_id)
        print(f"Revenue per minute and category, batch {batch_id}")
        print_rows(
            revenue.columns, islice(_iter_windows_newest_first(table), console_rows)
        )

    query = store_batches(
        revenue,
        upsert_and_print,
        path,
        checkpoint,
        trigger,
        "update",
        LARGE_STATE_SETTINGS,
    )
    return Output(query, table.read)


def _iter_windows_newest_first(table: DailyTable) -> Iterator[tuple[str, ...]]:
    """Yield windows as text, sorting one page of days at a time to avoid shuffling all history."""
    days = table.days()[::-1]
    for offset in range(0, len(days), _DAYS_PER_PAGE):
        page_df = table.read(days[offset : offset + _DAYS_PER_PAGE]).coalesce(1)
        yield from iter_text_rows(
            page_df.sortWithinPartitions(desc("window_start"), "category")
        )
