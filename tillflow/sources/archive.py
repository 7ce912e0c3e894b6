"""Readers for the Parquet transaction archive, optionally partitioned by event date (``day=``)."""

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from tillflow.functions.times import DAY
from tillflow.schemas import TRANSACTION_SCHEMA, TRANSACTION_FIELDS
from tillflow.sources.files import list_pending_swaps
from tillflow.sources.tables import stream_parquet


class NoDataYet(LookupError):
    """Raised when a table directory is missing or empty, as expected before the first batch."""


def scan_archive(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read a snapshot of the archive. Files are listed once, so later writes are not visible.

    Passing a directory rather than a glob makes Spark use the streaming sink's commit log and skip
    uncommitted files left by a crash. An empty directory yields an empty DataFrame, as does a
    missing one when ``missing_ok`` is set. All other errors propagate.
    """
    try:
        return _read_committed(spark, path).select(*TRANSACTION_FIELDS)
    except AnalysisException as error:
        if missing_ok and error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], TRANSACTION_SCHEMA).limit(0)
        raise


def scan_existing_archive(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`scan_archive`, but raise :class:`NoDataYet` if the path is missing or empty."""
    transactions_df = scan_archive(spark, path, missing_ok=True)
    # Keep the file list in the JVM: DataFrame.inputFiles() would make one Py4J call per file.
    if not len(transactions_df._jdf.inputFiles()):
        raise NoDataYet(f"No transactions have been archived in {path} yet")
    return transactions_df


def scan_period(
    spark: SparkSession, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Read transactions in an inclusive UTC date range, pruning ``day`` partitions if present."""
    df = _read_committed(spark, path)
    if "day" in df.columns:
        df = df.filter(col("day").between(start_date, end_date))
    start, end = (
        to_timestamp(lit(f"{day}T00:00:00Z")) for day in (start_date, end_date + DAY)
    )
    event_time = col("timestamp")
    return df.filter((event_time >= start) & (event_time < end)).select(
        *TRANSACTION_FIELDS
    )


def read_archive_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the archive's existing files, followed by new files as they are committed."""
    return stream_parquet(spark, path, TRANSACTION_SCHEMA).select(*TRANSACTION_FIELDS)


def _read_committed(spark: SparkSession, path: str) -> DataFrame:
    if list_pending_swaps(spark, path):
        raise RuntimeError(
            f"Days of {path} are being replaced; if that job died, run it again"
        )
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)
