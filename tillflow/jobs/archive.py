"""Archive maintenance jobs: deduplication, compaction and backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillflow.functions.money import euros, euros_or_zero, sum_cents, to_cents
from tillflow.functions.times import utc_day
from tillflow.operators.delivery import find_missing_transactions
from tillflow.operators.quality import deduplicate
from tillflow.operators.totals import aggregate_sales
from tillflow.schemas import TRANSACTION_SCHEMA, TRANSACTION_FIELDS
from tillflow.sources.archive import scan_archive
from tillflow.sources.files import Location, staged
from tillflow.workspace import materialize


def archive_status(spark: SparkSession, path: str) -> DataFrame:
    """Return whether the archive has committed data, along with its row count and revenue."""
    transactions = scan_archive(spark, path, missing_ok=True)
    return aggregate_sales(transactions, measures=["transactions", "cents"]).select(
        (col("transactions") > 0).alias("has_data"),
        "transactions",
        euros_or_zero().alias("revenue"),
    )


def deduplicate_archive(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Write the first version of each transaction to a new table, and return that table."""
    deduplicated = deduplicate(scan_archive(spark, archive))
    deduplicated.write.parquet(target)
    return spark.read.schema(deduplicated.schema).parquet(target)


def compact_archive(
    spark: SparkSession, archive: str, target: str, rows_per_file: int = 10_000_000
) -> DataFrame:
    """Rewrite an archive partitioned by event day, and return a manifest of the partitions.

    Small partitions become one file, while large ones are split across tasks and size-limited
    files. Matching partitions in ``target`` are overwritten only after the row count is validated.
    """
    require_partitioned_by(spark, target, "day")
    source = scan_archive(spark, archive)
    by_day = source.withColumn("day", utc_day()).hint("rebalance", "day")
    with staged(spark, target) as staging_path:
        by_day.write.partitionBy("day").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(staging_path)
        manifest = materialize(
            _build_manifest(
                spark.read.schema(f"{TRANSACTION_SCHEMA}, day date").parquet(
                    staging_path
                )
            )
        )
        [(written_count,)] = manifest.agg(zeroifnull(F.sum("row_count"))).collect()
        if written_count != (expected_count := source.count()):
            raise RuntimeError(
                f"Wrote {written_count} rows to {staging_path}, but {archive} has {expected_count}"
            )
    return manifest


def backfill_archive(messages: DataFrame, archive: str, target: str) -> DataFrame:
    """Backfill a copy of the archive from the topic, and return it with each row's ``origin``.

    The first run creates the copy. Each run appends only the transactions missing from it, so the
    job is idempotent, even after a crash.
    """
    spark = messages.sparkSession
    require_partitioned_by(spark, target, "origin")

    def read_target() -> DataFrame:
        df = spark.read.schema(f"{TRANSACTION_SCHEMA}, origin string").parquet(target)
        return df.select("origin", *TRANSACTION_FIELDS)

    if "origin=archive" not in Location(spark, target).names():
        with staged(spark, target) as staging_path:
            scan_archive(spark, archive).write.parquet(f"{staging_path}/origin=archive")
    find_missing_transactions(messages, read_target()).write.parquet(
        f"{target}/origin=topic", "append"
    )
    return read_target()


def _build_manifest(compacted: DataFrame) -> DataFrame:
    return compacted.groupBy("day").agg(
        count("*").alias("row_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        euros(sum_cents(to_cents())).alias("revenue"),
    )


def require_partitioned_by(spark: SparkSession, path: str, column: str) -> None:
    """Raise if ``path`` is a streaming sink or contains anything but ``column`` partitions.

    This guards against writing into another table, such as the source itself.
    """
    directory = Location(spark, path)
    if (directory / "_spark_metadata").exists():
        raise ValueError(
            f"{path} belongs to a stream, whose readers would not see added files"
        )
    if not all(name.startswith(f"{column}=") for name in directory.names()):
        raise ValueError(f"{path} holds something other than one folder per {column}")
