"""Plans for reading, cleaning, backfilling and exporting the archive."""

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_micros, xxhash64

from tillflow.jobs import archive as upkeep
from tillflow.jobs.dimension import CustomerDimension
from tillflow.jobs.retention import RetainedArchive
from tillflow.jobs.rollups import DailyRollup
from tillflow.jobs.warehouse import export_warehouse
from tillflow.operators import codec, quality
from tillflow.operators.delivery import deduplicate_messages
from tillflow.operators.report import REPORT_FIELDS
from tillflow.sources import archive
from tillflow.sources.replay import assign_batch_number
from tillflow.sources.tables import read_table, get_table_path
from tillflow.workspace import cached, generate_unique_path


def scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all committed transactions."""
    return archive.scan_archive(spark, get_table_path(data_dir, "tx_archive"))


def project_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns from the archive."""
    return codec.project_transactions(scan_archive(spark, data_dir), REPORT_FIELDS)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps in the legacy text exports. Unparseable values become null."""
    exports_df = read_table(spark, data_dir, "tx_exports")
    return codec.parse_event_time(exports_df.select("transaction_id", "timestamp"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the legacy text exports to typed transactions."""
    return codec.coerce_transaction_types(read_table(spark, data_dir, "tx_exports"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and the legacy text exports under a common typed schema."""
    return codec.union_batches(
        archive=read_table(spark, data_dir, "tx_archive"),
        export=read_table(spark, data_dir, "tx_exports"),
    )


def deduplicate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated archive, keeping the first version of each transaction."""
    output_path = generate_unique_path(spark, "deduplicated")
    return upkeep.deduplicate_archive(
        spark, get_table_path(data_dir, "tx_archive"), output_path
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive partitioned by event date and return the partition manifest."""
    output_path = generate_unique_path(spark, "compacted")
    return upkeep.compact_archive(
        spark, get_table_path(data_dir, "tx_archive"), output_path
    )


def backfill_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the archive from the topic, merging twice to simulate a retry."""
    output_path = generate_unique_path(spark, "backfill")
    messages_df = read_table(spark, data_dir, "tx_messages")
    # Both merges reuse these cached rows, which are already decoded and partitioned by ID.
    with cached(deduplicate_messages(messages_df), StorageLevel.DISK_ONLY):
        upkeep.backfill_archive(
            messages_df, get_table_path(data_dir, "tx_archive"), output_path
        )
        return upkeep.backfill_archive(
            messages_df, get_table_path(data_dir, "tx_archive"), output_path
        )


def daily_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a daily rollup in three batches, retrying the last one."""
    messages_df = read_table(spark, data_dir, "tx_messages")
    batch_col = assign_batch_number(messages_df, unix_micros("received_at"), 3)
    rollup = DailyRollup(spark, generate_unique_path(spark, "rollup"))
    for batch_id in (0, 1, 2, 2):
        rollup.merge(
            codec.decode_transactions(messages_df.filter(batch_col == batch_id)),
            batch_id,
        )
    return rollup.read()


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of the archive at two cutoffs, retrying the last one.

    Return monthly sales from both the detail and summary tiers.
    """
    base_dir = generate_unique_path(spark, "retention")
    upkeep.compact_archive(
        spark, get_table_path(data_dir, "tx_archive"), f"{base_dir}/archive"
    )
    retained_archive = RetainedArchive(
        spark, f"{base_dir}/archive", f"{base_dir}/summary"
    )
    for cutoff_date in (date(2024, 7, 15), date(2024, 10, 15), date(2024, 10, 15)):
        retained_archive.expire(cutoff_date)
    return retained_archive.monthly_sales()


def customer_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge segment changes in three out-of-order batches and return validity periods per user."""
    changes_df = read_table(spark, data_dir, "shopper_segments")
    batch_col = pmod(xxhash64(*changes_df.columns), lit(3))
    dimension = CustomerDimension(spark, generate_unique_path(spark, "dimension"))
    for batch_id in (0, 1, 2, 2):
        dimension.merge(changes_df.filter(batch_col == batch_id), batch_id)
    return dimension.read()


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column for null, distinct and out-of-domain values."""
    return quality.profile_data_quality(
        read_table(spark, data_dir, "tx_archive"),
        read_table(spark, data_dir, "known_labels"),
    )


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fact and dimension tables with normalized labels and return the control totals."""
    return export_warehouse(
        read_table(spark, data_dir, "tx_archive"),
        read_table(spark, data_dir, "known_labels"),
        generate_unique_path(spark, "warehouse"),
    )
