"""Plans for the sales report and its tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.jobs.report import SalesAnalysis, run_sales_report
from tillflow.operators import report
from tillflow.sources.tables import read_table, get_table_path
from tillflow.workspace import generate_unique_path

REPORT_TIME = datetime(2025, 1, 2, 8, 0, tzinfo=UTC)


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the sales tables, save the Markdown report and return its summary metrics."""
    archive_path = get_table_path(data_dir, "tx_archive")
    return run_sales_report(
        spark, archive_path, f"{generate_unique_path(spark, 'report')}/sales.md"
    ).summary


def report_markdown(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Save the Markdown report, dated ``report_time``, and return its numbered lines."""
    analysis = SalesAnalysis(read_table(spark, data_dir, "tx_archive"))
    return _to_numbered_lines(
        spark,
        analysis.save(f"{generate_unique_path(spark, 'report')}/sales.md", report_time),
    )


def report_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the analysis with untruncated tables and return the totals as numbered lines."""
    return _to_numbered_lines(
        spark, SalesAnalysis(read_table(spark, data_dir, "tx_archive")).show()
    )


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the archive."""
    return report.transaction_count(read_table(spark, data_dir, "tx_archive"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, cities and categories, treating null as a distinct value."""
    return report.compute_distinct_counts(read_table(spark, data_dir, "tx_archive"))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall totals, averages and min/max values for amount and quantity."""
    return report.compute_global_stats(read_table(spark, data_dir, "tx_archive"))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics as a single row without printing or saving the report."""
    return SalesAnalysis(read_table(spark, data_dir, "tx_archive")).summary


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked categories with revenue, transaction count, average amount and units sold."""
    return report.compute_revenue_by_category(read_table(spark, data_dir, "tx_archive"))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked cities with revenue, transaction count and average amount."""
    return report.compute_revenue_by_city(read_table(spark, data_dir, "tx_archive"))


def payment_method_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count and revenue per payment method, ranked by count."""
    return report.compute_payment_method_stats(
        read_table(spark, data_dir, "tx_archive")
    )


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count and total spend per user."""
    return report.user_spend(read_table(spark, data_dir, "tx_archive"))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by total spend."""
    return report.top_users(read_table(spark, data_dir, "tx_archive"))


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest transactions."""
    return report.top_transactions(read_table(spark, data_dir, "tx_archive"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue."""
    return report.get_top_categories(read_table(spark, data_dir, "tx_archive"))


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest revenue."""
    return report.top_category(read_table(spark, data_dir, "tx_archive"))


def top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest revenue."""
    return report.top_city(read_table(spark, data_dir, "tx_archive"))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, transaction count, average basket value and top category per city."""
    return report.compute_city_summary(read_table(spark, data_dir, "tx_archive"))


def peak_sales_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by hour of day and flag the peak hour."""
    return report.compute_hourly_sales(read_table(spark, data_dir, "tx_archive"))


def _to_numbered_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    lines_df = spark.tvf.posexplode(lit(lines)).toDF("line_no", "line")
    return lines_df.withColumn("line_no", col("line_no") + 1)
