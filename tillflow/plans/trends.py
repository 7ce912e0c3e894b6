"""Plans for revenue trends and the sales cube."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import cube, trends
from tillflow.sources.tables import read_table


def window_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per minute and category over the full history."""
    return trends.compute_window_revenue(read_table(spark, data_dir, "tx_archive"))


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's revenue with the previous day, week and month."""
    return trends.compute_period_over_period(read_table(spark, data_dir, "tx_archive"))


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city with rolling seven-day and month-to-date totals."""
    return trends.compute_rolling_revenue(read_table(spark, data_dir, "tx_archive"))


def revenue_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a city's revenue doubled or halved relative to its day-of-week baseline."""
    return trends.find_revenue_spike_days(read_table(spark, data_dir, "tx_archive"))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-year linear trend for each city and category."""
    return trends.sales_trend(read_table(spark, data_dir, "tx_archive"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every combination of month, city, category and payment method."""
    return cube.sales_cube(read_table(spark, data_dir, "tx_archive"))
