"""Plans for the dashboard panels and JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.dashboard import publish_dashboard, read_dashboard
from tillflow.operators import dashboard
from tillflow.sources.tables import read_table, get_table_path
from tillflow.workspace import generate_unique_path


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six JSON documents, then read back and return their values."""
    output_path = generate_unique_path(spark, "dashboard")
    publish_dashboard(spark, get_table_path(data_dir, "tx_archive"), output_path)
    return read_dashboard(spark, output_path)


def city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's revenue and share for the pie chart."""
    return dashboard_cities(spark, data_dir).select("city", "revenue", "share_pct")


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's transaction count and share for the doughnut chart."""
    return dashboard_payments(spark, data_dir).select(
        "payment_method", "transactions", "share_pct"
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the category chart series as JSON arrays."""
    panel_df = dashboard_categories(spark, data_dir)
    return dashboard.serialize_chart_series(
        panel_df, "category", ["revenue", "transactions"]
    )


def records_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the largest transactions as a JSON array."""
    return dashboard.serialize_records(dashboard_top_transactions(spark, data_dir))


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven dashboard KPIs."""
    return dashboard.dashboard_stats(read_table(spark, data_dir, "tx_archive"))


def dashboard_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs by day, week and month."""
    return dashboard.compute_kpis_by_period(read_table(spark, data_dir, "tx_archive"))


def dashboard_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked categories with their revenue and transaction count."""
    return dashboard.build_category_panel(read_table(spark, data_dir, "tx_archive"))


def dashboard_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked cities with their revenue and revenue share."""
    return dashboard.build_city_panel(read_table(spark, data_dir, "tx_archive"))


def dashboard_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked payment methods with their transaction count, share and revenue."""
    return dashboard.build_payment_panel(read_table(spark, data_dir, "tx_archive"))


def dashboard_top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest transactions, formatted for display."""
    return dashboard.build_top_transactions_panel(
        read_table(spark, data_dir, "tx_archive")
    )


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent transactions, formatted for display."""
    return dashboard.recent_transactions(read_table(spark, data_dir, "tx_archive"))


def format_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all archived transactions as display strings for a printable listing."""
    return dashboard.format_transactions(read_table(spark, data_dir, "tx_archive"))
