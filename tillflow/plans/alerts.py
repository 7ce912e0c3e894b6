"""Plans for transaction alerts and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.models.fraud import get_fraud_labels
from tillflow.operators import alerts, outliers
from tillflow.sources.tables import read_table


def high_ticket_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions over 1000 euros."""
    return alerts.filter_high_ticket_transactions(
        read_table(spark, data_dir, "tx_archive")
    )


def high_ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions over 1000 euros."""
    return alerts.high_ticket_count(read_table(spark, data_dir, "tx_archive"))


def custom_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match between a transaction and an analyst-defined alert rule."""
    return alerts.custom_alerts(
        read_table(spark, data_dir, "tx_archive"),
        read_table(spark, data_dir, "alert_rules"),
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision, recall and unique detections against the fraud labels."""
    return alerts.backtest_alert_rules(
        read_table(spark, data_dir, "tx_archive"),
        read_table(spark, data_dir, "alert_rules"),
        get_fraud_labels(read_table(spark, data_dir, "fraud_reviews")),
    )


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases far above the user's mean amount over the preceding 30 days."""
    return outliers.amount_anomalies(read_table(spark, data_dir, "tx_archive"))


def robust_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's alert limit from its amounts, excluding outliers."""
    return outliers.compute_robust_amount_limits(
        read_table(spark, data_dir, "tx_archive")
    )
