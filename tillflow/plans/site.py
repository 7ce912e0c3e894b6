"""Clickstream analytics plans for sessions, products and accounts."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import accounts, browsing, funnel
from tillflow.sources.tables import read_table


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session-to-purchase conversion funnel for each channel."""
    return funnel.conversion_funnel(
        read_table(spark, data_dir, "site_events"),
        read_table(spark, data_dir, "tx_archive"),
    )


def category_cart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of add-to-cart events to views by month and category."""
    return funnel.compute_category_cart_rate(
        read_table(spark, data_dir, "site_events"),
        read_table(spark, data_dir, "product_catalog"),
    )


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five co-viewed products for each product."""
    return browsing.find_products_viewed_together(
        read_table(spark, data_dir, "site_events")
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product PageRank scores from browsing paths."""
    return browsing.compute_product_pagerank(read_table(spark, data_dir, "site_events"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared devices."""
    return accounts.find_linked_accounts(read_table(spark, data_dir, "site_events"))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance from confirmed fraud in shared-device hops."""
    return accounts.compute_fraud_proximity(
        read_table(spark, data_dir, "site_events"),
        read_table(spark, data_dir, "tx_archive"),
        read_table(spark, data_dir, "fraud_reviews"),
    )
