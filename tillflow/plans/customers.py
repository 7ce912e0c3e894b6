"""Plans for customer cohorts, scores, segments and rankings."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import customers
from tillflow.sources.tables import read_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase cohort."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, "tx_archive"))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer by first-purchase month and category."""
    return customers.compute_cohort_lifetime_value(
        read_table(spark, data_dir, "tx_archive")
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.rfm_scores(read_table(spark, data_dir, "tx_archive"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and compute their cumulative share of revenue."""
    return customers.revenue_concentration(read_table(spark, data_dir, "tx_archive"))


def monthly_top_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers per city and month."""
    return customers.rank_monthly_users_by_city(
        read_table(spark, data_dir, "tx_archive")
    )


def basket_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average basket value by the customer's segment at the time of purchase."""
    return customers.basket_by_segment(
        read_table(spark, data_dir, "tx_archive"),
        read_table(spark, data_dir, "shopper_segments"),
    )
