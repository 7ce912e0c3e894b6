"""Plans for approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.rollups import BuyerSketches
from tillflow.operators import sketches
from tillflow.sources.tables import read_table
from tillflow.workspace import generate_unique_path


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily buyer sketches per category and estimate active users over longer periods."""
    buyer_sketches = BuyerSketches(spark, generate_unique_path(spark, "buyer-sketches"))
    buyer_sketches.merge(read_table(spark, data_dir, "tx_archive"), 0)
    return buyer_sketches.read()


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per city and category."""
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "tx_archive"))


def approx_frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buyers who account for at least 0.1% of all transactions."""
    return sketches.find_frequent_buyers(read_table(spark, data_dir, "tx_archive"))
