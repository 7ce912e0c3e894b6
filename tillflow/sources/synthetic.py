"""Synthetic transactions for load tests and demos, generated on the executors."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_micros, unix_micros

from tillflow.functions.draws import RowRandom
from tillflow.functions.times import to_micros

# Categorical values for the demo shop.
CATEGORIES = ("Electronics", "Fashion", "Home & Garden", "Sports", "Books", "Toys")
PAYMENT_METHODS = ("Credit Card", "PayPal", "Wire Transfer", "Cryptocurrency")
CITIES = ("Casablanca", "Rabat", "Marrakech", "Fes", "Tanger", "Agadir")


def generate_transactions(
    spark: SparkSession,
    num_rows: int,
    start: datetime,
    step: timedelta = timedelta(seconds=1),
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_rows`` transactions, ``step`` apart. Deterministic per seed on any cluster."""
    event_time = timestamp_micros(unix_micros(lit(start)) + col("id") * to_micros(step))
    return spark.range(num_rows).select(
        _random_transaction_columns(RowRandom(col("id"), seed), event_time)
    )


def generate_stream(
    spark: SparkSession, rows_per_second: int = 1, seed: int = 0
) -> DataFrame:
    """Generate an unbounded stream of transactions timestamped with the current time."""
    rate_df = (
        spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    )
    return rate_df.select(
        _random_transaction_columns(RowRandom(col("value"), seed), col("timestamp"))
    )


def _random_transaction_columns(rng: RowRandom, event_time: Column) -> list[Column]:
    return [
        rng.uuid("transaction_id").alias("transaction_id"),
        concat(lit("USER_"), rng.integer("user_id", 100, 999)).alias("user_id"),
        rng.choice("city", CITIES).alias("city"),
        rng.choice("category", CATEGORIES).alias("category"),
        (rng.integer("amount", 10_00, 500_00) / 100).alias("amount"),
        rng.integer("quantity", 1, 5).cast("int").alias("quantity"),
        rng.choice("payment_method", PAYMENT_METHODS).alias("payment_method"),
        event_time.alias("timestamp"),
    ]
