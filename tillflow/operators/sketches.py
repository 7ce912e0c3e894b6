"""Approximate aggregations using bounded-size sketches that merge on the map side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from tillflow.functions.columns import all_not_null
from tillflow.functions.money import round_money
from tillflow.functions.times import utc_day

_ACTIVE_WINDOW_DAYS = (1, 7, 30)
_SKETCHES_PER_MERGE = 1024
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(column: str, precision: int = 14) -> Column:
    """Aggregate a column into a HyperLogLog sketch.

    At the default precision, the sketch is at most 8 kB with a standard error of 0.8%.
    Values are hashed first because the sketch ignores empty strings.
    """
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), precision)


def build_daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Build a transaction count and a distinct-buyer sketch per category and day."""
    return (
        transactions.filter(all_not_null("user_id", "category", "timestamp"))
        .groupBy("category", utc_day().alias("day"))
        .agg(
            count("*").alias("transactions"), distinct_sketch("user_id").alias("buyers")
        )
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over trailing 1, 7 and 30-day windows using only daily sketches."""
    age_days = col("age")
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(age_days < window_days, col("buyers")))
        ).alias(f"users_{window_days}d")
        for window_days in _ACTIVE_WINDOW_DAYS
    )
    # Repartition by category and month so most sketches merge before the aggregation shuffle.
    return (
        sketches.repartition("category", trunc("day", "month"))
        .withColumn("age", explode(sequence(lit(0), lit(max(_ACTIVE_WINDOW_DAYS) - 1))))
        .groupBy("category", date_add("day", age_days).alias("day"))
        .agg(
            F.sum(when(age_days == 0, col("transactions"))).alias("transactions"),
            *estimates,
        )
        .filter(all_not_null("transactions"))
    )


def estimate_amount_quantiles(
    transactions: DataFrame, sketch_size: int = 8192
) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per city and category using KLL sketches.

    Each estimate is an observed amount. At the default size, the rank error is well under 0.1%.
    """
    partial_sketches = (
        transactions.withColumns({"amount": round_money(), "part": _merge_group_key()})
        .groupBy("city", "category", "part")
        .agg(
            count("amount").alias("amounts"),
            kll_sketch_agg_double("amount", sketch_size).alias("sketch"),
        )
        .filter(col("amounts") > 0)
    )
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    quantiles = (
        kll_sketch_get_quantile_double(merged_sketch, lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    )
    return partial_sketches.groupBy("city", "category").agg(
        F.sum("amounts").alias("amounts"), *quantiles
    )


def find_frequent_buyers(
    transactions: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find heavy hitters: users who account for at least ``1 / inverse_support`` of the rows.

    Uses a single pass with a fixed-size sketch that overestimates by less than half the threshold.
    There are therefore no false negatives, and no user below half the threshold is reported.
    """
    max_tracked = lit(8 * inverse_support)
    max_results = lit(2 * inverse_support)
    partial_sketches = (
        transactions.filter(all_not_null("user_id"))
        .withColumn("part", _merge_group_key())
        .groupBy("part")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", col("user_id"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    frequent_users = call_function("approx_top_k_estimate", merged_sketch, max_results)
    # Spark fails when combining zero sketches. Group by a constant so empty input yields no groups.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(frequent_users.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(
            inline("frequent").alias("user_id", "estimated_transactions"), "total_rows"
        )
        .filter(col("estimated_transactions") * inverse_support >= col("total_rows"))
    )


def _merge_group_key() -> Column:
    """Return a key that groups per-task sketches for a two-stage merge, keeping each merge small."""
    return floor(spark_partition_id() / _SKETCHES_PER_MERGE)
