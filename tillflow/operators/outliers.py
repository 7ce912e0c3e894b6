"""Outlier detection for transaction amounts, per user and per category."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    sqrt,
    timestamp_micros,
    unix_micros,
    when,
)

from tillflow.distributed.running import total, with_preceding_aggregates
from tillflow.functions.columns import all_not_null
from tillflow.functions.in_task import compute_inlier_bounds, trim_histogram
from tillflow.functions.moments import (
    BASE,
    mean_cents,
    mean_square_cents,
    moment_terms,
    scaled_excess,
    scaled_variance,
)
from tillflow.functions.money import euros, to_cents
from tillflow.functions.times import to_micros
from tillflow.session import get_max_task_rows
from tillflow.workspace import materialize


def amount_anomalies(
    transactions: DataFrame,
    lookback: timedelta = timedelta(days=30),
    min_history_count: int = 10,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Find purchases with a z-score above ``num_stddevs`` in the user's ``lookback`` window.

    A sliding window frame would be recomputed for every row. Instead, each amount is added to a
    running sum at its timestamp and subtracted ``lookback`` later, so the cost is linear even for
    a hot account.
    """
    purchases = (
        transactions.where(all_not_null("user_id", "timestamp"))
        .select(
            "user_id", "transaction_id", unix_micros("timestamp").alias("at"), "amount"
        )
        .withColumn("cents", to_cents())
        .where(all_not_null("cents"))
    )
    is_addition = col("sign") == 1
    deltas = purchases.withColumn("sign", explode(lit([1, -1]))).select(
        "user_id",
        when(is_addition, col("transaction_id")).alias("transaction_id"),
        when(is_addition, col("at"))
        .otherwise(col("at") + to_micros(lookback))
        .alias("at"),
        "cents",
        "sign",
    )
    moment_sums = {
        name: total(term) for name, term in moment_terms("cents", col("sign")).items()
    }
    count = col("n")
    candidates = (
        with_preceding_aggregates(deltas, ["user_id"], ["at"], moment_sums, ties=True)
        .where(
            is_addition
            & (count >= min_history_count)
            & _is_outlier_candidate(num_stddevs)
        )
        .withColumns({"excess": scaled_excess("cents"), "variance": scaled_variance()})
    )
    excess = col("excess")
    variance = col("variance")
    exceeds_threshold = (
        excess * excess * (count - 1) > variance * count * num_stddevs**2
    )
    return candidates.where((excess > 0) & (variance > 0) & exceeds_threshold).select(
        "transaction_id",
        "user_id",
        timestamp_micros("at").alias("timestamp"),
        euros().alias("amount"),
        count.alias("history_count"),
        euros(mean_cents()).alias("history_mean"),
        (excess / sqrt(variance * count / (count - 1))).alias("z_score"),
    )


def compute_robust_amount_limits(
    transactions: DataFrame, num_stddevs: int = 3
) -> DataFrame:
    """Compute each category's alert limit after iteratively removing outliers (sigma clipping).

    The archive is scanned once to build a histogram of amounts. A category whose histogram fits in
    one task is trimmed in pandas. Larger categories are trimmed by iterative aggregation.
    """
    histogram = materialize(
        transactions.where(all_not_null("category"))
        .groupBy("category", to_cents().alias("cents"))
        .count()
        .where(all_not_null("cents"))
    )
    category_sizes = histogram.groupBy("category").agg(
        F.count("*").alias("entries"), F.sum("count").alias("amounts")
    )
    oversized = category_sizes.where(
        col("entries") > get_max_task_rows(transactions.sparkSession)
    )
    oversized_categories = [row["category"] for row in oversized.collect()]

    def trim_category(histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        return trim_histogram(histogram_pdf, num_stddevs)

    trimmed_stats = (
        histogram.where(~col("category").isin(oversized_categories))
        .groupBy("category")
        .applyInPandas(
            trim_category,
            "category string, kept bigint, mean_cents double, stddev_cents double",
        )
    )
    if oversized_categories:
        oversized_histogram = histogram.where(
            col("category").isin(oversized_categories)
        )
        trimmed_stats = trimmed_stats.unionByName(
            _trim_by_aggregation(oversized_histogram, num_stddevs)
        )
    mean = euros("mean_cents")
    stddev = euros("stddev_cents")
    return trimmed_stats.join(category_sizes, "category").select(
        "category",
        "kept",
        (col("amounts") - col("kept")).alias("removed"),
        mean.alias("mean_amount"),
        stddev.alias("stddev_amount"),
        (mean + stddev * num_stddevs).alias("upper_limit"),
    )


def _is_outlier_candidate(num_stddevs: float) -> Column:
    """Build a cheap, permissive floating-point prefilter so most rows skip the exact check."""
    mean = mean_cents()
    mean_square = mean_square_cents()
    variance_lower_bound = greatest(mean_square * (1 - 1e-9) - F.pow(mean, 2), lit(0.0))
    return col("cents") >= mean + sqrt(variance_lower_bound) * num_stddevs


def _trim_by_aggregation(histogram: DataFrame, num_stddevs: int) -> DataFrame:
    """Trim outliers by repeated distributed aggregation until the bounds converge.

    Each of these categories exceeds the per-task row limit, so there are few enough to collect.
    """
    frequency = col("count").cast("decimal(19,0)")
    aggregates = [
        F.sum(term * frequency).alias(name)
        for name, term in moment_terms("cents").items()
    ]
    aggregates += [F.min("cents").alias("least"), F.max("cents").alias("greatest")]
    inliers = histogram
    while True:
        moments = inliers.groupBy("category").agg(*aggregates)
        rows = moments.collect()
        ranges = [_narrow_amount_range(row, num_stddevs) for row in rows]
        if ranges == [(row["category"], row["least"], row["greatest"]) for row in rows]:
            return moments.select(
                "category",
                col("n").cast("long").alias("kept"),
                mean_cents().alias("mean_cents"),
                (sqrt(scaled_variance()) / col("n")).alias("stddev_cents"),
            )
        bounds = histogram.sparkSession.createDataFrame(
            ranges, "category string, least bigint, greatest bigint"
        )
        in_bounds = col("cents").between(col("least"), col("greatest"))
        inliers = histogram.join(broadcast(bounds), "category").where(in_bounds)


def _narrow_amount_range(moments: Row, num_stddevs: int) -> tuple[str, int, int]:
    """Return the category and its inlier bounds, in cents, after one more trimming iteration."""
    moment_names = ("n", "high", "low", "high_high", "high_low", "low_low")
    count, high, low, high_high, high_low, low_low = (
        int(moments[name]) for name in moment_names
    )
    sum_of_squares = (high_high * BASE + 2 * high_low) * BASE + low_low
    lower, upper = compute_inlier_bounds(
        count, high * BASE + low, sum_of_squares, num_stddevs
    )
    return (
        moments["category"],
        max(lower, moments["least"]),
        min(upper, moments["greatest"]),
    )
