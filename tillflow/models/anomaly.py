"""Unsupervised anomaly scoring for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from tillflow.models.behaviour import (
    HABIT_FIELDS,
    VELOCITY_FEATURE,
    ProfilingConfig,
    lookup_bucket_values,
    aggregate_by_bucket,
    build_transaction_features,
)

_GLOBAL_CATEGORICAL_FEATURES = ("hour_bucket", "city_bucket", "payment_method_bucket")


def compute_anomaly_scores(
    transactions: DataFrame, profiling: ProfilingConfig = ProfilingConfig()
) -> DataFrame:
    """Return a ``score`` per transaction id: the total surprisal (nats) of its most anomalous row.

    Global terms cover a rare hour, city or payment method, a high amount (increasing with its
    z-score), and an invalid or non-positive amount. Per-user terms cover a city or payment method
    other than the user's usual one, and transaction velocity.
    """
    features = build_transaction_features(transactions, profiling)
    has_positive_amount = col("log_amount") > 0
    positive_log_amount = when(has_positive_amount, col("log_amount"))
    [(row_count, mean, stddev, invalid_rate)] = features.agg(
        count("*"),
        avg(positive_log_amount),
        stddev_pop(positive_log_amount),
        avg((~has_positive_amount).cast("int")),
    ).collect()
    clipped_z_score = greatest(
        try_divide(col("log_amount") - mean, lit(stddev)), lit(0.0)
    )
    surprisals = [
        clipped_z_score * clipped_z_score / 2,
        when(has_positive_amount, 0.0).otherwise(-log(lit(invalid_rate))),
        *lookup_bucket_values(
            aggregate_by_bucket(
                features, _GLOBAL_CATEGORICAL_FEATURES, log(row_count / count("*"))
            )
        ),
        *(col(f"odd_{field}") for field in HABIT_FIELDS),
        col(VELOCITY_FEATURE),
    ]
    return features.groupBy("transaction_id").agg(
        F.round(F.max(sum(surprisals)), 6).alias("score")
    )
