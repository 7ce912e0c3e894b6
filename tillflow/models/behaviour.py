"""Features comparing a transaction with its user's profile, shared by fraud and anomaly scoring.

Every numeric feature is finite and defaults to 0 when a dirty row lacks the data to compute it.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expm1,
    from_json,
    get,
    inline,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    signum,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillflow.distributed.running import greatest, with_preceding_aggregates
from tillflow.functions.columns import all_not_null
from tillflow.functions.money import round_money
from tillflow.functions.times import DAY, to_micros, micros_between, utc_hour
from tillflow.schemas import LABEL_FIELDS
from tillflow.workspace import materialize, spill

HABIT_FIELDS = ("city", "payment_method")
CATEGORICAL_FEATURES = ("hour_bucket", *(f"{field}_bucket" for field in LABEL_FIELDS))
ROW_FEATURES = ("log_amount", "odd_amount", "odd_city", "odd_payment_method", "roaming")
VELOCITY_FEATURE = "haste"

_MIN_TIME_SENTINEL = -(2**62)


class ProfilingConfig(NamedTuple):
    """Settings for user profiling and feature hashing.

    Categorical values are hashed into ``label_buckets`` buckets, so the model stays small at any
    cardinality. The active period used for a user's mean purchase interval is clamped to at least
    ``least_active_days``, so a single burst is not treated as typical, and at most
    ``most_active_days``, so one bad timestamp cannot inflate it.
    """

    label_buckets: int = 1024
    least_active_days: int = 30
    most_active_days: int = 365


def build_user_profiles(
    transactions: DataFrame, profiling: ProfilingConfig = ProfilingConfig()
) -> DataFrame:
    """Build each user's profile as a ``habits`` struct.

    It holds the most frequent city and payment method, their shares and the mean purchase interval.
    """
    time_range_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    value_counts = (
        transactions.filter(all_not_null("user_id"))
        .withColumns({"first": col("timestamp"), "last": col("timestamp")})
        .groupBy("user_id", *HABIT_FIELDS)
        .agg(count("*").alias("rows"), *time_range_aggs)
        .unpivot(
            ["user_id", "rows", "first", "last"], list(HABIT_FIELDS), "field", "label"
        )
        .groupBy("user_id", "field", "label")
        .agg(F.sum("rows").alias("rows"), *time_range_aggs)
    )
    purchase_count = F.sum("rows") / len(HABIT_FIELDS)
    min_micros = lit(to_micros(profiling.least_active_days * DAY))
    max_micros = lit(to_micros(profiling.most_active_days * DAY))
    active_micros = least(
        F.greatest(micros_between(F.min("first"), F.max("last")), min_micros),
        max_micros,
    )
    profile_fields = [(active_micros / purchase_count).alias("pause")]
    for field in HABIT_FIELDS:
        most_frequent = F.max(when(col("field") == field, struct("rows", "label")))
        share = most_frequent["rows"] / (purchase_count + 1)
        profile_fields += [
            most_frequent["label"].alias(field),
            share.alias(f"{field}_share"),
        ]
    return value_counts.groupBy("user_id").agg(struct(*profile_fields).alias("habits"))


def with_row_features(
    df: DataFrame, profiling: ProfilingConfig = ProfilingConfig()
) -> DataFrame:
    """Add ``CATEGORICAL_FEATURES`` and ``ROW_FEATURES`` to transactions with a ``habits`` column.

    Categorical features map the hour or a label field to a fixed number of buckets. ``log_amount``
    is a signed log, monotonic over all valid amounts; ``odd_amount`` flags the invalid ones.
    """
    amount = round_money()
    features = {
        "hour_bucket": utc_hour(),
        "log_amount": signum(amount) * log1p(F.abs(amount)),
        "odd_amount": isnull(amount).cast("double"),
        "roaming": 1 - col("habits.city_share"),
    }
    for field in LABEL_FIELDS:
        bucket = pmod(F.hash(field), lit(profiling.label_buckets))
        features[f"{field}_bucket"] = when(all_not_null(field), bucket)
    for field in HABIT_FIELDS:
        differs_from_profile = col(field) != col(f"habits.{field}")
        features[f"odd_{field}"] = when(
            differs_from_profile, -log1p(-col(f"habits.{field}_share"))
        )
    return df.withColumns(features).fillna(0.0, ROW_FEATURES)


def build_transaction_features(
    transactions: DataFrame, profiling: ProfilingConfig = ProfilingConfig()
) -> DataFrame:
    """Compute and spill the id, timestamp and features of every row with a transaction id.

    The velocity feature ``haste`` is the surprisal of an interval this short since the user's
    previous purchase, assuming Poisson arrivals at the user's own rate, so high activity alone is
    not suspicious. Each profile is inserted as the first row of its user's timeline, so it reaches
    the transactions in the same shuffle that computes the intervals.
    """
    has_user_id = all_not_null("user_id")
    sort_key = coalesce(unix_micros("timestamp"), lit(_MIN_TIME_SENTINEL + 1))
    profiles = materialize(build_user_profiles(transactions, profiling)).withColumn(
        "at", lit(_MIN_TIME_SENTINEL)
    )
    purchases = transactions.filter(has_user_id).withColumn("at", sort_key)
    timeline = with_preceding_aggregates(
        purchases.unionByName(profiles, allowMissingColumns=True),
        keys=["user_id"],
        order=["at"],
        aggregates={
            "previous": greatest("timestamp"),
            "own_habits": greatest("habits"),
        },
        ties=True,
    )
    enriched = (
        timeline.withColumn("habits", col("own_habits"))
        .unionByName(transactions.filter(~has_user_id), allowMissingColumns=True)
        .filter(all_not_null("transaction_id"))
    )
    relative_interval = micros_between("previous", "timestamp") / col("habits.pause")
    velocity = zeroifnull(-log(-expm1(-relative_interval))).alias(VELOCITY_FEATURE)
    features = with_row_features(enriched, profiling)
    return spill(
        features.select(
            "transaction_id",
            "timestamp",
            *CATEGORICAL_FEATURES,
            *ROW_FEATURES,
            velocity,
        )
    )


def aggregate_by_bucket(
    df: DataFrame, feature_names: Sequence[str], agg_expr: Column
) -> dict[str, list[float]]:
    """Evaluate ``agg_expr`` per bucket of each categorical feature, using 0 for empty buckets."""
    pairs = (
        struct(lit(name).alias("trait"), col(name).alias("bucket"))
        for name in feature_names
    )
    bucketed = df.select("*", inline(array(*pairs))).filter(all_not_null("bucket"))
    bucket_values = {feature: [] for feature in feature_names}
    for feature, bucket, value in (
        bucketed.groupBy("trait", "bucket").agg(agg_expr).collect()
    ):
        bucket_values[feature] += [0.0] * (bucket + 1 - len(bucket_values[feature]))
        bucket_values[feature][bucket] = value
    return bucket_values


def lookup_bucket_values(bucket_values: dict[str, list[float]]) -> list[Column]:
    """Return one column per categorical feature with the value of the row's bucket.

    Each lookup list is embedded in the query plan as a single JSON literal.
    """
    return [
        zeroifnull(
            get(from_json(lit(json.dumps(values)), "array<double>"), col(feature))
        )
        for feature, values in bucket_values.items()
    ]
