"""Graph analysis of accounts linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tillflow.distributed.graph import connected_components, find_nearest_sources
from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.functions.columns import all_not_null
from tillflow.workspace import materialize


def find_linked_accounts(events: DataFrame) -> DataFrame:
    """Find connected components of users who share devices, identified by their minimum user ID.

    Each user is linked only to the minimum user ID of each device. This gives the same components
    as linking all users of a device, with at most one edge per user-device pair.
    """
    user_devices = materialize(_get_user_device_pairs(events))
    devices = materialize(
        user_devices.groupBy("device_id").agg(F.min("user_id").alias("first_user"))
    )
    user_devices = materialize(
        skew_aware_lookup_join(user_devices, devices, ["device_id"]).select(
            "user_id", "first_user"
        )
    )
    is_min_user = col("user_id") == col("first_user")
    components = connected_components(
        user_devices.filter(~is_min_user).distinct().toDF("a", "b")
    )

    # Attribute each device to its minimum user ID to avoid double counting within a group.
    device_counts = user_devices.groupBy("user_id").agg(
        count_if(is_min_user).alias("devices")
    )
    members = materialize(
        device_counts.join(
            components.toDF("user_id", "component"), "user_id", "left"
        ).withColumn("component", coalesce("component", "user_id"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("devices").alias("group_devices"),
    )
    linked_accounts = skew_aware_lookup_join(
        members, materialize(group_stats), ["component"]
    )
    return linked_accounts.select("user_id", "group_id", "group_users", "group_devices")


def compute_fraud_proximity(
    events: DataFrame, transactions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the shared-device hops from each account to the nearest one with confirmed fraud."""
    fraud_ids = materialize(
        reviews.filter("is_fraud").select("transaction_id").distinct()
    )
    purchases = transactions.filter(all_not_null("user_id")).select(
        "transaction_id", "user_id"
    )
    fraud_purchases = skew_aware_lookup_join(
        purchases, fraud_ids, ["transaction_id"], "left_semi"
    )

    user_devices = materialize(_get_user_device_pairs(events))
    shared_devices = materialize(
        user_devices.groupBy("device_id")
        .count()
        .filter(col("count") > 1)
        .select("device_id")
    )
    edges = skew_aware_lookup_join(
        user_devices, shared_devices, ["device_id"], "left_semi"
    )
    distances = find_nearest_sources(
        edges.select(col("user_id").alias("member"), col("device_id").alias("hub")),
        fraud_purchases.select(col("user_id").alias("member")).distinct(),
    )
    return distances.select("member", "hops", "source").toDF(
        "user_id", "hops", "nearest_source"
    )


def _get_user_device_pairs(events: DataFrame) -> DataFrame:
    return (
        events.filter(all_not_null("user_id", "device_id"))
        .select("user_id", "device_id")
        .distinct()
    )
