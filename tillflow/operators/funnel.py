"""Clickstream sessionization and conversion funnel metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.distributed.running import least, with_preceding_aggregates
from tillflow.functions.columns import all_not_null
from tillflow.functions.times import to_micros, micros_between, time_bucket, utc_month
from tillflow.workspace import materialize

SESSION_GAP = timedelta(minutes=30)
PAYMENT_WINDOW = timedelta(minutes=30)
_SESSION_KEYS = ["device_id", "visit"]


def with_payment(
    checkouts: DataFrame,
    transactions: DataFrame | Column,
    payment_window: timedelta = PAYMENT_WINDOW,
) -> DataFrame:
    """Add ``paid_at``, the time of the user's first purchase at or after ``event_time``.

    ``paid_at`` is null if there is no purchase within ``payment_window``.

    Checkouts and purchases are unioned into one reverse-chronological timeline per user, which
    avoids a many-to-many join on hot accounts. If ``checkouts`` already contains both, pass a
    condition identifying the purchases as ``transactions`` to avoid scanning it twice.
    """
    # Subtract one microsecond so a purchase can match a checkout with the same timestamp.
    sort_key = coalesce(-unix_micros("_paid") - 1, -unix_micros("event_time"))
    timeline = with_preceding_aggregates(
        _union_with_purchases(checkouts, transactions).withColumn("_at", sort_key),
        keys=["user_id"],
        order=["_at"],
        aggregates={"_next": least("_paid")},
        ties=True,
    )
    paid_at = when(
        micros_between("event_time", "_next") <= to_micros(payment_window), col("_next")
    )
    return timeline.filter(isnull("_paid")).select(
        *checkouts.columns, paid_at.alias("paid_at")
    )


def conversion_funnel(
    events: DataFrame,
    transactions: DataFrame,
    session_gap: timedelta = SESSION_GAP,
    payment_window: timedelta = PAYMENT_WINDOW,
) -> DataFrame:
    """Count sessions per channel that reach view, cart, checkout and purchase, in that order."""
    bucketed_events = events.filter(
        all_not_null("device_id", "event_time")
    ).withColumns(
        {
            "cell": time_bucket("event_time", session_gap),
            "place": struct("event_time", "event_id"),
        }
    )
    buckets = materialize(_sessionize_time_buckets(bucketed_events, session_gap))
    sessions = buckets.filter(col("cell") == col("visit")).select(
        "channel",
        lit(True).alias("visits"),
        all_not_null("first_view").alias("viewed"),
        "carted",
    )
    checkouts = materialize(
        _filter_funnel_checkouts(bucketed_events, buckets.filter("carted"))
    )
    has_user_id = all_not_null("user_id")
    outcomes = (
        with_payment(checkouts.filter(has_user_id), transactions, payment_window)
        .unionByName(checkouts.filter(~has_user_id), allowMissingColumns=True)
        .groupBy(*_SESSION_KEYS, "channel")
        .agg(lit(True).alias("checked_out"), (count("paid_at") > 0).alias("purchased"))
    )
    steps = ("visits", "viewed", "carted", "checked_out", "purchased")
    return (
        sessions.unionByName(outcomes.drop(*_SESSION_KEYS), allowMissingColumns=True)
        .groupBy("channel")
        .agg(*(count_if(step).alias(step) for step in steps))
        .withColumn("conversion_rate", col("purchased") / col("visits"))
    )


def compute_category_cart_rate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute views, carts and the add-to-cart rate per month and category.

    Events are pre-aggregated per product so that best-sellers do not skew the join with the
    catalog.
    """
    product_counts = (
        events.filter(
            _is_event_type("view", "cart") & all_not_null("event_time", "product_id")
        )
        .select(
            "event_id",
            "product_id",
            utc_month("event_time").alias("month"),
            "event_type",
        )
        .distinct()
        .groupBy("product_id", "month")
        .agg(
            count_if(_is_event_type("view")).alias("views"),
            count_if(_is_event_type("cart")).alias("carts"),
        )
    )
    return (
        product_counts.join(
            catalog.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("month", "category")
        .agg(
            F.sum("views").alias("views"),
            F.sum("carts").alias("carts"),
            count("*").alias("products"),
        )
        .withColumn("cart_rate", try_divide("carts", "views"))
    )


def _is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def _union_with_purchases(
    checkouts: DataFrame, transactions: DataFrame | Column
) -> DataFrame:
    """Combine checkouts and purchases. Purchase rows set ``_paid`` instead of ``event_time``."""
    if isinstance(transactions, Column):
        event_time = col("event_time")
        purchase_time = when(transactions, event_time)
        checkout_time = when(transactions, None).otherwise(event_time)
        return checkouts.withColumns(
            {"_paid": purchase_time, "event_time": checkout_time}
        )
    valid_transactions = transactions.filter(all_not_null("user_id", "timestamp"))
    purchases = valid_transactions.select("user_id", col("timestamp").alias("_paid"))
    return checkouts.unionByName(purchases, allowMissingColumns=True)


def _sessionize_time_buckets(
    bucketed_events: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Return one row per device and time bucket, with the attributes of the bucket's session.

    The bucket width equals the session gap, so a bucket never spans two sessions. Sessionization
    can therefore run on buckets, of which even a public kiosk has only two per hour by default.
    Duplicate events do not affect the result.
    """
    buckets = bucketed_events.groupBy("device_id", "cell").agg(
        F.min(struct("event_time", "event_id", "channel")).alias("first"),
        F.max("event_time").alias("last_time"),
        F.min(when(_is_event_type("view"), col("place"))).alias("first_view"),
        F.max(when(_is_event_type("cart"), col("place"))).alias("last_cart"),
    )
    device_window = Window.partitionBy("device_id").orderBy("cell")
    idle_micros = micros_between(
        lag("last_time").over(device_window), "first.event_time"
    )
    with_session_start = buckets.withColumn(
        "opened",
        when(idle_micros <= to_micros(session_gap), None).otherwise(col("cell")),
    )
    session_window = Window.partitionBy(*_SESSION_KEYS)
    first_view = F.min("first_view").over(session_window)
    return with_session_start.withColumn(
        "visit", F.max("opened").over(device_window)
    ).select(
        *_SESSION_KEYS,
        "cell",
        F.min("first").over(session_window)["channel"].alias("channel"),
        first_view.alias("first_view"),
        (F.max("last_cart").over(session_window) > first_view).alias("carted"),
    )


def _filter_funnel_checkouts(
    bucketed_events: DataFrame, carted_buckets: DataFrame
) -> DataFrame:
    """Return checkouts preceded by a view and then a cart event in the same session."""
    funnel_events = bucketed_events.filter(_is_event_type("cart", "checkout")).drop(
        "channel", "product_id"
    )
    events_after_view = materialize(
        skew_aware_lookup_join(funnel_events, carted_buckets, ["device_id", "cell"])
        .filter(col("place") > col("first_view"))
        .select(*_SESSION_KEYS, "channel", "event_type", "place", "user_id")
    )
    first_carts = (
        events_after_view.filter(_is_event_type("cart"))
        .groupBy(_SESSION_KEYS)
        .agg(F.min("place").alias("first_cart"))
    )
    return (
        skew_aware_lookup_join(
            events_after_view.filter(_is_event_type("checkout")),
            materialize(first_carts),
            _SESSION_KEYS,
        )
        .filter(col("place") > col("first_cart"))
        .select(*_SESSION_KEYS, "channel", "user_id", "place.event_time")
    )
