"""Customer analytics: cohorts, RFM scores, segments and top customers.

Each analysis uses map-side aggregation or sliced running aggregates, so the high-volume guest
account does not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    isnull,
    lit,
    month,
    struct,
    unix_date,
    unix_micros,
    year,
    zeroifnull,
)

from tillflow.distributed.ranking import (
    exact_percentiles,
    with_global_rank,
    top_k_per_group,
)
from tillflow.distributed.running import greatest, with_preceding_aggregates
from tillflow.functions.columns import nulls_last, all_not_null
from tillflow.functions.money import euros, rounded_mean_euros, sum_cents, to_cents
from tillflow.functions.times import utc_day, utc_month
from tillflow.operators.totals import aggregate_sales
from tillflow.workspace import materialize


def filter_dated_purchases(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null user and timestamp, adding the amount in ``cents``."""
    return transactions.filter(all_not_null("user_id", "timestamp")).withColumn(
        "cents", to_cents()
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for cohorts defined by first purchase month."""
    user_months = (
        filter_dated_purchases(transactions)
        .select("user_id", utc_month().alias("month"))
        .distinct()
    )
    cohorts = (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", _months_since_cohort())
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_users") / cohort_size}
    )


def compute_cohort_lifetime_value(transactions: DataFrame) -> DataFrame:
    """Compute cumulative revenue per buyer, by the month and category of the first purchase."""
    monthly_spend = (
        filter_dated_purchases(transactions)
        .groupBy("user_id", utc_month().alias("month"))
        .agg(
            F.min(struct("timestamp", *nulls_last("category"))).alias("first"),
            sum_cents().alias("cents"),
        )
    )
    cohorts = (
        monthly_spend.withColumn(
            "first", F.min("first").over(Window.partitionBy("user_id"))
        )
        .withColumn("cohort_month", utc_month("first.timestamp"))
        .groupBy(
            "cohort_month",
            col("first.category").alias("first_category"),
            _months_since_cohort(),
        )
        .agg(
            count("*").alias("active_users"), zeroifnull(F.sum("cents")).alias("cents")
        )
    )
    cumulative_window = Window.partitionBy("cohort_month", "first_category").orderBy(
        "months_since"
    )
    cohort_size = first("active_users").over(cumulative_window)
    return cohorts.select(
        "cohort_month",
        "first_category",
        "months_since",
        cohort_size.alias("cohort_size"),
        euros().alias("revenue"),
        (euros(F.sum("cents").over(cumulative_window)) / cohort_size).alias(
            "lifetime_value"
        ),
    )


def compute_buyer_rfm(transactions: DataFrame) -> DataFrame:
    """Return each buyer's ``recency_days``, ``frequency`` and spend in ``cents``.

    The per-buyer aggregates are materialized, so they are computed only once.
    """
    buyers = materialize(
        filter_dated_purchases(transactions)
        .groupBy("user_id")
        .agg(
            utc_day(F.max("timestamp")).alias("last_day"),
            count("*").alias("frequency"),
            zeroifnull(sum_cents()).alias("cents"),
        )
    )
    [(latest_day,)] = buyers.agg(unix_date(F.max("last_day"))).collect()
    recency = lit(latest_day).cast("int") - unix_date("last_day")
    return buyers.select("user_id", recency.alias("recency_days"), "frequency", "cents")


def rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and monetary value.

    Only the four exact quintile boundaries of each metric are needed, so buyers are never sorted.
    """
    buyers = compute_buyer_rfm(transactions)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("cents"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    histogram = materialize(metric_values.groupBy("score", "value").count())
    quintiles = exact_percentiles(
        histogram, ["score"], {f"p{p}": p for p in (20, 40, 60, 80)}
    )
    boundaries = {score: cutoffs for score, *cutoffs in quintiles.collect()}
    scores = []
    for name, metric in metrics.items():
        above_cutoff_flags = (
            (metric > cutoff).cast("int") for cutoff in boundaries.get(name, [])
        )
        scores.append(sum(above_cutoff_flags, lit(1)).alias(name))
    return buyers.select(
        "user_id", "recency_days", "frequency", euros().alias("monetary"), *scores
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank buyers with positive spend and compute the cumulative revenue share at each rank."""
    spend = aggregate_sales(
        sales.filter(all_not_null("user_id")), ["user_id"], ["cents"]
    )
    cumulative_share = col("running_total").cast("double") / col("grand_total").cast(
        "double"
    )
    return with_global_rank(spend.filter(col("cents") > 0), "cents", "user_id").select(
        "rank",
        "user_id",
        euros().alias("total_depense"),
        (cumulative_share * 100).alias("cumulative_pct"),
    )


def rank_monthly_users_by_city(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend for each month and city."""
    spend = aggregate_sales(
        transactions.filter(all_not_null("user_id", "city", "timestamp")),
        [utc_month().alias("month"), "city", "user_id"],
        ["transactions", "cents"],
    )
    return top_k_per_group(
        spend, ["month", "city"], k, desc("cents"), "user_id"
    ).select(
        "month",
        "city",
        "rank",
        "user_id",
        "transactions",
        euros().alias("total_depense"),
    )


def with_segment(transactions: DataFrame, segment_log: DataFrame) -> DataFrame:
    """Add the buyer's ``segment`` at the time of each transaction (an as-of join).

    Segment changes and purchases are unioned into one timeline per user, and the latest segment is
    forward-filled. A regular join would pair every purchase with every change for its user.
    """
    # Shift changes back one microsecond so they apply to purchases with the same timestamp.
    segment_changes = (
        segment_log.groupBy("user_id", (unix_micros("valid_from") - 1).alias("_at"))
        .agg(F.min("segment").alias("segment"))
        .select("user_id", "_at", struct("_at", "segment").alias("_entry"))
    )
    has_join_keys = all_not_null("user_id", "timestamp")
    purchases = transactions.filter(has_join_keys).withColumn(
        "_at", unix_micros("timestamp")
    )
    timeline = with_preceding_aggregates(
        purchases.unionByName(segment_changes, allowMissingColumns=True),
        keys=["user_id"],
        order=["_at"],
        aggregates={"_in_force": greatest("_entry")},
        ties=True,
    )
    matched = timeline.filter(isnull("_entry")).select(
        *transactions.columns, "_in_force.segment"
    )
    return matched.unionByName(
        transactions.filter(~has_join_keys), allowMissingColumns=True
    )


def basket_by_segment(transactions: DataFrame, segment_log: DataFrame) -> DataFrame:
    """Aggregate transactions, buyers, revenue and mean basket value by segment at purchase time."""
    sales = with_segment(
        transactions.select("user_id", "timestamp", "amount"), segment_log
    )
    by_user = aggregate_sales(
        sales, ["segment", "user_id"], ["transactions", "cents", "amounts"]
    )
    return by_user.groupBy("segment").agg(
        F.sum("transactions").alias("transactions"),
        count("user_id").alias("users"),
        euros(F.sum("cents")).alias("revenue"),
        rounded_mean_euros(F.sum("cents"), F.sum("amounts")).alias("avg_basket"),
    )


def _months_since_cohort() -> Column:
    year_diff = year("month") - year("cohort_month")
    return (year_diff * 12 + month("month") - month("cohort_month")).alias(
        "months_since"
    )
