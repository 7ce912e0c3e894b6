"""Revenue trends. Rows are pre-aggregated by window or day to keep downstream stages small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    window,
    zeroifnull,
)

from tillflow.functions.columns import all_not_null
from tillflow.functions.money import euros, mean_euros
from tillflow.functions.times import next_period_start, calendar_periods
from tillflow.operators.totals import aggregate_daily_cents, aggregate_sales
from tillflow.workspace import materialize


def compute_window_revenue(
    transactions: DataFrame,
    duration: str = "1 minute",
    by: Sequence[str] = ("category",),
) -> DataFrame:
    """Compute revenue, mean amount and the count of transactions with an ID per tumbling window.

    Supports both batch and streaming input.
    """
    keys = [window("timestamp", duration), *by]
    return aggregate_sales(
        transactions, keys, ["cents", "amounts", "identified"]
    ).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *by,
        euros().alias("total_revenue"),
        mean_euros().alias("avg_transaction"),
        col("identified").alias("num_transactions"),
    )


def compute_period_over_period(transactions: DataFrame) -> DataFrame:
    """Compare each category's daily, weekly and monthly revenue with the previous period.

    Each period also emits a row for the next one, so a period without sales appears as a drop.
    """
    daily_totals = materialize(aggregate_daily_cents(transactions, "category"))
    period_start = col("period_start")
    current_and_next_periods = array(
        struct(period_start.alias("start"), lit(True).alias("own")),
        struct(
            next_period_start("grain", period_start).alias("start"),
            lit(False).alias("own"),
        ),
    )
    period_totals = (
        daily_totals.select("category", "cents", inline(calendar_periods()))
        .select("grain", "category", "cents", inline(current_and_next_periods))
        .filter(col("start") <= latest_day(daily_totals))
        .groupBy("grain", col("start").alias("period_start"), "category")
        .agg(
            _sum_cents_where(col("own")).alias("now"),
            _sum_cents_where(~col("own")).alias("before"),
        )
    )
    scaled_change = (col("now") - col("before")).cast("double") * 100
    return period_totals.select(
        "grain",
        "period_start",
        "category",
        euros("now").alias("revenue"),
        euros("before").alias("previous_revenue"),
        try_divide(scaled_change, F.abs("before")).alias("change_pct"),
    )


def compute_rolling_revenue(transactions: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date revenue per city."""
    city_window = Window.partitionBy("city").orderBy(unix_date("day"))
    month_window = Window.partitionBy("city", trunc("day", "month")).orderBy("day")
    return aggregate_daily_cents(transactions, "city").select(
        "city",
        "day",
        euros().alias("revenue"),
        euros(F.sum("cents").over(city_window.rangeBetween(-6, 0))).alias("revenue_7d"),
        euros(F.sum("cents").over(month_window)).alias("month_to_date"),
    )


def find_revenue_spike_days(
    transactions: DataFrame, lookback_weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Find days when a city's revenue is at least ``factor`` times above or below its baseline.

    The baseline is the mean revenue on the same weekday over the previous ``lookback_weeks``.
    A day is evaluated only if the city had positive revenue on every baseline day.
    """
    daily_totals = materialize(aggregate_daily_cents(transactions, "city"))
    is_prior_week = col("weeks_ago") > 0
    eligible_days = (
        daily_totals.withColumn(
            "weeks_ago", explode(sequence(lit(0), lit(lookback_weeks)))
        )
        .groupBy("city", date_add("day", col("weeks_ago") * 7).alias("day"))
        .agg(
            _sum_cents_where(~is_prior_week).alias("cents"),
            _sum_cents_where(is_prior_week).alias("usual"),
            count_if(is_prior_week & (col("cents") > 0)).alias("earning_weeks"),
        )
        .filter(
            (col("earning_weeks") == lookback_weeks)
            & (col("day") <= latest_day(daily_totals))
        )
    )
    scaled_cents = col("cents") * lookback_weeks
    baseline_sum = col("usual")
    direction = when(scaled_cents >= baseline_sum * factor, "spike").when(
        scaled_cents * factor <= baseline_sum, "drop"
    )
    return eligible_days.select(
        "city",
        "day",
        euros().alias("revenue"),
        (euros(baseline_sum) / lookback_weeks).alias("baseline"),
        direction.alias("direction"),
    ).filter(all_not_null("direction"))


def sales_trend(transactions: DataFrame, lookback_days: int = 366) -> DataFrame:
    """Fit a least-squares line to daily revenue per city and category over ``lookback_days``.

    Days without sales count as zero. They add nothing to the sums, so no gap filling is needed.
    """
    daily_totals = materialize(aggregate_daily_cents(transactions, "city", "category"))
    indexed_days = daily_totals.withColumn(
        "number", lookback_days - 1 - date_diff(latest_day(daily_totals), "day")
    )
    doubled_centered_index = col("number") * 2 - (lookback_days - 1)
    regression_sums = (
        indexed_days.filter(col("number") >= 0)
        .groupBy("city", "category")
        .agg(
            count("*").cast("int").alias("active_days"),
            euros(F.sum("cents")).alias("revenue"),
            euros(F.sum(col("cents") * doubled_centered_index)).alias("moment"),
        )
    )
    slope = col("moment") * 6 / (lookback_days * (lookback_days**2 - 1))
    intercept = col("revenue") / lookback_days - slope * (lookback_days - 1) / 2
    return regression_sums.select(
        "city",
        "category",
        "active_days",
        slope.alias("slope"),
        intercept.alias("intercept"),
        (intercept + slope * lookback_days).alias("next_day"),
    )


def latest_day(df: DataFrame) -> Column:
    """Return the maximum ``day`` in ``df`` as a scalar subquery."""
    return df.agg(F.max("day")).scalar()


def _sum_cents_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("cents"))))
