"""Prediction of each buyer's spend in the next period.

The estimate is an exponentially weighted purchase rate times an average basket value shrunk
towards the global mean. It is then calibrated by the previous period's ratio of actual to estimated
spend, which accounts for churn and growth.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    exp,
    greatest,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillflow.distributed.ranking import with_mean_rank
from tillflow.functions.columns import all_not_null
from tillflow.functions.money import euros, euros_or_zero, sum_cents
from tillflow.functions.times import DAY, time_bucket
from tillflow.operators.customers import filter_dated_purchases
from tillflow.workspace import materialize

_HALF_LIFE_DAYS = 30
_DAILY_DECAY = math.log(2) / _HALF_LIFE_DAYS
_PRIOR_DAYS = 14
_PRIOR_PURCHASES = 5
_LOOKBACK_PERIODS = range(3)


class ValueBacktest(NamedTuple):
    """Metrics comparing predicted and actual spend over the test period."""

    users: int
    spearman: float | None
    predicted_total: float | None
    actual_total: float | None


def predicted_customer_value(
    transactions: DataFrame,
    days: int = 90,
    scale_range: tuple[float, float] = (0.5, 2.0),
) -> DataFrame:
    """Return each buyer's actual, backtested and forecast spend for periods of length ``days``.

    Actual and backtested spend cover the latest period; the forecast covers the next. Amounts are
    not capped, so predictions scale with prices. ``scale_range`` bounds the calibration factor,
    since it comes from a single earlier period that may contain outliers.
    """
    purchases = filter_dated_purchases(transactions).withColumn(
        "day", time_bucket("timestamp", DAY)
    )
    [(latest_day,)] = purchases.agg(F.max("day")).collect()
    basket_value = greatest(euros(), lit(0.0))
    purchases_with_age = purchases.withColumns(
        {"age": (latest_day or 0) - col("day"), "basket": basket_value}
    )
    buyers = materialize(
        purchases_with_age.groupBy("user_id").agg(
            euros_or_zero(sum_cents(when(col("age") < days, col("cents")))).alias(
                "actual"
            ),
            *(
                _aggregate_purchase_history(lag * days, days).alias(f"back_{lag}")
                for lag in _LOOKBACK_PERIODS
            ),
        )
    )
    histories = [col(f"back_{lag}") for lag in _LOOKBACK_PERIODS]
    mean_exprs = (
        try_divide(F.sum(history["spent"]), F.sum(history["purchases"]))
        for history in histories
    )
    [global_mean_baskets] = buyers.agg(*mean_exprs).collect()
    estimates = [
        _estimate_spend(history, mean or 0.0, days)
        for history, mean in zip(histories, global_mean_baskets)
    ]
    ratio_exprs = (
        try_divide(
            F.sum(when(all_not_null(estimate), history["spent_next"])), F.sum(estimate)
        )
        for history, estimate in zip(histories[1:], estimates[1:])
    )
    [ratios] = buyers.agg(*ratio_exprs).collect()
    scale_factors = (_clamp_scale_factor(ratio, *scale_range) for ratio in ratios)
    forecast, backtest = (
        estimate * scale for estimate, scale in zip(estimates, scale_factors)
    )
    return buyers.select(
        "user_id",
        col("actual").alias("actual_spend"),
        backtest.alias("backtest_spend"),
        forecast.alias("future_spend"),
    )


def evaluate_value_predictions(predictions: DataFrame) -> ValueBacktest:
    """Compute the Spearman correlation and spend totals for buyers with a backtest prediction."""
    evaluated = predictions.filter(all_not_null("backtest_spend")).select(
        "actual_spend", "backtest_spend"
    )
    for name in ("actual", "backtest"):
        evaluated = with_mean_rank(
            materialize(evaluated), f"{name}_spend", f"{name}_rank"
        )
    stddev_product = stddev_pop("actual_rank") * stddev_pop("backtest_rank")
    spearman = try_divide(covar_pop("actual_rank", "backtest_rank"), stddev_product)
    totals = F.sum("backtest_spend"), F.sum("actual_spend")
    return ValueBacktest(*evaluated.agg(count("*"), spearman, *totals).collect()[0])


def _aggregate_purchase_history(days_ago: int, period_days: int) -> Column:
    """Aggregate a buyer's history as of ``days_ago`` and their spend in the following period."""
    age = col("age") - days_ago
    is_observed = age >= 0
    return struct(
        count_if(is_observed).alias("purchases"),
        F.sum(when(is_observed, col("basket"))).alias("spent"),
        F.sum(when(is_observed, _decay_weight(age))).alias("weighted_purchases"),
        F.max(when(is_observed, age + 1)).alias("days_known"),
        F.sum(when(age.between(-period_days, -1), euros())).alias("spent_next"),
    )


def _estimate_spend(
    history: Column, global_mean_basket: float, period_days: int
) -> Column:
    weighted_days = (
        1 - _decay_weight(history["days_known"] + _PRIOR_DAYS)
    ) / _DAILY_DECAY
    smoothed_basket = (history["spent"] + global_mean_basket * _PRIOR_PURCHASES) / (
        history["purchases"] + _PRIOR_PURCHASES
    )
    return history["weighted_purchases"] / weighted_days * period_days * smoothed_basket


def _decay_weight(age: Column) -> Column:
    return exp(age * -_DAILY_DECAY)


def _clamp_scale_factor(
    ratio: float | None, min_scale: float, max_scale: float
) -> float:
    return 1.0 if ratio is None else min(max(ratio, min_scale), max_scale)
