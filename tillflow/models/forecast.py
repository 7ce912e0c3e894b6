"""Daily revenue forecast: each category's recent level times the shop-wide weekday seasonality.

Both are medians, so outliers such as sale days and mistyped amounts do not inflate the forecast.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillflow.functions.columns import all_not_null
from tillflow.functions.money import euros, euros_or_zero
from tillflow.operators.totals import aggregate_daily_cents
from tillflow.workspace import materialize


class ForecastBacktest(NamedTuple):
    """Total absolute errors over the backtest days."""

    model_error: float | None
    same_weekday_error: float | None


def sales_forecast(
    transactions: DataFrame,
    horizon: int = 14,
    level_days: int = 42,
    pattern_weeks: int = 26,
) -> DataFrame:
    """Forecast the ``horizon`` days after the latest date and backtest the last ``horizon`` days.

    The level is estimated from the last ``level_days`` and the seasonality from the last
    ``pattern_weeks``. The backtest is fitted only on earlier data. Besides ``forecast``, its rows
    have the ``actual`` revenue and a seasonal naive baseline, ``same_weekday``, taken from the last
    observed week.
    """
    daily = materialize(
        aggregate_daily_cents(transactions, "category").withColumn(
            "day", unix_date("day")
        )
    )
    [(latest_day,)] = daily.agg(zeroifnull(F.max("day"))).collect()
    origins = (latest_day - horizon, latest_day)
    seasonality = _compute_weekday_seasonality(daily, origins, pattern_weeks)
    calendar = (
        _build_forecast_calendar(daily, origins, horizon, level_days)
        .join(daily, ["category", "day"], "left")
        .join(broadcast(seasonality), ["origin", "weekday"], "left")
        .fillna(1.0, "factor")
        .withColumns({"revenue": euros_or_zero(), "age": col("origin") - col("day")})
    )
    age, revenue = col("age"), col("revenue")
    level = median(when(age >= 0, try_divide(revenue, "factor")))
    last_week_revenue = F.max(when(age.between(0, 6), revenue))
    fitted = calendar.withColumns(
        {
            "level": level.over(Window.partitionBy("category", "origin")),
            "same_weekday": last_week_revenue.over(
                Window.partitionBy("category", "origin", "weekday")
            ),
        }
    )
    return fitted.filter(age < 0).select(
        "category",
        date_from_unix_date("day").alias("day"),
        greatest(col("level") * col("factor"), lit(0.0)).alias("forecast"),
        when(col("day") <= latest_day, revenue).alias("actual"),
        "same_weekday",
    )


def evaluate_forecast(forecast: DataFrame) -> ForecastBacktest:
    """Return the total absolute errors of the forecast and the seasonal naive baseline."""
    errors = (
        F.sum(F.abs(col(name) - col("actual"))) for name in ("forecast", "same_weekday")
    )
    return ForecastBacktest(
        *forecast.filter(all_not_null("actual")).agg(*errors).collect()[0]
    )


def _build_forecast_calendar(
    daily: DataFrame, origins: tuple[int, int], horizon: int, lookback_days: int
) -> DataFrame:
    """Generate the lookback and forecast days for each category and forecast ``origin``."""
    origin = col("origin")
    start = greatest(least("first_day", origin - 6), origin - lookback_days + 1)
    return (
        daily.groupBy("category")
        .agg(F.min("day").alias("first_day"))
        .filter(col("first_day") <= min(origins))
        .withColumn("origin", explode(lit(list(origins))))
        .withColumn("day", explode(sequence(start, origin + horizon)))
        .select("category", origin, "day", _weekday())
    )


def _weekday() -> Column:
    return pmod("day", lit(7)).alias("weekday")


def _compute_weekday_seasonality(
    daily: DataFrame, origins: tuple[int, int], lookback_weeks: int
) -> DataFrame:
    """Return the median ratio of daily revenue to its weekly mean, per origin and weekday."""
    weeks_ago = floor((col("origin") - col("day")) / 7)
    shop_revenue = (
        daily.withColumn("origin", explode(lit(list(origins))))
        .filter(weeks_ago.between(0, lookback_weeks - 1))
        .groupBy("origin", "day")
        .agg(greatest(euros(F.sum("cents")), lit(0.0)).alias("revenue"))
    )
    weekly_mean = avg("revenue").over(Window.partitionBy("origin", weeks_ago))
    return (
        shop_revenue.withColumn("relative", try_divide("revenue", weekly_mean))
        .groupBy("origin", _weekday())
        .agg(median("relative").alias("factor"))
    )
