"""UTC date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from tillflow.functions.columns import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(time: ColumnOrName, interval: timedelta) -> Column:
    """Return the epoch-based bucket index of ``time``. ``interval`` must be whole seconds."""
    return floor(unix_seconds(time) / interval.total_seconds())


def utc_day(time: ColumnOrName = "timestamp") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_month(time: ColumnOrName = "timestamp") -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(time), "month")


def utc_hour(time: ColumnOrName = "timestamp") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(time, HOUR), lit(24)).cast("int")


def hour_start(time: ColumnOrName = "timestamp") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(time, HOUR) * 3600)


def calendar_periods(day: ColumnOrName = "day") -> Column:
    """Return an array of ``(grain, period_start)`` for the day, Monday-based week and month."""
    starts = {
        "day": as_column(day),
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    return array(
        *(
            struct(lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in starts.items()
        )
    )


def next_period_start(grain: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the first day of the period after the one beginning on ``start``."""
    grain = as_column(grain)
    return (
        when(grain == "day", date_add(start, 1))
        .when(grain == "week", date_add(start, 7))
        .otherwise(add_months(start, 1))
    )
