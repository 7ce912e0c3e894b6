"""Exact sums and sums of squares of cents, for standard deviation thresholds.

In floating point, one extreme amount in a running sum destroys the precision of all later
variances, and identical amounts can show nonzero variance. Cents are therefore split into
``high * BASE + low``, and the products of the two parts are summed as integers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, try_divide, when

from tillflow.functions.columns import ColumnOrName, as_column

BASE = 10**9
_NARROW_DECIMAL = "decimal(18,0)"
_WIDE_DECIMAL = "decimal(38,0)"


def moment_terms(cents: ColumnOrName, sign: Column | int = 1) -> dict[str, Column]:
    """Return an amount's contribution to each moment sum. A ``sign`` of -1 subtracts it."""
    cents = as_column(cents)
    high = call_function("div", cents, lit(BASE))
    low = cents % BASE
    return {
        "n": lit(sign),
        "high": high * sign,
        "low": low * sign,
        "high_high": (high * high * sign).cast(_NARROW_DECIMAL),
        "high_low": (high * low * sign).cast(_NARROW_DECIMAL),
        "low_low": (low * low * sign).cast(_NARROW_DECIMAL),
    }


def mean_cents() -> Column:
    """Compute the floating-point mean from the moment sums."""
    return try_divide(col("high") * float(BASE) + col("low"), "n")


def mean_square_cents() -> Column:
    """Compute the floating-point mean of squares from the moment sums."""
    high_order_terms = col("high_high") * float(BASE) + col("high_low") * 2.0
    return try_divide(high_order_terms * BASE + col("low_low"), "n")


def scaled_excess(cents: ColumnOrName) -> Column:
    """Compute ``n * (cents - mean)`` from the moment sums."""
    total = col("high").cast(_WIDE_DECIMAL) * BASE + col("low")
    return (col("n").cast(_WIDE_DECIMAL) * as_column(cents) - total).cast("double")


def scaled_variance() -> Column:
    """Compute ``n**2`` times the population variance from the moment sums.

    The result is exactly zero if all values are equal.
    """

    def scaled_covariance(left: str, right: str) -> Column:
        return col("n") * col(f"{left}_{right}") - col(left).cast(_WIDE_DECIMAL) * col(
            right
        )

    high = scaled_covariance("high", "high")
    low = scaled_covariance("low", "low")
    cross_term = scaled_covariance("high", "low")
    # A value that would overflow a decimal is too large for the lower-order terms to cancel it.
    approximate = (high.cast("double") * BASE + cross_term * 2) * BASE + low
    exact = (high * BASE + cross_term * 2) * BASE + low
    return when(high < 1e18, exact.cast("double")).otherwise(approximate)
