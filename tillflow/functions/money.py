"""Exact money arithmetic.

Amounts are stored as doubles, whose sum depends on row order. All analyses therefore aggregate
integer cents and convert to euros at the end, so results are reproducible on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    rint,
    shiftright,
    try_divide,
    when,
)

from tillflow.functions.columns import ColumnOrName, as_column

TOTAL_CENTS_TYPE = "decimal(28,0)"
_MONEY_TYPE = "decimal(18,2)"
_LOW_BITS = 20


def _has_whole_cents(amount: Column) -> Column:
    """Check for a whole number of cents, the common case that can skip the slow decimal cast."""
    return (F.abs(amount) < 1e13) & (rint(amount * 100) / 100 == amount)


def to_cents(amount: ColumnOrName = "amount") -> Column:
    """Convert euros to integer cents, rounding half away from zero.

    Return null for NaN, infinities and magnitudes of 1e16 or more.
    """
    amount = as_column(amount)
    return when(_has_whole_cents(amount), rint(amount * 100).cast("long")).otherwise(
        (amount.try_cast(_MONEY_TYPE) * 100).cast("long")
    )


def round_money(amount: ColumnOrName = "amount") -> Column:
    """Round a euro amount with the same rounding and null handling as :func:`to_cents`."""
    amount = as_column(amount)
    return when(_has_whole_cents(amount), amount + 0.0).otherwise(
        amount.try_cast(_MONEY_TYPE).cast("double")
    )


def sum_cents(cents: ColumnOrName = "cents") -> Column:
    """Aggregate cents into an exact decimal sum, or null if there are no values.

    A single 64-bit sum could overflow, and a wide decimal sum allocates for every row. Summing the
    high and low bits separately avoids both.
    """
    cents = as_column(cents)
    high = F.sum(shiftright(cents, _LOW_BITS))
    low = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return (high.cast("decimal(19,0)") * 2**_LOW_BITS + low).cast(TOTAL_CENTS_TYPE)


def euros(cents: ColumnOrName = "cents") -> Column:
    """Convert cents to euros."""
    return as_column(cents).cast("double") / 100


def euros_or_zero(cents: ColumnOrName = "cents") -> Column:
    """Convert cents to euros, replacing null (such as an empty sum) with 0."""
    return coalesce(euros(cents), lit(0.0))


def mean_euros(
    cents: ColumnOrName = "cents", count: ColumnOrName = "amounts"
) -> Column:
    """Compute the unrounded mean in euros of ``count`` amounts that sum to ``cents``."""
    return try_divide(as_column(cents).cast("double"), as_column(count) * 100)


def rounded_mean_euros(
    cents: ColumnOrName = "cents", count: ColumnOrName = "amounts"
) -> Column:
    """Compute the mean in euros to the nearest cent, rounding half away from zero.

    Integer division keeps the rounding of ties exact.
    """
    cents, count = as_column(cents), as_column(count)
    rounding_offset = when(cents < 0, -count).otherwise(count)
    return euros(
        when(count > 0, call_function("div", cents * 2 + rounding_offset, count * 2))
    )


def exceeds_threshold(amount: ColumnOrName, threshold: Column | float) -> Column:
    """Check ``amount > threshold`` without rounding. Excludes NaN, which Spark treats as largest."""
    return (as_column(amount) > threshold) & ~isnan(amount)
