"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    negative,
    spark_partition_id,
    struct,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this pushes down to the Parquet scan."""
    return all_of(isnotnull(column) for column in columns)


def prevent_inlining(column: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into each downstream use."""
    return explode(array(column))


def single_partition_key() -> Column:
    """Return a window key for data that is known to be small and coalesced into one partition.

    An unpartitioned window would give the same result, but flood the log with performance warnings.
    """
    return spark_partition_id()


def nulls_last(*names: str) -> list[Column]:
    """Build struct fields that sort by ``names`` ascending with nulls last.

    The values keep their field names, so they can be read back from the result of a ``min``.
    """
    return [
        field
        for name in names
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]


def desc_sort_key(measure: str, label: str) -> Column:
    """Build a sort key for ``measure`` descending, then ``label`` ascending, nulls last in both."""
    return struct(
        isnull(measure).alias("no_measure"),
        negative(measure).alias("negated_measure"),
        *nulls_last(label),
    )
