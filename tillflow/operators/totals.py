"""Additive sales measures shared by all reports, dashboards and streams.

============  ==========================================
transactions  row count
identified    count of rows with a transaction ID
amounts       count of rows with a valid amount
cents         exact sum of amounts, null if none
min_cents     minimum amount
max_cents     maximum amount
quantities    count of rows with a quantity
items         sum of quantities, null if none
============  ==========================================
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tillflow.functions.columns import ColumnOrName, all_not_null
from tillflow.functions.money import TOTAL_CENTS_TYPE, sum_cents, to_cents
from tillflow.functions.times import utc_day
from tillflow.schemas import LABEL_FIELDS

_ROW_AGGREGATORS = {
    "transactions": lambda: F.count("*"),
    "identified": lambda: F.count("transaction_id"),
    "amounts": lambda: F.count("cents"),
    "cents": sum_cents,
    "min_cents": lambda: F.min("cents"),
    "max_cents": lambda: F.max("cents"),
    "quantities": lambda: F.count("quantity"),
    "items": lambda: F.sum("quantity"),
}
_MERGE_AGGREGATORS = {
    "cents": lambda cents: F.sum(cents).cast(TOTAL_CENTS_TYPE),
    "min_cents": F.min,
    "max_cents": F.max,
    "items": F.sum,
}
MEASURES = tuple(_ROW_AGGREGATORS)


def aggregate_sales(
    sales: DataFrame,
    keys: Sequence[ColumnOrName] = (),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate the given ``measures``, grouped by ``keys``.

    ``sales`` can be raw transactions or the output of this function at a finer grain, so a job can
    scan the archive once and roll up all its tables from the totals.
    """
    if "transactions" in sales.columns:
        return sales.groupBy(*keys).agg(*map(_merge_measure, measures))
    aggregates = (_ROW_AGGREGATORS[name]().alias(name) for name in measures)
    return sales.withColumn("cents", to_cents()).groupBy(*keys).agg(*aggregates)


def aggregate_by_label(sales: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Aggregate all measures by ``dimension`` and ``label``, giving three breakdowns in one scan.

    ``sales`` may already be aggregated by label. Previous label totals passed as ``earlier`` are
    merged in the same shuffle.
    """
    keys = ["dimension", "label"]
    is_aggregated = "dimension" in sales.columns
    if not is_aggregated:
        sales = aggregate_sales(sales, LABEL_FIELDS).unpivot(
            list(MEASURES), list(LABEL_FIELDS), *keys
        )
    if earlier is not None:
        # Keep `earlier` on the left: a union is planned by the left DataFrame's session, and a
        # stateful stream's session cannot coalesce small partitions.
        return aggregate_sales(earlier.unionByName(sales), keys)
    return sales if is_aggregated else aggregate_sales(sales, keys)


def overall(measure: str) -> Column:
    """Aggregate a measure across all sales from the output of :func:`aggregate_by_label`."""
    return _merge_measure(
        measure, when(col("dimension") == LABEL_FIELDS[0], col(measure))
    )


def merge_incremental_totals(
    stored_totals: DataFrame, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge incremental totals with the stored totals and return only the affected groups."""
    measures = [name for name in increment.columns if name not in keys]
    combined = increment.withColumn("_new", lit(True)).unionByName(
        stored_totals, allowMissingColumns=True
    )
    merged = combined.groupBy(*keys).agg(
        F.max("_new").alias("_new"), *map(_merge_measure, measures)
    )
    return merged.filter("_new").drop("_new")


def aggregate_daily_cents(transactions: DataFrame, *label_cols: str) -> DataFrame:
    """Sum revenue in ``cents`` by UTC ``day`` and non-null labels. Groups with no amounts get 0."""
    valid_transactions = transactions.filter(all_not_null("timestamp", *label_cols))
    totals = aggregate_sales(
        valid_transactions, [*label_cols, utc_day().alias("day")], ["cents"]
    )
    return totals.withColumn("cents", zeroifnull("cents"))


def _merge_measure(measure: str, values: Column | None = None) -> Column:
    merge_fn = _MERGE_AGGREGATORS.get(measure, lambda count: zeroifnull(F.sum(count)))
    return merge_fn(measure if values is None else values).alias(measure)
