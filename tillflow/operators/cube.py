"""Sales cube over month, city, category and payment method.

A plain ``cube`` would expand every transaction sixteen times. Instead, transactions are
pre-aggregated into base cells, one per combination of dimension values, and only those are expanded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tillflow.distributed.joins import (
    fits_broadcast,
    sample_hot_keys,
    skew_aware_lookup_join,
)
from tillflow.functions.columns import all_not_null
from tillflow.functions.money import euros
from tillflow.functions.times import utc_month
from tillflow.operators.totals import aggregate_sales
from tillflow.schemas import LABEL_FIELDS
from tillflow.workspace import materialize

_DIMENSIONS = ("month", *LABEL_FIELDS)
_SUBTOTAL_KEYS = ("rolled_up", *_DIMENSIONS)
_MEASURES = ("transactions", "cents")


def sales_cube(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count, exact distinct user count and revenue of each subtotal.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, using 8, 4, 2 and 1 in dimension order.
    """
    sales = transactions.withColumn("month", utc_month())
    cells = materialize(aggregate_sales(sales, _DIMENSIONS, _MEASURES))
    subtotals = inline(array(*map(_subtotal_key, range(2 ** len(_DIMENSIONS)))))
    purchases = sales.filter(all_not_null("user_id")).select("user_id", *_DIMENSIONS)
    user_counts = _count_distinct_users(purchases, cells, subtotals)
    return (
        cells.select(subtotals, *_MEASURES)
        .unionByName(user_counts, allowMissingColumns=True)
        .groupBy(*_SUBTOTAL_KEYS)
        .agg(
            F.sum("transactions").alias("transactions"),
            zeroifnull(F.sum("users")).alias("users"),
            euros(F.sum("cents")).alias("revenue"),
        )
    )


def _subtotal_key(rolled_up: int) -> Column:
    bits = format(rolled_up, f"0{len(_DIMENSIONS)}b")
    values = (
        lit(None).alias(name) if bit == "1" else name
        for name, bit in zip(_DIMENSIONS, bits)
    )
    return struct(lit(rolled_up).alias("rolled_up"), *values)


def _count_distinct_users(
    purchases: DataFrame, cells: DataFrame, subtotals: Column
) -> DataFrame:
    """Return partial counts that sum to each subtotal's distinct user count.

    Most users are counted from their set of cells, which takes one shuffle. Hot-key users are
    expanded row by row instead, as are all users if the cell lookup is too large to broadcast.
    """
    cell_key = struct(*_DIMENSIONS).alias("cell")
    cells_with_id = cells.withColumn("number", monotonically_increasing_id())
    cell_subtotals = cells_with_id.select("number", subtotals).withColumn(
        "subtotal", struct(*_SUBTOTAL_KEYS)
    )
    subtotal_id = F.min(col("number") * 2 ** len(_DIMENSIONS) + col("rolled_up"))
    subtotal_lookup = materialize(
        cell_subtotals.groupBy("subtotal").agg(subtotal_id.alias("code"))
    )
    by_cell = skew_aware_lookup_join(
        cell_subtotals, subtotal_lookup, ["subtotal"]
    ).groupBy("number")
    subtotal_ids_by_cell = materialize(by_cell.agg(collect_list("code").alias("codes")))
    if not fits_broadcast(subtotal_ids_by_cell):
        return _count_users_by_expansion(purchases, subtotals)

    hot_users = broadcast(
        sample_hot_keys(purchases, ["user_id"]).select("_hot_key.user_id")
    )
    non_hot_purchases = purchases.join(hot_users, "user_id", "left_anti").select(
        "user_id", cell_key
    )
    non_hot_counts = (
        skew_aware_lookup_join(
            non_hot_purchases, cells_with_id.select(cell_key, "number"), ["cell"]
        )
        .groupBy("user_id")
        .agg(collect_set("number").alias("numbers"))
        .select("user_id", explode("numbers").alias("number"))
        .join(broadcast(subtotal_ids_by_cell), "number")
        .groupBy("user_id")
        .agg(array_distinct(flatten(collect_list("codes"))).alias("codes"))
        .select(explode("codes").alias("code"))
        .groupBy("code")
        .agg(count("*").alias("users"))
    )
    hot_counts = _count_users_by_expansion(
        purchases.join(hot_users, "user_id", "left_semi"), subtotals
    )
    return (
        subtotal_lookup.join(non_hot_counts, "code")
        .select("subtotal.*", "users")
        .unionByName(hot_counts)
    )


def _count_users_by_expansion(purchases: DataFrame, subtotals: Column) -> DataFrame:
    expanded = purchases.distinct().select("user_id", subtotals)
    return expanded.groupBy(*_SUBTOTAL_KEYS).agg(
        count_distinct("user_id").alias("users")
    )
