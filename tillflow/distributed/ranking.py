"""Ranks, exact quantiles and rank correlation over tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when, zeroifnull

from tillflow.distributed.joins import skew_aware_lookup_join
from tillflow.distributed.running import total, with_preceding_aggregates
from tillflow.functions.columns import ColumnOrName, desc_sort_key, single_partition_key
from tillflow.workspace import materialize


def top_k(df: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task keeps only its local top ``k``."""
    rank = row_number().over(Window.partitionBy(single_partition_key()).orderBy(*order))
    return df.orderBy(*order).limit(k).coalesce(1).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order: ColumnOrName
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_global_rank(df: DataFrame, measure: str, label: str) -> DataFrame:
    """Rank all rows by ``measure`` descending, then by their unique ``label``, nulls last.

    Adds ``rank``, the ``running_total`` of the measure through that rank, and its ``grand_total``.
    """
    df = materialize(df)
    cumulative_df = with_preceding_aggregates(
        df.withColumn("_order", desc_sort_key(measure, label)),
        keys=[],
        order=["_order"],
        aggregates={"_rows": total(lit(1)), "_measure": total(measure)},
    )
    return cumulative_df.select(
        (zeroifnull("_rows") + 1).alias("rank"),
        *df.columns,
        (zeroifnull("_measure") + zeroifnull(measure)).alias("running_total"),
        df.agg(F.sum(measure)).scalar().alias("grand_total"),
    )


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: dict[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the values at ``ceil(size * percentile / 100)``.

    ``histogram`` must be materialized and have one row per key and ``value``, with its ``count``.
    """
    group_sizes = materialize(
        histogram.groupBy(*keys).agg(F.sum("count").alias("size"))
    )
    cumulative_df = with_preceding_aggregates(
        skew_aware_lookup_join(histogram, group_sizes, keys),
        keys,
        ["value"],
        {"below": total("count")},
    )
    scaled_cumulative_count = (zeroifnull("below") + col("count")) * 100
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(
                when(scaled_cumulative_count >= col("size") * percentile, col("value"))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def with_mean_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the ascending rank of ``value_col`` to a materialized ``df``, averaging tied ranks."""
    histogram = materialize(df.groupBy(value_col).count())
    cumulative_df = with_preceding_aggregates(
        histogram, [], [value_col], {"below": total("count")}
    )
    mean_rank = zeroifnull("below") + (col("count") + 1) / 2
    return skew_aware_lookup_join(
        df,
        materialize(cumulative_df.select(value_col, mean_rank.alias(output_col))),
        [value_col],
    )
