"""Skew-aware running aggregates that avoid sending all rows of a key to one task.

A window sorts each key in a single task, which stalls when one account or topic partition holds
a large share of the data. This module samples for hot keys and range-partitions their rows into
slices of similar size. The window runs within each slice and is merged with the aggregate of the
key's preceding slices. Ranks, as-of joins, lag and rolling sums are all built on this.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillflow.functions.columns import (
    ColumnOrName,
    prevent_inlining,
    single_partition_key,
)
from tillflow.session import get_parallelism, get_max_task_rows
from tillflow.workspace import materialize

# Slices are hash-partitioned across tasks, so many per task are needed to balance the load.
_SLICES_PER_TASK = 16
_MAX_SLICES = 2**15
_SAMPLES_PER_SLICE = 12


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value`` and a function that merges two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def greatest(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, F.max, F.greatest)


def least(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, F.least)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    ties: bool = False,
) -> DataFrame:
    """Add aggregates over the strictly preceding rows of the same key, or null if there are none.

    Keys must not be null, and ``order`` must be unique within a key. With ``ties``, ``order`` is
    instead one integer column that may repeat, and tied rows are excluded from each other's frames.
    ``df`` is scanned several times, so it should be a table scan or materialized.
    """
    row_count = df.count()
    if row_count <= get_max_task_rows(df.sparkSession):
        window_input_df = df if keys else df.coalesce(1)
        return _with_window_aggregates(
            window_input_df, keys or [single_partition_key()], order, aggregates, ties
        )

    num_slices = min(_SLICES_PER_TASK * get_parallelism(df.sparkSession), _MAX_SLICES)
    sort_key = struct(*keys, *order)
    boundaries = _sample_boundaries(
        df.select(sort_key.alias("cut")), row_count, num_slices
    )
    is_hot = lit(True)
    if keys:
        hot_hashes = _hot_key_hashes(boundaries, keys)
        if not hot_hashes:
            return _with_window_aggregates(df, keys, order, aggregates, ties)
        is_hot = xxhash64(*keys).isin(hot_hashes)
    sliced_df = _with_slice_id(
        df, when(is_hot, sort_key), boundaries.scalar(), num_slices
    )

    # Rows tied on a boundary are independent of each other, so they can be salted across tasks.
    salt_cols = [when(col("_slice") % 2 == 1, spark_partition_id())] if ties else []
    partial_df = _with_window_aggregates(
        sliced_df, [*keys, "_slice", *salt_cols], order, aggregates, ties
    )
    prefixes_df = _compute_slice_prefixes(sliced_df.filter(is_hot), keys, aggregates)
    merged_cols = {
        name: agg.merge(col(name), col("_carried")[name])
        for name, agg in aggregates.items()
    }
    joined_df = partial_df.join(broadcast(prefixes_df), [*keys, "_slice"], "left")
    return joined_df.withColumns(merged_cols).select(*df.columns, *aggregates)


def _with_window_aggregates(
    df: DataFrame,
    partition_cols: Sequence[ColumnOrName],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    ties: bool,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    frame_between = window.rangeBetween if ties else window.rowsBetween
    preceding_window = frame_between(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


def _sample_boundaries(
    sort_keys_df: DataFrame, row_count: int, num_slices: int
) -> DataFrame:
    """Return one row with a sorted array of fewer than ``num_slices`` range boundaries.

    Boundaries are evenly spaced through a sample. They affect only slice balance, not the result.
    """
    sample_df = sort_keys_df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    sorted_sample_df = sample_df.agg(sort_array(collect_list("cut")).alias("sampled"))
    step = floor(size("sampled") / num_slices) + 1
    boundaries = F.filter("sampled", lambda _, index: (index + 1) % step == 0)
    return materialize(sorted_sample_df.select(boundaries.alias("cuts")))


def _hot_key_hashes(boundaries: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys whose boundary counts imply over a quarter of one task's rows."""
    boundary_counts = Counter(
        boundaries.select(inline("cuts")).select(xxhash64(*keys)).collect()
    )
    return [
        key_hash
        for (key_hash,), count in boundary_counts.items()
        if count > _SLICES_PER_TASK / 4
    ]


def _with_slice_id(
    df: DataFrame, sort_key: Column, boundaries: Column, num_slices: int
) -> DataFrame:
    """Assign slice IDs by binary search: even between boundaries, odd exactly on a boundary.

    Rows of non-hot keys have a null sort key and all go to slice 0.
    """
    lower_bound = col("_below")
    sort_key_col = col("_position")
    df = df.withColumns({"_below": lit(0), "_position": sort_key})
    for bit in reversed(range((num_slices - 1).bit_length())):
        above_boundary = sort_key_col > get(boundaries, lower_bound + (2**bit - 1))
        df = df.withColumn(
            "_below",
            prevent_inlining(lower_bound + when(above_boundary, 2**bit).otherwise(0)),
        )
    on_boundary = when(sort_key_col == get(boundaries, lower_bound), 1).otherwise(0)
    return df.withColumn("_slice", lower_bound * 2 + on_boundary).drop(
        "_below", "_position"
    )


def _compute_slice_prefixes(
    hot_df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the slices preceding each hot-key slice, giving at most three rows per boundary."""
    slice_totals = hot_df.groupBy(*keys, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        agg.aggregate(name).over(preceding_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return slice_totals.select(*keys, "_slice", struct(*prefix_cols).alias("_carried"))
