"""Join and union helpers. Join strategies are chosen from measured table sizes."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillflow.session import get_max_broadcast_bytes, get_parallelism
from tillflow.workspace import materialize

_HOT_KEYS_PER_TASK = 4
_SAMPLES_PER_HOT_KEY = 50
_FIELD_BYTES = 16


def skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized or stored ``lookup_df`` with unique keys.

    The lookup table is broadcast if it fits. Otherwise only its entries for hot keys are broadcast,
    and the remaining, evenly distributed rows use a shuffle join. That path scans ``df`` several
    times, so set ``costly`` to materialize it first if it is expensive to compute. ``how`` must be
    an inner join or any type of left join.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    if costly:
        df = materialize(df)
    hot_keys = broadcast(sample_hot_keys(df, on))
    is_hot = struct(*on) == col("_hot_key")
    hot_lookup_df = broadcast(lookup_df.join(hot_keys, is_hot, "left_semi"))
    broadcast_joined_df = df.join(hot_keys, is_hot, "left_semi").join(
        hot_lookup_df, on, how
    )
    shuffle_joined_df = df.join(hot_keys, is_hot, "left_anti").join(
        lookup_df.hint("merge"), on, how
    )
    return shuffle_joined_df.unionByName(broadcast_joined_df)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the uncompressed size of ``df`` is within the session's broadcast limit."""
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= get_max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. Otherwise, adaptive query execution handles skew."""
    return broadcast(df) if fits_broadcast(df) else df


def concat_columns(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Append the columns of DataFrames with at most one row. An empty DataFrame yields nulls."""
    struct_cols = {
        f"_part_{index}": other_df.select(struct("*")).scalar()
        for index, other_df in enumerate(other_dfs)
    }
    return df.withColumns(struct_cols).select(
        *df.columns, *(f"{name}.*" for name in struct_cols)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
    else:
        return lit(_FIELD_BYTES)
    return zeroifnull(payload_bytes) + _FIELD_BYTES


def sample_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a bounded set of the most frequent sampled keys, including null, as ``_hot_key``."""
    max_hot_keys = _HOT_KEYS_PER_TASK * get_parallelism(df.sparkSession)
    fraction = min(1.0, max_hot_keys * _SAMPLES_PER_HOT_KEY / max(df.count(), 1))
    sample_df = df.select(struct(*on).alias("_hot_key")).sample(fraction, seed=0)
    key_counts = sample_df.groupBy("_hot_key").count()
    return materialize(
        key_counts.orderBy(desc("count")).limit(max_hot_keys).select("_hot_key")
    )
