"""Type 2 slowly changing dimension (SCD) that tracks each customer's segment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when, zeroifnull
from pyspark.sql.types import StructType

from tillflow.distributed.joins import broadcast_if_small
from tillflow.distributed.running import greatest, total, with_preceding_aggregates
from tillflow.functions.columns import nulls_last, all_not_null
from tillflow.sources.stored import KeyedTable
from tillflow.workspace import materialize

_ENTRY_KEYS = ("user_id", "valid_from")
_SCHEMA = "user_id string, valid_from timestamp, segment string, version int, valid_to timestamp"


class CustomerDimension:
    """Segment validity periods, maintained from change log batches with increasing IDs.

    Entries may arrive out of order. An entry that repeats the user's segment starts no new period,
    but is still stored with a null version: a late-arriving earlier entry could make it a change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _ENTRY_KEYS, StructType.fromDDL(_SCHEMA))

    def merge(self, entries: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it was already applied. Only users in the batch are recomputed.

        For entries with the same user and timestamp, keep the smallest segment, nulls last.
        """
        if self._table.has(batch_id):
            return
        entries = entries.filter(all_not_null(*_ENTRY_KEYS)).select(
            *_ENTRY_KEYS, "segment"
        )
        affected_users = broadcast_if_small(
            materialize(entries.select("user_id").distinct())
        )
        existing = (
            self._table.read()
            .join(affected_users, "user_id", "left_semi")
            .select(entries.columns)
        )
        min_segment = F.min(struct(*nulls_last("segment")))["segment"].alias("segment")
        deduplicated = materialize(
            entries.union(existing).groupBy(*_ENTRY_KEYS).agg(min_segment)
        )
        self._table.upsert(_with_validity_periods(deduplicated), batch_id)

    def read(self) -> DataFrame:
        """Return each user's validity periods, versioned from 1.

        ``valid_to`` is exclusive, and null for the current version.
        """
        periods = self._table.read().filter(all_not_null("version"))
        is_current = isnull("valid_to").alias("is_current")
        return periods.select(
            "user_id", "version", "segment", "valid_from", "valid_to", is_current
        )


def _with_validity_periods(entries: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to`` to the entries that change a user's segment."""
    window_keys = ["user_id"], ["valid_from"]
    latest = greatest(struct("valid_from", "segment"))
    is_change = isnull("previous") | ~col("previous.segment").eqNullSafe(col("segment"))
    with_previous = with_preceding_aggregates(
        entries, *window_keys, {"previous": latest}
    )
    flagged = materialize(with_previous.withColumn("opens", is_change))
    with_change_count = with_preceding_aggregates(
        flagged, *window_keys, {"opened": total(col("opens").cast("int"))}
    )
    version = when(col("opens"), zeroifnull("opened") + 1).cast("int").alias("version")
    versioned = materialize(with_change_count.select(*entries.columns, version))
    period_ends = versioned.filter(col("version") > 1).select(
        "user_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    periods = versioned.filter(all_not_null("version")).join(
        period_ends, ["user_id", "version"], "left"
    )
    return periods.unionByName(
        versioned.filter(isnull("version")), allowMissingColumns=True
    )
