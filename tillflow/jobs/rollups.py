"""Small pre-aggregated tables that serve recurring queries without rescanning the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.functions.money import euros
from tillflow.functions.times import utc_day
from tillflow.operators.sketches import active_users, build_daily_user_sketches
from tillflow.operators.totals import merge_incremental_totals, aggregate_sales
from tillflow.sources.stored import AppendTable, DailyTable
from tillflow.workspace import materialize


class DailyRollup:
    """Sales per day, city and category, maintained from batches with increasing IDs."""

    _KEYS = ("day", "city", "category")
    _MEASURES = ("transactions", "cents", "items")
    _SCHEMA = (
        "day date, city string, category string, "
        "transactions bigint, cents decimal(28,0), items bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(self._SCHEMA)
        self._table = DailyTable(spark, path, self._KEYS, schema, col("day"))

    def merge(self, transactions: DataFrame, batch_id: int) -> None:
        """Merge a batch unless it was already applied. Only affected days are read and written."""
        if batch_id in self._table.numbers():
            return
        with_day = transactions.withColumn("day", utc_day())
        batch_totals = materialize(
            aggregate_sales(with_day, self._KEYS, self._MEASURES)
        )
        existing = self._table.read(self._table.days_of(batch_totals))
        self._table.upsert(
            merge_incremental_totals(existing, batch_totals, self._KEYS), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current rollup."""
        return self._table.read().select(
            *self._KEYS,
            "transactions",
            euros().alias("revenue"),
            col("items").alias("articles_vendus"),
        )


class BuyerSketches:
    """Daily distinct-buyer sketches per category, maintained from batches with increasing IDs.

    Sketches are mergeable, so late-arriving rows just append another sketch for their day.
    """

    _SCHEMA = "category string, day date, transactions bigint, buyers binary"

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, self._SCHEMA)

    def merge(self, transactions: DataFrame, batch_id: int) -> None:
        """Append the sketches for a batch unless it was already applied."""
        if not self._table.has(batch_id):
            self._table.append(build_daily_user_sketches(transactions), batch_id)

    def read(self) -> DataFrame:
        """Return estimated distinct buyers for the day, week and 30 days up to each stored day."""
        return active_users(self._table.read())
