"""Data retention: expire old daily partitions and roll them up into monthly totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tillflow.functions.money import euros, mean_euros
from tillflow.functions.times import utc_month
from tillflow.jobs.archive import require_partitioned_by
from tillflow.operators.totals import merge_incremental_totals, aggregate_sales
from tillflow.schemas import LABEL_FIELDS, TRANSACTION_SCHEMA
from tillflow.sources.archive import scan_archive
from tillflow.sources.files import Location
from tillflow.sources.stored import DailyTable
from tillflow.workspace import materialize

_KEYS = ("month", *LABEL_FIELDS)
_MEASURES = ("transactions", "cents", "amounts", "items")


class RetainedArchive:
    """A day-partitioned archive, as written by compaction, plus a summary of expired partitions.

    Each run moves expired partitions to ``_expired/<batch_id>``, then commits their totals to the
    summary under that batch ID. Until the commit they still count as archived, so each row is in
    exactly one tier no matter where a run fails. Archive readers ignore ``_expired``. A storage
    lifecycle policy may delete the directory of any batch committed to the summary.
    """

    def __init__(self, spark: SparkSession, archive: str, summary: str):
        require_partitioned_by(spark, archive, "day")
        self._spark = spark
        self._archive = Location(spark, archive)
        schema = _aggregate_monthly(self._rows_of([])).schema
        self._summary = DailyTable(spark, summary, _KEYS, schema, col("month"))

    def expire(self, cutoff: date) -> None:
        """Expire partitions before ``cutoff`` into the summary. Rows with a null day are kept."""
        partitions = self._days_before(cutoff)
        pending_batch_ids = self._unsummarised()
        if not partitions and not pending_batch_ids:
            return
        initial_count = self._kept().count()
        batch_id = max([*pending_batch_ids, *self._summary.numbers()], default=-1) + 1
        self._move(partitions, self._archive / f"_expired/{batch_id}")

        batch_totals = materialize(
            _aggregate_monthly(self._rows_of([*pending_batch_ids, batch_id]))
        )
        [(expired_count,)] = batch_totals.agg(
            zeroifnull(F.sum("transactions"))
        ).collect()
        retained_count = scan_archive(self._spark, self._archive.path).count()
        if expired_count + retained_count != initial_count:
            raise RuntimeError(
                f"Of {initial_count} rows, {expired_count} expire and {retained_count} stay"
            )
        existing = self._summary.read(self._summary.days_of(batch_totals))
        self._summary.upsert(
            merge_incremental_totals(existing, batch_totals, _KEYS), batch_id
        )

    def monthly_sales(self) -> DataFrame:
        """Return all-time sales by month, labels and storage ``tier``."""
        summary = self._summary.read().withColumn("tier", lit("summary"))
        recent = _aggregate_monthly(self._kept()).withColumn("tier", lit("archive"))
        return summary.unionByName(recent).select(
            "tier",
            *_KEYS,
            "transactions",
            euros().alias("revenue"),
            mean_euros().alias("montant_moy"),
            col("items").alias("articles_vendus"),
        )

    def _days_before(self, cutoff: date) -> list[str]:
        # The lower bound excludes years from 10000 on, which start with "+". The null partition
        # value starts with "_", which sorts last.
        names = self._archive.names()
        return [name for name in names if "day=-" <= name < f"day={cutoff}"]

    def _move(self, partitions: list[str], target: Location) -> None:
        target.make_folder()
        for partition in partitions:
            (self._archive / partition).rename(target / partition)

    def _unsummarised(self) -> list[int]:
        last_committed_id = max(self._summary.numbers(), default=-1)
        batch_ids = map(int, (self._archive / "_expired").names())
        return [batch_id for batch_id in batch_ids if batch_id > last_committed_id]

    def _kept(self) -> DataFrame:
        archived = scan_archive(self._spark, self._archive.path)
        return archived.unionByName(self._rows_of(self._unsummarised()))

    def _rows_of(self, batch_ids: list[int]) -> DataFrame:
        reader = self._spark.read.schema(TRANSACTION_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(f"{self._archive.path}/_expired/{batch_id}" for batch_id in batch_ids)
        )


def _aggregate_monthly(transactions: DataFrame) -> DataFrame:
    return aggregate_sales(
        transactions.withColumn("month", utc_month()), _KEYS, _MEASURES
    )
