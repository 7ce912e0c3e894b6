"""Replay a stored table as an ordered stream, for backfills and recovery testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.files import Location
from tillflow.workspace import generate_unique_path

# A batch may be written by only a few tasks. Small row groups let all tasks read it in parallel.
_SPLIT_BYTES = 8 * 2**20


def assign_batch_number(
    rows: DataFrame, position: Column, instalments: int | Sequence[int]
) -> Column:
    """Return a zero-based batch number for each row, by range of the integer ``position``.

    ``instalments`` is either the number of roughly equal batches or the inclusive upper bounds of
    all but the last batch. Equal positions share a batch, and null positions go in batch 0.
    """
    boundaries = instalments
    if isinstance(instalments, int):
        quantiles = [i / instalments for i in range(1, instalments)]
        boundaries = rows.select(position.alias("position")).approxQuantile(
            "position", quantiles, 0.01
        )
    return sum(
        (when(position > int(bound), 1).otherwise(0) for bound in boundaries), lit(0)
    )


class Replay:
    """Replays ``rows`` through ``stream`` in the micro-batches defined by ``instalments``.

    The rows are copied once, without a shuffle. Each batch is then published atomically by renaming
    its directory, so the stream never sees a partial batch.
    """

    def __init__(
        self, rows: DataFrame, position: Column, instalments: int | Sequence[int]
    ):
        spark = rows.sparkSession
        replay_dir = Location(spark, generate_unique_path(spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._delivered = replay_dir / "delivered"
        batched_df = rows.withColumn(
            "instalment", assign_batch_number(rows, position, instalments)
        )
        writer = batched_df.write.partitionBy("instalment").option(
            "parquet.block.size", _SPLIT_BYTES
        )
        writer.parquet(self._waiting.path)
        self._pending = sorted(
            int(name.split("=")[1]) for name in self._waiting.names()
        )
        self._delivered.make_folder()
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._delivered.path)

    def deliver(self) -> bool:
        """Publish the next batch to the stream. Return False if there was none to publish."""
        if not self._pending:
            return False
        batch_id = self._pending.pop(0)
        (self._waiting / f"instalment={batch_id}").rename(
            self._delivered / str(batch_id)
        )
        return True

    def feed(
        self, query: StreamingQuery, after_each: Callable[[], None] = lambda: None
    ) -> None:
        """Process the remaining batches one at a time with a running query, then stop it."""
        try:
            while self.deliver():
                # The first call may return based on a file listing taken just before the rename.
                query.processAllAvailable()
                query.processAllAvailable()
                after_each()
        finally:
            query.stop()
