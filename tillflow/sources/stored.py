"""Parquet tables with exactly-once writes, tracked by batch ID.

Each batch is written to a staging directory, then committed by renaming it after its batch ID.
Readers never see a partial batch, and replaying a committed batch after a crash is a no-op.
Like a streaming checkpoint, a table requires atomic renames and supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.session import get_parallelism
from tillflow.sources.archive import NoDataYet
from tillflow.sources.files import Location

_NULL_DAY_SENTINEL = -(2**31)
_CORES_PER_DAY_FILE = 8


class StaleBatchError(ValueError):
    """A batch predates the table's latest commit, e.g. when a new checkpoint reuses a table."""


def claim(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Register a stream's checkpoint as an output's owner; raise if it has another stream's data.

    Batch IDs restart at 0 with each new checkpoint, so its batches would be skipped as replays.
    """
    output_dir = Location(spark, path)
    checkpoint_dir = Location(spark, checkpoint)
    output_marker = output_dir / "_stream"
    checkpoint_marker = checkpoint_dir / "_stream"
    if not checkpoint_marker.exists():
        checkpoint_marker.write_text(uuid.uuid4().hex)
    if (
        output_marker.exists()
        and output_marker.read_text() == checkpoint_marker.read_text()
    ):
        return
    if output_dir.names() and (
        output_marker.exists() or not (checkpoint_dir / "offsets").names()
    ):
        raise StaleBatchError(f"{path} was not written by the stream of {checkpoint}")
    output_marker.write_text(checkpoint_marker.read_text())


class AppendTable:
    """An append-only table whose directory can be read by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._root = Location(spark, path)
        self._root.make_folder()

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return (self._root / f"batch={batch_id}").exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it is a replay of the latest one."""
        if self.has(batch_id + 1):
            raise StaleBatchError(f"{self._root.path} is already past batch {batch_id}")
        if not self.has(batch_id):
            _commit(df, self._root, f"batch={batch_id}")

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return (
            self._spark.read.schema(self._schema).parquet(self._root.path).drop("batch")
        )


class _Folder(NamedTuple):
    number: int
    kind: str

    @classmethod
    def named(cls, name: str) -> "_Folder":
        kind, batch_id = name.split("-")
        return cls(int(batch_id), kind)

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.number}"


class KeyedTable:
    """A merge-on-read table with one current row per key. Only an empty table needs ``schema``.

    An upsert writes only the changed rows, so its cost scales with batch size, not table size.
    After ``fold_after`` upserts, the deltas are compacted into a snapshot to bound read cost.
    A writer deletes only directories it wrote, ``retained`` batches after they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        fold_after: int = 100,
        retained: int = 100,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = _with_batch_field(schema)
        self._fold_after = fold_after
        self._retained = retained
        self._written: list[_Folder] = []

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is stored in the table."""
        return any(
            _Folder.named(name).number == batch_id for name in self._root.names()
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state prior to batch ID ``before``."""
        active = self._live(before)
        df = self._scan(active)
        return (_get_latest_records(df, self.keys) if len(active) > 1 else df).drop(
            "_batch"
        )

    def last_changes(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        latest = self._live()[-1]
        return (
            self._scan([latest]).filter(col("_batch") == latest.number).drop("_batch")
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``updates_df`` must have at most one row per key."""
        active = self._live()
        df = _with_batch_number(updates_df, batch_id)
        if len(active) < self._fold_after:
            self._store(df, _Folder(batch_id, "changes"), active)
        else:
            compacted_df = _get_latest_records(
                df.unionByName(self._scan(active)), self.keys
            )
            self._store(compacted_df, _Folder(batch_id, "snapshot"), active)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table's contents with ``df``."""
        self._store(
            _with_batch_number(df, batch_id),
            _Folder(batch_id, "snapshot"),
            self._live(),
        )

    def _live(self, before: int | None = None) -> list[_Folder]:
        """Return the active directories: the latest snapshot and all subsequent deltas."""
        folders = sorted(map(_Folder.named, self._root.names()))
        folders = [
            folder for folder in folders if before is None or folder.number < before
        ]
        snapshot_indices = [
            i for i, folder in enumerate(folders) if folder.kind == "snapshot"
        ]
        return folders[max(snapshot_indices, default=0) :]

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        return _scan(
            self._spark, self._root, [folder.name for folder in folders], self._schema
        )

    def _store(self, df: DataFrame, folder: _Folder, active: Sequence[_Folder]) -> None:
        if active and _is_replay(df, folder.number, active[-1].number):
            return
        _commit(df, self._root, folder.name)
        self._written.append(folder)
        if len(self._written) > self._retained:
            retained_folders = self._live(before=folder.number - self._retained + 1)
            while retained_folders and self._written[0] < retained_folders[0]:
                (self._root / self._written.pop(0).name).discard()


class DailyTable:
    """A :class:`KeyedTable` partitioned by a nullable ``day`` that must be determined by the keys.

    A batch writes, and periodically compacts, only the affected partitions, and reads can prune by
    day. Each batch directory has a manifest mapping every day to its active directories. Days are
    epoch days. Read-only use does not require ``day``, or ``schema`` once the table has rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        day: Column | None = None,
        fold_after: int = 16,
        retained: int = 100,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = _with_batch_field(schema)
        self._day = (
            None if day is None else coalesce(unix_date(day), lit(_NULL_DAY_SENTINEL))
        )
        self._fold_after = fold_after
        self._retained = retained
        self._written: set[int] = set()

    def numbers(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        return sorted(map(int, self._root.names()))

    def days(self) -> list[int]:
        """Return the days that contain rows, in ascending order."""
        return sorted(self._index())

    def days_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition days of ``df``. Low cardinality keeps the collect small."""
        return [day for (day,) in df.select(self._day).distinct().collect()]

    def read(
        self, days: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``days`` (all by default), optionally as they were prior to batch ID ``before``."""
        manifest = self._index(before)
        partitions = (
            manifest.values()
            if days is None
            else [manifest[day] for day in {*days} & manifest.keys()]
        )
        df = self._scan(
            [dirs[0] for dirs in partitions if len(dirs) == 1], like=manifest
        )
        if dirs_to_merge := [
            path for dirs in partitions if len(dirs) > 1 for path in dirs
        ]:
            df = df.unionByName(
                _get_latest_records(self._scan(dirs_to_merge, like=manifest), self.keys)
            )
        return df.drop("_batch")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``updates_df`` must have at most one row per key."""
        if (batch_ids := self.numbers()) and _is_replay(
            updates_df, batch_id, batch_ids[-1]
        ):
            return
        manifest, staging_dir = self._index(), f"_drafts/{uuid.uuid4().hex}"
        updated_days = self._write(
            _with_batch_number(updates_df, batch_id), f"{staging_dir}/changes"
        )
        days_to_compact = [
            day
            for day in updated_days
            if len(manifest.get(day, ())) >= self._fold_after
        ]
        dirs_to_compact = [
            path
            for day in days_to_compact
            for path in (*manifest[day], f"{staging_dir}/changes/on={day}")
        ]
        if dirs_to_compact:
            self._write(
                _get_latest_records(
                    self._scan(dirs_to_compact, like=manifest), self.keys
                ),
                f"{staging_dir}/snapshot",
            )
        manifest |= {
            day: [*manifest.get(day, ()), f"{batch_id}/changes/on={day}"]
            for day in updated_days
        }
        manifest |= {day: [f"{batch_id}/snapshot/on={day}"] for day in days_to_compact}
        (self._root / f"{staging_dir}/_days.json").write_text(json.dumps(manifest))
        (self._root / staging_dir).rename(self._root / str(batch_id))
        self._written.add(batch_id)
        self._discard_superseded(before=batch_id - self._retained + 1)

    def _index(self, before: int | None = None) -> dict[int, list[str]]:
        batch_ids = [
            batch_id
            for batch_id in self.numbers()
            if before is None or batch_id < before
        ]
        manifest_json = (
            (self._root / f"{batch_ids[-1]}/_days.json").read_text()
            if batch_ids
            else "{}"
        )
        return {int(day): dirs for day, dirs in json.loads(manifest_json).items()}

    def _scan(self, dirs: Sequence[str], like: dict[int, list[str]]) -> DataFrame:
        if self._schema is None:
            sample_dirs = next(iter(like.values()), [])
            self._schema = _scan(self._spark, self._root, sample_dirs, None).schema
        return _scan(self._spark, self._root, dirs, self._schema)

    def _write(self, df: DataFrame, subdir: str) -> list[int]:
        """Write ``df`` partitioned by day, with a few files per partition, and return the days."""
        files_per_day = max(
            self._spark.sparkContext.defaultParallelism // _CORES_PER_DAY_FILE, 1
        )
        file_bucket = pmod(xxhash64(*self.keys), lit(files_per_day))
        partitioned_df = df.withColumn("on", self._day).repartition(
            get_parallelism(self._spark), "on", file_bucket
        )
        partitioned_df.write.partitionBy("on").parquet((self._root / subdir).path)
        return [int(name.removeprefix("on=")) for name in (self._root / subdir).names()]

    def _discard_superseded(self, before: int) -> None:
        if expired_ids := {
            batch_id for batch_id in self._written if batch_id < before - 1
        }:
            partitions = self._index(before).values()
            for batch_id in expired_ids - {
                int(path.split("/")[0]) for dirs in partitions for path in dirs
            }:
                (self._root / str(batch_id)).discard()
                self._written.remove(batch_id)


def _with_batch_field(schema: StructType | None) -> StructType | None:
    return schema and StructType([*schema, StructField("_batch", LongType())])


def _scan(
    spark: SparkSession,
    table_dir: Location,
    subdirs: Sequence[str],
    schema: StructType | None,
) -> DataFrame:
    if not subdirs and not schema:
        raise NoDataYet(f"Nothing has been stored in {table_dir.path} yet")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(f"{table_dir.path}/{subdir}" for subdir in subdirs))


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        raise ValueError("This table takes upserts, so its keys must be given")
    recency_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("_batch")))
    return df.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age")


def _is_replay(df: DataFrame, batch_id: int, latest_batch_id: int) -> bool:
    if batch_id < latest_batch_id:
        raise StaleBatchError(
            f"Batch {batch_id} comes after batch {latest_batch_id} was stored"
        )
    if batch_id == latest_batch_id:
        # Force evaluation: a stateful query commits its state only if the whole batch is computed.
        df.write.format("noop").mode("append").save()
    return batch_id == latest_batch_id


def _with_batch_number(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch", lit(batch_id).cast("long"))


def _commit(df: DataFrame, table_dir: Location, subdir: str) -> None:
    staging_dir = table_dir.new_draft()
    df.write.parquet(staging_dir.path)
    staging_dir.rename(table_dir / subdir)
