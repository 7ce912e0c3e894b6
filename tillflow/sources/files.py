"""File operations on the Hadoop FileSystem API, supporting any path that Spark can read."""

import copy
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_WRITE_BUFFER_BYTES = 2**20


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._parse = self._hadoop.Path
        self._path = self._parse(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._parse(child.path)
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"Could not create {self.path}")

    def new_draft(self) -> "Location":
        """Return a unique staging path inside this directory, hidden from readers."""
        return self / f"_drafts/{uuid.uuid4().hex}"

    def rename(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete recursively. Use only on directories the caller created during this run."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a UTF-8 file atomically. Readers see the old version until the write completes."""
        self.replace_by(self.draft_text([text]))

    def draft_text(self, chunks: Iterable[str]) -> "Location":
        """Stream UTF-8 text of any length to a hidden staging file next to this one."""
        staging_file = self / f"../.{uuid.uuid4().hex}.draft"
        stream = self._system.create(staging_file._path, False)
        buffer = bytearray()
        try:
            for chunk in chunks:
                buffer += chunk.encode()
                if len(buffer) >= _WRITE_BUFFER_BYTES:
                    stream.write(buffer)
                    buffer.clear()
            stream.write(buffer)
        finally:
            stream.close()
        return staging_file

    def replace_by(self, staging_file: "Location") -> None:
        """Atomically replace this file with ``staging_file``."""
        if not self.exists():
            staging_file.rename(self)
            return
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        uri = self._system.getUri()
        hadoop_conf = self._system.getConf()
        file_context = self._hadoop.FileContext.getFileContext(uri, hadoop_conf)
        file_context.rename(staging_file._path, self._path, options)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path to write and validate, then move its subdirectories into ``target``.

    If the block raises, the target is unchanged. Otherwise a single rename marks the staged data as
    pending, so the next run can complete an interrupted swap. Replaced subdirectories are kept
    under ``_replaced``, hidden from readers, so a bad run can be rolled back.
    """
    finish_swaps(spark, target)
    target_dir = Location(spark, target)
    staging_dir = target_dir.new_draft()
    yield staging_dir.path
    if staging_dir.exists():
        pending_dir = target_dir / f"_pending/{uuid.uuid4().hex}"
        (target_dir / "_pending").make_folder()
        staging_dir.rename(pending_dir)
        finish_swaps(spark, target)
        pending_dir.discard()


def list_pending_swaps(spark: SparkSession, target: str) -> list[tuple[str, str]]:
    """Return ``(swap_id, name)`` for each validated subdirectory not yet moved into ``target``."""
    pending = Location(spark, f"{target}/_pending")
    return [
        (swap_id, name)
        for swap_id in pending.names()
        for name in (pending / swap_id).names()
    ]


def finish_swaps(spark: SparkSession, target: str) -> None:
    """Complete all pending swaps. Idempotent, and safe to interrupt at any point."""
    target_dir = Location(spark, target)
    for swap_id, name in list_pending_swaps(spark, target):
        if (target_dir / name).exists():
            (target_dir / f"_replaced/{swap_id}").make_folder()
            (target_dir / name).rename(target_dir / f"_replaced/{swap_id}/{name}")
        (target_dir / f"_pending/{swap_id}/{name}").rename(target_dir / name)
