"""Store intermediate results under ``spark.checkpoint.dir`` so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillflow.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillflow-")
    shared_dir = shared_dir.rstrip("/")
    if (
        not current_checkpoint_dir
        or f"{urlparse(shared_dir).path}/" not in f"{current_checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillflow/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Best for aggregates and iteration state."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but uses Parquet: more startup overhead, faster for large reads."""
    path = generate_unique_path(rows.sparkSession, "spill")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
