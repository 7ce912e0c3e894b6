"""Readers for the shop's tables, each a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import TABLE_SCHEMAS
from tillflow.sources.files import Location


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    return stream_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream a Parquet directory or file in micro-batches of at most ``max_batch_bytes``."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    if Location(spark, path).is_file():
        # The file source rejects a single file path but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
