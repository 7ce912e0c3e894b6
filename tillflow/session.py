"""SparkSession builder with recommended settings, and helpers for reading session limits."""

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.tillflow.taskRows"
BROADCAST_BYTES_KEY = "spark.tillflow.broadcastBytes"

_RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters can prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site costs several JVM calls for every Column that is built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Repeated jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tillflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_RECOMMENDED_SETTINGS | (settings or {})
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task may process before the work is split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
