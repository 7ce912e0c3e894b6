"""Shared Spark helpers for corpus operators: text expressions, Arrow UDFs and document keys."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    regexp_count,
    regexp_replace,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.distributed.joins import broadcast_if_small
from tillflow.llm.texts import MAX_SLICE_BYTES, iter_text_slices
from tillflow.workspace import spill

Fields = Sequence[np.ndarray | pa.Array]

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
ARROW_BATCH_BYTES = 6 * 2**20


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space. Null becomes an empty string."""
    # The pattern skips single spaces to avoid a replacement after nearly every word.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def document_key() -> Column:
    """Return a non-null key of document ID and text hash, shared only by duplicate rows."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def seniority(key: Column) -> Column:
    """Wrap ``key`` in a sort key that orders by ascending document ID, nulls last."""
    return F.struct(isnull(key["doc_id"]).alias("no_id"), key.alias("key"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and ``text``."""
    return docs.select(document_key().alias("key"), "text")


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by key.

    ``keep_flags`` must have a ``key`` and ``kept`` flag for every row of ``docs``.
    """
    key_stats = keep_flags.groupBy("key").agg(
        count("*").alias("rows"), F.max("kept").alias("kept")
    )
    dropped_or_duplicated = spill(key_stats.where(~col("kept") | (col("rows") > 1)))
    keyed_rows = to_keyed_rows(docs)
    kept_rows = keyed_rows.join(
        broadcast_if_small(dropped_or_duplicated.select("key")), "key", "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.where("kept").select("key")
    if not duplicate_keys.isEmpty():
        duplicate_rows = keyed_rows.join(
            broadcast_if_small(duplicate_keys), "key", "left_semi"
        )
        kept_rows = kept_rows.unionByName(
            duplicate_rows.groupBy("key").agg(
                min_by("row", to_json("row")).alias("row")
            )
        )
    return kept_rows.select("row.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting columns of the same name."""
    return unpack_rows(
        df.select(F.struct("*").alias("row"), struct.alias("new")), col("new")
    )


def unpack_rows(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``row`` and add the fields of ``struct``, overwriting columns of the same name."""
    temp_column = unique_column_name(df.select("row.*"), "fields")
    df = df.select("row.*", struct.alias(temp_column))
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default lets every Python worker, even an idle one, hold hundreds of megabytes of text.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def make_text_udf(
    func: Callable[..., Fields], schema: str, slice_bytes: int = MAX_SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column and any extra columns to one struct per row.

    ``func`` receives the columns in size-limited slices and returns one array per output field.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            _to_record_batch(
                func(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in iter_text_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(apply, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Fields], schema: str
) -> DataFrame:
    """Apply ``func`` to row slices limited by ``text`` bytes. It may return any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def _to_record_batch(fields: Fields, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with Spark-compatible types, reinterpreting uint64 hashes as int64."""
    arrays = [
        field if isinstance(field, pa.Array) else pa.array(field) for field in fields
    ]
    signed_arrays = [
        array.view(pa.int64()) if array.type == pa.uint64() else array
        for array in arrays
    ]
    return pa.record_batch(signed_arrays, names=arrow_schema.names).cast(arrow_schema)
