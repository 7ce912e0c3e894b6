"""Conversions between typed transactions, JSON messages and text exports."""

import math
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tillflow.distributed.joins import union_all
from tillflow.functions.columns import prevent_inlining
from tillflow.functions.parsing import parse_double, parse_int, parse_time
from tillflow.schemas import (
    TRANSACTION_FIELDS,
    TRANSACTION_TYPES,
    WIRE_TRANSACTION_SCHEMA,
)

_END_MARKER = secrets.token_hex(12)
_READ_OPTIONS = {"allowSingleQuotes": "false"}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_TEXT_PARSERS = {"double": parse_double, "int": parse_int, "timestamp": parse_time}


def decode_transactions(messages: DataFrame, column: str = "value") -> DataFrame:
    """Parse batch or streaming JSON messages and append the eight transaction fields.

    No rows are dropped. A message that is not a single UTF-8 JSON object yields eight nulls, while
    a type mismatch nulls only the affected field.
    """
    text = try_validate_utf8(col(column).cast("string"))
    # ``from_json`` ignores trailing content. To detect it, wrap the text in an array ending with an
    # unguessable sentinel, and accept the message only if the sentinel is the second element.
    wrapped = concat(lit("["), text, lit(f',{{"transaction_id":"{_END_MARKER}"}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{WIRE_TRANSACTION_SCHEMA}>>", _READ_OPTIONS
    )
    parsed_messages = messages.withColumn("_parsed", prevent_inlining(parsed))
    is_well_formed = get("_parsed", 1)["transaction_id"] == _END_MARKER
    with_fields = parsed_messages.withColumn(
        "_fields", when(is_well_formed, get("_parsed", 0))
    )

    # Spark also parses "+INF" and "-INF" as numbers, so check the raw text to reject them.
    amount = col("amount")
    raw_amount = from_json(text, "amount string", _READ_OPTIONS)["amount"]
    is_invalid_infinity = (F.abs(amount) == math.inf) & raw_amount.endswith("INF")
    decoded = parse_event_time(with_fields.select(*messages.columns, "_fields.*"))
    return decoded.withColumn(
        "amount", when(is_invalid_infinity, None).otherwise(amount)
    )


def parse_event_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Convert an ISO-8601 string column to a timestamp."""
    return df.withColumn(column, parse_time(column))


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize each transaction to a JSON ``value`` that round-trips losslessly."""
    message = to_json(struct(*TRANSACTION_FIELDS), _WRITE_OPTIONS)
    return transactions.select(message.alias("value"))


def project_transactions(
    df: DataFrame, columns: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Select all or some transaction fields, dropping other columns such as message metadata."""
    return df.select(*columns)


def coerce_transaction_types(df: DataFrame) -> DataFrame:
    """Coerce a DataFrame to the transaction schema. Missing or unparseable fields become null.

    Columns are matched by name, with the legacy ``product_category`` mapped to ``category``.
    """
    df = df.withColumnRenamed("product_category", "category")
    source_types = dict(df.dtypes)

    def coerce_column(name: str, target_type: str) -> Column:
        if source_types.get(name) == "string" and target_type in _TEXT_PARSERS:
            return _TEXT_PARSERS[target_type](name)
        return (col(name) if name in source_types else lit(None)).try_cast(target_type)

    return df.select(
        [coerce_column(*field).alias(field[0]) for field in TRANSACTION_TYPES.items()]
    )


def union_batches(**batches: DataFrame) -> DataFrame:
    """Coerce batches to the transaction schema and union them, with each keyword as ``origin``."""
    return union_all(
        coerce_transaction_types(batch).select(lit(origin).alias("origin"), "*")
        for origin, batch in batches.items()
    )
