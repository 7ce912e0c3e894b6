"""Validation, profiling and deduplication of transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillflow.distributed.joins import broadcast_if_small, union_all
from tillflow.functions.columns import all_of, nulls_last
from tillflow.schemas import LABEL_FIELDS, TRANSACTION_FIELDS

# Documented formats and value ranges for the fields.
ID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
USER_PATTERN = r"^USER_[0-9]+\z"
AMOUNT_RANGE = (10, 500)
QUANTITY_RANGE = (1, 5)

_VERSION_ORDER = ("timestamp", *TRANSACTION_FIELDS[1:-1])


def is_blank(column_name: str) -> Column:
    """Check whether a string column is null or empty."""
    return isnull(column_name) | (col(column_name) == "")


def get_known_labels(known_labels: DataFrame, field: str) -> DataFrame:
    """Return the distinct accepted values for ``field``, in a column of that name."""
    field_labels = known_labels.filter(col("field_name") == field)
    return field_labels.select(col("known_label").alias(field)).distinct()


def with_rejection_reason(
    transactions: DataFrame, known_labels: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first failed validation rule, or null for valid rows."""
    flagged = transactions
    known_labels = broadcast_if_small(known_labels)
    for field in LABEL_FIELDS:
        flagged = _with_known_flag(flagged, known_labels, field)
    amount = col("amount")
    rules = {
        "unreadable": ~all_of(map(isnull, TRANSACTION_FIELDS)),
        "missing_id": ~is_blank("transaction_id"),
        "missing_user": ~is_blank("user_id"),
        "bad_amount": (amount >= AMOUNT_RANGE[0]) & (amount < 1e16),
        "bad_quantity": col("quantity").between(*QUANTITY_RANGE),
        "bad_timestamp": isnotnull("timestamp"),
        "unknown_label": all_of(col(f"_known_{field}") for field in LABEL_FIELDS),
    }
    violations = (
        when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()
    )
    return flagged.select(*transactions.columns, coalesce(*violations).alias("reason"))


def profile_data_quality(transactions: DataFrame, known_labels: DataFrame) -> DataFrame:
    """Count the null, distinct and out-of-domain values in each field.

    Each field's profile scans only that column and validates each distinct value once.
    """
    domain_checks = {
        "transaction_id": col("transaction_id").rlike(ID_PATTERN),
        "user_id": col("user_id").rlike(USER_PATTERN),
        "amount": col("amount").between(*AMOUNT_RANGE),
        "quantity": col("quantity").between(*QUANTITY_RANGE),
        "timestamp": lit(True),
    } | {field: isnotnull(f"_known_{field}") for field in LABEL_FIELDS}

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    def profile_field(field: str) -> DataFrame:
        value_counts = transactions.groupBy(field).count()
        if field in LABEL_FIELDS:
            value_counts = _with_known_flag(value_counts, known_labels, field)
        return value_counts.agg(
            lit(field).alias("column_name"),
            zeroifnull(F.sum("count")).alias("row_count"),
            count_rows_where(isnull(field)).alias("null_count"),
            count(field).alias("distinct_count"),
            count_rows_where(isnotnull(field) & ~domain_checks[field]).alias(
                "out_of_domain"
            ),
        )

    return union_all(map(profile_field, TRANSACTION_FIELDS))


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the earliest row per transaction ID, with the ID's row count in ``copies``.

    Uses an aggregate instead of a window so duplicates of a hot ID are combined before the shuffle.
    """
    sort_key = struct(*nulls_last(*_VERSION_ORDER))
    return (
        transactions.groupBy("transaction_id")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .select("transaction_id", "first.*", "copies")
        .select(*TRANSACTION_FIELDS, "copies")
    )


def deduplicate(transactions: DataFrame) -> DataFrame:
    """Remove resent and retried transactions. Rows without an ID cannot be matched and are kept."""
    is_missing_id = is_blank("transaction_id")
    rows_without_id = transactions.filter(is_missing_id).select(
        *TRANSACTION_FIELDS, lit(1).alias("copies")
    )
    return deduplicate_transactions(transactions.filter(~is_missing_id)).unionByName(
        rows_without_id
    )


def _with_known_flag(df: DataFrame, known_labels: DataFrame, field: str) -> DataFrame:
    flags = get_known_labels(known_labels, field).withColumn(
        f"_known_{field}", lit(True)
    )
    return df.join(flags, field, "left")
