"""Display formatting for the report and dashboard. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_number,
    get_json_object,
    lit,
    regexp_extract,
    replace,
    struct,
    substring,
    to_json,
)

from tillflow.functions.columns import ColumnOrName, as_column


def _format_utc(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC via ``to_json``, since ``date_format`` uses the session time zone."""
    options = {"timeZone": "UTC", "timestampFormat": pattern}
    json_string = to_json(struct(as_column(timestamp).alias("time")), options)
    return get_json_object(json_string, "$.time")


def format_event_time(timestamp: ColumnOrName = "timestamp") -> Column:
    """Format a timestamp like ``2024-03-05 09:07:02.120000``, omitting an all-zero fraction."""
    return replace(_format_utc(timestamp, "yyyy-MM-dd HH:mm:ss.SSSSSS"), lit(".000000"))


def format_report_time(timestamp: ColumnOrName) -> Column:
    """Day first and to the minute, like ``02/01/2025 08:00``."""
    return _format_utc(timestamp, "dd/MM/yyyy HH:mm")


def abbreviate_id(
    identifier: ColumnOrName = "transaction_id", length: int = 8
) -> Column:
    """Truncate an ID to ``length`` characters and always append an ellipsis."""
    return concat(substring(identifier, 1, length), lit("..."))


def format_amount(
    amount: ColumnOrName, grouped: bool = True, suffix: str = "€"
) -> Column:
    """Format euros like ``28,444.39€``. The cast first rounds half away from zero."""
    rounded = as_column(amount).try_cast("decimal(38,2)")
    text = format_number(rounded, 2) if grouped else rounded.cast("string")
    return concat(text, lit(suffix))


def format_count(count: ColumnOrName) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def json_value(value: ColumnOrName) -> Column:
    """Serialize any value to JSON, writing null values and null fields explicitly."""
    json_array = to_json(array(value), {"ignoreNullFields": "false"})
    return regexp_extract(json_array, r"(?s)\[(.*)\]", 1)
