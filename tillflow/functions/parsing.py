"""Parsers for untrusted text. Malformed values become null and never fail the job.

A regex guards each cast because Spark's casts are lenient: they parse ``12d`` as a number and
a time without a date as today.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, trim, when

from tillflow.functions.columns import ColumnOrName

_DATE_TIME = r"^(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONELESS = _DATE_TIME + r"\z"
_ZONED = _DATE_TIME + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_WITHOUT_SECONDS = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d\z"
_DATE_ONLY = r"^\d{4}-\d\d-\d\d\z"
_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGER = r"^[+-]?\d+\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, defaulting to UTC regardless of the session time zone."""
    text = trim(text)
    zoned_text = (
        when(text.rlike(_ZONELESS), concat(text, lit("Z")))
        .when(text.rlike(_ZONED), text)
        .when(text.rlike(_WITHOUT_SECONDS), concat(text, lit(":00Z")))
        .when(text.rlike(_DATE_ONLY), concat(text, lit("T00:00:00Z")))
    )
    return zoned_text.try_cast("timestamp")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a double that uses ``.`` as the decimal separator and has no unit suffix."""
    text = trim(text)
    return when(text.rlike(_NUMBER), text).try_cast("double")


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer."""
    text = trim(text)
    return when(text.rlike(_INTEGER), text).try_cast("int")
