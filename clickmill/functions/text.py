"""Strict string parsing that rejects the padding and alternative formats Spark's casts accept."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, trim, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def is_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional sign and optional fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def to_float(text: Column) -> Column:
    """Parse a decimal string as a float; null if malformed or out of range."""
    number = text.try_cast("float")
    return when(is_decimal(text) & (F.abs(number) < float("inf")), number)


def to_time(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; null if malformed or invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def first_token(text: Column) -> Column:
    """Return the text before the first space, or the whole string if it has no space."""
    return substring_index(text, " ", 1)
