"""Parsers for raw string columns. Malformed values become null instead of raising an error.

Spark's casts are too lenient for validating source data (they accept `2025` as a date and `1d` as
a number), so a regex validates the format and the cast validates the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, TimestampType

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_TIMESTAMP_SECOND_PATTERN = _TIMESTAMP_MINUTE_PATTERN + r":\d\d(?:\.\d{1,6})?"
_TIMESTAMP_TZ_PATTERN = _TIMESTAMP_SECOND_PATTERN + r"(?:Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset (UTC by default)."""
    text = F.trim(text)
    suffix = (
        F.when(_is_full_match(text, _TIMESTAMP_SECOND_PATTERN), "Z")
        .when(_is_full_match(text, _TIMESTAMP_TZ_PATTERN), "")
        .when(_is_full_match(text, _TIMESTAMP_MINUTE_PATTERN), ":00Z")
        .when(_is_full_match(text, _DATE_PATTERN), "T00:00:00Z")
    )
    return F.concat(text, suffix).try_cast("timestamp")


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent."""
    return F.when(
        _is_full_match(F.trim(text), _DECIMAL_PATTERN), text.try_cast("double")
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(_is_full_match(F.trim(text), _INTEGER_PATTERN), text.try_cast("int"))


_PARSERS = {
    DateType(): parse_date,
    TimestampType(): parse_timestamp,
    DoubleType(): parse_double,
    IntegerType(): parse_int,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as the given type, falling back to `try_cast` for types without a parser."""
    parser = _PARSERS.get(data_type)
    return parser(text) if parser else text.try_cast(data_type)
