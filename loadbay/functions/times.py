"""Date and timestamp arithmetic in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def get_utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, SECONDS_PER_HOUR))


def truncate_to_week(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
