"""Event time and date helpers. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def event_time(text: Column) -> Column:
    """Parse a feed timestamp such as ``2024-05-28T09:15:02Z``.

    Returns null for invalid dates and for timestamps with fractional seconds or a UTC offset.
    """
    normalized = F.regexp_replace(F.replace(text, F.lit("T"), F.lit(" ")), ":*Z", "")
    return F.concat(
        F.regexp_extract(normalized, _DATETIME_PATTERN, 0), F.lit("Z")
    ).try_cast("timestamp")


def period_start(timestamp: Column, period_seconds: int, origin: int = 0) -> Column:
    """Round a timestamp down to the start of its fixed-length period, aligned to epoch second ``origin``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds - origin, F.lit(period_seconds))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
