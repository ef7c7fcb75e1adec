"""Date and duration expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    return unix_millis(timestamp_micros(unix_micros(end) - unix_micros(start)))
