"""UTC date and timestamp arithmetic.

These functions operate on epoch time, so results don't depend on the session time zone and
no per-row time zone lookups are needed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    month,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its tumbling window of length ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def in_period(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp is in the half-open interval ``[start, end)``."""
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return floor_time(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(
        floor(unix_seconds(timestamp) / (HOUR // SECOND)), lit(DAY // HOUR)
    ).cast("int")


def hours_of_day(date: Column | str) -> Column:
    """Return an array of the 24 hourly start timestamps of a UTC date."""
    midnight = unix_date(date).cast("long") * to_micros(DAY)
    return transform(
        sequence(midnight, midnight + to_micros(DAY - HOUR), lit(to_micros(HOUR))),
        timestamp_micros,
    )


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def month_number(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)
