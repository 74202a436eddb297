"""Timestamp arithmetic in UTC, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def to_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to Unix microseconds."""
    return (moment - UNIX_EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert Unix microseconds to a UTC datetime."""
    return UNIX_EPOCH + micros * MICROSECOND


def period_number(moment: Column | str, period: timedelta) -> Column:
    """Count the whole periods since the Unix epoch. ``period`` must be at least one second."""
    return F.floor(F.unix_seconds(moment) / period.total_seconds())


def day_of(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(moment, DAY).cast("int"))


def start_of_day(moment: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return F.timestamp_seconds(period_number(moment, DAY) * 86400)


def add_duration(moment: Column | datetime, duration: timedelta) -> Column:
    """Add an exact duration to ``moment``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(F.lit(moment)) + duration // MICROSECOND)


def add_seconds(moment: Column | str, seconds: Column) -> Column:
    """Add fractional seconds to ``moment``, rounded to the nearest microsecond."""
    return F.timestamp_micros(
        F.unix_micros(moment) + F.rint(seconds * 1e6).try_cast("long")
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the exact time from ``start`` to ``end`` in multiples of ``unit``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit / MICROSECOND)
