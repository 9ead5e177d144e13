"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    return timestamp_micros(lit(to_micros(dt - _EPOCH)))


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``time``, unaffected by daylight saving."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def floor_time(time: Column | str, unit: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket of length ``unit``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(unit))))


def to_utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def parse_load_time(text: str) -> Column:
    """Parse a ``dd/MM/yyyy HH:mm`` load timestamp as UTC, or null if it is malformed or invalid.

    Fields are extracted by position because Spark's pattern parser may throw on slightly
    malformed input, depending on the session's time parser policy.
    """
    day, month, year, hour, minute = (
        substring(text, start, length).try_cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2))
    )
    return when(
        col(text).rlike(r"\A\d\d/\d\d/\d{4} \d\d:\d\d\z"),
        try_make_timestamp(year, month, day, hour, minute, lit(0), lit("UTC")),
    )
