"""UTC timestamp arithmetic in microseconds, independent of the session time zone.

A message may contain any 64-bit timestamp, such as a database's "infinity". Out-of-range results
are null, because an overflow error would permanently block a stream at that message.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_micros,
    try_add,
    try_multiply,
    try_subtract,
    unix_micros,
)

from keeplake.functions.values import ColumnOrName, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TimestampLike = ColumnOrName | datetime


def utc_now() -> datetime:
    return datetime.now(UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def from_micros(count: int) -> datetime:
    return EPOCH + count * MICROSECOND


def to_epoch_micros(timestamp: TimestampLike) -> Column:
    """Convert a timestamp column or Python datetime to microseconds since the Unix epoch."""
    if isinstance(timestamp, datetime):
        return lit((as_utc(timestamp) - EPOCH) // MICROSECOND).cast("long")
    return unix_micros(timestamp)


def at(timestamp: datetime) -> Column:
    """Create a timestamp literal."""
    return timestamp_micros(to_epoch_micros(timestamp))


def shift_timestamp(timestamp: TimestampLike, offset: timedelta) -> Column:
    return timestamp_micros(
        try_add(to_epoch_micros(timestamp), lit(offset // MICROSECOND))
    )


def period_number(timestamp: TimestampLike, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return floor_div(to_epoch_micros(timestamp), period // MICROSECOND)


def period_start(index: Column, period: timedelta) -> Column:
    return timestamp_micros(try_multiply(index, lit(period // MICROSECOND)))


def floor_to_period(timestamp: TimestampLike, period: timedelta) -> Column:
    """Round the timestamp down to the start of its period."""
    return period_start(period_number(timestamp, period), period)


def utc_date(timestamp: TimestampLike) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def elapsed(
    start: TimestampLike, end: TimestampLike, unit: timedelta = SECOND
) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, including the fractional part."""
    return _micros_between(start, end) / (unit // MICROSECOND)


def count_whole_periods(
    start: TimestampLike, end: TimestampLike, period: timedelta
) -> Column:
    """Count the complete periods between ``start`` and ``end``."""
    return floor_div(_micros_between(start, end), period // MICROSECOND).cast("int")


def is_in_interval(
    timestamp: TimestampLike, start: TimestampLike, duration: timedelta
) -> Column:
    """Check whether the timestamp is in the half-open interval ``[start, start + duration)``."""
    offset = _micros_between(start, timestamp)
    return (offset >= 0) & (offset < duration // MICROSECOND)


def _micros_between(start: TimestampLike, end: TimestampLike) -> Column:
    return try_subtract(to_epoch_micros(end), to_epoch_micros(start))
