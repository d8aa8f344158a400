"""Utilities for UTC TIMESTAMP_NTZ columns. All results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
    window,
)

from tickbars.functions.columns import ColumnOrName, as_column, floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Inclusive epoch millisecond bounds for years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

EPOCH = datetime(1970, 1, 1)


def time_literal(dt: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive UTC ``datetime``."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(' ')}'")


def from_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp without precision loss; null outside years 1 to 9999."""
    millis = as_column(millis)
    return when(
        millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        timestamp_add("MILLISECOND", millis, time_literal(EPOCH)),
    )


def from_micros(micros: ColumnOrName) -> Column:
    return timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def to_micros(time: ColumnOrName) -> Column:
    return micros_between(time_literal(EPOCH), time)


def to_millis(time: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounded down."""
    return floor_div(to_micros(time), 1000)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    # Avoid timestamp_diff: it uses the session time zone and is off by an hour across DST transitions.
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp, such as a watermarked column, to a UTC TIMESTAMP_NTZ."""
    return from_micros(unix_micros(instant))


def now() -> Column:
    """Return the current query timestamp. In streaming, this is the micro-batch timestamp, even on replay."""
    return from_instant(current_timestamp())


def add_seconds(time: ColumnOrName, seconds: int) -> Column:
    return as_column(time) + expr(f"INTERVAL {seconds} SECONDS")


def time_window(time: ColumnOrName, seconds: int) -> Column:
    """Return the epoch-aligned, half-open tumbling window containing ``time``. Spark allows one per projection."""
    return window(time, f"{seconds} seconds")


def floor_time(time: ColumnOrName, seconds: int) -> Column:
    """Round ``time`` down to the start of its :func:`time_window`."""
    return time_window(time, seconds).start


def in_range(time: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether ``time`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (as_column(time) >= time_literal(start)) & (
        as_column(time) < time_literal(end)
    )


def dates_in_range(start: datetime, end: datetime) -> list[str]:
    """Return the ISO dates from ``start`` to ``end``, inclusive."""
    return [
        (start.date() + timedelta(days)).isoformat()
        for days in range((end.date() - start.date()).days + 1)
    ]


def to_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def hour_label(time: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH``."""
    return substring_index(as_column(time).cast("string"), ":", 1)
