"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    return F.unix_micros(col_of(ts))


def floor_to(ts, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_seconds`` holding ``ts``."""
    w = int(width_seconds) * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(epoch_micros(ts) / F.lit(w)) * F.lit(w))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def millis_between(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((epoch_micros(later) - epoch_micros(earlier)) / F.lit(1000)).cast(
        "long"
    )


def epoch_millis_floor(ts) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(1000)).cast("long")


def from_epoch_millis(ms) -> Column:
    """Timestamp of an epoch-millisecond count (UTC)."""
    return F.timestamp_millis(col_of(ms))


def window_struct(start: Column, width_seconds: int) -> Column:
    """The ``struct<start, end>`` window value Spark's ``window()`` produces."""
    end = F.timestamp_micros(
        epoch_micros(start) + F.lit(int(width_seconds) * MICROS_PER_SECOND)
    )
    return F.struct(start.alias("start"), end.alias("end"))
