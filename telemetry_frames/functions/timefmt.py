"""Time bucketing on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": MICROS_PER_SECOND, "sec": MICROS_PER_SECOND, "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND, "min": 60 * MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND,
    "minutes": 60 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND, "hour": 3_600 * MICROS_PER_SECOND, "hours": 3_600 * MICROS_PER_SECOND,
    "d": MICROS_PER_DAY, "day": MICROS_PER_DAY, "days": MICROS_PER_DAY,
}


def period_micros(period: str | int | float) -> int:
    """Parse ``'10 seconds'``-style text (or a number of seconds) into microseconds.

    Reporting periods under one second are rejected, as the sink does at start-up.
    """
    if isinstance(period, (int, float)):
        micros = int(period * MICROS_PER_SECOND)
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", period)
        if not m or m.group(2).lower() not in _UNITS:
            raise ValueError(f"invalid period {period!r}")
        micros = int(m.group(1)) * _UNITS[m.group(2).lower()]
    if micros < MICROS_PER_SECOND:
        raise ValueError(f"period {period!r} is shorter than one second")
    return micros


def epoch_micros(ts) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_div(c: Column, n: int) -> Column:
    """Exact floor division of a long Column by a positive integer."""
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def bucket_index(ts, step_micros: int) -> Column:
    """Index k of the bucket ``[k*step, (k+1)*step)`` from the epoch holding ``ts``."""
    return floor_div(epoch_micros(ts), step_micros)


def bucket_end(index, step_micros: int) -> Column:
    """End timestamp ``(k+1)*step`` of bucket ``k``."""
    k = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros((k + 1) * F.lit(step_micros))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(epoch_micros(ts), MICROS_PER_DAY).cast("int"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def epoch_millis(ts) -> Column:
    return floor_div(epoch_micros(ts), 1000)
