"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ts_lit(value: str | _dt.datetime) -> Column:
    """A UTC timestamp literal from ISO text such as ``2026-03-30 00:00:00``."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def micros(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond fractions (double)."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))


def floor_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (bigint)."""
    diff = micros(end) - micros(start)
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def add_seconds(ts, seconds) -> Column:
    """``ts`` plus a (possibly fractional) number of seconds."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(micros(ts)
                              + F.round(s.cast("double") * F.lit(float(MICROS_PER_SECOND))).cast("bigint"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    return (F.floor(micros(ts) / F.lit(3600 * MICROS_PER_SECOND)) % 24).cast("int")


def utc_weekday(ts) -> Column:
    """ISO weekday of the UTC date, 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(micros(ts) / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def floor_to(ts, width_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the ``width_seconds`` bucket holding ``ts``; buckets are aligned to
    ``offset_seconds`` past 1970-01-01 00:00 UTC."""
    w = width_seconds * MICROS_PER_SECOND
    o = offset_seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor((micros(ts) - F.lit(o)) / F.lit(w)) * F.lit(w) + F.lit(o))
