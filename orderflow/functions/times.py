"""Durations and UTC calendar arithmetic on epoch microseconds."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": WEEK,
}
_TERM = re.compile(rf"\s*(\d+(?:\.\d+)?)\s+({'|'.join(_UNITS)})s?\s*", re.IGNORECASE)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_FIRST_MONDAY = 4 * DAY


def micros(duration: str) -> int:
    """Convert a Spark-style duration, such as ``"1 minute 30 seconds"``, to microseconds."""
    terms = _TERM.findall(duration)
    if not terms or _TERM.sub("", duration):
        raise ValueError(f"not a duration: {duration!r}")
    return int(sum(Decimal(amount) * _UNITS[unit.lower()] for amount, unit in terms))


def interval(duration: str) -> Column:
    """Return an interval literal, which lets Spark determine when to evict join state."""
    return F.lit(timedelta(microseconds=micros(duration)))


def instant(moment: datetime | date | str) -> Column:
    """Return a timestamp literal. Values without a time zone are treated as UTC."""
    moment = datetime.fromisoformat(
        moment if isinstance(moment, str) else moment.isoformat()
    )
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((moment - _EPOCH) // timedelta(microseconds=1)))


def floor_to(value: Column, step: int, origin: Column | int = 0) -> Column:
    """Round an integer down to the nearest ``origin + k * step``."""
    return value - F.pmod(value - origin, F.lit(step))


def window_start(timestamp: Column | str, duration: str) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), micros(duration)))


def week_start(timestamp: Column | str) -> Column:
    """Return Monday 00:00 UTC of the week containing ``timestamp``."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), WEEK, _FIRST_MONDAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return (F.pmod(F.unix_micros(timestamp), F.lit(DAY)) / HOUR).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND
