"""Time arithmetic on epoch microseconds.

All calendar logic works on UTC instants through integer arithmetic, so the
results do not depend on the session time zone and stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp (time zone independent)."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 of the UTC date of a timestamp."""
    return F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_epoch_day(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.floor(F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_epoch_day(ts) + F.lit(3), F.lit(7)).cast("int")


def epoch_day_of(date: dt.date | str) -> int:
    """Days since 1970-01-01 of a Python date or ISO date string."""
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return (date - dt.date(1970, 1, 1)).days


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def as_utc_instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, date or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_micros(value: dt.datetime | dt.date | str) -> int:
    """Epoch microseconds of an instant given as a datetime, date or ISO text."""
    delta = as_utc_instant(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def epoch_ceiling(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded up."""
    m = micros(ts)
    return (F.floor(m / F.lit(MICROS_PER_SECOND))
            + F.when(F.pmod(m, F.lit(MICROS_PER_SECOND)) > 0, 1).otherwise(0)).cast("long")
