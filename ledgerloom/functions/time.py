"""Instants, business days and durations.

Instants are UTC ``timestamp`` values.  A store's business day is the
calendar date of an instant in the store's IANA zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def local_time(ts: Column, tz: Column) -> Column:
    return F.from_utc_timestamp(ts, tz)


def business_day(ts: Column, tz: Column) -> Column:
    return F.to_date(F.from_utc_timestamp(ts, tz))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in seconds as double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_instant(text: str) -> Column:
    """A timestamp literal from ISO-8601 text with an explicit offset."""
    return F.lit(text).cast("timestamp")
