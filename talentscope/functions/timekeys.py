"""UTC calendar keys for timestamp columns, independent of the session time zone.

Spark renders ``date_format(timestamp)`` in the session time zone, which the caller owns.
These helpers derive the UTC day from the epoch microseconds instead, so a month or hour
key never shifts when a job runs in a session set to another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (null stays null)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``yyyyMM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyyMM")


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """ISO weekday in UTC: 1 for Monday through 7 for Sunday."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def month_index(month: Column) -> Column:
    """Months since year 0 for a ``yyyyMM`` string, so calendar months subtract exactly."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int") - 1


def month_from_index(idx: Column) -> Column:
    """Inverse of :func:`month_index`."""
    year = F.floor(idx / 12).cast("int")
    mon = (F.pmod(idx, F.lit(12)) + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(mon.cast("string"), 2, "0"))


def add_months_key(month: Column, n: int) -> Column:
    """``yyyyMM`` string ``n`` calendar months after ``month``."""
    return month_from_index(month_index(month) + F.lit(n))
