"""Extract date parts from Unix timestamps in seconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
DAYS_PER_WEEK = 7
DAYS_PER_YEAR = 365

# Timestamps are stored as 64-bit microseconds. Out-of-range values become null instead of raising.
MAX_UNIX_SECONDS = (2**63 - 1) // MICROS_PER_SECOND - SECONDS_PER_DAY


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _null_if_out_of_range(ts: Column) -> Column:
    return F.when(ts.between(-MAX_UNIX_SECONDS, MAX_UNIX_SECONDS), ts)


def to_utc_datetime(ts: Column) -> Column:
    """Convert Unix seconds to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("SECOND", _null_if_out_of_range(ts), _epoch())


def unix_micros(utc_time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", _epoch(), utc_time)


def unix_second(utc_time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to Unix seconds, rounding down."""
    return F.floor(unix_micros(utc_time).cast("decimal(19)") / MICROS_PER_SECOND).cast(
        "long"
    )


def to_local_seconds(ts: Column, zone: str) -> Column:
    """Shift a Unix timestamp so that its UTC date parts match the local time in ``zone``."""
    if zone == "UTC":
        return ts
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(_null_if_out_of_range(ts)), zone)
    )


def date(ts: Column) -> Column:
    """Return the calendar date."""
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).try_cast("int"))


def year(ts: Column) -> Column:
    """Return the calendar year."""
    return F.year(date(ts))


def month(ts: Column) -> Column:
    """Return the month, from 1 to 12."""
    return F.month(date(ts))


def week(ts: Column) -> Column:
    """Return the week of the year, where week 2 starts on 7 January. This is not the ISO week."""
    return (F.floor(F.dayofyear(date(ts)) / 7) + 1).cast("int")


def weekday(ts: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(date(ts))


def hour(ts: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (F.pmod(ts, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


GRAINS = {
    "date": date,
    "year": year,
    "month": month,
    "week": week,
    "weekday": weekday,
    "hour": hour,
}


def calendar_parts(ts: Column, grains: Iterable[str] = GRAINS) -> dict[str, Column]:
    """Map each requested time grain to its column expression, for use with ``withColumns``."""
    return {grain: GRAINS[grain](ts) for grain in grains}
