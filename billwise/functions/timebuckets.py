"""UTC time bucketing in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.config import micros

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _floor(col: Column | str, step_us: int) -> Column:
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def floor_to_minute(col: Column | str) -> Column:
    return _floor(col, MINUTE_US)


def floor_to_hour(col: Column | str) -> Column:
    return _floor(col, HOUR_US)


def floor_to_day(col: Column | str) -> Column:
    return _floor(col, DAY_US)


def utc_day(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def on_day(column: str, day: date) -> Column:
    """Whether a timestamp lies on a UTC day, as a range that a file scan can prune by."""
    start = datetime.combine(day, time(), timezone.utc)
    return (F.col(column) >= timestamp_lit(start)) & (F.col(column) < timestamp_lit(start + timedelta(days=1)))


def timestamp_lit(ts: datetime) -> Column:
    """A timestamp literal built from epoch microseconds, so no zone conversion applies."""
    return F.timestamp_micros(F.lit(micros(ts)))
