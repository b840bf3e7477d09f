"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NIGHT_START_HOUR = 0
NIGHT_END_HOUR = 5  # exclusive: night is 00:00:00 to 04:59:59


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal. Wall-clock, independent of the session zone.

    Built from a string cast, which Catalyst folds to a literal, so filters on
    it are pushed into the Parquet scan.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def week_window(as_of: dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """First day of the ``days``-day period ending on ``as_of``, and the day after it."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days - 1), end + dt.timedelta(days=1)


def in_period(ts: Column, as_of: dt.date | str, days: int, bounded: bool) -> Column:
    """Plays dated ``as_of - (days - 1)`` or later; before ``as_of + 1`` when bounded.

    Written as a plain range on the raw timestamp so that it reaches the scan.
    A NULL timestamp is never in the period.
    """
    start, after_end = week_window(as_of, days)
    cond = ts >= ntz(start)
    if bounded:
        cond = cond & (ts < ntz(after_end))
    return cond


def is_night(ts: Column, start_hour: int = NIGHT_START_HOUR, end_hour: int = NIGHT_END_HOUR) -> Column:
    """Hour of the wall-clock time within [start_hour, end_hour). NULL time gives NULL."""
    hour = F.hour(ts)
    return (hour >= start_hour) & (hour < end_hour)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded double division of two counts."""
    return numerator.cast("double") / denominator.cast("double")


def week_start(ts: Column) -> Column:
    """Monday 00:00:00 of the calendar week holding a wall-clock timestamp.

    Built from the calendar date, so no session time zone is involved.
    """
    day = F.to_date(ts)
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return monday.cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """First second of the clock hour holding a wall-clock timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def event_time(ts: Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as a TIMESTAMP for watermarks and event-time windows.

    The wall clock is read as UTC, so the result is the same in every session
    time zone and windows computed on it align with wall-clock hours and days.
    """
    seconds = F.extract(F.lit("SECOND"), ts)
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit("UTC")
    )
