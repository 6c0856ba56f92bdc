"""Ticket durations in hours.

Subtracting two ``timestamp_ntz`` values gives a day-time interval that ignores the
session time zone; cast to a decimal it is the exact number of seconds. Functions such
as ``timestamp_diff`` or ``date_format`` convert through the session zone and are off
by an hour on daylight-saving days, so they are not used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_TYPE = "decimal(10,2)"


def _seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)")


def elapsed_hours_exact(start: Column, end: Column) -> Column:
    """Elapsed hours as an unrounded decimal; NULL when either time is NULL."""
    return _seconds(start, end) / F.lit(3600)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Elapsed hours rounded half away from zero to 2 places, as decimal(10,2)."""
    return F.round(elapsed_hours_exact(start, end), 2).cast(HOURS_TYPE)


def _seconds_of_day(ts: Column) -> Column:
    second = F.extract(F.lit("SECOND"), ts)
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(20,6)") + second


def compat_hours(start: Column, end: Column) -> Column:
    """The literal source formula: 24 * day of month + time of day, subtracted.

    Month and year are ignored, so a ticket crossing a month end gets a large negative
    duration. Rounded half away from zero to 2 places.
    """

    def value(ts: Column) -> Column:
        return F.dayofmonth(ts).cast("decimal(20,6)") * 86400 + _seconds_of_day(ts)

    return F.round((value(end) - value(start)) / F.lit(3600), 2).cast(HOURS_TYPE)


def compat_breach_hours(start: Column, end: Column) -> Column:
    """The literal breach filter's duration: the day term cancels, leaving time of day only."""
    return F.round((_seconds_of_day(end) - _seconds_of_day(start)) / F.lit(3600), 2).cast(HOURS_TYPE)
