"""Percentages, SLA verdicts, period labels and text normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from termdesk.params import PERIOD_AFTER, PERIOD_BEFORE

PERCENT_TYPE = "decimal(5,2)"


def percent_of_total(hits: Column, total: Column) -> Column:
    """100 * hits / total rounded half away from zero to 2 places; NULL when total is 0.

    Rounded in whole numbers, floor((20000 * hits + total) / (2 * total)) hundredths, so
    no intermediate decimal scale can round twice (23 of 160 gives 14.38).
    """
    h = hits.cast("decimal(38,0)")
    t = total.cast("decimal(38,0)")
    numerator = h * 20000 + t
    denominator = t * 2
    whole = F.try_divide(numerator - F.pmod(numerator, denominator), denominator)
    return F.when(t > 0, (whole.cast("decimal(20,0)") / F.lit(100)).cast(PERCENT_TYPE))


def within_sla_flag(hours: Column, sla: Column) -> Column:
    """'Yes' when the rounded hours are at most the SLA, otherwise 'No' (NULL hours too)."""
    return F.when(hours <= sla, F.lit("Yes")).otherwise(F.lit("No"))


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is involved."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def period_label(resolved: Column, cutoff: dt.datetime) -> Column:
    """'Before Solution' when resolved before the cutoff, otherwise 'After Solution'."""
    return F.when(resolved < ntz(cutoff), F.lit(PERIOD_BEFORE)).otherwise(F.lit(PERIOD_AFTER))


def is_before(resolved: Column, cutoff: dt.datetime) -> Column:
    return resolved < ntz(cutoff)


def is_after(resolved: Column, cutoff: dt.datetime) -> Column:
    return resolved >= ntz(cutoff)


def blank_to_null(c: Column) -> Column:
    """The empty string becomes NULL; any other text, blanks included, is kept."""
    return F.when(c != F.lit(""), c)


def rtrim_id(c: Column) -> Column:
    """A blank-padded code without its padding; the empty result becomes NULL."""
    return blank_to_null(F.rtrim(c))
