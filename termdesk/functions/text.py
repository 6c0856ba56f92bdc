"""Text layouts used in the order summaries.

Times are written as ``DD-MON-YY HH.MI.SS.FFFFFF AM`` from their extracted fields
rather than with ``date_format``, which converts through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, upper case, January first.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def timestamp_text(ts: Column) -> Column:
    """DD-MON-YY HH.MI.SS.FFFFFF AM on a 12-hour clock; NULL stays NULL."""
    month = F.try_element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(ts))
    hour = F.hour(ts)
    hour12 = F.pmod(hour + 11, F.lit(12)) + 1
    second = F.extract(F.lit("SECOND"), ts)
    whole_second = F.floor(second)
    micros = ((second - whole_second) * 1000000).cast("int")
    return F.concat(
        _two(F.dayofmonth(ts)),
        F.lit("-"),
        month,
        F.lit("-"),
        _two(F.pmod(F.year(ts), F.lit(100))),
        F.lit(" "),
        _two(hour12),
        F.lit("."),
        _two(F.minute(ts)),
        F.lit("."),
        _two(whole_second),
        F.lit("."),
        F.lpad(micros.cast("string"), 6, "0"),
        F.lit(" "),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )


def hours_text(hours: Column) -> Column:
    """A 2-place decimal without a leading zero or trailing zeros: .5, 7.9, 10, 0, -.25."""
    text = hours.cast("string")
    no_trailing = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.regexp_replace(no_trailing, r"^(-?)0\.", "$1.")


def pad_to(c: Column, width: int) -> Column:
    """Right-pad with blanks to ``width``; longer text is kept whole, never cut."""
    return F.when(F.length(c) < width, F.rpad(c, width, " ")).otherwise(c)
