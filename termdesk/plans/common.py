"""Building blocks shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdesk.functions import elapsed_hours, period_label, within_sla_flag
from termdesk.functions.metrics import is_after, is_before
from termdesk.params import STATUS_CLOSED, STATUS_OPEN

CREATED = "service_order_creation_time"
RESOLVED = "service_order_resolution_time"


def created() -> Column:
    return F.col(CREATED)


def resolved() -> Column:
    return F.col(RESOLVED)


def closed(so: DataFrame) -> DataFrame:
    """Tickets whose status is exactly 'Closed'; other spellings are not closed."""
    return so.where(F.col("service_order_status") == F.lit(STATUS_CLOSED))


def opened(so: DataFrame) -> DataFrame:
    return so.where(F.col("service_order_status") == F.lit(STATUS_OPEN))


def resolved_in(so: DataFrame, period: str, cutoff: dt.datetime) -> DataFrame:
    """Tickets resolved before the cutoff, or on or after it; NULL is in neither."""
    if period == "before":
        return so.where(is_before(resolved(), cutoff))
    if period == "after":
        return so.where(is_after(resolved(), cutoff))
    raise ValueError(f"period must be 'before' or 'after', not {period!r}")


def with_bank(so: DataFrame, bank: DataFrame, *cols: str) -> DataFrame:
    """Inner equi-join on bank_id: NULL and unknown ids drop out.

    The bank table is a small dimension; Spark broadcasts it when its size is below the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    return so.join(bank.select("bank_id", *cols), "bank_id", "inner")


def with_hours(df: DataFrame, name: str = "resolution_hours") -> DataFrame:
    return df.withColumn(name, elapsed_hours(created(), resolved()))


def with_verdict(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.withColumn("is_within_sla", within_sla_flag(F.col("resolution_hours"), F.col("sla_time"))).withColumn(
        "period", period_label(resolved(), cutoff)
    )


def within_count(hours: Column, sla: Column) -> Column:
    return F.count_if(F.coalesce(hours <= sla, F.lit(False)))


# DuckDB fragments for the reference SQL beside each report. Durations and percentages
# are rounded in whole numbers there, since DuckDB turns decimal quotients into doubles.
def sql_hundredths(a: str, b: str) -> str:
    """Elapsed hours between two timestamps in hundredths, rounded half away from zero."""
    us = f"date_diff('microsecond', {a}, {b})"
    return f"(sign({us}) * ((abs({us}) + 18000000) // 36000000))"


def sql_percent(hits: str, total: str) -> str:
    """100 * hits / total rounded half away from zero to 2 places; NULL for no rows."""
    return f"CASE WHEN {total} > 0 THEN ((20000 * ({hits}) + ({total})) // (2 * ({total}))) / 100.0 END"
