"""Count intervals open at the end of each day, per group.

An interval [start, end) is open at midnight t when start < t and end is NULL or
end >= t. Instead of one row per open day, each interval adds +1 on the day it starts
and -1 on the day it ends; a running sum over the days that change gives the level,
and each level is expanded only over the days until the next change. Work grows with
the number of intervals plus the size of the result, never with interval length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_at_day_end(
    df: DataFrame,
    group: str,
    start: str,
    end: str,
    first_day: dt.date,
    last_day: dt.date,
    count_col: str = "open_tickets",
) -> DataFrame:
    """One row per group and day in [first_day, last_day] with at least one open interval."""
    first = F.lit(first_day.isoformat()).cast("date")
    last = F.lit(last_day.isoformat()).cast("date")
    s_day = F.col(start).cast("date")
    e_day = F.col(end).cast("date")
    # Open on days s_day .. e_day - 1; an interval ending on or before its start day is never open.
    ends = F.when(F.col(end).isNotNull(), e_day)
    spans = df.select(group, s_day.alias("s"), ends.alias("e")).where(F.col("e").isNull() | (F.col("e") > F.col("s")))
    deltas = spans.select(group, F.greatest(F.col("s"), first).alias("day"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("e").isNotNull()).select(group, F.greatest(F.col("e"), first).alias("day"), F.lit(-1).alias("d"))
    )
    changes = deltas.where(F.col("day") <= last).groupBy(group, "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(group).orderBy("day")
    levels = changes.withColumn("level", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), last)
    )
    return (
        levels.where(F.col("level") > 0)
        .select(group, F.explode(F.sequence(F.col("day"), F.col("until"))).alias("day"), F.col("level"))
        .select(group, "day", F.col("level").cast("bigint").alias(count_col))
    )
