"""Gapless numbers within groups, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_parts(df: DataFrame, part: str = "part", row: str = "row") -> DataFrame:
    """Mark each row with the partition it was made in and its place there.

    Store the result before using it: only then are the marks fixed.
    """
    return df.select("*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().alias(row))


def number_within(df: DataFrame, group: str, name: str, part: str = "part", row: str = "row") -> DataFrame:
    """Add ``name``, counting the rows of each ``group`` from 0 without gaps.

    Rows are counted by group and partition, so no task handles more of a group than one
    partition held; the running totals over partitions are a small table.
    """
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(group, part).count()
    begin = counts.select(group, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_begin"))
    place = F.row_number().over(Window.partitionBy(group, part).orderBy(row)) - 1
    return df.withColumn("_place", place).join(begin, [group, part]).withColumn(name, F.col("_begin") + F.col("_place")).drop("_begin", "_place")
