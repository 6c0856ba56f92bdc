"""Exact top-k rows per group without putting a whole group into one task.

Rows are first ranked within (group, salt) sub-groups, where the salt is a hash of the
tie-break columns; only each sub-group's k best survive, and a second ranking over at
most ``salts * k`` candidates per group picks the final k. The global top k of a group
is always among the sub-groups' top k, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    salt_cols: list[str],
    k: int,
    rank_col: str = "rank",
    salts: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (which must be total)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
