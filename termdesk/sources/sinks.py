"""Where jobs write: a folder the caller names, or a new one in the shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termdesk.session import scratch_folder


def output_folder(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_folder(spark, purpose)


def write_table(df: DataFrame, path: str) -> str:
    """Write a new table; an existing path is an error, so no earlier data is ever replaced."""
    df.write.mode("errorifexists").parquet(path)
    return path
