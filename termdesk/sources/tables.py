"""Read the service-desk tables from a folder of Parquet files, or from a desk, with declared schemas.

Each table is read as ``{folder}/{name}.parquet`` with the schema from its spec, so
no schema is inferred and a file whose types drift fails at read time. Column pruning
and filters are left to Catalyst, which pushes both into the Parquet scan.

Where ``folder`` is a desk (``sources.desk``), the table consists of the files that its newest record
names, and reports see loaded and appended rows alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termdesk.schema import SPECS
from termdesk.sources.desk import Desk, as_source, is_desk


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    if is_desk(spark, folder):
        desk = Desk(spark, folder)
        state = desk.state()
        if name in state.tables or not state.base:
            return as_source(desk.loaded(name, state), name)
        folder = state.base
    return spark.read.schema(SPECS[name].struct).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
