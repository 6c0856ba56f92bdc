"""A desk: a folder of typed tables that loaders and intakes write and reports read.

Every write goes to new folders, which no reader sees until a record names them. Records are small
numbered files below ``records/``; the newest one says which folders make up each table now, so all
tables that a job changes take effect together. A record number can be taken only once: of two
jobs that change a desk at the same time, the second starts again from the first one's result.
Nothing is overwritten or deleted. A file system must refuse to create a file that exists.

A desk may stand on a ``base`` folder, whose tables it shows wherever it has none of its own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termdesk.functions.text import timestamp_text
from termdesk.schema import SPECS

RECORDS = "records"
# Loaded columns that differ from the source rows in name or type.
RENAMED = {"staging_dep": {"mini_stock": "min_stock"}}
RETYPED = {"employee": {"date_of_hire": T.TimestampNTZType()}}
# Columns that loading or the intake adds: the batch that brought a ticket, NULL for loaded ones.
ADDED = {"service_order": (T.StructField("batch_no", T.LongType()),)}


def loaded_schema(name: str) -> T.StructType:
    """The columns of a table once it is loaded."""
    renamed, retyped = RENAMED.get(name, {}), RETYPED.get(name, {})
    own = [T.StructField(renamed.get(c.name, c.name), retyped.get(c.name, c.dtype)) for c in SPECS[name].columns]
    return T.StructType([*own, *ADDED.get(name, ())])


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = file_system(spark, path)
    return fs.exists(found)


@dataclass(frozen=True)
class State:
    """What a record says: the folders of each table and the base folder.

    Folders of the desk itself begin with ``./``; others are read where they are.
    """

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    base: str | None = None

    def having(self, name: str, folders: list[str]) -> State:
        return replace(self, tables={**self.tables, name: folders})

    def adding(self, name: str, folders: list[str]) -> State:
        return self.having(name, [*self.tables.get(name, []), *folders])


class Desk:
    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark, self.path, self.base = spark, path.rstrip("/"), base

    def state(self) -> State:
        """The newest complete record; a record that a stopped job left unfinished says nothing."""
        fs, folder = file_system(self.spark, f"{self.path}/{RECORDS}")
        if not fs.exists(folder):
            return State(base=self.base)
        files = {int(f.getPath().getName().split(".")[0]): f.getPath() for f in fs.listStatus(folder)}
        for number in sorted(files, reverse=True):
            stream = fs.open(files[number])
            try:
                found = json.loads(bytes(stream.readAllBytes()).decode())
            except ValueError:
                continue
            finally:
                stream.close()
            return State(max(files), found["tables"], found["base"])
        return State(max(files, default=0), base=self.base)

    def _record(self, state: State) -> bool:
        """Take the number after ``state.number``; false if another job has it."""
        fs, path = file_system(self.spark, f"{self.path}/{RECORDS}/{state.number + 1:08d}.json")
        if fs.exists(path):
            return False
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in str(error.java_exception):
                return False
            raise
        stream.write(bytearray(json.dumps({"tables": state.tables, "base": state.base}).encode()))
        stream.close()
        return True

    def change(self, make: Callable[[State], State]) -> State:
        """Record the state that ``make`` returns, made again if another job was faster."""
        while True:
            before = self.state()
            after = make(before)
            if after == before or self._record(after):
                return after

    def place(self, folder: str) -> str:
        return f"{self.path}/{folder[2:]}" if folder.startswith("./") else folder

    def write(self, name: str, rows: DataFrame, *split_by: str) -> list[str]:
        """Write rows to new folders, one for each value of the ``split_by`` columns; returns those."""
        root = f"./{name}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy(*split_by).parquet(self.place(root))
        fs, _ = file_system(self.spark, self.path)
        folders = [root]
        for _ in split_by:
            paths = [(f, fs.listStatus(file_system(self.spark, self.place(f))[1])) for f in folders]
            folders = sorted(f"{f}/{s.getPath().getName()}" for f, found in paths for s in found if s.isDirectory())
        return folders

    def read(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*map(self.place, folders))

    def loaded(self, name: str, state: State | None = None) -> DataFrame:
        """A table's rows as loaded; none if the desk has no such table."""
        return self.read((state or self.state()).tables.get(name, []), loaded_schema(name))


def is_desk(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{RECORDS}")


def as_source(rows: DataFrame, name: str) -> DataFrame:
    """Loaded rows with the names and types that source rows have, as the reports expect them."""

    def column(c) -> Column:
        own = F.col(RENAMED.get(name, {}).get(c.name, c.name))
        if c.name in RETYPED.get(name, {}):
            own = F.substring(timestamp_text(own), 1, len("DD-MON-YY"))
        return own.alias(c.name)

    return rows.select(*(column(c) for c in SPECS[name].columns))
