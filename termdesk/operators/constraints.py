"""Integrity constraints as Spark jobs that return the offending rows.

Parquet tables enforce no keys, references or checks, so each constraint is a job:
not-null and bound checks are one aggregation per table, key checks group on the key,
references are left-anti joins against the parent's distinct keys. Child values are
pre-aggregated before any join, so a value held by many rows is shuffled once.

Blank-padded codes (``padded`` in the spec) are compared without trailing blanks and
an empty code counts as NULL; other text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termdesk.functions.metrics import rtrim_id
from termdesk.schema import TableSpec


def key_value(spec: TableSpec, name: str) -> Column:
    """A column as comparable text: codes trimmed, whole numbers as decimal text."""
    col = spec.column(name)
    c = F.col(name)
    if col.padded:
        return rtrim_id(c)
    if isinstance(col.dtype, T.StringType):
        return c
    return c.cast("string")


def is_empty(c: Column, dtype: T.DataType) -> Column:
    """NULL, or text that is empty once trailing blanks are removed."""
    if isinstance(dtype, T.StringType):
        return c.isNull() | (F.rtrim(c) == F.lit(""))
    return c.isNull()


def not_null_counts(df: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Rows leaving each required column empty, one row per column, zeros included."""
    cols = columns if columns is not None else spec.required
    counts = df.agg(*[F.count_if(is_empty(F.col(c), spec.column(c).dtype)).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)").select(
        F.lit(spec.name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by several rows, plus the NULL key if any row lacks one."""
    (k,) = spec.key
    return (
        df.select(key_value(spec, k).alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | F.col("key_value").isNull())
        .select(F.lit(spec.name).alias("table_name"), "key_value", "rows")
    )


def composite_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key tuples held by several rows or with any NULL part."""
    parts = F.array(*[key_value(spec, c) for c in spec.key])
    return (
        df.select(parts.alias("key_values"))
        .groupBy("key_values")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | F.exists("key_values", lambda x: x.isNull()))
        .select(F.lit(spec.name).alias("table_name"), "key_values", "rows")
    )


def foreign_key_orphans(
    child: DataFrame, child_spec: TableSpec, column: str, parent: DataFrame, parent_spec: TableSpec, parent_column: str
) -> DataFrame:
    """Child values naming no parent key; NULL children pass."""
    values = (
        child.select(key_value(child_spec, column).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(key_value(parent_spec, parent_column).alias("value")).where(F.col("value").isNotNull())
    return values.join(keys, "value", "left_anti").select(
        F.lit(child_spec.name).alias("child_table"), F.lit(column).alias("child_column"), "value", "rows"
    )


def composite_foreign_key_orphans(
    child: DataFrame,
    child_spec: TableSpec,
    columns: tuple[str, ...],
    parent: DataFrame,
    parent_spec: TableSpec,
    parent_columns: tuple[str, ...],
) -> DataFrame:
    """Child tuples matching no parent tuple; a child with any NULL part passes."""
    names = [f"_k{i}" for i in range(len(columns))]
    values = (
        child.select(*[key_value(child_spec, c).alias(n) for c, n in zip(columns, names)])
        .dropna(subset=names)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = (
        parent.select(*[key_value(parent_spec, c).alias(n) for c, n in zip(parent_columns, names)])
        .dropna(subset=names)
    )
    return values.join(keys, names, "left_anti").select(
        F.lit(child_spec.name).alias("child_table"), F.array(*names).alias("key_values"), "rows"
    )


def self_reference_orphans(df: DataFrame, ref: str, key: str) -> DataFrame:
    """Rows whose non-NULL reference names no key of the same table (several roots are legal)."""
    keys = df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return (
        df.where(F.col(ref).isNotNull())
        .join(keys, F.col(ref) == F.col("_key"), "left_anti")
        .select(key, ref)
    )


def predicate_failures(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where the predicate is false; NULL (unknown) passes, as in a check rule."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def predicate_split(df: DataFrame, predicate: Column | str) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a checked view: NULL fails, the row would vanish."""
    ok = F.coalesce(F.expr(predicate) if isinstance(predicate, str) else predicate, F.lit(False))
    return df.where(ok), df.where(~ok)


def measured_length(spec: TableSpec, name: str) -> Column:
    """Characters of text (codes without trailing blanks) or digits of a whole number."""
    col = spec.column(name)
    c = F.col(name)
    if isinstance(col.dtype, T.StringType):
        return F.length(F.rtrim(c) if col.is_id else c)
    return F.length(F.abs(c.cast("decimal(38,0)")).cast("string"))


def type_bounds_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per bounded column, rows over the limit and the longest value seen."""
    bounded = [c for c in spec.columns if c.width is not None]
    aggs = []
    for c in bounded:
        length = measured_length(spec, c.name)
        aggs += [F.count_if(length > c.width).alias(f"v_{c.name}"), F.max(length).alias(f"m_{c.name}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c.name}', {c.width}, `v_{c.name}`, `m_{c.name}`" for c in bounded)
    return (
        wide.selectExpr(f"stack({len(bounded)}, {pairs}) as (column_name, limit_value, violations, longest)")
        .where(F.col("violations") > 0)
        .select(
            F.lit(spec.name).alias("table_name"),
            "column_name",
            F.col("limit_value").cast("int"),
            F.col("violations").cast("bigint"),
            F.col("longest").cast("int"),
        )
    )


def failed_rules(checks: list[tuple[str, Column]]) -> Column:
    """The names of the checks whose failure condition is true, in the given order."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def all_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_match_flag(
    df: DataFrame, parent: DataFrame, keys: list[str], flag: str, parent_keys: list[str] | None = None
) -> DataFrame:
    """Add ``flag``: some ``parent`` row has the row's ``keys`` in ``parent_keys``.

    A left join with the parent's distinct keys, so every row keeps exactly one output row.
    Adaptive execution splits a key (or NULL) that many rows share in such a join.
    """
    names = [f"_parent_key_{i}" for i in range(len(keys))]
    found = parent.select(*[F.col(pk).alias(n) for pk, n in zip(parent_keys or keys, names)]).distinct()
    same = [F.col(k) == F.col(n) for k, n in zip(keys, names)]
    return df.join(found, same, "left").withColumn(flag, F.col(names[0]).isNotNull()).drop(*names)


def left_join_keyed(df: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``; rows with a NULL key part keep NULLs from ``right``.

    In a shuffled join, NULL-key rows hash to one partition; adaptive execution's skew
    handling splits such a partition of the left side, and a small ``right`` is
    broadcast, so the rows are never gathered into one task.
    """
    return df.join(right, keys, "left")
