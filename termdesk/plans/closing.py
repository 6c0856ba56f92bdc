"""Closing of stored tickets that later intake rows report as closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdesk.functions import rtrim_id
from termdesk.params import STATUS_CLOSED
from termdesk.plans.intake import ROW_RULES, row_checks

COMMENTS = ("flm_comments", "engineer_comments")


def ticket_updates(intake: DataFrame, bank: DataFrame, terminal: DataFrame) -> DataFrame:
    """The one change for each ticket id: ``(service_order_id, change)``.

    A row counts if it is sound by itself, closed and resolved. The latest received wins, then the latest
    resolution, then the greatest comments. A grouped maximum finds it, so ids sent often are combined early.
    """
    rows = row_checks(intake, bank, terminal)
    for rule in ROW_RULES:
        rows = rows.where(~F.col(rule))
    rows = rows.where((F.col("service_order_status") == STATUS_CLOSED) & F.col("service_order_resolution_time").isNotNull())
    change = F.struct("received_at", "service_order_resolution_time", *COMMENTS)
    return rows.groupBy("service_order_id").agg(F.max(change).alias("change"))


def apply_updates(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """All tickets; the unresolved ones with an update are closed and marked ``updated``.

    Comments that the update lacks stay, and so does everything else.
    """
    keyed = updates.select(F.col("service_order_id").alias("_id"), F.col("change").alias("_change"))
    joined = tickets.join(keyed, rtrim_id(F.col("service_order_id")) == F.col("_id"), "left")
    updated = F.col("_id").isNotNull() & F.col("service_order_resolution_time").isNull()
    new: dict[str, Column] = {c: F.coalesce(F.col(f"_change.{c}"), F.col(c)) for c in COMMENTS}
    new["service_order_status"] = F.lit(STATUS_CLOSED)
    new["service_order_resolution_time"] = F.col("_change.service_order_resolution_time")
    columns = [F.when(updated, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in tickets.columns]
    return joined.select(*columns, updated.alias("updated"))
