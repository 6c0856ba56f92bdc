"""The desk: loading, appending, the intake and closing tickets, as reports then see them."""

import datetime as dt
import inspect
import os

from termdesk import jobs
from tests.rows import bank, table, ticket


def test_closing_tickets_from_later_intake_rows(spark, tmp_path):
    day = dt.datetime(2016, 12, 1)
    stored = [
        ticket("T1  ", "B1", day, status="Open", terminal=None, flm_comments="old", engineer_comments="old"),
        ticket("T2", "B1", day, day, terminal=None, status="Open"),
        ticket("T3", "B1", day, status="Pending", terminal=None),
        ticket("T4", "B1", day, status="Open", terminal=None),
    ]
    at = "0{}-DEC-16 09.00.00.000000000 AM"
    keys = ("service_order_id", "received_at", "resolution_text", "service_order_status", "engineer_comments", "bank_id")
    rows = [
        ("T1", day, at.format(2), "Closed", "first"),
        ("T1 ", day + dt.timedelta(1), at.format(3), "Closed", ""),  # received last, no comment
        ("T2", day, at.format(5), "Closed"),  # resolved already
        ("T3", day, at.format(4), "Closed", "a"),
        ("T3", day, at.format(4), "Closed", "b"),
        ("T4", day, at.format(2), "closed"),
        ("T4", day, None, "Closed"),
        ("T4", day, at.format(6), "Closed", None, "B9"),  # unknown bank
        ("T9", day, at.format(6), "Closed"),
    ]
    base = tmp_path / "source"
    for name, own in {"service_order": stored, "bank": [bank("B1")], "terminal": [], "service_order_intake": [dict(zip(keys, r)) for r in rows]}.items():
        table(spark, name, own).write.parquet(str(base / f"{name}.parquet"))
    out = str(tmp_path / "desk")
    got = {r[0]: tuple(r)[1:] for r in jobs.close_tickets_from_intake(spark, str(base), out).collect()}
    nine = lambda d: dt.datetime(2016, 12, d, 9)
    assert got == {
        "T1  ": (nine(3), "old", "old", "Closed", True),
        "T2": (day, None, None, "Open", False),
        "T3": (nine(4), None, "b", "Closed", True),
        "T4": (None, None, None, "Open", False),
    }
    again = {r[0]: tuple(r)[1:] for r in jobs.close_tickets_from_intake(spark, str(base), out).collect()}
    assert again == {k: (*v[:-1], False) for k, v in got.items()}
    assert jobs.sla_compliance_by_period(spark, out).first()["total_calls"] == 2
