"""Small invented tables for edge-case tests, typed by the table specs."""

from __future__ import annotations

import datetime as dt

from termdesk.schema import SPECS

T = dt.datetime


def table(spark, name, rows):
    """A DataFrame of ``name``'s stored schema from dicts; missing columns are NULL."""
    spec = SPECS[name]
    data = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(data, spec.struct)


def ticket(sid, bank="B01", created=None, resolved=None, status="Closed", **kw):
    row = {
        "service_order_id": sid,
        "bank_id": bank,
        "terminal_id": kw.pop("terminal", "T1"),
        "service_order_creation_time": created,
        "service_order_resolution_time": resolved,
        "service_order_status": status,
    }
    row.update(kw)
    return row


def bank(bid="B01", name="First Bank", sla=5):
    return {"bank_id": bid, "bank_name": name, "sla_time": sla, "bank_contact_number": 1, "bank_manager": "M"}
