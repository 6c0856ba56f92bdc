"""Integrity checks and validated loading: planted faults are found, clean rows pass."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from termdesk import jobs
from termdesk.operators import constraints as K
from termdesk.schema import SPECS
from termdesk.sources.desk import Desk
from tests.rows import bank, table


def emp(i, sup=None, dept="D1", first="A", last="B", hired="01-JAN-10"):
    return {
        "employee_id": i,
        "department_id": dept,
        "ee_first_name": first,
        "ee_last_name": last,
        "date_of_hire": hired,
        "supervisor_id": sup,
    }


def test_primary_key_duplicates_and_nulls(spark):
    b = table(spark, "bank", [bank("B1"), bank("B1 "), bank(""), bank(None), bank("B2")])
    got = sorted((r.key_value or "", r.rows) for r in K.primary_key_violations(b, SPECS["bank"]).collect())
    assert got == [("", 2), ("B1", 2)]


def test_composite_key_and_references(spark):
    w = table(
        spark,
        "warehouse",
        [
            {"warehouse_id": "W1", "terminal_part_no": "P1"},
            {"warehouse_id": "W1  ", "terminal_part_no": "P1"},
            {"warehouse_id": "W2", "terminal_part_no": None},
        ],
    )
    got = sorted((tuple(r.key_values), r.rows) for r in K.composite_key_violations(w, SPECS["warehouse"]).collect())
    assert got == [(("W1", "P1"), 2), (("W2", None), 1)]
    s = table(
        spark,
        "staging_dep",
        [
            {"warehouse_id": "W9", "terminal_part_no": None},
            {"warehouse_id": "W1", "terminal_part_no": "P1"},
            {"warehouse_id": "W1", "terminal_part_no": "P7"},
            {"warehouse_id": "W1", "terminal_part_no": "P7"},
        ],
    )
    orphans = K.composite_foreign_key_orphans(
        s, SPECS["staging_dep"], ("warehouse_id", "terminal_part_no"), w, SPECS["warehouse"], ("warehouse_id", "terminal_part_no")
    ).collect()
    assert [(tuple(r.key_values), r.rows) for r in orphans] == [(("W1", "P7"), 2)]


def test_not_null_and_bounds(spark):
    b = table(spark, "bank", [bank("B1", name="   "), bank("B22222", name="N" * 101, sla=1234)])
    nn = {r.column_name: r.null_rows for r in K.not_null_counts(b, SPECS["bank"]).collect()}
    assert nn == {"bank_id": 0, "bank_name": 1, "sla_time": 0, "bank_contact_number": 0, "bank_manager": 0}
    tb = {r.column_name: (r.violations, r.longest) for r in K.type_bounds_violations(b, SPECS["bank"]).collect()}
    assert tb == {"bank_id": (1, 6), "bank_name": (1, 101), "sla_time": (1, 4)}


def test_integrity_reports_are_clean_on_clean_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert jobs.primary_key_violations(spark, folder).count() == 0
    assert jobs.composite_key_violations(spark, folder).count() == 0


def _python_cascade(rows):
    """Reject staff under rejected or missing supervisors, repeating until nothing changes."""
    accepted = {r["employee_id"] for r in rows if r["_own_ok"]}
    changed = True
    while changed:
        changed = False
        for r in rows:
            i, s = r["employee_id"], r["supervisor_id"]
            if i in accepted and s is not None and s not in accepted:
                accepted.discard(i)
                changed = True
    return accepted


def test_view_check_rejects_null_department(spark, data_root, tmp_path):
    res = jobs.department_view_insert_check(spark, f"{data_root}/odd", out_dir=str(tmp_path))
    raw = pd.read_parquet(f"{data_root}/odd/employee.parquet")
    expected = raw["department_id"].fillna("").str.rstrip(" ").eq("D2")
    got = {r.employee_id: r.accepted for r in res.collect()}
    assert got == dict(zip(raw["employee_id"], expected))
    assert spark.read.parquet(f"{tmp_path}/employee_view_quarantine").count() == (~expected).sum()


def test_loading_again_replaces_no_file(spark, data_root, tmp_path):
    desk = Desk(spark, str(tmp_path))
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.*") if f.is_file()}
    jobs.load_bank(spark, f"{data_root}/odd", out_dir=desk.path)
    before, rows = files(), desk.loaded("bank").count()
    jobs.load_bank(spark, f"{data_root}/odd", out_dir=desk.path)
    assert before.items() < files().items()
    assert desk.loaded("bank").count() == rows
