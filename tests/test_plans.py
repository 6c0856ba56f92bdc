"""Physical plans: no Python evaluation, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import inspect
import os

import pytest

from termdesk import jobs

# Jobs that write files or train a model run actions while they are built.
EAGER = {
    "load_bank", "load_department", "load_employee", "load_terminal", "load_stock", "load_service_order",
    "load_assignment", "append_intake_batches", "department_view_insert_check", "stream_ticket_volume_hourly",
    "stream_sla_compliance_daily", "stream_intake_append", "breach_risk_model", "add_quantity_constraint",
    "staff_hierarchy_levels",
}
PLAN_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in EAGER
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"):
        assert bad not in plan, f"{name}: {bad}"


def _scans(df) -> dict[str, dict[str, str]]:
    """Metadata of each Parquet scan, by file location."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = {}
    for i in range(leaves.size()):
        meta = leaves.apply(i).metadata()
        if meta.contains("PushedFilters"):
            info = {k: meta.apply(k) for k in ("PushedFilters", "ReadSchema", "Location")}
            out[info["Location"]] = info
    return out


def test_flagship_pushes_filters_and_prunes_columns(spark, data_root):
    df = jobs.sla_compliance_before(spark, os.path.join(data_root, "sf0.01"))
    (tickets,) = [v for k, v in _scans(df).items() if "service_order.parquet" in k]
    assert "EqualTo(service_order_status,Closed)" in tickets["PushedFilters"]
    assert "LessThan(service_order_resolution_time,2016-11-16T00:00)" in tickets["PushedFilters"]
    assert "comments" not in tickets["ReadSchema"]
