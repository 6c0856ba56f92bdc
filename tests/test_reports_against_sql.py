"""Every report with reference SQL matches DuckDB on the shared test tables."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest

from termdesk import jobs
from tests.helpers import duck, spark_rows, sql_rows

MODULES = (
    "termdesk.plans.sla",
    "termdesk.plans.volume",
    "termdesk.plans.banks",
    "termdesk.plans.causes",
    "termdesk.plans.summaries",
    "termdesk.plans.staff",
    "termdesk.plans.stock",
    "termdesk.plans.backlog",
    "termdesk.plans.quality",
    "termdesk.plans.loading",
    "termdesk.plans.intake",
    "termdesk.plans.assignment_log",
    "termdesk.plans.change",
    "termdesk.streaming.volume",
    "termdesk.streaming.compliance",
)

# Reports whose result is approximate by design: (key width, relative tolerance).
APPROXIMATE = {"resolution_hours_quantiles": (2, 0.05), "distinct_terminals_monthly": (2, 0.05)}


def reference_sql():
    out = {}
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                out[name[:-4].lower()] = getattr(mod, name)
    return out


CASES = sorted(reference_sql().items())


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(abs(a), abs(b), 1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, name, sql, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    job = getattr(jobs, name)
    if "out_dir" in inspect.signature(job).parameters:
        got = spark_rows(job(spark, folder, out_dir=str(tmp_path)))
    else:
        got = spark_rows(job(spark, folder))
    want = sql_rows(duck(folder), sql)
    if name in APPROXIMATE:
        width, tol = APPROXIMATE[name]
        g = {r[:width]: r for r in got}
        w = {r[:width]: r for r in want}
        assert g.keys() == w.keys()
        for k in w:
            assert all(_close(a, b, tol) for a, b in zip(g[k], w[k])), (k, g[k], w[k])
        return
    assert len(got) == len(want)
    assert got == want
