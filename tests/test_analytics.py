"""Chains, as-of matching, top-k, backlog, model and forecast against brute force."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from termdesk.operators.chains import resolve_chains
from termdesk.plans import backlog, forecast, model
from termdesk.sources.tables import read_table
from tests.rows import T, bank, table, ticket


def test_chains_long_and_looping(spark):
    n = 3000
    rows = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    rows += [(10_001, 10_002), (10_002, 10_001), (10_003, 10_002), (20_001, 99_999), (20_002, 20_001), (30_001, 30_001)]
    df = spark.createDataFrame(rows, "e bigint, s bigint")
    got = {r.e: (r.status, r.level, r.root_id) for r in resolve_chains(df, "e", "s").collect()}
    assert got[1] == ("root", 1, 1) and got[n] == ("root", n, 1) and got[1234] == ("root", 1234, 1)
    assert got[10_001][0] == got[10_003][0] == "loop" and got[30_001][0] == "loop"
    assert got[20_001][0] == got[20_002][0] == "broken"
    assert all(got[k][1] is None for k in (10_001, 10_003, 20_002, 30_001))


@pytest.mark.parametrize("bucket", [3600, 86400, 7 * 86400])
def test_repeat_faults_hot_terminal(spark, bucket):
    # One made-up terminal holds most tickets; matches must equal a brute-force search.
    rows, start = [], T(2016, 6, 1)
    for i in range(400):
        c = start + dt.timedelta(hours=7 * i)
        rows.append(ticket(f"S{i:04d}", created=c, resolved=c + dt.timedelta(hours=3 + i % 5), terminal="HOT",
                           status="Closed" if i % 3 else "Open"))
    rows.append(ticket("SELF", created=T(2016, 7, 1, 5), resolved=T(2016, 7, 1, 5), terminal="HOT"))
    # Resolved a day before it was created, with an earlier ticket two days before that.
    rows.append(ticket("BACK0", created=T(2016, 8, 1), resolved=T(2016, 8, 2), terminal="T3"))
    rows.append(ticket("BACK", created=T(2016, 8, 5, 12), resolved=T(2016, 8, 4, 12), terminal="T3"))
    rows.append(ticket("TIE1", created=T(2016, 9, 1), resolved=T(2016, 9, 2), terminal="T2"))
    rows.append(ticket("TIE2", created=T(2016, 9, 1), resolved=T(2016, 9, 2), terminal="T2"))
    rows.append(ticket("NEXT", created=T(2016, 9, 9), resolved=None, status="Open", terminal="T2"))
    rows.append(ticket("LATE", created=T(2016, 9, 20), resolved=None, status="Open", terminal="T2"))
    so = table(spark, "service_order", rows)
    got = {r.service_order_id: (r.previous_service_order_id, float(r.hours_since_previous))
           for r in backlog.repeat_faults(so, bucket_seconds=bucket).collect()}
    pdf = pd.DataFrame(rows)
    want = {}
    for _, t in pdf.iterrows():
        if pd.isna(t.service_order_creation_time):
            continue
        p = pdf[(pdf.terminal_id == t.terminal_id) & (pdf.service_order_status == "Closed")
                & pdf.service_order_resolution_time.notna() & (pdf.service_order_id != t.service_order_id)
                & (pdf.service_order_resolution_time <= t.service_order_creation_time)
                & (t.service_order_creation_time - pdf.service_order_resolution_time <= pd.Timedelta(days=7))]
        if len(p):
            best = p.sort_values(["service_order_resolution_time", "service_order_id"]).iloc[-1]
            hours = (t.service_order_creation_time - best.service_order_resolution_time).total_seconds() / 3600
            want[t.service_order_id] = (best.service_order_id, round(hours, 2))
    assert got == want
    assert got["NEXT"][0] == "TIE2" and "LATE" not in got and got["BACK"][0] == "BACK0"


def test_daily_backlog_brute_force(spark):
    rows = [
        ticket("A", created=T(2016, 5, 30, 10), resolved=T(2016, 6, 3, 0)),
        ticket("B", created=T(2016, 6, 2, 0), resolved=None, status="Open"),
        ticket("C", created=T(2016, 6, 2, 12), resolved=T(2016, 6, 2, 13)),
        ticket("D", created=T(2016, 6, 4), resolved=T(2016, 6, 1)),
        ticket("E", created=T(2016, 6, 3, 23), resolved=T(2016, 6, 5, 0, 0, 1)),
    ]
    so = table(spark, "service_order", rows)
    b = table(spark, "bank", [bank()])
    first, last = dt.date(2016, 6, 1), dt.date(2016, 6, 6)
    got = {(r.day, r.open_tickets) for r in backlog.daily_backlog(so, b, first, last).collect()}
    want = set()
    day = first
    while day <= last:
        t = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        n = sum(
            1 for r in rows
            if r["service_order_creation_time"] < t
            and (r["service_order_resolution_time"] is None or r["service_order_resolution_time"] >= t)
        )
        if n:
            want.add((day, n))
        day += dt.timedelta(days=1)
    assert got == want


def test_breach_model_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = model.breach_risk_model(read_table(spark, folder, "service_order"), read_table(spark, folder, "bank"))
    assert scored.where(F.col("breach_probability").isNull()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="breach_probability").evaluate(
        scored.withColumn("label", F.col("breach").cast("double"))
    )
    n = scored.count()
    assert auc >= (0.65 if n >= 2000 else 0.60)


def test_forecast_equals_weekday_means(spark):
    rows = []
    start = T(2016, 11, 1, 9)
    for d in range(70):
        for k in range(d % 7 + (1 if d % 10 == 0 else 0)):
            rows.append(ticket(f"S{d}-{k}", created=start + dt.timedelta(days=d, minutes=k)))
    so = table(spark, "service_order", rows)
    b = table(spark, "bank", [bank()])
    got = {r.day: r.forecast_tickets for r in forecast.ticket_volume_forecast(so, b, weeks=4, horizon_days=14).collect()}
    counts = pd.Series(1, index=[r["service_order_creation_time"].date() for r in rows]).groupby(level=0).sum()
    last = max(counts.index)
    history = [last - dt.timedelta(days=i) for i in range(28)]
    want = {}
    for h in range(1, 15):
        day = last + dt.timedelta(days=h)
        same = [counts.get(x, 0) for x in history if x.weekday() == day.weekday()]
        want[day] = sum(same) / len(same)
    assert got == want
