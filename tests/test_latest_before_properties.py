"""The bucketed as-of operator equals a brute-force search on random events."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from termdesk.operators.latest_before import latest_build_before_probe

START = dt.datetime(2016, 6, 1)
LOOKBACK = 3 * 3600

events = st.lists(
    st.tuples(st.sampled_from(["K1", "K2", "K3"]), st.integers(0, 40 * 3600), st.integers(0, 40 * 3600), st.booleans()),
    min_size=1,
    max_size=60,
)


def _brute(rows):
    out = {}
    for i, (key, probe_s, _, _) in enumerate(rows):
        best = None
        for j, (k2, _, build_s, is_build) in enumerate(rows):
            if k2 != key or not is_build or j == i or build_s > probe_s or probe_s - build_s > LOOKBACK:
                continue
            cand = (build_s, f"E{j:03d}")
            best = cand if best is None or cand > best else best
        if best is not None:
            out[f"E{i:03d}"] = best[1]
    return out


@settings(max_examples=8, deadline=None)
@given(events, st.sampled_from([600, 3600, 7200, 86400]))
def test_matches_brute_force(spark, rows, bucket):
    build = [(k, START + dt.timedelta(seconds=b), f"E{i:03d}") for i, (k, _, b, is_b) in enumerate(rows) if is_b]
    probe = [(k, START + dt.timedelta(seconds=p), f"E{i:03d}") for i, (k, p, _, _) in enumerate(rows)]
    schema = "key string, time timestamp_ntz, id string"
    got = latest_build_before_probe(
        spark.createDataFrame(build, schema), spark.createDataFrame(probe, schema), "key", LOOKBACK, bucket
    )
    assert {r.id: r.match_id for r in got.collect()} == _brute(rows)
