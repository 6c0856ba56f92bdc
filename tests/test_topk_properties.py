"""Salted top-k per group equals a plain per-group ranking on random counts with ties."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termdesk.operators.topk import top_k_per_group

# One group is made hot by drawing most rows from it.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["HOT"] * 6 + ["B", "C"]), st.integers(0, 500), st.integers(0, 5)),
    min_size=1,
    max_size=150,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=8, deadline=None)
@given(rows_strategy, st.integers(1, 6), st.sampled_from([1, 4, 64]))
def test_matches_plain_ranking(spark, rows, k, salts):
    data = [(g, f"T{i:04d}", n) for g, i, n in rows]
    df = spark.createDataFrame(data, "g string, item string, n bigint")
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("item")], ["item"], k, salts=salts)
    got = {(r.g, r["rank"]): r.item for r in got.collect()}
    want = {}
    for g in {r[0] for r in data}:
        ranked = sorted((r for r in data if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        want.update({(g, i + 1): r[1] for i, r in enumerate(ranked)})
    assert got == want
