"""Rounding of hours and percentages equals exact decimal arithmetic, ties included."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termdesk.functions import elapsed_hours, percent_of_total

START = dt.datetime(2016, 11, 1)


def _half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=50, max_size=200))
def test_percent_matches_decimal(spark, pairs):
    rows = [(min(h, t), t) for h, t in pairs] + [(23, 160), (1, 8), (3, 8), (1, 3), (2, 3)]
    df = spark.createDataFrame(rows, "h bigint, t bigint")
    got = [r[0] for r in df.select(percent_of_total(F.col("h"), F.col("t"))).collect()]
    want = [_half_up(Decimal(100 * h) / Decimal(t)) for h, t in rows]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-(10**12), 10**12), min_size=50, max_size=200))
def test_hours_match_decimal(spark, spans):
    # Spans on exact ties: multiples of 18 seconds are half-hundredths of an hour.
    spans = spans + [18_000_000 * k for k in (-3, -1, 1, 3, 5, 1001)]
    rows = [(START, START + dt.timedelta(microseconds=us)) for us in spans]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_hours(F.col("a"), F.col("b"))).collect()]
    want = [_half_up(Decimal(us) / Decimal(3_600_000_000)) for us in spans]
    assert got == want
