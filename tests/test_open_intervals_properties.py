"""Open intervals at each day's end equal a day-by-day count on random intervals."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from termdesk.operators.open_intervals import open_at_day_end

ORIGIN = dt.datetime(2016, 5, 25)
FIRST, LAST = dt.date(2016, 6, 1), dt.date(2016, 6, 20)

intervals = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.integers(0, 30 * 24 * 60),
        st.one_of(st.none(), st.integers(-3 * 24 * 60, 30 * 24 * 60)),
    ),
    min_size=1,
    max_size=50,
)


@settings(max_examples=8, deadline=None)
@given(intervals)
def test_matches_day_by_day(spark, rows):
    data = [
        (g, ORIGIN + dt.timedelta(minutes=s), None if e is None else ORIGIN + dt.timedelta(minutes=s + e))
        for g, s, e in rows
    ]
    df = spark.createDataFrame(data, "g string, s timestamp_ntz, e timestamp_ntz")
    got = {(r.g, r.day): r.open_tickets for r in open_at_day_end(df, "g", "s", "e", FIRST, LAST).collect()}
    want = {}
    day = FIRST
    while day <= LAST:
        t = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        for g in ("A", "B"):
            n = sum(1 for gg, s, e in data if gg == g and s < t and (e is None or e >= t))
            if n:
                want[(g, day)] = n
        day += dt.timedelta(days=1)
    assert got == want
