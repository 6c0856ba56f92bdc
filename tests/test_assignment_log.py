"""Holds, peaks and paths on made-up logs with ties, returns and missing ends."""

import datetime as dt
import random

from termdesk.plans.assignment_log import department_paths, engineer_handover_chain, engineer_peak_load
from termdesk.plans.change import compliance_change_day, process_change_effect
from tests.rows import bank, table, ticket

DAY = dt.datetime(2016, 12, 1)
COLUMNS = ("log_id", "service_order_id", "employee_id", "department_id", "assigned_at")


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def log(spark, rows):
    return table(spark, "assignment_log", [dict(zip(COLUMNS, r)) for r in rows])


def test_handovers_with_ties_returns_and_missing_ends(spark):
    rows = [
        (5, "T1", 10, "D1  ", at(0)), (7, "T1", 10, "D2", at(1)),  # still the same engineer
        (9, "T1", 12, "D2", at(2)), (8, "T1", 11, "D2", at(2)),  # one second: 11 comes first
        (6, "T1", 10, "D3", at(5)), (4, "T1", 13, "D3", None),
        (1, "T2", 10, "D1", at(0)), (2, "T2", 10, "D1", at(3)),  # never handed over
        (3, "T3", 10, "D1", at(0)), (10, "T3", 11, "D1", at(1.5)),  # no such ticket
    ]
    so = table(spark, "service_order", [ticket("T1", created=DAY, resolved=at(4)), ticket("T2", created=DAY, resolved=at(4))])
    got = [tuple(r) for r in engineer_handover_chain(log(spark, rows), so).orderBy("service_order_id", "step").collect()]
    assert [(r[0], r[1], r[2], r[3], r[4], r[5], None if r[6] is None else float(r[6])) for r in got] == [
        ("T1", 1, 10, "D1", at(0), at(2), 2.0), ("T1", 2, 11, "D2", at(2), at(2), 0.0), ("T1", 3, 12, "D2", at(2), at(5), 3.0),
        ("T1", 4, 10, "D3", at(5), at(4), -1.0), ("T3", 1, 10, "D1", at(0), at(1.5), 1.5), ("T3", 2, 11, "D1", at(1.5), None, None),
    ]


def test_peak_load_equals_counting_at_every_hour(spark):
    rng, rows, tickets = random.Random(5), [], []
    for t in range(120):
        start = rng.randrange(-1500, 2000)  # some before the first month
        tickets.append(ticket(f"T{t}", resolved=at(start + rng.randrange(1, 900)) if rng.random() < 0.8 else None))
        for _ in range(rng.randrange(1, 4)):
            rows.append((len(rows), f"T{t}", rng.randrange(3), "D1", at(start)))
            start += rng.randrange(0, 200)
    first, as_of = dt.datetime(2016, 11, 1), dt.datetime(2017, 2, 1)
    ends, holds, by_ticket = {t["service_order_id"]: t["service_order_resolution_time"] for t in tickets}, [], {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        by_ticket.setdefault(r[1], []).append(r)
    for name, own in by_ticket.items():
        own = [r for i, r in enumerate(own) if i == 0 or own[i - 1][2] != r[2]]
        for r, following in zip(own, [*own[1:], None]):
            holds.append((r[2], r[4], following[4] if following else ends[name] or as_of))
    expected, now = {}, first
    while now < as_of:  # all times are whole hours
        for employee in range(3):
            held = sum(e == employee and a <= now < b for e, a, b in holds)
            key = (employee, now.date().replace(day=1))
            if held > expected.get(key, (0,))[0]:
                expected[key] = (held, now)
        now += dt.timedelta(hours=1)
    found = engineer_peak_load(log(spark, rows).repartition(9), table(spark, "service_order", tickets), first, as_of)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == expected


def test_path_order_survives_any_partitioning(spark):
    rows = [(i, "T1", 1, d, at(i // 2)) for i, d in enumerate(["D2", "D2 ", "D4", "D2", "D3", "D3"])]
    so = table(spark, "service_order", [ticket("T1", created=DAY, resolved=at(6)), ticket("T2", created=DAY, resolved=at(6))])
    for parts in (1, 5):
        (r,) = department_paths(log(spark, rows[::-1]).repartition(parts), so).collect()
        assert (r.path, r.tickets, float(r.share_pct), r.mean_hours) == (["D2", "D4", "D2", "D3"], 1, 100.0, 6.0)


def closed(n, day, hours, fault):
    resolved = dt.datetime(2016, 11, 1) + dt.timedelta(days=day)
    return [ticket("T", created=resolved - dt.timedelta(hours=hours), resolved=resolved, call_center_comments=fault) for _ in range(n)]


def test_shift_in_mix_is_no_effect(spark):
    # Fault a is always within the SLA of 5 hours, b never; after the change there are more of a.
    rows = closed(2, 1, 1, "a") + closed(8, 1, 9, "b ") + closed(9, 20, 1, "a  ") + closed(3, 20, 9, "b") + closed(5, 20, 1, None)
    (r,) = process_change_effect(table(spark, "service_order", rows), table(spark, "bank", [bank()])).collect()
    assert tuple(r) == ("First Bank", 10, 12, 20.0, 20.0, 0.0)


def test_planted_change_day_is_found_and_steady_data_has_none(spark):
    planted = [t for d in range(20) for t in closed(10, d, 1 if d >= 12 else 9, "a")]
    steady = [{**t, "bank_id": "B02"} for d in range(20) for t in closed(5, d, 1, "a") + closed(5, d, 9, "a")]
    banks = table(spark, "bank", [bank(), bank("B02", "Steady")])
    found = {r.bank_name: r for r in compliance_change_day(table(spark, "service_order", planted + steady), banks).collect()}
    assert found["First Bank"].change_day == dt.date(2016, 11, 13) and found["First Bank"].pct_after == 100.0
    assert found["Steady"].change_day is None and found["Steady"].score == 0.0 and found["Steady"].total_calls == 200
