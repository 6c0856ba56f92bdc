"""Edge cases of the reports on small invented rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from termdesk.functions import hours_text, timestamp_text
from termdesk.plans import banks, causes, sla, summaries
from tests.rows import T, bank, table, ticket

CUT = dt.datetime(2016, 11, 16)


def test_month_crossing_true_and_literal_hours(spark):
    so = table(spark, "service_order", [ticket("S1", created=T(2016, 1, 31, 23), resolved=T(2016, 2, 1, 1))])
    row = sla.resolution_hours_compat(so).first()
    assert row.resolution_hours == Decimal("2.00")
    assert row.resolution_hours_compat == Decimal("-742.00")


def test_multi_day_breach_listed_by_default_missed_by_literal_filter(spark):
    so = table(spark, "service_order", [ticket("S1", created=T(2016, 10, 1, 8), resolved=T(2016, 10, 2, 9))])
    b = table(spark, "bank", [bank(sla=5)])
    assert [r.resolution_hours for r in sla.sla_breaches_before(so, b).collect()] == [Decimal("25.00")]
    assert sla.sla_breaches_before_compat(so, b).count() == 0


def test_cutoff_boundary(spark):
    so = table(
        spark,
        "service_order",
        [
            ticket("AT", created=T(2016, 11, 15), resolved=CUT),
            ticket("EARLY", created=T(2016, 11, 15), resolved=CUT - dt.timedelta(microseconds=1)),
        ],
    )
    b = table(spark, "bank", [bank(sla=100)])
    periods = {r.service_order_id: r.period for r in sla.resolution_history(so, b).collect()}
    assert periods == {"AT": "After Solution", "EARLY": "Before Solution"}


def test_sla_tie_rounds_before_comparing(spark):
    start = T(2016, 10, 1, 0)
    so = table(
        spark,
        "service_order",
        [
            ticket("S17", created=start, resolved=start + dt.timedelta(hours=5, seconds=17)),
            ticket("S18", created=start, resolved=start + dt.timedelta(hours=5, seconds=18)),
        ],
    )
    b = table(spark, "bank", [bank(sla=5)])
    got = {r.service_order_id: (r.resolution_hours, r.is_within_sla) for r in sla.resolution_history(so, b).collect()}
    assert got == {"S17": (Decimal("5.00"), "Yes"), "S18": (Decimal("5.01"), "No")}


def test_percentage_tie_rounds_half_up(spark):
    start = T(2016, 10, 1, 0)
    rows = [
        ticket(f"S{i}", created=start, resolved=start + dt.timedelta(hours=1 if i < 23 else 9)) for i in range(160)
    ]
    so = table(spark, "service_order", rows)
    b = table(spark, "bank", [bank(sla=5)])
    r = sla.sla_compliance_before(so, b, CUT).first()
    assert (r.total_calls, r.calls_within_sla, r.compliance_pct) == (160, 23, Decimal("14.38"))


def test_closed_without_resolution(spark):
    so = table(spark, "service_order", [ticket("S1", created=T(2016, 10, 1))])
    b = table(spark, "bank", [bank()])
    r = sla.resolution_history(so, b).first()
    assert (r.resolution_hours, r.is_within_sla, r.period) == (None, "No", "After Solution")
    assert sla.sla_compliance_before(so, b).count() == 0
    assert sla.sla_compliance_after(so, b).count() == 0


def test_null_creation_counts_in_total_not_within(spark):
    so = table(spark, "service_order", [ticket("S1", resolved=T(2016, 10, 1))])
    b = table(spark, "bank", [bank()])
    r = sla.sla_compliance_before(so, b).first()
    assert (r.total_calls, r.calls_within_sla) == (1, 0)


def test_empty_input(spark):
    so = table(spark, "service_order", [])
    assert causes.phone_fix_count(so).count() == 0
    r = causes.phone_fix_rate_after(so).first()
    assert (r.total_calls, r.calls_fixed_by_phone, r.phone_fix_pct) == (0, None, None)
    r = causes.reset_fix_rate_before(so).first()
    assert (r.total_calls, r.calls_fixed_by_reset, r.reset_fix_pct) == (0, None, None)


def test_comment_matching_is_exact(spark):
    # Made-up comments: the exact phrase, and near misses that must not count.
    comments = ["FIXED THROUGH PHONE", "fixed through phone", "FIXED THROUGH PHONE ", "RETRIED, FIXED THROUGH PHONE"]
    so = table(spark, "service_order", [ticket(f"S{i}", flm_comments=c) for i, c in enumerate(comments)])
    rows = causes.phone_fix_count(so).collect()
    assert [(r.calls_fixed_by_phone, r.flm_comments) for r in rows] == [(1, "FIXED THROUGH PHONE")]
    variants = {r.flm_comments: r.exact_match for r in causes.phone_fix_variants(so).collect()}
    assert variants == {c: c == "FIXED THROUGH PHONE" for c in comments}


def test_empty_comment(spark):
    so = table(
        spark,
        "service_order",
        [ticket("S1", resolved=T(2016, 10, 1), engineer_comments=""), ticket("S2", engineer_comments="  ")],
    )
    got = {r.service_order_id: r.engineer_comments for r in causes.engineer_comments(so).collect()}
    assert got == {"S1": "Comment not updated by Engineer", "S2": "  "}
    assert causes.root_causes_before(so).count() == 0


def test_tied_minimum_sla(spark):
    b = table(spark, "bank", [bank("B1", "A", 5), bank("B2", "B", 5), bank("B3", "B", 5), bank("B4", "C", 9)])
    assert sorted(r.bank_name for r in banks.strictest_sla_banks(b).collect()) == ["A", "B"]


def test_shared_ticket(spark):
    so = table(spark, "service_order", [ticket("S1", created=T(2016, 10, 1), resolved=T(2016, 10, 1, 2))])
    b = table(spark, "bank", [bank()])
    a = table(
        spark,
        "service_order_assignment",
        [
            {"service_order_id": "S1", "employee_id": 1, "department_id": "D1   "},
            {"service_order_id": "S1", "employee_id": 2, "department_id": "D1   "},
            {"service_order_id": "S1", "employee_id": 2, "department_id": "D2   "},
        ],
    )
    assert sla.engineer_sla(a, so, b).count() == 3
    assert sla.resolution_history(so, b).count() == 1
    per_engineer = {r.employee_id: r.tickets for r in sla.engineer_compliance(a, so, b).collect()}
    assert per_engineer == {1: 1, 2: 1}


def test_number_text(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("0.50", "7.90", "10.00", "0.00", "-0.25", "103.45")], "h decimal(10,2)")
    assert [r[0] for r in df.select(hours_text(F.col("h"))).collect()] == [".5", "7.9", "10", "0", "-.25", "103.45"]


def test_timestamp_text_ignores_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT timestamp_ntz'2016-03-13 02:30:00.120000' AS a, timestamp_ntz'2016-03-13 12:05:09' AS b,"
            " timestamp_ntz'2016-03-14 00:00:00' AS c"
        )
        row = df.select(timestamp_text(F.col("a")), timestamp_text(F.col("b")), timestamp_text(F.col("c"))).first()
        assert tuple(row) == (
            "13-MAR-16 02.30.00.120000 AM",
            "13-MAR-16 12.05.09.000000 PM",
            "14-MAR-16 12.00.00.000000 AM",
        )
        so = table(spark, "service_order", [ticket("S1", created=T(2016, 3, 13, 1), resolved=T(2016, 3, 13, 4))])
        assert sla.resolution_hours_compat(so).first().resolution_hours == Decimal("3.00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_order_summary_sentence(spark):
    so = table(
        spark,
        "service_order",
        [
            ticket("SO01", created=T(2016, 11, 1, 13, 5, 0, 500000), resolved=T(2016, 11, 1, 20, 59)),
            ticket("SO02", created=None, resolved=T(2016, 11, 2)),
        ],
    )
    got = {r.order_summary for r in summaries.order_summary_before(so).collect()}
    assert got == {
        "Service Order SO01        was created for this bank on 01-NOV-16 01.05.00.500000 PM and was resolved on"
        " 01-NOV-16 08.59.00.000000 PM in a duration of 7.9 hours",
        "Service Order SO02        was created for this bank on  and was resolved on 02-NOV-16 12.00.00.000000 AM"
        " in a duration of  hours",
    }
