"""SLA reports: per-ticket verdicts, breaches and compliance before and after the change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdesk.functions import (
    blank_to_null,
    compat_breach_hours,
    compat_hours,
    elapsed_hours,
    elapsed_hours_exact,
    percent_of_total,
    period_label,
    rtrim_id,
)
from termdesk.functions.metrics import is_before
from termdesk.params import DEFAULT_CUTOFF
from termdesk.plans.common import (
    sql_hundredths,
    sql_percent,
    closed,
    created,
    resolved,
    resolved_in,
    with_bank,
    with_hours,
    with_verdict,
    within_count,
)


def sla_compliance(so: DataFrame, bank: DataFrame, period: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per bank name, closed tickets resolved in the period and the share within SLA.

    Each ticket is compared with its own bank id's SLA before grouping by name, since
    one name can cover ids with different SLAs. The total includes tickets whose
    creation time is NULL; those are never within SLA.
    """
    kept = with_hours(with_bank(resolved_in(closed(so), period, cutoff), bank, "bank_name", "sla_time"))
    return (
        kept.groupBy("bank_name")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            within_count(F.col("resolution_hours"), F.col("sla_time")).alias("calls_within_sla"),
        )
        .withColumn("compliance_pct", percent_of_total(F.col("calls_within_sla"), F.col("total_calls")))
        .orderBy("bank_name")
    )


def sla_compliance_before(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return sla_compliance(so, bank, "before", cutoff)


def sla_compliance_after(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return sla_compliance(so, bank, "after", cutoff)


def resolution_history(
    so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, sort: bool = True
) -> DataFrame:
    """Every closed ticket with hours, SLA, verdict and period, by bank id.

    The id breaks ties so the range partitioner can split a bank holding a large share
    of tickets across several sort tasks.
    """
    out = with_verdict(with_hours(with_bank(closed(so), bank, "sla_time")), cutoff).select(
        "service_order_id", "bank_id", "resolution_hours", "sla_time", "is_within_sla", "period"
    )
    return out.orderBy("bank_id", "service_order_id") if sort else out


def engineer_sla(
    assignment: DataFrame,
    so: DataFrame,
    bank: DataFrame,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    sort: bool = True,
) -> DataFrame:
    """One row per assignment of a closed ticket: hours against SLA and the period.

    Tickets are filtered and joined to the bank first, so the assignment bridge meets
    only closed tickets. Both sides are keyed by the trimmed ticket id.
    """
    tickets = with_verdict(with_hours(with_bank(closed(so), bank, "sla_time")), cutoff).select(
        rtrim_id(F.col("service_order_id")).alias("sid"),
        "resolution_hours",
        "sla_time",
        "is_within_sla",
        "period",
    )
    bridge = assignment.select(rtrim_id(F.col("service_order_id")).alias("sid"), "employee_id")
    out = bridge.join(tickets, "sid", "inner").select(
        F.col("sid").alias("service_order_id"),
        "employee_id",
        "resolution_hours",
        "sla_time",
        "is_within_sla",
        "period",
    )
    return out.orderBy(F.desc("period"), "service_order_id", "employee_id") if sort else out


def sla_breaches_before(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Closed tickets resolved before the cutoff whose true rounded hours exceed the SLA."""
    kept = with_hours(with_bank(resolved_in(closed(so), "before", cutoff), bank, "sla_time"))
    return kept.where(F.col("resolution_hours") > F.col("sla_time")).select(
        "bank_id",
        "service_order_id",
        "resolution_hours",
        "sla_time",
        blank_to_null(F.col("engineer_comments")).alias("engineer_comments"),
    )


def sla_breaches_before_compat(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The breach report with the source's literal filter, which compares times of day only.

    The displayed hours use the literal day-of-month formula; a multi-day ticket can
    therefore be missed when its time of day is within the SLA.
    """
    kept = with_bank(resolved_in(closed(so), "before", cutoff), bank, "sla_time")
    return kept.where(compat_breach_hours(created(), resolved()) > F.col("sla_time")).select(
        "bank_id",
        "service_order_id",
        compat_hours(created(), resolved()).alias("resolution_hours"),
        "sla_time",
        blank_to_null(F.col("engineer_comments")).alias("engineer_comments"),
    )


def resolution_hours_compat(so: DataFrame) -> DataFrame:
    """Per ticket, true elapsed hours beside the literal formula that ignores month and year."""
    return so.select(
        "service_order_id",
        elapsed_hours(created(), resolved()).alias("resolution_hours"),
        compat_hours(created(), resolved()).alias("resolution_hours_compat"),
    )


def _closed_resolved(so: DataFrame, bank: DataFrame, *cols: str) -> DataFrame:
    return with_hours(with_bank(closed(so).where(resolved().isNotNull()), bank, *cols))


def sla_compliance_by_period(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Compliance per bank name and period in one pass over the tickets."""
    return _by_period(so, bank, cutoff)


def sla_compliance_with_intake(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The same over loaded tickets, with the number of calls that an intake batch brought."""
    return _by_period(so, bank, cutoff, F.count("batch_no").alias("intake_calls"))


def _by_period(so: DataFrame, bank: DataFrame, cutoff: dt.datetime, *further: Column) -> DataFrame:
    kept = _closed_resolved(so, bank, "bank_name", "sla_time").withColumn("period", period_label(resolved(), cutoff))
    return (
        kept.groupBy("bank_name", "period")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            *further,
            within_count(F.col("resolution_hours"), F.col("sla_time")).alias("calls_within_sla"),
        )
        .withColumn("compliance_pct", percent_of_total(F.col("calls_within_sla"), F.col("total_calls")))
    )


def compliance_change_by_bank(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per bank name, compliance before and after and the change in percentage points."""
    kept = _closed_resolved(so, bank, "bank_name", "sla_time").withColumn("before", is_before(resolved(), cutoff))
    ok = F.coalesce(F.col("resolution_hours") <= F.col("sla_time"), F.lit(False))
    agg = kept.groupBy("bank_name").agg(
        F.count_if(F.col("before")).alias("calls_before"),
        F.count_if(F.col("before") & ok).alias("within_before"),
        F.count_if(~F.col("before")).alias("calls_after"),
        F.count_if(~F.col("before") & ok).alias("within_after"),
    )
    pct_before = percent_of_total(F.col("within_before"), F.col("calls_before"))
    pct_after = percent_of_total(F.col("within_after"), F.col("calls_after"))
    return agg.select(
        "bank_name",
        "calls_before",
        pct_before.alias("pct_before"),
        "calls_after",
        pct_after.alias("pct_after"),
        (pct_after - pct_before).cast("decimal(6,2)").alias("change_points"),
    )


def sla_compliance_monthly(so: DataFrame, bank: DataFrame) -> DataFrame:
    """Compliance per bank id and calendar month of resolution."""
    kept = _closed_resolved(so, bank, "sla_time").withColumn("month", F.trunc(resolved().cast("date"), "month"))
    return (
        kept.groupBy("bank_id", "month")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            within_count(F.col("resolution_hours"), F.col("sla_time")).alias("calls_within_sla"),
        )
        .withColumn("compliance_pct", percent_of_total(F.col("calls_within_sla"), F.col("total_calls")))
    )


def engineer_compliance(
    assignment: DataFrame, so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Per engineer and period, closed tickets assigned to them and the share within SLA.

    Assignment pairs are de-duplicated before the join, so a ticket counts once per
    engineer however many departments it was assigned under. The aggregation is
    partial on the map side, which absorbs an engineer holding a large share of rows.
    """
    tickets = with_hours(with_bank(closed(so), bank, "sla_time")).select(
        rtrim_id(F.col("service_order_id")).alias("sid"),
        period_label(resolved(), cutoff).alias("period"),
        F.coalesce(F.col("resolution_hours") <= F.col("sla_time"), F.lit(False)).alias("ok"),
    )
    pairs = assignment.select(rtrim_id(F.col("service_order_id")).alias("sid"), "employee_id").distinct()
    return (
        pairs.join(tickets, "sid", "inner")
        .groupBy("employee_id", "period")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("ok")).alias("tickets_within_sla"))
        .withColumn("compliance_pct", percent_of_total(F.col("tickets_within_sla"), F.col("tickets")))
    )


def resolution_hours_quantiles(
    so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, accuracy: int = 20000
) -> DataFrame:
    """Approximate median and 90th percentile of unrounded hours per bank name and period.

    ``percentile_approx`` keeps a mergeable sketch per group, so no group is gathered
    into one task; its rank error is at most 1 / accuracy of the group size.
    """
    kept = (
        with_bank(closed(so).where(created().isNotNull() & resolved().isNotNull()), bank, "bank_name")
        .withColumn("hours", elapsed_hours_exact(created(), resolved()).cast("double"))
        .withColumn("period", period_label(resolved(), cutoff))
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        kept.groupBy("bank_name", "period")
        .agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
        .select(
            "bank_name",
            "period",
            "tickets",
            F.col("q")[0].alias("p50_hours"),
            F.col("q")[1].alias("p90_hours"),
        )
    )



# Reference SQL (DuckDB) over tables registered under their own names.
_H = sql_hundredths("s.service_order_creation_time", "s.service_order_resolution_time")
_CUT = "TIMESTAMP '2016-11-16 00:00:00'"


def _compliance_sql(period_filter: str) -> str:
    return f"""
WITH k AS (
  SELECT b.bank_name, {_H} AS h, b.sla_time
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed' AND s.service_order_resolution_time {period_filter}
)
SELECT bank_name, count(*)::BIGINT AS total_calls,
       count_if(h <= sla_time * 100)::BIGINT AS calls_within_sla,
       {sql_percent('count_if(h <= sla_time * 100)', 'count(*)')} AS compliance_pct
FROM k GROUP BY bank_name ORDER BY bank_name
"""


SLA_COMPLIANCE_BEFORE_SQL = _compliance_sql(f"< {_CUT}")
SLA_COMPLIANCE_AFTER_SQL = _compliance_sql(f">= {_CUT}")

RESOLUTION_HISTORY_SQL = f"""
SELECT s.service_order_id, s.bank_id, {_H} / 100.0 AS resolution_hours, b.sla_time,
       CASE WHEN {_H} <= b.sla_time * 100 THEN 'Yes' ELSE 'No' END AS is_within_sla,
       CASE WHEN s.service_order_resolution_time < {_CUT} THEN 'Before Solution' ELSE 'After Solution' END AS period
FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
WHERE s.service_order_status = 'Closed'
ORDER BY s.bank_id
"""

ENGINEER_SLA_SQL = f"""
SELECT rtrim(s.service_order_id) AS service_order_id, a.employee_id, {_H} / 100.0 AS resolution_hours, b.sla_time,
       CASE WHEN {_H} <= b.sla_time * 100 THEN 'Yes' ELSE 'No' END AS is_within_sla,
       CASE WHEN s.service_order_resolution_time < {_CUT} THEN 'Before Solution' ELSE 'After Solution' END AS period
FROM service_order_assignment a
JOIN service_order s ON rtrim(a.service_order_id) = rtrim(s.service_order_id)
JOIN bank b ON s.bank_id = b.bank_id
WHERE s.service_order_status = 'Closed'
ORDER BY period DESC
"""

SLA_BREACHES_BEFORE_SQL = f"""
SELECT s.bank_id, s.service_order_id, {_H} / 100.0 AS resolution_hours, b.sla_time,
       nullif(s.engineer_comments, '') AS engineer_comments
FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
WHERE s.service_order_status = 'Closed' AND s.service_order_resolution_time < {_CUT}
  AND {_H} > b.sla_time * 100
"""


def _sql_fields(ts: str, with_day: bool) -> str:
    # Time as whole microseconds since the start of the month (or of the day).
    day = f"(extract(day FROM {ts}) * 86400000000)" if with_day else "0"
    return (
        f"({day} + extract(hour FROM {ts}) * 3600000000 + extract(minute FROM {ts}) * 60000000"
        f" + extract(microseconds FROM {ts}))"
    )


def _sql_round_us(us: str) -> str:
    return f"(sign({us}) * ((abs({us}) + 18000000) // 36000000))"


_COMPAT = _sql_round_us(
    f"({_sql_fields('s.service_order_resolution_time', True)} - {_sql_fields('s.service_order_creation_time', True)})"
)
_COMPAT_DAYLESS = _sql_round_us(
    f"({_sql_fields('s.service_order_resolution_time', False)} - {_sql_fields('s.service_order_creation_time', False)})"
)

RESOLUTION_HOURS_COMPAT_SQL = f"""
SELECT s.service_order_id, {_H} / 100.0 AS resolution_hours, {_COMPAT} / 100.0 AS resolution_hours_compat
FROM service_order s
"""

SLA_BREACHES_BEFORE_COMPAT_SQL = f"""
SELECT s.bank_id, s.service_order_id, {_COMPAT} / 100.0 AS resolution_hours, b.sla_time,
       nullif(s.engineer_comments, '') AS engineer_comments
FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
WHERE s.service_order_status = 'Closed' AND s.service_order_resolution_time < {_CUT}
  AND {_COMPAT_DAYLESS} > b.sla_time * 100
"""

_CLOSED_RESOLVED = f"""
  SELECT s.*, b.bank_name, b.sla_time, {_H} AS h,
         CASE WHEN s.service_order_resolution_time < {_CUT} THEN 'Before Solution' ELSE 'After Solution' END AS period
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed' AND s.service_order_resolution_time IS NOT NULL
"""

SLA_COMPLIANCE_BY_PERIOD_SQL = f"""
WITH k AS ({_CLOSED_RESOLVED})
SELECT bank_name, period, count(*)::BIGINT AS total_calls, count_if(h <= sla_time * 100)::BIGINT AS calls_within_sla,
       {sql_percent('count_if(h <= sla_time * 100)', 'count(*)')} AS compliance_pct
FROM k GROUP BY bank_name, period
"""

COMPLIANCE_CHANGE_BY_BANK_SQL = f"""
WITH k AS ({_CLOSED_RESOLVED}),
g AS (
  SELECT bank_name,
         count_if(period = 'Before Solution')::BIGINT AS cb,
         count_if(period = 'Before Solution' AND h <= sla_time * 100)::BIGINT AS wb,
         count_if(period = 'After Solution')::BIGINT AS ca,
         count_if(period = 'After Solution' AND h <= sla_time * 100)::BIGINT AS wa
  FROM k GROUP BY bank_name
)
SELECT bank_name, cb AS calls_before, {sql_percent('wb', 'cb')} AS pct_before,
       ca AS calls_after, {sql_percent('wa', 'ca')} AS pct_after,
       round({sql_percent('wa', 'ca')} - {sql_percent('wb', 'cb')}, 2) AS change_points
FROM g
"""

SLA_COMPLIANCE_MONTHLY_SQL = f"""
WITH k AS ({_CLOSED_RESOLVED})
SELECT bank_id, CAST(date_trunc('month', service_order_resolution_time) AS DATE) AS month,
       count(*)::BIGINT AS total_calls, count_if(h <= sla_time * 100)::BIGINT AS calls_within_sla,
       {sql_percent('count_if(h <= sla_time * 100)', 'count(*)')} AS compliance_pct
FROM k GROUP BY ALL
"""

ENGINEER_COMPLIANCE_SQL = f"""
WITH t AS (
  SELECT rtrim(s.service_order_id) AS sid, {_H} AS h, b.sla_time,
         CASE WHEN s.service_order_resolution_time < {_CUT} THEN 'Before Solution' ELSE 'After Solution' END AS period
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed'
),
p AS (SELECT DISTINCT rtrim(service_order_id) AS sid, employee_id FROM service_order_assignment)
SELECT p.employee_id, t.period, count(*)::BIGINT AS tickets,
       count_if(t.h <= t.sla_time * 100)::BIGINT AS tickets_within_sla,
       {sql_percent('count_if(t.h <= t.sla_time * 100)', 'count(*)')} AS compliance_pct
FROM p JOIN t ON p.sid = t.sid GROUP BY ALL
"""

RESOLUTION_HOURS_QUANTILES_SQL = f"""
WITH k AS (
  SELECT b.bank_name,
         date_diff('microsecond', s.service_order_creation_time, s.service_order_resolution_time) / 3600000000.0 AS hours,
         CASE WHEN s.service_order_resolution_time < {_CUT} THEN 'Before Solution' ELSE 'After Solution' END AS period
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed'
    AND s.service_order_creation_time IS NOT NULL AND s.service_order_resolution_time IS NOT NULL
)
SELECT bank_name, period, count(*)::BIGINT AS tickets,
       quantile_disc(hours, 0.5) AS p50_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM k GROUP BY ALL
"""


def sla_compliance_by_department(
    assignment: DataFrame, so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Per assigning department and period, closed tickets it handled and the share within SLA.

    Shows whether the phone-first change helped every team. A ticket counts once per
    department however many of its engineers were assigned under it; (ticket,
    department) pairs are de-duplicated before the join.
    """
    tickets = with_hours(with_bank(closed(so).where(resolved().isNotNull()), bank, "sla_time")).select(
        rtrim_id(F.col("service_order_id")).alias("sid"),
        period_label(resolved(), cutoff).alias("period"),
        F.coalesce(F.col("resolution_hours") <= F.col("sla_time"), F.lit(False)).alias("ok"),
    )
    pairs = assignment.select(
        rtrim_id(F.col("service_order_id")).alias("sid"), rtrim_id(F.col("department_id")).alias("department_id")
    ).distinct()
    return (
        pairs.join(tickets, "sid", "inner")
        .groupBy("department_id", "period")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("ok")).alias("tickets_within_sla"))
        .withColumn("compliance_pct", percent_of_total(F.col("tickets_within_sla"), F.col("tickets")))
    )


SLA_COMPLIANCE_BY_DEPARTMENT_SQL = f"""
WITH t AS (
  SELECT rtrim(s.service_order_id) AS sid, {_H} AS h, b.sla_time,
         CASE WHEN s.service_order_resolution_time < {_CUT} THEN 'Before Solution' ELSE 'After Solution' END AS period
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed' AND s.service_order_resolution_time IS NOT NULL
),
p AS (SELECT DISTINCT rtrim(service_order_id) AS sid, nullif(rtrim(department_id), '') AS department_id
      FROM service_order_assignment)
SELECT p.department_id, t.period, count(*)::BIGINT AS tickets,
       count_if(t.h <= t.sla_time * 100)::BIGINT AS tickets_within_sla,
       {sql_percent('count_if(t.h <= t.sla_time * 100)', 'count(*)')} AS compliance_pct
FROM p JOIN t ON p.sid = t.sid GROUP BY ALL
"""


def compliance_by_assignee_count(
    assignment: DataFrame, so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Per period and number of engineers on a closed ticket: tickets, mean hours, compliance.

    Shows whether tickets handed between engineers take longer. Engineers are counted
    per ticket from de-duplicated (ticket, engineer) pairs, pre-aggregated before the
    join; tickets without an assignment count under 0.
    """
    per_ticket = (
        assignment.select(rtrim_id(F.col("service_order_id")).alias("sid"), "employee_id")
        .distinct()
        .groupBy("sid")
        .agg(F.count(F.lit(1)).cast("int").alias("engineers"))
    )
    tickets = with_hours(with_bank(closed(so), bank, "sla_time")).select(
        rtrim_id(F.col("service_order_id")).alias("sid"),
        "resolution_hours",
        period_label(resolved(), cutoff).alias("period"),
        F.coalesce(F.col("resolution_hours") <= F.col("sla_time"), F.lit(False)).alias("ok"),
    )
    return (
        tickets.join(per_ticket, "sid", "left")
        .withColumn("engineers", F.coalesce(F.col("engineers"), F.lit(0)))
        .groupBy("period", "engineers")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.round(F.avg("resolution_hours"), 2).cast("decimal(10,2)").alias("mean_resolution_hours"),
            F.count_if(F.col("ok")).alias("calls_within_sla"),
        )
        .withColumn("compliance_pct", percent_of_total(F.col("calls_within_sla"), F.col("tickets")))
    )


COMPLIANCE_BY_ASSIGNEE_COUNT_SQL = f"""
WITH e AS (
  SELECT sid, count(*) AS engineers
  FROM (SELECT DISTINCT rtrim(service_order_id) AS sid, employee_id FROM service_order_assignment) GROUP BY sid
), t AS (
  SELECT rtrim(s.service_order_id) AS sid, {_H} AS h, b.sla_time,
         CASE WHEN s.service_order_resolution_time < {_CUT} THEN 'Before Solution' ELSE 'After Solution' END AS period
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed'
)
SELECT t.period, coalesce(e.engineers, 0)::INTEGER AS engineers, count(*)::BIGINT AS tickets,
       round(avg(t.h / 100.0), 2) AS mean_resolution_hours,
       count_if(t.h <= t.sla_time * 100)::BIGINT AS calls_within_sla,
       {sql_percent('count_if(t.h <= t.sla_time * 100)', 'count(*)')} AS compliance_pct
FROM t LEFT JOIN e ON t.sid = e.sid GROUP BY ALL
"""
