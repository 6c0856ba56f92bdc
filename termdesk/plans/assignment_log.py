"""Who held which ticket, and when: reports over the log of assignments.

Log entries may arrive late and share a second, so a ticket's entries are always ordered by
``assigned_at`` and then by ``log_id``; entries without a time are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdesk.functions import elapsed_hours, percent_of_total, period_label
from termdesk.functions.metrics import ntz
from termdesk.params import DEFAULT_CUTOFF, DEFAULT_LOAD_TIME
from termdesk.plans.common import CREATED, RESOLVED, closed, created, resolved

FIRST_MONTH = dt.datetime(2016, 6, 1)


def ticket_holds(log: DataFrame, so: DataFrame) -> DataFrame:
    """Successive entries that name one employee, as one row with its start, end and step.

    A hold ends when the next one starts, the last one when the ticket is resolved.
    """
    in_order = Window.partitionBy("service_order_id").orderBy("assigned_at", "log_id")
    entries = log.where(F.col("assigned_at").isNotNull())
    first = ~F.col("employee_id").eqNullSafe(F.lag("employee_id").over(in_order)) | (F.row_number().over(in_order) == 1)
    holds = entries.withColumn("_first", first).where("_first").select(
        "service_order_id",
        F.row_number().over(in_order).alias("step"),
        "employee_id",
        F.rtrim("department_id").alias("department_id"),
        "assigned_at",
        F.lead("assigned_at").over(in_order).alias("_next"),
    )
    ends = so.select("service_order_id", F.col(RESOLVED).alias("_resolved"))
    return holds.join(ends, "service_order_id", "left").select(
        *holds.columns[:-1], F.coalesce("_next", "_resolved").alias("held_until"), (F.col("_next").isNull() & (F.col("step") == 1)).alias("only_hold")
    )


def engineer_handover_chain(log: DataFrame, so: DataFrame) -> DataFrame:
    """The holds, in order, of every ticket that passed from one engineer to another."""
    hours = elapsed_hours(F.col("assigned_at"), F.col("held_until"))
    return ticket_holds(log, so).where(~F.col("only_hold")).drop("only_hold").withColumn("held_hours", hours)


def engineer_peak_load(
    log: DataFrame, so: DataFrame, first_month: dt.datetime = FIRST_MONTH, as_of: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The most tickets each engineer held at one instant of each month, and the first such instant.

    Holds become events that add or take one ticket, summed by engineer and instant; each month that a
    hold reaches into gets an event of its own. Running counts are made day by day from the count that
    earlier days leave, so the work on a busy engineer is split over tasks.
    """
    start = F.greatest(F.col("assigned_at"), ntz(first_month))
    end = F.least(F.coalesce("held_until", ntz(as_of)), ntz(as_of))
    spans = ticket_holds(log, so).select("employee_id", start.alias("start"), end.alias("end")).where("start < end")
    next_month = (F.trunc("start", "month") + F.expr("INTERVAL 1 MONTH")).cast("timestamp_ntz")
    months = F.when(next_month < F.col("end"), F.sequence(next_month, F.col("end"), F.expr("INTERVAL 1 MONTH")))
    event = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    events = F.concat(
        F.array(event(F.col("start"), 1), event(F.col("end"), -1)), F.transform(F.coalesce(months, F.array()), lambda m: event(m, 0))
    )
    changes = (
        spans.select("employee_id", F.explode(events).alias("e"))
        .groupBy("employee_id", F.col("e.at").alias("at"))
        .agg(F.sum("e.change").alias("change"))
        .withColumn("day", F.col("at").cast("date"))
    )
    earlier = Window.partitionBy("employee_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("employee_id", "day").agg(F.sum("change").alias("_sum"))
    days = days.select("employee_id", "day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    running = F.sum("change").over(Window.partitionBy("employee_id", "day").orderBy("at"))
    held = changes.withColumn("_running", running).join(days, ["employee_id", "day"]).withColumn("held", F.col("_before") + F.col("_running"))
    peak = F.min(F.struct((-F.col("held")).alias("less"), F.col("at")))
    return (
        held.where((F.col("held") > 0) & (F.col("at") < ntz(as_of)))
        .groupBy("employee_id", F.trunc("day", "month").alias("month"))
        .agg(peak.alias("p"))
        .select("employee_id", "month", (-F.col("p.less")).alias("peak_tickets"), F.col("p.at").alias("peak_at"))
    )


def department_paths(log: DataFrame, so: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How many closed tickets took each route through the departments in each period, and how long they took."""
    entry = F.struct("assigned_at", "log_id", F.rtrim("department_id").alias("department"))
    visits = (
        log.where(F.col("assigned_at").isNotNull())
        .groupBy("service_order_id")
        .agg(F.array_sort(F.collect_list(entry)).alias("entries"))
        .select("service_order_id", F.col("entries.department").alias("all"))
    )
    changed = F.filter("all", lambda d, i: (i == 0) | (d != F.get("all", i - 1)))
    kept = closed(so).where(created().isNotNull() & resolved().isNotNull()).select("service_order_id", CREATED, RESOLVED)
    seconds = (resolved() - created()).cast("decimal(20,6)")
    paths = (
        kept.join(visits, "service_order_id")
        .groupBy(changed.alias("path"), period_label(resolved(), cutoff).alias("period"))
        .agg(F.count(F.lit(1)).alias("tickets"), (F.avg(seconds.cast("double")) / 3600).alias("mean_hours"))
    )
    totals = paths.groupBy("period").agg(F.sum("tickets").alias("_all"))
    share = percent_of_total(F.col("tickets"), F.col("_all")).alias("share_pct")
    return paths.join(totals, "period").select("path", "period", "tickets", share, "mean_hours")


# Reference SQL (DuckDB) over tables registered under their own names.
_HOLDS = """
entries AS (
  SELECT *, lag(employee_id) OVER w AS before FROM assignment_log WHERE assigned_at IS NOT NULL
  WINDOW w AS (PARTITION BY service_order_id ORDER BY assigned_at, log_id)
), holds AS (
  SELECT e.*, row_number() OVER w AS step, lead(assigned_at) OVER w AS following, count(*) OVER (PARTITION BY service_order_id) AS steps
  FROM entries e WHERE before IS DISTINCT FROM employee_id
  WINDOW w AS (PARTITION BY service_order_id ORDER BY assigned_at, log_id)
), ended AS (
  SELECT h.*, coalesce(following, s.service_order_resolution_time) AS held_until
  FROM holds h LEFT JOIN service_order s USING (service_order_id)
)
"""

ENGINEER_HANDOVER_CHAIN_SQL = f"""
WITH {_HOLDS}, timed AS (SELECT *, date_diff('microsecond', assigned_at, held_until) AS us FROM ended)
SELECT service_order_id, step, employee_id, rtrim(department_id) AS department_id, assigned_at, held_until,
       sign(us) * ((abs(us) + 18000000) // 36000000) / 100.0 AS held_hours
FROM timed WHERE steps > 1
"""

# Counts the holds around every instant at which a count can rise, without running sums.
ENGINEER_PEAK_LOAD_SQL = f"""
WITH {_HOLDS}, spans AS (
  SELECT employee_id, greatest(assigned_at, TIMESTAMP '2016-06-01') AS a,
         least(coalesce(held_until, TIMESTAMP '2017-02-01'), TIMESTAMP '2017-02-01') AS b
  FROM ended
), valid AS (SELECT * FROM spans WHERE a < b),
instants AS (
  SELECT employee_id, a AS moment FROM valid
  UNION SELECT employee_id, m FROM (SELECT DISTINCT employee_id FROM valid),
               generate_series(TIMESTAMP '2016-06-01', TIMESTAMP '2017-01-01', INTERVAL 1 MONTH) AS g(m)
), counted AS (
  SELECT i.employee_id, i.moment, count(*) AS n
  FROM instants i JOIN valid v ON v.employee_id = i.employee_id AND v.a <= i.moment AND i.moment < v.b
  GROUP BY ALL
)
SELECT employee_id, CAST(date_trunc('month', moment) AS DATE) AS month, max(n) AS peak_tickets, arg_min(moment, (-n, moment)) AS peak_at
FROM counted GROUP BY ALL
"""

DEPARTMENT_PATHS_SQL = """
WITH entries AS (
  SELECT *, rtrim(department_id) AS d, lag(rtrim(department_id)) OVER (PARTITION BY service_order_id ORDER BY assigned_at, log_id) AS before
  FROM assignment_log WHERE assigned_at IS NOT NULL
), routes AS (
  SELECT service_order_id, list(d ORDER BY assigned_at, log_id) AS path FROM entries WHERE before IS DISTINCT FROM d GROUP BY ALL
), kept AS (
  SELECT path, CASE WHEN service_order_resolution_time < TIMESTAMP '2016-11-16' THEN 'Before Solution' ELSE 'After Solution' END AS period,
         date_diff('microsecond', service_order_creation_time, service_order_resolution_time) / 3.6e9 AS hours
  FROM service_order JOIN routes USING (service_order_id)
  WHERE service_order_status = 'Closed' AND service_order_creation_time IS NOT NULL AND service_order_resolution_time IS NOT NULL
), counted AS (SELECT path, period, count(*) AS n, avg(hours) AS mean_hours FROM kept GROUP BY ALL),
shares AS (SELECT *, sum(n) OVER (PARTITION BY period)::BIGINT AS total FROM counted)
SELECT path, period, n AS tickets, ((20000 * n + total) // (2 * total)) / 100.0 AS share_pct, mean_hours FROM shares
"""
