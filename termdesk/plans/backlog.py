"""Backlog: open tickets at an instant, open tickets per day, and repeat faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdesk.functions import elapsed_hours, percent_of_total, period_label, rtrim_id
from termdesk.functions.metrics import ntz
from termdesk.operators.latest_before import latest_build_before_probe
from termdesk.operators.open_intervals import open_at_day_end
from termdesk.params import DEFAULT_CUTOFF, STATUS_CLOSED
from termdesk.plans.common import closed, created, opened, resolved, sql_hundredths, with_bank

DEFAULT_AS_OF = dt.datetime(2017, 2, 1, 0, 0, 0)
FIRST_DAY = dt.date(2016, 6, 1)
LAST_DAY = dt.date(2017, 1, 31)
REPEAT_WINDOW_SECONDS = 7 * 24 * 3600


def open_backlog(so: DataFrame, bank: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per bank id (NULL its own row): open tickets, the oldest, and those past their SLA at ``as_of``."""
    age_seconds = (ntz(as_of) - created()).cast("decimal(20,6)")
    rows = opened(so).join(bank.select("bank_id", "sla_time"), "bank_id", "left")
    overdue = created().isNotNull() & F.col("sla_time").isNotNull() & (age_seconds > F.col("sla_time") * 3600)
    return rows.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.min(created()).alias("oldest_creation_time"),
        F.count_if(F.coalesce(overdue, F.lit(False))).alias("overdue_tickets"),
    )


def daily_backlog(
    so: DataFrame, bank: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """For each day and bank name, tickets open at the end of that day; status is ignored."""
    rows = so.where(created().isNotNull()).join(bank.select("bank_id", "bank_name"), "bank_id", "inner")
    return open_at_day_end(
        rows,
        "bank_name",
        "service_order_creation_time",
        "service_order_resolution_time",
        first_day,
        last_day,
    )


def repeat_faults(
    so: DataFrame, window_seconds: int = REPEAT_WINDOW_SECONDS, bucket_seconds: int = 86400
) -> DataFrame:
    """Tickets raised on a terminal within the window after another ticket on it was resolved.

    The previous ticket is the closed one on the same terminal with the latest
    resolution at or before this ticket's creation, ties to the greatest id.
    """
    tid = F.col("terminal_id")
    build = (
        so.where((F.col("service_order_status") == F.lit(STATUS_CLOSED)) & resolved().isNotNull() & tid.isNotNull())
        .select(tid.alias("terminal_id"), resolved().alias("time"), F.col("service_order_id").alias("id"))
    )
    probe = so.where(tid.isNotNull() & created().isNotNull()).select(
        tid.alias("terminal_id"), created().alias("time"), F.col("service_order_id").alias("id")
    )
    m = latest_build_before_probe(build, probe, "terminal_id", window_seconds, bucket_seconds)
    return m.select(
        F.col("id").alias("service_order_id"),
        "terminal_id",
        F.col("match_id").alias("previous_service_order_id"),
        elapsed_hours(F.col("match_time"), F.col("time")).alias("hours_since_previous"),
    )


# Reference SQL (DuckDB) over tables registered under their own names.
OPEN_BACKLOG_SQL = """
SELECT s.bank_id, count(*)::BIGINT AS open_tickets, min(s.service_order_creation_time) AS oldest_creation_time,
       count_if(s.service_order_creation_time IS NOT NULL AND b.sla_time IS NOT NULL
                AND date_diff('microsecond', s.service_order_creation_time, TIMESTAMP '2017-02-01 00:00:00')
                    > b.sla_time * 3600000000::BIGINT)::BIGINT AS overdue_tickets
FROM service_order s LEFT JOIN bank b ON s.bank_id = b.bank_id
WHERE s.service_order_status = 'Open'
GROUP BY s.bank_id
"""

DAILY_BACKLOG_SQL = """
WITH d AS (
  SELECT CAST(x AS DATE) AS day, CAST(x AS TIMESTAMP) + INTERVAL 1 DAY AS t
  FROM generate_series(TIMESTAMP '2016-06-01', TIMESTAMP '2017-01-31', INTERVAL 1 DAY) g(x)
)
SELECT b.bank_name, d.day, count(*)::BIGINT AS open_tickets
FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
JOIN d ON s.service_order_creation_time < d.t
      AND (s.service_order_resolution_time IS NULL OR s.service_order_resolution_time >= d.t)
WHERE s.service_order_creation_time IS NOT NULL
GROUP BY ALL
"""

REPEAT_FAULTS_SQL = f"""
WITH p AS (
  SELECT service_order_id, terminal_id AS tid, service_order_resolution_time AS r FROM service_order
  WHERE service_order_status = 'Closed' AND service_order_resolution_time IS NOT NULL
    AND terminal_id IS NOT NULL
), t AS (
  SELECT service_order_id, terminal_id AS tid, service_order_creation_time AS c FROM service_order
  WHERE service_order_creation_time IS NOT NULL AND terminal_id IS NOT NULL
), m AS (
  SELECT t.service_order_id, t.tid, t.c, p.service_order_id AS pid, p.r,
         row_number() OVER (PARTITION BY t.service_order_id ORDER BY p.r DESC, p.service_order_id DESC) AS rn
  FROM t JOIN p ON t.tid = p.tid AND p.service_order_id <> t.service_order_id AND p.r <= t.c
              AND date_diff('microsecond', p.r, t.c) <= 604800000000
)
SELECT service_order_id, tid AS terminal_id, pid AS previous_service_order_id,
       {sql_hundredths('r', 'c')} / 100.0 AS hours_since_previous
FROM m WHERE rn = 1
"""


# Age bands of open tickets, as (label, lower bound in hours); the last has no upper bound.
AGE_BANDS = (("under 1 day", 0), ("1 to 7 days", 24), ("7 to 30 days", 168), ("30 days or more", 720))


def backlog_age_profile(so: DataFrame, bank: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open tickets per bank id (NULL its own row) and age band at ``as_of``, with those past SLA.

    Age is ``as_of`` minus creation in exact hours; tickets without a creation time form
    the band 'unknown', and tickets created after ``as_of`` the band 'not yet created'.
    """
    age_hours = (ntz(as_of) - created()).cast("decimal(20,6)") / F.lit(3600)
    band = F.when(created().isNull(), F.lit("unknown")).when(age_hours < 0, F.lit("not yet created"))
    for label, lower in reversed(AGE_BANDS):
        band = band.when(age_hours >= lower, F.lit(label))
    rows = opened(so).join(bank.select("bank_id", "sla_time"), "bank_id", "left")
    overdue = F.coalesce(age_hours > F.col("sla_time"), F.lit(False))
    return (
        rows.withColumn("age_band", band)
        .groupBy("bank_id", "age_band")
        .agg(F.count(F.lit(1)).alias("open_tickets"), F.count_if(overdue).alias("overdue_tickets"))
    )


BACKLOG_AGE_PROFILE_SQL = """
WITH o AS (
  SELECT s.bank_id, b.sla_time,
         date_diff('microsecond', s.service_order_creation_time, TIMESTAMP '2017-02-01 00:00:00') / 3600000000.0 AS age
  FROM service_order s LEFT JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Open'
)
SELECT bank_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 0 THEN 'not yet created'
            WHEN age >= 720 THEN '30 days or more' WHEN age >= 168 THEN '7 to 30 days'
            WHEN age >= 24 THEN '1 to 7 days' ELSE 'under 1 day' END AS age_band,
       count(*)::BIGINT AS open_tickets, count_if(coalesce(age > sla_time, false))::BIGINT AS overdue_tickets
FROM o GROUP BY ALL
"""


def _mirror(ts):
    """Reverse the time axis, so 'earliest at or after' becomes 'latest at or before'."""
    origin = F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")
    far = F.lit("2200-01-01 00:00:00").cast("timestamp_ntz")
    return far - (ts - origin)


def first_time_fix_rate(
    so: DataFrame,
    bank: DataFrame,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    window_seconds: int = REPEAT_WINDOW_SECONDS,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Per bank name and period, closed tickets fixed the first time.

    A closed ticket is fixed the first time when no other ticket is raised on its
    terminal within the window after its resolution. The first later ticket is found
    with the as-of operator on a reversed time axis; tickets without a terminal or a
    resolution time count as fixed.
    """
    tid = rtrim_id(F.col("terminal_id"))
    fixed = so.where(
        (F.col("service_order_status") == F.lit(STATUS_CLOSED)) & resolved().isNotNull() & tid.isNotNull()
    )
    later = so.where(tid.isNotNull() & created().isNotNull()).select(
        tid.alias("terminal_id"), _mirror(created()).alias("time"), F.col("service_order_id").alias("id")
    )
    probes = fixed.select(
        tid.alias("terminal_id"), _mirror(resolved()).alias("time"), F.col("service_order_id").alias("id")
    )
    repeated = latest_build_before_probe(later, probes, "terminal_id", window_seconds, bucket_seconds).select(
        F.col("id").alias("service_order_id"), F.lit(True).alias("_repeat")
    )
    kept = with_bank(closed(so), bank, "bank_name").join(repeated, "service_order_id", "left")
    first_time = F.col("_repeat").isNull()
    return (
        kept.groupBy("bank_name", period_label(resolved(), cutoff).alias("period"))
        .agg(F.count(F.lit(1)).alias("closed_tickets"), F.count_if(first_time).alias("first_time_fixes"))
        .withColumn("first_time_fix_pct", percent_of_total(F.col("first_time_fixes"), F.col("closed_tickets")))
    )


FIRST_TIME_FIX_RATE_SQL = """
WITH c AS (
  SELECT s.service_order_id, b.bank_name, nullif(rtrim(s.terminal_id), '') AS tid, s.service_order_resolution_time AS r,
         CASE WHEN s.service_order_resolution_time < TIMESTAMP '2016-11-16 00:00:00'
              THEN 'Before Solution' ELSE 'After Solution' END AS period
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed'
), k AS (
  SELECT c.*, r IS NOT NULL AND tid IS NOT NULL AND EXISTS (
    SELECT 1 FROM service_order t
    WHERE nullif(rtrim(t.terminal_id), '') = c.tid AND t.service_order_id <> c.service_order_id
      AND t.service_order_creation_time >= c.r
      AND date_diff('microsecond', c.r, t.service_order_creation_time) <= 604800000000
  ) AS repeat
  FROM c
)
SELECT bank_name, period, count(*)::BIGINT AS closed_tickets, count_if(NOT repeat)::BIGINT AS first_time_fixes,
       CASE WHEN count(*) > 0 THEN ((20000 * count_if(NOT repeat) + count(*)) // (2 * count(*))) / 100.0 END
         AS first_time_fix_pct
FROM k GROUP BY ALL
"""
