"""Did the process change help? Comparisons that allow for mix, time and tickets still open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termdesk.functions import elapsed_hours
from termdesk.functions.metrics import is_before, ntz
from termdesk.params import DEFAULT_CUTOFF, DEFAULT_LOAD_TIME, PERIOD_AFTER, PERIOD_BEFORE, STATUS_CLOSED, STATUS_OPEN
from termdesk.plans.common import closed, created, resolved, with_bank, with_hours

STATUS_PENDING = "Pending"


def _judged(so: DataFrame, bank: DataFrame) -> DataFrame:
    """Closed and resolved tickets with their bank and whether they kept its SLA."""
    kept = with_hours(with_bank(closed(so).where(resolved().isNotNull()), bank, "bank_name", "sla_time"))
    return kept.withColumn("within", F.coalesce(F.col("resolution_hours") <= F.col("sla_time"), F.lit(False)))


def process_change_effect(so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Compliance per bank name before and after the change at one fixed mix of bank ids and faults.

    Tickets of one bank id and fault are a group. Groups with tickets in both periods are compared, each
    weighing as many as it had before; a mere shift of tickets between groups therefore changes nothing.
    """
    before = is_before(resolved(), cutoff)
    fault = F.coalesce(F.rtrim("call_center_comments"), F.lit("")).alias("fault")
    groups = (
        _judged(so.where(created().isNotNull()), bank)
        .groupBy("bank_name", "bank_id", fault)
        .agg(
            F.count_if(before).alias("n_before"),
            F.count_if(~before).alias("n_after"),
            F.count_if(before & F.col("within")).alias("within_before"),
            F.count_if(~before & F.col("within")).alias("within_after"),
        )
        .where("n_before > 0 and n_after > 0")
    )
    weight = F.sum("n_before")
    means = groups.groupBy("bank_name").agg(
        weight.alias("calls_before"),
        F.sum("n_after").alias("calls_after"),
        (100 * F.sum("within_before") / weight).alias("pct_before"),
        (100 * F.sum(F.col("within_after") / F.col("n_after") * F.col("n_before")) / weight).alias("pct_after"),
    )
    return means.withColumn("change_points", F.col("pct_after") - F.col("pct_before"))


def _chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Of the table ((a, b), (c, d)), without correction; NULL where a row or column is empty."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    cross = a * d - b * c
    return F.try_divide((a + b + c + d) * cross * cross, (a + b) * (c + d) * (a + c) * (b + d))


def compliance_change_day(so: DataFrame, bank: DataFrame, min_score: float = 12.0) -> DataFrame:
    """The day that best splits each bank name's tickets into a time of lower and one of higher compliance.

    Days are compared by the chi-square statistic of side against verdict, from running daily totals.
    Each side must hold a tenth of the tickets. Below ``min_score`` no day is reported.
    """
    days = _judged(so, bank).groupBy("bank_name", resolved().cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("within").alias("k")
    )
    whole = Window.partitionBy("bank_name")  # one row for each day
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sides = days.select(
        "bank_name",
        "day",
        F.sum("n").over(whole).alias("total"),
        F.sum("k").over(whole).alias("kept"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n1"),
        F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("k1"),
    )
    n2, k2 = F.col("total") - F.col("n1"), F.col("kept") - F.col("k1")
    wide = (10 * F.col("n1") >= F.col("total")) & (10 * n2 >= F.col("total"))
    score = F.when(wide, _chi_square(F.col("k1"), F.col("n1") - F.col("k1"), k2, n2 - k2))
    candidate = F.struct(
        (-score).alias("less"), F.col("day"), (100 * F.col("k1") / F.col("n1")).alias("pct_before"), (100 * k2 / n2).alias("pct_after")
    )
    best = sides.groupBy("bank_name").agg(F.max("total").alias("total_calls"), F.min(F.when(score.isNotNull(), candidate)).alias("b"))
    found = -F.col("b.less") >= min_score
    return best.select(
        "bank_name",
        "total_calls",
        (-F.col("b.less")).alias("score"),
        *(F.when(found, F.col(f"b.{c}")).alias(name) for c, name in (("day", "change_day"), ("pct_before", "pct_before"), ("pct_after", "pct_after"))),
    )


def time_to_resolution_curve(
    so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, as_of: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The Kaplan-Meier estimate of the share of tickets still unresolved after any number of hours.

    Open tickets count as at risk up to their present age. Tickets are first counted by hours, so the
    running sums of even the largest bank go over its distinct hours only.
    """
    status = F.col("service_order_status")
    done = (status == STATUS_CLOSED) & (resolved() >= created())
    waiting = status.isin(STATUS_OPEN, STATUS_PENDING) & resolved().isNull()
    kept = with_bank(so.where((created() < ntz(as_of)) & (done | waiting)), bank, "bank_name")
    counts = kept.groupBy(
        "bank_name",
        F.when(is_before(created(), cutoff), PERIOD_BEFORE).otherwise(PERIOD_AFTER).alias("period"),
        elapsed_hours(created(), F.coalesce(resolved(), ntz(as_of))).alias("hours"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(done).alias("resolved"))
    group = Window.partitionBy("bank_name", "period")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("hours"))))
    stays = F.sum(F.ln(1 - F.col("resolved") / F.col("at_risk"))).over(group.orderBy("hours"))
    share = F.when(F.col("resolved") == F.col("at_risk"), 0.0).otherwise(F.exp(stays))  # all are resolved at last
    return at_risk.withColumn("unresolved_share", share).where("resolved > 0").select(
        "bank_name", "period", "hours", "at_risk", "resolved", "unresolved_share"
    )


# Reference SQL (DuckDB) over tables registered under their own names.
_JUDGED = """
judged AS (
  SELECT b.bank_name, s.*, s.service_order_resolution_time AS r,
         coalesce((date_diff('microsecond', s.service_order_creation_time, s.service_order_resolution_time) + 18000000) // 36000000
                  <= b.sla_time * 100, false) AS within
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_status = 'Closed' AND s.service_order_resolution_time IS NOT NULL
)
"""

PROCESS_CHANGE_EFFECT_SQL = f"""
WITH {_JUDGED}, groups AS (
  SELECT bank_name, bank_id, coalesce(rtrim(call_center_comments), '') AS fault,
         count(*) FILTER (r < TIMESTAMP '2016-11-16') AS nb, count(*) FILTER (r >= TIMESTAMP '2016-11-16') AS na,
         100.0 * avg(within::INT) FILTER (r < TIMESTAMP '2016-11-16') AS pb, 100.0 * avg(within::INT) FILTER (r >= TIMESTAMP '2016-11-16') AS pa
  FROM judged WHERE service_order_creation_time IS NOT NULL GROUP BY ALL
)
SELECT bank_name, sum(nb)::BIGINT AS calls_before, sum(na)::BIGINT AS calls_after, sum(nb * pb) / sum(nb) AS pct_before,
       sum(nb * pa) / sum(nb) AS pct_after, sum(nb * (pa - pb)) / sum(nb) AS change_points
FROM groups WHERE nb > 0 AND na > 0 GROUP BY bank_name
"""

COMPLIANCE_CHANGE_DAY_SQL = f"""
WITH {_JUDGED}, names AS (SELECT bank_name, count(*) AS total FROM judged GROUP BY ALL),
days AS (SELECT DISTINCT bank_name, CAST(r AS DATE) AS day FROM judged),
sides AS (
  SELECT d.bank_name, d.day, count(*) FILTER (j.r < d.day AND within)::DOUBLE AS a, count(*) FILTER (j.r < d.day AND NOT within)::DOUBLE AS b,
         count(*) FILTER (j.r >= d.day AND within)::DOUBLE AS c, count(*) FILTER (j.r >= d.day AND NOT within)::DOUBLE AS d2
  FROM days d JOIN judged j USING (bank_name) GROUP BY ALL
), scored AS (
  SELECT *, (a + b + c + d2) * (a * d2 - b * c) ** 2 / ((a + b) * (c + d2) * (a + c) * (b + d2)) AS score
  FROM sides WHERE (a + b) * 10 >= a + b + c + d2 AND (c + d2) * 10 >= a + b + c + d2 AND a + c > 0 AND b + d2 > 0
), best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY bank_name ORDER BY score DESC, day) = 1)
SELECT n.bank_name, n.total AS total_calls, score, CASE WHEN score >= 12 THEN day END AS change_day,
       CASE WHEN score >= 12 THEN 100 * a / (a + b) END AS pct_before, CASE WHEN score >= 12 THEN 100 * c / (c + d2) END AS pct_after
FROM names n LEFT JOIN best USING (bank_name)
"""

TIME_TO_RESOLUTION_CURVE_SQL = """
WITH kept AS (
  SELECT b.bank_name, CASE WHEN s.service_order_creation_time < TIMESTAMP '2016-11-16' THEN 'Before Solution' ELSE 'After Solution' END AS period,
         (date_diff('microsecond', s.service_order_creation_time, coalesce(s.service_order_resolution_time, TIMESTAMP '2017-02-01'))
          + 18000000) // 36000000 AS h, s.service_order_status = 'Closed' AS done
  FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
  WHERE s.service_order_creation_time < TIMESTAMP '2017-02-01'
    AND ((s.service_order_status = 'Closed' AND s.service_order_resolution_time >= s.service_order_creation_time)
         OR (s.service_order_status IN ('Open', 'Pending') AND s.service_order_resolution_time IS NULL))
), counted AS (SELECT bank_name, period, h, count(*) AS n, count(*) FILTER (done) AS resolved FROM kept GROUP BY ALL),
risks AS (
  SELECT *, sum(n) OVER (PARTITION BY bank_name, period ORDER BY h DESC)::BIGINT AS at_risk FROM counted
)
SELECT bank_name, period, h / 100.0 AS hours, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY bank_name, period ORDER BY h) AS unresolved_share
FROM risks QUALIFY resolved > 0
"""
