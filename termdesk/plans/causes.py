"""Root causes and phone fixes from the engineer and first-line comments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdesk.functions import blank_to_null, percent_of_total
from termdesk.functions.metrics import is_before
from termdesk.params import DEFAULT_CUTOFF, MISSING_COMMENT_PLACEHOLDER, PHONE_FIX_PHRASE, RESET_FIX_PHRASE
from termdesk.plans.common import closed, resolved, resolved_in, sql_percent, with_bank

def _engineer():
    return F.col("engineer_comments")

def _flm():
    return F.col("flm_comments")



def engineer_comments(so: DataFrame, placeholder: str = MISSING_COMMENT_PLACEHOLDER) -> DataFrame:
    """Every ticket with its engineer comment; NULL or '' becomes the placeholder."""
    return so.select(
        "service_order_id",
        F.coalesce(blank_to_null(_engineer()), F.lit(placeholder)).alias("engineer_comments"),
        "service_order_status",
    )


def root_causes_before(so: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Closed tickets resolved before the cutoff per exact comment text; most frequent first."""
    kept = resolved_in(closed(so), "before", cutoff).where(_engineer().isNotNull() & (_engineer() != F.lit("")))
    return (
        kept.groupBy("engineer_comments")
        .agg(F.count(F.lit(1)).alias("calls"))
        .select("calls", "engineer_comments")
        .orderBy(F.desc("calls"), "engineer_comments")
    )


def phone_fix_count(so: DataFrame, phrase: str = PHONE_FIX_PHRASE) -> DataFrame:
    """Tickets whose first-line comment equals the upper-cased phrase; no row if none."""
    return (
        so.where(_flm() == F.upper(F.lit(phrase)))
        .groupBy("flm_comments")
        .agg(F.count(F.lit(1)).alias("calls_fixed_by_phone"))
        .select("calls_fixed_by_phone", "flm_comments")
    )


def _fix_rate(kept: DataFrame, column: str, phrase: str, hits: str, pct: str) -> DataFrame:
    # sum() over no rows is NULL, which gives (0, NULL, NULL) on empty input.
    agg = kept.agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum(F.when(F.col(column) == F.upper(F.lit(phrase)), 1).otherwise(0)).cast("bigint").alias(hits),
    )
    return agg.withColumn(pct, percent_of_total(F.col(hits), F.col("total_calls")))


def phone_fix_rate_after(
    so: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, phrase: str = PHONE_FIX_PHRASE
) -> DataFrame:
    """Of closed tickets resolved on or after the cutoff, how many and what share were phone fixes."""
    kept = resolved_in(closed(so), "after", cutoff)
    return _fix_rate(kept, "flm_comments", phrase, "calls_fixed_by_phone", "phone_fix_pct")


def reset_fix_rate_before(
    so: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, phrase: str = RESET_FIX_PHRASE
) -> DataFrame:
    """Of closed tickets resolved before the cutoff, how many and what share were terminal resets."""
    kept = resolved_in(closed(so), "before", cutoff)
    return _fix_rate(kept, "engineer_comments", phrase, "calls_fixed_by_reset", "reset_fix_pct")


def phone_fix_rate_by_bank(
    so: DataFrame, bank: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, phrase: str = PHONE_FIX_PHRASE
) -> DataFrame:
    """Per bank name, the share of closed tickets resolved after the cutoff fixed by phone."""
    kept = with_bank(resolved_in(closed(so), "after", cutoff), bank, "bank_name")
    return (
        kept.groupBy("bank_name")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.count_if(_flm() == F.upper(F.lit(phrase))).alias("calls_fixed_by_phone"),
        )
        .withColumn("phone_fix_pct", percent_of_total(F.col("calls_fixed_by_phone"), F.col("total_calls")))
    )


def root_cause_shift(so: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per comment, counts and shares before and after the cutoff.

    Both period totals come from one scalar subquery over the kept tickets, evaluated
    once, so no row is paired with a totals row by a join.
    """
    kept = (
        closed(so)
        .where(resolved().isNotNull() & _engineer().isNotNull() & (_engineer() != F.lit("")))
        .withColumn("before", is_before(resolved(), cutoff))
    )
    per_comment = kept.groupBy("engineer_comments").agg(
        F.count_if(F.col("before")).alias("calls_before"),
        F.count_if(~F.col("before")).alias("calls_after"),
    )
    totals = kept.agg(
        F.struct(F.count_if(F.col("before")).alias("b"), F.count_if(~F.col("before")).alias("a"))
    ).scalar()
    return per_comment.select(
        "engineer_comments",
        "calls_before",
        "calls_after",
        percent_of_total(F.col("calls_before"), totals["b"]).alias("share_before_pct"),
        percent_of_total(F.col("calls_after"), totals["a"]).alias("share_after_pct"),
    )


def phone_fix_variants(so: DataFrame, phrase: str = PHONE_FIX_PHRASE) -> DataFrame:
    """Distinct first-line comments that contain the phrase once trimmed and upper-cased."""
    target = phrase.upper()
    normalised = F.upper(F.regexp_replace(_flm(), r"(?U)^\s+|\s+$", ""))
    return (
        so.where(_flm().isNotNull() & normalised.contains(target))
        .groupBy("flm_comments")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .withColumn("exact_match", F.col("flm_comments") == F.lit(target))
    )


# Reference SQL (DuckDB) over tables registered under their own names.
_CUT = "TIMESTAMP '2016-11-16 00:00:00'"

ENGINEER_COMMENTS_SQL = """
SELECT service_order_id, coalesce(nullif(engineer_comments, ''), 'Comment not updated by Engineer') AS engineer_comments,
       service_order_status
FROM service_order
"""

ROOT_CAUSES_BEFORE_SQL = f"""
SELECT count(*)::BIGINT AS calls, engineer_comments FROM service_order
WHERE service_order_status = 'Closed' AND service_order_resolution_time < {_CUT}
  AND engineer_comments IS NOT NULL AND engineer_comments <> ''
GROUP BY engineer_comments ORDER BY calls DESC
"""

PHONE_FIX_COUNT_SQL = """
SELECT count(*)::BIGINT AS calls_fixed_by_phone, flm_comments FROM service_order
WHERE flm_comments = upper('Fixed through Phone') GROUP BY flm_comments
"""

PHONE_FIX_RATE_AFTER_SQL = f"""
SELECT count(*)::BIGINT AS total_calls,
       sum(CASE WHEN flm_comments = 'FIXED THROUGH PHONE' THEN 1 ELSE 0 END)::BIGINT AS calls_fixed_by_phone,
       {sql_percent("sum(CASE WHEN flm_comments = 'FIXED THROUGH PHONE' THEN 1 ELSE 0 END)", 'count(*)')} AS phone_fix_pct
FROM service_order WHERE service_order_status = 'Closed' AND service_order_resolution_time >= {_CUT}
"""

RESET_FIX_RATE_BEFORE_SQL = f"""
SELECT count(*)::BIGINT AS total_calls,
       sum(CASE WHEN engineer_comments = 'RESET TERMINAL AND TESTED OK' THEN 1 ELSE 0 END)::BIGINT AS calls_fixed_by_reset,
       {sql_percent("sum(CASE WHEN engineer_comments = 'RESET TERMINAL AND TESTED OK' THEN 1 ELSE 0 END)", 'count(*)')}
         AS reset_fix_pct
FROM service_order WHERE service_order_status = 'Closed' AND service_order_resolution_time < {_CUT}
"""

PHONE_FIX_RATE_BY_BANK_SQL = f"""
SELECT b.bank_name, count(*)::BIGINT AS total_calls,
       count_if(s.flm_comments = 'FIXED THROUGH PHONE')::BIGINT AS calls_fixed_by_phone,
       {sql_percent("count_if(s.flm_comments = 'FIXED THROUGH PHONE')", 'count(*)')} AS phone_fix_pct
FROM service_order s JOIN bank b ON s.bank_id = b.bank_id
WHERE s.service_order_status = 'Closed' AND s.service_order_resolution_time >= {_CUT}
GROUP BY ALL
"""

ROOT_CAUSE_SHIFT_SQL = f"""
WITH k AS (
  SELECT engineer_comments, service_order_resolution_time < {_CUT} AS before FROM service_order
  WHERE service_order_status = 'Closed' AND service_order_resolution_time IS NOT NULL
    AND engineer_comments IS NOT NULL AND engineer_comments <> ''
), g AS (
  SELECT engineer_comments, count_if(before)::BIGINT AS cb, count_if(NOT before)::BIGINT AS ca FROM k GROUP BY ALL
), t AS (SELECT sum(cb) AS tb, sum(ca) AS ta FROM g)
SELECT engineer_comments, cb AS calls_before, ca AS calls_after,
       {sql_percent('cb', 'tb')} AS share_before_pct, {sql_percent('ca', 'ta')} AS share_after_pct
FROM g, t
"""

PHONE_FIX_VARIANTS_SQL = """
SELECT flm_comments, count(*)::BIGINT AS tickets, flm_comments = 'FIXED THROUGH PHONE' AS exact_match
FROM service_order
WHERE contains(upper(regexp_replace(flm_comments, '^\\s+|\\s+$', '', 'g')), 'FIXED THROUGH PHONE')
GROUP BY ALL
"""
