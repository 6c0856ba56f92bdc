"""One-sentence summaries of tickets resolved before or after the process change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdesk.functions import elapsed_hours, hours_text, pad_to, timestamp_text
from termdesk.params import DEFAULT_CUTOFF
from termdesk.plans.common import created, resolved, resolved_in, sql_hundredths

# The id is padded to this width because the sentence has no blank of its own after it.
ID_WIDTH = 12


def order_summary(so: DataFrame, period: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per ticket of any status resolved in the period: bank id and a sentence.

    'Service Order <id padded to 12>was created for this bank on <time> and was resolved
    on <time> in a duration of <hours> hours'; a NULL part is written as empty text.
    """
    sentence = F.concat_ws(
        "",
        F.lit("Service Order "),
        pad_to(F.col("service_order_id"), ID_WIDTH),
        F.lit("was created for this bank on "),
        timestamp_text(created()),
        F.lit(" and was resolved on "),
        timestamp_text(resolved()),
        F.lit(" in a duration of "),
        hours_text(elapsed_hours(created(), resolved())),
        F.lit(" hours"),
    )
    return resolved_in(so, period, cutoff).select("bank_id", sentence.alias("order_summary"))


def order_summary_before(so: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return order_summary(so, "before", cutoff)


def order_summary_after(so: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return order_summary(so, "after", cutoff)


# Reference SQL (DuckDB) over tables registered under their own names.
def _sql_time_text(ts: str) -> str:
    return f"upper(strftime({ts}, '%d-%b-%y %I.%M.%S.%f %p'))"


def _sql_hours_text(h: str) -> str:
    a = f"abs({h})"
    return (
        f"(CASE WHEN {h} < 0 THEN '-' ELSE '' END"
        f" || CASE WHEN {a} // 100 = 0 AND {a} % 100 <> 0 THEN '' ELSE ({a} // 100)::VARCHAR END"
        f" || CASE WHEN {a} % 100 = 0 THEN '' WHEN {a} % 10 = 0 THEN '.' || ({a} % 100 // 10)::VARCHAR"
        f" ELSE '.' || lpad(({a} % 100)::VARCHAR, 2, '0') END)"
    )


def _summary_sql(period_filter: str) -> str:
    h = sql_hundredths("service_order_creation_time", "service_order_resolution_time")
    return f"""
SELECT bank_id,
       'Service Order '
       || coalesce(CASE WHEN length(service_order_id) < 12 THEN rpad(service_order_id, 12, ' ')
                        ELSE service_order_id END, '')
       || 'was created for this bank on ' || coalesce({_sql_time_text('service_order_creation_time')}, '')
       || ' and was resolved on ' || coalesce({_sql_time_text('service_order_resolution_time')}, '')
       || ' in a duration of ' || coalesce({_sql_hours_text(h)}, '') || ' hours' AS order_summary
FROM service_order WHERE service_order_resolution_time {period_filter}
"""


ORDER_SUMMARY_BEFORE_SQL = _summary_sql("< TIMESTAMP '2016-11-16 00:00:00'")
ORDER_SUMMARY_AFTER_SQL = _summary_sql(">= TIMESTAMP '2016-11-16 00:00:00'")
