"""Column expressions shared by the reports: durations, percentages, text and parsing.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from termdesk.functions.durations import (
    compat_breach_hours,
    compat_hours,
    elapsed_hours,
    elapsed_hours_exact,
)
from termdesk.functions.metrics import (
    blank_to_null,
    percent_of_total,
    period_label,
    rtrim_id,
    within_sla_flag,
)
from termdesk.functions.text import hours_text, pad_to, timestamp_text

__all__ = [
    "blank_to_null",
    "compat_breach_hours",
    "compat_hours",
    "elapsed_hours",
    "elapsed_hours_exact",
    "hours_text",
    "pad_to",
    "percent_of_total",
    "period_label",
    "rtrim_id",
    "timestamp_text",
    "within_sla_flag",
]
