"""Service-desk analytics on Spark.

Typed, validated loading of ticket, bank, staff, device and stock tables, integrity
checks as distributed jobs, and reports on ticket volume, resolution time and SLA
compliance before and after a process change, all as DataFrame functions.
"""

from termdesk.params import DEFAULT_CUTOFF, DEFAULT_LOAD_TIME

__all__ = ["DEFAULT_CUTOFF", "DEFAULT_LOAD_TIME"]
