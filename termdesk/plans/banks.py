"""Agreed resolution times (SLA) per bank name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bank_sla_terms(bank: DataFrame) -> DataFrame:
    """Distinct (bank name, SLA) pairs, shortest SLA first."""
    return bank.select("bank_name", "sla_time").distinct().orderBy("sla_time", "bank_name")


def strictest_sla_banks(bank: DataFrame) -> DataFrame:
    """Distinct (bank name, SLA) pairs at the smallest SLA of all banks, ties kept.

    The minimum is an uncorrelated scalar subquery, evaluated once.
    """
    smallest = bank.agg(F.min("sla_time")).scalar()
    return bank.where(F.col("sla_time") == smallest).select("bank_name", "sla_time").distinct()


# Reference SQL (DuckDB) over tables registered under their own names.
BANK_SLA_TERMS_SQL = "SELECT DISTINCT bank_name, sla_time FROM bank ORDER BY sla_time"

STRICTEST_SLA_BANKS_SQL = """
SELECT DISTINCT bank_name, sla_time FROM bank WHERE sla_time = (SELECT min(sla_time) FROM bank)
"""
