"""Daily ticket volume forecast per bank name, for staffing the weeks after the data.

The forecast for a future day is the mean ticket count on the same weekday over the
last ``weeks`` weeks of data, days without tickets counting as zero. Daily counts are
aggregated first, so the calendar expansion and the averaging run over one row per
bank name and day, never per ticket. ``backtest`` replays the method on the weeks just
before the end of the data to measure its error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdesk.plans.common import created


def daily_volume(so: DataFrame, bank: DataFrame) -> DataFrame:
    """Tickets per bank name and day of creation (days with tickets only)."""
    return (
        so.where(created().isNotNull())
        .join(bank.select("bank_id", "bank_name"), "bank_id", "inner")
        .groupBy("bank_name", created().cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def _days(names: DataFrame, first: Column, last: Column) -> DataFrame:
    return names.select("bank_name", F.explode(F.sequence(first, last)).alias("day"))


def weekday_forecast(daily: DataFrame, last_day: Column, weeks: int = 8, horizon_days: int = 28) -> DataFrame:
    """Forecast the ``horizon_days`` after ``last_day`` from the ``weeks`` weeks up to it."""
    names = daily.select("bank_name").distinct()
    first = F.date_sub(last_day, 7 * weeks - 1)
    history = (
        _days(names, first, last_day)
        .join(daily, ["bank_name", "day"], "left")
        .withColumn("tickets", F.coalesce(F.col("tickets"), F.lit(0)))
        .groupBy("bank_name", F.dayofweek("day").alias("weekday"))
        .agg(F.avg("tickets").alias("forecast_tickets"))
    )
    future = _days(names, F.date_add(last_day, 1), F.date_add(last_day, horizon_days)).withColumn(
        "weekday", F.dayofweek("day")
    )
    return future.join(history, ["bank_name", "weekday"], "inner").select(
        "bank_name", "day", "forecast_tickets", F.lit(weeks).alias("basis_weeks")
    )


def ticket_volume_forecast(so: DataFrame, bank: DataFrame, weeks: int = 8, horizon_days: int = 28) -> DataFrame:
    """Per bank name and future day, the expected number of new tickets."""
    daily = daily_volume(so, bank)
    last_day = daily.agg(F.max("day")).scalar()
    return weekday_forecast(daily, last_day, weeks, horizon_days)


def backtest(so: DataFrame, bank: DataFrame, weeks: int = 8, horizon_days: int = 28) -> DataFrame:
    """Forecast the last ``horizon_days`` of data from the weeks before, beside the actual counts."""
    daily = daily_volume(so, bank)
    cut = F.date_sub(daily.agg(F.max("day")).scalar(), horizon_days)
    predicted = weekday_forecast(daily.where(F.col("day") <= cut), cut, weeks, horizon_days)
    return predicted.join(daily, ["bank_name", "day"], "left").select(
        "bank_name", "day", "forecast_tickets", F.coalesce(F.col("tickets"), F.lit(0)).alias("actual_tickets")
    )
