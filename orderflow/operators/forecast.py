"""Next-day hourly revenue forecast per store from the hourly gold history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.eventtime import utc_day

HISTORY_DAYS = 7


def hour_of_day(ts: F.Column) -> F.Column:
    micros = F.unix_micros(ts)
    return (F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def forecast_next_day(gold_store: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Seasonal-mean forecast: each store's revenue at an hour of day, averaged over the last days.

    The forecast day is the day after the last day in the history. For each
    store and hour of day, the prediction is the revenue summed over the
    last ``history_days`` days at that hour divided by ``history_days``
    (an hour without confirmed orders counts as zero). Only (store, hour)
    pairs with revenue in the window get a row.
    """
    rows = gold_store.where(F.col("event_hour").isNotNull() & F.col("store_id").isNotNull()
                            & F.col("total_revenue").isNotNull())
    rows = rows.select("store_id", "total_revenue", utc_day(F.col("event_hour")).alias("day"),
                       hour_of_day(F.col("event_hour")).alias("hour"))
    last = rows.agg(F.max("day").alias("last_day")).first()["last_day"]
    if last is None:
        return rows.sparkSession.createDataFrame(
            [], "store_id string, forecast_hour timestamp, predicted_revenue double, history_days int, "
                "days_with_sales bigint")
    first = last - dt.timedelta(days=history_days - 1)
    window = rows.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
    per_slot = window.groupBy("store_id", "hour").agg(
        F.sum("total_revenue").alias("revenue"), F.count_distinct("day").alias("days_with_sales"))
    next_day_micros = int(dt.datetime.combine(last + dt.timedelta(days=1), dt.time(),
                                              tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return per_slot.select(
        "store_id",
        F.timestamp_micros(F.lit(next_day_micros) + F.col("hour").cast("bigint") * 3_600_000_000).alias("forecast_hour"),
        (F.col("revenue") / F.lit(history_days)).alias("predicted_revenue"),
        F.lit(history_days).alias("history_days"),
        "days_with_sales",
    )
