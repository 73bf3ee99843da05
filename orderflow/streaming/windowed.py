"""Hourly store sales that close: tumbling event-time windows under a watermark.

Unlike the gold tables (which never close an hour), this aggregate keeps
state only until the watermark passes an hour's end; the hour is then
emitted once, in append mode, and its state is evicted. Events older than
the watermark when they arrive are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.sales import full_measures
from orderflow.operators.silver import with_status
from orderflow.schemas import SILVER_SCHEMA
from orderflow.sources.tables import read_file_stream
from orderflow.streaming.medallion import run_to_end, start_with_partitions
from orderflow.streaming.workspace import Layout

TABLE = "gold_sales_by_store_closed"


def closed_hourly_sales(silver: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Confirmed sales per closed event hour and store."""
    confirmed = with_status(silver).withWatermark("event_timestamp", delay)
    agg = confirmed.groupBy(F.window("event_timestamp", "1 hour"), "store_id").agg(*full_measures())
    return agg.select(
        F.col("window.start").alias("event_hour"), "store_id",
        "total_revenue", "total_orders", "avg_order_value", "total_units_sold",
    )


def run_closed_sales(spark: SparkSession, layout: Layout, delay: str = "2 hours",
                     max_per_trigger: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Stream silver into the closed-hours table (file sink, append mode, own checkpoint).

    ``state_partitions`` sets the state-store partitions of a new checkpoint.
    """
    sales = closed_hourly_sales(read_file_stream(spark, SILVER_SCHEMA, layout.table("silver_orders"), max_per_trigger), delay)
    writer = (sales.writeStream.outputMode("append").format("parquet")
              .option("path", layout.table(TABLE)).option("checkpointLocation", layout.checkpoint(TABLE))
              .queryName(f"{layout.env}_{TABLE}").trigger(availableNow=True))
    return run_to_end(start_with_partitions(spark, writer, state_partitions))
