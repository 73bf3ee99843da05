"""Streaming and table-maintenance jobs over the order topic.

Each job runs in a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and returns what it wrote. The topic is read from
the data folder's ``order_messages`` file through the folder transport.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.merge import merge_messages
from orderflow.operators.sales import DIMENSIONS, by_gold_key
from orderflow.plans.landing import state_partitions, topic_folder
from orderflow.plans.layers import BRONZE_SQL, SILVER_SQL
from orderflow.schemas import BRONZE_COLUMNS, ORDER_COLUMNS
from orderflow.sources.tables import read_messages
from orderflow.streaming import medallion, windowed
from orderflow.streaming.workspace import Layout, new_layout, new_run_root


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through bronze, silver and gold; run again with no new input; return gold stacked."""
    layout = new_layout(spark, "medallion")
    transport = topic_folder(data_dir)
    medallion.refresh(spark, transport, layout, state_partitions=state_partitions(spark))
    medallion.refresh(spark, transport, layout, state_partitions=state_partitions(spark))
    return medallion.read_gold_stacked(spark, layout)


def stream_rule_metrics_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of each expectation for every silver micro-batch of a refresh."""
    layout = new_layout(spark, "rule-metrics")
    medallion.refresh(spark, topic_folder(data_dir), layout, state_partitions=state_partitions(spark))
    return medallion.read_rule_counts(spark, layout)


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the three gold tables from all messages in one batch; return them stacked."""
    layout = new_layout(spark, "backfill")
    medallion.backfill(spark, topic_folder(data_dir), layout)
    return medallion.read_gold_stacked(spark, layout)


def compact_gold_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, fold the store table's versions into one snapshot, and return its current rows."""
    layout = new_layout(spark, "compact")
    medallion.refresh(spark, topic_folder(data_dir), layout, state_partitions=state_partitions(spark))
    medallion.compact_gold(spark, layout, "gold_sales_by_store")
    return medallion.read_gold(spark, layout, "gold_sales_by_store")


def bronze_merge_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered messages into a bronze table keyed by topic position, twice; return it."""
    path = new_run_root(spark, "bronze-merge")
    messages = read_messages(spark, data_dir)
    merge_messages(spark, messages, path)
    merge_messages(spark, messages, path)
    return spark.read.parquet(path).select("topic", "partition", *BRONZE_COLUMNS)


def gold_changes_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with change capture; return every gold key each micro-batch touched, old and new values."""
    layout = new_layout(spark, "changes")
    medallion.refresh(spark, topic_folder(data_dir), layout, state_partitions=state_partitions(spark), changes=True)
    return _all_changes(spark, layout).select(
        "batch_id", "table", "event_hour", "dimension_value", "change",
        "old_total_revenue", "new_total_revenue", "old_total_orders", "new_total_orders")


def _all_changes(spark: SparkSession, layout: Layout) -> DataFrame:
    """The change feeds of the three gold tables, stacked."""
    feeds = [medallion.read_changes(spark, layout, name).select(
        "batch_id", F.lit(name).alias("table"), F.lit(medallion.GOLD_DIMENSIONS[name]).alias("dimension"), "event_hour",
        F.col(dim).alias("dimension_value"), "change", "old_total_revenue", "new_total_revenue", "old_total_orders", "new_total_orders")
        for name, (dim, _) in medallion.GOLD.items()]
    return reduce(DataFrame.unionByName, feeds)


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold keys changed by orders that arrived more than a day after their event time, with and without those orders.

    The final revenue of a key is the last one its change feed shows. Late orders are counted in silver, which
    holds every message once, also after a restart.
    """
    layout = new_layout(spark, "late")
    medallion.refresh(spark, topic_folder(data_dir), layout, state_partitions=state_partitions(spark), changes=True)
    late = F.coalesce(F.col("kafka_timestamp") > F.col("event_timestamp") + F.expr("INTERVAL 24 HOURS"), F.lit(False))
    arrival = F.when(late, F.col("kafka_timestamp"))
    audited = by_gold_key(medallion.read_silver(spark, layout), {
        "late_rows": F.count_if(late), "revenue_without_late": F.sum(F.when(~late, F.col("total_amount"))),
        "first_late_arrival": F.min(arrival), "last_late_arrival": F.max(arrival)}).where("late_rows > 0")
    key = ["dimension", "event_hour", "dimension_value"]
    final = _all_changes(spark, layout).groupBy(*[F.col(c).alias(f"feed_{c}") for c in key]).agg(
        F.max_by("new_total_revenue", "batch_id").alias("total_revenue"))
    return audited.join(final, [F.col(c).eqNullSafe(F.col(f"feed_{c}")) for c in key]).select(
        *key, "late_rows", "revenue_without_late", "total_revenue", "first_late_arrival", "last_late_arrival")


def stream_windowed_sales_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to silver, then into hourly store sales that close under a 2-hour watermark."""
    layout = new_layout(spark, "windowed")
    medallion.ensure_tables(spark, layout)
    medallion.run_bronze(spark, topic_folder(data_dir), layout)
    medallion.run_silver(spark, layout)
    windowed.run_closed_sales(spark, layout, state_partitions=state_partitions(spark))
    return spark.read.parquet(layout.table(windowed.TABLE))


# DuckDB: one bronze row per topic position.
BRONZE_MERGE_BY_OFFSET_SQL = (
    f"SELECT DISTINCT topic, \"partition\", \"offset\", kafka_timestamp, {', '.join(ORDER_COLUMNS)} FROM ({BRONZE_SQL})"
)

_LATE = "coalesce(kafka_timestamp > event_timestamp + INTERVAL 24 HOUR, false)"
# DuckDB: gold keys with orders that came more than a day late.
LATE_UPDATE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, date_trunc('hour', event_timestamp) AS event_hour, {column} AS dimension_value, "
    f"count(*) FILTER (WHERE {_LATE}) AS late_rows, sum(total_amount) FILTER (WHERE NOT {_LATE}) AS revenue_without_late, "
    f"sum(total_amount) AS total_revenue, min(kafka_timestamp) FILTER (WHERE {_LATE}) AS first_late_arrival, "
    f"max(kafka_timestamp) FILTER (WHERE {_LATE}) AS last_late_arrival FROM ({SILVER_SQL}) "
    f"WHERE order_status = 'CONFIRMED' GROUP BY ALL HAVING count(*) FILTER (WHERE {_LATE}) > 0"
    for dimension, column in DIMENSIONS.items()
)
