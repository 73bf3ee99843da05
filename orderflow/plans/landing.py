"""The order topic of a data folder, carried as a stream into the tables of a fresh environment."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderflow.operators.quality import SILVER_RULES
from orderflow.sources.messages import Transport, read_message_batch
from orderflow.sources.tables import table_path
from orderflow.streaming import medallion
from orderflow.streaming.workspace import Layout, new_layout

TOPIC = "order-events"
# Messages that one task sorts and keeps in its state store, about 100 MB.
MESSAGES_PER_PARTITION = 50_000


def topic_folder(data_dir: str) -> Transport:
    """The data folder's ``order_messages`` table as a message folder."""
    # The pattern also finds the table stored as a folder of files.
    return Transport(topic=TOPIC, folder=f"{table_path(data_dir, 'order_messages')}*")


def state_partitions(spark: SparkSession) -> int:
    """State-store partitions for a new checkpoint: one per core (gold keys are few per hour)."""
    return spark.sparkContext.defaultParallelism


def order_state_partitions(spark: SparkSession, transport: Transport) -> int:
    """State-store partitions for a stream that remembers every message or order: more for a longer topic, so that none outgrows a task."""
    return max(state_partitions(spark), read_message_batch(spark, transport).count() // MESSAGES_PER_PARTITION)


def land_bronze(spark: SparkSession, data_dir: str, *gold: str) -> Layout:
    """A new environment whose bronze table holds every message, with empty tables for the named ``gold``."""
    layout = new_layout(spark, "orders")
    medallion.ensure_tables(spark, layout, gold=gold)
    medallion.run_bronze(spark, topic_folder(data_dir), layout)
    return layout


def land_silver(spark: SparkSession, data_dir: str, *gold: str) -> Layout:
    """As ``land_bronze``, with silver and its rule counts."""
    layout = land_bronze(spark, data_dir, *gold)
    medallion.run_all_to_end([medallion.start_silver(spark, layout), medallion.start_rule_counts(spark, layout, SILVER_RULES, [])])
    medallion.show_new_files(spark, layout)
    return layout
