"""Publishing jobs: synthetic orders to the order topic, silver back to a topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.codec import encode_order
from orderflow.functions.eventtime import format_utc
from orderflow.operators.bronze import to_bronze
from orderflow.plans.layers import SILVER_SQL, silver
from orderflow.schemas import ORDER_COLUMNS
from orderflow.sources.messages import Transport, read_message_batch, write_messages
from orderflow.sources.synthetic import synthetic_orders
from orderflow.sources.tables import read_messages, read_table
from orderflow.streaming.workspace import new_run_root

SEED = 42
START = dt.datetime(2026, 3, 1)


def publish(spark: SparkSession, orders: DataFrame, transport: Transport) -> None:
    """Encode the 16 order fields as UTF-8 JSON (NULLs kept as JSON null) and publish keyless messages."""
    write_messages(orders.select(encode_order(*ORDER_COLUMNS).alias("value")), transport)


def decoded(spark: SparkSession, transport: Transport) -> DataFrame:
    """The transport's messages decoded back to the 16 order fields."""
    return to_bronze(read_message_batch(spark, transport)).select(*ORDER_COLUMNS)


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many orders as the topic holds, publish them to a new message folder, read them back."""
    n = read_messages(spark, data_dir).count()
    orders = synthetic_orders(spark, n, SEED, START, read_table(spark, data_dir, "product_catalog"),
                              read_table(spark, data_dir, "store_directory"))
    target = Transport(topic="order-events", folder=new_run_root(spark, "publish"))
    publish(spark, orders, target)
    return decoded(spark, target)


def republish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode silver orders back to JSON messages on another message folder and read them back."""
    rows = silver(spark, data_dir).withColumn("event_timestamp", format_utc(F.col("event_timestamp")))
    target = Transport(topic="orders-republished", folder=new_run_root(spark, "republish"))
    publish(spark, rows, target)
    return decoded(spark, target).select(
        "order_id", "customer_id", "store_id", "product_id", "quantity", "total_amount",
        "payment_method", "order_status", "event_timestamp",
    )


# DuckDB: silver rows as they read after a JSON round trip.
REPUBLISH_ORDERS_SQL = (
    "SELECT order_id, customer_id, store_id, product_id, quantity, total_amount, payment_method, order_status, "
    f"strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS event_timestamp FROM ({SILVER_SQL})"
)
