"""The building-block operators as jobs over the order topic, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.codec import decode_order, encode_order
from orderflow.functions.eventtime import parse_event_time, utc_hour
from orderflow.functions.money import order_total as price_order
from orderflow.operators.policies import admin_logins, for_each_admin, is_admin_column
from orderflow.operators.sales import hourly_sales
from orderflow.operators.silver import with_status
from orderflow.plans.landing import land_silver, state_partitions
from orderflow.plans.layers import BRONZE_SQL, SILVER_ORDERS_SQL, SILVER_SQL, STANDARDISED_SQL, bronze, silver
from orderflow.schemas import ORDER_COLUMNS
from orderflow.sources.tables import read_messages, read_table
from orderflow.streaming import medallion


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's value decoded into the 16 typed order fields."""
    m = read_messages(spark, data_dir)
    return m.select("topic", "partition", "offset", decode_order("value").alias("o")).select(
        "topic", "partition", "offset", *[F.col("o")[c].alias(c) for c in ORDER_COLUMNS])


JSON_DECODE_SQL = "SELECT topic, \"partition\", \"offset\", " + ", ".join(ORDER_COLUMNS) + f" FROM ({BRONZE_SQL})"


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows encoded back to UTF-8 JSON bytes (NULL fields written as JSON null)."""
    return bronze(spark, data_dir).select("offset", encode_order(*ORDER_COLUMNS).alias("value"))


def event_time_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's event-time text, the instant it names, and its UTC hour."""
    b = bronze(spark, data_dir)
    ts = parse_event_time(F.col("event_timestamp"))
    return b.select("offset", F.col("event_timestamp").alias("event_text"),
                    ts.alias("event_timestamp"), utc_hour(ts).alias("event_hour"))


EVENT_TIME_HOUR_SQL = (
    "SELECT \"offset\", raw_event_timestamp AS event_text, event_timestamp, "
    f"date_trunc('hour', event_timestamp) AS event_hour FROM ({STANDARDISED_SQL})"
)


def order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver order priced as unit_price x quantity x (1 - discount), exact and rounded half up to cents."""
    s = silver(spark, data_dir)
    return s.select("order_id", "unit_price", "quantity", "discount",
                    price_order(F.col("unit_price"), F.col("quantity"), F.col("discount")).cast("double").alias("order_total"))


ORDER_TOTAL_SQL = (
    "SELECT order_id, unit_price, quantity, discount, CAST(round(CAST(unit_price AS DECIMAL(18,6)) * "
    "CAST(quantity AS DECIMAL(10,0)) * (1 - CAST(discount AS DECIMAL(18,6))), 2) AS DOUBLE) AS order_total "
    f"FROM ({SILVER_SQL})"
)


def filter_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose status is CONFIRMED."""
    return with_status(silver(spark, data_dir))


FILTER_CONFIRMED_SQL = f"SELECT * FROM ({SILVER_ORDERS_SQL}) WHERE order_status = 'CONFIRMED'"


def row_filter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per principal, the silver rows per store the store row filter lets through (no masking)."""
    s = silver(spark, data_dir).groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"))
    principals = read_table(spark, data_dir, "principals")
    p = principals.select("user_name", is_admin_column(F.col("groups")).alias("is_admin"))
    managers = p.where(~F.col("is_admin")).join(s, p.user_name == s.store_id, "inner").select("user_name", "store_id", "rows")
    return managers.unionByName(for_each_admin(s, admin_logins(principals)))


ROW_FILTER_STORE_SQL = (
    "SELECT p.user_name, s.store_id, count(*) AS rows FROM principals p JOIN (" + SILVER_SQL + ") s "
    "ON coalesce(list_contains(p.groups, 'admins'), false) OR s.store_id = p.user_name GROUP BY ALL"
)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly store sales kept in streaming state (update mode, no watermark) over the silver stream."""
    layout = land_silver(spark, data_dir, "gold_sales_by_store")
    medallion.run_gold(spark, layout, "gold_sales_by_store", state_partitions=state_partitions(spark))
    return medallion.read_gold(spark, layout, "gold_sales_by_store")
