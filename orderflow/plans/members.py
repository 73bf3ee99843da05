"""Reports on returning customers, over the order topic and the loyalty members' topic together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.eventtime import utc_day
from orderflow.operators.baskets import customer_baskets, product_pairs
from orderflow.operators.bronze import to_bronze
from orderflow.operators.silver import to_silver, with_status
from orderflow.plans.layers import SILVER_SQL
from orderflow.sources.tables import read_messages, read_table
from orderflow.streaming.workspace import shared_root


def customer_repeat_rate_by_store_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a store's customers with confirmed orders on two or more days of a UTC week (from Monday)."""
    messages = read_messages(spark, data_dir).unionByName(read_table(spark, data_dir, "member_messages"))
    orders = with_status(to_silver(to_bronze(messages))).where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    day = utc_day(F.col("event_timestamp"))
    # First and last day tell whether there are two, and are combined before the shuffle.
    customers = orders.groupBy(F.trunc(day, "week").alias("week_start"), "store_id", "customer_id").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    return (customers.groupBy("week_start", "store_id")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("first_day") < F.col("last_day")).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the same customers buy, over both topics, and how much more often than by chance."""
    messages = read_messages(spark, data_dir).unionByName(read_table(spark, data_dir, "member_messages"))
    shared_root(spark)
    # The baskets are read several times; without this, each time would decode both topics.
    return product_pairs(customer_baskets(to_silver(to_bronze(messages))).checkpoint())


CUSTOMER_REPEAT_RATE_BY_STORE_WEEK_SQL = (
    "SELECT week_start, store_id, count(*) AS customers, count(*) FILTER (WHERE days > 1) AS repeat_customers, "
    "count(*) FILTER (WHERE days > 1) / count(*) AS repeat_rate FROM ("
    "SELECT CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week_start, store_id, customer_id, "
    "count(DISTINCT CAST(event_timestamp AS DATE)) AS days FROM ("
    f"SELECT * FROM ({SILVER_SQL}) UNION ALL SELECT * FROM ({SILVER_SQL.replace('order_messages', 'member_messages')})) "
    "WHERE order_status = 'CONFIRMED' AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL) GROUP BY ALL"
)

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH baskets AS (SELECT DISTINCT customer_id, product_id FROM (SELECT * FROM ({SILVER_SQL}) UNION ALL "
    f"SELECT * FROM ({SILVER_SQL.replace('order_messages', 'member_messages')})) WHERE order_status = 'CONFIRMED' AND customer_id IS NOT NULL), "
    "each AS (SELECT product_id, count(*) AS customers FROM baskets GROUP BY ALL), "
    "pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both FROM baskets a JOIN baskets b "
    "ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL) "
    "SELECT pairs.*, a.customers AS customers_a, b.customers AS customers_b, customers_both * (SELECT count(DISTINCT customer_id) FROM baskets)::DOUBLE "
    "/ (a.customers::DOUBLE * b.customers) AS lift FROM pairs JOIN each a ON product_a = a.product_id JOIN each b ON product_b = b.product_id"
)
