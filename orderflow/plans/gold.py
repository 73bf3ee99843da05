"""The three hourly gold tables, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.forecast import forecast_next_day
from orderflow.operators.sales import sales_by_store, stacked_gold_one_pass
from orderflow.plans.landing import land_silver, state_partitions
from orderflow.plans.layers import SILVER_SQL, silver
from orderflow.streaming import medallion


def _refreshed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The current rows of one gold table after the topic was streamed through bronze and silver into it."""
    layout = land_silver(spark, data_dir, table)
    medallion.run_gold(spark, layout, table, state_partitions=state_partitions(spark))
    return medallion.read_gold(spark, layout, table)


def gold_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue, orders, average order value and units per store (confirmed orders)."""
    return _refreshed(spark, data_dir, "gold_sales_by_store")


def gold_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue, orders, average order value and units per category (confirmed orders)."""
    return _refreshed(spark, data_dir, "gold_sales_by_category")


def gold_payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue and orders per payment method (confirmed orders)."""
    return _refreshed(spark, data_dir, "gold_payment_method_summary")


def gold_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three gold tables stacked under a ``dimension`` column, computed in one batch."""
    return stacked_gold_one_pass(silver(spark, data_dir))


def _hourly_sql(dimension: str, full: bool) -> str:
    extra = (", avg(total_amount) AS avg_order_value, CAST(sum(quantity) AS BIGINT) AS total_units_sold"
             if full else "")
    return (
        f"SELECT date_trunc('hour', event_timestamp) AS event_hour, {dimension}, "
        f"sum(total_amount) AS total_revenue, count(order_id) AS total_orders{extra} "
        f"FROM ({SILVER_SQL}) WHERE order_status = 'CONFIRMED' GROUP BY ALL"
    )


GOLD_SALES_BY_STORE_SQL = _hourly_sql("store_id", True)
GOLD_SALES_BY_CATEGORY_SQL = _hourly_sql("category", True)
GOLD_PAYMENT_METHOD_SUMMARY_SQL = _hourly_sql("payment_method", False)

# The three gold tables stacked, as the streaming refresh and the backfill produce them.
GOLD_STACKED_SQL = (
    "SELECT 'store' AS dimension, event_hour, store_id AS dimension_value, total_revenue, total_orders, "
    f"avg_order_value, total_units_sold FROM ({GOLD_SALES_BY_STORE_SQL}) UNION ALL "
    "SELECT 'category', event_hour, category, total_revenue, total_orders, avg_order_value, total_units_sold "
    f"FROM ({GOLD_SALES_BY_CATEGORY_SQL}) UNION ALL "
    "SELECT 'payment_method', event_hour, payment_method, total_revenue, total_orders, "
    f"CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT) FROM ({GOLD_PAYMENT_METHOD_SUMMARY_SQL})"
)


def forecast_store_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly revenue per store: the same hour's mean over the last seven days of gold history."""
    return forecast_next_day(sales_by_store(silver(spark, data_dir)))
