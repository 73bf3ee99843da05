"""Sales roll-ups of confirmed silver orders.

Measures follow the gold definitions: revenue sums ``total_amount``
(negatives included, NULL when all are NULL), orders count non-NULL
``order_id`` (repeats counted again), the average is the mean of non-NULL
totals (not revenue / orders), units sum ``quantity``. NULL keys form their
own groups. Every roll-up is a single hash aggregation with a map-side
partial step, so a hot store or hour is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.eventtime import utc_day, utc_hour
from orderflow.operators.silver import with_status

# How many sales a stored total is made of, and how many of them have an amount and a quantity.
SALES_ROWS, PRICED_ROWS, COUNTED_ROWS = ROW_COUNTS = ("sales_rows", "priced_rows", "counted_rows")
DIMENSIONS = {"store": "store_id", "category": "category", "payment_method": "payment_method"}


def full_measures() -> list[Column]:
    return [
        F.sum("total_amount").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.avg("total_amount").alias("avg_order_value"),
        F.sum("quantity").alias("total_units_sold"),
    ]


def revenue_measures() -> list[Column]:
    return [
        F.sum("total_amount").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
    ]


def row_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias(SALES_ROWS), F.count("total_amount").alias(PRICED_ROWS), F.count("quantity").alias(COUNTED_ROWS)]


def hourly_sales(silver: DataFrame, dimension: str, measures: list[Column] | None = None) -> DataFrame:
    """Confirmed sales per UTC event hour and one dimension column."""
    confirmed = with_status(silver)
    return confirmed.groupBy(utc_hour(F.col("event_timestamp")).alias("event_hour"), F.col(dimension)).agg(
        *(measures if measures is not None else full_measures())
    )


def sales_by_store(silver: DataFrame) -> DataFrame:
    return hourly_sales(silver, "store_id")


def sales_by_category(silver: DataFrame) -> DataFrame:
    return hourly_sales(silver, "category")


def sales_by_payment(silver: DataFrame) -> DataFrame:
    return hourly_sales(silver, "payment_method", revenue_measures())


def daily_sales(silver: DataFrame, dimension: str) -> DataFrame:
    """Confirmed sales per UTC event day and one dimension column."""
    confirmed = with_status(silver)
    return confirmed.groupBy(utc_day(F.col("event_timestamp")).alias("event_day"), F.col(dimension)).agg(
        *full_measures()
    )


def stack_gold(store: DataFrame, category: DataFrame, payment: DataFrame) -> DataFrame:
    """The three gold tables as one: ``dimension, event_hour, dimension_value`` and the measures."""
    def shape(df: DataFrame, dimension: str, column: str) -> DataFrame:
        cols = set(df.columns)
        return df.select(
            F.lit(dimension).alias("dimension"),
            "event_hour",
            F.col(column).alias("dimension_value"),
            "total_revenue",
            "total_orders",
            (F.col("avg_order_value") if "avg_order_value" in cols else F.lit(None).cast("double")).alias("avg_order_value"),
            (F.col("total_units_sold") if "total_units_sold" in cols else F.lit(None).cast("bigint")).alias("total_units_sold"),
        )

    return (
        shape(store, "store", "store_id")
        .unionByName(shape(category, "category", "category"))
        .unionByName(shape(payment, "payment_method", "payment_method"))
    )


def by_gold_key(silver: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Aggregates of confirmed sales per key of each gold table, stacked: ``dimension, event_hour, dimension_value, ...``.

    Grouping sets over (hour, store), (hour, category) and (hour, payment
    method) aggregate all three in one plan, so silver is read (and its
    messages decoded) once. ``grouping()`` tells a NULL dimension value
    from the columns a set leaves out.
    """
    rows = with_status(silver).withColumn("event_hour", utc_hour(F.col("event_timestamp")))
    sets = [["event_hour", "store_id"], ["event_hour", "category"], ["event_hour", "payment_method"]]
    agg = rows.groupingSets(sets, "event_hour", "store_id", "category", "payment_method").agg(
        *[value.alias(name) for name, value in aggregates.items()],
        F.grouping("store_id").alias("g_store"), F.grouping("category").alias("g_category"))
    is_store, is_category = F.col("g_store") == 0, F.col("g_category") == 0
    return agg.select(
        F.when(is_store, "store").when(is_category, "category").otherwise("payment_method").alias("dimension"),
        "event_hour",
        F.when(is_store, F.col("store_id")).when(is_category, F.col("category"))
        .otherwise(F.col("payment_method")).alias("dimension_value"),
        *aggregates,
    )


def stacked_gold_one_pass(silver: DataFrame) -> DataFrame:
    """The three gold tables stacked, from a single scan of silver."""
    stacked = by_gold_key(silver, {
        "total_revenue": F.sum("total_amount"), "total_orders": F.count("order_id"), "avg_order_value": F.avg("total_amount"),
        "total_units_sold": F.sum("quantity")})
    has_all = F.col("dimension") != "payment_method"
    return stacked.withColumns({c: F.when(has_all, F.col(c)) for c in ("avg_order_value", "total_units_sold")})


def totals_where(kept: Column) -> Column:
    """One struct of the gold measures and row counts over the rows where ``kept`` holds."""
    def of(column: str) -> Column:
        return F.when(kept, F.col(column))

    return F.struct(F.sum(of("total_amount")).alias("total_revenue"), F.count(of("order_id")).alias("total_orders"), F.avg(of("total_amount")).alias("avg_order_value"),
                    F.sum(of("quantity")).alias("total_units_sold"), F.count_if(kept).alias(SALES_ROWS), F.count(of("total_amount")).alias(PRICED_ROWS),
                    F.count(of("quantity")).alias(COUNTED_ROWS))


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "gold_sales_by_store": sales_by_store(silver),
        "gold_sales_by_category": sales_by_category(silver),
        "gold_payment_method_summary": sales_by_payment(silver),
    }
