"""Orders joined to their store and product under repaired keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.eventtime import utc_day
from orderflow.schemas import PAYMENT_METHODS

FACT_COLUMNS = ("order_id", "customer_id", "event_timestamp", "event_day", "order_status", "sent_store_id", "store_id", "city", "region", "sent_product_id",
                "product_id", "product_name", "category", "list_price", "quantity", "unit_price", "discount", "total_amount", "payment_method")


def loose(text: str | Column) -> Column:
    """The text without spaces at both ends and without case."""
    return F.lower(F.trim(text))


def with_match(rows: DataFrame, dimension: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Rename ``key`` to ``sent_<key>`` and add the dimension row it means: ``key`` and the attributes.

    An equal id wins. Without one, it is the least of the ids that are equal apart from case and outer spaces.
    Without any, or for NULL, the new columns are NULL. No row is lost or repeated.
    """
    sent, found = f"sent_{key}", F.struct(key, *attributes)
    exact = dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_exact_id")).agg(F.min(found).alias("_exact"))
    near = dimension.where(F.col(key).isNotNull()).groupBy(loose(key).alias("_near_id")).agg(F.min(found).alias("_near"))
    rows = rows.drop(*attributes).withColumnRenamed(key, sent)
    joined = rows.join(exact, F.col(sent) == F.col("_exact_id"), "left").join(near, loose(sent) == F.col("_near_id"), "left")
    match = F.coalesce("_exact", "_near")
    return joined.withColumns({c: match[c] for c in (key, *attributes)}).drop("_exact_id", "_exact", "_near_id", "_near")


def order_facts(orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """One row per silver order with its day, store, product and a payment method in its usual spelling."""
    rows = with_match(orders, stores, "store_id", ["city", "region"])
    rows = with_match(rows, products, "product_id", ["product_name", "category", "list_price"])
    method = F.coalesce(*[F.when(loose("payment_method") == name.lower(), name) for name in PAYMENT_METHODS], "payment_method")
    return rows.withColumns({"payment_method": method, "event_day": utc_day(F.col("event_timestamp"))}).select(*FACT_COLUMNS)
