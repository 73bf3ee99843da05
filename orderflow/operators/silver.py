"""Silver: standardised orders that passed the quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.eventtime import parse_event_time
from orderflow.operators.quality import SILVER_RULES, Rule, enforce


def standardise(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project the 18 silver columns: numeric casts, upper-cased status, parsed event time.

    The status is upper-cased but not trimmed, so ' CONFIRMED' stays invalid.
    Columns named in ``carry`` are kept in front.
    """
    return bronze.select(*carry,
        "order_id", "customer_id", "customer_name", "customer_email", "customer_phone",
        "store_id", "product_id", "product_name", "category",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        "payment_method",
        F.upper("order_status").alias("order_status"),
        parse_event_time(F.col("event_timestamp")).alias("event_timestamp"),
        "kafka_timestamp", "ingested_at",
    )


def to_silver(bronze: DataFrame, rules: tuple[Rule, ...] = SILVER_RULES) -> DataFrame:
    """Standardise bronze rows and enforce the rules (warn keeps, drop removes, fail aborts)."""
    return enforce(standardise(bronze), rules)


def quarantined(bronze: DataFrame, rules: tuple[Rule, ...] = SILVER_RULES) -> DataFrame:
    """Bronze rows a drop rule removes from silver, with the raw and upper-cased status.

    Together with ``to_silver`` these rows account for every bronze row once.
    """
    drop = [r for r in rules if r.action == "drop"]
    passes = F.lit(True)
    for rule in drop:
        passes = passes & rule.holds()
    standard = standardise(bronze.withColumn("raw_status", F.col("order_status"))
                           .withColumn("raw_event_timestamp", F.col("event_timestamp")),
                           carry=("offset", "raw_status", "raw_event_timestamp"))
    return bronze_side(standard.where(~passes))


def bronze_side(rows: DataFrame) -> DataFrame:
    return rows.select(
        "offset", "kafka_timestamp", "order_id", "store_id", "product_id", "raw_status",
        F.col("order_status").alias("upper_status"), F.col("raw_event_timestamp").alias("event_timestamp"),
    )


def with_status(silver: DataFrame, status: str = "CONFIRMED") -> DataFrame:
    """Rows whose (already upper-cased) status equals ``status``."""
    return silver.where(F.col("order_status") == F.lit(status))
