"""The bronze and silver layers, and their reference SQL.

``bronze`` and ``silver`` compute a layer in one batch, for the reports that read it. The jobs stream the
topic into the layers' tables and return what the tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.eventtime import ISO_DATETIME, ZONE_SUFFIX
from orderflow.operators.bronze import to_bronze
from orderflow.operators.silver import to_silver
from orderflow.plans.landing import land_bronze, land_silver
from orderflow.schemas import DOUBLE_FIELDS, ORDER_COLUMNS, STRING_FIELDS
from orderflow.sources.tables import read_messages
from orderflow.streaming import medallion


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze(read_messages(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(bronze(spark, data_dir))


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivered message, decoded into the 19 bronze columns, repeats included."""
    return medallion.read_bronze(spark, land_bronze(spark, data_dir))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land standardised bronze rows that pass the six expectations; fails on a NULL product_id."""
    return medallion.read_silver(spark, land_silver(spark, data_dir))


def _duckdb_field(name: str) -> str:
    kind = f"json_type(obj, '$.{name}')"
    if name in STRING_FIELDS:
        return (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(obj, '$.{name}') "
                f"WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$.{name}') AS VARCHAR) "
                f"END AS {name}")
    if name in DOUBLE_FIELDS:
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(obj, '$.{name}') AS DOUBLE) END AS {name}")
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(obj, '$.{name}') AS INTEGER) END AS {name}")


# DuckDB: each message with its JSON object (NULL when the value is not an object).
MESSAGE_OBJECTS_SQL = (
    "SELECT topic, \"partition\", \"offset\", timezone('UTC', \"timestamp\") AS kafka_timestamp, value, "
    "CASE WHEN json_valid(decode(value)) THEN CASE WHEN json_type(decode(value)) = 'OBJECT' "
    "THEN decode(value) END END AS obj FROM order_messages"
)

# DuckDB: the bronze rows of order_messages, with topic and partition in front
# and the raw value and its object behind.
BRONZE_SQL = (
    "SELECT topic, \"partition\", \"offset\", kafka_timestamp, "
    + ", ".join(_duckdb_field(n) for n in ORDER_COLUMNS)
    + f", value, obj FROM ({MESSAGE_OBJECTS_SQL})"
)


# DuckDB: bronze standardised as in silver, before any rule is applied.
STANDARDISED_SQL = (
    "SELECT topic, \"partition\", \"offset\", order_id, customer_id, customer_name, customer_email, "
    "customer_phone, store_id, product_id, product_name, category, quantity, unit_price, discount, "
    "total_amount, payment_method, upper(order_status) AS order_status, "
    f"CASE WHEN regexp_matches(event_timestamp, '{ISO_DATETIME}') THEN timezone('UTC', TRY_CAST("
    f"CASE WHEN regexp_matches(event_timestamp, '{ZONE_SUFFIX}') THEN event_timestamp "
    "ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ)) END AS event_timestamp, "
    "kafka_timestamp, event_timestamp AS raw_event_timestamp "
    f"FROM ({BRONZE_SQL})"
)

# DuckDB: silver rows (the fail rule raises, the drop rule filters).
SILVER_SQL = (
    f"SELECT * FROM ({STANDARDISED_SQL}) "
    "WHERE CASE WHEN product_id IS NULL THEN error('valid_product_id') "
    "ELSE coalesce(order_status IN ('PLACED', 'CONFIRMED', 'CANCELLED'), false) END"
)

SILVER_ORDERS_SQL = (
    "SELECT order_id, customer_id, customer_name, customer_email, customer_phone, store_id, "
    "product_id, product_name, category, quantity, unit_price, discount, total_amount, "
    f"payment_method, order_status, event_timestamp, kafka_timestamp FROM ({SILVER_SQL})"
)

BRONZE_ORDERS_SQL = (
    "SELECT \"offset\", kafka_timestamp, " + ", ".join(ORDER_COLUMNS) + f" FROM ({BRONZE_SQL})"
)
