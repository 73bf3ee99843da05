"""Schemas of the order event, the message envelope and the medallion layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The order event as the producer sends it: 16 flat fields, all nullable.
ORDER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_phone", T.StringType()),
    ("store_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("discount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_method", T.StringType()),
    ("order_status", T.StringType()),
    ("event_timestamp", T.StringType()),
)

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])
ORDER_COLUMNS: tuple[str, ...] = tuple(n for n, _ in ORDER_FIELDS)
STRING_FIELDS: tuple[str, ...] = tuple(n for n, t in ORDER_FIELDS if isinstance(t, T.StringType))
DOUBLE_FIELDS: tuple[str, ...] = tuple(n for n, t in ORDER_FIELDS if isinstance(t, T.DoubleType))

# The envelope of one delivered message, as a Kafka source returns it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

BRONZE_COLUMNS: tuple[str, ...] = ("offset", "kafka_timestamp", *ORDER_COLUMNS, "ingested_at")
SILVER_COLUMNS: tuple[str, ...] = (*ORDER_COLUMNS, "kafka_timestamp", "ingested_at")

# Status and payment domains the producer promises.
ORDER_STATUSES: tuple[str, ...] = ("PLACED", "CONFIRMED", "CANCELLED")
PAYMENT_METHODS: tuple[str, ...] = ("UPI", "Cash", "Credit Card", "Debit Card")

BRONZE_SCHEMA = T.StructType(
    [T.StructField("offset", T.LongType(), True), T.StructField("kafka_timestamp", T.TimestampType(), True)]
    + list(ORDER_SCHEMA.fields)
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

SILVER_SCHEMA = T.StructType(
    [f if f.name != "event_timestamp" else T.StructField("event_timestamp", T.TimestampType(), True)
     for f in ORDER_SCHEMA.fields]
    + [T.StructField("kafka_timestamp", T.TimestampType(), True),
       T.StructField("ingested_at", T.TimestampType(), True)]
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType(), True),
    T.StructField("kafka_timestamp", T.TimestampType(), True),
    T.StructField("order_id", T.StringType(), True),
    T.StructField("store_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("raw_status", T.StringType(), True),
    T.StructField("upper_status", T.StringType(), True),
    T.StructField("event_timestamp", T.StringType(), True),
])
