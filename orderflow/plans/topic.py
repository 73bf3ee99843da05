"""Ingest-progress reports on topic positions, and their reference SQL.

A position is ``(topic, partition, offset)``. Rows sharing a position are
re-deliveries of one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.codec import order_field, typed_order
from orderflow.plans.layers import BRONZE_SQL
from orderflow.sources.tables import read_messages

POSITION = ("topic", "partition", "offset")


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once, and whether all copies are identical.

    Counting moves positions only. The contents of the few repeated ones are then compared byte for byte.
    """
    m = read_messages(spark, data_dir)
    copies = m.groupBy(*[F.col(c).alias(f"at_{c}") for c in POSITION]).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = m.join(copies, [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in POSITION])
    content = F.struct("timestamp", "timestamp_type", "key", "value")
    return repeated.groupBy(*POSITION, "copies").agg(F.min(content).eqNullSafe(F.max(content)).alias("identical"))


REDELIVERED_MESSAGES_SQL = (
    "SELECT topic, \"partition\", \"offset\", count(*) AS copies, "
    "count(DISTINCT (\"timestamp\", timestamp_type, key, value)) = 1 AS identical "
    "FROM order_messages GROUP BY ALL HAVING count(*) > 1"
)


def offset_buckets(messages: DataFrame) -> DataFrame:
    """Per topic partition and bucket of 32,768 offsets: messages, distinct offsets, and offset and time ranges.

    Distinct offsets are counted exactly with a bitmap per bucket, built
    map-side, so only one small bitmap per bucket and task is shuffled,
    not every offset.
    """
    return messages.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("positions"),
        F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
    )


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range and broker time range."""
    buckets = offset_buckets(read_messages(spark, data_dir))
    return buckets.groupBy("topic", "partition").agg(
        F.sum("rows").alias("rows"), F.sum("positions").alias("positions"),
        F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    )


PARTITION_OFFSET_SUMMARY_SQL = (
    "SELECT topic, \"partition\", count(*) AS rows, count(DISTINCT \"offset\") AS positions, "
    "min(\"offset\") AS min_offset, max(\"offset\") AS max_offset, "
    "timezone('UTC', min(\"timestamp\")) AS first_time, timezone('UTC', max(\"timestamp\")) AS last_time "
    "FROM order_messages GROUP BY ALL"
)


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges between present offsets of each topic partition.

    Offsets are summarised per bucket of 32,768 (see ``offset_buckets``).
    Gaps between buckets come from the small per-bucket minimum and maximum.
    A bucket whose distinct offsets do not fill its own range holds a gap
    inside; only the offsets of such buckets are sorted, one bucket per
    window task, so no task sorts more than one bucket however large a
    partition grows, and gap-free buckets are never sorted at all.
    """
    m = read_messages(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    buckets = offset_buckets(m)
    across = Window.partitionBy("topic", "partition").orderBy("bucket")
    between = buckets.select("topic", "partition", F.lag("hi").over(across).alias("a"), F.col("lo").alias("b"))
    holey = buckets.where(F.col("positions") < F.col("hi") - F.col("lo") + 1).select("topic", "partition", "bucket")
    inside_rows = (m.select("topic", "partition", "offset", F.bitmap_bucket_number("offset").alias("bucket"))
                   .join(holey, ["topic", "partition", "bucket"], "left_semi")
                   .distinct())
    inside = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    within = inside_rows.select("topic", "partition", F.lag("offset").over(inside).alias("a"), F.col("offset").alias("b"))
    pairs = within.unionByName(between).where(F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1))
    return pairs.select(
        "topic", "partition",
        (F.col("a") + 1).alias("gap_start"), (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )


OFFSET_GAP_REPORT_SQL = (
    "SELECT topic, \"partition\", a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM ("
    "SELECT topic, \"partition\", lag(\"offset\") OVER (PARTITION BY topic, \"partition\" ORDER BY \"offset\") AS a, "
    "\"offset\" AS b FROM (SELECT DISTINCT topic, \"partition\", \"offset\" FROM order_messages)) "
    "WHERE a IS NOT NULL AND b > a + 1"
)


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids found at two or more distinct positions, e.g. producer retries.

    Positions are deduplicated first (re-deliveries are identical). The order id, the broker time and the
    payload's SHA-256 digest travel through the shuffles, never the payload itself.
    """
    decoded = read_messages(spark, data_dir).select(
        *POSITION, "timestamp", F.unhex(F.sha2("value", 256)).alias("digest"),
        F.inline(F.array(F.struct(typed_order("value").alias("typed"), F.col("value")))),
    )
    per_pos = decoded.select(*POSITION, "timestamp", "digest", order_field("typed", "value", "order_id")).where(
        F.col("order_id").isNotNull()).groupBy(*POSITION, "order_id", "digest").agg(F.min("timestamp").alias("timestamp"))
    out = per_pos.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("digest").alias("distinct_payloads"),
        F.min("timestamp").alias("first_offset_time"),
        F.max("timestamp").alias("last_offset_time"),
    )
    return out.where(F.col("positions") >= 2)


DUPLICATE_ORDER_IDS_SQL = (
    "SELECT order_id, count(*) AS positions, count(DISTINCT value) AS distinct_payloads, "
    "min(kafka_timestamp) AS first_offset_time, max(kafka_timestamp) AS last_offset_time FROM ("
    "SELECT DISTINCT topic, \"partition\", \"offset\", kafka_timestamp, order_id, value "
    f"FROM ({BRONZE_SQL})) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"
)
