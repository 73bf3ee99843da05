"""A silver table that holds each order once, however often and in whatever order its messages arrive.

The earliest message of an order counts. The stream keeps it in state, so a copy that arrives later adds nothing.
If an earlier message arrives after a later one, it is appended as a correction, and readers see it in place of the
row written first. Corrections are rare, so a read is a scan with a join against few orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.bronze import to_bronze
from orderflow.operators.quality import SILVER_RULES, Rule, enforce
from orderflow.operators.silver import standardise
from orderflow.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from orderflow.sources.messages import Transport, read_message_stream
from orderflow.streaming.batches import read_batches, write_batch
from orderflow.streaming.medallion import STATE_ON_DISK, run_to_end, start_with_partitions
from orderflow.streaming.workspace import Layout

TABLE = "silver_orders_unique"
POSITION = ("topic", "partition", "offset")
SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                       *SILVER_SCHEMA.fields, T.StructField("corrects", T.BooleanType())])


def earliest_messages(silver: DataFrame) -> DataFrame:
    """The rows of this batch that are the earliest of their order so far; ``corrects`` if the order has one already.

    ``silver`` carries the message position. Orders without an id are told apart by position.
    """
    without_id = F.when(F.col("order_id").isNull(), F.struct(*POSITION))
    message = F.struct("kafka_timestamp", *POSITION, "arrived", F.struct(*SILVER_COLUMNS).alias("order"))
    # The batch's own time tells rows of this batch from those kept in state.
    # Rows go to their state first: combining them where they are read would sort whole files.
    placed = silver.withColumns({"arrived": F.current_timestamp(), "position": without_id}).repartition("order_id", "position")
    kept = (placed.groupBy("order_id", "position")
            .agg(F.min(message).alias("first"), F.min("arrived").alias("known_since")))
    new = kept.where(F.col("first.arrived") == F.current_timestamp())
    return new.select(*[F.col(f"first.{c}").alias(c) for c in POSITION], "first.order.*", (F.col("known_since") < F.current_timestamp()).alias("corrects"))


def run_unique_orders(spark: SparkSession, transport: Transport, layout: Layout, rules: tuple[Rule, ...] = SILVER_RULES,
                      max_per_trigger: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Carry new messages into the table; resume from the checkpoint. A broken fail rule stops it, as it stops silver."""
    bronze = to_bronze(read_message_stream(spark, transport, max_per_trigger), keep=("topic", "partition"))
    orders = earliest_messages(enforce(standardise(bronze, carry=POSITION), rules))
    writer = (orders.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: write_batch(layout, TABLE, batch_id, {TABLE: rows}))
              .option("checkpointLocation", layout.checkpoint(TABLE)).queryName(f"{layout.env}_{TABLE}").trigger(availableNow=True))
    return run_to_end(start_with_partitions(spark, writer, state_partitions, STATE_ON_DISK))


def read_unique_orders(spark: SparkSession, layout: Layout) -> DataFrame:
    """The silver columns of every order once."""
    rows = read_batches(spark, layout, TABLE, TABLE, SCHEMA)
    corrections = rows.where("corrects").groupBy("order_id").agg(
        F.min_by(F.struct(*SILVER_COLUMNS), F.struct("kafka_timestamp", *POSITION)).alias("order"))
    return (rows.where("not corrects").join(corrections.select("order_id"), "order_id", "left_anti").select(*SILVER_COLUMNS)
            .unionByName(corrections.select("order.*")))
