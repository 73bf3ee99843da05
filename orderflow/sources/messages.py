"""Message transports: a Kafka topic, or a folder of Parquet files holding the topic's envelope.

The folder transport stores exactly the columns a Kafka source returns
(``topic, partition, offset, timestamp, timestamp_type, key, value``), so
everything downstream is the same for both. Readers start from the earliest
message; streams keep their position in a checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schemas import MESSAGE_SCHEMA
from orderflow.sources.tables import read_file_stream

SCRAM_LOGIN = "org.apache.kafka.common.security.scram.ScramLoginModule"


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    username: str | None = None,
    password: str | None = None,
    mechanism: str = "SCRAM-SHA-256",
    protocol: str = "SASL_SSL",
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Options of a Kafka source or sink; credentials come from the caller."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "topic": topic,
        "startingOffsets": starting_offsets,
    }
    if username is not None:
        opts.update({
            "kafka.security.protocol": protocol,
            "kafka.sasl.mechanism": mechanism,
            "kafka.sasl.jaas.config": f'{SCRAM_LOGIN} required username="{username}" password="{password}";',
        })
    return opts


@dataclass(frozen=True)
class Transport:
    """Where messages live: ``folder`` for the Parquet transport (a path or pattern), else Kafka ``options``."""

    topic: str
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.folder is None


def read_message_stream(spark: SparkSession, transport: Transport, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame of envelopes, from the earliest message."""
    if transport.is_kafka:
        reader = spark.readStream.format("kafka").options(
            **{k: v for k, v in transport.options.items() if k != "topic"})
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    return read_file_stream(spark, MESSAGE_SCHEMA, transport.folder, max_per_trigger)


def read_message_batch(spark: SparkSession, transport: Transport) -> DataFrame:
    """The topic's messages as a batch DataFrame."""
    if transport.is_kafka:
        opts = {k: v for k, v in transport.options.items() if k != "topic"}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(transport.folder)


def _next_offset(spark: SparkSession, folder: str) -> int:
    try:
        row = spark.read.schema(MESSAGE_SCHEMA).parquet(folder).agg(F.max("offset")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
    return 0 if row is None or row[0] is None else int(row[0]) + 1


def write_messages(df: DataFrame, transport: Transport) -> None:
    """Publish each row's ``value`` (binary) as one keyless message.

    Kafka assigns partition and offset itself. The folder transport appends
    one Parquet file per Spark partition: the task number becomes the message
    partition and offsets continue after the folder's greatest offset, rising
    within each partition. No shuffle is involved.
    """
    if transport.is_kafka:
        (df.select(F.lit(None).cast("binary").alias("key"), "value").write.format("kafka")
           .option("kafka.bootstrap.servers", transport.options["kafka.bootstrap.servers"])
           .options(**{k: v for k, v in transport.options.items()
                       if k.startswith("kafka.") and k != "kafka.bootstrap.servers"})
           .option("topic", transport.topic).save())
        return
    spark = df.sparkSession
    base = _next_offset(spark, transport.folder)
    part = F.spark_partition_id()
    row_in_task = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    envelope = df.select(
        F.lit(transport.topic).alias("topic"),
        part.alias("partition"),
        (F.lit(base) + row_in_task).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value"),
    )
    envelope.write.mode("append").parquet(transport.folder)
