"""Insert-only merge of delivered messages into bronze, keyed by topic position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.bronze import to_bronze

POSITION = ["topic", "partition", "offset"]
# The table is partitioned by ranges of this many offsets, so a merge reads only the ranges it delivers to.
OFFSETS_PER_RANGE = 1_000_000
RANGE = "offset_range"


def merge_messages(spark: SparkSession, messages: DataFrame, path: str) -> int:
    """Append to the bronze table at ``path`` only positions it does not hold yet.

    Copies within the delivery are collapsed first (rows sharing a position
    are identical); positions already stored are removed with an anti-join
    on the three key columns only. Merging the same delivery again, or the
    same messages split differently, leaves the table unchanged, also after
    a merge that broke off. Returns the number of rows appended.
    """
    in_range = F.floor(F.col("offset") / OFFSETS_PER_RANGE).cast("long")
    fresh = messages.dropDuplicates(POSITION)
    if _has_table(spark, path):
        low, high = messages.agg(F.min(in_range), F.max(in_range)).first()
        # A first merge that broke off leaves no file to take the schema from.
        schema = to_bronze(messages, keep=("topic", "partition")).withColumn(RANGE, in_range).schema
        stored = spark.read.schema(schema).parquet(path).where(F.col(RANGE).between(low, high))
        fresh = fresh.join(stored.select(*POSITION), POSITION, "left_anti")
    appended = Observation()
    rows = to_bronze(fresh, keep=("topic", "partition")).withColumn(RANGE, in_range)
    rows.observe(appended, F.count(F.lit(1)).alias("rows")).write.partitionBy(RANGE).mode("append").parquet(path)
    return appended.get["rows"]


def _has_table(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
