"""Shared steps of the document operators: reading, staging, row numbering and text expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.sources.tables import read_table
from orderflow.streaming.workspace import new_run_root

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rows numbered by one window task at most, on average.
ROWS_PER_BLOCK = 50_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, data_dir, "documents")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh table in the shared checkpoint folder and read back.

    Later plans start from the files, so a lost executor costs a reread, not a recomputation.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Words of a text; none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str, rows: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one within ``keys``.

    Rows of a key are dealt into blocks by a hash of ``order``. One window sums within a block, another over
    the block totals, so a key that holds a third of all rows is still summed by many tasks.
    """
    blocks = max(1, rows // ROWS_PER_BLOCK)
    blocked = df.withColumn("_value", value).withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    totals = blocked.groupBy(*keys, "_block").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_block").alias("_start_block"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    matching = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys] + [F.col("_block") == F.col("_start_block")]
    return (blocked.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, matching)
            .withColumn(out, (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_value", "_block", "_within", "_start", "_start_block", *[f"_key_{k}" for k in keys]))
