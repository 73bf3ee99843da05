"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, e.g. ``order_messages`` or ``store_directory``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order topic's delivered messages (``topic, partition, offset, timestamp, ..., value``)."""
    return read_table(spark, data_dir, "order_messages")


# Files count as new however old their date is: Spark's default would skip a late copy after seven days.
EVERY_AGE = "36500d"


def read_file_stream(spark: SparkSession, schema: StructType, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of the Parquet files under ``path``, old and new, as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", EVERY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows newly added to a catalog table, as a stream (file-sink tables are read through their log)."""
    reader = spark.readStream.option("maxFileAge", EVERY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.table(name)
