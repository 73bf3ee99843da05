"""From raw documents to balanced training shards, in five stages.

Each stage takes the documents its predecessor kept and returns documents again; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontamination, language_id, mixing, near_duplicates, sharding
from orderflow.llm.corpus import documents, staged
from orderflow.sources.tables import read_table

SHARDS = 24


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language the labelled documents teach; the others are rejected."""
    model = language_id.train_on(docs, F.lit(True))
    return language_id.predict_languages(docs, model).where("not rejected").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the mixing recipe; some are taken in part, some twice."""
    return mixing.mixed_documents(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the shard they belong to."""
    return sharding.sharded_documents(docs, SHARDS)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("source_mixing", mixed_sources),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every stage's result is written before the next one reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
