"""Exact deduplication over an index of live digests with a cuckoo filter in front.

The index is a table with one row per live text: its SHA-256 digest, the largest document id that holds the
text and the number of copies. It is split by digest into shards of bounded size. A batch of changes loads
each touched shard once: the cuckoo filter answers for digests the shard does not hold, and every hit is
verified against the stored digest before copies are merged.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.llm.corpus import documents, staged

SLOTS = 4
MAX_KICKS = 200
DIGESTS_PER_SHARD = 16_000
# Partial groups of one text that reach its shard, however many copies there are.
SALTS = 16
INDEX_SCHEMA = "digest binary, keep_id long, copies long"


class CuckooFilter:
    """A set of digests as 16-bit fingerprints, with deletion.

    A fingerprint lies in one of two buckets, each derived from the other, so an entry can move or be
    removed without its digest. ``insert`` returns False when no place is found; the caller then builds a
    larger filter from the digests it stores.
    """

    def __init__(self, capacity: int):
        self.mask = (1 << max(1, (max(1, capacity) * 5 // (SLOTS * 4)).bit_length())) - 1
        self.slots = array("H", bytes(2 * SLOTS * (self.mask + 1)))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:8], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7 & self.mask)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for i in range(bucket * SLOTS, (bucket + 1) * SLOTS):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.slots[a * SLOTS:(a + 1) * SLOTS] or mark in self.slots[b * SLOTS:(b + 1) * SLOTS]

    def insert(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        if self._swap(a, 0, mark) or self._swap(b, 0, mark):
            return True
        bucket = b
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self._other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return True
        return False

    def delete(self, digest: bytes) -> bool:
        """Remove one entry; only for digests known to be stored."""
        mark, a, b = self._places(digest)
        return self._swap(a, mark, 0) or self._swap(b, mark, 0)


class Shard:
    """Live texts of one shard: the filter, and the stored digests that settle its hits."""

    def __init__(self, capacity: int = 64):
        self.filter = CuckooFilter(capacity)
        self.rows: dict[bytes, tuple[int | None, int]] = {}

    def add(self, digest: bytes, keep_id: int | None, copies: int) -> None:
        if digest in self.filter and digest in self.rows:
            kept, n = self.rows[digest]
            self.rows[digest] = (keep_id if kept is None else kept if keep_id is None else max(kept, keep_id), n + copies)
            return
        self.rows[digest] = (keep_id, copies)
        if not self.filter.insert(digest):
            self._resize()

    def withdraw(self, digest: bytes) -> None:
        if digest in self.filter and self.rows.pop(digest, None):
            self.filter.delete(digest)

    def _resize(self) -> None:
        size = 2 * len(self.rows)
        while True:
            self.filter = CuckooFilter(size)
            if all(map(self.filter.insert, self.rows)):
                return
            size *= 2


def _apply_changes(changes: pd.DataFrame) -> pd.DataFrame:
    shard = Shard(len(changes))
    changes = changes.sort_values("step", kind="stable")
    ids: Iterable = (None if pd.isna(x) else int(x) for x in changes["keep_id"])
    for step, digest, keep_id, copies in zip(changes["step"], changes["digest"], ids, changes["copies"]):
        if step == 1:
            shard.withdraw(digest)
        else:
            shard.add(digest, keep_id, int(copies))
    return pd.DataFrame({"digest": list(shard.rows), "keep_id": pd.array([k for k, _ in shard.rows.values()], "Int64"),
                         "copies": pd.array([n for _, n in shard.rows.values()], "Int64")})


def update_index(index: DataFrame | None, added: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after texts were withdrawn and documents added.

    ``index`` has ``digest, keep_id, copies`` (None: empty). ``added`` has ``doc_id, digest``, one row per
    document. ``withdrawn`` has ``digest``: texts that leave the corpus with all their copies.
    """
    spark = added.sparkSession
    index = spark.createDataFrame([], INDEX_SCHEMA) if index is None else index
    parts = (added.groupBy("digest", F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("_salt"))
             .agg(F.max("doc_id").cast("long").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    changes = index.select(F.lit(0).alias("step"), "digest", "keep_id", "copies")
    if withdrawn is not None:
        changes = changes.unionByName(withdrawn.select(
            F.lit(1).alias("step"), "digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("copies")).distinct())
    changes = changes.unionByName(parts.select(F.lit(2).alias("step"), "digest", "keep_id", "copies"))
    shards = max(1, (index.count() + added.count()) // DIGESTS_PER_SHARD)
    return (changes.groupBy(F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"))
            .applyInPandas(_apply_changes, INDEX_SCHEMA))


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` of every row; a NULL text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)).alias("digest"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the row of its text that stays, the copies, and whether it is the one that stays.

    The largest ``doc_id`` stays. A NULL id ranks below all others, and of rows that repeat that id one stays.
    """
    hashed = staged(digests(docs), "text-digests")
    index = update_index(None, hashed)
    repeat = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy(F.lit(1)))
    return (hashed.withColumn("repeat", repeat).join(index, "digest")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_text_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(documents(spark, data_dir))
