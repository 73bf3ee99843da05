"""Deleting runs of lines that stood earlier in the corpus, found by winnowing.

Every window of consecutive lines selects the line with the least hash as its fingerprint, so two equal runs
of at least a window select the same fingerprints. Fingerprints that occur at one place only are dropped.
All windows with one of the others are compared, by hash, with the first place that has the same lines.
Overlapping windows add up to the whole run; all but its first occurrence is deleted.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.corpus import documents, staged, word_count
from orderflow.llm.passages import NO_ID

RUN_LINES = 3
# Fewer lines are a run too if they have this many words together.
RUN_WORDS = 50


def line_windows(texts: DataFrame, run: int, words: int) -> DataFrame:
    """``doc, text_hash, start, size, fingerprint, at, window``: every window, its selected line and its content's hash.

    A window has ``run`` lines, or fewer that have ``words`` words or more together.
    """
    hashed = texts.select("doc", "text_hash", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"), F.transform("lines", word_count).alias("words"))
    shifted = [F.slice(column, i + 1, F.greatest(F.size(column) - i, F.lit(0))).alias(f"{column[0]}{i}")
               for column, n in (("hashes", run), ("words", run - 1)) for i in range(n)]
    rows = hashed.select("doc", "text_hash", F.posexplode(F.arrays_zip(*shifted)).alias("start", "w")).select("doc", "text_hash", "start", "w.*")

    def window(size: int) -> Column:
        hashes = [F.col(f"h{i}") for i in range(size)]
        least = F.least(*hashes) if size > 1 else hashes[0]
        # Of equal lines the last one is selected.
        offset = reduce(lambda rest, i: F.when(hashes[i] == least, i).otherwise(rest), range(size), F.lit(0))
        counts = hashes[-1].isNotNull() if size == run else reduce(Column.__add__, [F.col(f"w{i}") for i in range(size)]) >= words
        return F.when(counts, F.struct(F.lit(size).alias("size"), least.alias("fingerprint"), (F.col("start") + offset).alias("at"), F.xxhash64(*hashes).alias("window")))

    windows = F.array_compact(F.array(*[window(size) for size in range(1, run + 1)]))
    return rows.select("doc", "text_hash", "start", F.explode(windows).alias("w")).select("doc", "text_hash", "start", "w.*")


def without_repeated_lines(docs: DataFrame, run: int = RUN_LINES, words: int = RUN_WORDS) -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` per row: the text without runs of lines that stood earlier.

    A line goes if ``run`` consecutive lines over it also start at an earlier place: in a document with a
    smaller id, or further up in the same text. Fewer lines suffice if they have ``words`` words together.
    Shorter repeats stay: headings, list marks and blank lines recur in texts that have nothing else in common. Lines are split at line feeds and compared unchanged. A NULL
    text stays NULL and has no lines. A NULL id ranks below all others. Rows repeated in full are the same
    place, so they don't delete each other.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash("text").alias("text_hash"),
                        F.split("text", "\n", -1).alias("lines"))
    windows = line_windows(texts, run, words)
    common = (windows.groupBy("fingerprint").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.min("at").alias("c"), F.max("at").alias("d"))
              .where("a < b or c < d").select("fingerprint"))
    near = windows.join(staged(common, "line-fingerprints"), "fingerprint")
    place = F.struct("doc", "start")
    first = staged(near.groupBy("window", "fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first < last").select("window", "fingerprint", "first"), "first-lines")
    later = near.join(first, ["window", "fingerprint"]).where(place > F.col("first"))
    gone = later.groupBy("doc", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("size") - 1)))).alias("gone"))
    found = texts.join(gone, ["doc", "text_hash"], "left")
    all_lines = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(all_lines, "gone"), lambda i: F.col("lines")[i])
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                        F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of three lines or 50 words that stood earlier."""
    return without_repeated_lines(documents(spark, data_dir))
