"""Removing byte strings that occur more than once anywhere in the corpus, by merging suffix orders.

Suffixes that can share 200 bytes are first brought together: every 200-byte window has an anchor inside it,
and equal windows have equal anchors. Stretches of text that are equal as a whole collapse to one string with
a count. What remains are the different stretches around a shared anchor. They are dealt into groups by
anchor, each group's shards get a Burrows-Wheeler transform, and merging the transforms (see ``bwt``) shows
the windows that repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.bwt import repeated_windows
from orderflow.llm.corpus import documents, staged
from orderflow.llm.passages import NO_ID, keyed_texts, runs_by_text, text_runs, variants, windows_of
from orderflow.llm.rolling import BYTE_UNITS, covered

WINDOW_BYTES = 200
ANCHOR_BYTES = 64
# Bytes of text merged at once, on average.
GROUP_BYTES = 20_000
# An anchor with more text around it than this is too large for one merge; its windows are counted by hash.
MOST_BYTES = 8_000_000
STRETCHES = "bucket long, doc long, text_hash int, start int, times long, stretch binary"
SPANS = "doc long, text_hash int, start int, windows int"


def _bytes(raw: bytes) -> np.ndarray:
    return BYTE_UNITS[np.frombuffer(raw, np.uint8)]


def _stretches(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text_hash, raw, runs in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(r["bucket"], doc, text_hash, r["start"], r["times"], raw[r["start"]:r["start"] + r["windows"] + window - 1]) for r in runs]
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["bucket", "doc", "text_hash", "start", "times", "stretch"])
    return cut


def _merge(window: int):
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc", "text_hash", "start"])
        rows = []
        found = repeated_windows(list(group["stretch"]), window)
        for doc, text_hash, start, times, places in zip(group["doc"], group["text_hash"], group["start"], group["times"], found):
            if times == 1 and len(places):
                first = np.concatenate([[0], np.flatnonzero(np.diff(places) != 1) + 1])
                rows += [(doc, text_hash, start + int(places[a]), int(n)) for a, n in zip(first, np.diff(first, append=len(places)))]
        return pd.DataFrame(rows, columns=["doc", "text_hash", "start", "windows"])
    return merge


def repeated_strings(texts: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Runs of windows that occur more than once: ``doc, text_hash, start, windows``."""
    runs = staged(text_runs(texts, _bytes, window, anchor), "text-runs")
    known = staged(variants(runs), "text-stretches")
    whole = runs.join(known.where("times > 1").select("anchor", "content"), ["anchor", "content"]).select("doc", "text_hash", "start", "windows")
    size = F.sum(F.col("windows") + window - 1)
    shared = known.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("times").alias("fewest"), size.alias("bytes")).where("different > 1 and fewest = 1")
    open_ = staged(known.join(shared.select("anchor", "bytes"), "anchor"), "open-stretches")
    total = open_.agg(F.coalesce(F.sum(F.col("windows") + window - 1), F.lit(0))).first()[0]
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(max(1, total // GROUP_BYTES)))
    small = open_.where(F.col("bytes") <= MOST_BYTES).withColumn("bucket", bucket)
    merged = (texts.join(runs_by_text(small, "bucket", "times"), ["doc", "text_hash"]).select("doc", "text_hash", "raw", "runs")
              .mapInArrow(_stretches(window), STRETCHES).groupBy("bucket").applyInPandas(_merge(window), SPANS))
    return whole.unionByName(merged).unionByName(_counted(texts, open_.where(F.col("bytes") > MOST_BYTES), window))


def _counted(texts: DataFrame, large: DataFrame, window: int) -> DataFrame:
    """The repeated windows under anchors that are too common to merge in one task."""
    places = windows_of(texts, large, _bytes, window).join(large.select("doc", "text_hash", "anchor", F.col("start").alias("run"), "windows", "times"), ["doc", "text_hash", "anchor"])
    places = places.where("start >= run and start < run + windows")
    often = places.groupBy("anchor", "window").agg(F.sum("times").alias("all")).where("all > 1").select("anchor", "window")
    return places.join(often, ["anchor", "window"]).select("doc", "text_hash", "start", F.lit(1).alias("windows"))


def _cut_out(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = np.frombuffer(text, np.uint8)
                gone = covered(len(raw), np.array([r["start"] for r in spans or []], np.int64),
                               np.array([r["windows"] + window - 1 for r in spans or []], np.int64))
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(raw), int(gone.sum()), n_spans, raw[~gone].tobytes()))
            n, removed, n_spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def without_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per row: the bytes that no repeated string covers.

    A string of ``window`` bytes is repeated if it also starts anywhere else, in the same text or another.
    A NULL text is empty. Repeated rows count as texts of their own, so both lose what they share.
    """
    texts = keyed_texts(docs)
    found = texts.join(runs_by_text(repeated_strings(texts, window, anchor)), ["doc", "text_hash"], "left")
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "raw", "runs").mapInArrow(
        _cut_out(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once 200-byte strings that occur more than once are gone."""
    return without_repeated_strings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
