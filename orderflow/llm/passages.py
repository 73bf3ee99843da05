"""Passages that occur in several places: the runs of windows of a corpus and where equal ones lie.

Each text is cut into runs of windows (see ``rolling``). Equal runs compact to one variant, so copied text
costs one row per run instead of one per window. Only runs that share an anchor with a different run can
hold repeated windows that their own variant does not show; those few are looked at window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.rolling import Spans, cut_runs

Units = Callable[[bytes], np.ndarray]
# Ranks a NULL document id below all others.
NO_ID = -(2**63)
RUNS = "doc long, text_hash int, start int, windows int, anchor long, content long"
WINDOWS = "doc long, text_hash int, start int, anchor long, content long, at int, window long"


def keyed_texts(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``doc, text_hash, raw``: the id, a hash that tells texts under a repeated id apart, and the UTF-8 text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash("text").alias("text_hash"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("raw"), *more)


def _repeat(column: pa.Array, counts: list[int]) -> pa.Array:
    return column.take(pa.array(np.repeat(np.arange(len(counts)), counts)))


def text_runs(texts: DataFrame, units: Units, window: int, anchor: int) -> DataFrame:
    """The runs of all texts, with the hash of their anchor and of the text they cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_runs(units(raw.as_py()), window, anchor) for raw in batch.column(2)]
            if not found:
                continue
            counts = [len(r.start) for r in found]
            joined = [np.concatenate([getattr(r, f) for r in found]) for f in ("start", "windows", "anchor", "content")]
            yield pa.RecordBatch.from_arrays(
                [_repeat(batch.column(0), counts), _repeat(batch.column(1), counts), pa.array(joined[0].astype(np.int32)),
                 pa.array(joined[1].astype(np.int32)), pa.array(joined[2].view(np.int64)), pa.array(joined[3].view(np.int64))],
                names=["doc", "text_hash", "start", "windows", "anchor", "content"])
    return texts.mapInArrow(cut, RUNS)


def variants(runs: DataFrame) -> DataFrame:
    """One row per different run: a place in the first document that has it, and how often it occurs."""
    return runs.groupBy("anchor", "content").agg(
        F.min("doc").alias("doc"), F.min_by("text_hash", "doc").alias("text_hash"), F.min_by("start", "doc").alias("start"),
        F.min("windows").alias("windows"), F.count(F.lit(1)).alias("times"))


def runs_by_text(chosen: DataFrame, *extra: str) -> DataFrame:
    """The chosen runs of each text as one array; a text has at most one run per window."""
    return chosen.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "windows", *extra)).alias("runs"))


def windows_of(texts: DataFrame, chosen: DataFrame, units: Units, window: int) -> DataFrame:
    """One row per window of the chosen runs: its run, its place ``at`` within the run, and a hash of its content."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                spans = Spans(units(batch.column(2)[i].as_py()))
                runs = batch.column(3)[i].as_py()
                counts = np.array([r["windows"] for r in runs])
                before = np.cumsum(counts) - counts
                at = np.arange(counts.sum()) - np.repeat(before, counts)
                start = np.repeat([r["start"] for r in runs], counts) + at
                one = np.zeros(len(start), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(one + i)), batch.column(1).take(pa.array(one + i)), pa.array(start.astype(np.int32)),
                     *(pa.array(np.repeat(np.array([r[f] for r in runs]), counts)) for f in ("anchor", "content")),
                     pa.array(at.astype(np.int32)), pa.array(spans.hash(start, window).view(np.int64))],
                    names=["doc", "text_hash", "start", "anchor", "content", "at", "window"])
    return (texts.join(runs_by_text(chosen, "anchor", "content"), ["doc", "text_hash"])
            .select("doc", "text_hash", "raw", "runs").mapInArrow(spread, WINDOWS))
