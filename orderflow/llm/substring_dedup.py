"""Removing word passages that an earlier document already has, found as equal pieces around shared anchors.

Every 50 consecutive words are an edge between the 49-word strings at their ends, and a document is a path.
Neighbouring edges that share their anchor form one piece of the path. Pieces and edges are compared by
64-bit hashes. A piece that several documents walk in full is one row with the place where it first occurs. Where documents meet or part, pieces differ
although they share edges; there the edges themselves are joined. Source coordinates then say for each piece
and edge whether an earlier document has it, and adjacent ones merge into the long spans that are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.corpus import documents, staged
from orderflow.llm.passages import NO_ID, keyed_texts, runs_by_text, text_runs, variants, windows_of
from orderflow.llm.rolling import covered
from orderflow.llm.words import word_bounds, word_hashes

EDGE_WORDS = 50
ANCHOR_WORDS = 20


def _words(raw: bytes) -> np.ndarray:
    return word_hashes(raw, *word_bounds(raw))


def repeated_spans(texts: DataFrame, edge: int = EDGE_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of edges that also start in a document with a smaller id: ``doc, text_hash, start, windows``."""
    pieces = text_runs(texts, _words, edge, anchor)
    known = staged(variants(pieces), "path-pieces")
    branching = known.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    edges = windows_of(texts, known.join(branching.select("anchor"), "anchor", "left_semi"), _words, edge)
    first = edges.groupBy("anchor", "window").agg(F.min("doc").alias("source"))
    # The first document with a piece may have it several times; all of them lose the edges that are older.
    older = (edges.join(first, ["anchor", "window"]).where("source < doc")
             .groupBy("anchor", "content").agg(F.min("doc").alias("source"), F.collect_list("at").alias("older")))
    whole = known.where("times > 1").select("anchor", "content", F.col("doc").alias("source"), F.lit(None).cast("array<int>").alias("older"))
    found = pieces.join(whole.unionByName(older), ["anchor", "content"]).where("if(older is null, source < doc, source = doc)")
    single = F.transform("older", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).alias("windows")))
    return found.select("doc", "text_hash", F.explode(F.coalesce(single, F.array(F.struct("start", "windows")))).alias("span")).select("doc", "text_hash", "span.*")


def _cut_out(edge: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw, runs in zip(batch.column(1), batch.column(2)):
                text, spans = raw.as_py(), runs.as_py() or []
                starts, ends = word_bounds(text)
                gone = covered(len(starts), np.array([r["start"] for r in spans], np.int64),
                               np.array([r["windows"] + edge - 1 for r in spans], np.int64))
                kept = b" ".join(text[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist()))
                rows.append((len(starts), int(gone.sum()), kept.decode("utf-8", "replace")))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])
    return cut


def without_repeated_passages(docs: DataFrame, edge: int = EDGE_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per row: the words left, joined by one space.

    A word goes if a window of ``edge`` words over it also starts in a document with a smaller id. NULL texts
    have no words. A NULL id ranks below all others. Rows that repeat an id never remove each other's words.
    """
    texts = keyed_texts(docs)
    spans = runs_by_text(repeated_spans(texts, edge, anchor))
    found = texts.join(spans, ["doc", "text_hash"], "left")
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "raw", "runs").mapInArrow(
        _cut_out(edge), "doc_id long, n_words long, n_removed long, kept string")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone."""
    return without_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
