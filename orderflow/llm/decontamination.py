"""Finding benchmark passages in documents with an Aho-Corasick automaton over words.

Every window of ten consecutive words of a benchmark item is a pattern; an item of fewer words is one
pattern. The automaton's letters are word numbers, so one pass over a document's words finds all windows,
overlapping ones included. Words keep their byte offsets, so every hit maps back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.corpus import documents, staged
from orderflow.sources.tables import read_table

# Letters, digits and everything beyond ASCII, after A-Z became a-z.
BENCHMARK_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
# Benchmark text that one automaton holds; a larger benchmark takes one pass per block of this size.
BLOCK_BYTES = 4_000_000
HITS = "array<struct<begin:int,end:int,first_word:int,last_word:int>>"


def normal_words(text: bytes | None) -> list[bytes]:
    return BENCHMARK_WORD.findall(text.lower()) if text else []


class PassageFinder:
    """The automaton over the windows of some items."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        patterns: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            letters = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text))
            for i in range(max(1, len(letters) - window + 1) if letters else 0):
                patterns.setdefault(letters[i:i + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, ids in patterns.items():
            self.automaton.add_word(pattern, (len(pattern), ids))
        if patterns:
            self.automaton.make_automaton()
        self.shortest = min(map(len, patterns), default=0)

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the runs of hit words (first, last) and the items found."""
        words = normal_words(text)
        runs: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return len(words), runs, found
        letters = tuple(map(self.numbers.get, words, [0] * len(words)))
        for end, (length, ids) in self.automaton.iter(letters):
            runs.append((end - length + 1, end))
            found |= ids
        return len(words), merged(runs), found


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted runs with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _scanner(items: list[tuple[str, bytes]], text: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items)
        for batch in batches:
            counts, hits, ids = [], [], []
            for value, old, known in zip(*(batch.column(i) for i in (text, text + 2, text + 3))):
                raw = value.as_py()
                n, runs, found = finder.find(raw)
                counts.append(n)
                earlier = old.as_py() or []
                if runs:
                    places = [m.span() for m in BENCHMARK_WORD.finditer(raw.lower())]
                    runs = merged(runs + [(h["first_word"], h["last_word"]) for h in earlier])
                    earlier = [{"begin": places[a][0], "end": places[b][1], "first_word": a, "last_word": b} for a, b in runs]
                hits.append(earlier)
                ids.append(sorted(found | set(known.as_py() or [])))
            columns = batch.columns[:text + 1] + [pa.array(counts, pa.int64()), pa.array(hits, batch.schema.field(text + 2).type),
                                                  pa.array(ids, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, its ``raw`` text in UTF-8, and what it shares with the benchmark.

    Adds ``n_words``, ``hits`` (runs of hit words with byte offsets) and ``item_ids``. NULL texts and texts
    without words have no hits; an item without words has no window. Repeated rows are scanned as they come.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = docs.select(*keep, F.col("text").cast("binary").alias("raw"), F.lit(0).cast("long").alias("n_words"),
                      F.lit(None).cast(HITS).alias("hits"), F.lit(None).cast("array<string>").alias("item_ids"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        out = out.mapInArrow(_scanner([(r["item_id"], bytes(r["text"])) for r in rows], len(keep)), out.schema)
        out = staged(out, "benchmark-block") if blocks > 1 else out
    return out


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item. Columns of any name pass through."""
    kept = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    named = docs.select("text", *[F.col(f"`{c}`").alias(name) for c, name in kept.items()])
    found = find_passages(named, benchmark, list(kept.values())).where(F.size("hits") == 0)
    return found.select(*[F.col("raw").cast("string").alias(c) if c == "text" else F.col(kept[c]).alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items they come from."""
    found = find_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last_word"] - h["first_word"] + 1)
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
