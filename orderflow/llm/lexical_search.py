"""Ranked full-text search of many items at once, over trees of documents that share terms.

Only terms that some item holds matter, so every document shrinks to the counts of those terms. Documents are
gathered into prefix trees (FP-trees): each document is the path of its terms, most frequent first, so that
documents with the same common terms lie under one node. A node knows the largest count of every term below it
and the lowest length factor. The best score that any document below could reach follows from these, and the
search of an item goes depth first, best child first, past every subtree that can't enter its top list.

The best documents of an item are kept from tree to tree within a task; a window over the tasks' lists ranks them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from orderflow.llm.corpus import documents, staged
from orderflow.llm.decontamination import normal_words
from orderflow.llm.passages import NO_ID
from orderflow.sources.tables import read_table

TOP = 50
TREE_DOCUMENTS = 2_048
LEAF_DOCUMENTS = 32
# Items are searched together as long as they have no more different terms than this; it bounds a tree's size.
BLOCK_TERMS = 4_096
# A step of a document's path: the column of a term, written so that bytes sort as numbers do.
STEP = np.dtype(">u4")


@dataclass
class Item:
    number: int
    item_id: object
    # Columns of the item's terms in its block, and their weights.
    columns: np.ndarray
    weights: np.ndarray


@dataclass
class Block:
    """Items searched together. ``column`` maps term numbers to columns, most frequent first, or to -1."""

    items: list[Item]
    column: np.ndarray
    width: int


def _vectors(numbers: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for raw in batch.column(1).to_pylist():
                words = normal_words(raw)
                found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                term, often = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(term.tobytes())
                counts.append(often.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                             names=["doc", "length", "terms", "counts"])
    return count


def _document_frequencies(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], names=["term", "documents"])
    return count


class DocumentTree:
    """A prefix tree over the term counts of some documents."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, owner: np.ndarray, columns: np.ndarray, counts: np.ndarray, width: int):
        """``owner, columns, counts`` name a document by its place in ``ids``, a term's column, and how often it is there."""
        order = np.lexsort((columns, owner))
        sizes = np.bincount(owner, minlength=len(ids))
        path, ends = columns[order].astype(STEP).tobytes(), STEP.itemsize * np.cumsum(sizes)
        paths = [path[end - STEP.itemsize * size:end] for end, size in zip(ends.tolist(), sizes.tolist())]
        sequence = sorted((i for i in range(len(ids)) if paths[i]), key=paths.__getitem__)
        place = np.full(len(ids), -1)
        place[sequence] = np.arange(len(sequence))
        self.ids, self.factors = ids[sequence], factors[sequence]
        self.counts = np.zeros((len(sequence), width), np.int32)
        self.counts[place[owner], columns] = counts
        self._grow([paths[i] for i in sequence])

    def _grow(self, paths: list[bytes]) -> None:
        """Nodes are ranges of documents in path order; a parent comes before its children."""
        self.ranges, self.children = [(0, len(paths))], [[]]
        open_nodes = [(0, 0)] if paths else []
        while open_nodes:
            node, depth = open_nodes.pop()
            low, high = self.ranges[node]
            if high - low <= LEAF_DOCUMENTS or paths[low] == paths[high - 1]:
                continue
            first, last = paths[low], paths[high - 1]
            while first[depth:depth + STEP.itemsize] == last[depth:depth + STEP.itemsize]:
                depth += STEP.itemsize
            following = [p[depth:depth + STEP.itemsize] for p in paths[low:high]]
            edges = [low, *(low + i for i in range(1, high - low) if following[i] != following[i - 1]), high]
            begin = low
            for a, b in zip(edges, edges[1:]):
                # Neighbouring branches of few documents share a leaf.
                if b - begin > LEAF_DOCUMENTS and a > begin:
                    self._add(node, begin, a)
                    begin = a
                if b - begin > LEAF_DOCUMENTS:
                    open_nodes.append((self._add(node, begin, b), depth))
                    begin = b
            if begin < high:
                self._add(node, begin, high)
        self.most = np.zeros((len(self.ranges), self.counts.shape[1]), np.int32)
        self.least_factor = np.full(len(self.ranges), np.iinfo(np.int64).max)
        for node in range(len(self.ranges) - 1, -1, -1):
            low, high = self.ranges[node]
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(axis=0)
                self.least_factor[node] = self.least_factor[self.children[node]].min()
            elif high > low:
                self.most[node] = self.counts[low:high].max(axis=0)
                self.least_factor[node] = self.factors[low:high].min()

    def _add(self, parent: int, low: int, high: int) -> int:
        self.ranges.append((low, high))
        self.children.append([])
        self.children[parent].append(len(self.ranges) - 1)
        return len(self.ranges) - 1

    def search(self, item: Item, best: "TopList") -> None:
        """Put the tree's documents into the item's top list where they belong."""
        if not len(self.ids):
            return
        reach = scores(self.most[:, item.columns], self.least_factor, item.weights).tolist()
        ahead = [0]
        while ahead:
            node = ahead.pop()
            if reach[node] < best.entry:
                continue
            if self.children[node]:
                ahead += sorted(self.children[node], key=reach.__getitem__)
            else:
                low, high = self.ranges[node]
                best.offer(scores(self.counts[low:high, item.columns], self.factors[low:high], item.weights), self.ids[low:high])


def scores(counts: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per row, the sum of weight * (1e9 * count div (1000 * count + 20 * factor)) over the terms."""
    counts = counts.astype(np.int64)
    return (1_000_000_000 * counts // (1_000 * counts + 20 * factors[:, None])) @ weights


class TopList:
    """The best documents so far: highest score first, smaller ids first among equals."""

    def __init__(self, size: int):
        self.size, self.entry = size, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, new: np.ndarray, ids: np.ndarray) -> None:
        good = new >= self.entry
        if good.any():
            found, owners = np.concatenate([self.scores, new[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((owners, -found))[:self.size]
            self.scores, self.ids = found[order], owners[order]
            if len(order) == self.size:
                self.entry = int(self.scores[-1])


def _search(block: Block, total_documents: int, total_terms: int, top: int, kind: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting = [TopList(top) for _ in block.items], []

        def grow() -> None:
            rows = pa.Table.from_batches(waiting)
            waiting.clear()
            terms = [np.frombuffer(t, np.int32) for t in rows["terms"].to_pylist()]
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32)
            owner, column = np.repeat(np.arange(len(terms)), [len(t) for t in terms]), block.column[np.concatenate(terms)]
            factors = 50 + 50 * rows["length"].to_numpy() * total_documents // total_terms
            held = column >= 0
            tree = DocumentTree(rows["doc"].to_numpy(), factors, owner[held], column[held], counts[held], block.width)
            for item, found in zip(block.items, best):
                tree.search(item, found)

        for batch in batches:
            for i in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(i, TREE_DOCUMENTS)
                if sum(b.num_rows for b in waiting) + part.num_rows > TREE_DOCUMENTS:
                    grow()
                waiting.append(part)
        if waiting:
            grow()
        for item, found in zip(block.items, best):
            yield pa.RecordBatch.from_arrays([pa.array([item.item_id] * len(found.ids), kind), pa.array([item.number] * len(found.ids), pa.int32()),
                                              pa.array(found.ids, pa.int64()), pa.array(found.scores, pa.int64())], names=["item_id", "item", "doc", "score"])
    return search


def item_blocks(items: list[Row], frequencies: dict[int, int], numbers: dict[bytes, int], total_documents: int) -> list[Block]:
    """The items with their terms' weights, as many together as ``BLOCK_TERMS`` allows."""
    blocks, held, members = [], set(), []

    def close() -> None:
        order = sorted(held, key=lambda t: (-frequencies[t], t))
        column = np.full(len(numbers), -1, np.int32)
        column[order] = np.arange(len(order))
        weight = np.array([math.floor(1000 * math.log((2 * total_documents + 2) / (2 * frequencies[t] + 1))) for t in order], np.int64)
        blocks.append(Block([Item(number, item_id, column[terms], weight[column[terms]]) for number, item_id, terms in members], column, len(order)))

    for number, item in enumerate(items):
        terms = sorted(t for t in {numbers[w] for w in normal_words(item["text"])} if t in frequencies)
        if not terms:
            continue
        if members and len(held.union(terms)) > BLOCK_TERMS:
            close()
            held, members = set(), []
        held.update(terms)
        members.append((number, item["item_id"], terms))
    if members:
        close()
    return blocks


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` highest-scoring documents of every item.

    ``items`` (``item_id, text``) is the set of questions; its terms go to every task. Texts are whole and NULL
    has no terms. Equal scores rank by ascending document id, NULL first. Repeated documents rank separately;
    items with the same id and text count once, those with the same id and other texts get a list each.
    """
    spark = docs.sparkSession
    questions = sorted(items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct().collect(),
                       key=lambda r: (str(r["item_id"]), r["text"]))
    numbers = {word: i for i, word in enumerate(sorted({w for q in questions for w in normal_words(q["text"])}))}
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text").cast("binary").alias("raw"))
    vectors = staged(texts.mapInArrow(_vectors(numbers), "doc long, length long, terms binary, counts binary").where("length > 0"), "term-vectors")
    total_documents, total_terms = vectors.agg(F.count("doc"), F.sum("length")).first()
    frequencies = dict(vectors.select("terms").mapInArrow(_document_frequencies(len(numbers)), "term int, documents long")
                       .groupBy("term").agg(F.sum("documents").cast("long")).collect())
    kind = items.schema["item_id"].dataType
    found = spark.createDataFrame([], f"item_id {kind.simpleString()}, item int, doc long, score long")
    for block in item_blocks(questions, frequencies, numbers, total_documents):
        search = _search(block, total_documents, total_terms, top, to_arrow_type(kind))
        found = found.unionByName(vectors.where(F.octet_length("terms") > 0).mapInArrow(search, found.schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best matching documents of every ``benchmark`` item."""
    return ranked_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
