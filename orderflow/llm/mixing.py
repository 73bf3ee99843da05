"""Mixing sources to target weights by drawing fixed-length blocks of words.

The documents of a source, in a fixed pseudorandom order, form one stream of words, cut into blocks of equal
length. For every output shard a multinomial draw says how many blocks each source gives. The slots of a
source are numbered through all shards; slot ``r`` takes block ``permutation(r mod blocks)``, so a source
gives every block once before it gives any block again. Slots and blocks meet in a join on the block index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderflow.llm.corpus import documents, running_totals, staged, word_count
from orderflow.llm.passages import keyed_texts
from orderflow.llm.words import word_bounds

BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
SLOTS_PER_BATCH = 100_000
WEIGHTS = (3, 1, 2)
VOLUME = 1.5
MOST_REPEATS = 2


@dataclass(frozen=True)
class Share:
    """One source of the recipe: its size and how many words the mix should take."""

    source: str | None
    size: int
    target: float

    def blocks(self, length: int) -> int:
        return -(-self.size // length)

    def slots(self, length: int) -> int:
        """Blocks to take. The last block may be short, so whole passes are counted apart."""
        if not self.size:
            return 0
        passes, rest = divmod(self.target, self.size)
        return int(passes) * self.blocks(length) + min(self.blocks(length), round(rest / length))


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
                   most_repeats: float = MOST_REPEATS) -> list[Share]:
    """Targets that add up to ``volume`` times all sizes, in proportion to the weights.

    Weights repeat over the sources in code point order, NULL last. A target stops at ``most_repeats`` times
    its source's size, and the excess is shared again by weight among the others.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    open_, left = list(names), volume * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most_repeats * sizes[s]]
        if not full:
            target |= {s: weight[s] * unit for s in open_}
            break
        for s in full:
            target[s] = float(most_repeats * sizes[s])
            left -= target[s]
        open_ = [s for s in open_ if s not in target]
    return [Share(s, sizes[s], target[s]) for s in names]


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of ``0..n-1``: a four-round Feistel network, walked until it falls below ``n``."""
    half = np.uint64(max(1, (max(2, n) - 1).bit_length() + 1 >> 1))
    low = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        for turn in range(4):
            left, right = x >> half, x & low
            mixed = (right + np.uint64((seed * 4 + turn) % 2**32)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            x = right << half | (left ^ (mixed >> np.uint64(32) & low))
        out[todo] = x
        todo = todo[x >= n]
    return out.astype(np.int64)


def draw_counts(shares: list[Share], length: int, shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """``shard, source number, first slot, slots`` of a multinomial draw per output shard.

    Probabilities follow what each source has yet to give, so the totals meet the targets exactly.
    """
    left = np.array([s.slots(length) for s in shares], dtype=np.int64)
    given, rows, rng = np.zeros_like(left), [], np.random.default_rng(seed)
    for shard in range(shards):
        size = -(-int(left.sum()) // (shards - shard))
        if not size:
            break
        counts = np.minimum(rng.multinomial(size, left / left.sum()), left)
        while (short := size - int(counts.sum())) > 0:
            most = int(np.argmax(left - counts))
            counts[most] += min(short, int(left[most] - counts[most]))
        rows += [(shard, i, int(given[i]), int(n)) for i, n in enumerate(counts) if n]
        given, left = given + counts, left - counts
    return rows


def _fill_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for shard, number, first, slots, blocks, seed in batch[
                ["shard", "source_number", "first", "slots", "blocks", "seed"]].itertuples(index=False):
            for start in range(first, first + slots, SLOTS_PER_BATCH):
                ranks = np.arange(start, min(start + SLOTS_PER_BATCH, first + slots), dtype=np.int64)
                yield pd.DataFrame({"shard": np.int32(shard), "source_number": np.int32(number), "slot": ranks,
                                    "block": permuted(ranks % blocks, int(blocks), int(seed) + int(number))})


def mixed_pieces(sized: DataFrame, shares: list[Share], length: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS,
                 seed: int = 17) -> DataFrame:
    """The mix as pieces of documents: ``shard, source_number, slot, block, row, first_word, words``.

    ``sized`` has ``row`` (unique), ``source`` and ``size`` in words. A block is made of the pieces that share
    its slot, in the order of the source's stream. The recipe, and so ``shares``, has one entry per source.
    """
    spark = sized.sparkSession
    draws = [(shard, i, first, n, shares[i].blocks(length), seed) for shard, i, first, n in draw_counts(shares, length, shards, seed)]
    plan = spark.createDataFrame(draws, "shard int, source_number int, first long, slots long, blocks long, seed long")
    slots = (plan.repartition(max(1, spark.sparkContext.defaultParallelism))
             .mapInPandas(_fill_slots, "shard int, source_number int, slot long, block long"))
    numbers = spark.createDataFrame([(s.source, i) for i, s in enumerate(shares)], "name string, source_number int")
    numbered = (sized.where("size > 0").join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))
                .select("row", "source_number", "size"))
    placed = running_totals(numbered, ["source_number"], ["row"], F.col("size"), "start", sized.count())
    end = F.col("start") + F.col("size")
    pieces = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))))
              .withColumn("from", F.greatest("start", F.col("block") * length))
              .withColumn("words", F.least(end, (F.col("block") + 1) * length) - F.col("from"))
              .select("source_number", "block", "row", (F.col("from") - F.col("start")).alias("first_word"), "words"))
    # Both sides grow with the corpus, although the draws behind the slots look small to the planner.
    return slots.hint("merge").join(pieces, ["source_number", "block"])


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words per source. A recipe names its sources, so they fit a dictionary."""
    return {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def _taken_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, owner = [], []
        for i, (raw, pieces) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            starts, ends = word_bounds(raw)
            for turn in sorted({p["turn"] for p in pieces}):
                runs: list[list[int]] = []
                for first, n in sorted((p["first_word"], p["words"]) for p in pieces if p["turn"] == turn):
                    if runs and runs[-1][1] == first:
                        runs[-1][1] += n
                    else:
                        runs.append([first, first + n])
                whole = runs == [[0, len(starts)]]
                texts.append((raw if whole else b"\n".join(raw[starts[a]:ends[b - 1]] for a, b in runs)).decode("utf-8", "replace"))
                owner.append(i)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(texts, pa.string())], names=["document", "taken"])


def mixed_documents(docs: DataFrame, length: int = BLOCK_WORDS) -> DataFrame:
    """The mix with the columns of ``docs``: a row for each time a document is taken, with the words taken then.

    A document taken twice has two rows. One of which only some blocks are taken keeps those words. A row that
    repeats another's id and text is the same document; documents without words add nothing to a mix.
    """
    sized = staged(keyed_texts(docs, word_count("text").alias("size"), F.col("source").cast("string").alias("source")).drop("raw")
                   .dropDuplicates(["doc", "text_hash"]).withColumn("row", F.monotonically_increasing_id()), "document-words")
    shares = source_targets(source_sizes(sized))
    blocks = F.array(*[F.lit(max(1, s.blocks(length))) for s in shares], F.lit(1))
    turn = F.floor(F.col("slot") / blocks[F.col("source_number")]).cast("int")
    pieces = (mixed_pieces(sized, shares, length).groupBy("row")
              .agg(F.collect_list(F.struct(turn.alias("turn"), "first_word", "words")).alias("pieces"))
              .join(sized.select("row", "doc", "text_hash"), "row").drop("row"))
    rest = [c for c in docs.columns if c != "text"]
    rows = (keyed_texts(docs, F.struct(*rest).alias("document")).join(pieces, ["doc", "text_hash"]).dropDuplicates(["doc", "text_hash"])
            .select("document", "raw", "pieces"))
    taken = rows.mapInArrow(_taken_text, StructType([rows.schema["document"], StructField("taken", StringType())]))
    return taken.select(*[F.col("taken").alias(c) if c == "text" else F.length("taken").cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
                          else F.col(f"document.{c}") for c in docs.columns])


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes, repeats counted.

    A NULL text has no words; a NULL source is a source of its own; repeated rows are separate documents.
    """
    sized = staged(documents(spark, data_dir).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size"),
        F.monotonically_increasing_id().alias("row")), "document-words")
    shares = source_targets(source_sizes(sized))
    taken = mixed_pieces(sized, shares).groupBy("row").agg(F.sum("words").alias("taken"))
    recipe = spark.createDataFrame([(s.source, s.size, float(s.target)) for s in shares], "name string, source_size long, target double")
    return (sized.join(taken, "row", "left").join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"))
