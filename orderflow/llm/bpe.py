"""Byte-level BPE encoding and decoding of whole texts, with long texts encoded as a tree of halves.

A long text is halved until its parts are small, and the parts are encoded in parallel by many tasks. Going up
the tree, the two halves are joined: a window around the join is encoded again, and grows until it agrees with
the left half on one side and with the right half on the other. What lies outside the agreed places is already
the encoding of the whole text:

* The tokenizer first splits a text into pieces and merges bytes only within a piece. From a place where both
  encodings start a piece, they go on alike.
* Within one long piece, such as a row of thousands of signs without a space, both must have the same token at
  the same place. Merges are decided between neighbouring tokens, and every two neighbours of the joined
  sequence stand side by side in one of the encodings.

If nothing agrees, the window ends up as the whole text. Token ids are kept as packed little-endian 32-bit
integers, the form in which training files hold them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from orderflow.llm.corpus import documents

PART_BYTES = 1 << 15
WINDOW_BYTES = 256
# A piece start this far from the end of a text stays one if the text goes on: the splitter looks three characters ahead.
LOOK_AHEAD = 12
# Pieces of a fixed form, such as 's, are shorter than this; longer ones are runs of letters, digits, signs or blanks.
RUN_BYTES = 16
IDS = np.dtype("<u4")
# How byte-level tokenizers split a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_PER_BATCH = 256
TOKENS_PER_DECODE = 1 << 20


@dataclass
class Encoded:
    """The tokens of the bytes from ``begin`` to ``end`` of a text, and which of them start a piece."""

    begin: int
    end: int
    ids: np.ndarray
    starts: np.ndarray


class TreeEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, for byte-level BPE tokenizers."""

    def __init__(self, definition: str, part: int = PART_BYTES, window: int = WINDOW_BYTES):
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.part, self.window = part, window
        added = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
        self.inside_character = np.zeros(len(self.sizes), bool)
        for token, i in vocabulary.items():
            # One sign of a vocabulary entry stands for one byte.
            self.sizes[i] = added.get(i, len(token))
            self.inside_character[i] = i not in added and 0x80 <= SIGNS[token[0]] < 0xC0
        self.look_ahead = max([LOOK_AHEAD, *added.values()])
        self.quick = rank_encoding(definition)

    def encode_short(self, texts: list[str]) -> list[np.ndarray]:
        if self.quick:
            return [self.quick.encode_to_numpy(t, allowed_special="all", disallowed_special=()).astype(IDS, copy=False) for t in texts]
        return [np.array(e.ids, IDS) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_part(self, text: bytes, begin: int, end: int) -> Encoded:
        found = self.tokenizer.encode(text[begin:end].decode(), add_special_tokens=False)
        return Encoded(begin, end, np.array(found.ids, IDS), np.diff(np.array(found.word_ids, np.int64), prepend=-1) != 0)

    def encode(self, text: str) -> np.ndarray:
        """The whole way for one text: halve, encode the parts, join."""
        raw = text.encode()
        cuts = part_bounds(raw, self.part)
        return self.join_all(raw, [self.encode_part(raw, a, b) for a, b in zip(cuts, cuts[1:])]).ids

    def join_all(self, text: bytes, parts: list[Encoded]) -> Encoded:
        while len(parts) > 1:
            parts = [self.join(text, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, text: bytes, left: Encoded, right: Encoded) -> Encoded:
        middle, reach = left.end, self.window
        while True:
            begin, end = max(left.begin, _character(text, middle - reach)), min(right.end, _character(text, middle + reach))
            between = self.encode_part(text, begin, end)
            first = (0, 0) if begin == left.begin else self._agreement(left, between, begin, middle - self.look_ahead, last=True)
            second = (len(between.ids), len(right.ids)) if end == right.end else self._agreement(between, right, middle, end - self.look_ahead, last=False)
            if first and second:
                pieces = ((left, slice(0, first[0])), (between, slice(first[1], second[0])), (right, slice(second[1], None)))
                return Encoded(left.begin, right.end, np.concatenate([p.ids[s] for p, s in pieces]), np.concatenate([p.starts[s] for p, s in pieces]))
            reach *= 2

    def _agreement(self, one: Encoded, other: Encoded, low: int, high: int, last: bool) -> tuple[int, int] | None:
        """Token numbers at which to change from ``one`` to ``other``, at a byte from ``low`` to ``high``."""
        a, b = self._near(one, low, high), self._near(other, low, high)
        _, i, j = np.intersect1d(a.places[a.starts], b.places[b.starts], return_indices=True)
        if len(i):
            at = -1 if last else 0
            return int(a.numbers[a.starts][i[at]]), int(b.numbers[b.starts][j[at]])
        _, i, j = np.intersect1d(a.places[a.deep], b.places[b.deep], return_indices=True)
        same = np.flatnonzero(one.ids[a.numbers[a.deep][i]] == other.ids[b.numbers[b.deep][j]])
        if len(same):
            at = same[-1 if last else 0]
            return int(a.numbers[a.deep][i[at]]) + 1, int(b.numbers[b.deep][j[at]]) + 1
        return None

    def _near(self, part: Encoded, low: int, high: int) -> "_Places":
        """The tokens that start from ``low`` to ``high``; looks only at the end of the part that lies there."""
        if part.end - low < high - part.begin:
            skipped = max(0, len(part.ids) - (part.end - low) - RUN_BYTES - 1)
            sizes = self.sizes[part.ids[skipped:]]
            places = part.end - np.cumsum(sizes[::-1])[::-1]
        else:
            skipped = 0
            sizes = self.sizes[part.ids[:high - part.begin + 1]]
            places = part.begin + np.cumsum(sizes) - sizes
        starts = part.starts[skipped:skipped + len(places)]
        # Where the piece of a token starts; the place looked at first if it starts before that.
        piece = np.maximum.accumulate(np.where(starts, places, places[:1]))
        ends_inside = np.append(~starts[1:], False)
        kept = (places >= low) & (places <= high)
        deep = ~starts & ends_inside & (places - piece >= RUN_BYTES) & (places + sizes <= high)
        return _Places(np.flatnonzero(kept) + skipped, places[kept], starts[kept], deep[kept])

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included, a bounded number of tokens at a time."""
        texts, begin = [], 0
        while begin < len(ids):
            end = begin + TOKENS_PER_DECODE
            while end < len(ids) and self.inside_character[ids[end]]:
                end += 1
            texts.append(self.tokenizer.decode(ids[begin:end].tolist(), skip_special_tokens=False))
            begin = end
        return "".join(texts)


@dataclass
class _Places:
    numbers: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    deep: np.ndarray


def byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable Latin-1 is itself, the others count from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


SIGNS = byte_signs()


def rank_encoding(definition: str) -> Encoding | None:
    """A faster encoder that gives the same ids; None unless the tokenizer is a plain one.

    It merges the two neighbours whose union has the lowest id. That is the same as following the list of merges
    if ids rise along the list and every longer entry comes from a merge.
    """
    tokenizer = json.loads(definition)
    model, splitter, added = tokenizer["model"], tokenizer["pre_tokenizer"] or {}, tokenizer["added_tokens"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    special = {token["content"] for token in added}
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special} if model["type"] == "BPE" else {}
    ids = [vocabulary.get(a + b, -1) for a, b in merges]
    plain = (vocabulary and tokenizer["normalizer"] is None and not model.get("ignore_merges") and not model.get("dropout")
             and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
             and not any(token["lstrip"] or token["rstrip"] or token["single_word"] or token["normalized"] for token in added)
             and all(a < b for a, b in zip([-1, *ids], ids)) and len(vocabulary) == len(merges) + len(SIGNS) and SIGNS.keys() <= vocabulary.keys())
    if not plain:
        return None
    ranks = {bytes(SIGNS[s] for s in token): i for token, i in vocabulary.items()}
    return Encoding("plain", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={token["content"]: token["id"] for token in added})


def _character(text: bytes, place: int) -> int:
    """The start of the character that holds the byte."""
    place = min(max(place, 0), len(text))
    while place < len(text) and text[place] & 0xC0 == 0x80:
        place -= 1
    return place


def part_bounds(text: bytes, most: int) -> list[int]:
    """Where the parts of a text begin and end if it is halved until none is longer than ``most``."""
    parts = 1
    while len(text) > parts * most:
        parts *= 2
    return [0, *sorted({_character(text, len(text) * i // parts) for i in range(1, parts)} - {0}), len(text)]


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> TreeEncoder:
    """One encoder for all tasks of a worker process."""
    return TreeEncoder(definition)


def encoded_texts(docs: DataFrame, definition: str, part: int = PART_BYTES, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` of every row: the token ids of its whole text, packed. A NULL text has none.

    ``definition`` is the tokenizer's JSON. Repeated rows and ids are encoded as they come. ``decode`` adds
    ``text``, what the ids decode to, in the same task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    result = f"doc_id {kind}, ids binary" + (", text string" if decode else "")

    def finished(ids: list[np.ndarray]) -> dict[str, list]:
        packed = {"ids": [i.tobytes() for i in ids]}
        return packed | ({"text": [shared_encoder(definition).decode(i) for i in ids]} if decode else {})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_BATCH):
                some = batch.slice(i, TEXTS_PER_BATCH)
                columns = finished(shared_encoder(definition).encode_short(some.column(1).to_pylist()))
                yield pa.RecordBatch.from_pydict({"doc_id": some.column(0), **columns})

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                raw = batch.column(2)[i].as_py()
                cuts = part_bounds(raw, part)
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([number], pa.int32()), pa.array([raw[a:b]], pa.binary())],
                                                     names=["row", "doc_id", "number", "raw"])

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            found = [encoder.encode_part(raw, 0, len(raw)) for raw in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([e.ids.tobytes() for e in found], pa.binary()), pa.array([np.packbits(e.starts).tobytes() for e in found], pa.binary())],
                                             names=[*batch.schema.names, "ids", "starts"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows, parts, begin = rows.sort_values("number"), [], 0
        for raw, ids, starts in zip(rows["raw"], rows["ids"], rows["starts"]):
            ids = np.frombuffer(ids, IDS)
            parts.append(Encoded(begin, begin + len(raw), ids, np.unpackbits(np.frombuffer(starts, np.uint8), count=len(ids)).astype(bool)))
            begin += len(raw)
        joined = shared_encoder(definition).join_all(b"".join(rows["raw"]), parts)
        return pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1].reset_index(drop=True), **finished([joined.ids])})

    size = F.octet_length("text")
    short = texts.where(size <= part).mapInArrow(whole, result)
    parts = (texts.where(size > part).select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("raw"))
             .mapInArrow(halve, f"row long, doc_id {kind}, number int, raw binary"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = parts.repartition(tasks, "row", "number").mapInArrow(encode_parts, f"row long, doc_id {kind}, number int, raw binary, ids binary, starts binary")
    return short.unionByName(encoded.groupBy("row").applyInPandas(join, result))


def decoded_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id, text``: the packed ids of every row turned back into text; NULL ids give none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_BATCH):
                some = batch.slice(i, TEXTS_PER_BATCH)
                texts = [None if ids is None else encoder.decode(np.frombuffer(ids, IDS)) for ids in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids under the 50k byte-level model in ``$TOKENIZER_DIR``, and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    found = encoded_texts(documents(spark, data_dir), definition, decode=True)
    return found.select("doc_id", (F.octet_length("ids") / IDS.itemsize).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
