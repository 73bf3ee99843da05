"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

An encoder's memory grows with its input, so a huge text is cut into chunks that overlap. Two neighbouring
encodings are spliced where they agree on two adjacent tokens inside the overlap: every adjacent pair of the
spliced sequence then stands in one of the two encodings. Byte-pair merges are decided by adjacent pieces,
so such a sequence is the encoding of the whole text. Where no such place exists, the overlap is widened,
up to the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.corpus import documents

CHUNK_CHARS = 1_000_000
OVERLAP_CHARS = 2_000
TOKEN_LIMIT = 4_096


class ChunkedCounter:
    """Counts the tokens of a text as a sentencepiece model encodes it."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        import sentencepiece
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap

    def count_all(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = [len(ids) for ids in self.encoder.encode(short, num_threads=1)]
        return [n if len(t) <= self.chunk else self.count_long(t) for n, t in zip(counts, texts)]

    def _tokens(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        found = self.encoder.encode(text[start:end], return_type="offset_mapping")
        return [(start + a, start + b, i) for (a, b), i in zip(found["offsets"], found["ids"])]

    def count_long(self, text: str) -> int:
        total, start, overlap = 0, 0, self.overlap
        tokens = self._tokens(text, 0, self.chunk)
        while (end := start + self.chunk) < len(text):
            begin = end - overlap
            following = self._tokens(text, begin, begin + self.chunk)
            cut = _common_pair(tokens, following, begin)
            if cut is None:
                if 2 * overlap >= self.chunk:
                    return len(self.encoder.encode(text))
                overlap *= 2
                continue
            total += cut[0]
            tokens, start, overlap = following[cut[1]:], begin, self.overlap
        return total + len(tokens)


def _common_pair(left: list[tuple[int, int, int]], right: list[tuple[int, int, int]], begin: int) -> tuple[int, int] | None:
    """Positions in both lists of the first of two adjacent tokens that both encodings have.

    Tokens without text of their own, such as the bytes of an unknown character, are no places to cut.
    """
    at = {t: i for i, t in enumerate(right) if t[0] > begin and t[1] > t[0]}
    first = next((i for i in range(len(left) - 1, -1, -1) if left[i][0] <= begin), -1) + 1
    middle = (first + len(left)) // 2
    for i in [*range(middle, len(left) - 1), *range(middle - 1, first - 1, -1)]:
        j = at.get(left[i])
        if j is not None and j + 1 < len(right) and left[i + 1] == right[j + 1] and left[i + 1][1] > left[i + 1][0]:
            return i, j
    return None


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row; a NULL text counts as empty.

    The model file is read once here and travels with the tasks.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                counts = counter.count_all(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k byte-pair model in ``$TOKENIZER_DIR``, and which exceed 4096."""
    counts = token_counts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
