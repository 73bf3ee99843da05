"""Language identification with averaged subword embeddings and a linear softmax.

A text becomes the mean of the embeddings of its character pairs and triples, hashed into a fixed number of
rows. A linear layer turns the mean into language scores. Both layers are trained by stochastic gradient
descent on a bounded sample of labelled documents. A held-back part of that sample calibrates the scores and
sets the score below which a text is rejected as being in none of the languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.llm.corpus import documents

ROWS = 1 << 13
DIMENSIONS = 16
# Bounds of the training sample: documents, shared out evenly among the languages, and characters of each. A longer
# text is read in PIECES from all over it.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_CHARS = 2_000
PIECES = 8
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
CHARS_PER_STEP = 1_000_000


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions, raised digits and Roman numerals are none."""
    return any(map(str.isalpha, text))


def _features(text: str) -> np.ndarray:
    """Rows of the character pairs and triples of a text's words; a space marks both ends of a word."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pair = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
    triple = pair[:-1] * np.uint64(0x85EBCA77) + codes[2:]
    triple = triple[codes[1:-1] != 32]
    hashed = np.concatenate([pair * np.uint64(0xC2B2AE3D27D4EB4F), triple * np.uint64(0x9FB21C651E98DF25)])
    return (hashed >> np.uint64(64 - ROWS.bit_length() + 1)).astype(np.int64)


def mean_counts(text: str) -> np.ndarray:
    """How often each row occurs in a text, as shares of all; long texts are counted in steps."""
    text = NOT_LETTERS.sub(" ", text)
    counts = np.zeros(ROWS)
    for i in range(0, len(text), CHARS_PER_STEP):
        counts += np.bincount(_features(text[i:i + CHARS_PER_STEP]), minlength=ROWS)
    return (counts / max(1.0, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Trained scores: ``table`` is the product of embeddings and linear layer, one column per language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.table + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = scores / self.temperature
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated score; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = self.probabilities(self.scores(mean_counts(text)))
        return self.languages[int(p.argmax())], float(min(1.0, p.max()))


def train(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 0.05, seed: int = 11,
          rejected_share: float = 0.001) -> LanguageModel:
    """Fit the model; every fifth text is held back to set temperature and rejection score."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((ROWS, 0), np.float32), np.zeros(0, np.float32))
    rng = np.random.default_rng(seed)
    # Kept sparse: a text has few of all rows, and only a batch at a time is laid out in full.
    sparse = [(np.flatnonzero(c), c[c > 0]) for c in map(mean_counts, texts)]
    y = np.array([languages.index(x) for x in labels])
    held = np.arange(len(y)) % 5 == 4
    fit = np.flatnonzero(~held)
    embed = rng.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32)
    linear = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    scale = np.float32(np.sqrt(ROWS))

    def laid_out(part: np.ndarray) -> np.ndarray:
        x = np.zeros((len(part), ROWS), np.float32)
        for i, j in enumerate(part):
            x[i, sparse[j][0]] = sparse[j][1]
        return x

    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for part in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            x = laid_out(part) * scale
            hidden = x @ embed
            score = hidden @ linear + bias
            p = np.exp(score - score.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(part)), y[part]] -= 1
            p /= len(part)
            back = p @ linear.T
            linear -= step * 10 * (hidden.T @ p)
            bias -= step * p.sum(axis=0)
            embed -= step * 10 * (x.T @ back)
    model = LanguageModel(languages, (embed * scale) @ linear, bias)
    if held.any():
        rows = np.flatnonzero(held)
        scores = np.concatenate([model.scores(laid_out(part)) for part in np.array_split(rows, len(rows) // 64 + 1)])

        def loss(t: float) -> float:
            model.temperature = t
            return float(-np.log(model.probabilities(scores)[np.arange(len(rows)), y[rows]] + 1e-9).mean())
        model.temperature = min((0.25 * 1.25 ** i for i in range(20)), key=loss)
        right = model.probabilities(scores).max(axis=1)
        model.least_score = float(min(0.5, np.quantile(right, rejected_share)))
    return model


def highest_hash(rows: int, wanted: int) -> int:
    """The 63-bit hash up to which rows are taken so that a tenth more than ``wanted`` of them are expected, and 100."""
    return min(2**63 - 1, 2**63 * (wanted * 11 // 10 + 100) // max(1, rows))


def sampled_text(chars: int) -> Column:
    """The text, or pieces from its start to its end with ``chars`` characters in all."""
    size, last = chars // PIECES, F.char_length("text") - chars // PIECES
    pieces = [F.substring(F.col("text"), F.floor(last * i / (PIECES - 1)).cast("int") + 1, F.lit(size)) for i in range(PIECES)]
    return F.when(F.char_length("text") <= chars, F.col("text")).otherwise(F.concat_ws(" ", *pieces))


def train_on(docs: DataFrame, usable: Column, documents_limit: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Train on a sample of the usable rows with a language and a text, at most ``documents_limit`` of them.

    Every language has the same share of the sample, so a rare one gives all it has. Rows are chosen by a hash, so
    the same table gives the same model.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "text", F.col("lang").cast("string").alias("lang"), F.shiftrightunsigned(F.xxhash64("doc_id", "source"), 1).alias("hash"), F.xxhash64("text", "doc_id", "source").alias("place"))
    counts = dict(known.groupBy("lang").count().collect())
    wanted = max(1, documents_limit // max(1, len(counts)))
    limits = F.create_map(*[F.lit(x) for lang, rows in sorted(counts.items()) for x in (lang, highest_hash(rows, wanted))]) if counts else None
    rows = known.where(F.col("hash") <= limits[F.col("lang")]).select(sampled_text(chars).alias("text"), "lang", "hash", "place").collect() if counts else []
    chosen: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["hash"], r["place"], r["text"])):
        if has_letter(row["text"]) and len(chosen.setdefault(row["lang"], [])) < wanted:
            chosen[row["lang"]].append(row["text"])
    found = sorted((text, lang) for lang, texts in chosen.items() for text in texts)
    order = np.random.default_rng(5).permutation(len(found))
    return train([found[i][0] for i in order], [found[i][1] for i in order])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``document`` (the row as it came), ``lang_pred``, ``score`` and ``rejected``, from the whole text alone.

    A text that is NULL or has no letters is ``und`` with score 0, and rejected.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(t.as_py()) for t in batch.column(0).field("text")]
            rejected = [lang == UNKNOWN or score < sent.value.least_score for lang, score in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64()), pa.array(rejected, pa.bool_())],
                names=["document", "lang_pred", "score", "rejected"])

    rows = docs.select(F.struct(*docs.columns).alias("document"))
    return rows.mapInArrow(predict, StructType([rows.schema["document"], *StructType.fromDDL("lang_pred string, score double, rejected boolean").fields]))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, that no training sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model trained on the documents that are not held out."""
    docs = documents(spark, data_dir)
    model = train_on(docs, ~held_out())
    found = predict_languages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text"), model)
    return found.select("document.doc_id", "document.held_out", "lang_pred", "score")
