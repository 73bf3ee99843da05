"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Every partition keeps the eigendecomposition of its own scatter matrix up to date with one centred rank-one
update per vector. The partitions' spectra are then merged, again by rank-one updates, in a tree. One more pass
over the vectors refines the result: their covariance in the merged basis is decomposed, which takes out the
rounding errors of the many updates (a Rayleigh-Ritz step).

Vectors are read as fixed-point numbers, so that counts, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.corpus import staged
from orderflow.llm.spectrum import Spectrum
from orderflow.sources.tables import read_table

COMPONENTS = 8
STEPS_PER_UNIT = 1_024
OFFSET = 100_000
# Entries beyond this many steps are read as this many, so that sums stay within 64 bits.
MOST_STEPS = 2.0**40
# A component whose variance is a smaller share of the whole is rounding noise.
LEAST_SHARE = 1e-12
PARTS_PER_MERGE = 16
SPECTRUM = "count long, sums binary, values binary, vectors binary"


@dataclass
class Whitening:
    """``count`` and exact ``sums`` of the fitted vectors; variances and unit directions (columns) of the components."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    # Largest entry of the whitened vectors' covariance minus the identity, measured over all vectors.
    identity_error: float


def fixed_point(vector: str | Column) -> Column:
    """The vector's entries as long numbers: steps of 1/1024, moved up by 100,000."""
    return F.transform(vector, lambda e: F.floor(F.greatest(F.least(e.cast("double") * STEPS_PER_UNIT, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))).cast("long") + OFFSET)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x`` of the rows whose ``embedding`` has only finite entries.

    Rows with a NULL or empty vector, or with a NULL, NaN or infinite entry, are left out. So are vectors of
    another length than most. Repeated rows and ids stay.
    """
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e.cast("double")) & (F.abs(e.cast("double")) < float("inf")))
    rows = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (length["length"] if length else 0)).select("vec_id", fixed_point("embedding").alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum = None
    for batch in batches:
        for vector in _matrix(batch.column(0)) if batch.num_rows else ():
            spectrum = spectrum or Spectrum.empty(len(vector))
            spectrum.add(vector)
    if spectrum:
        yield pa.RecordBatch.from_pylist([_stored(spectrum)], pa.schema([("count", pa.int64()), *((c, pa.binary()) for c in ("sums", "values", "vectors"))]))


def _stored(spectrum: Spectrum) -> dict:
    return {"count": spectrum.count, "sums": spectrum.sums.tobytes(), "values": spectrum.values.tobytes(), "vectors": spectrum.vectors.tobytes()}


def _loaded(row) -> Spectrum:
    values = np.frombuffer(row["values"])
    return Spectrum(int(row["count"]), np.frombuffer(row["sums"], np.int64), values, np.frombuffer(row["vectors"]).reshape(len(values), -1))


def _merged_spectra(rows: pd.DataFrame) -> pd.DataFrame:
    first, *others = (_loaded(row) for row in rows.sort_values(["count", "sums"]).to_dict("records"))
    for other in others:
        first.merge(other)
    return pd.DataFrame([_stored(first)])


def merged_in_tree(parts: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame]) -> Row | None:
    """One row out of the partitions' partial results, merged a few at a time."""
    parts = staged(parts, "partial-results")
    while (count := parts.count()) > 1:
        group = F.pmod(F.xxhash64(*parts.columns), F.lit(-(-count // PARTS_PER_MERGE)))
        parts = staged(parts.groupBy(group).applyInPandas(merge, parts.schema), "partial-results")
    return parts.first()


def from_mean(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count * x - sums``, exact: as Python integers where 64 bits could overflow."""
    if float(np.abs(x).max(initial=0)) * count < 2.0**61:
        return count * x - sums
    return count * x.astype(object) - sums.astype(object)


def covariance(vectors: DataFrame, count: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all vectors' coordinates in the basis."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            if batch.num_rows:
                places = (from_mean(_matrix(batch.column(0)), count, sums).astype(float) / count) @ basis
                total += places.T @ places
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]}, pa.schema([("total", pa.binary())]))

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"total": [np.sum([np.frombuffer(t) for t in sorted(rows["total"])], axis=0).tobytes()]})

    found = merged_in_tree(vectors.select("x").mapInArrow(partial, "total binary"), add)
    return np.frombuffer(found["total"]).reshape(basis.shape[1], -1) / count


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The strongest components of all vectors ``x``; None without any vector.

    Directions in which the vectors don't vary give no component, so there can be fewer than asked for.
    """
    found = merged_in_tree(vectors.select("x").mapInArrow(_spectra, SPECTRUM), _merged_spectra)
    if found is None:
        return None
    spectrum = _loaded(found)
    basis, _ = np.linalg.qr(spectrum.vectors[:, ::-1])
    inside = covariance(vectors, spectrum.count, spectrum.sums, basis)
    variances, turns = np.linalg.eigh(inside)
    variances, directions = variances[::-1], basis @ turns[:, ::-1]
    total = float(np.trace(inside))
    kept = min(components, int((variances > LEAST_SHARE * total).sum())) if total > 0 else 0
    variances, directions = variances[:kept], directions[:, :kept]
    off = covariance(vectors, spectrum.count, spectrum.sums, directions / np.sqrt(variances)) - np.eye(kept) if kept else np.zeros(1)
    return Whitening(spectrum.count, spectrum.sums, variances, directions, total, float(np.abs(off).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every vector: its coordinates in the components, each of unit variance.

    ``deviation`` is the squared distance from the mean times the squared number of fitted vectors, exact, and
    NULL where 64 bits can't hold it.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.directions / np.sqrt(model.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            away = from_mean(_matrix(batch.column(1)), model.count, model.sums)
            if float(np.abs(away).max()) ** 2 * away.shape[1] >= 2.0**62:
                away = away.astype(object)
            squares = [int(s) if s < 2**63 else None for s in (away * away).sum(axis=1)]
            places = (away.astype(float) / model.count) @ scaled
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(squares, pa.int64()), pa.array(list(places), pa.list_(pa.float64()))],
                                             names=["vec_id", "deviation", "whitened"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vector of ``embeddings`` and component: its whitened coordinate and the component's share of the variance."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    model = fit_whitening(vectors)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
