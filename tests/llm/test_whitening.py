"""Whitened embeddings against a plain eigendecomposition of small made-up vectors."""

import math

import numpy as np
import pytest

from orderflow.llm import whitening
from orderflow.llm.spectrum import Spectrum

SCHEMA = "vec_id long, embedding array<float>, x string"


def made_up_vectors():
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in vector], "extra") for i, vector in enumerate((rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)).astype(np.float32))]
    # A third of the rows share one vector; two rows are the same altogether.
    return rows + [(1000 + i, rows[0][1], None) for i in range(150)] + [rows[1], rows[1]]


ODD = [(1, None, ""), (2, [], ""), (3, [None] + [1.0] * 11, ""), (4, [math.nan] * 12, ""), (5, [math.inf] + [0.0] * 11, ""), (6, [1.0, 2.0], "")]


def expected(rows):
    x = np.array([[math.floor(1024 * float(np.float32(e))) + 100_000 for e in vector] for _, vector, _ in rows])
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    return n, ((n * x - sums) ** 2).sum(axis=1), centred @ vectors / np.sqrt(values), values


def test_whitened_vectors_match_a_whole_decomposition(spark, tmp_path):
    rows = made_up_vectors()
    spark.createDataFrame(rows + ODD, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    n, deviation, places, values = expected(rows)
    assert len(got) == 8 * len(rows) and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    by_id = {vec_id: i for i, (vec_id, _, _) in enumerate(rows)}
    order = got["vec_id"].map(by_id).to_numpy()
    assert (got["deviation"].to_numpy() == deviation[order]).all()
    total = np.trace(np.cov(np.array([[math.floor(1024 * e) for e in v] for _, v, _ in rows]).T, bias=True))
    for component in range(1, 9):
        part = got["component"] == component
        assert got["explained"][part].to_numpy() == pytest.approx(values[component - 1] / total, rel=1e-9)
        mine, whole = got["whitened"][part].to_numpy(), places[order[part], component - 1]
        assert min(np.abs(mine - whole).max(), np.abs(mine + whole).max()) < 1e-8


@pytest.mark.parametrize("rows", [[], ODD[:5], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], "")] * 3])
def test_vectors_without_variance_give_no_component(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_vectors_on_a_line_give_one_component(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], "") for i in range(20)], SCHEMA)
    assert len(whitening.fit_whitening(whitening.usable_vectors(table)).variances) == 1


def test_huge_entries_keep_exact_deviations(spark):
    vectors = whitening.usable_vectors(spark.createDataFrame([(1, [3e38, 0.0], ""), (2, [0.0, 1.0], ""), (3, [1.0, 0.0], "")], SCHEMA))
    got = {r["vec_id"]: r for r in whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()}
    assert got[1]["deviation"] is None and all(math.isfinite(v) for r in got.values() for v in r["whitened"])


@pytest.mark.parametrize("size, count", [(1, 5), (6, 3), (9, 60)])
def test_updates_and_merges_keep_the_decomposition(size, count):
    rng = np.random.default_rng(size)
    x = rng.integers(0, 50, (count, size)) + 100_000
    x[:, size // 2] = x[:, 0]
    x[count // 2:count // 2 + 10] = x[0]
    whole, left, right = Spectrum.empty(size), Spectrum.empty(size), Spectrum.empty(size)
    for i, vector in enumerate(x):
        whole.add(vector)
        (left if i % 3 else right).add(vector)
    left.merge(right)
    scatter = np.cov(x.T, bias=True).reshape(size, size) * count
    for found in (whole, left):
        assert found.count == count and (found.sums == x.sum(axis=0)).all()
        assert np.abs(found.vectors * found.values @ found.vectors.T - scatter).max() <= 1e-10 * max(1, np.abs(scatter).max())
        assert np.abs(found.vectors.T @ found.vectors - np.eye(size)).max() < 1e-12
