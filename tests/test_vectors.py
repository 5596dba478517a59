"""Latent vectors against NumPy's SVD, and vector interactions on a worked case."""

import numpy as np
import pyarrow as pa
import pytest

from adlens.operators import vectors
from adlens.plans import search


def test_basis_matches_numpy_svd(spark, sf001):
    long, basis, k = search.lsa_basis(spark, sf001, k=8)
    pl = long.toPandas()
    n = int(pl["idx"].max()) + 1
    docs = {t: i for i, t in enumerate(sorted(pl["text"].unique()))}
    a = np.zeros((len(docs), n))
    for r in pl.itertuples():
        a[docs[r.text], r.idx] = r.weight
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    b = np.zeros((n, k))
    for r in basis.toPandas().itertuples():
        b[r.idx] = r.v
    for j in range(k):
        if j + 1 < len(s) and abs(s[j] - s[j + 1]) > 1e-6 and (j == 0 or abs(s[j - 1] - s[j]) > 1e-6):
            assert abs(np.dot(b[:, j], vt[j])) == pytest.approx(1.0, abs=1e-6)
    projected = vectors.project(long, "text", "idx", "weight", basis, k).toPandas()
    for r in projected.head(20).itertuples():
        assert np.allclose(r.vec, a[docs[r.text]] @ b, atol=1e-9)


def test_interactions_example(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 0.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<double>, b array<double>")
    got = [r.f for r in df.select(vectors.interactions("a", "b").alias("f")).collect()]
    assert got[0].dot == 3.0 and got[0].cosine == pytest.approx(3.0 / (np.sqrt(5.0) * 3.0))
    assert (got[0].abs_diff_mean, got[0].abs_diff_sum, got[0].product_mean) == (2.0, 4.0, 1.5)
    assert got[1].cosine == 0.0 and got[1].dot == 0.0


def test_pooled_token_vectors(spark):
    from adlens.plans import lookalike
    bags = ["a b c", "a b", "a c d e", "b d", "c e f g", "a g", "f", "a b c d e f g", "e g h", "h", "b h a", "c d"]
    rows = [(uid, bag.split()) for uid, bag in enumerate(bags)] + [(90, []), (91, None)]
    profiles = spark.createDataFrame(rows, "uid bigint, kw2 array<string>")
    table = lookalike.token_vectors(profiles, "kw2", k=5).toPandas()
    vec = {r.token: np.array(r.v) for r in table.itertuples()}
    prof = profiles.toPandas()
    tokens = sorted(vec)
    pos = {t: i for i, t in enumerate(tokens)}
    a = np.zeros((len(prof), len(tokens)))
    for i, bag in enumerate(prof["kw2"]):
        for t in set(bag if bag is not None else []):
            a[i, pos[t]] = 1.0
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    b = np.array([vec[t] for t in tokens])
    for j in range(5):
        if abs(s[j] - s[j + 1]) > 1e-6 and (j == 0 or abs(s[j - 1] - s[j]) > 1e-6):
            assert np.linalg.norm(b[:, j]) == pytest.approx(s[j], rel=1e-6)
            assert abs(np.dot(b[:, j] / s[j], vt[j])) == pytest.approx(1.0, abs=1e-6)
    pooled = {r.uid: np.array(r.vec) for r in lookalike.pooled_vectors(
        profiles, "kw2", spark.createDataFrame(table), 5).collect()}
    for r in prof.head(100).itertuples():
        bag = list(r.kw2) if r.kw2 is not None else []
        want = np.mean([vec.get(t, np.zeros(5)) for t in bag], axis=0) if bag else np.zeros(5)
        assert np.allclose(pooled[r.uid], want, atol=1e-9)


def test_vectors_of_a_matrix_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ENTRIES", 500)
    rng = np.random.default_rng(5)
    a = np.where(rng.random((150, 60)) < 0.3, rng.normal(size=(150, 60)), 0.0)
    a[:, 7] = 2.0
    long = spark.createDataFrame([(int(i), int(j), float(a[i, j])) for i, j in zip(*a.nonzero())], "d int, t int, w double")
    values, basis = vectors.truncated_svd(long, "d", "t", "w", 4)
    _, s, vt = np.linalg.svd(a)
    assert np.allclose(values, s[:4], rtol=1e-6)
    v = np.array([r.v for r in basis.orderBy("t").collect()])
    assert np.allclose(np.abs((v * vt[:4].T).sum(axis=0)), 1.0, atol=1e-6)


def test_vectors_of_low_rank_and_empty_matrices(spark):
    long = spark.createDataFrame([(1, 0, 3.0), (1, 1, 4.0), (2, 0, 3.0), (2, 1, 4.0), (3, 2, 0.0)], "d int, t int, w double")
    values, basis = vectors.truncated_svd(long, "d", "t", "w", 3)
    assert np.allclose(values, [np.sqrt(50.0), 0.0, 0.0])
    v = {r.t: np.abs(r.v) for r in basis.collect()}
    assert np.allclose(v[0], [0.6, 0, 0]) and np.allclose(v[1], [0.8, 0, 0]) and np.allclose(v[2], 0)
    values, basis = vectors.truncated_svd(long.where("false"), "d", "t", "w", 2)
    assert values == [0.0, 0.0] and basis.collect() == []


def test_middling_matrices_are_multiplied_in_several_blocks(spark):
    long = spark.range(60_000).selectExpr("id div 3 AS d", "pmod(xxhash64(id), 500) * 3 + id % 3 AS t", "1.0D AS w")
    matrix = vectors.TermMatrix(long, "d", "t", "w")
    assert matrix.docs.select("block").distinct().count() == 4


def test_block_product_in_slices(monkeypatch):
    monkeypatch.setattr(vectors, "SLICE_ENTRIES", 7)
    rng = np.random.default_rng(3)
    a = np.where(rng.random((40, 12)) < 0.4, rng.normal(size=(40, 12)), 0.0)
    a[:, 5] = 1.0
    x = rng.normal(size=(12, 3))
    docs = pa.table({"entries": [[{"idx": int(j), "weight": float(row[j])} for j in row.nonzero()[0]] for row in a]})
    order = rng.permutation(12)
    got = vectors._block_product(docs, pa.table({"idx": order, "x": x[order].tolist()}))
    assert np.allclose(got["z"].to_pylist(), (a.T @ a @ x)[got["idx"].to_numpy()])
