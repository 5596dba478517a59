"""Whitening against NumPy's eigenvectors, and hard negatives against brute force; all vectors are made up."""

import numpy as np
import pytest

from adlens.llm import hard_negatives, whitening
from adlens.llm.hard_negatives import PackedTree, mine_hard_negatives
from adlens.llm.whitening import principal_directions, squared_singular_values, whitened_vectors


def rotation(random, size):
    return np.linalg.qr(random.normal(size=(size, size)))[0]


def test_directions_of_plain_equal_and_missing_values():
    random = np.random.default_rng(1)
    spread = rotation(random, 20) * [5, 5, 5, 4, 4, *np.logspace(0, -9, 15)] @ rotation(random, 20)
    for matrix in (random.normal(size=(30, 30)), spread, np.eye(6), np.diag([3.0, 3, 2, 0]), np.ones((5, 5)), np.array([[2.0]]),
                   np.kron(np.eye(3), random.normal(size=(4, 4)))):
        values, directions = principal_directions(matrix, 4)
        expected = np.linalg.svd(matrix)[1] ** 2
        assert len(values) == min(4, (expected > 1e-20 * expected[0]).sum())
        assert np.allclose(values, expected[:len(values)], rtol=1e-12)
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-11)
        assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12 * expected[0])
    assert principal_directions(np.zeros((3, 3)), 4)[1].shape == (3, 0)


def test_small_singular_values_keep_their_digits():
    found = squared_singular_values(np.array([1.0, 1e-8]), np.array([1e-9]))
    assert found[1] == pytest.approx(1e-16, rel=1e-12)


def whitened_by_eigenvectors(vectors):
    x = np.floor(256 * vectors).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    return ((x - sums / n) @ directions[:, :4] / np.sqrt(variances[:4]), ((n * x - sums) ** 2).sum(axis=1), variances / variances.sum(), n)


def test_whitening_equals_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS_PER_TASK", 3)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(400, 12)) * np.linspace(1, 2, 12)
    vectors[:100] = vectors[0]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [None] * 12, ""), (1003, [float("inf")] * 12, ""), (1004, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, whitened string").repartition(20)
    found = {(r.vec_id, r.component): r for r in whitened_vectors(table).collect()}
    expected, deviations, shares, n = whitened_by_eigenvectors(vectors)
    assert set(found) == {(k, c) for k in range(400) for c in range(1, 5)}
    own = np.array([[found[k, c].whitened for c in range(1, 5)] for k in range(400)])
    assert np.allclose(own * np.sign(own[0] * expected[0]), expected, atol=1e-9)
    assert [int(found[k, 1].deviation) for k in range(400)] == deviations.tolist()
    assert all(r.n == n and r.identity_error < 1e-9 and abs(r.explained - shares[r.component - 1]) < 1e-12 for r in found.values())


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)], "vec_id bigint, embedding array<double>")
    assert whitened_vectors(table).count() == 0 and whitened_vectors(table.where("false")).count() == 0
    line = spark.createDataFrame([(k, [k * 1.0, 2.0]) for k in range(5)], "vec_id bigint, embedding array<double>")
    assert {(r.component, round(r.explained, 9)) for r in whitened_vectors(line).collect()} == {(1, 1.0)}


def test_deviations_beyond_64_bits():
    fitted = whitening.Whitening(10 ** 9, [3 * 10 ** 12, -10 ** 12], np.eye(2), 2)
    assert fitted.deviations(np.array([[5000, -7]])) == [(5 * 10 ** 12 - 3 * 10 ** 12) ** 2 + (-7 * 10 ** 9 + 10 ** 12) ** 2]


def first(rows, scores, k):
    return sorted(rows, key=lambda r: (-scores[r], r))[:k]


def negatives_by_brute_force(rows):
    found = set()
    for anchor, (label, vector) in rows.items():
        if anchor % 100:
            continue
        scores = {i: int(np.dot(vector, v)) for i, (_, v) in rows.items() if i != anchor}
        for positive in first([i for i in scores if rows[i][0] == label], scores, 5):
            limit = scores[positive]
            fits = [i for i in scores if rows[i][0] != label and 30 * limit <= 100 * scores[i] <= 90 * limit]
            found |= {(anchor, positive, rank, i, limit, scores[i]) for rank, i in enumerate(first(fits, scores, 10), 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "CHILDREN", 4)
    random = np.random.default_rng(3)
    vectors = random.integers(-9, 10, (1500, 6))
    vectors[400:900] = vectors[0]  # a third of all rows are equal, so ids decide
    rows = {k: (int(random.integers(0, 4)), v.tolist()) for k, v in enumerate(vectors)} | {5000: (77, [1] * 6)}
    odd = [(6000, None, [1] * 6), (6100, 1, None), (6200, 1, []), (6300, 1, [1, 2]), (None, 1, [1] * 6), (3, 99, [0] * 6)]
    table = spark.createDataFrame([(k, label, v) for k, (label, v) in rows.items()] + odd, "vec_id bigint, label int, x array<bigint>")
    found = mine_hard_negatives(table.selectExpr("*", "'clash' AS id", "'clash' AS chunk")).collect()
    assert {tuple(r) for r in found} == negatives_by_brute_force(rows) and len(found) > 500
    assert mine_hard_negatives(table.where("false")).count() == 0


def test_boxes_outside_the_window_stay_closed():
    random = np.random.default_rng(4)
    points = np.concatenate([random.integers(900, 999, (3000, 3)), random.integers(-9, 9, (3000, 3))])
    tree = PackedTree(np.arange(6000), np.zeros(6000, np.int64), points)
    scores = points @ [1, 1, 1]
    fits = sorted((-s, i) for i, s in enumerate(scores.tolist()) if 5 <= s <= 20)[:10]
    assert tree.best(np.array([1, 1, 1]), -1, 1, False, 5, 20, 10) == fits
