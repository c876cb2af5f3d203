"""Whitening against direct computation on small made-up vectors."""

from __future__ import annotations

import math
import time

import numpy as np

from kestrel.llm.whitening import characteristic_polynomial, largest_roots, principal_components, whiten_embeddings, whitened_embeddings_job

_SCHEMA = "vec_id bigint, embedding array<double>, n string"


def _expected(vectors: np.ndarray):
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    n, s = len(x), x.sum(axis=0)
    away = x - s / n
    values, components = np.linalg.eigh(away.T @ away / n)
    return x, n, s, away, values[::-1], components.T[::-1]


def _check(spark, vectors: np.ndarray, wanted: int):
    x, n, s, away, values, components = _expected(vectors)
    rows = whiten_embeddings(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], _SCHEMA)).collect()
    assert len(rows) == len(vectors) * wanted
    got = np.zeros((len(vectors), wanted))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and int(r["deviation"]) == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r["vec_id"]], s))
        assert math.isclose(r["explained"], values[r["component"] - 1] / values.sum(), rel_tol=1e-9)
        assert r["identity_error"] < 1e-9
    return got, away @ components[:wanted].T / np.sqrt(values[:wanted])


def test_whitened_values_equal_direct_computation(spark):
    rng = np.random.default_rng(1)
    got, want = _check(spark, rng.standard_normal((300, 12)) * np.linspace(1, 3, 12), 8)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)


def test_equal_eigenvalues_and_missing_rank(spark):
    corners = np.array([[a, b, c, 0.5, a] for a in (-1.0, 1) for b in (-1.0, 1) for c in (-1.0, 1)])
    got, _ = _check(spark, np.repeat(corners, 3, axis=0), 3)
    assert np.allclose(got.T @ got / len(got), np.eye(3))


def test_polynomial_and_roots_are_exact(spark):
    roots = [0, 3, 3, 7, 10**12, 10**12 + 1]
    wanted = [1]
    for r in roots:
        wanted = [a - r * b for a, b in zip([0, *wanted], [*wanted, 0])]
    # A unimodular change of basis hides the diagonal but keeps the polynomial.
    change = np.array([[int(i == j) + (i < j) * ((i * j) % 3 - 1) for j in range(6)] for i in range(6)], object)
    inverse = np.rint(np.linalg.inv(change.astype(float))).astype(int).astype(object)
    assert characteristic_polynomial(spark, change @ np.diag(roots).astype(object) @ inverse) == wanted
    assert [(r / 2**128, m) for r, m in largest_roots(wanted, 4)] == [(10**12 + 1, 1), (10**12, 1), (7, 1), (3, 2)]


def test_close_eigenvalues_get_components_in_full_precision(spark):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((6, 6)))
    whole = np.rint(turn * 2**30).astype(np.int64).astype(object)
    matrix = whole @ np.diag([10**9 + 1, 10**9, 5, 3, 2, 1]).astype(object) @ whole.T
    values, _, rows = principal_components(spark, matrix, 6)
    for value, row in zip(values, rows):
        exact = [int(v * 2**80) for v in row]
        away = [sum(int(m) * v for m, v in zip(line, exact)) - int(value) * e for line, e in zip(matrix, exact)]
        assert max(map(abs, away)) / 2**80 <= 4e-16 * max(values)
    # Each component is solved for on its own, so an error in one of the close pair would show in their product.
    assert np.allclose(rows @ rows.T, np.eye(6), rtol=0, atol=1e-14)


def test_odd_rows_and_tables(spark):
    rows = [(1, [1.0, 2.0], "a"), (1, [2.0, 1.0], "b"), (None, [0.0, 0.0], None), (3, None, ""), (4, [1.0, None], ""), (5, [float("nan"), 1.0], ""),
            (6, [float("inf"), 1.0], ""), (7, [], ""), (8, [1.0], ""), (9, [1e300, 1.0], ""), (10, [4e12, -4e12], "")]
    got = whiten_embeddings(spark.createDataFrame(rows, _SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (10, 1), (10, 2)]
    assert {r["n"] for r in got} == {4}
    x = [[1024, 2048], [2048, 1024], [0, 0], [4096 * 10**12, -4096 * 10**12]]
    sums = [sum(c) for c in zip(*x)]
    assert {int(r["deviation"]) for r in got} == {sum((4 * a - s) ** 2 for a, s in zip(v, sums)) for v in x}
    for some in ([], rows[:1], rows[3:8], [(i, [0.5, 0.25], "") for i in range(5)]):
        assert whiten_embeddings(spark.createDataFrame(some, _SCHEMA)).collect() == []


def test_all_embeddings_of_a_table_are_whitened(spark, sf0001):
    start = time.time()
    rows = whitened_embeddings_job(spark, sf0001).collect()
    assert len(rows) == 8 * spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert rows[0]["identity_error"] < 1e-9 and time.time() - start < 300
