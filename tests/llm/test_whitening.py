"""Whitening against a dense solver, with exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from shelfstream.llm import whitening as G


@pytest.mark.parametrize("name", ["random", "equal", "clusters", "flat", "zero", "tiny"])
def test_components_equal_a_dense_solver(name):
    rng = np.random.default_rng(3)
    x, turn = rng.normal(size=(500, 48)), np.linalg.qr(rng.normal(size=(48, 48)))[0]
    matrix = {"random": np.cov(x.T), "equal": np.eye(20), "clusters": (turn * np.repeat([5, 3, 1], 16)) @ turn.T,
              "flat": np.cov(x[:9].T), "zero": np.zeros((6, 6)), "tiny": np.array([[2.0]])}[name]
    want = np.linalg.eigvalsh(matrix)[::-1][:32]
    values, axes = G.leading_components(matrix, 32)
    assert len(values) == {"flat": 8, "zero": 0}.get(name, min(32, len(matrix)))
    assert np.allclose(values, want[:len(values)], atol=1e-13)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13) and np.allclose(matrix @ axes, axes * values, atol=1e-13)


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(5)
    x = np.rint(rng.normal(size=(700, 40)) * rng.uniform(3, 40, 40) + 10 ** 9).astype(int)
    x[50:60] = x[50]
    rows = [(i if i else None, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(800, None, 1), (801, [], 1), (802, [1, None], 1), (803, [7, 8, 9], 1), (803, [7, 9, 9], 1), (804, [5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, n int").repartition(5)
    got = {}
    for r in G.whiten(table).collect():
        got.setdefault(r.id, []).append(r)
    assert set(got) == {None, *range(1, 700), 803, 804} and got[804][0].whitened == []
    assert sorted(len(r.whitened) for r in got[803]) == [1, 1] and abs(abs(got[803][0].whitened[0]) - 1) < 1e-12
    rows = [got[i or None][0] for i in range(700)]
    n, sums = 700, x.sum(0).tolist()
    assert [r.deviation for r in rows] == [sum((n * a - s) ** 2 for a, s in zip(v.tolist(), sums)) for v in x]
    y = x - 10 ** 9
    want, axes = np.linalg.eigh(np.cov(y.T, bias=True))
    want, axes = want[::-1][:32], axes[:, ::-1][:, :32]
    plain = (y - y.mean(0)) @ axes / np.sqrt(want)
    found = np.array([r.whitened for r in rows])
    assert np.allclose(found * np.sign((found * plain).sum(0)), plain, atol=1e-9)
    assert np.allclose(rows[0].explained, want / np.trace(np.cov(y.T, bias=True)), rtol=1e-12)
    assert rows[0].n == 700 and rows[0].identity_error < 1e-11


def test_grid_and_large_deviations(spark):
    table = spark.createDataFrame([(1, [0.5, -0.26]), (2, [1.0, float("nan")]), (3, [1.0, None]), (4, None), (5, [1e30, 0.0])],
                                  "vec_id long, embedding array<double>")
    assert [r[0] for r in table.select(G.on_grid("embedding", 4, 10)).collect()] == [[12, 8], None, None, None, None]
    table = spark.createDataFrame([(1, [2 ** 40]), (2, [-(2 ** 40)]), (3, [0])], "vec_id long, embedding array<long>")
    assert {r.id: r.deviation for r in G.whiten(table).collect()} == {1: None, 2: None, 3: 0}


def test_empty_table(spark):
    assert G.whiten(spark.createDataFrame([], "vec_id long, embedding array<long>")).count() == 0
