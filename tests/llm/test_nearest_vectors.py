"""Nearest neighbours against a comparison with every row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfstream.llm import nearest_vectors as G


def plain_nearest(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    q = rows[query]
    found = [(float(np.sqrt(((q - x) ** 2).sum())), i) for i, x in rows.items() if i != query and len(x) == len(q)]
    return [(i, d) for d, i in sorted(found)[:k]]


def search(spark, rows, every, k=10):
    table = spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id long, embedding array<float>, rank int").repartition(4)
    got = {}
    for r in sorted(G.find_nearest(table, F.col("id") % every == 0, k).collect(), key=lambda r: (r["query"], r["rank"])):
        assert r["rank"] == len(got.setdefault(r["query"], [])) + 1
        got[r["query"]].append((r["id"], r["distance"]))
    return got


def usable(rows):
    good = lambda x: x and None not in x and np.isfinite(x).all() and any(x)
    return {i: np.array(x, np.float32).astype(float) for i, x in rows if i is not None and good(x)}


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    x = np.rint(rng.normal(size=(400, 5)) * 3) / 4                 # many copies and equal distances
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (402, []), (404, [0.0] * 5), (406, [1.0, None, 1.0, 1.0, 1.0]), (408, [float("nan")] * 5), (410, [1.0, 2.0]),
             (None, [1.0] * 5), (412, [2.0, 2.0]), (414, [3.0]), (416, [1e-30, 0.0, 0.0, 0.0, 0.0]), (418, [1e30, 0.0, 0.0, 0.0, 0.0])]
    good, got = usable(rows), search(spark, rows + [rows[2], rows[7]], 2)
    want = {i: plain_nearest(good, i, 10) for i in good if i % 2 == 0}
    assert got == {i: w for i, w in want.items() if w} and len(got[410]) == 1


def test_crowded_copies_and_recall(spark, monkeypatch):
    monkeypatch.setattr(G, "BUFFER", 1500)
    monkeypatch.setattr(G, "QUERIES", 16)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(9000, 48)) * np.exp(rng.normal(size=(9000, 1)) / 4)
    x[3000:6000] = x[17]
    x[6000:7000] = x[18] + rng.normal(size=(1000, 48)) / 50
    rows = [(i, v) for i, v in enumerate(x.astype(np.float32).tolist())]
    good, got = usable(rows), search(spark, rows, 60)
    hits = 0
    for i in range(0, 9000, 60):
        want = plain_nearest(good, i, 10)
        assert len(got[i]) == 10 and all(abs(d - np.sqrt(((good[i] - good[j]) ** 2).sum())) < 1e-12 for j, d in got[i])
        hits += len({j for j, _ in want} & {j for j, _ in got[i]})
        if 3000 <= i < 6000:
            assert got[i] == want
    assert hits >= 0.95 * 1500


def test_empty_table(spark):
    assert search(spark, [], 1) == {}
