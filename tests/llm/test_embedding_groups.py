"""Embedding groups against all pairs."""

from __future__ import annotations

import numpy as np

from shelfstream.llm import embedding_groups as G
from tests.llm.test_ngram_join import plain_components


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(G, "BLOCK", 40)
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2, None):
        for _ in range(25):
            base = rng.normal(size=32)
            for _ in range(rng.integers(1, 7)):
                rows.append((base + rng.normal(size=32) * rng.choice([0.05, 0.15, 0.2]), label))
    rows += [rows[3], rows[3], rows[4]]
    rows = [([float(np.float32(v)) for v in x], label) for x, label in rows]
    rows += [([0.0] * 32, 1), (None, 1), ([1.0, None] * 16, 1), ([float("nan")] * 32, 1), ([float("inf")] * 32, 2),
             ([], 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), ([3.0], 1)]
    table = spark.createDataFrame([(i, x, label, 5) for i, (x, label) in enumerate(rows)],
                                  "vec_id long, embedding array<float>, label int, links int")
    links = []
    for i, (x, label) in enumerate(rows):
        for j, (y, other) in enumerate(rows[:i]):
            if label is None or label != other or not x or not y or len(x) != len(y) or None in x or None in y:
                continue
            p, q = np.array(x), np.array(y)
            if np.isfinite(p).all() and np.isfinite(q).all() and p.any() and q.any():
                if (p * q).sum() / (np.sqrt((p * p).sum()) * np.sqrt((q * q).sum())) >= G.COSINE:
                    links.append((i, j))
    groups = plain_components(range(len(rows)), links)
    want = {i: (sum(i in pair for pair in links), groups[i]) for i in groups}
    got = G.link_embeddings(table).collect()
    assert len(links) > 50 and len(got) == len(rows)
    assert {r.id: (r.links, r.component) for r in got} == want


def test_empty_table(spark):
    assert G.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
