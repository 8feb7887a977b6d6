"""Repeated byte strings against a plain search."""

from __future__ import annotations

import hashlib
import random

from shelfstream.llm import repeated_bytes as R


def test_removed_bytes_equal_a_plain_search(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("ab é\n") for _ in range(n))
    parts = [letters(n) for n in (20, 49, 50, 51, 90, 300)]
    docs = []
    for i in range(120):
        docs.append((i, "".join(rng.choice([letters(rng.randrange(60)), rng.choice(parts)]) for _ in range(rng.randrange(6)))))
    docs += [(200, docs[7][1]), (201, None), (202, "x" * 400), (203, "x" * 120), (50, docs[51][1]), (None, parts[5])]
    rng.shuffle(docs)
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for k in range(len(data) - R.LENGTH + 1) if i is not None else ():
            w = data[k:k + R.LENGTH]
            first[w] = min(first.get(w, i), i)
    want = []
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - R.LENGTH + 1) if i is not None else ():
            if first[data[k:k + R.LENGTH]] < i:
                gone[k:k + R.LENGTH] = [True] * R.LENGTH
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((-1 if i is None else i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, id int").repartition(3)
    rows = R.remove_repeated_bytes(table).collect()
    got = [(-1 if r.id is None else r.id, r.n_bytes, sum(x.stop - x.start for x in r.removed), len(r.removed), r.sha256) for r in rows]
    assert sum(w[2] for w in want) > 5000 and sorted(got) == sorted(want)


def test_empty_table(spark):
    assert R.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
