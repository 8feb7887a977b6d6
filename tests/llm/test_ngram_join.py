"""Links between n-gram sets against all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from shelfstream.llm import ngram_join as J
from shelfstream.llm.components import components


def plain_components(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


def plain_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(70)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain_components({i for p in links for i in p}, links)
    assert got == {i: c for i, c in want.items() if i in got}
    assert set(want) - set(got) == {a for a, b in links if a == b} - {i for a, b in links if a != b for i in (a, b)}


@pytest.mark.parametrize("common", [64, 3])
def test_links_equal_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(J, "COMMON_AT_LEAST", common)
    rng = random.Random(common)
    vocabulary = [f"w{i}" for i in range(40)] + ["The", "Über", "a,"]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([2, 4, 30, 120, 300]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(max(2, len(base) // 18))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) + rng.choice(["", " ", "\n"]))
    passage = " ".join(rng.choice(vocabulary) for _ in range(40))
    texts += [f"{' '.join(rng.choice(vocabulary) for _ in range(60))} {passage}" for _ in range(20)] + ["", None, " \n", "one"]
    docs = list(enumerate(texts)) + [(None, texts[0])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int")
    got = {r.id: (r.n, r.component) for r in J.link_documents(table).collect()}
    sets = [plain_set(t, J.WORDS) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= J.PERCENT * len(sets[a] | sets[b])]
    want = plain_components(range(len(texts)), links)
    assert {i: c for i, c in got.items() if i is not None} == {i: (len(sets[i]), want[i]) for i in want}
    kept = J.keep_one_of_each_group(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in want.items() if i == c} | {None}


def test_empty_table(spark):
    assert J.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
