"""Periodic runs against a search of every period."""

from __future__ import annotations

import random
import re

import numpy as np

from shelfstream.llm import periodic_runs as R


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_text(rng: random.Random) -> list[str]:
    """Words made up for the test, with repeated phrases, also of repeats."""
    out: list[str] = []
    letters = rng.choice(["ab", "abc", "abcdefgh"])
    for _ in range(rng.randrange(1, 7)):
        phrase = [rng.choice(letters) for _ in range(rng.randrange(1, 20))]
        if rng.random() < 0.4:
            phrase = phrase * 3 + phrase[:rng.randrange(3)] + ["c"]
        times = rng.choice([1, 1, 2, 2, 3, 7])
        out += phrase * times + phrase[:rng.randrange(len(phrase))]
    return out


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(4)
    for least in (8, R.LEAST_WORDS):
        texts = [some_text(rng) for _ in range(1500)]
        values = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
        words = np.array([values[w] for t in texts for w in t], np.uint64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        first = np.searchsorted(owner, np.arange(len(texts)))
        start, length, period = R.find_runs(words, owner, least)
        got = [[] for _ in texts]
        for s, n, p in zip(start.tolist(), length.tolist(), period.tolist()):
            got[owner[s]].append((s - int(first[owner[s]]), n, p))
        want = [plain_runs(t, least) for t in texts]
        assert sum(map(len, want)) > 2000 and got == want


def test_documents_are_collapsed(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", "\t "]).join(some_text(rng)) for _ in range(200)]
    texts += [None, "", " \n ", "one", "la " * 20, "é " * 13 + "É", "x y\x00 " * 9, "a a " * 12, texts[3], "w " * 60_000 + "end",
              " ".join(f"w{i % 5000}" for i in range(30_000))]
    rows = [(i if i != 7 else None, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[4], "y", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int").repartition(3)
    got = sorted((str(r.id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in R.collapse_runs(table).collect())
    want = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 30_000, 5000)] if len(words) == 30_000 else [(0, 60_000, 1)] if len(words) > 60_000 else plain_runs(words, R.LEAST_WORDS)
        want.append((str(i), len(words), runs, plain_collapsed(words, runs)))
    assert got == sorted(want)


def test_empty_table(spark):
    assert R.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
