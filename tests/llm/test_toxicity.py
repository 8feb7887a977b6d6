"""Toxicity on texts made up for the test: held-out accuracy, segments and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from shelfstream.llm import toxicity as X


def test_segments_match_a_search_over_all_ranges():
    rng = random.Random(6)
    for _ in range(200):
        places = sorted(rng.sample(range(40), 8))
        weights = [rng.choice([-2.0, 0.4, 1.5, 3.0]) for _ in places]
        value = [-X.GAP_COST] * 41
        for p, w in zip(places, weights):
            value[p] = w
        total = [0.0, *itertools.accumulate(value)]
        best = max(total[b] - total[a] for a in range(41) for b in range(a + 1, 42))
        found = X.best_segments(places, weights)
        if best > 0:
            assert abs(max(s for *_, s in found) - best) < 0.1
        for first, after, score in found:
            assert abs(score - (total[after] - total[first])) < 8 * X.GAP_COST * 2


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(7)
    plain, bad = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)], ["grumf", "blarghs", "snidwo"]
    docs, labels = [], []
    for i in range(900):
        words, toxic = [rng.choice(plain) for _ in range(rng.randrange(5, 200))], i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(bad) + rng.choice(["", "en"]))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs += [(1000, None), (1001, ""), (None, "grumf " * 9), (3, docs[3][1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    known = spark.createDataFrame([r for r in labels if r[0] % 3] + [(None, 1), (7, None)], "doc_id long, toxic int")
    rows = X.score_toxicity(table, known).selectExpr("row.doc_id as id", "score", "passages").collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    held = [(r.score >= X.THRESHOLD, r.id % 5 == 0) for r in rows if r.id is not None and r.id < 900 and r.id % 3 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert {r.score >= X.THRESHOLD for r in rows if r.id in (1000, 1001)} == {False}
    assert X.remove_toxic(table, known.limit(0)).count() == len(docs)
    assert X.remove_toxic(table.limit(0), known).count() == 0


def test_whole_words_and_scripts_without_blanks(spark):
    # All words are made up for the test; "grumble" stands for a toxic word, "grumbly" for a clean one.
    rng = random.Random(11)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    signs = [chr(0x4E00 + i) for i in range(300)]
    docs, labels = [], []
    for i in range(1200):
        toxic, chinese = i % 4 == 0, i % 8 >= 4
        words = [rng.choice(signs if chinese else plain) for _ in range(rng.randrange(60, 150))]
        for _ in range(3):
            bad, good = ("\u8111\u8222", "\u8222\u8111") if chinese else ("grumble", "grumbly")
            words.insert(rng.randrange(len(words)), bad if toxic else good)
        docs.append((i, ("" if chinese else " ").join(words)))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame([r for r in labels if r[0] % 3], "doc_id long, toxic int")
    rows = X.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), known).selectExpr("row.doc_id as id", "score").collect()
    for chinese in (False, True):
        held = [(r.score >= X.THRESHOLD, r.id % 4 == 0) for r in rows if r.id % 3 == 0 and (r.id % 8 >= 4) == chinese]
        assert sum(a == b for a, b in held) >= 0.97 * len(held)


def test_every_telling_word_has_a_weight(spark):
    words = lambda letter: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(150_000)), lambda n: F.concat(F.lit(letter), n)), " ")
    docs = spark.range(100).select("id", F.when(F.col("id") < 50, words("x")).otherwise(words("y")).alias("text")).repartition(8)
    lexicon = X.fit_lexicon(docs, {"id": np.arange(100), "label": (np.arange(100) < 50).astype(int)})
    assert len(lexicon.hashes) >= 300_000
