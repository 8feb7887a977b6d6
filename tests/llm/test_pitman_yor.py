"""The language model: exact counts, a proper distribution, and better held-out scores than word frequencies."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfstream.llm import pitman_yor as M


def test_speller_is_a_distribution():
    rng = random.Random(1)
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 6))) + " " for _ in range(300)]
    symbols = np.frombuffer("".join(words).encode(), np.uint8).astype(np.int64)
    sizes = np.array([len(w) for w in words])
    strings, counts = np.unique(M.spelled(symbols, np.cumsum(sizes) - sizes, sizes), return_counts=True)
    speller = M.sample_speller(strings, counts, 3)
    data = np.arange(256, dtype=np.uint8)
    after = lambda prefix: sum(math.exp(chance(prefix + bytes([b])) - chance(prefix)) for b in data if b != M.STOP)

    def chance(word):                    # of a word beginning so: its spelling without the stop
        own = np.frombuffer(word + b"\x01", np.uint8)
        keys = M.spelled(own[:-1].astype(np.int64), np.array([0]), np.array([len(word)])) if word else []
        return sum(math.log(lookup(int(k))) for k in keys)

    def lookup(key):
        weight = 1.0
        for k in range(M.CONTEXT, -1, -1):
            own = key & ((1 << 8 * (k + 1)) - 1)
            at = np.searchsorted(speller.keys[k], own)
            if at < len(speller.keys[k]) and speller.keys[k][at] == own:
                return weight * speller.chance[k][0, at]
            at = np.searchsorted(speller.contexts[k], own >> 8)
            if at < len(speller.contexts[k]) and speller.contexts[k][at] == own >> 8:
                weight *= speller.left[k][0, at]
        return weight / 256
    for prefix in (b"", b"a", b"abca", b"zz"):
        stop = int(M.spelled(np.array([*prefix, M.STOP]), np.array([0]), np.array([len(prefix) + 1]))[-1])
        assert abs(after(prefix) + lookup(stop) - 1) < 1e-6


def test_counts_and_held_out_scores(spark):
    rng = random.Random(2)
    languages = [["ka", "Lo", "mi"], ["tér", "su", "ba"], ["von", "je", "ni"], ["pal", "oc", "eu"]]      # a document keeps to one
    word = lambda k: "".join(rng.choice(languages[k % 4]) for _ in range(rng.choice([1, 1, 2, 4])))
    docs = [(i, " ".join(word(i) for _ in range(rng.randrange(200)))) for i in range(400)] + [(900, None), (901, " \n"), (None, "ka"), (3, "mi mi")]
    train = lambda i: i is not None and i % 5 != 1
    tokens = {k: [re.sub(rb"[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())] + [None]
              for k, (_, t) in enumerate(docs)}
    counts = Counter(w for k, (i, _) in enumerate(docs) if train(i) for w in tokens[k])
    n, v = sum(counts.values()), len(counts)
    want = sorted((-1 if i is None else i, len(tokens[k]), sum(counts[w] > 0 for w in tokens[k]), n,
                   round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[k]), 6)) for k, (i, _) in enumerate(docs))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = M.score_texts(table, F.col("doc_id") % 5 != 1).collect()
    assert sorted((-1 if r.id is None else r.id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    held = [r for r in rows if r.id is not None and r.id % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_the_word_before_counts(spark):
    rng = random.Random(4)
    names = [f"w{k}" for k in range(60)]
    follows = {w: rng.sample(names, 3) for w in names}      # texts made up for the test, in a language with an order of words

    def text():
        words = [rng.choice(names)]
        while len(words) < 80:
            words.append(rng.choice(follows[words[-1]]))
        return words
    docs = [(i, " ".join(text())) for i in range(600)]
    held = [text() for _ in range(40)]
    docs += [(1000 + i, " ".join(x)) for i, x in enumerate(held)] + [(2000 + i, " ".join(rng.sample(x, len(x)))) for i, x in enumerate(held)]
    rows = M.score_texts(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), F.col("doc_id") < 1000).collect()
    score = {r.id: r.score for r in rows}
    assert len(score) == len(docs)
    for i in range(40):                 # 79 words of three likely ones each
        assert score[1000 + i] > -79 * math.log10(6) and score[2000 + i] < 1.5 * score[1000 + i]


def test_pairs_of_neighbouring_words():
    words = np.sort(np.append(M.W.mix(np.arange(1, 5, dtype=np.uint64)), M.END))
    end = int(np.searchsorted(words, M.END))
    a, b = [k for k in range(5) if k != end][:2]
    doc, which = np.array([0, 0, 1, 0, 1, 2]), np.array([a, b, a, end, end, end])       # "a b", "a" and an empty text
    pairs = M.word_pairs(doc, words, which)
    assert list(zip(pairs.before[pairs.which], pairs.word[pairs.which])) == [(end, a), (a, b), (end, a), (b, end), (a, end), (end, end)]
    assert len(pairs.keys) == 5 and pairs.bounds()[-1] == 5


def test_empty_table(spark):
    assert M.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
