"""Benchmark search against a plain word-by-word version."""

from __future__ import annotations

import random
import re

import pytest

from shelfstream.llm import decontamination as D
from shelfstream.llm import text as W


def plain_words(text):
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_result(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item_words = plain_words(item)
        size = min(window, len(item_words))
        for k in range(len(item_words) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item_words[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found)


def sample(seed):
    rng = random.Random(seed)
    vocabulary = ["The", "of", "élan", "a1", "zu", "Über", "x", "nine"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 5, 12, 30]))) for i in range(12)] + [(12, None), (3, "same id twice, once more")]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(40))] + [rng.choice(items)[1] or "" for _ in range(rng.randrange(3))]
        docs.append((i, "\n".join(parts)))
    docs += [(100, None), (101, ""), (102, "..."), (0, docs[0][1]), (103, items[11][1]), (None, "the of"), (104, "a1 " * 3000)]
    return docs, items


@pytest.mark.parametrize("window,block_words", [(4, 1000), (4, 20), (7, 1000)])
def test_matches_a_plain_search(spark, window, block_words):
    docs, items = sample(window)
    table = spark.createDataFrame([(i, t, None, "kept") for i, t in docs], "doc_id long, text string, found string, n_words string")
    found = D.find_passages(table, spark.createDataFrame(items, "item_id long, text string"), window=window, block_words=block_words)
    rows = found.select("row.*", "found", D.words_hit().alias("hit")).toDF("doc_id", "text", "extra", "n", "found", "hit").collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = sorted({m.item_id for m in r.found.matches})
        assert (r.found.n_words, r.hit, ids) == plain_result(r.text, items, window), r.text[:200]
        words, texts = plain_words(r.text), [(str(i), plain_words(t)) for i, t in items]
        for m in r.found.matches:
            part = words[m.doc_start:m.doc_start + m.n_words]
            assert any(i == m.item_id and t[m.item_start:m.item_start + m.n_words] == part for i, t in texts)
        assert r.n == "kept"


def test_longest_match_and_removal(spark):
    item = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([
        (1, "before " + " ".join(f"W{k}" for k in range(5, 35)) + " after"), (2, "clean text here"),
        (3, " ".join(f"w{k}" for k in range(13)) + " other" * 1000)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    match = D.find_passages(docs, bench).where("row.doc_id = 1").select("found.matches").first()[0]
    assert [tuple(m) for m in match] == [("7", 1, 5, 30)]
    assert {r.doc_id for r in D.remove_contaminated(docs, bench).collect()} == {2, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert D.remove_contaminated(docs, items).count() == 1
    assert D.find_passages(docs.limit(0), items).count() == 0


def test_words_longer_than_a_hash_block():
    import pyarrow as pa
    long_word = "x" * (W.HASH_BLOCK * 2 + 5)
    words = W.words_of(pa.array([f"a {long_word} a", long_word, None, "a"]), W.BLANK_SEPARATED)
    h = words.hashes
    assert list(words.counts()) == [3, 1, 0, 1]
    assert h[0] == h[2] == h[4] and h[1] == h[3] != h[0]
