"""Repeated passages against a plain search over all earlier documents."""

from __future__ import annotations

import random

import numpy as np

from shelfstream.llm import line_dedup as L


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    sentence = lambda n=9: " ".join(word() for _ in range(n)) + "."
    own = lambda n: [sentence() for _ in range(n)]
    passages = [own(7) for _ in range(4)]
    docs, want = [], {}
    seen = set()
    for i in range(60):
        before, after, k = own(rng.randrange(4)), own(rng.randrange(1, 4)), rng.randrange(8)
        inside = passages[k] if k < 4 else []
        docs.append((i, rng.choice([" ", "\n"]).join(before + inside + after)))
        gone = len(inside) if k in seen else 0
        seen.add(k if k < 4 else None)
        want[i] = gone
    docs += [(100, None), (101, ""), (102, docs[0][1]), (None, docs[0][1]), (103, "short line.\n" * 2), (104, "same. " * 500)]
    rows = L.remove_repeated_lines(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, runs int")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        i, text = r.row.doc_id, r.row.text
        if i is not None and i < 60:
            assert len({k for x in r.runs for k in range(x.start, x.stop)}) == want[i], i
            kept = [s for s in text.replace("\n", " ").split(". ")]
            assert len(r.text.replace("\n", " ").split(". ")) in (len(kept) - want[i], len(kept) - want[i] + 1)
            assert all(x.source < i for x in r.runs)
        elif i == 102 and len(docs[0][1].split(".")) > 5:
            assert r.text == ""
        elif i != 102:
            assert r.text == text and not r.runs


def test_passages_of_few_or_long_lines_go(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    words = lambda n: " ".join(word() for _ in range(n))
    chinese = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    one, two, listed, signs = f"{words(25)}.", f"{words(12)}.\n{words(11)}.", words(120), chinese(200)
    phrase = f"{words(22)}."
    docs = [
        (1, f"{phrase} {words(9)}."), (2, f"{words(9)}.\n{phrase}\n{one}\n{words(8)}."), (3, f"{words(7)}.\n{phrase}\n{one}\n{words(6)}."),
        (4, two), (5, two), (6, f"{words(30)} {listed} {words(30)}"), (7, f"{words(40)} {listed} {words(25)}"),
        (8, chinese(90) + signs + chinese(70)), (9, chinese(50) + signs + chinese(80)), (10, words(12)), (11, words(12))]
    left = {r.row.doc_id: r.text for r in L.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    texts = dict(docs)
    assert all(left[i] == texts[i] for i in (1, 4, 6, 8, 10, 11))
    assert phrase not in left[2] and one in left[2]
    assert phrase not in left[3] and one not in left[3]         # held by different documents
    assert left[5] == ""
    own = set(texts[7].split()) - set(listed.split())
    assert own <= set(left[7].split()) and len(left[7].split()) <= len(own) + 40
    own = set(texts[9]) - set(signs)
    assert own <= set(left[9]) and len(left[9]) <= 130 + 60


def test_lines_do_not_depend_on_neighbouring_texts():
    rng = random.Random(11)
    texts = ["".join(rng.choice("ab. \n!") for _ in range(rng.randrange(9))).encode() for _ in range(4000)] + [b" x" * 60 + b".", b" y. z"]
    for _ in range(3):
        rng.shuffle(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        starts, size = L.split_lines(np.frombuffer(b"".join(texts), np.uint8), offsets)
        for k, text in enumerate(texts):
            alone, alone_size = L.split_lines(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            own = slice(*np.searchsorted(starts, offsets[k:k + 2]))
            assert (starts[own] - offsets[k]).tolist() == alone.tolist() and size[own].tolist() == alone_size.tolist()


def test_every_repeated_run_goes(spark):
    rng = random.Random(10)
    lines = [" ".join(f"{chr(97 + i)}{k}" for k in range(rng.randrange(1, 12))) + "." for i in range(14)]
    docs = [[rng.randrange(len(lines)) for _ in range(rng.randrange(1, 25))] for _ in range(60)]
    table = spark.createDataFrame([(i, "\n".join(lines[k] for k in d)) for i, d in enumerate(docs)], "doc_id long, text string")
    size = [len(x.split()) for x in lines]
    for r in L.remove_repeated_lines(table).collect():
        d, gone = docs[r.row.doc_id], set()
        for a in range(len(d)):
            for b in range(a + 1, len(d) + 1):
                if sum(size[k] for k in d[a:b]) >= L.LEAST_WORDS and any(
                        d[a:b] == e[c:c + b - a] for e in docs[:r.row.doc_id] for c in range(len(e))):
                    gone.update(range(a, b))
        assert {k for x in r.runs for k in range(x.start, x.stop)} == gone


def test_empty_table(spark):
    assert L.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
