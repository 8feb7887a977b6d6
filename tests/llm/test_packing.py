"""Packing: exact coverage of every id, and costs against a search over all cuts."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from shelfstream.llm import packing as P
from shelfstream.llm import tokens as T


def total_cost(places, penalties, cuts, size):
    cost, before = 0, 0
    for c in cuts:
        n = c - before
        if n > size:
            return None
        cost += penalties[places.index(c)] + (0 if n & (n - 1) == 0 and n >= 32 else size - n)
        before = c
    return cost


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(60):
        size = 64
        places = [0]
        while len(places) < 11:
            places.append(places[-1] + rng.randrange(1, 40))
        penalties = [0] + [rng.choice([0, 4, 48]) for _ in places[1:]]
        cuts = P.best_cuts(np.array(places), np.array(penalties), size).tolist()
        every = (list(c) + [places[-1]] for n in range(len(places)) for c in itertools.combinations(places[1:-1], n))
        costs = [c for c in (total_cost(places, penalties, e, size) for e in every) if c is not None]
        assert total_cost(places, penalties, cuts, size) == min(costs)


def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], T.TOKENIZER_FILE))
    t.encode_special_tokens = True
    return t


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(1)
    words = ["Sentence", "one.", "and\n", "more", "<|endoftext|>", "Größe", "x" * 50, "漢字。", "　", "  "]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 50, 900])))) for i in range(80)]
    docs += [(100, None), (101, "word " * 9000), (5, docs[5][1]), (None, "no id.")]
    table = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, start int").repartition(3)
    rows = P.pack(table).collect()
    encode = lambda t: [*tokenizer().encode(t or "", add_special_tokens=False).ids, P.END_ID]
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        by_doc.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for i, text in docs:
        copies = sum(j == i for j, _ in docs)
        pieces = sorted(by_doc[i])
        assert sorted(x for _, ids, _ in pieces for x in ids) == sorted(encode(text) * copies)
        assert {n for *_, n in pieces} == {len(encode(text))}
        if copies == 1:
            assert [x for _, ids, _ in pieces for x in ids] == encode(text)
            assert [s for s, *_ in pieces] == list(itertools.accumulate([0] + [len(x[1]) for x in pieces[:-1]]))
    padding = total = 0
    for parts in by_sequence.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= P.SEQUENCE_IDS
        total += at
        padding += 0 if at & (at - 1) == 0 else P.SEQUENCE_IDS - at
    assert padding < 0.02 * total


def test_ids_equal_the_tokenizers(spark):
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", " ", "é", "'s", "'", "12", "　", "\x1c", "\x85", "!", ".", "\t", "漢", " ", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    import pyarrow as pa
    encoder = T.TextEncoder(T.send_tokenizer(spark).value)
    for _ in range(2):                                    # new pieces first, then remembered ones
        ids, counts = encoder.encode(pa.array([*texts, None]))
        want = [x.ids for x in tokenizer().encode_batch([*texts, ""], add_special_tokens=False)]
        assert counts.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_empty_table(spark):
    assert P.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
