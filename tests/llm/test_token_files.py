"""Token files: exact round trips, order, parallel parts and damaged files."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfstream.llm import ans
from shelfstream.llm import token_files as K
from shelfstream.llm import tokens as T


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 700_000])
def test_block_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 40_000).astype(np.int32)
    seen, counts = np.unique(np.append(ids, [7, 50_000]), return_counts=True)
    table = ans.Frequencies(seen, counts)
    block = ans.Block(11, np.array([3, 9]), np.array([True, False]), np.array([n // 3, n - n // 3]), ids)
    data = ans.write_block(block, table)
    got = ans.read_block(memoryview(data), table)
    assert (got.ids == ids).all() and got.before == 11 and got.doc_ids.tolist() == [3, 9] and got.known.tolist() == [1, 0]
    if n == 700_000:
        p = counts / counts.sum()
        assert len(data) * 8 < 1.04 * n * -(p * np.log2(p)).sum() + 2 * 64 * ans.LANES
        damaged = bytearray(data)
        damaged[len(data) // 2] ^= 1
        with pytest.raises(ValueError, match="checksum"):
            ans.read_block(memoryview(damaged), table)


def test_corpus_round_trip(spark):
    rng = random.Random(3)
    words = ["The", "élan", "of\n", "x1,", "  ", "漢字", "words."]
    docs = [(i * 7 % 101, " ".join(rng.choice(words) for _ in range(rng.choice([0, 5, 200])))) for i in range(101)]
    docs += [(500, None), (501, "long text " * 20_000), (None, "no id"), (5, "a second row with this id")]
    rng.shuffle(docs)
    folder = tempfile.mkdtemp(prefix="token-files-") + "/new"
    K.write_token_files(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, ids int"), folder)
    rows = sorted(K.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], T.TOKENIZER_FILE)).encode
    want = sorted((-1 if i is None else i, [*encode(t or "", add_special_tokens=False).ids, K.END_ID]) for i, t in docs)
    got = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert [i for i, _ in got] == [i for i, _ in want] and sorted(got) == want
    at = 0
    for r, (_, ids) in zip(rows, got):
        assert r.start == at
        at += len(ids)


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="token-files-") + "/new"
    K.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert K.read_token_files(spark, folder).count() == 0
