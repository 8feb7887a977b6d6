"""Token ids of whole text columns, from a public tokenizer file.

A byte-level tokenizer splits text before every run of white space and between
a letter and a stop, so the ids of a text are the ids of its pieces, joined.  Most pieces repeat, so each is tokenized once and looked up afterwards.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfstream.llm import text as W

TOKENIZER_FILE = "byte_bpe_50k.json"
TABLE_BITS = 21
POOL_IDS = 12_000_000
STOP = np.isin(np.arange(256), list(b".,;:!?"))
LETTER = ~W.byte_class((ord("A"), ord("Z")), (ord("a"), ord("z")))


def send_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The content of a tokenizer file (a few MB), for all tasks.

    Without a path, the byte-level vocabulary in the folder TOKENIZER_DIR is used.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class TextEncoder:
    """Encodes text columns and remembers the ids of recent pieces in a table of fixed size."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True     # their names in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << TABLE_BITS, np.uint64)
        self.first = np.zeros(1 << TABLE_BITS, np.int64)
        self.count = np.zeros(1 << TABLE_BITS, np.int32)
        self.pool, self.used = np.zeros(POOL_IDS, np.int32), 0

    def _keep(self, ids: np.ndarray) -> int:
        """Add ids to the pool; returns where they begin."""
        begin = self.used
        if begin + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:begin], np.zeros(len(ids) + POOL_IDS, np.int32)])
        self.pool[begin:begin + len(ids)] = ids
        self.used += len(ids)
        return begin

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and the number of ids of each text (null: none)."""
        if self.used > POOL_IDS:
            self._forget()
        data, offsets = W.text_bytes(text)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(text), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = W.span_hashes(data, starts, ends)
        slot = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        first, count = self.first[slot], self.count[slot].astype(np.int64)
        new = np.flatnonzero((self.known[slot] != hashes) | (count == 0))
        if len(new):
            _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            sizes = ends[one] - starts[one]
            joined = data[W.ranges(starts[one], sizes)].tobytes()
            cuts = np.concatenate([[0], np.cumsum(sizes)]).tolist()
            found = self.tokenizer.encode_batch_fast(
                [joined[a:b].decode() for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
            ids = [x.ids for x in found]
            n_ids = np.fromiter(map(len, ids), np.int64, len(ids))
            at = self._keep(np.fromiter((i for x in ids for i in x), np.int32, int(n_ids.sum()))) + np.cumsum(n_ids) - n_ids
            first[new], count[new] = at[which], n_ids[which]
            self.known[slot[one]], self.first[slot[one]], self.count[slot[one]] = hashes[one], at, n_ids
        total = np.concatenate([[0], np.cumsum(count)])
        return self.pool[W.ranges(first, count)], np.diff(total[np.searchsorted(starts, offsets)])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where white space follows something else, a stop follows a letter, and texts begin.

    A piece does not end in white space that is not ASCII: it would form one
    run with the white space after it.  All such characters are two bytes from
    0xC2, three bytes from 0xE1 to 0xE3, or ASCII separators.
    """
    blank = ~W.BLANK_SEPARATED[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = blank[1:] & ~blank[:-1]
    at = np.flatnonzero(begins)
    back = lambda k: data[np.maximum(at - k, 0)]
    joined = ((back(1) >= 0x1C) & (back(1) <= 0x1F)) | (back(2) == 0xC2) | ((back(3) >= 0xE1) & (back(3) <= 0xE3))
    begins[at[joined]] = False
    begins[1:-1] |= STOP[data[1:]] & LETTER[data[:-1]]
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


_ENCODERS: dict[int, TextEncoder] = {}


def text_encoder(sent: Broadcast) -> TextEncoder:
    """This worker process's encoder for a tokenizer that was sent to all tasks."""
    content = sent.value
    key = zlib.crc32(content.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(content)
    return _ENCODERS[key]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with `end_id` after those of each text."""
    ends = np.cumsum(counts) + np.arange(len(counts))
    out = np.full(len(ids) + len(counts), end_id, np.int32)
    keep = np.ones(len(out), bool)
    keep[ends] = False
    out[keep] = ids
    return out, counts + 1
