"""Find and remove documents that hold passages of a benchmark.

Every task builds suffix arrays over shards of its documents: all word
positions, ordered by the words that follow, as deep as a match needs.  Each
suffix of each benchmark item is binary-searched in every shard; neighbouring
finds join into the longest verbatim matches with their places.  Documents are
not shuffled.  The benchmark is sent to the tasks in blocks of bounded size,
one pass over the documents for each block.

Defined results: a null or empty text has no words and no matches; a benchmark
item without words is ignored; an item without an id still marks words but is
not listed; repeated rows each get their own result; other columns are kept
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W

WINDOW_WORDS = 13
BLOCK_WORDS = 4_000_000
FOUND = ("struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,"
         "matches:array<struct<item_id:string,doc_start:bigint,item_start:bigint,n_words:bigint>>>")


@dataclass
class TestWindows:
    """The distinct windows of a block of items and where the items hold them."""

    hashes: np.ndarray      # words of all items, one after another
    starts: np.ndarray      # of each distinct window: its first word in `hashes`
    lengths: np.ndarray     # and its number of words
    first_use: np.ndarray   # uses of window k are first_use[k] to first_use[k + 1]
    use_item: np.ndarray
    use_at: np.ndarray
    ids: list[str | None]


def test_windows(ids: list[str | None], texts: list[str | None], window: int) -> TestWindows | None:
    words = W.words_of(pa.array(texts, pa.string()), W.ALPHANUMERIC)
    counts = words.counts()
    n_windows = np.where(counts == 0, 0, np.maximum(counts - window + 1, 1))
    if not n_windows.sum():
        return None
    item = np.repeat(np.arange(len(ids)), n_windows)
    starts = W.ranges(words.first[:-1], n_windows)
    lengths = np.minimum(counts, window)[item]
    key = np.empty(len(starts), np.uint64)
    for length in np.unique(lengths):
        own = lengths == length
        key[own] = W.window_hashes(words.hashes, int(length))[starts[own]] + np.uint64(length)
    order = np.argsort(key, kind="stable")
    _, first = np.unique(key[order], return_index=True)
    one = order[first]
    return TestWindows(words.hashes, starts[one], lengths[one], np.append(first, len(order)),
                       item[order], (starts - words.first[item])[order], ids)


class SuffixArray:
    """Word positions of a shard of documents, ordered by the `depth` words that follow.

    Words are ordered by short codes taken from their hashes, three to a key.
    Most-significant keys are sorted first; later passes order ties only.
    """

    def __init__(self, words: W.Words, depth: int):
        n_docs = len(words.first) - 1
        doc = np.repeat(np.arange(n_docs), words.counts())
        self.place = np.arange(len(doc)) + doc            # a gap after each document ends its suffixes
        size = len(doc) + n_docs
        self.hashes = np.zeros(size, np.uint64)
        self.hashes[self.place] = words.hashes
        at_bits = max(size.bit_length(), 1)
        self.bits = min((64 - at_bits) // 3, 20)
        codes = np.zeros(size + 3 + depth, np.uint64)
        codes[self.place] = self.code(words.hashes)
        self.keys = self.packed(codes)
        shift = np.uint64(at_bits)
        packed = np.sort(self.keys[self.place] << shift | self.place.astype(np.uint64))
        self.order = (packed & np.uint64((1 << at_bits) - 1)).astype(np.int64)
        tied = np.flatnonzero(self.ties(packed >> shift))
        for done in range(3, depth, 3):
            if not len(tied):
                break
            group = np.cumsum(~self.same[tied]).astype(np.uint64)
            key = self.keys[self.order[tied] + done]
            by = np.argsort(group << np.uint64(3 * self.bits) | key)
            self.order[tied] = self.order[tied][by]
            key, group = key[by], group[by]
            again = np.zeros(len(tied), bool)
            again[1:] = (key[1:] == key[:-1]) & (group[1:] == group[:-1])
            self.same[tied] = again
            again[:-1] |= again[1:]
            tied = tied[again]

    def ties(self, keys: np.ndarray) -> np.ndarray:
        self.same = np.zeros(len(keys), bool)             # equal to the suffix before it, so far
        self.same[1:] = keys[1:] == keys[:-1]
        tied = self.same.copy()
        tied[:-1] |= self.same[1:]
        return tied

    def code(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(hashes >> np.uint64(64 - self.bits), np.uint64(1))

    def packed(self, codes: np.ndarray) -> np.ndarray:
        b = np.uint64(self.bits)
        return (codes[:-2] << b | codes[1:-1]) << b | codes[2:]

    def search(self, tests: TestWindows) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a test window and a position at which all of its words occur."""
        codes = np.append(self.code(tests.hashes), np.zeros(int(tests.lengths.max()) + 3, np.uint64))
        keys, steps = self.packed(codes), range(0, int(tests.lengths.max()), 3)
        masks = []
        for k in steps:                                   # words beyond a window's length do not count
            kept = np.clip(tests.lengths - k, 0, 3).astype(np.uint64)
            ones = np.uint64((1 << 3 * self.bits) - 1)
            masks.append(ones ^ (ones >> (kept * np.uint64(self.bits))))
        wanted = [keys[tests.starts + k] & m for k, m in zip(steps, masks)]

        def bound(after_equal: bool) -> np.ndarray:
            low, high = np.zeros(len(tests.starts), np.int64), np.full(len(tests.starts), len(self.order))
            while (open_ := low < high).any():
                middle = np.where(open_, (low + high) // 2, 0)
                at, less, equal = self.order[middle], np.zeros(len(low), bool), np.ones(len(low), bool)
                for k, m, want in zip(steps, masks, wanted):
                    have = self.keys[np.minimum(at + k, len(self.keys) - 1)] & m
                    less |= equal & (have < want)
                    equal &= have == want
                right = open_ & (less | equal if after_equal else less)
                low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
            return low

        low = bound(False)
        count = bound(True) - low
        window, at = np.repeat(np.arange(len(low)), count), self.order[W.ranges(low, count)]
        for k in range(int(tests.lengths.max())):         # codes are short: compare the hashes too
            inside = tests.lengths[window] > k
            right = ~inside
            right[inside] = self.hashes[at[inside] + k] == tests.hashes[tests.starts[window[inside]] + k]
            window, at = window[right], at[right]
        return window, at


def longest_matches(tests: TestWindows, window: np.ndarray, at: np.ndarray, doc: np.ndarray):
    """For each document and item: document, item, places in both, length of the longest match."""
    uses = np.diff(tests.first_use)[window]
    use = W.ranges(tests.first_use[window], uses)
    item, inside = tests.use_item[use], tests.use_at[use]
    at, doc, length = (np.repeat(x, uses) for x in (at, doc, tests.lengths[window]))
    order = np.lexsort((at, at - inside, item, doc))
    item, inside, at, doc, length = (x[order] for x in (item, inside, at, doc, length))
    new = np.ones(len(at), bool)
    new[1:] = ((at[1:] != at[:-1] + 1) | (inside[1:] != inside[:-1] + 1)
               | (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    length = at[last] + length[last] - at[first]
    doc, item, at, inside = doc[first], item[first], at[first], inside[first]
    order = np.lexsort((at, -length, item, doc))
    best = np.ones(len(order), bool)
    best[1:] = (np.diff(doc[order]) != 0) | (np.diff(item[order]) != 0)
    order = order[best]
    return doc[order], item[order], at[order], inside[order], length[order]


def _found(text: pa.Array, earlier: pa.StructArray, tests: TestWindows | None, window: int) -> pa.StructArray:
    """What `earlier` blocks found in a shard of documents, plus what this block finds."""
    words = W.words_of(text, W.ALPHANUMERIC)
    counts = words.counts()
    spans, matches = earlier.field("spans"), earlier.field("matches")
    if tests is None or not len(words.hashes):
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), spans, matches], ["n_words", "spans", "matches"])
    array = SuffixArray(words, window)
    used, at = array.search(tests)
    n_docs = len(text)
    begin = words.first[:-1] + np.arange(n_docs)          # of each document among the array's places
    doc = np.searchsorted(begin, at, side="right") - 1
    old_doc = np.repeat(np.arange(n_docs), np.diff(spans.offsets.to_numpy()))
    old = spans.flatten()
    depth = np.zeros(len(array.hashes) + 1, np.int64)
    np.add.at(depth, np.concatenate([at, begin[old_doc] + old.field("start").to_numpy()]), 1)
    np.add.at(depth, np.concatenate([at + tests.lengths[used], begin[old_doc] + old.field("stop").to_numpy()]), -1)
    hit = np.concatenate([[False], np.cumsum(depth) > 0])
    start, stop = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(~hit[1:] & hit[:-1])
    span_doc = np.searchsorted(begin, start, side="right") - 1
    new_spans = W.lists(pa.StructArray.from_arrays(
        [pa.array(start - begin[span_doc]), pa.array(stop - begin[span_doc])], ["start", "stop"]),
        np.bincount(span_doc, minlength=n_docs))
    m_doc, item, m_at, inside, length = longest_matches(tests, used, at, doc)
    new = pa.StructArray.from_arrays(
        [pa.array(tests.ids, pa.string()).take(pa.array(item)), pa.array(m_at - begin[m_doc]), pa.array(inside), pa.array(length)],
        ["item_id", "doc_start", "item_start", "n_words"])
    known = np.repeat(np.arange(n_docs), np.diff(matches.offsets.to_numpy()))
    order = np.argsort(np.concatenate([known, m_doc]), kind="stable")
    joined = pa.concat_arrays([matches.flatten().cast(new.type), new]).take(pa.array(order))
    new_matches = W.lists(joined, np.bincount(np.concatenate([known, m_doc]), minlength=n_docs))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), new_spans, new_matches], ["n_words", "spans", "matches"])


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int,
                     block_words: int) -> Iterator[TestWindows | None]:
    """Windows of the items, read as a stream and cut into blocks of about `block_words` words."""
    ids, texts, size, sent = [], [], 0, False
    for item_id, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "") // 2
        if size >= block_words:
            yield test_windows(ids, texts, window)
            ids, texts, size, sent = [], [], 0, True
    if ids or not sent:
        yield test_windows(ids, texts, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Search all documents for every passage of `window` words of the benchmark.

    An item of fewer words is one passage.  Returns `row` (the document's columns)
    and `found`: its number of words, the spans of words inside any passage, and for
    each item found its longest verbatim match.
    """
    row = docs.select(F.struct("*").alias("row"))
    row_type = row.schema["row"].dataType.simpleString()
    empty = F.lit(None).cast("struct<start:bigint,stop:bigint>")
    none = F.lit(None).cast("struct<item_id:string,doc_start:bigint,item_start:bigint,n_words:bigint>")
    out = row.withColumn("found", F.struct(
        F.lit(0).cast("bigint").alias("n_words"), F.filter(F.array(empty), lambda x: x.isNotNull()).alias("spans"),
        F.filter(F.array(none), lambda x: x.isNotNull()).alias("matches")))
    for tests in benchmark_blocks(benchmark, item_id_col, item_text_col, window, block_words):
        sent = docs.sparkSession.sparkContext.broadcast(tests)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece, text in W.pieces(batch, batch.column(0).field(text_col)):
                    found = _found(text, piece.column(1), sent.value, window)
                    yield pa.RecordBatch.from_arrays([piece.column(0), found], ["row", "found"])

        out = out.mapInArrow(search, f"row {row_type}, found {FOUND}")
    return out


def words_hit(found: str = "found") -> Column:
    """Number of a document's words that lie inside a benchmark passage."""
    return F.aggregate(F.col(f"{found}.spans"), F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(found: str = "found", share: int = 20) -> Column:
    """True if at least one word in `share` lies inside a benchmark passage."""
    hit = words_hit(found)
    return (hit > 0) & (share * hit >= F.col(f"{found}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with their columns, that are not contaminated by the benchmark."""
    return find_passages(docs, benchmark, **options).where(~is_contaminated()).select("row.*")
