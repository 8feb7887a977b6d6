"""Periodic runs of words, such as a phrase that a generator or a broken scraper repeats.

A run is a stretch of neighbouring words that repeats with a smallest period q, at
least `least` words and two periods long, and that no neighbouring word extends.

Runs come from a dictionary of basic factors.  For each power of two m, every stretch
of m words of a text gets a name, equal stretches the same one.  The occurrences of a
name that follow each other closely form arithmetic progressions, and distances of less
than 2m between an occurrence and the start of a near progression propose periods.  Of
these, only pairs that cannot be extended to the left stay, so each run is proposed at
its first word; the names of all lengths, longest first, then extend it to the right.

Texts are searched where they lie, with no shuffle.  A text is never cut: it must fit
in the memory of a task, with four bytes for each word and length.

Defined results: a null text, and one without words, has no runs; a row without an id is
searched like any other; repeated rows and ids each get their own result; other columns
are not read, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W

LEAST_WORDS = 12
SHORTEST = 4               # words of the shortest stretches that propose periods
RESULT = "id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _named(keys: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the keys at places `at` of n, then the places with a repeated key and their
    names, ordered by name and place.  Any other place has a negative name of its own."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    repeated = np.append(same, False) | np.append(False, same) if len(keys) else np.zeros(0, bool)
    name = np.cumsum(np.append(True, ~same)[:len(keys)]).astype(np.int32)[repeated]
    at = at[order][repeated]
    names = -1 - np.arange(n, dtype=np.int32)
    names[at] = name
    return names, at, name


def _proposals(at: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that the occurrences of repeated stretches of `size` words propose."""
    gap = np.diff(at)
    close = (name[1:] == name[:-1]) & (gap <= size // 2)     # neighbours in one progression
    found = [(at[:-1][close], gap[close])] if size == SHORTEST else []
    begins = np.append(True, ~close)
    own = np.cumsum(begins) - 1
    first, first_name = at[begins], name[begins]
    for step in (1, 2, 3):                                   # progressions lie over size / 2 words apart
        after, before = np.minimum(own + step, own[-1]), np.maximum(own - step, 0)
        for a, b, same in ((at, first[after], first_name[after] == name), (first[before], at, first_name[before] == name)):
            near = same & (b > a) & (b - a < 2 * size)
            found.append((a[near], (b - a)[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([p for _, p in found])


def find_runs(words: np.ndarray, texts: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of each run among word hashes, given the number of each word's text."""
    if least < 2 * SHORTEST:
        raise ValueError(f"runs of fewer than {2 * SHORTEST} words are not searched")
    n = len(words)
    names, at, _ = _named(W.mix(words ^ W.mix(texts.astype(np.uint64))), np.arange(n), n)
    levels, size, found = [names], 1, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(at):
        at = np.sort(at)
        at = at[at + size < n]
        at = at[names[at + size] >= 0]
        names, at, name = _named(names[at].astype(np.int64) * (n + 1) + names[at + size], at, n)
        size *= 2
        if len(at):
            levels.append(names)
            if size >= SHORTEST:
                a, period = _proposals(at, name, size)
                new = (a == 0) | (levels[0][a - 1] != levels[0][a + period - 1])
                found.append((a[new], period[new]))
    pairs = np.unique(np.concatenate([a * (n + 1) + p for a, p in found]))
    start, period = pairs // (n + 1), pairs % (n + 1)
    length = period.copy()
    for k, names in reversed(list(enumerate(levels))):
        to = start + length
        length += (names[to - period] == names[np.minimum(to, n - 1)]) * (to < n) << k
    whole = length >= np.maximum(least, 2 * period)
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort((period, length, start))              # multiples of a period give the same bounds
    start, length, period = start[order], length[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(data: np.ndarray, words: W.Words, keep: np.ndarray, texts: np.ndarray, n_texts: int) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    starts, sizes, owner = words.starts[keep], (words.ends - words.starts)[keep] + 1, texts[keep]
    out = np.append(data, np.uint8(0))[W.ranges(starts, sizes)]
    ends = np.cumsum(sizes)
    out[ends - 1] = ord(" ")
    last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    out = np.delete(out, ends[last] - 1)
    filled = np.bincount(owner, sizes, n_texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(filled - 1, 0))])
    return pa.Array.from_buffers(pa.large_string(), n_texts, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def collapse_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """`id`, `n_words`, `runs` by start and period, and `collapsed`, the words outside repeats.

    Words are what lies between ASCII blanks.  Of each run only the first period stays,
    unless another run repeats it.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(1)):
                words = W.words_of(text, W.BLANK_SEPARATED, lower=False)
                counts = words.counts()
                texts = np.repeat(np.arange(len(piece)), counts)
                start, length, period = find_runs(words.hashes, texts, least)
                depth = np.zeros(len(texts) + 1, np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                keep = np.cumsum(depth)[:-1] == 0
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[texts[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array(counts, pa.int64()), W.lists(runs, np.bincount(texts[start], minlength=len(piece))),
                    _joined(W.text_bytes(text)[0], words, keep, texts, len(piece))], ["id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(search, RESULT)
