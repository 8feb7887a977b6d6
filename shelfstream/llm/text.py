"""Vectorised word handling for Arrow text columns.

The functions work on the raw UTF-8 bytes of a whole batch with NumPy, so no
Python code runs per word.  A batch is cut into pieces of bounded size first;
a document is never cut, so one longer than the bound is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 8 << 20
HASH_BLOCK = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_class(*excluded: tuple[int, int]) -> np.ndarray:
    """A table that is true for every byte outside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low:high + 1] = False
    return table


# Words between ASCII white space, and words of ASCII letters, digits and any other script.
BLANK_SEPARATED = byte_class((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection), so that any of their bits can be used alone."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, HASH_BLOCK)
_INVERSES = _powers(_BASE_INVERSE, HASH_BLOCK)


def pieces(batch: pa.RecordBatch, text: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch and its text column into runs of rows of at most `max_bytes` of text."""
    _, offsets = text_bytes(text)
    at = 0
    while at < len(text):
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(text))
        yield batch.slice(at, to - at), text.slice(at, to - at)
        at = to


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text (null: empty) among them."""
    if text.null_count:
        text = text.fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type) else np.int32
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, width)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte bounds, 64-bit hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the longest runs of member bytes that stay inside one text."""
    inside = member[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def unspaced(data: np.ndarray) -> np.ndarray:
    """First bytes of the characters of scripts that put no blanks between words."""
    lead = np.flatnonzero(data >= 0xE0)
    first, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    thai_lao = (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    burmese_khmer = (first == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F))
    chinese_japanese = ((first >= 0xE3) & (first <= 0xE9)) | ((first == 0xF0) & (second >= 0xA0))
    return lead[thai_lao | burmese_khmer | chinese_japanese]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings between ordered, disjoint bounds."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(int(np.searchsorted(ends, low + HASH_BLOCK, side="right")), at + 1)
        n = int(ends[to - 1]) - low
        powers, inverses = (_POWERS, _INVERSES) if n <= HASH_BLOCK else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:low + n]] * powers[:n], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * inverses[a]
        at = to
    return mix(out)


def words_of(text: pa.Array, member: np.ndarray, lower: bool = True) -> Words:
    """The words (runs of member bytes) of each text, with A-Z lower-cased first if asked."""
    data, offsets = text_bytes(text)
    if lower:
        data = LOWER[data]
    starts, ends = spans(data, offsets, member)
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` neighbouring values; the result is `size - 1` shorter."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each run of neighbouring values, from `starts` up to `stops`; runs may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, n), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, n)[starts])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at `starts` and hold `counts` values, joined."""
    counts = np.asarray(counts, np.int64)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(np.asarray(starts, np.int64) - before, counts)


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Values dealt out in order into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
