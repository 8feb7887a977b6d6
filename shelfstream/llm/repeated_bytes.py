"""Remove every byte string of a given length that an earlier document holds.

Suffixes are ordered by a radix sort from the most significant digit, only as deep
as the threshold length; groups that are equal at that depth are the repeated
strings.  The first digit of a window of `LENGTH` bytes is its anchor, the one of its
`GRAM`-byte strings with the smallest hash, so equal windows have equal anchors:

1. Anchors are counted over all documents, with a hash of all bytes that their windows
   cover.  Two bitmaps of fixed size mark the anchors that more than one document holds,
   and those whose surroundings differ; all other windows are unique and leave the sort.
2. Marked anchors are dealt to tasks by their hash, one row for all windows that share
   one.  Where all surroundings are equal, document ids settle the row; bytes are sent only
   where surroundings differ, mostly at the ends of shared passages.  Rows equal to one of
   an earlier document in the same piece of the corpus are settled before they are dealt,
   so common passages do not pile up.
3. Each task sorts the windows it has bytes of to the full depth and finds those whose
   group has an earlier document.

Defined results: null and empty texts stay as they are; documents without an id are
neither changed nor a source; rows with the same id do not take bytes from each other.
Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W
from shelfstream.storage import stored

LENGTH = 50
GRAM = 16
PIECE = 2 << 20
SLICE_BITS, SLOT_BITS = 11, 28      # each bitmap: 2^11 slices, 2^28 bits (32 MB)
ROWS = "part bigint, id bigint, key bigint, start int, windows int, settled boolean, bytes binary"


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes that begin at each place."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, size, factor = W.mix(data.astype(np.uint64) + np.uint64(1)), 1, W._BASE
    out, done = np.zeros(n, np.uint64), 0
    while True:
        if length & size:
            out = out * np.uint64(factor) + part[done:done + n]
            done += size
        if done == length:
            return W.mix(out)
        part = part[:len(part) - size] * np.uint64(factor) + part[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def _begins(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _least(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id in each row's group."""
    order = np.lexsort((ids, groups))
    begins = _begins(groups[order])
    out = np.empty_like(ids)
    out[order] = ids[order][begins][np.cumsum(begins) - 1]
    return out


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: first window, number of windows, anchor's hash, document, hash of all bytes."""
    hashes = string_hashes(data, GRAM)
    n = len(data) - length + 1
    sizes = np.diff(offsets) - length + 1
    at = W.ranges(offsets[:-1], np.maximum(sizes, 0))              # windows inside one document
    if n <= 0 or not len(at):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64, np.uint64))
    bits = np.uint64(len(hashes).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:][:n])
    place = (least[at] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)))
    first, windows = at[new], np.diff(np.append(new, len(at)))
    ends = string_hashes(data, length)
    whole = W.mix(ends[first] + np.uint64(W._BASE) * ends[first + windows - 1] + windows.astype(np.uint64))
    return first, windows, hashes[place[new]], np.searchsorted(offsets, first, side="right") - 1, whole


def _shared_anchors(docs: DataFrame, length: int) -> Broadcast:
    """Two bitmaps: anchors that more than one document holds, and those of them with different surroundings."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text in W.pieces(batch, batch.column(2), PIECE):
                _, _, hashes, doc, whole = anchors(*W.text_bytes(text), length)
                if not len(hashes):
                    continue
                hashes, whole = hashes >> np.uint64(2), (whole >> np.uint64(32)).astype(np.uint32)
                order = np.lexsort((whole, hashes))
                hashes, whole, doc = hashes[order], whole[order], doc[order]
                new = _begins(hashes)
                group = np.flatnonzero(new)
                several = np.minimum.reduceat(doc, group) != np.maximum.reduceat(doc, group)
                # The two lowest bits: the anchor's first row of this piece; held by several documents of it.
                hashes = hashes << np.uint64(2) | new.astype(np.uint64) << np.uint64(1) | several[np.cumsum(new) - 1]
                own = new | _begins(whole)
                hashes, whole = hashes[own], whole[own]
                number = hashes >> np.uint64(64 - SLICE_BITS)
                cuts = np.append(np.flatnonzero(_begins(number)), len(number))
                column = lambda x: pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
                    None, pa.py_buffer((cuts * x.itemsize).astype(np.int32)), pa.py_buffer(x)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number[cuts[:-1]].astype(np.int64)), column(hashes), column(whole)], ["slice", "hashes", "wholes"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = defaultdict(list)
        for batch in batches:
            for number, *values in zip(*(c.to_pylist() for c in batch.columns)):
                slices[number].append(values)
        for number, parts in slices.items():
            hashes, whole = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*parts), (np.uint64, np.uint32)))
            order = np.lexsort((whole, hashes >> np.uint64(2)))
            hashes, whole = hashes[order], whole[order]
            new = _begins(hashes >> np.uint64(2))
            group = np.flatnonzero(new)
            holders = np.add.reduceat((hashes >> np.uint64(1) & np.uint64(1)) + np.uint64(2) * (hashes & np.uint64(1)), group)
            kinds = np.add.reduceat((new | _begins(whole)).astype(np.int64), group)
            size = 1 << (SLOT_BITS - SLICE_BITS)
            slot = (hashes[group] >> np.uint64(64 - SLOT_BITS)).astype(np.int64) % size
            bits = np.zeros((2, size), bool)
            bits[0, slot[holders > 1]] = True
            bits[1, slot[(holders > 1) & (kinds > 1)]] = True
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.packbits(bits).tobytes()])], ["slice", "bits"])

    rows = docs.mapInArrow(found, "slice bigint, hashes binary, wholes binary").repartition("slice")
    bitmaps = np.zeros((2, 1 << SLICE_BITS, (1 << (SLOT_BITS - SLICE_BITS)) // 8), np.uint8)
    marked = stored(rows.mapInArrow(mark, "slice bigint, bits binary"), "shared-anchors")
    for number, bits in marked.toLocalIterator():                  # 64 MB at most
        bitmaps[:, number] = np.frombuffer(bits, np.uint8).reshape(2, -1)
    return docs.sparkSession.sparkContext.broadcast(bitmaps.reshape(2, -1))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`id`, `key` and `spans` (byte ranges, possibly overlapping) of what earlier documents hold."""
    bitmaps = _shared_anchors(docs, length)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(2), PIECE):
                data, offsets = W.text_bytes(text)
                runs = anchors(data, offsets, length)
                slot = (runs[2] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                shared, differ = (x[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 for x in bitmaps.value)
                own = np.flatnonzero(shared)
                if not len(own):
                    continue
                first, windows, hashes, doc, whole = (x[own] for x in runs)
                ids = piece.column(0).to_numpy()[doc]
                settled = ids > _least(whole, ids)
                # Settled neighbours become one row; the others keep a row each.
                follows = settled[1:] & settled[:-1] & (doc[1:] == doc[:-1]) & (first[1:] == first[:-1] + windows[:-1])
                head = np.flatnonzero(np.append(True, ~follows))
                windows = np.add.reduceat(windows, head)
                first, hashes, doc, ids, settled = (x[head] for x in (first, hashes, doc, ids, settled))
                sizes = np.where(settled | (differ[own][head] == 0), 0, windows + length - 1)
                values = pa.Array.from_buffers(pa.binary(), len(first), [
                    None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.py_buffer(data[W.ranges(first, sizes)])])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(settled, ids, hashes.view(np.int64))), pa.array(ids), piece.column(1).take(pa.array(doc)),
                    pa.array(first - offsets[doc], pa.int32()), pa.array(windows, pa.int32()), pa.array(settled), values],
                    ["part", "id", "key", "start", "windows", "settled", "bytes"])

    def compare(ids: np.ndarray, windows: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that an earlier document holds: row, first window in it, number of windows."""
        stops = np.cumsum(windows)
        row = np.repeat(np.arange(len(ids)), windows)
        begins = np.cumsum(windows + length - 1) - (windows + length - 1)
        hit = ids[row] > _least(string_hashes(data, length)[W.ranges(begins, windows)], ids[row])
        edge = np.zeros(len(row) + 1, bool)                        # runs end with their row
        edge[stops] = edge[0] = True
        padded = np.concatenate([[False], hit, [False]])
        starts = np.flatnonzero(hit & (~padded[:-2] | edge[:-1]))
        ends = np.flatnonzero(hit & (~padded[2:] | edge[1:])) + 1
        return row[starts], starts - (stops - windows)[row[starts]], ends - starts

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not sum(map(len, parts)):
            return
        rows = pa.Table.from_batches(parts)
        part, ids, start, windows, settled = (rows[c].to_numpy() for c in ("part", "id", "start", "windows", "settled"))
        sizes = pa.compute.binary_length(rows["bytes"]).to_numpy()
        same = np.flatnonzero(~settled & (sizes == 0))
        same = same[ids[same] > _least(part[same], ids[same])]
        whole = np.append(np.flatnonzero(settled), same)
        out = [(whole, np.zeros(len(whole), np.int64), windows[whole])]
        order = np.flatnonzero(sizes)
        order = order[np.argsort(part[order], kind="stable")]
        groups = np.searchsorted(part[order], part[order], side="right")
        at = 0
        while at < len(order):                                     # whole anchors, about 100,000 rows at a time
            to = int(groups[min(at + 100_000, len(order)) - 1])
            own = order[at:to]
            at = to
            data = np.frombuffer(b"".join(rows["bytes"].take(pa.array(own)).to_pylist()), np.uint8)
            row, shift, count = compare(ids[own], windows[own], data)
            out.append((own[row], shift, count))
        which, shift, count = (np.concatenate(x) for x in zip(*out))
        begin = start[which] + shift
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[which]), rows["key"].take(pa.array(which)).combine_chunks(), pa.array(begin, pa.int32()),
            pa.array(begin + count + length - 1, pa.int32())], ["id", "key", "start", "stop"])

    rows = docs.mapInArrow(deal, ROWS).repartition("part")
    spans = stored(rows.mapInArrow(settle, "id bigint, key bigint, start int, stop int"), "repeated-spans")
    return spans.groupBy("id", "key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """`id`, `n_bytes`, `removed` (disjoint byte ranges), and `kept`, the remaining bytes, with their `sha256`."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    spans = repeated_spans(rows.where("id is not null"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(1)):
                data, offsets = W.text_bytes(text)
                spans = piece.column(2)
                doc = np.repeat(np.arange(len(piece)), np.diff(spans.offsets.to_numpy()))
                depth = np.zeros(len(data) + len(piece) + 1, np.int32)          # a gap after each document
                shift = offsets[:-1] + np.arange(len(piece))
                np.add.at(depth, shift[doc] + spans.flatten().field("start").to_numpy(), 1)
                np.add.at(depth, shift[doc] + spans.flatten().field("stop").to_numpy(), -1)
                gone = np.concatenate([[False], np.cumsum(depth) > 0])
                starts, stops = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(~gone[1:] & gone[:-1])
                owner = np.searchsorted(shift, starts, side="right") - 1
                keep = np.ones(len(data), bool)
                keep[W.ranges(starts - owner, stops - starts)] = False
                left = np.concatenate([[0], np.cumsum(keep)])[offsets]
                kept = data[keep].tobytes()
                cuts = left.tolist()
                removed = pa.StructArray.from_arrays([pa.array(starts - shift[owner]), pa.array(stops - shift[owner])], ["start", "stop"])
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array(np.diff(offsets)), W.lists(removed, np.bincount(owner, minlength=len(piece))),
                    pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(kept)]),
                    pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])])],
                    ["id", "n_bytes", "removed", "kept", "sha256"])

    pairs = "array<struct<start:bigint,stop:bigint>>"
    joined = rows.join(spans, ["id", "key"], "left").select("id", "text", F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"))
    return joined.mapInArrow(cut, f"id bigint, n_bytes bigint, removed {pairs}, kept binary, sha256 string")
