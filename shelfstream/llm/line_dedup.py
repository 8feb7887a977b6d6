"""Remove runs of lines that an earlier document already holds.

A line ends at a line break, or after a full stop, question or exclamation mark
and a blank, so a passage inside a paragraph is a run of lines too.  Lines of more
than `LONG_LINE` words are cut further, before words whose first bytes hash lower
than those of their neighbours, so equal text is cut at equal places.  Scripts
without blanks are cut between characters; two of these count as a word.

Every run of lines that has `LEAST_WORDS` words or more and occurs in an earlier
document is removed; the first document keeps it.  Such a run is the union of its
shortest parts with that many words, those that begin at one of its lines and those
that end at one.  So only these are hashed, and each is looked up on its own: what
else the documents hold does not matter.

Defined results: null and empty texts stay as they are; a document whose lines all
go has an empty text; documents without an id stay whole and are no source; rows
with the same id do not take lines from each other and lose the runs of any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W
from shelfstream.storage import stored

LEAST_WORDS = 20
LONG_LINE = 20
NEIGHBOURS = 4              # words on both sides that a cut is chosen among
MOST_SENT_IDS = 1 << 22     # up to 32 MB of ids are sent to the tasks; more are joined by a shuffle
STOPS = np.isin(np.arange(256), list(b".!?"))
RUNS = "array<struct<start:int,stop:int,source:bigint>>"


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of all lines of all texts, each running up to the next, and their half words."""
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == ord("\n")
    stopped = (data[1:] == ord(" ")) & STOPS[data[:-1]]
    stopped[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False      # stop and blank of two texts
    begins[2:] |= stopped
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])

    size = np.zeros(len(data), np.int8)
    size[W.spans(data, offsets, W.BLANK_SEPARATED)[0]] = 2
    size[W.unspaced(data)] = 1
    words = np.flatnonzero(size)
    edges = np.append(starts, len(data))
    counts = np.diff(np.searchsorted(words, edges))
    line = np.repeat(np.arange(len(starts)), counts)
    long = counts[line] > LONG_LINE
    at, line = words[long], line[long]
    if len(at):
        # The bytes of a word up to the eighth, without those behind its line.
        ends = edges[line + 1]
        ends = ends - ((data[ends - 1] == ord("\n")) | (data[ends - 1] == ord(" ")))
        bytes_ = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))[at]
        value = W.mix(bytes_ & (np.uint64(2**64 - 1) >> (8 * (8 - np.minimum(ends - at, 8))).astype(np.uint64)))
        least = np.append(False, line[1:] == line[:-1])
        for k in range(1, NEIGHBOURS + 1):
            same = line[k:] == line[:-k]
            least[k:] &= ~same | (value[k:] <= value[:-k])
            least[:-k] &= ~same | (value[:-k] <= value[k:])
        begins[at[least]] = True
        starts = np.flatnonzero(begins[:-1])
    total = np.append(0, np.cumsum(size[words], dtype=np.int64))
    return starts, np.diff(total[np.searchsorted(words, np.append(starts, len(data)))])


def _lines(docs: DataFrame) -> DataFrame:
    """Hashes and half words of each document's lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(1)):
                data, offsets = W.text_bytes(text)
                starts, size = split_lines(data, offsets)
                ends = np.append(starts[1:], len(data))
                last = data[ends - 1] if len(ends) else data
                hashes = W.span_hashes(data, starts, ends - ((last == ord("\n")) | (last == ord(" "))))
                counts = np.diff(np.searchsorted(starts, offsets))
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), W.lists(pa.array(hashes.view(np.int64)), counts), W.lists(pa.array(size, pa.int32()), counts)],
                    ["id", "lines", "size"])

    return docs.where("id is not null").mapInArrow(run, "id bigint, lines array<bigint>, size array<int>")


def shortest_runs(size: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the shortest runs of lines of at least this size from each line on and up to each line.

    `first` holds the first line of each document and the number of all lines.
    """
    total = np.append(0, np.cumsum(size, dtype=np.int64))
    counts = np.diff(first)
    line = np.arange(len(size))
    stops = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    onward = stops <= np.repeat(first[1:], counts)
    upto = starts >= np.repeat(first[:-1], counts)
    upto &= stops[np.maximum(starts, 0)] != line + 1           # not a run that is there already
    return np.concatenate([line[onward], starts[upto]]), np.concatenate([stops[onward], line[upto] + 1])


def _hashed_runs(lines: DataFrame) -> DataFrame:
    """Hash, document and `place` of each run to look up: the first line in the upper half, the line after in the lower."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column(1).offsets.to_numpy().astype(np.int64)
            first = first - first[0]
            starts, stops = shortest_runs(batch.column(2).flatten().to_numpy(), first, 2 * LEAST_WORDS)
            hashes = W.run_hashes(batch.column(1).flatten().to_numpy().view(np.uint64), starts, stops)
            doc = np.searchsorted(first, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(doc)),
                pa.array((starts - first[doc] << 32) + stops - first[doc])], ["hash", "id", "place"])

    return lines.mapInArrow(run, "hash bigint, id bigint, place bigint")


def merged(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs (start, stop, source) in order, with those of one source joined where they meet."""
    out: list[tuple[int, int, int]] = []
    for source, start, stop in sorted((s, a, b) for a, b, s in runs):
        if out and out[-1][2] == source and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop), source)
        else:
            out.append((start, stop, source))
    return sorted(out)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """`id` and `runs`: the line ranges of each document that an earlier one holds, with the first one's id."""
    hashed = _hashed_runs(stored(_lines(docs), "lines", compression="zstd"))
    first = hashed.groupBy("hash").agg(F.min("id").alias("source"), F.max("id").alias("last")).where("source < last")
    first = stored(first.select("hash", "source"), "first-holders")        # a table of its own, so that the join can split a common hash
    found = hashed.join(first, "hash").where("id > source")
    found = found.groupBy("id").agg(F.collect_list(F.struct(F.shiftright("place", 32).cast("int").alias("start"), (F.col("place") % (1 << 32)).cast("int").alias("stop"), "source")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [merged(list(zip(*(row.values.field(k).to_pylist() for k in range(3))))) for row in batch.column(1)]
            parts = [pa.array([r[k] for x in runs for r in x], kind) for k, kind in enumerate((pa.int32(), pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), W.lists(pa.StructArray.from_arrays(parts, ["start", "stop", "source"]), np.array([len(x) for x in runs]))],
                ["id", "runs"])

    return found.mapInArrow(run, f"id bigint, runs {RUNS}")


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`row` (the document's columns), its remaining `text`, its number of `lines`, and the `runs` removed."""
    runs = stored(repeated_runs(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))), "repeated-runs")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.struct("*").alias("row"))
    none = F.array().cast(RUNS)
    if runs.count() <= MOST_SENT_IDS:           # only texts that change are shuffled
        ids = F.broadcast(runs.select("id"))
        joined = (rows.join(ids, "id", "left_semi").join(runs, "id").select("row", "runs")
                  .union(rows.join(ids, "id", "left_anti").select("row", none)))
    else:
        joined = rows.join(runs, "id", "left").select("row", F.coalesce("runs", none).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(0).field(text_col)):
                data, offsets = W.text_bytes(text)
                starts, _ = split_lines(data, offsets)
                first = np.searchsorted(starts, offsets)
                edges = np.append(starts, len(data))
                runs = piece.column(1)
                doc = np.repeat(np.arange(len(piece)), np.diff(runs.offsets.to_numpy()))
                gone = np.zeros(len(data) + 1, np.int32)
                np.add.at(gone, edges[first[doc] + runs.flatten().field("start").to_numpy()], 1)
                np.add.at(gone, edges[first[doc] + runs.flatten().field("stop").to_numpy()], -1)
                keep = np.cumsum(gone[:-1]) == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
                left = pa.Array.from_buffers(pa.string(), len(piece), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[keep])])
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.compute.if_else(text.is_valid(), left, None), pa.array(np.diff(first)), runs], ["row", "text", "lines", "runs"])

    return joined.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, text string, lines bigint, runs {RUNS}")
