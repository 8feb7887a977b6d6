"""Pack tokenized documents, in order, into training sequences with little padding.

Documents keep their order within a task, and a sequence is a window of their
joined ids.  Windows are cut where a document or a sentence ends.  The cuts
minimise padding plus a penalty for each cut inside a document, by dynamic
programming over the possible cuts: the best earlier cut is the minimum over a
sliding range of positions, kept in a monotone queue.  Nothing is shuffled.

A sequence is padded to the full size unless its length is a power of two.

Defined results: a null or empty text is a document of the end id alone;
repeated rows are packed each; a sentence longer than `LONG_SENTENCE` ids may
also be cut inside, at a higher penalty.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfstream.llm import text as W
from shelfstream.llm import tokens as T

SEQUENCE_IDS = 2048
END_ID = 1
SENTENCE_PENALTY = 4
INNER_PENALTY = 48
LONG_SENTENCE = 256
INNER_STEP = 64
SEQUENCE_ID_BITS = 36     # sequences of one task; the task's number stands above them


@lru_cache(maxsize=1)
def sentence_ends(tokenizer: Tokenizer) -> np.ndarray:
    """For each id of the vocabulary, whether a sentence or line ends with it."""
    size = tokenizer.get_vocab_size()
    out = np.zeros(size, bool)
    for i, word in enumerate(tokenizer.decode_batch([[i] for i in range(size)])):
        out[i] = word.endswith((".", "!", "?", "\n", "。", "！", "？"))
    return out


def possible_cuts(ids: np.ndarray, counts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, in order, and the penalty of each."""
    total = len(ids)
    penalty = np.full(total + 1, -1, np.int16)
    gaps = np.concatenate([[0], np.flatnonzero(ends[ids]) + 1, np.cumsum(counts)])
    gaps = np.unique(gaps)
    long_ = np.flatnonzero(np.diff(gaps) > LONG_SENTENCE)
    inner = W.ranges(np.zeros(len(long_)), (np.diff(gaps)[long_] - 1) // INNER_STEP) + 1
    inner = np.repeat(gaps[long_], (np.diff(gaps)[long_] - 1) // INNER_STEP) + inner * INNER_STEP
    powers = [1 << k for k in range(5, size.bit_length()) if 1 << k < size]
    last = np.array([total - a - b for a in powers for b in [0, *powers] if b < a], np.int64)
    penalty[np.concatenate([inner, last[last > 0]])] = INNER_PENALTY
    penalty[gaps] = SENTENCE_PENALTY
    penalty[np.cumsum(counts)] = 0
    penalty[0] = 0
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int) -> np.ndarray:
    """The cuts, a subset of `at` with its last position, of least padding plus penalties.

    cost(j) = penalty(j) + min over windows (i, j] of cost(i) + padding.  Padding is
    size - (at[j] - at[i]), so the minimum is over cost(i) + at[i] alone; windows of a
    power of two have none and are compared one by one.
    """
    exact: list[tuple[int, int]] = []
    power = size // 2
    while power >= 32:
        i = np.minimum(np.searchsorted(at, at - power), len(at) - 1)
        j = np.flatnonzero(at[i] == at - power)
        exact.extend(zip(j.tolist(), i[j].tolist()))
        power //= 2
    exact.sort()
    exact.append((len(at), 0))
    places, penalties = at.tolist(), penalty.tolist()
    cost, came = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(places[0], 0)])       # (cost + position, cut), both ascending
    k, (exact_j, exact_i) = 0, exact[0]
    for j in range(1, len(places)):
        p = places[j]
        while places[queue[0][1]] < p - size:
            queue.popleft()
        least, source = queue[0]
        least += size - p
        while exact_j == j:
            if cost[exact_i] < least:
                least, source = cost[exact_i], exact_i
            k += 1
            exact_j, exact_i = exact[k]
        least += penalties[j]
        cost[j], came[j] = least, source
        key = least + p
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came[j]
    return np.array(cuts[::-1], np.int64)


def pack(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
         end_id: int = END_ID, size: int = SEQUENCE_IDS) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    Returns `id_col`, `start` (the document's ids before the piece), `ids` (the piece's
    ids as little-endian unsigned 32-bit integers), `doc_tokens` (ids of the document,
    its end id included), `sequence_id` and `offset` (ids before the piece in its sequence).
    """
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sent = T.send_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = T.text_encoder(sent)
        ends = sentence_ends(encoder.tokenizer)
        sequence = TaskContext.get().partitionId() << SEQUENCE_ID_BITS
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(1)):
                ids, counts = T.with_end(*encoder.encode(text), end_id)
                cuts = best_cuts(*possible_cuts(ids, counts, ends, size), size)
                doc_ends = np.cumsum(counts)
                edges = np.union1d(cuts, doc_ends)
                begins = np.concatenate([[0], edges[:-1]])
                doc = np.searchsorted(doc_ends, begins, side="right")
                window = np.searchsorted(cuts, begins, side="right")
                values = pa.Array.from_buffers(pa.binary(), len(edges), [
                    None, pa.py_buffer(np.append(begins, edges[-1:]).astype(np.int32) * np.int32(4)),
                    pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([
                    piece.column(0).take(pa.array(doc)), pa.array(begins - (doc_ends - counts)[doc]), values,
                    pa.array(counts[doc]), pa.array(sequence + window),
                    pa.array(begins - np.concatenate([[0], cuts])[window])],
                    [id_col, "start", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += len(cuts)

    id_type = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_col}` {id_type}, start bigint, ids binary, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint")
