"""Score texts with a hierarchical Pitman-Yor language model.

The model is a hierarchy of restaurants.  Each document is a restaurant of its own,
in which the words read so far are seated; its new tables draw from the restaurant of
the word before.  Those restaurants share a parent, the word restaurant of the corpus,
whose customers are their tables.  Its own new tables order their word from a speller,
which draws bytes from restaurants for the bytes before.  A restaurant for a longer
context sends its new tables to the one for the context without its first byte.

- Seating: the number of tables of each dish is sampled by Gibbs sweeps over the
  restaurants.  Independent chains run as Spark tasks.
- Prediction: the average of the chains' predictive probabilities.

Texts are kept in pieces of a few MB.  A piece sends each of its distinct words and word
pairs once to be counted over the whole corpus, and gets the counts back; no vocabulary
is broadcast.  Pairs travel packed, in `BUCKETS` ranges of their hashes.  The speller's table is: it holds one row for each string of `CONTEXT` + 1
bytes inside words, a number that the alphabets bound.

Defined results: null and empty texts are one end token; documents that are not for
training, or for which that is null, are only scored; repeated rows are scored and
counted each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W
from shelfstream.storage import stored

CONTEXT = 4
DISCOUNT, STRENGTH = 0.6, 1.0
TEXT_DISCOUNT, TEXT_STRENGTH = 0.5, 50.0    # of the restaurant of one document
CHAINS, SWEEPS = 2, 4
SHARE = 64                  # of so many words, one is used to estimate their number
PIECE = 8 << 20
BUCKETS = 1024              # a power of two
STOP = 0x20                 # ends a word in the speller; no word holds it
END = np.uint64(0x9D8A7F3C5B1E2467)     # stands for the end of a text among word hashes


def sample_tables(customers: np.ndarray, open_rate: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sat down one by one.

    With k customers at t tables, the next one opens a table with probability
    rate / (k - discount * t + rate).  Customers 2^j to 2^(j+1) are drawn at once.
    """
    tables = (customers > 0).astype(np.int64)
    seated = 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        n = np.minimum(customers[active], 2 * seated) - seated
        rate = open_rate[active]
        tables[active] += rng.binomial(n, np.clip(rate / (seated - DISCOUNT * tables[active] + rate), 0, 1))
        tables[active] = np.minimum(tables[active], customers[active])
        seated *= 2
        active = active[customers[active] > seated]
    return tables


@dataclass
class Speller:
    """For each context length: the known strings, their last byte's probability, and the share left to shorter contexts."""

    keys: list[np.ndarray]
    chance: list[np.ndarray]        # one row for each chain
    contexts: list[np.ndarray]
    left: list[np.ndarray]

    def log_chance(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability, averaged over the chains; words are byte ranges."""
        sizes = ends - starts + 1
        symbols = np.full(int(sizes.sum()), STOP, np.int64)
        last = np.cumsum(sizes) - 1
        inside = np.ones(len(symbols), bool)
        inside[last] = False
        symbols[inside] = data[W.ranges(starts, ends - starts)]
        keys = spelled(symbols, last - sizes + 1, sizes)
        result = np.zeros((len(self.chance[0]), len(symbols)))
        weight, open_ = np.ones_like(result), np.arange(len(symbols))
        for k in range(CONTEXT, -1, -1):
            own = keys[open_] & ((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(self.keys[k], own), max(len(self.keys[k]) - 1, 0))
            known = self.keys[k][at] == own if len(self.keys[k]) else np.zeros(len(own), bool)
            result[:, open_[known]] = weight[:, open_[known]] * self.chance[k][:, at[known]]
            open_, own = open_[~known], own[~known] >> 8
            if len(self.contexts[k]) and len(open_):
                at = np.minimum(np.searchsorted(self.contexts[k], own), len(self.contexts[k]) - 1)
                seen = self.contexts[k][at] == own
                weight[:, open_[seen]] *= self.left[k][:, at[seen]]
        result[:, open_] = weight[:, open_] / 256
        total = np.add.reduceat(np.log(result), last - sizes + 1, axis=1) if len(sizes) else np.zeros((len(result), 0))
        return np.logaddexp.reduce(total, axis=0) - np.log(len(total))


def spelled(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each byte with the `CONTEXT` bytes before it in its word, in one integer."""
    keys, place = symbols.copy(), np.arange(len(symbols)) - np.repeat(starts, sizes)
    for k in range(1, CONTEXT + 1):
        before = np.zeros(len(symbols), np.int64)
        before[k:] = symbols[:-k]
        keys |= np.where(place >= k, before, 0) << 8 * k
    return keys


def sample_speller(strings: np.ndarray, counts: np.ndarray, seed: int) -> Speller:
    """One chain of Gibbs sweeps over the seating of all byte restaurants."""
    rng = np.random.default_rng(seed)
    keys = [np.unique(strings & ((1 << 8 * (k + 1)) - 1)) for k in range(CONTEXT + 1)]
    parent = [np.zeros(len(keys[0]), np.int64)] + [np.searchsorted(keys[k - 1], keys[k] & ((1 << 8 * k) - 1)) for k in range(1, CONTEXT + 1)]
    contexts, room = zip(*(np.unique(x >> 8, return_inverse=True) for x in keys))
    chance = [np.full(len(x), 1 / 256) for x in keys]
    tables = [np.ones(len(x), np.int64) for x in keys]
    left = [np.zeros(0)] * (CONTEXT + 1)
    deepest = np.zeros(len(keys[-1]), np.int64)
    np.add.at(deepest, np.searchsorted(keys[-1], strings), counts)
    for _ in range(SWEEPS):
        customers = deepest
        seated = [deepest] * (CONTEXT + 1)
        for k in range(CONTEXT, -1, -1):
            seated[k] = customers
            above = chance[k - 1][parent[k]] if k else np.full(len(keys[0]), 1 / 256)
            open_tables = np.bincount(room[k], tables[k])
            tables[k] = sample_tables(customers, (STRENGTH + DISCOUNT * open_tables)[room[k]] * above, rng)
            customers = np.bincount(parent[k], tables[k]).astype(np.int64)
        for k in range(CONTEXT + 1):
            above = chance[k - 1][parent[k]] if k else np.full(len(keys[0]), 1 / 256)
            total = STRENGTH + np.bincount(room[k], seated[k])
            left[k] = (STRENGTH + DISCOUNT * np.bincount(room[k], tables[k])) / total
            chance[k] = (seated[k] - DISCOUNT * tables[k]) / total[room[k]] + left[k][room[k]] * above
    return Speller(keys, [x[None] for x in chance], list(contexts), [x[None] for x in left])


def _piece_words(texts: pa.Array):
    """Word hashes of all texts with an end token each, the text of each token, and distinct words with a place of each."""
    data, offsets = W.text_bytes(texts)
    data = W.LOWER[data]
    starts, ends = W.spans(data, offsets, W.BLANK_SEPARATED)
    first = np.searchsorted(starts, offsets)
    hashes = np.append(W.span_hashes(data, starts, ends), np.full(len(texts), END))
    doc = np.append(np.repeat(np.arange(len(texts)), np.diff(first)), np.arange(len(texts)))
    words, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    starts, ends = np.append(starts, np.zeros(len(texts), np.int64)), np.append(ends, np.zeros(len(texts), np.int64))
    return data, doc, words, which, starts[one], ends[one]


@dataclass
class Pairs:
    """Distinct pairs of neighbouring words in a piece, in the order of their hashes."""

    keys: np.ndarray
    before: np.ndarray          # places of both words among the distinct words
    word: np.ndarray
    which: np.ndarray           # the pair of each token

    def bounds(self) -> np.ndarray:
        """Where each bucket begins, and the end."""
        steps = np.arange(1, BUCKETS, dtype=np.uint64) * np.uint64(2**64 // BUCKETS)
        return np.concatenate([[0], np.searchsorted(self.keys, steps), [len(self.keys)]])


def word_pairs(doc: np.ndarray, words: np.ndarray, which: np.ndarray) -> Pairs:
    """Each token with the one before it; the first token of a text follows an end."""
    order = np.argsort(doc, kind="stable")                  # end tokens come last
    before = np.empty(len(doc), np.int64)
    before[order[1:]] = which[order[:-1]]                   # the token before a text is the end of another
    before[order[:1]] = np.searchsorted(words, END)
    keys, one, pair = np.unique(W.mix(W.mix(words[before]) + words[which]), return_index=True, return_inverse=True)
    return Pairs(keys, before[one], which[one], pair)


def read_in_order(doc: np.ndarray, which: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """log10 probability of each token given the tokens before it in its document.

    `chance` is that of each token in the corpus; every word has one table in a document.
    """
    order = np.argsort(doc, kind="stable")                  # end tokens come last
    doc, which = doc[order], which[order]
    begin = np.searchsorted(doc, doc)
    before = np.arange(len(doc)) - begin
    by = np.lexsort((which, doc))
    new = np.append(True, (which[by][1:] != which[by][:-1]) | (doc[by][1:] != doc[by][:-1]))[:len(by)]
    seen = np.empty(len(doc), np.int64)
    seen[by] = np.arange(len(by)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    tables = np.cumsum(seen == 0) - (seen == 0)
    tables -= tables[begin]
    out = np.empty(len(doc))
    out[order] = np.log10((np.maximum(seen - TEXT_DISCOUNT, 0) + (TEXT_STRENGTH + TEXT_DISCOUNT * tables) * chance[order]) / (TEXT_STRENGTH + before))
    return out


def _packed(texts: pa.Array) -> bytes:
    """Texts as one compressed value, which later shuffles carry as it is."""
    batch, sink = pa.RecordBatch.from_arrays([texts], ["text"]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(value: pa.BinaryScalar) -> pa.Array:
    with pa.ipc.open_stream(value.as_buffer()) as reader:
        return reader.read_next_batch().column(0)


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as one compressed value: the first bytes of all, then the second ones, and so on."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _numbers(values: list[bytes], sizes: list[int], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(pa.decompress(x, n * width, "zstd", asbytes=True), np.uint8).reshape(width, n).T for x, n in zip(values, sizes)]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _pieces(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(2), PIECE):
                columns = [W.lists(pa.concat_arrays([piece.column(k)]), np.array([len(piece)])) for k in range(2)]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *columns, pa.array([_packed(text)])], ["piece", "ids", "train", "texts"])
                number += 1

    return docs.mapInArrow(run, "piece bigint, ids array<bigint>, train array<boolean>, texts binary")


def _fit_speller(pieces: DataFrame) -> tuple[Speller, int]:
    """Count the strings inside the training words, then sample the seating in one task for each chain.

    Also returns about how many distinct training words there are, from those with a small hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data, _, words, _, starts, ends = _piece_words(_unpacked(batch.column(1)[row]).filter(batch.column(0)[row].values))
                small = words[words < np.uint64(2**64 // SHARE)]
                sizes = ends - starts + 1
                last = np.cumsum(sizes) - 1
                symbols = np.full(int(sizes.sum()), STOP, np.int64)
                inside = np.ones(len(symbols), bool)
                inside[last] = False
                symbols[inside] = data[W.ranges(starts, ends - starts)]
                strings, counts = np.unique(spelled(symbols, last - sizes + 1, sizes), return_counts=True)
                strings = np.append(strings, -1 - small.astype(np.int64))       # words are negative
                yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(np.append(counts, np.ones(len(small), np.int64)))], ["string", "n"])

    spark = pieces.sparkSession
    counted = pieces.select("train", "texts").mapInArrow(count, "string bigint, n bigint").groupBy("string").agg(F.sum("n").alias("n"))
    counted = stored(counted, "spelling-counts")
    n_words = counted.where("string < 0").count() * SHARE
    rows = counted.where("string >= 0").toPandas()
    strings, counts = rows["string"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    order = np.argsort(strings)
    sent = spark.sparkContext.broadcast((strings[order], counts[order]))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                chain = sample_speller(*sent.value, seed)
                for k in range(CONTEXT + 1):
                    yield pa.RecordBatch.from_arrays([pa.array([seed]), pa.array([k]), pa.array([chain.chance[k].tobytes()]), pa.array([chain.left[k].tobytes()])],
                                                     ["seed", "level", "chance", "left"])

    chains = spark.range(0, CHAINS, 1, CHAINS).mapInArrow(sample, "seed bigint, level bigint, chance binary, left binary").orderBy("level", "seed").collect()
    keys = [np.unique(strings & ((1 << 8 * (k + 1)) - 1)) for k in range(CONTEXT + 1)]
    values = lambda c: [np.stack([np.frombuffer(r[c]) for r in chains if r.level == k]) for k in range(CONTEXT + 1)]
    return Speller(keys, values("chance"), [np.unique(x >> 8) for x in keys], values("left")), n_words


def _seat_pairs(pieces: DataFrame) -> DataFrame:
    """Seat the word pairs of the training texts: for each piece and bucket the customers and tables of its pairs.

    Tables are summed over the chains.  `first` marks one piece for each pair, so that sums count it once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                _, doc, words, which, _, _ = _piece_words(_unpacked(batch.column(2)[row]))
                train = batch.column(1)[row].values.to_numpy(zero_copy_only=False).astype(bool)[doc]
                pairs = word_pairs(doc, words, which)
                n = np.bincount(pairs.which, train, len(pairs.keys)).astype(np.int32)
                # The piece stands for the corpus in the chance that a customer opens a table.
                share = np.bincount(which, train, len(words)) / max(np.count_nonzero(train), 1)
                opened = np.bincount(pairs.before, n > 0, len(words))
                rate = ((STRENGTH + DISCOUNT * opened[pairs.before]) * share[pairs.word]).astype(np.float16)
                bounds = pairs.bounds()
                full = np.flatnonzero(np.diff(bounds))
                cut = lambda x: pa.array([_squeezed(x[a:b]) for a, b in zip(bounds[full].tolist(), bounds[full + 1].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array(full.astype(np.int32)), pa.array(np.full(len(full), batch.column(0)[row].as_py())), pa.array(np.diff(bounds)[full].astype(np.int32)),
                    cut(np.diff(pairs.keys, prepend=np.uint64(0))), cut(n), cut(rate), pa.array(pairs.keys[bounds[full]].view(np.int64))],
                    ["bucket", "piece", "size", "steps", "n", "rate", "begin"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, own in groupby(rows(batches), lambda r: r[0]):
            _, piece, sizes, steps, n, rate, begin = zip(*own)
            ends = np.cumsum(sizes)
            keys = _numbers(steps, sizes, np.uint64)
            for a, b, key in zip((ends - sizes).tolist(), ends.tolist(), np.array(begin).view(np.uint64)):
                keys[a] = key
                np.cumsum(keys[a:b], out=keys[a:b])
            keys, one, which = np.unique(keys, return_index=True, return_inverse=True)
            n = _numbers(n, sizes, np.int32)
            customers = np.bincount(which, n).astype(np.int64)
            rate = np.bincount(which, n * _numbers(rate, sizes, np.float16).astype(np.float64)) / np.maximum(customers, 1)
            rng = np.random.default_rng(bucket)
            tables = sum(sample_tables(customers, rate, rng) for _ in range(CHAINS))
            first = np.zeros(len(which), np.uint8)
            first[one] = 1
            cut = lambda x: pa.array([_squeezed(x[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(piece), pa.array(np.full(len(piece), bucket, np.int32)), pa.array(sizes, pa.int32()),
                cut(customers[which].astype(np.int32)), cut(tables[which].astype(np.int32)), cut(first)],
                ["piece", "bucket", "size", "customers", "tables", "first"])

    sent = pieces.select("piece", "train", "texts").mapInArrow(
        send, "bucket int, piece bigint, size int, steps binary, n binary, rate binary, begin bigint")
    return stored(sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        seat, "piece bigint, bucket int, size int, customers binary, tables binary, first binary"), "pair-counts", compression="zstd")


def _pairs_seated(answers: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Customers and average tables of a piece's pairs, and which of them it counts."""
    answers = answers.take(pa.array(np.argsort(answers.field("bucket").to_numpy())))
    sizes = answers.field("size").to_pylist()
    customers, tables, first = (_numbers(answers.field(c).to_pylist(), sizes, kind)
                                for c, kind in (("customers", np.int32), ("tables", np.int32), ("first", np.uint8)))
    return customers, tables / CHAINS, first


def score_texts(docs: DataFrame, train: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: `id`, its `n_tokens`, `n_known` among the training words, `train_tokens`,
    and log10 probabilities of its text by smoothed word frequencies (`base_score`) and by the model (`score`)."""
    spark = docs.sparkSession
    pieces = stored(_pieces(docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                                        F.col(text_col).alias("text"))), "text-pieces", compression="zstd")
    fitted, n_words = _fit_speller(pieces)
    speller = spark.sparkContext.broadcast(fitted)
    pair_counts = _seat_pairs(pieces).groupBy("piece").agg(F.collect_list(F.struct("bucket", "size", "customers", "tables", "first")).alias("pairs"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data, doc, found, which, starts, ends = _piece_words(_unpacked(batch.column(2)[row]))
                train = batch.column(1)[row].values.to_numpy(zero_copy_only=False).astype(bool)
                pairs, (_, tables, first) = word_pairs(doc, found, which), _pairs_seated(batch.column(3)[row].values)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.view(np.int64)), pa.array(np.full(len(found), batch.column(0)[row].as_py())),
                    pa.array(np.bincount(which, train[doc], len(found)).astype(np.int32)),
                    pa.array(np.bincount(pairs.word, tables * first, len(found)).astype(np.float32)),
                    pa.array(np.bincount(pairs.before, tables * first, len(found)).astype(np.float32)),
                    pa.array(speller.value.log_chance(data, starts, ends).astype(np.float32)),
                    pa.array(np.arange(len(found), dtype=np.int32))], ["word", "piece", "n", "ordered", "opened", "spelled", "place"])

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches]
        if not parts:
            return
        word, piece, n, ordered, opened, chance, place = (np.concatenate(x) for x in zip(*parts))
        found, one, which = np.unique(word, return_index=True, return_inverse=True)
        counts, after = np.bincount(which, n).astype(np.int64), np.bincount(which, opened)
        customers = np.rint(np.bincount(which, ordered)).astype(np.int64)       # tables of the words before
        tables, rng = np.zeros(len(found)), np.random.default_rng(abs(int(found[0])))
        rate = STRENGTH + DISCOUNT * n_words                # nearly all words have one table
        for _ in range(CHAINS):
            tables += sample_tables(customers, rate * np.exp(chance[one].astype(np.float64)), rng) / CHAINS
        order = np.lexsort((place, piece))
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(piece[order]) != 0)), len(order))
        local = np.zeros(len(order), bool)
        local[one] = True                                   # a word's tables count once in the total
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[a:b]
            w = which[own]
            total = lambda x: pa.array([float(x[w][local[own]].sum())])
            yield pa.RecordBatch.from_arrays([
                pa.array(piece[own[:1]]), pa.array([np.diff(place[own], prepend=0).astype(np.int32).tobytes()]), pa.array([counts[w].tobytes()]),
                pa.array([np.maximum(customers - DISCOUNT * tables, 0)[w].astype(np.float32).tobytes()]), pa.array([after[w].astype(np.float32).tobytes()]),
                pa.array([chance[own].tobytes()]), total(counts), total(counts > 0), total(customers), total(tables)],
                ["piece", "places", "counts", "seated", "after", "spelled", "n", "known", "ordered", "opened"])

    found = stored(pieces.join(pair_counts, "piece").select("piece", "train", "texts", "pairs")
                   .mapInArrow(words, "word bigint, piece bigint, n int, ordered float, opened float, spelled float, place int")
                   .repartition("word").mapInArrow(seat, "piece bigint, places binary, counts binary, seated binary, after binary, spelled binary, "
                                                         "n double, known double, ordered double, opened double"), "word-counts", compression="zstd")
    n, v, m, t = (float(x or 0) for x in found.agg(*(F.sum(c) for c in ("n", "known", "ordered", "opened"))).first())
    parts = found.groupBy("piece").agg(F.collect_list(F.struct("places", "counts", "seated", "after", "spelled")).alias("parts"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                texts, known = _unpacked(batch.column(1)[row]), batch.column(2)[row].values
                _, doc, words, which, _, _ = _piece_words(texts)
                joined = lambda c, kind: np.frombuffer(b"".join(known.field(c).to_pylist()), kind)
                places = [np.cumsum(np.frombuffer(x, np.int32)) for x in known.field("places").to_pylist()]     # kept as steps
                order = np.argsort(np.concatenate(places))
                count, seated, after, chance = (joined(c, kind)[order].astype(np.float64) for c, kind in (
                    ("counts", np.int64), ("seated", np.float32), ("after", np.float32), ("spelled", np.float32)))
                base = np.log10((count + 0.5) / (n + 0.5 * (v + 1)))
                word = (seated + (STRENGTH + DISCOUNT * t) * np.exp(chance)) / (STRENGTH + m)
                pairs, (customers, tables, _) = word_pairs(doc, words, which), _pairs_seated(batch.column(3)[row].values)
                # As many tokens follow a word as it has places in the training texts.
                model = ((np.maximum(customers - DISCOUNT * tables, 0) + (STRENGTH + DISCOUNT * after[pairs.before]) * word[pairs.word])
                         / (STRENGTH + count[pairs.before]))
                model = np.bincount(doc, read_in_order(doc, which, model[pairs.which]), len(texts))
                total = lambda x: np.bincount(doc, x[which], len(texts))
                whole = lambda x: pa.array(x.astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[row].values, whole(np.bincount(doc, minlength=len(texts))), whole(total(count > 0)),
                    whole(np.full(len(texts), n)), pa.array(total(base)), pa.array(model)],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return pieces.join(parts, "piece").join(pair_counts, "piece").select("ids", "texts", "parts", "pairs").mapInArrow(
        score, "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
