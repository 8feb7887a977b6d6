"""Link documents whose sets of word n-grams overlap by a given share.

The incidence matrix has a row for each document and a column for each n-gram.
Its product with its own transpose counts the n-grams that two documents share.
Only a part of it can matter:

- Equal sets are one row.
- Sets of n and m n-grams that link share at least s = ceil(share * (n + m) / (1 + share)).
  In any order that holds for all sets, the first they share then lies among the
  first n - s + 1 of one and m - s + 1 of the other.  Only these columns are
  multiplied.  A pair is discarded if its product, plus all n-grams that follow the
  last shared column, stays below s.
- N-grams found in many documents come last in the order, so their columns are
  seldom multiplied.  The order decides the work, not the result.
- Copies of one text with small changes are linked first, each to hubs that share
  some of its smallest hashes: the documents whose smallest hashes are the most
  shared, so the least changed.  Pairs already connected are not multiplied.

Columns are dealt to tasks by n-gram; counts of the same pair from several tasks
are added up.  Pairs that remain are compared exactly, on the whole texts.

Defined results: a null or empty text has an empty set and no links; a text of
fewer words is one n-gram; documents without an id are left out of the links;
rows with the same id count as one document that has all of their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W
from shelfstream.llm.components import components
from shelfstream.storage import stored

WORDS = 4
PERCENT = 85
HUB_HASHES = 6
COMMON_IN_PIECE = 2
COMMON_AT_LEAST = 8
MOST_COMMON = 1 << 20       # 8 MB of hashes at most are sent to the tasks
MOST_SENT_IDS = 1 << 22     # so are up to 32 MB of ids; more are joined by a shuffle


def ngram_sets(text: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending."""
    words = W.words_of(text, W.BLANK_SEPARATED)
    grams = W.window_hashes(words.hashes, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            own = np.sort(grams[a:b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            out.append(W.window_hashes(words.hashes[a:b], b - a)[:1] if b > a else np.zeros(0, np.uint64))
    return out


def needed(n: int, percent: int) -> int:
    """N-grams that a set of n shares with any set it links with."""
    return -(-percent * n // 100)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """A row for each document (`kind` 0) and for each n-gram common in a piece of the corpus (`kind` 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = W.mix(np.arange(1, HUB_HASHES + 1, dtype=np.uint64))
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(1)):
                sets = ngram_sets(text, size)
                n = np.array([len(s) for s in sets])
                prints = np.array([np.bitwise_xor.reduce(W.mix(s + np.uint64(1))) if len(s) else 0 for s in sets], np.uint64)
                least = [W.mix(np.array([np.min(s ^ seed) for seed in seeds]) + seeds) if len(s) else np.zeros(0, np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.zeros(len(n), np.int32)), piece.column(0), _signed(prints), pa.array(n, pa.int64()),
                    W.lists(_signed(np.concatenate(least)), np.array([len(x) for x in least]))], ["kind", "id", "hash", "n", "least"])
                grams, counts = np.unique(np.concatenate(sets), return_counts=True)
                grams, counts = grams[counts >= COMMON_IN_PIECE], counts[counts >= COMMON_IN_PIECE]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.ones(len(grams), np.int32)), pa.nulls(len(grams), pa.int64()), _signed(grams),
                    pa.array(counts, pa.int64()), pa.nulls(len(grams), pa.list_(pa.int64()))], ["kind", "id", "hash", "n", "least"])

    return docs.mapInArrow(run, "kind int, id bigint, hash bigint, n bigint, least array<bigint>")


def _linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough, compared on the whole texts."""
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "paired")
    few = ids.count() <= MOST_SENT_IDS
    texts = docs.join(F.broadcast(ids) if few else ids, "id", "left_semi")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _ in W.pieces(batch, batch.column(2)):
                sides = []
                for k in (2, 3):
                    column = piece.column(k).dictionary_encode()
                    sets = ngram_sets(column.dictionary, size)
                    sides.append([sets[i] for i in column.indices.to_pylist()])
                keep = []
                for x, y in zip(*sides):
                    if len(x) > len(y):
                        x, y = y, x
                    shared = 0
                    if len(x) and 100 * len(x) >= percent * len(y):
                        shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                    keep.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
                yield piece.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _first_columns(docs: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """Each document's n-grams that can be the first it shares: rare ones and common ones."""
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(sent.value)
        ordered = np.append(sent.value[order], np.uint64(2**64 - 1))
        rank = np.append(order, len(order))
        for batch in batches:
            for piece, text in W.pieces(batch, batch.column(1)):
                rare, frequent = [], []
                for s in ngram_sets(text, size):
                    at = np.searchsorted(ordered, s)
                    is_common = ordered[at] == s
                    first = len(s) - needed(len(s), percent) + 1
                    own = s[~is_common][:first]
                    rest = s[is_common][np.argsort(-rank[at[is_common]])][:first - len(own)]    # the least common first
                    rare.append(own)
                    frequent.append(rest)
                columns = [W.lists(_signed(np.concatenate(x)), np.array([len(y) for y in x])) for x in (rare, frequent)]
                yield pa.RecordBatch.from_arrays([piece.column(0), *columns], ["id", "rare", "frequent"])

    return docs.mapInArrow(run, "id bigint, rare array<bigint>, frequent array<bigint>")


def _most_common(counts: DataFrame) -> np.ndarray:
    """The n-grams to put last in the order, the most common first."""
    counts = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_AT_LEAST)
    counts = counts.orderBy(F.desc("n"), "hash").limit(MOST_COMMON)
    return counts.select("hash").toPandas()["hash"].to_numpy(np.int64).view(np.uint64)


def _crowded(columns: DataFrame) -> DataFrame:
    """Columns that many documents would multiply, with their number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.column(0).to_numpy() for batch in batches]
        if parts:
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            many = counts >= COMMON_AT_LEAST
            yield pa.RecordBatch.from_arrays([pa.array(grams[many]), pa.array(counts[many])], ["hash", "n"])

    return columns.repartition("hash").mapInArrow(run, "hash bigint, n bigint")


def _product(entries: DataFrame, percent: int) -> DataFrame:
    """Shared columns of each pair of documents of different groups, by block of columns."""

    def pairs_of(gram, doc, group, n, place) -> pa.RecordBatch:
        order = np.lexsort((n, gram))
        gram, doc, group, n, place = (x[order] for x in (gram, doc, group, n, place))
        ends = np.searchsorted(gram, gram, side="right")
        # Sizes ascend within a column: a document pairs with the next ones until they are too large.
        count = ends - np.arange(len(gram)) - 1
        left = np.repeat(np.arange(len(gram)), count)
        right = W.ranges(np.arange(len(gram)) + 1, count)
        shared = -(-percent * (n[left] + n[right]) // (100 + percent))
        keep = ((group[left] != group[right]) & (100 * n[left] >= percent * n[right])
                & (place[left] <= n[left] - shared) & (place[right] <= n[right] - shared))
        left, right, shared = left[keep], right[keep], shared[keep]
        spare = np.minimum(n[left] - place[left], n[right] - place[right]) - 1 - shared
        a, b = np.minimum(doc[left], doc[right]), np.maximum(doc[left], doc[right])
        order = np.lexsort((b, a))
        a, b, spare = a[order], b[order], spare[order]
        new = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
        spare = np.minimum.reduceat(spare, new) if len(new) else spare
        return pa.RecordBatch.from_arrays([pa.array(a[new]), pa.array(b[new]), pa.array(np.diff(np.append(new, len(a)))), pa.array(spare)],
                                          ["a", "b", "shared", "spare"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not rows:
            return
        entries = [np.concatenate(x) for x in zip(*rows)]
        order = np.argsort(entries[0])
        gram = entries[0][order]
        starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        sizes = np.diff(np.append(starts, len(gram)))
        starts, sizes = starts[sizes > 1], sizes[sizes > 1]
        work = np.cumsum(sizes * sizes)
        at = 0
        while at < len(starts):                       # columns whose pairs fit into memory together
            to = max(int(np.searchsorted(work, (work[at - 1] if at else 0) + 4_000_000, side="right")), at + 1)
            own = order[W.ranges(starts[at:to], sizes[at:to])]
            yield pairs_of(*(x[own] for x in entries))
            at = to

    return (entries.select("gram", "id", "component", "n", "place").repartition("gram")
            .mapInArrow(run, "a bigint, b bigint, shared bigint, spare bigint")
            .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("spare").alias("spare"))
            .where("shared + spare >= 0"))


def link_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """`id`, `n` (size of the document's set) and `component` (the smallest id reachable by links)."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(docs, words), "profiles")
    seen = profiles.where("kind = 1").select("hash", "n")
    first = _first_columns(docs, _most_common(seen), words, percent)
    crowded = _crowded(first.select(F.explode("rare").alias("hash")))
    common = _most_common(seen.union(stored(crowded, "crowded-columns")))

    rows = profiles.where("kind = 0 and id is not null").select("id", "n", "hash", "least")
    sets = rows.where("n > 0").groupBy("hash", "n").agg(F.min("id").alias("first"))
    own = rows.where("n > 0").join(sets, ["hash", "n"])
    equal = own.select("id", "first")
    firsts = own.where("id = first").select("id", "n", "least").dropDuplicates(["id", "n"])

    hashes = stored(firsts.select("id", F.explode("least").alias("hash")), "hub-hashes")
    weights = hashes.join(hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "hash")
    weights = weights.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = (hashes.join(weights, "id").groupBy("hash").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"))
            .select("hash", (-F.col("top.id")).alias("hub")))
    near = hashes.join(hubs, "hash").where("id <> hub").select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b"))
    links = stored(_linked(docs, near, words, percent), "near-links")
    groups = components(links)
    nodes = firsts.join(groups, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))

    columns = _first_columns(docs, common, words, percent).join(nodes, "id")
    rare = columns.select(F.posexplode("rare").alias("place", "gram"), "id", "component", "n")
    frequent = columns.select(F.posexplode("frequent").alias("at", "gram"), "id", "component", "n", F.size("rare").alias("before"))
    frequent = stored(frequent.select((F.col("at") + F.col("before")).alias("place"), "gram", "id", "component", "n"), "common-columns")
    crossing = frequent.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    frequent = frequent.join(crossing, "gram", "left_semi")
    pairs = _product(rare.unionByName(frequent), percent)
    links = links.union(_linked(docs, pairs, words, percent)).union(equal)
    found = components(links)
    return (rows.select("id", "n").join(found, "id", "left")
            .select("id", "n", F.coalesce("component", "id").alias("component"))
            .union(profiles.where("kind = 0 and id is null").select("id", "n", F.lit(None).cast("bigint"))))


def keep_one_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents, with their columns, without those linked to a document with a smaller id.

    Documents without an id stay; so do all rows of an id that stays.
    """
    found = link_documents(docs, id_col=id_col, **options)
    gone = found.where("id <> component").select(F.col("id").alias("_linked_id")).distinct()
    return docs.join(gone, docs[id_col] == gone["_linked_id"], "left_anti")
