"""Approximate nearest neighbours of embeddings by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns each
unit vector, and the signed axis nearest to it is its bucket; several tables use different
signs.  A query probes the buckets of its nearest axes, at least `PROBES` in each table,
and further ones until they hold `LEAST` vectors, so a small table is searched whole.
What the buckets hold is compared exactly, by the distance of the original vectors.

Buckets are apart for each range of vector lengths, since the direction alone says
little about vectors of other lengths; a query probes every range that can hold a
neighbour.  Vectors and queries meet bucket by bucket in blocks, and only the nearest
of a block leave it, so a crowded bucket is dealt to many tasks and no pairs are listed.
Equal vectors are indexed once, with the smallest ids that any result can name.

Defined results: vectors without an id, null, empty or zero ones, and those with null or
non-finite values take no part; vectors of different dimensions are no neighbours; rows
that repeat an id count once, with the smallest of their vectors.  Other columns are not
read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.llm import text as W
from shelfstream.storage import stored

TABLES = 8
PROBES = 10
LEAST = 1024
RANGE = 1.25               # longest vector of a range of lengths, in shortest ones
BUFFER = 1 << 17           # rows dealt into blocks at once
QUERIES = 1024             # queries of a block


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of a table, for vectors in rows."""
    size = 1 << (x.shape[1] - 1).bit_length()
    out = np.zeros((len(x), size))
    out[:, :x.shape[1]] = x
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for turn in signs:
        out *= turn
        half = 1
        while half < size:
            pairs = out.reshape(len(x), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
    return out


def buckets(x: np.ndarray, table: int) -> np.ndarray:
    """The nearest signed axis of each vector in a table: its number, with the negative ones after the others."""
    turned = rotate(x, table)
    axis = np.abs(turned).argmax(1)
    return axis + turned.shape[1] * (turned[np.arange(len(x)), axis] < 0)


def lengths(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each vector, and the range of lengths that it lies in."""
    largest = np.abs(x).max(1)
    norms = np.sqrt(((x / largest[:, None]) ** 2).sum(1)) * largest
    return norms, np.round(np.log(norms) / np.log(RANGE)).astype(np.int32)


def probes(x: np.ndarray, counts: dict[int, np.ndarray], k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Range, table, query rows and buckets to search, given the vectors in each range's tables and buckets."""
    norms, _ = lengths(x)
    ranges = np.array(sorted(counts))
    low, high = (RANGE ** (ranges + d) * s for d, s in ((-0.5, 1 - 1e-9), (0.5, 1 + 1e-9)))
    enough = np.cumsum([counts[r][0].sum() for r in ranges]) >= k      # the shorter ranges together
    reach = norms + (high[np.argmax(enough)] if enough[-1] else np.inf)
    for r, a, b in zip(ranges.tolist(), low, high):
        near = np.flatnonzero(np.maximum(a - norms, norms - b) <= reach)
        for table in range(len(counts[r])) if len(near) else ():
            turned = rotate(x[near] / norms[near, None], table)
            order = np.argsort(-np.concatenate([turned, -turned], 1), axis=1, kind="stable")
            held = counts[r][table][order]
            place = np.arange(order.shape[1])
            before = held.cumsum(1) - held
            row, at = np.nonzero(((place < PROBES) | (before < LEAST)) & (held > 0))
            yield r, table, near[row], order[row, at]


def nearest(q: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and exact distance of the k nearest of x to each q, ties by id."""
    q, x = q.astype(float), x.astype(float)
    scale = max(np.abs(q).max(), np.abs(x).max())
    a, b = q / scale, x / scale
    sizes = (a * a).sum(1)[:, None] + (b * b).sum(1)
    rough = sizes - 2 * a @ b.T
    if len(x) > k:
        row, col = np.nonzero(rough <= np.partition(rough, k - 1, axis=1)[:, k - 1:k] + 1e-12 * sizes)
    else:
        row, col = np.divmod(np.arange(rough.size), len(x))
    exact = np.concatenate([np.sqrt(((q[row[i:i + 100_000]] - x[col[i:i + 100_000]]) ** 2).sum(1)) for i in range(0, len(row), 100_000)])
    return first_of_each(row, x_ids[col], exact, k)


def first_of_each(row: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, distance, row))
    row = row[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], ids[order][kept], distance[order][kept]


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Dimension, ids and vectors of the rows of each dimension."""
    sizes = pa.compute.list_value_length(batch.column(1)).to_numpy()
    for size in np.unique(sizes).tolist():
        own = batch.filter(pa.array(sizes == size))
        yield size, own.column(0).to_numpy(), _vectors(own.column(1), size)


def _count(classes: DataFrame) -> dict[int, dict[int, np.ndarray]]:
    """For each dimension and range of lengths, how many vectors each table's buckets hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, x in _by_size(batch):
                norms, ranges = lengths(x)
                for table in range(TABLES):
                    keys, n = np.unique(np.stack([ranges, buckets(x / norms[:, None], table)]), axis=1, return_counts=True)
                    one = lambda v: pa.array(np.full(len(n), v, np.int32))
                    yield pa.RecordBatch.from_arrays([one(size), pa.array(keys[0].astype(np.int32)), one(table),
                                                      pa.array(keys[1].astype(np.int32)), pa.array(n)],
                                                     ["size", "range", "table", "bucket", "n"])

    found = classes.select("id", "vector").mapInArrow(run, "size int, range int, table int, bucket int, n bigint")
    out: dict[int, dict[int, np.ndarray]] = {}
    for size, length, table, bucket, n in found.groupBy("size", "range", "table", "bucket").agg(F.sum("n")).collect():
        width = 2 << (size - 1).bit_length()
        out.setdefault(size, {}).setdefault(length, np.zeros((TABLES, width), np.int64))[table, bucket] = n
    return out


KEY = ["size", "range", "table", "bucket"]
BLOCK = "size int, range int, table int, bucket int, ids array<bigint>, vectors binary"


def _block(key: tuple[int, ...], ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        *(pa.array([k], pa.int32()) for k in key), W.lists(pa.array(ids), np.array([len(ids)])), pa.array([x.tobytes()], pa.binary())],
        [*KEY, "ids", "vectors"])


def _indexed(classes: DataFrame) -> DataFrame:
    """Blocks of the vectors in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def blocks() -> Iterator[pa.RecordBatch]:
            for size, ids, x in _by_size(pa.Table.from_batches(held).combine_chunks().to_batches()[0]):
                norms, ranges = lengths(x)
                for table in range(TABLES):
                    bucket = buckets(x / norms[:, None], table)
                    order = np.lexsort((bucket, ranges))
                    cuts = np.flatnonzero(np.diff(ranges[order]) | np.diff(bucket[order])) + 1
                    for own in np.split(order, cuts):
                        yield _block((size, ranges[own[0]], table, bucket[own[0]]), ids[own], x[own])

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= BUFFER:
                yield from blocks()
                held = []
        if held:
            yield from blocks()

    return classes.select("id", "vector").mapInArrow(run, BLOCK)


def _asked(queries: DataFrame, counts: dict[int, dict[int, np.ndarray]], k: int, kind: str) -> DataFrame:
    """Blocks of the queries that probe each bucket."""
    sent = queries.sparkSession.sparkContext.broadcast(counts)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, x in _by_size(batch):
                values = pa.array(x.ravel())
                vectors = W.lists(values, np.full(len(x), size))
                for length, table, row, bucket in probes(x, sent.value[size], k):
                    one = lambda v: pa.array(np.full(len(row), v, np.int32))
                    yield pa.RecordBatch.from_arrays([one(size), one(length), one(table), pa.array(bucket.astype(np.int32)),
                                                      pa.array(ids[row]), vectors.take(pa.array(row))], [*KEY, "id", "vector"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)])
            edges = np.flatnonzero((np.diff(keys) != 0).any(0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                for at in range(a, b, QUERIES):
                    own = batch.slice(at, min(QUERIES, b - at))
                    yield _block(tuple(keys[:, a].tolist()), own.column(4).to_numpy(), _vectors(own.column(5), int(keys[0, a])))

    spread = queries.mapInArrow(probe, f"size int, range int, table int, bucket int, id bigint, vector array<{kind}>")
    return spread.repartitionByRange(*KEY, "id").sortWithinPartitions(*KEY, "id").mapInArrow(cut, BLOCK)


def _compared(asked: DataFrame, indexed: DataFrame, k: int, kind: str) -> DataFrame:
    """Rows (query, id, distance): the nearest of each bucket, or of a part of it."""
    dtype = np.float32 if kind == "float" else np.float64
    pairs = asked.join(indexed.select(*KEY, F.col("ids").alias("ids_2"), F.col("vectors").alias("vectors_2")), KEY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, best = None, None, None
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query", "id", "distance"])
        for batch in batches:
            for i in range(len(batch)):
                bucket = tuple(batch.column(c)[i].as_py() for c in range(4))
                own, other = (batch.column(c)[i].values.to_numpy() for c in (4, 6))
                q, x = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype).reshape(-1, bucket[0]) for c in (5, 7))
                found = nearest(q, x, other, k)
                if key == (bucket, len(own), own[0], own[-1]):        # the same queries and another block of the bucket
                    found = first_of_each(*(np.concatenate(p) for p in zip(best, found)), k)
                elif key is not None:
                    yield rows()
                key, ids, best = (bucket, len(own), own[0], own[-1]), own, found
        if key is not None:
            yield rows()

    return pairs.select(*KEY, "ids", "vectors", "ids_2", "vectors_2").mapInArrow(run, "query bigint, id bigint, distance double")


def find_nearest(table: DataFrame, is_query: Column, k: int = 10, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`query`, `rank` (from 1), `id` and `distance` of the k nearest rows found for each query row.

    `is_query` is a condition on the column `id`.
    """
    element = table.schema[vector_col].dataType.elementType
    kind = "float" if isinstance(element, T.FloatType) else "double"
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    classes = stored(copies.select(F.col("ids")[0].alias("id"), "ids", "vector"), "vector-classes")
    counts = _count(classes)
    found = _compared(_asked(rows.where(is_query), counts, k + 1, kind), _indexed(classes), k + 1, kind)
    found = found.groupBy("query", "id").agg(F.min("distance").alias("distance"))
    by_distance = Window.partitionBy("query").orderBy("distance", "id")
    found = found.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k + 1)
    found = found.join(classes.select("id", "ids"), "id").select("query", "distance", F.explode("ids").alias("id")).where("id <> query")
    return found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).select("query", "rank", "id", "distance")
