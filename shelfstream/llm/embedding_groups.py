"""Groups of embeddings with nearly the same direction.

Vectors are ordered by their leading principal components and cut into blocks,
so that a block covers a small region.  Two blocks of a label form a tile only if
their regions come close enough.  Inside a tile the leading components are
multiplied first; Cauchy-Schwarz on the norms of the rest bounds what is left, and
pairs that cannot reach the threshold stop there.  Pairs that remain are compared
with their original values in double precision.

A tile returns, for each vector, how many it links with and one member of its
group, never all pairs.  Equal vectors are compared once and counted each.

Defined results: vectors that are null, zero, or hold null or non-finite values,
and vectors without a label or id, link with nothing; vectors of different lengths
do not link; repeated rows are vectors of their own with the same id.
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

COSINE = 0.98
BLOCK = 2048
BOX = 6                    # leading components that bound a block's region
STEPS = (8, 24)            # components after which pairs are dropped
SLACK = 1e-6               # for rounding in the rotated values
BLOCKS = ("label string, size int, block bigint, low array<double>, high array<double>, ids array<bigint>, "
          "copies array<bigint>, vectors binary")


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.sqrt((x * x).sum(1))[:, None]


def _rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vectors, their principal axes, widest first (from all vectors)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            for size in np.unique(sizes).tolist():
                x = _unit(_vectors(batch.column(1).filter(pa.array(sizes == size)), size))
                sums[size] = sums.get(size, 0) + x.T @ x
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(size * size, size, np.int32)), pa.array(np.arange(size * size, dtype=np.int32)),
                pa.array(total.ravel())], ["size", "cell", "value"])

    cells = vectors.select("size", "vector").mapInArrow(run, "size int, cell int, value double")
    rows = cells.groupBy("size", "cell").agg(F.sum("value").alias("value")).orderBy("size", "cell").toPandas()
    return {int(size): np.linalg.eigh(own["value"].to_numpy().reshape(size, size))[1][:, ::-1]
            for size, own in rows.groupby("size")}


def _blocks(vectors: DataFrame, rotations: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """Blocks of neighbouring vectors of one label and length, each with the box it fills."""
    sent = vectors.sparkSession.sparkContext.broadcast(rotations)
    width = float(np.sqrt(2 - 2 * cosine)) or 1.0

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                lead = (_unit(_vectors(own.column(4), size)) @ sent.value[size])[:, :4]
                cells = W.lists(pa.array(np.floor(lead / width).astype(np.int32).ravel()), np.full(len(lead), lead.shape[1]))
                yield pa.RecordBatch.from_arrays([*own.columns, cells], [*own.schema.names, "cells"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            at = 0
            while at < len(batch):
                to = at + 1
                while to < min(len(batch), at + BLOCK) and labels[to] == labels[at] and sizes[to] == sizes[at]:
                    to += 1
                part, size = batch.slice(at, to - at), sizes[at]
                x = _vectors(part.column(4), size)
                lead = (_unit(x) @ sent.value[size])[:, :BOX]
                one = lambda v: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                yield pa.RecordBatch.from_arrays([
                    pa.array([labels[at]]), pa.array([size], pa.int32()), pa.array([part.column(2)[0].as_py()]),
                    one(pa.array(lead.min(0))), one(pa.array(lead.max(0))), one(part.column(2)), one(part.column(3)),
                    pa.array([x.tobytes()], pa.binary())],
                    ["label", "size", "block", "low", "high", "ids", "copies", "vectors"])
                at = to

    ordered = vectors.select("label", "size", "id", "copies", "vector").mapInArrow(
        order, "label string, size int, id bigint, copies bigint, vector array<float>, cells array<int>")
    ordered = ordered.repartitionByRange("label", "size", "cells", "id").sortWithinPartitions("label", "size", "cells", "id")
    return ordered.drop("cells").mapInArrow(cut, BLOCKS)


def tile_links(x: np.ndarray, y: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (of x, of y) whose cosine reaches the threshold."""
    ux, uy = _unit(x), _unit(y)
    rx, ry = ux @ axes, uy @ axes
    rest = lambda r, k: np.sqrt((r[:, k:] ** 2).sum(1))
    first = STEPS[0]
    bound = rx[:, :first] @ ry[:, :first].T + np.outer(rest(rx, first), rest(ry, first))
    i, j = np.nonzero(bound >= cosine - SLACK)
    found = []
    for at in range(0, len(i), 200_000):
        a, b = i[at:at + 200_000], j[at:at + 200_000]
        for k in STEPS[1:]:
            part = (rx[a, :k] * ry[b, :k]).sum(1) + rest(rx, k)[a] * rest(ry, k)[b]
            a, b = a[part >= cosine - SLACK], b[part >= cosine - SLACK]
        p, q = x[a].astype(np.float64), y[b].astype(np.float64)
        near = (p * q).sum(1) / (np.sqrt((p * p).sum(1)) * np.sqrt((q * q).sum(1))) >= cosine
        found.append((a[near], b[near]))
    if not found:
        return i, j
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node reachable over the links."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _tiles(blocks: DataFrame, rotations: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """Rows (id, links, near): vectors linked with in a tile, and one member of its group there."""
    sent = blocks.sparkSession.sparkContext.broadcast(rotations)
    bounds = blocks.select("label", "size", "block", "low", "high")
    other = bounds.select("label", "size", *(F.col(c).alias(f"{c}_2") for c in ("block", "low", "high")))
    gaps = F.zip_with(F.zip_with("low", "high_2", lambda a, b: a - b), F.zip_with("low_2", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g)
    tiles = bounds.join(other, ["label", "size"]).where("block <= block_2").where(distance <= 2 - 2 * cosine + SLACK)
    load = lambda k: blocks.select(F.col("block").alias(f"block{k}"), *(F.col(c).alias(c + k) for c in ("ids", "copies", "vectors")))
    both = tiles.select("size", "block", "block_2").join(load(""), "block").join(load("_2"), "block_2")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, one, two = (batch.column(k)[row].as_py() for k in range(3))
                ids, copies, data, ids_2, copies_2, data_2 = (batch.column(k)[row] for k in range(3, 9))
                x, y = (np.frombuffer(d.as_buffer(), np.float32).reshape(-1, size) for d in (data, data_2))
                a, b = tile_links(x, y, sent.value[size], cosine)
                if one == two:
                    a, b = a[a < b], b[a < b]
                ids = np.concatenate([ids.values.to_numpy(), ids_2.values.to_numpy()])
                copies = np.concatenate([copies.values.to_numpy(), copies_2.values.to_numpy()])
                b = b + len(x)
                links = np.zeros(len(ids), np.int64)
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                near = smallest_linked(len(ids), a, b)
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[near][some])],
                                                 ["id", "links", "near"])

    return both.select("size", "block", "block_2", "ids", "copies", "vectors", "ids_2", "copies_2", "vectors_2").mapInArrow(
        run, "id bigint, links bigint, near bigint")


def link_embeddings(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = COSINE) -> DataFrame:
    """`id`, `links` (other vectors linked directly) and `component` (the smallest id reachable)."""
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    good = rows.where(usable)
    classes = stored(good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                     .withColumn("size", F.size("vector")), "vector-classes")
    rotations = _rotations(classes)
    blocks = stored(_blocks(classes, rotations, cosine), "vector-blocks")
    links = stored(_tiles(blocks, rotations, cosine), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(links.select("id", "near"))
    found = (classes.join(counts, "id", "left").join(groups, "id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return (good.join(found, ["label", "vector"]).select("id", "links", "component")
            .union(rows.where(~usable).select("id", F.lit(0).cast("bigint"), "id")))
