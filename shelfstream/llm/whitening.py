"""Whitening of embeddings: leading principal components, each with a variance of one.

Vectors hold whole numbers, as quantised embeddings do, so that sums over any number of
rows are exact and do not depend on how Spark deals the rows out.  Two passes over the
table give the mean and then the covariance, from values that are centred before they
are multiplied.  The covariance is brought to tridiagonal form by Householder
reflections; bisection with Sturm counts finds the leading eigenvalues, and inverse
iteration their vectors, which are kept orthogonal where eigenvalues lie close together.
The projection is broadcast; a last pass measures the covariance of the results.

Only sums leave the tasks: a row for each two dimensions, whatever the number of vectors.

Defined results: vectors that are null or hold a null are left out; vectors of different
lengths are whitened apart, and empty ones are left out; equal rows and repeated or null ids each get their own row.
Components without variance, as when there are fewer vectors than dimensions, cannot be
whitened and are left out, so a single vector gets an empty result.  `deviation` is null
where it exceeds 64 bits.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm import text as W

COMPONENTS = 32
FLAT = 1e-11               # smallest share of the total variance that a component may have
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    a = matrix.copy()
    n = len(a)
    mirrors = []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        norm = np.sqrt(v @ v)
        if norm:
            v[0] += np.copysign(norm, v[0])
            v /= np.sqrt(v @ v)
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1:, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues of a tridiagonal matrix, largest first."""
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = max((np.abs(diagonal).max() + reach.max()) * EPS * EPS, 1e-300)
    wanted = n - np.arange(count)                            # the largest has n values up to itself
    for _ in range(80):
        middle = (low + high) / 2
        below, pivot = np.zeros(count, np.int64), np.ones(count)
        for i in range(n):
            pivot = diagonal[i] - middle - (off[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)
    return (low + high) / 2


def _solver(diagonal: np.ndarray, off: np.ndarray, shift: float, scale: float) -> Callable[[np.ndarray], np.ndarray]:
    """Solves (tridiagonal matrix - shift) x = b by elimination with row exchanges."""
    n = len(diagonal)
    d, e = (diagonal - shift).tolist(), [*off.tolist(), 0.0]
    one, two, three, steps = [0.0] * n, [0.0] * n, [0.0] * n, []
    a, b = d[0], e[0]                                        # what is left of the current row
    for i in range(n - 1):
        if abs(a) >= abs(off[i]):
            a = a or scale * EPS
            one[i], two[i], factor = a, b, off[i] / a
            steps.append((False, factor))
            a, b = d[i + 1] - factor * b, e[i + 1]
        else:
            one[i], two[i], three[i], factor = off[i], d[i + 1], e[i + 1], a / off[i]
            steps.append((True, factor))
            a, b = b - factor * d[i + 1], -factor * e[i + 1]
    one[-1] = a if abs(a) > scale * EPS else scale * EPS

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.tolist()
        for i, (swap, factor) in enumerate(steps):
            if swap:
                x[i], x[i + 1] = x[i + 1], x[i]
            x[i + 1] -= factor * x[i]
        for i in range(n - 1, -1, -1):
            known = (two[i] * x[i + 1] if i + 1 < n else 0) + (three[i] * x[i + 2] if i + 2 < n else 0)
            x[i] = (x[i] - known) / one[i]
        return np.array(x)

    return solve


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, of ordered eigenvalues of a tridiagonal matrix."""
    n, scale = len(diagonal), max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    out = np.zeros((n, len(values)))
    begin = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            begin = k                                        # of the cluster of close eigenvalues
        solve = _solver(diagonal, off, value - (k - begin) * 2 * EPS * scale, scale)
        x = np.random.default_rng(k).normal(size=n)
        for _ in range(5):
            x /= np.abs(x).max()
            x = solve(x)
            for _ in range(2):
                x /= np.sqrt(x @ x)
                x -= out[:, begin:k] @ (out[:, begin:k].T @ x)
        out[:, k] = x / np.sqrt(x @ x)
    return out


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit vectors as columns; flat ones are left out."""
    diagonal, off, mirrors = tridiagonal(covariance)
    values = leading_values(diagonal, off, min(count, len(diagonal)))
    values = values[values > FLAT * np.trace(covariance)]
    vectors = leading_vectors(diagonal, off, values)
    for k, v in reversed(list(enumerate(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors


@dataclass
class Whitening:
    """What whitens the vectors of one length; `mean` is `centre + rest / n`, all of them whole numbers."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre - self.rest / self.n) @ self.projection

    def deviation(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times n squared, exact up to 64 bits."""
        off = (vectors - self.centre) * np.int64(self.n) - self.rest
        return pa.array((off * off).sum(1), mask=(off.astype(float) ** 2).sum(1) >= 2.0 ** 63)


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which rows have each length, and their vectors."""
    sizes = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        own = sizes == size
        yield own, column.filter(pa.array(own)).flatten().to_numpy().reshape(-1, size)


def _products(vectors: DataFrame, value: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vectors, the sum of the products of every two of their values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                y = value(x)
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + y.T @ y
        for size, total in sums.items():
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                pa.array(total[i, j])], ["size", "i", "j", "total"])

    cells = vectors.select("vector").mapInArrow(run, "size int, i int, j int, total double").groupBy("size", "i", "j").agg(F.sum("total").alias("total"))
    out = {}
    for size, own in cells.toPandas().groupby("size"):
        out[int(size)] = total = np.zeros((own["i"].max() + 1,) * 2)
        total[own["i"], own["j"]] = total[own["j"], own["i"]] = own["total"]
    return out


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each length of vectors in column `vector`, from all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                n, size = x.shape
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(size, size, np.int32)), pa.array(np.arange(size, dtype=np.int32)),
                    pa.array(np.full(size, n)), pa.array(x.sum(0))], ["size", "i", "n", "total"])

    sums = (vectors.select("vector").mapInArrow(add, "size int, i int, n bigint, total bigint").groupBy("size", "i")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("size", "i").collect())
    found: dict[int, Whitening] = {}
    for size in {r["size"] for r in sums}:
        own = [r for r in sums if r["size"] == size]
        n = own[0]["n"]
        centre = [round(int(r["total"]) / n) for r in own]
        rest = [int(r["total"]) - n * c for r, c in zip(own, centre)]
        empty = np.zeros(0)
        found[size] = Whitening(n, np.array(centre), np.array(rest), empty, np.zeros((size, 0)), empty)
    centres = {size: w.centre for size, w in found.items()}
    for size, total in _products(vectors, lambda x: (x - centres[x.shape[1]]).astype(float)).items():
        w = found[size]
        covariance = total / w.n - np.outer(w.rest / w.n, w.rest / w.n)
        w.values, axes = leading_components(covariance, components)
        w.projection = axes / np.sqrt(w.values)
        w.explained = w.values / np.trace(covariance) if len(w.values) else w.values
    sent = vectors.sparkSession.sparkContext.broadcast(found)
    for size, total in _products(vectors, lambda x: sent.value[x.shape[1]].apply(x)).items():
        found[size].identity_error = float(np.abs(total / found[size].n - np.eye(len(total))).max())
    return found


def on_grid(vector: str, steps: int, origin: int = 0) -> Column:
    """A vector's entries as whole numbers, `steps` to a unit.

    Null for a vector with an entry that is null, not finite or over 2^40 steps.
    """
    scaled = lambda v: v.cast("double") * steps
    fits = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(scaled(v)) < float(2 ** 40)))
    return F.when(fits, F.transform(vector, lambda v: F.floor(scaled(v)).cast("bigint") + origin))


def whiten(table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """`id`, `n` (vectors), `deviation`, `whitened` (a value for each component), `explained` (each
    component's share of the total variance) and `identity_error`, for vectors of whole numbers."""
    vectors = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    vectors = vectors.where((F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull()))
    sent = table.sparkSession.sparkContext.broadcast(fit(vectors, components))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, x in _by_length(batch.column(1)):
                w, rows = sent.value[x.shape[1]], len(x)
                each = np.full(rows, len(w.values))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).filter(pa.array(own)), pa.array(np.full(rows, w.n)), w.deviation(x),
                    W.lists(pa.array(w.apply(x).ravel()), each), W.lists(pa.array(np.tile(w.explained, rows)), each),
                    pa.array(np.full(rows, w.identity_error))],
                    ["id", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, "id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double")
