"""Whitening of embeddings: components with unit variance, from an accurate eigensolver.

Tasks add up the scatter of the centred vectors, a matrix as wide as a vector. Its pivoted
Cholesky factor L is rotated from the right until its columns are orthogonal (one-sided
Jacobi). The columns' squared norms are then the eigenvalues, and the columns themselves the
eigenvectors, small ones as exact as large ones, as the scatter is never squared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vector entries become whole numbers: this many steps to 1, moved up by OFFSET.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def quantized(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS) + OFFSET)


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors as rows; all have the same width."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), len(entries) // len(column))


def totals(vectors: DataFrame, column: str) -> tuple[int, list]:
    """How many vectors there are and the sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, s = 0, 0
        for b in batches:
            if b.num_rows:
                x = _matrix(b.column(0))
                n, s = n + len(x), s + x.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n] * len(s)), pa.array(range(len(s)), pa.int32()), pa.array(s)], ["n", "i", "s"])

    kind = vectors.schema[column].dataType.elementType.simpleString()
    rows = vectors.select(column).mapInArrow(add, f"n long, i int, s {kind}").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("i").collect()
    return (rows[0].n if rows else 0), [r.s for r in rows]


def covariance(vectors: DataFrame, column: str) -> tuple[int, list, np.ndarray]:
    """Count, sums and covariance (by count) of the vectors, centred before they are multiplied."""
    n, sums = totals(vectors, column)
    width = len(sums)
    # Mean as a value near it and the rest, so that large whole numbers lose no digits.
    near = np.array([s // n for s in sums])
    rest = np.array([(s - n * m) / n for s, m in zip(sums, near.tolist())])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            if b.num_rows:
                x = (_matrix(b.column(0)) - near).astype(np.float64) - rest
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())], ["cell", "v"])

    cells = vectors.select(column).mapInArrow(multiply, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect()
    out = np.zeros(width * width)
    for r in cells:
        out[r.cell] = r.v
    return n, sums, out.reshape(width, width) / max(n, 1)


def cholesky(a: np.ndarray) -> np.ndarray:
    """L with ``a = L @ L.T``, rows in the order of ``a``; the largest remaining variance goes
    first, and columns end where none is left but rounding."""
    rest, columns = a.copy(), []
    least = len(a) * np.finfo(float).eps * max(np.diag(a), default=0.0)
    while len(columns) < len(a):
        p = int(np.argmax(np.diag(rest)))
        if rest[p, p] <= least:
            break
        c = rest[:, p] / np.sqrt(rest[p, p])
        columns.append(c)
        rest -= np.outer(c, c)
        rest[p, :] = rest[:, p] = 0
    return np.array(columns).T if columns else np.zeros((len(a), 0))


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and its eigenvectors as columns.

    Each round turns disjoint pairs of columns until they are orthogonal; in a sweep, every
    column meets every other one."""
    u = factor.T.copy()
    n = len(u)
    seats = np.arange(n + n % 2)  # an odd one out sits alone
    half = len(seats) // 2
    for _ in range(sweeps):
        turned = False
        for _ in range(len(seats) - 1):
            i, j = seats[:half], seats[half:][::-1]
            pair = (i < n) & (j < n)
            i, j = i[pair], j[pair]
            x, y = u[i], u[j]
            a, b, c = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            turn = np.abs(c) > 1e-15 * np.sqrt(a * b)
            if turn.any():
                turned = True
                i, j, x, y = i[turn], j[turn], x[turn], y[turn]
                z = (b - a)[turn] / (2 * c[turn])
                t = np.where(z < 0, -1, 1) / (np.abs(z) + np.hypot(1, z))
                cos = 1 / np.hypot(1, t)
                sin = cos * t
                u[i] = cos[:, None] * x - sin[:, None] * y
                u[j] = sin[:, None] * x + cos[:, None] * y
            seats[1:] = np.roll(seats[1:], 1)
        if not turned:
            break
    values = (u * u).sum(1)
    order = np.argsort(-values, kind="stable")
    return values[order], (u[order] / np.sqrt(values[order])[:, None]).T


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: count and sums of the vectors, eigenvalues, and components as columns."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.values / self.trace).tolist() if len(self.values) else []


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Components of the vectors in ``column``, whole numbers and all of one width; fewer than
    asked where the vectors vary in fewer directions."""
    n, sums, v = covariance(vectors, column)
    values, turned = jacobi(cholesky(v))
    return Whitening(n, sums, values[:components], turned[:, :components], float(np.trace(v)))


def transform(vectors: Column, model: Whitening) -> Column:
    """Struct of the whitened vector and ``deviation``, the exact squared distance from the mean
    times the square of the count (null where a long can't hold it)."""
    n, sums = model.n, np.array(model.sums, np.int64)
    near = sums // max(n, 1)
    left = sums - n * near
    scaled = model.components / np.sqrt(model.values)

    @F.pandas_udf("whitened array<double>, deviation long")
    def run(batch: pd.Series) -> pd.DataFrame:
        if not len(batch):
            return pd.DataFrame({"whitened": [], "deviation": []})
        off = np.stack(batch.to_numpy()) - near
        white = (off - left / n) @ scaled
        off = off * n - left
        size = (off.astype(np.float64) ** 2).sum(axis=1)
        exact = pd.Series((off * off).sum(axis=1), dtype="Int64").mask(size > 9.2e18)
        return pd.DataFrame({"whitened": list(white), "deviation": exact})
    return run(vectors)


def whiten(embeddings: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """``embeddings`` with ``whitened`` and ``deviation`` for each usable vector, and the model.

    Rows whose vector is null or empty, or holds null or non-finite entries, go. So do vectors
    of another width than most have, as no space holds both; of equally common widths the
    larger counts. Repeated rows count as often as they occur. Entries are rounded down to
    whole steps first. Without variance there are no components, and vectors come out empty.
    Columns of ``embeddings`` named like the new ones are replaced.
    """
    rows = embeddings.where(usable(F.col(vector_col)))
    widths = rows.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size(vector_col) == (widths.width if widths else 0))
    model = fit(rows.select(quantized(F.col(vector_col)).alias("x")), "x", components)
    out = rows.withColumn("__white", transform(quantized(F.col(vector_col)), model))
    return out.withColumns({"whitened": F.col("__white.whitened"), "deviation": F.col("__white.deviation")}).drop("__white"), model


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest entry by which the vectors' covariance differs from the identity."""
    _, _, v = covariance(whitened, column)
    return float(np.abs(v - np.eye(len(v))).max(initial=0))
