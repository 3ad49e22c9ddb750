"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

Tasks add up the centred covariance of all vectors; only that matrix, whose
size is the dimension squared, reaches the driver.  There it is brought to
tridiagonal form by Householder reflections; Sturm counts bisect the leading
eigenvalues, and inverse iteration, with vectors of a cluster of close
eigenvalues kept orthogonal, gives the components.  They are sent to all tasks,
which project every vector.

Values are first put on a grid, ``floor(grid * value) + shift``, so sums and
distances from the mean are exact whole numbers, whatever the order of adding.

Odd input: vectors that are null or hold null or non-finite values are left
out, as are those whose length isn't the most common one.  Components without
variance are left out, so equal vectors, a single one or none give no rows.
Repeated rows and ids count each time; other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID, SHIFT = 64, 1_000_000
_EPS = np.finfo(float).eps


def tridiagonal(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, q`` with q.T @ m @ q tridiagonal, for a symmetric ``m``."""
    a, n = m.astype(float), len(m)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if not length:
            continue
        v /= length
        # Reflect the remaining rows and columns, and collect the reflection in q.
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_above(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie above each ``x`` (Sturm sequence)."""
    tiny = _EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny / _EPS)
    count, d = np.zeros(len(x), dtype=int), np.ones(len(x))
    for i, value in enumerate(diagonal):
        d = value - x - (beside[i - 1] ** 2 / d if i else 0.0)
        d = np.where(np.abs(d) < tiny, -tiny, d)
        count += d > 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection until the interval can't be halved."""
    around = np.r_[0, np.abs(beside)] + np.r_[np.abs(beside), 0]
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    rank = np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= 2 * _EPS * np.abs(middle))):
            return middle
        above = count_above(diagonal, beside, middle) > rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix as columns, by inverse iteration."""
    n = len(diagonal)
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = np.abs(t).sum(axis=1).max() or 1.0
    random = np.random.default_rng(7)
    vectors = np.zeros((n, len(values)))
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * size:
            first = j
        cluster = vectors[:, first:j]
        # Equal eigenvalues are moved apart a little, so the system stays solvable.
        shifted = t - (value - (j - first + 1) * 2 * _EPS * size) * np.eye(n)
        v = random.normal(size=n)
        for _ in range(5):
            v = np.linalg.solve(shifted, v)
            v /= np.abs(v).max()
            for _ in range(2):
                v -= cluster @ (cluster.T @ v)
            v /= np.linalg.norm(v)
        vectors[:, j] = v
    return vectors


def leading_components(m: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, with unit eigenvectors as columns."""
    diagonal, beside, q = tridiagonal(m)
    values = leading_eigenvalues(diagonal, beside, min(k, len(m)))
    return values, q @ eigenvectors(diagonal, beside, values)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of a vector column, centred on ``mean`` before multiplying, with divisor ``n``."""
    size = len(mean)

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch[column]).astype(float) - mean
                total += centred.T @ centred
        yield pd.DataFrame({"i": np.arange(size), "row": list(total)})

    rows = (vectors.select(column).mapInPandas(products, "i int, row array<double>").groupBy("i")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")).collect())
    out = np.zeros((size, size))
    for r in rows:
        out[r.i] = r.row
    return (out + out.T) / (2 * n)


class Whitening(NamedTuple):
    """A fitted whitening of grid vectors."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def projection(self) -> np.ndarray:
        """Centred grid vectors times this matrix are white."""
        return self.components / np.sqrt(self.values)


def grid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, x``: the usable vectors on the grid of whole numbers."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    length = usable.agg(F.mode(F.size(column), True)).first()[0]
    # Spark may compute the grid before it drops unusable vectors, so adding must not fail on them.
    return usable.where(F.size(column) == F.lit(length)).select("vec_id", F.transform(
        column, lambda c: F.try_add(F.floor(c.cast("double") * GRID).cast("long"), F.lit(SHIFT))).alias("x"))


def fit(vectors: DataFrame, k: int = 32) -> Whitening | None:
    """Fit the ``k`` strongest components to all grid vectors; None without vectors."""
    sums = (vectors.select(F.posexplode("x").alias("i", "c")).groupBy("i")
            .agg(F.sum("c").alias("s"), F.count(F.lit(1)).alias("n")).orderBy("i").collect())
    if not sums:
        return None
    n, total = sums[0].n, np.array([r.s for r in sums], dtype=np.int64)
    covariance = _covariance(vectors, "x", total / n, n)
    values, components = leading_components(covariance, k)
    trace = float(np.trace(covariance))
    # What is left of zero variances after rounding isn't a component.
    real = values > 1e-12 * max(trace, np.finfo(float).tiny)
    return Whitening(n, total, values[real], components[:, real], trace)


_OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def whiten(embeddings: DataFrame, k: int = 32) -> DataFrame:
    """Every usable vector in its ``k`` strongest white components, one row per vector and component.

    ``n``: vectors fitted to; ``deviation``: the squared distance of n times the
    vector from the sum of all, an exact whole number (an error where it
    exceeds 64 bits); ``explained``: the component's share of all variance;
    ``identity_error``: how far the covariance of all whitened vectors is from
    the identity matrix, at most.
    """
    vectors = grid_vectors(embeddings)
    model = fit(vectors, k)
    if model is None or not len(model.values):
        return embeddings.sparkSession.createDataFrame([], _OUTPUT)
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def project(batches):
        w = shared.value
        mean, projection = w.sums / w.n, w.projection
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                distance = x * w.n - w.sums
                if np.square(distance.astype(float)).sum(axis=1).max() >= 2 ** 63:
                    raise OverflowError("a vector is too far from the mean for an exact 64-bit deviation")
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": np.square(distance).sum(axis=1),
                                    "white": list((x - mean) @ projection)})

    white = vectors.mapInPandas(project, "vec_id long, deviation long, white array<double>")
    size = len(model.values)
    error = float(np.abs(_covariance(white, "white", np.zeros(size), model.n) - np.eye(size)).max())
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return (white.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(error).alias("identity_error")))
