"""Whiten embeddings with a distributed Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors, centred, are the rows of a matrix X.  Lanczos steps build orthonormal
vectors v and u with X V = U B, where B is bidiagonal and as small as the vectors are long;
its singular value decomposition gives the components and deviations of the data.  Each step
is one pass over the stored rows, which adds up Xᵀ(Xw) and reduces it before the shuffle.

The vectors u are as long as the table, so none is stored: each equals X w for a short w, and
X is read anyway.  Both bases are fully reorthogonalised, v directly and u through Xᵀu.  The
steps go on until the v span the whole space, so repeated deviations are found as well.

Vectors hold whole numbers (:func:`on_grid` makes them from real ones), so sums and distances
are exact however far the vectors lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseflow.session import stored

EPSILON = float(np.finfo(np.float64).eps)
LEAST_DEVIATION = 1e-11


@dataclass
class Whitening:
    """Principal components of ``rows`` distinct vectors, by falling variance.

    A vector x is centred as (x - origin) - shift, which keeps all digits.  ``identity_error``
    is the largest entry of the whitened rows' covariance minus the identity.
    """

    rows: int
    sums: np.ndarray
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin) - self.shift

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / self.deviations

    def squared_distances(self, vectors: np.ndarray) -> list[int]:
        """Exact squared distance of ``rows`` times each vector from ``sums``."""
        ahead = vectors - self.origin
        rest = self.sums - self.rows * self.origin.astype(object)
        bound = self.rows * int(np.abs(ahead).max(initial=0)) + max(abs(int(x)) for x in rest)
        if bound * bound * len(rest) >= 1 << 63:
            return [int((row * row).sum()) for row in self.rows * ahead.astype(object) - rest]
        away = self.rows * ahead - rest.astype(np.int64)
        return np.einsum("ij,ij->i", away, away).tolist()


def finite_vector(vector: Column) -> Column:
    """True for vectors with at least one component and no null, NaN or infinite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def on_grid(vector: Column, steps: int, offset: int = 0) -> Column:
    """The vector in whole steps of size 1 / ``steps``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long") + offset)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` of all batches of vectors, as long as ``part`` is."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(_matrix(b["vector"])) for b in batches if b.num_rows]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "part"])

    # One task adds up the parts: a few numbers from each task.
    found = rows.mapInArrow(add, f"place int, part {kind}").repartition(1)
    return found.groupBy("place").agg(F.sum("part").alias("part")).orderBy("place").toArrow()["part"].to_numpy()


def bidiagonalise(image: Callable[[np.ndarray], tuple[float, np.ndarray]], length: int,
                  seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(V, B) with V orthogonal and B upper bidiagonal, so that XᵀX = V BᵀB Vᵀ.

    ``image(w)`` returns the squared length of X w, and Xᵀ(X w).  Where X leaves nothing
    of a vector, the next one is drawn anew, orthogonal to all before.
    """
    random = np.random.default_rng(seed)
    right, short, back = (np.zeros((length, length)) for _ in range(3))
    bidiagonal = np.zeros((length, length))
    scale, ahead = 0.0, np.zeros(length)
    for j in range(length):
        past = right[:, :j]
        step = np.linalg.norm(ahead := _without(ahead, past))
        if step <= length * EPSILON * scale:
            ahead, step = _without(random.normal(size=length), past), 0.0
        right[:, j] = v = ahead / np.linalg.norm(ahead)
        if j:
            bidiagonal[j - 1, j] = step
        w = v - short[:, :j] @ (back[:, :j].T @ v)
        squared, product = image(w)
        overlap = short[:, :j].T @ product
        left = np.sqrt(max(squared - overlap @ overlap, 0.0))
        scale = max(scale, left, step)
        ahead = np.zeros(length)
        if left > length * EPSILON * scale:
            bidiagonal[j, j] = left
            short[:, j] = (w - short[:, :j] @ overlap) / left
            back[:, j] = (product - back[:, :j] @ overlap) / left
            ahead = back[:, j] - left * v
    return right, bidiagonal


def _without(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of a vector that is orthogonal to a basis; the second round removes rounding errors."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def fit_whitening(vectors: DataFrame, count: int = 16) -> Whitening | None:
    """Learn the first ``count`` components from the column ``vector`` (array<long>, all of one length).

    Repeated vectors count once.  Components without variance are left out, so there may be
    fewer or none; an empty table gives None.
    """
    rows = stored(vectors.select("vector").distinct(), "distinct_vectors")
    first = rows.first()
    if first is None:
        return None
    origin = np.array(first["vector"], dtype=np.int64)
    sums = _total(rows, lambda x: np.append((x - origin).sum(axis=0), len(x)), "long")
    n, ahead = int(sums[-1]), sums[:-1]
    step = np.array([round(int(s) / n) for s in ahead], dtype=np.int64)
    shift = np.array([(int(s) - n * int(m)) / n for s, m in zip(ahead, step)])
    exact = np.array([int(s) + n * int(o) for s, o in zip(ahead, origin)], dtype=object)
    model = Whitening(n, exact, origin + step, shift, np.empty((len(origin), 0)), np.empty(0), np.empty(0))

    def image(w: np.ndarray) -> tuple[float, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            x = model.centred(x)
            u = x @ w
            return np.append(x.T @ u, u @ u)

        total = _total(rows, part, "double")
        return float(total[-1]), total[:-1]

    right, bidiagonal = bidiagonalise(image, len(origin))
    _, values, turned = np.linalg.svd(bidiagonal)
    kept = values[:count] > LEAST_DEVIATION * max(values[0], EPSILON)
    components = (right @ turned.T)[:, :count][:, kept]
    components *= np.where(components[np.abs(components).argmax(axis=0), np.arange(kept.sum())] < 0, -1.0, 1.0)
    squares = values ** 2
    model.components, model.deviations = components, values[:count][kept] / np.sqrt(n)
    model.explained = squares[:count][kept] / squares.sum() if kept.any() else np.empty(0)
    if kept.any():
        def products(x: np.ndarray) -> np.ndarray:
            y = model.whitened(x)
            return (y.T @ y).ravel()

        covariance = _total(rows, products, "double").reshape(kept.sum(), -1) / n
        model.identity_error = float(np.abs(covariance - np.eye(kept.sum())).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of (vec_id, vector); repeated and null ids stay.

    ``deviation`` is the exact squared distance of n times the vector from the sum of all n
    fitted ones (an error if it exceeds a long), ``whitened`` has one value per component.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(model.squared_distances(x), pa.int64()),
                     pa.array(list(model.whitened(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>")
