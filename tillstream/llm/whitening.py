"""Whitening of embeddings: uncorrelated components of unit variance.

The directions come from the singular values of the centred rows, without ever
forming their covariance, which would square the rounding error. Blocks of rows
are reduced to small triangles by QR, and the triangles again, until one is
left (Demmel et al., "Communication-optimal QR", 2012). On the driver that
triangle, as wide as a vector, is brought to two diagonals by Householder
reflections. The dqds algorithm finds its singular values to high relative
accuracy, and a twisted factorisation at each value gives the direction
(Parlett and Dhillon, "Relatively robust representations", 2000).

Vectors are whole numbers (scale and round floats first), so that sums, and
with them the centre, are exact and equal in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import stored

_EPS = np.finfo(float).eps
_BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """``n`` and ``sums`` of the fitted vectors, the ``variances`` of the components, largest first,
    their unit ``directions`` as columns, and the ``total`` variance of all directions."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """The components of each row of ``vectors``, each divided by its standard deviation."""
        return centred(vectors, self.n, self.sums) @ (self.directions / np.sqrt(self.variances))

    def whitened(self, vector: Column) -> Column:
        """The whitened components of a column of vectors."""

        @F.arrow_udf("array<double>")
        def projected(vectors: pa.Array) -> pa.Array:
            return pa.array(list(self.project(matrix(vectors, len(self.sums)))), pa.list_(pa.float64()))

        return projected(vector)

    def deviation(self, vector: Column) -> Column:
        """The exact squared distance from the centre, times ``n`` squared; null beyond 64 bits."""
        sums = F.array(*(F.lit(s).cast("long") for s in self.sums))
        distance = lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(self.n).cast("long")), s)
        square = F.transform(F.zip_with(vector, sums, distance), lambda d: F.try_multiply(d, d))
        return F.aggregate(square, F.lit(0).cast("long"), F.try_add)


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def centred(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``vectors`` less ``sums / n``, without rounding the large parts that cancel."""
    whole, part = zip(*(divmod(s, n) for s in sums))
    return (vectors - np.array(whole)) - np.array(part) / n


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from all rows of ``x`` (array<long>, all of one length), each distinct vector once.

    Directions without variance are no components, so there may be fewer than
    asked for. Without vectors there is nothing to learn: None.
    """
    distinct = stored(vectors.select("x").distinct(), "whitening")
    first = distinct.first()
    if first is None or not first["x"]:
        return None
    size, n = len(first["x"]), distinct.count()
    sums = [int(s) for s in _summed(distinct, lambda rows: rows.sum(0), size, "long")]
    triangle = _triangle(distinct, n, sums)
    values, directions = singular(triangle, components)
    return Whitening(n, sums, values**2 / n, directions, float((triangle**2).sum() / n))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most."""
    k = len(whitening.variances)
    products = _summed(vectors.select("x").distinct(), lambda rows: _products(whitening.project(rows)), len(whitening.sums), "double")
    return float(np.abs(np.reshape(products, (k, k)) / whitening.n - np.eye(k)).max(initial=0))


def _products(rows: np.ndarray) -> np.ndarray:
    return (rows.T @ rows).ravel()


def _summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> list:
    """The sum over all blocks of rows of what ``of_rows`` gives for each."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_rows(matrix(batch.column(0), size)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    sums = vectors.mapInArrow(partial, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("sum"))
    return [row["sum"] for row in sums.orderBy("at").collect()]


def _triangle(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The triangular factor of all centred rows."""
    size = len(sums)

    def reduced(centre: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            left = np.empty((0, size))
            for batch in batches:
                rows = matrix(batch.column(0), size)
                for block in np.split(rows, range(_BLOCK, len(rows), _BLOCK)):
                    left = np.linalg.qr(np.vstack([left, centred(block, n, sums) if centre else block]), mode="r")
            yield pa.RecordBatch.from_arrays([pa.array(list(left), pa.list_(pa.float64()))], ["x"])

        return reduce

    rows = stored(vectors.mapInArrow(reduced(True), "x array<double>"), "whitening")
    while (count := rows.count()) > size:
        # Rows of several triangles may mix: any split of the rows has the same factor.
        rows = stored(rows.repartition(-(-count // (16 * size))).mapInArrow(reduced(False), "x array<double>"), "whitening")
    triangle = np.zeros((size, size))
    found = np.array([row["x"] for row in rows.collect()])
    triangle[: len(found)] = found
    return np.linalg.qr(triangle, mode="r")


def singular(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest singular values of a square matrix, and their right vectors as columns.

    Values that are zero but for rounding are left out.
    """
    scale = np.abs(triangle).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((len(triangle), 0))
    diagonal, above, right = bidiagonal(triangle / scale)
    least = _EPS * np.hypot(diagonal, np.append(above, 0)).max()
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    squares = np.sort(qd_values(diagonal**2, above**2))[::-1]
    squares = squares[np.sqrt(squares) > 8 * len(triangle) * least][:most]
    vectors = twisted_vectors(diagonal**2, above / diagonal[:-1], squares)
    return scale * np.sqrt(squares), right @ vectors


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and ``right`` of a = left @ bidiagonal @ right.T, by Householder reflections."""
    a, size = a.copy(), len(a)
    right = np.eye(size)
    for i in range(size):
        v = _reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < size - 2:
            v = _reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / (np.linalg.norm(v) or 1)


def qd_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """The squared singular values of a bidiagonal matrix, from the squares of its diagonals, by dqds.

    Each step shifts by a lower bound of the smallest value that is left: one
    over the trace of the inverse, which a step without shift yields.
    """
    q, e, shifted, found = list(map(float, q)), list(map(float, e)), 0.0, []
    while q:
        while e and e[-1] > _EPS**2 * (shifted + q[-1]):
            pivots, plain_q, plain_e = _qd_step(q, e, 0.0)
            shift = (1 - 4 * _EPS * len(q)) / sum(1 / p for p in pivots) if min(pivots) > 0 else 0.0
            pivots, next_q, next_e = _qd_step(q, e, shift)
            if min(pivots) >= 0:
                q, e, shifted = next_q, next_e, shifted + shift
            else:
                q, e = plain_q, plain_e
        found.append(shifted + q.pop())
        if e:
            e.pop()
    return found


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    pivot = q[0] - shift
    pivots, next_q, next_e = [pivot], [], []
    for above, below in zip(e, q[1:]):
        next_q.append(pivot + above)
        ratio = below / next_q[-1] if next_q[-1] else 0.0
        next_e.append(above * ratio)
        pivot = pivot * ratio - shift
        pivots.append(pivot)
    return pivots, [*next_q, pivot], next_e


def twisted_vectors(d: np.ndarray, l: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, of L D L' for its eigenvalues ``values``, largest first.

    L has ones and, below them, ``l``. Values that nearly agree share a space of
    directions; a vector from there is also kept orthogonal to the ones before it.
    """
    found, rng = np.zeros((len(d), len(values))), np.random.default_rng(0)
    for i, value in enumerate(values):
        solve, start = _twisted(d, l, value)
        vector, before = solve(start), found[:, :i]
        if i and values[i - 1] - value < 1e-3 * value:
            vector = rng.standard_normal(len(d))
            for _ in range(4):
                vector = solve(vector)
                for _ in range(2):
                    vector -= before @ (before.T @ vector)
                    vector /= np.linalg.norm(vector)
        found[:, i] = vector
    return found


def _twisted(d: np.ndarray, l: np.ndarray, value: float) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """A solver of (L D L' - value) x = b up to length, and the ``b`` that gives the eigenvector.

    The matrix is factorised from the top and from the bottom; the two meet
    where the last pivot is smallest.
    """
    size, tiny = len(d), _EPS * value
    safe = lambda pivot: pivot if abs(pivot) > tiny else tiny
    top, down, s = np.zeros(size), np.zeros(size), np.zeros(size)
    s[0] = -value
    for i in range(size - 1):
        top[i] = safe(s[i] + d[i])
        down[i] = d[i] * l[i] / top[i]
        s[i + 1] = down[i] * l[i] * (top[i] - d[i]) - value
    bottom, up, p = np.zeros(size), np.zeros(size), np.zeros(size)
    p[-1] = d[-1] - value
    for i in reversed(range(size - 1)):
        bottom[i + 1] = safe(d[i] * l[i] ** 2 + p[i + 1])
        up[i] = d[i] * l[i] / bottom[i + 1]
        p[i] = (bottom[i + 1] - d[i] * l[i] ** 2) / bottom[i + 1] * d[i] - value
    meeting = s + p + value
    twist = int(np.abs(meeting).argmin())
    pivots = np.concatenate([top[:twist], [safe(meeting[twist])], bottom[twist + 1 :]])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for i in range(twist):
            x[i + 1] -= down[i] * x[i]
        for i in reversed(range(twist, size - 1)):
            x[i] -= up[i] * x[i + 1]
        x /= pivots
        for i in reversed(range(twist)):
            x[i] -= down[i] * x[i + 1]
        for i in range(twist, size - 1):
            x[i + 1] -= up[i] * x[i]
        return x / np.linalg.norm(x)

    return solve, np.eye(size)[twist]
