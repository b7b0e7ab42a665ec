"""Whitening of embeddings: their strongest directions, each scaled to variance one.

Vectors are rounded to integers and equal ones count once. Blocks of centred vectors are reduced to
triangles by QR, and triangles to one by a tree; the covariance itself, which would square the
rounding errors, is never formed. The last triangle has as many rows as a vector has entries. It is made
bidiagonal by Householder reflections; the differential quotient-difference algorithm finds
its singular values to high relative accuracy, and a twisted factorisation at each of the largest
ones gives the direction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.common import staged

FAN_IN = 16  # triangles joined by one task of the tree
SLICE = 2000  # vectors per block of the QR
EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand reflections of a square matrix made bidiagonal.

    With ``v`` the product of the reflections, the singular vectors of ``r`` are ``v`` times those of
    the bidiagonal matrix.
    """
    a, n = r.astype(float).copy(), len(r)
    v = np.eye(n)

    def reflection(x: np.ndarray) -> np.ndarray:
        size = np.abs(x).max(initial=0.0)
        if not size:
            return np.zeros_like(x)
        u = x / size
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        return u / np.linalg.norm(u)

    for i in range(n):
        u = reflection(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < n - 2:
            u = reflection(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential quotient-difference step; also the least intermediate value."""
    new_q, new_e = [], []
    d = least = q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        total = d + e_i
        ratio = q_next / total if total else 0.0
        new_q.append(total)
        new_e.append(e_i * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix in falling order.

    Shifts that would make a value negative are given up for smaller ones, so no difference of like
    numbers is taken and small values are as accurate as large ones.
    """
    found: list[float] = []
    parts = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while q:
            split = next((i for i, x in enumerate(e) if x <= EPS ** 2 * (shifted + q[i])
                          or x <= EPS ** 2 * (shifted + q[i + 1])), None)
            if split is not None:
                parts.append((q[:split + 1], e[:split], shifted))
                q, e = q[split + 1:], e[split + 1:]
                continue
            if len(q) == 1:
                found.append(q[0] + shifted)
                break
            # The lower end of the last two rows is never below the smallest value.
            low, high, off = q[-1] + e[-1], q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1]
            bound = low - off / ((high - low) / 2 + np.hypot((high - low) / 2, off ** 0.5)) if high > low else (
                (low + high) / 2 - np.hypot((high - low) / 2, off ** 0.5))
            for shift in (max(0.0, bound) * (1 - 1e-9), max(0.0, bound) / 2, max(0.0, bound) / 16, 0.0):
                new_q, new_e, least = _shifted_step(q, e, shift)
                if least >= 0:
                    break
            q, e, shifted = new_q, new_e, shifted + shift
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for a squared singular value.

    Factorising from both ends to a common row shows by the remainder there how well the row
    suits as the vector's start. Rows are tried from the best on until the vector is not
    one of the ``known`` ones, which matters where values repeat.
    """
    n = len(diagonal)
    tiny = EPS ** 2 * max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    a = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    d, ratio = a * a, above / a[:-1]
    down, up = np.zeros(n), np.zeros(n)
    s, p = np.full(n, -value), np.full(n, d[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + d[i] or tiny * tiny
        down[i] = ratio[i] * d[i] / pivot
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = above[i] ** 2 + p[i + 1] or tiny * tiny
        up[i] = ratio[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    for start in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[start] = 1.0
        for i in range(start - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(start, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        size = 1.0
        for _ in range(2):
            for other in known:
                z -= (z @ other) * other
            size = min(size, np.linalg.norm(z))
            z /= np.linalg.norm(z) or 1.0
        if size > 0.01:
            return z
    raise ArithmeticError("no further direction for a repeated singular value")


@dataclass(frozen=True)
class Whitening:
    """Directions of a set of vectors: ``values`` are variances along the rows of ``directions``."""

    scale: int
    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the vectors' distance from the mean, exact."""
        return self.n * x - self.sums

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n) @ self.directions.T / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Rows with a usable vector, which is multiplied by ``scale`` and rounded down as ``x``.

    A vector is usable if it has entries and all are finite numbers.
    """
    finite = F.forall(column, lambda c: F.abs(c.cast("double")) < F.lit(float("inf")))
    return (vectors.where(finite & (F.size(column) > 0))
            .withColumn("x", F.transform(column, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))))


def _blocks(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE).column(column)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for x in _blocks(batches):
        n, total = n + len(x), total + x.sum(axis=0)
    if n:
        yield pa.record_batch([pa.array([n]), pa.array([total.tolist()], pa.list_(pa.int64()))], ["n", "sums"])


def _triangles(centre: Callable[[np.ndarray], np.ndarray], dimensions: int):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, dimensions))
        for x in _blocks(batches):
            r = np.linalg.qr(np.vstack([r, centre(x)]), mode="r")
        if len(r):
            yield pa.record_batch([pa.array([r.tobytes()], pa.binary())], ["r"])
    return reduce


def _joined(dimensions: int):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        r = np.vstack([np.frombuffer(x).reshape(-1, dimensions) for x in rows.r])
        return pd.DataFrame({"branch": [rows.branch.iloc[0]], "r": [np.linalg.qr(r, mode="r").tobytes()]})
    return join


def _moments(model: Whitening):
    """Per task the sums of the whitened entries and of their products, row by row of a matrix."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.values) + 1, len(model.values)))
        for x in _blocks(batches):
            w = model(x)
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.record_batch([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])
    return measure


def _added(rows: DataFrame, column: str) -> list:
    """The arrays of all rows added up entry by entry."""
    entries = rows.select(F.posexplode(column).alias("i", "value")).groupBy("i").agg(F.sum("value").alias("value"))
    return [r.value for r in sorted(entries.collect(), key=lambda r: r.i)]


def fit_whitening(vectors: DataFrame, components: int = 4, scale: int = 256,
                  column: str = "embedding") -> Whitening | None:
    """Fit the strongest directions of the distinct rounded vectors of a table.

    Only usable vectors count (see :func:`whole_vectors`), and of those only the ones with the most
    frequent number of entries. Directions without any variance are left out, so there may be
    fewer than ``components``; equal vectors throughout leave none. A table without usable
    vectors gives None.

    Every pass leaves one small row per task, and ``identity_error`` is measured on all vectors: the
    largest entry of the whitened vectors' covariance minus the identity.
    """
    # Grouping drops equal vectors before the shuffle, however often one occurs.
    distinct = staged(whole_vectors(vectors, scale, column).groupBy("x").agg(F.count(F.lit(1)).alias("copies")),
                      "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return None
    fit, d = distinct.where(F.size("x") == usual["size"]).select("x"), usual["size"]
    parts = staged(fit.mapInArrow(_sums, "n long, sums array<long>"), "vector-sums")
    n, sums = parts.agg(F.sum("n")).first()[0], np.array(_added(parts, "sums"), np.int64)
    mean = Whitening(scale, n, sums, np.zeros((0, d)), np.zeros(0), np.zeros(0))
    triangles = staged(fit.mapInArrow(_triangles(lambda x: mean.centred(x) / n, d), "r binary")
                       .withColumn("branch", F.spark_partition_id().cast("long")), "triangles")
    branches = triangles.agg(F.max("branch")).first()[0] + 1
    while branches > 1:
        branches = -(-branches // FAN_IN)
        triangles = staged(triangles.withColumn("branch", F.pmod("branch", F.lit(branches))).groupBy("branch")
                           .applyInPandas(_joined(d), "branch long, r binary"), "triangles")
    r = np.zeros((d, d))
    last = np.frombuffer(triangles.first().r).reshape(-1, d)
    r[:len(last)] = last
    diagonal, above, reflections = bidiagonal(r)
    squares = squared_singular_values(diagonal, above)
    directions: list[np.ndarray] = []
    for value in squares[:components]:
        if value > (d * EPS) ** 2 * squares[0]:
            directions.append(twisted_vector(diagonal, above, value, directions))
    values = squares[:len(directions)] / n
    model = Whitening(scale, n, sums, np.array(directions).reshape(-1, d) @ reflections.T, values,
                      values / (squares.sum() / n or 1.0))
    if not directions:
        return model
    moments = np.array(_added(fit.mapInArrow(_moments(model), "sums array<double>"), "sums")).reshape(-1, len(values)) / n
    covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
    return Whitening(scale, n, sums, model.directions, values, model.explained,
                     float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """Whitened entries of every usable vector: ``vec_id``, ``deviation`` and ``whitened`` (an array).

    ``deviation`` is n squared times the squared distance from the mean of the n fitted vectors, exact as
    long as it fits into 64 bits. Repeated rows stay, and vectors of another length than the
    fitted ones are left out. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(column).alias("embedding"))
    if model is None:
        return rows.sparkSession.createDataFrame([], "vec_id long, deviation long, whitened array<double>")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                yield pa.record_batch([batch.column("vec_id"), pa.array((model.centred(x) ** 2).sum(axis=1)),
                                       pa.array(model(x).tolist(), pa.list_(pa.float64()))],
                                      ["vec_id", "deviation", "whitened"])

    return (whole_vectors(rows, model.scale).where(F.size("x") == len(model.sums)).select("vec_id", "x")
            .mapInArrow(transform, "vec_id long, deviation long, whitened array<double>"))
