"""Whitening of embeddings by an eigendecomposition that grows with every vector.

Each task keeps the eigenvectors and eigenvalues of the scatter of the vectors it
has seen.  A new vector, centred on the mean so far, changes that scatter by one
outer product; the new eigenvalues are the roots of a secular equation, and
directions that the vector does not touch stay as they are (deflation).  Spectra
of several tasks combine in the same way, one eigenvector after the other.

Rounding adds up over many updates.  So a last pass projects all vectors, centred
on their exact mean, on the basis found, and the covariance there, a small matrix,
gives the final components (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from revlens.operators.tables import materialize
from revlens.session import prepare

COMPONENTS = 4
#: Steps of the whole numbers that vectors are rounded down to, for each unit.
STEPS = 256
#: How many partial results one task, or the driver at the end, combines.
FAN_IN = 16
#: Rows in one matrix product.
_ROWS = 4096
_EPS = np.finfo(float).eps
#: A root that moves less than this, relative to its distance from the pole, has been found.
_CLOSE = 1e-13
_NUMBERS = StructType([StructField("numbers", ArrayType(DoubleType()))])


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising poles.

    Returned are all distances ``poles[j] - root[i]``, exact to rounding even where a
    root all but meets a pole, and the roots.
    """
    n = len(poles)
    own = np.arange(n)
    gap = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - poles[:, None] - gap[:, None] / 2)).sum(axis=1)
    # Distances are taken from the nearer pole.
    right = (middle < 0) & (own < n - 1)
    away = poles - poles[own + right][:, None]
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, np.where(own < n - 1, gap / 2, gap))
    a = np.where(right, -gap, 0.0)
    b = np.where(own < n - 1, a + gap, 2 * gap)
    x, before = (low + high) / 2, own[:, None] >= own
    for _ in range(100):
        parts = weights / (away - x[:, None])
        value = 1 + parts.sum(axis=1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        parts /= away - x[:, None]
        left = np.where(before, parts, 0).sum(axis=1)
        rest = parts.sum(axis=1) - left
        # The sums on either side are taken as one pole each, which leaves a quadratic equation.
        s, t = (a - x) ** 2 * left, (b - x) ** 2 * rest
        c = value - (a - x) * left - (b - x) * rest
        half = (c * (a + b) + s + t) / 2
        q = half + np.copysign(np.sqrt(np.maximum(half**2 - c * (c * a * b + s * b + t * a), 0)), half)
        one, two = q / c, (c * a * b + s * b + t * a) / q
        new = (low + high) / 2
        for found in (one, two):
            new = np.where((np.abs(found - x) <= _CLOSE * np.abs(x)) | (found > low) & (found < high), found, new)
        done = np.abs(new - x) <= _CLOSE * np.abs(x)
        x = new
        if done.all():
            break
    return away - x[:, None], poles[own + right] + x


class Spectrum(NamedTuple):
    """Number, mean and scatter of some vectors; the scatter as rising eigenvalues and a column for each eigenvector."""

    count: float
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0.0, np.zeros(size), np.zeros(size), np.eye(size))

    def _grown(self, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
        """Eigenvalues and eigenvectors after adding ``weight`` times the outer product of ``vector`` to the scatter."""
        share = self.basis.T @ vector
        weight, norm = weight * (share @ share), np.sqrt(share @ share)
        if not weight > 0:
            return self.values, self.basis
        share, values, basis = share / norm, self.values.copy(), self.basis.copy()
        least = 8 * _EPS * max(values[-1], weight)
        # Equal eigenvalues leave their vectors free to turn, so that one of them takes the share of all.
        for i in np.flatnonzero(np.diff(values) <= least):
            both = np.hypot(share[i], share[i + 1])
            if both > 0:
                c, s = share[i + 1] / both, share[i] / both
                basis[:, i : i + 2] = basis[:, i : i + 2] @ np.array([[c, s], [-s, c]])
                share[i : i + 2] = 0, both
        moved = np.flatnonzero(weight * np.abs(share) > least)
        poles = values[moved]
        away, roots = _secular_roots(poles, weight * share[moved] ** 2)
        # The shares that have exactly these roots; with them, the new eigenvectors are orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        ratio = -away / np.where(np.eye(len(poles), dtype=bool), 1, -between)
        exact = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=0))), share[moved])
        turned = exact / away
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        basis[:, moved] = basis[:, moved] @ turned.T
        values[moved] = roots
        order = np.argsort(values, kind="stable")
        return values[order], basis[:, order]

    def add(self, vector: np.ndarray) -> Spectrum:
        """With one more vector."""
        away = vector - self.mean
        count = self.count + 1
        return Spectrum(count, self.mean + away / count, *self._grown(away, self.count / count))

    def merge(self, other: Spectrum) -> Spectrum:
        """With all vectors of another spectrum."""
        if not self.count:
            return other
        count, away = self.count + other.count, other.mean - self.mean
        both = self
        for value, vector in zip(other.values, other.basis.T):
            both = both._replace(**dict(zip(("values", "basis"), both._grown(vector, value))))
        return Spectrum(count, self.mean + away * (other.count / count), *both._grown(away, self.count * other.count / count))

    def pack(self) -> np.ndarray:
        return np.concatenate(([self.count], self.mean, self.values, self.basis.ravel()))

    @classmethod
    def unpack(cls, numbers: np.ndarray, size: int) -> Spectrum:
        return cls(numbers[0], numbers[1 : size + 1], numbers[size + 1 : 2 * size + 1], numbers[2 * size + 1 :].reshape(size, size))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _combined(
    vectors: DataFrame, size: int, start: np.ndarray, add: Callable[[np.ndarray, np.ndarray], np.ndarray], merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """One array of numbers over all ``vectors`` (x): folded in each task, then combined a few at a time."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = start, 0
        for batch in batches:
            rows += len(batch)
            x = _matrix(batch.column(0), size)
            for at in range(0, len(x), _ROWS):
                total = add(total, x[at : at + _ROWS])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["numbers"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in _matrix(batch.column(0), len(start)):
                total = row if total is None else merge(total, row)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["numbers"])

    parts = materialize(vectors.mapInArrow(fold, _NUMBERS))
    while (n := parts.count()) > FAN_IN:
        parts = materialize(parts.repartition(-(-n // FAN_IN)).mapInArrow(join, _NUMBERS))
    total = start
    for row in parts.toArrow()["numbers"].to_pylist():  # ``FAN_IN`` rows at most
        total = merge(total, np.array(row))
    return total


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of squares of ``n * x - sums``; null where one exceeds 64 bits."""
    bound = n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0))
    if bound**2 * x.shape[1] < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1).tolist()
    return [v if v < 2**63 else None for v in exact]


def whiten(
    embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = STEPS
) -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained and identity_error.

    Vectors are rounded down to multiples of ``1 / steps``.  Mean and covariance are
    those of the ``n`` distinct ones, so repeated vectors do not pull components
    towards themselves.  ``whitened`` is a vector's place on the component in
    standard deviations, ``explained`` the component's share of the variance,
    ``deviation`` n squared times the squared distance from the mean, and
    ``identity_error`` tells how far the whitened values are from uncorrelated ones
    with variance one.

    Vectors that are null, hold null or non-finite numbers, or differ in length from
    most are left out.  Directions without variance are no components: where all
    vectors are equal, or there are none, the result is empty.
    """
    spark = prepare(embeddings.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(vector.isNotNull() & finite).select(F.col(id_col).alias("id"), F.transform(vector, lambda c: F.floor(c * steps).cast("long")).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    rows = rows.where(F.size("x") == size)
    schema = StructType([
        StructField(id_col, embeddings.schema[id_col].dataType), StructField("component", IntegerType()), StructField("n", LongType()),
        StructField("deviation", LongType()), StructField("whitened", DoubleType()), StructField("explained", DoubleType()), StructField("identity_error", DoubleType()),
    ])
    if not size:
        return spark.createDataFrame([], schema)
    distinct = materialize(rows.select("x").distinct())

    def grow(numbers: np.ndarray, x: np.ndarray) -> np.ndarray:
        spectrum = Spectrum.unpack(numbers, size)
        for row in x.astype(float):
            spectrum = spectrum.add(row)
        return spectrum.pack()

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return Spectrum.unpack(a, size).merge(Spectrum.unpack(b, size)).pack()

    found = Spectrum.unpack(_combined(distinct, size, Spectrum.empty(size).pack(), grow, join), size)
    basis = np.linalg.qr(found.basis)[0]
    totals = distinct.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("s"), F.count("*").alias("n")).toArrow().sort_by("place")
    n, sums = totals["n"][0].as_py(), totals["s"].to_numpy()  # a row for each dimension
    mean = sums / n

    def covariance(directions: np.ndarray) -> np.ndarray:
        def add(total: np.ndarray, x: np.ndarray) -> np.ndarray:
            y = (x - mean) @ directions
            return total + (y.T @ y).ravel()

        k = directions.shape[1]
        return _combined(distinct, size, np.zeros(k * k), add, np.add).reshape(k, k) / n

    inner = covariance(basis)
    values, turn = np.linalg.eigh(inner)
    total = np.trace(inner)
    best = [i for i in np.argsort(-values)[:components] if values[i] > size * _EPS * max(total, 1)]
    if not best:
        return spark.createDataFrame([], schema)
    white = basis @ turn[:, best] / np.sqrt(values[best])
    error = float(np.abs(covariance(white) - np.eye(len(best))).max())
    explained = values[best] / total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                x = _matrix(part.column(1), size)
                k, m = len(best), len(x)
                each = pa.array(np.repeat(np.arange(m), k))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                        pa.array(_deviation(x, n, sums), pa.int64()).take(each), pa.array(((x - mean) @ white).ravel()),
                        pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(project, schema)


def run_whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings table on its four strongest components."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
