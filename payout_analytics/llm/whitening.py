"""Embedding whitening: vectors in terms of their leading principal components, each with variance one.

Components become whole numbers (``SCALE`` steps to one), so that sums and means over any
number of rows are exact.  Two passes over the vectors give the sums and the covariance, for
which every task centres its vectors first and multiplies them then; what leaves a task is
as large as the covariance, whatever the number of vectors.

The covariance, as wide as a vector is long, is taken apart by the driver: Householder
reflections make it tridiagonal, bisection by Sturm counts finds its leading eigenvalues, and
inverse iteration their vectors, which are made orthogonal again within clusters of eigenvalues.
The components are sent to all tasks, which project their vectors.

Vectors that are null, hold null or non-finite entries, or entries of ``LARGEST`` or more in size,
take no part.  Shorter vectors count as filled up with zeros.  Repeated rows and null ids are rows
like any other.  Directions without variance aren't components, so a table whose vectors are all
equal, or an empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
COMPONENTS = 8
# Scaled entries below 2^52 are exact as doubles, too.
LARGEST = float(1 << 42)
_LOW_BITS = 26
# Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER_GAP = 1e-3

WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """Means as ``quotient + remainder / n``, and unit directions (one a row) with their variances by falling size."""

    n: int
    quotient: np.ndarray
    remainder: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whole(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.quotient

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return self.whole(vectors) - self.remainder / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances)[:, None]).T

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n * x - sum)^2 for each vector, exact; null if that exceeds a long."""
        exact = ((self.whole(vectors) * self.n - self.remainder) ** 2).sum(axis=1)  # right modulo 2^64
        size = (self.centred(vectors) ** 2).sum(axis=1) * float(self.n) ** 2
        return pa.array(exact, pa.int64(), mask=(exact < 0) | (size > 1.5 * 2.0**63))


# Linear algebra on the driver ---------------------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a symmetric matrix after Householder reflections, and the reflections' vectors."""
    left, reflections = matrix.astype(np.float64).copy(), []
    for k in range(len(left) - 2):
        column, rest = left[k + 1 :, k], left[k + 1 :, k + 1 :]
        normal, length = column.copy(), np.linalg.norm(column)
        normal[0] += np.copysign(length, column[0])
        size = np.linalg.norm(normal)
        normal = normal / size if size else normal
        reflections.append(normal)
        turned = rest @ normal
        turned = 2 * (turned - (normal @ turned) * normal)
        rest -= np.outer(normal, turned) + np.outer(turned, normal)
        left[k + 1, k] = -np.copysign(length, column[0])
    return np.diag(left).copy(), np.diag(left, -1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each bound: the Sturm sequence's changes of sign."""
    least = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    pivot, count = np.ones(len(bounds)), np.zeros(len(bounds), np.int64)
    for entry, beside in zip(diagonal, np.concatenate([[0.0], off**2]), strict=True):
        pivot = entry - bounds - beside / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k greatest eigenvalues by falling size, each bisected until no double lies between its bounds."""
    around = np.concatenate([[0.0], np.abs(off), [0.0]])
    reach = around[:-1] + around[1:]
    wanted = len(diagonal) - 1 - np.arange(k)  # how many eigenvalues are smaller
    margin = np.finfo(np.float64).eps * np.abs(diagonal).max() + np.finfo(np.float64).tiny
    low, high = np.full(k, (diagonal - reach).min() - margin), np.full(k, (diagonal + reach).max() + margin)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solved(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) y = right by elimination with row exchanges; pivots are at least ``least`` in size."""
    size = len(diagonal)
    upper, result = np.zeros((size, 3)), right.copy()
    row = [diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0]
    for k in range(size - 1):
        below = [off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < size else 0.0]
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            result[k], result[k + 1] = result[k + 1], result[k]
        pivot = row[0] if abs(row[0]) > least else least
        upper[k] = pivot, row[1], row[2]
        factor = below[0] / pivot
        result[k + 1] -= factor * result[k]
        row = [below[1] - factor * row[1], below[2] - factor * row[2], 0.0]
    upper[-1] = row[0] if abs(row[0]) > least else least, 0, 0
    for k in reversed(range(size)):
        beyond = upper[k, 1] * result[k + 1] if k + 1 < size else 0.0
        beyond += upper[k, 2] * result[k + 2] if k + 2 < size else 0.0
        result[k] = (result[k] - beyond) / upper[k, 0]
    return result / np.linalg.norm(result)


def principal_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (one a row, greatest entry positive) and eigenvalues of a covariance, by falling eigenvalue.

    At most k, and only those whose eigenvalue differs from zero by more than rounding.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros((0, size)), np.zeros(0)
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, min(k, size))
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0)
    values = values[values > size * np.finfo(np.float64).eps * norm]
    found: list[np.ndarray] = []
    cluster = 0
    random = np.random.default_rng(size)
    for at, value in enumerate(values):
        if at and values[at - 1] - value > CLUSTER_GAP * norm:
            cluster = at
        vector = random.normal(size=size)
        for _ in range(4):
            vector = _solved(diagonal, off, value, vector, np.finfo(np.float64).eps * norm)
            for _ in range(2):  # once more, for what rounding left
                for other in found[cluster:]:
                    vector -= (other @ vector) * other
                vector /= np.linalg.norm(vector)
        found.append(vector)
    directions = np.array(found).reshape(len(found), size)
    for k in reversed(range(len(reflections))):
        part = directions[:, k + 1 :]
        part -= 2 * np.outer(part @ reflections[k], reflections[k])
    greatest = np.take_along_axis(directions, np.abs(directions).argmax(axis=1)[:, None], axis=1) if len(found) else np.ones((0, 1))
    return directions * np.sign(greatest), values * scale


# Passes over the vectors ---------------------------------------------------


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the embedding, as doubles, of vectors with only finite entries below ``LARGEST``."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST)
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", odd))


def whole_numbers(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows of whole numbers, filled up with zeros to the width."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    result = np.zeros((len(sizes), width), np.int64)
    result[np.arange(width) < sizes[:, None]] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
    return result


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found = whole_numbers(batch.column("embedding"), max(len(high), int(pc.max(pc.list_value_length(batch.column("embedding"))).as_py() or 0)))
            more = np.zeros(found.shape[1] - len(high), np.int64)
            n += len(found)
            # Two halves, as sums of whole entries might not fit.
            high = np.concatenate([high, more]) + (found >> _LOW_BITS).sum(axis=0)
            low = np.concatenate([low, more]) + (found & (1 << _LOW_BITS) - 1).sum(axis=0)
        columns = np.arange(-1, len(high)), np.concatenate([[0], high]), np.concatenate([[n], low])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["dimension", "high", "low"])

    parts = vectors.select("embedding").mapInArrow(add, "dimension long, high long, low long")
    rows = parts.groupBy("dimension").agg(F.sum("high"), F.sum("low")).sort("dimension").collect()
    totals = [(high << _LOW_BITS) + low for _, high, low in rows] or [0]
    return totals[0], totals[1:]


def products(vectors: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of the products of every two of their ``size`` centred entries."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            entries = centred(whole_numbers(batch.column("embedding"), width))
            total += entries.T @ entries
        yield _lines(enumerate(total[at, at:] for at in range(size)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column("line").to_pylist(), batch.column("entries"), strict=True):
                found[line] = found.get(line, 0) + entries.values.to_numpy()
        yield _lines(found.items())

    schema = "line int, entries array<double>"
    lines = vectors.select("embedding").mapInArrow(multiply, schema).repartition("line").mapInArrow(add, schema).collect()
    result = np.zeros((size, size))
    for line, entries in lines:
        result[line, line:] = result[line:, line] = entries
    return result


def _lines(found) -> pa.RecordBatch:
    numbers, entries = [*zip(*found, strict=True)] or ([], [])
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(list(entries), pa.list_(pa.float64()))], ["line", "entries"])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Means and leading components of all vectors that ``usable_vectors`` gives."""
    n, sums = exact_sums(vectors)
    halves = [divmod(total, max(n, 1)) for total in sums]
    quotient, remainder = np.array(halves, np.int64).reshape(-1, 2).T
    means = Whitening(max(n, 1), quotient, remainder, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    covariance = products(vectors, len(sums), means.centred, len(sums)) / means.n
    directions, variances = principal_components(covariance, components)
    return Whitening(means.n, quotient, remainder, directions, variances, float(np.trace(covariance)))


def whitened_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's place along each component, with how well the whole table is described.

    ``n`` is the number of vectors, ``deviation`` n^2 times the vector's squared distance from the mean, ``whitened``
    the projection with variance one, ``explained`` the component's share of all variance, and ``identity_error`` how far
    the covariance of the projections is from the identity, measured over all vectors.
    """
    vectors = usable_vectors(embeddings)
    model = fit(vectors, components)
    k, width = len(model.variances), len(model.quotient)
    error = float(np.abs(products(vectors, width, model.whitened, k) / model.n - np.eye(k)).max(initial=0.0))
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = whole_numbers(batch.column("embedding"), width)
            rows = np.repeat(np.arange(len(found)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").cast(pa.int64()).take(pa.array(rows)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(found))),
                "n": pa.array(np.full(len(rows), model.n)),
                "deviation": model.deviations(found).take(pa.array(rows)),
                "whitened": pa.array(model.whitened(found).ravel()),
                "explained": pa.array(np.tile(model.variances / (model.total_variance or 1.0), len(found))),
                "identity_error": pa.array(np.full(len(rows), error)),
            })

    return vectors.mapInArrow(project, WHITENED_SCHEMA)
