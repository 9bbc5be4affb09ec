"""Whitening of vectors along the leading eigenvectors of their covariance.

The eigenvectors come from slicing the spectrum.  By Sylvester's law the signs of
the pivots of an LDLᵀ factorisation of the covariance less a shift tell how many
eigenvalues lie above that shift.  Such counts enclose each leading eigenvalue
alone, Rayleigh quotient iteration runs to its eigenvector, and two more counts
confirm its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
_SUMMED_AT_ONCE = 256  # rows of partial sums that reach Spark's driver, of which each has dimension² numbers at most
_TIED = 1e-13  # eigenvalues that lie closer, in parts of the largest, count as equal


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDLᵀ."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        row, column = divmod(int(size.argmax()), len(rest))
        single = int(np.diag(size).argmax())
        if size[row, column] == 0:
            break
        if size[single, single] >= 0.64 * size[row, column]:  # bounds the growth of rounding errors
            pivot = [single]
            positive += int(rest[single, single] > 0)
        else:
            pivot = [row, column]  # such a block has one positive and one negative eigenvalue
            positive += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return positive


class Spectrum:
    """Leading eigenvalues and eigenvectors of a covariance matrix, largest first."""

    def __init__(self, matrix: np.ndarray, wanted: int):
        self.matrix, self.size = matrix, float(np.abs(matrix).sum(axis=1).max(initial=0))
        # Shifts with the number of eigenvalues above: all lie within the largest row sum.
        self.counts = {-1.001 * self.size: len(matrix), 1.001 * self.size: 0}
        self.values, self.vectors = np.zeros(0), np.zeros((len(matrix), 0))
        for number in range(1, min(wanted, len(matrix)) + 1 if self.size else 1):
            value, vector = self._eigenpair(number)
            if value <= len(matrix) * _TIED * self.size:
                break  # no variance is left
            self.values = np.append(self.values, value)
            self.vectors = np.column_stack([self.vectors, vector])

    def _count(self, shift: float) -> int:
        if shift not in self.counts:
            self.counts[shift] = eigenvalues_above(self.matrix, shift)
        return self.counts[shift]

    def _enclose(self, number: int, narrower_than: float) -> tuple[float, float]:
        """Shifts around the eigenvalue of this number that hold no other one, unless they are tied."""
        while True:
            low = max(shift for shift, above in self.counts.items() if above >= number)
            high = min(shift for shift, above in self.counts.items() if above < number and shift > low)
            alone = self.counts[low] == number and self.counts[high] == number - 1
            if high - low <= _TIED * self.size or (alone and high - low <= narrower_than):
                return low, high
            self._count((low + high) / 2)

    def _eigenpair(self, number: int) -> tuple[float, np.ndarray]:
        width = np.inf
        while True:
            low, high = self._enclose(number, width)
            value, vector = self._iterate(low, high)
            margin = 2 * _TIED * self.size
            if low - margin <= value <= high + margin and self._count(value - margin) >= number > self._count(value + margin):
                return value, vector
            if high - low <= _TIED * self.size:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
            width = (high - low) / 8

    def _iterate(self, low: float, high: float) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration, from a vector drawn to the middle of the enclosed part of the spectrum."""
        vector = np.random.default_rng(len(self.values)).normal(size=len(self.matrix))
        shift = (low + high) / 2
        for step in range(40):
            vector = self._towards(vector, shift)
            value = float(vector @ self.matrix @ vector)
            if np.abs(self.matrix @ vector - value * vector).max() <= 1e-15 * self.size and step > 2:
                break
            if step > 1 and low <= value <= high:
                shift = value
        return value, vector

    def _towards(self, vector: np.ndarray, shift: float) -> np.ndarray:
        """One step of inverse iteration, at right angles to the eigenvectors found before."""
        shifted = self.matrix - shift * np.eye(len(self.matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            vector = np.linalg.solve(shifted + 1e-15 * self.size * np.eye(len(self.matrix)), vector)
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - self.vectors @ (self.vectors.T @ vector)
        return vector / np.sqrt(vector @ vector)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch's rows by the length of their vectors, with those vectors as a matrix."""
    lengths = pc.list_value_length(batch.column("vector"))
    for length in pc.unique(lengths).to_pylist():
        rows = batch.filter(pc.equal(lengths, length))
        yield rows, rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, length)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: type) -> dict[int, np.ndarray]:
    """The sum of ``of`` over matrices of the vectors, for each length of vector."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _matrices(batch):
                length = matrix.shape[1]
                sums[length] = sums.get(length, 0) + of(matrix)
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["length", "total"])

    def merge(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=kind) for x in rows.column("total"))
        return pa.table([pa.array([rows.column("length")[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["length", "total"])

    form = "length int, total binary"
    parts = vectors.select("vector").mapInArrow(part, form).withColumn("part", F.spark_partition_id() % _SUMMED_AT_ONCE)
    sums: dict[int, np.ndarray] = {}
    for length, total in parts.groupBy("length", "part").applyInArrow(merge, form).collect():
        sums[length] = sums.get(length, 0) + np.frombuffer(total, dtype=kind)
    return sums


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each vector's coordinates along the leading components, scaled to unit variance.

    ``vector_col`` holds arrays of whole numbers (long) below 2^40.  Returns a row
    for each vector and component: the id, component (from 1, by falling variance),
    n (vectors in all), deviation (exact sum over dimensions of (n x - sum)²),
    whitened, explained (share of the variance) and identity_error (the largest
    entry of the whitened rows' covariance less the identity, as measured).

    Arrays that are null, empty or hold a null take no part; nor do those of other
    lengths than most (of two equally frequent lengths, the larger one counts).
    Repeated rows all count and all return.  Components without variance are left
    out, so that equal vectors or a single one return no rows.
    """
    usable = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable)

    totals = _summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
    length = max(totals, key=lambda size: (totals[size][-1], size), default=0)
    sums, n = (totals[length][:-1], int(totals[length][-1])) if totals else (np.zeros(0, np.int64), 0)
    rows = rows.where(F.size("vector") == length)
    middle = sums // max(1, n)
    beside = (sums - middle * n) / max(1, n)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - beside  # the first difference is exact

    def products(x: np.ndarray) -> np.ndarray:
        return (centred(x).T @ centred(x)).ravel()

    covariance = _summed(rows, products, np.float64).get(length, np.zeros(0)).reshape(length, length) / max(1, n)
    spectrum = Spectrum(covariance, components)
    projection = spectrum.vectors / np.sqrt(spectrum.values)
    explained = spectrum.values / max(np.trace(covariance), 1e-300)
    number = len(spectrum.values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ projection
        return (white.T @ white).ravel()

    error = 0.0
    if number:
        measured = _summed(rows, whitened_products, np.float64)[length].reshape(number, number) / n
        error = float(np.abs(measured - np.eye(number)).max())

    def deviations(x: np.ndarray) -> pa.Array:
        if (n * float(np.abs(x - middle).max(initial=0) + 1)) ** 2 * length < 2**62:
            exact = ((n * (x - middle) - (sums - n * middle)) ** 2).sum(axis=1)
            return pa.array(exact, pa.int64()).cast(pa.decimal128(38, 0))
        exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
        return pa.array(map(Decimal, exact), pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, x in _matrices(batch):
                again = pa.array(np.repeat(np.arange(own.num_rows), number))
                columns = [
                    own.column("id").take(again),
                    pa.array(np.tile(np.arange(1, number + 1), own.num_rows), pa.int32()),
                    pa.array(np.full(len(again), n), pa.int64()),
                    deviations(x).take(again),
                    pa.array((centred(x) @ projection).ravel(), pa.float64()),
                    pa.array(np.tile(explained, own.num_rows), pa.float64()),
                    pa.array(np.full(len(again), error), pa.float64()),
                ]
                yield pa.record_batch(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["id"].dataType.simpleString()
    form = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, form).withColumnRenamed("id", id_col)
