"""Whitening of embeddings with exact statistics.

Vectors are rounded down to whole steps, so their covariance is an integer matrix
over a known divisor, and every sum over any number of rows is exact. Its
eigenvalues are the roots of its characteristic polynomial, which is exact as well:

1. Tasks reduce the matrix to Hessenberg form modulo one prime each and read the
   polynomial off it. The Chinese remainder theorem joins the residues into the
   integer coefficients.
2. All roots are real, so the sign changes of the polynomial, shifted to a point,
   count the roots above that point. Bisection closes in on each root, however
   near or equal others are.
3. Inverse iteration in long fixed-point numbers finds the components, which span
   the null space of the matrix less an eigenvalue.

Only the sums over all rows come to the driver: one per pair of dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from adrank.llm.tables import staged

STEPS = 64
COMPONENTS = 16
# Binary places of eigenvalues after the point, and of numbers in inverse iteration.
ROOT_BITS = 64
WORK_BITS = 384
# A longer entry can't be held exactly; its vector counts as damaged.
LARGEST = 2.0**50


def whole_steps(vectors: pa.Array, size: int | None, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The positions of sound vectors and their entries in whole steps."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    size = int(lengths.max(initial=0)) if size is None else size
    at = np.flatnonzero(lengths == size) if size > 0 else np.zeros(0, dtype=np.int64)
    if not len(at):
        return at, np.zeros((0, max(size, 0)), dtype=np.int64)
    entries = vectors.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    entries = entries.reshape(len(at), size)
    sound = (np.abs(entries) < LARGEST).all(axis=1)
    return at[sound], np.floor(steps * entries[sound]).astype(np.int64)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any length."""
    most = int(np.abs(rows).max(initial=0))
    if most**2 * len(rows) < 1 << 53:  # doubles are exact up to there
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    if len(rows) > 1:
        half = len(rows) // 2
        return exact_products(rows[:half]) + exact_products(rows[half:])
    return np.outer(rows[0].astype(object), rows[0].astype(object))


def _moments(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums and their sums of products."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total += exact_products(np.column_stack([rows, np.ones(len(rows), dtype=np.int64)]))
        i, j = np.triu_indices(size + 1)
        sums = pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], names=["i", "j", "total"])

    parts = vectors.mapInArrow(add, "i long, j long, total decimal(38,0)")
    total = np.zeros((size + 1, size + 1), dtype=object)
    for i, j, x in parts.groupBy("i", "j").agg(F.sum("total")).collect():
        total[i, j] = total[j, i] = int(x)
    return total[size, size], total[size, :size], total[:size, :size]


def primes_below(limit: int, count: int) -> list[int]:
    """The largest primes below ``limit``."""
    small = [p for p in range(2, math.isqrt(limit) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, top = [], limit
    while len(found) < count:
        block = np.arange(max(top - 100_000, 2), top)
        for p in small:
            block = block[(block % p != 0) | (block == p)]
        found += block[::-1].tolist()
        top -= 100_000
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, the constant first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, size - 1):
        nonzero = np.flatnonzero(h[m:, m - 1])
        if not len(nonzero):
            continue
        pivot = m + int(nonzero[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from all smaller ones.
    blocks = np.zeros((size + 1, size + 1), dtype=np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        weights, chain = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else chain
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients for a symmetric integer matrix without negative eigenvalues, the constant first."""
    # No sum of principal minors is larger, by Hadamard's inequality.
    bound = 2 * reduce(lambda x, y: x * (1 + int(y)), np.diag(matrix), 1)
    primes = primes_below(1 << 31, bound.bit_length() // 30 + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "found"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    product, total = math.prod(primes), [0] * (len(matrix) + 1)
    for p, found in dealt.mapInArrow(residues, "p long, found array<long>").collect():
        others = product // p
        unit = others * pow(others, -1, p)
        total = [x + unit * r for x, r in zip(total, found, strict=True)]
    total = [x % product for x in total]
    return [x - product if 2 * x > product else x for x in total]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots, counted by multiplicity, of a polynomial with real roots only lie above a point."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def greatest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The greatest positive roots in falling order, in units of ``2**-bits`` and rounded up."""
    size = len(polynomial) - 1
    scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]
    top = abs(scaled[-2]) + 1  # the sum of all roots
    found: list[int] = []
    waiting = [(0, top, roots_above(scaled, 0), 0)]  # above low, up to high, with the numbers above each
    while waiting and len(found) < count:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count]


def component(matrix: np.ndarray, root: int, like: list[np.ndarray], bits: int = ROOT_BITS) -> np.ndarray:
    """A unit vector, in units of ``2**-WORK_BITS``, for an eigenvalue and at right angles to ``like``."""
    size, one = len(matrix), 1 << WORK_BITS
    scale = max(int(np.trace(matrix)), 1) << bits
    shifted = matrix * (1 << bits) - np.eye(size, dtype=int).astype(object) * root
    rows = np.array([[x * one // scale for x in row] for row in shifted], dtype=object)
    # Some whole numbers without a pattern, others for each vector of the same eigenvalue.
    vector = np.array([(pow(7, (len(like) + 1) * (k + 1), 1_000_003) - 500_001) * one // 1_000_003 for k in range(size)], dtype=object)
    order, factors = [], []
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factor = rows[k + 1 :, k] * one // rows[k, k]
        rows[k + 1 :] -= factor[:, None] * rows[k] // one
        order.append(pivot)
        factors.append(factor)
    for _ in range(3):
        for k in range(size):
            vector[[k, order[k]]] = vector[[order[k], k]]
            vector[k + 1 :] -= factors[k] * vector[k] // one
        for k in range(size - 1, -1, -1):
            vector[k] = (vector[k] * one - (rows[k, k + 1 :] * vector[k + 1 :]).sum()) // rows[k, k]
        for _ in range(2):
            length = max(math.isqrt(int((vector * vector).sum())), 1)
            vector = vector * one // length
            for other in like:
                vector = vector - (vector * other).sum() // one * other // one
    length = math.isqrt(int((vector * vector).sum()))
    return vector * one // length


@dataclass(frozen=True)
class Whitening:
    """Exact mean and covariance of ``n`` vectors, and their components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    explained: np.ndarray

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exactly."""
        most = self.n * int(np.abs(rows).max(initial=0)) + max((abs(int(s)) for s in self.sums), default=0)
        kind = np.int64 if most**2 * max(rows.shape[1], 1) < 1 << 63 else object
        return rows.astype(kind) * self.n - self.sums.astype(kind)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(float) @ self.axes / self.spread


def fit(spark: SparkSession, vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit on vectors of whole numbers (one column), each row counting once.

    Components without any variance are left out, so equal vectors have none.
    """
    n, sums, products = _moments(vectors, size)
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    shared = math.gcd(*(int(x) for x in scatter.flat))
    matrix = scatter // shared
    roots, found = greatest_roots(characteristic_polynomial(spark, matrix), components), []
    for k, root in enumerate(roots):
        # Equal eigenvalues have components at right angles to each other.
        found.append(component(matrix, root, [found[i] for i in range(k) if roots[i] == root]))
    unit = 1 << WORK_BITS
    axes = np.array([[int(x) / unit for x in vector] for vector in found]).T
    spread = np.array([math.sqrt(root * shared / (n * n << ROOT_BITS)) for root in roots])
    return Whitening(n, sums, axes, spread, np.array([root * shared / (trace << ROOT_BITS) for root in roots]))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured on ``vectors``."""
    size, width = len(model.sums), len(model.spread)
    if not width:
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size)
            rows = np.column_stack([model.whiten(model.deviations(rows)), np.ones(len(rows))])
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "total"])

    total = np.zeros((width + 1, width + 1))
    for i, j, x in vectors.mapInArrow(add, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        total[i, j] = x / model.n
    mean = total[width, :width]
    return float(np.abs(total[:width, :width] - np.outer(mean, mean) - np.eye(width)).max(initial=0))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the id, ``component`` from 1, and ``whitened``.

    Entries count in whole steps of 1/64, rounded down. The model is fitted on each
    distinct vector once. ``n`` is their number, ``deviation`` the sum of squares of
    ``n`` times a vector's distance from the mean, ``explained`` a component's share of
    the variance, and ``identity_error`` how far the whitened vectors' covariance is from
    the identity at most.

    Rows are left out if their vector is null, shorter than the longest one, or holds a null,
    infinite or undefined entry or one beyond 2**50. Ids may be null or repeated, other
    columns are ignored, and vectors that are all equal have no components and so no rows.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def round_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, steps = whole_steps(batch.column(0), size)
            cuts = pa.array(np.arange(len(steps) + 1) * size, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(cuts, pa.array(steps.ravel()))], names=["steps"])

    fitted = staged(vectors.select("vector").mapInArrow(round_down, "steps array<long>").distinct(), "vectors")
    model = fit(rows.sparkSession, fitted, max(size, 0), components)
    error = identity_error(fitted, model)
    width = len(model.spread)
    fields = [("component", IntegerType()), ("n", LongType()), ("deviation", DecimalType(38, 0)), ("whitened", DoubleType())]
    fields += [("explained", DoubleType()), ("identity_error", DoubleType())]
    schema = StructType([StructField(id_col, vectors.schema["id"].dataType)] + [StructField(*field) for field in fields])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, steps = whole_steps(batch.column(1), size)
            apart = model.deviations(steps)
            squares = [Decimal(int(x)) for x in (apart * apart).sum(axis=1)]
            owner = np.repeat(np.arange(len(at)), width)
            columns = [
                batch.column(0).take(pa.array(at[owner])),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(at))),
                pa.array(np.full(len(owner), model.n, dtype=np.int64)),
                pa.array(squares, pa.decimal128(38, 0)).take(pa.array(owner)),
                pa.array(model.whiten(apart).ravel()),
                pa.array(np.tile(model.explained, len(at))),
                pa.array(np.full(len(owner), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return vectors.mapInArrow(project, schema)
