"""Whitened principal components of embeddings, from exact whole-number arithmetic.

Entries are scaled and rounded down to whole numbers, so their scatter matrix is
exact and does not depend on how the rows are spread over tasks.  Its
characteristic polynomial is computed modulo many primes, each by reduction to
Hessenberg form, and put together by the Chinese remainder theorem.  All roots of
that polynomial are real, so the number of roots above a bound is the number of
sign changes after moving the bound to zero, and halving intervals finds each
root to any precision.  A component then follows by inverse iteration on the
nearly singular matrix, in fixed-point numbers wide enough for close roots.

Adding a constant to all entries changes no result, so none is added.
"""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil, comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.tables import saved

#: Entries whose size reaches this are treated like infinite ones.
LARGEST = 2.0**62
#: Whole numbers are multiplied in digits of this many bits, in so many rows at once: sums then stay below 2**53.
DIGIT_BITS, ROWS_AT_ONCE = 20, 1 << 14
#: Bits to which a root is known, and to which roots must differ to count as different.
ROOT_BITS, DIFFERENT_BITS = 110, 60
#: Bits after the point in inverse iteration.
POINT = 320


def scatter(rows: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of whole-number rows, as Python integers."""
    total = np.zeros((rows.shape[1],) * 2, object)
    half = 1 << (DIGIT_BITS - 1)
    for at in range(0, len(rows), ROWS_AT_ONCE):
        rest, digits = rows[at : at + ROWS_AT_ONCE], []
        while rest.any():
            low = ((rest + half) & (2 * half - 1)) - half
            digits.append(low.astype(float))
            rest = (rest - low) >> DIGIT_BITS
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total = total + (a.T @ b).astype(np.int64).astype(object) * (1 << DIGIT_BITS * (i + j))
    return total


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top``."""
    small = [n for n in range(2, isqrt(top) + 1) if all(n % d for d in range(2, isqrt(n) + 1))]
    divisors, found, n = np.array(small), [], top
    while len(found) < count:
        n -= 1
        if (n % divisors).all():
            found.append(n)
    return found


def characteristic_mod(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime ``p``, highest power first, by way of Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k x k block, lowest power first.
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(size):
        own = np.roll(polynomials[k], 1)
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p
        polynomials[k + 1] = (own - (weights[:, None] * polynomials[: k + 1] % p).sum(axis=0)) % p
    return polynomials[size, ::-1].tolist()


def characteristic_polynomial(matrix: np.ndarray, spread: Callable[[Callable, list], list] = map) -> list[int]:
    """Coefficients of det(x - matrix), highest power first, for a matrix without negative eigenvalues.

    ``spread`` applies a function to a list of primes.  There are enough of them
    for the largest coefficient possible with this trace.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    bound = max(comb(size, k) * ceil(Fraction(trace, size) ** k) for k in range(size + 1))
    moduli = primes_below(1 << 31, (2 * bound + 1).bit_length() // 30 + 1)
    remainders = list(spread(lambda p: characteristic_mod(matrix, p), moduli))
    whole = prod(moduli)
    shares = [whole // p * pow(whole // p, -1, p) for p in moduli]
    found = [sum(map(operator.mul, column, shares)) % whole for column in zip(*remainders)]
    return [c - whole if 2 * c > whole else c for c in found]


def roots_above(polynomial: list[int], bound: Fraction) -> int:
    """How many roots exceed ``bound``, repeated ones counted repeatedly, if all roots are real."""
    n, d = bound.as_integer_ratio()
    size = len(polynomial) - 1
    if n:  # in units of the bound, which is then moved from 1 to 0 with sums alone
        rest, signs = [c * d**k * n ** (size - k) for k, c in enumerate(polynomial)], []
        while rest:
            *rest, last = accumulate(rest)
            signs.append(last)
    else:
        signs = polynomial
    signs = [s > 0 for s in signs if s]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def root(polynomial: list[int], number: int) -> Fraction:
    """The ``number``-th largest root (from 1) of a polynomial whose roots are all positive or zero, rounded down."""
    if roots_above(polynomial, Fraction(0)) < number:
        return Fraction(0)
    low, step = Fraction(0), Fraction(1 << polynomial[1].bit_length())  # above the sum of all roots
    while not low or step * (1 << ROOT_BITS) > low:
        if roots_above(polynomial, low + step) >= number:
            low += step
        step /= 2
    return low


def null_vectors(matrix: np.ndarray, value: Fraction, count: int) -> np.ndarray:
    """``count`` independent vectors, as columns, that ``matrix`` only scales by ``value``, by inverse iteration."""
    n, d = value.as_integer_ratio()
    size = len(matrix)
    shifted = matrix * d - np.diag([n] * size).astype(object)
    vectors = np.random.default_rng(0).integers(1, 1 << 30, (size, count)).astype(object)
    for _ in range(3):
        left, right = shifted * (1 << POINT), vectors * (1 << POINT)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, pivot]], right[[k, pivot]] = left[[pivot, k]], right[[pivot, k]]
            left[k, k] = left[k, k] or 1
            factors = left[k + 1 :, k] * (1 << POINT) // left[k, k]
            left[k + 1 :] = left[k + 1 :] - (factors[:, None] * left[k] >> POINT)
            right[k + 1 :] = right[k + 1 :] - (factors[:, None] * right[k] >> POINT)
        for k in range(size - 1, -1, -1):
            known = (left[k, k + 1 :, None] * right[k + 1 :]).sum(axis=0) if k + 1 < size else 0
            right[k] = (right[k] * (1 << POINT) - known) // left[k, k]
        largest = max(abs(v).bit_length() for v in right.flat)
        vectors = right >> max(0, largest - POINT)
    return np.array([[float(Fraction(v, 1 << POINT)) for v in row] for row in vectors])


@dataclass(frozen=True)
class Whitening:
    """A fitted model; ``values``, ``components`` and ``explained`` run from the largest variance to the smallest."""

    rows: int
    sums: list[int]
    values: list[float]
    components: np.ndarray
    explained: list[float]
    #: The largest difference between the covariance of the whitened fit rows and the identity.
    identity_error: float


#: The model of an empty table, which no vector fits.
NOTHING = Whitening(0, [], [], np.zeros((0, 0)), [], 0.0)


def whole_entries(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` of all entries, or null if one is missing, not finite or too large."""
    entry = lambda c: c.cast("double")
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) < LARGEST / scale, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(entry(c) * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added(frame: DataFrame, column: str, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``partial`` over all batches of ``column``, which has rows, added up on the executors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (partial(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if (first := next(parts, None)) is not None:
            yield pa.record_batch({"total": [pickle.dumps(sum(parts, first))]})

    parts = frame.select(column).mapInArrow(sums, "total binary").rdd
    return parts.map(lambda row: pickle.loads(row[0])).treeReduce(operator.add)


def _centred(rows: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count * rows - sums``, in 64 bits if its squares fit them and in Python integers otherwise."""
    largest = count * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if largest**2 * len(sums) < 1 << 63 else object
    return rows.astype(kind) * count - np.array(sums, kind)


def _whitened(rows: np.ndarray, count: int, sums: list[int], values: list[float], components: np.ndarray) -> np.ndarray:
    return _centred(rows, count, sums).astype(float) @ components.T / (count * np.sqrt(values))


def fit(embeddings: DataFrame, components: int = 16, scale: int = 64, vector: str = "embedding") -> Whitening | None:
    """Fit on every distinct vector once.  None if there is no usable vector.

    Vectors whose width is not the most frequent one are left out.  Directions
    without any variance cannot be whitened, so there may be fewer components
    than asked for.  Equal variances share a plane, in which any perpendicular
    directions will do.
    """
    spark = embeddings.sparkSession
    entries = embeddings.select(whole_entries(F.col(vector), scale).alias("x")).where("x IS NOT NULL")
    rows = saved(entries.distinct(), "vectors")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    if (usual := widths.first()) is None:
        return None
    rows = rows.where(F.size("x") == usual["width"])
    # A leading 1 in every row makes the scatter hold the count and the sums as well.
    total = _added(rows, "x", lambda x: scatter(np.insert(x, 0, 1, axis=1)))
    count, sums = int(total[0, 0]), total[0, 1:].tolist()
    matrix = count * total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])  # the covariance times count squared
    trace = int(np.trace(matrix))

    def spread(function: Callable, inputs: list) -> list:
        return spark.sparkContext.parallelize(inputs, len(inputs)).map(function).collect() if inputs else []

    found: list[Fraction] = []
    if trace:
        polynomial = characteristic_polynomial(matrix, spread)
        numbers = range(1, min(components, len(sums)) + 1)
        found = [r for r in spread(lambda k: root(polynomial, k), list(numbers)) if r]
    repeats: dict[Fraction, int] = {}
    for r in found:
        same = next((v for v in repeats if (v - r) * (1 << DIFFERENT_BITS) < found[0]), r)
        repeats[same] = repeats.get(same, 0) + 1
    vectors = spread(lambda pair: null_vectors(matrix, *pair), list(repeats.items()))
    directions = np.linalg.qr(np.hstack([np.zeros((len(sums), 0)), *vectors]))[0].T
    values = [float(r / count**2) for r in found]

    def products(x: np.ndarray) -> np.ndarray:
        z = np.insert(_whitened(x, count, sums, values, directions), 0, 1, axis=1)
        return z.T @ z

    moments = _added(rows, "x", products) / count
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0))
    return Whitening(count, sums, values, directions, [float(r / trace) for r in found], error)


def whiten(
    embeddings: DataFrame, model: Whitening, scale: int = 64, row_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Every usable row's ``deviation`` and ``whitened`` coordinates, one per component of ``model``.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of fit rows, or null beyond 38 digits.  Rows whose vector is missing,
    empty or of another width, or holds a missing, infinite or huge entry, are
    left out.  Repeated rows and rows without an id stay.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            exact = (_centred(x, model.rows, model.sums) ** 2).sum(axis=1).tolist()
            z = _whitened(x, model.rows, model.sums, model.values, model.components)
            yield pa.record_batch({
                row_id: batch.column(0),
                "deviation": pa.array([v if v < 10**38 else None for v in exact], pa.decimal128(38, 0)),
                "whitened": pa.array(list(z), pa.list_(pa.float64())),
            })

    rows = embeddings.select(row_id, whole_entries(F.col(vector), scale).alias("x")).where(F.size("x") == len(model.sums))
    kind = dict(embeddings.dtypes)[row_id]
    return rows.mapInArrow(transform, f"`{row_id}` {kind}, deviation decimal(38,0), whitened array<double>")
