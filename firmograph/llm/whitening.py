"""Principal components of quantised vectors from an exact characteristic polynomial.

Entries are scaled and rounded down to integers, so the scatter matrix over all vectors is an
exact integer matrix. Its characteristic polynomial is found modulo many primes, each by
reduction to Hessenberg form in a task of its own, and put together by the Chinese remainder
theorem. All its roots are real, so Descartes' rule of signs counts them exactly and bisection
finds each to any precision. Inverse iteration with long decimals then gives the components.

Vectors that are null or hold a null, infinite or undefined entry take no part, nor do those
whose length isn't the most frequent one (of equally frequent ones the longest). The fit counts
each distinct quantised vector once. There are at most as many components as directions in which
the vectors differ; an empty table and a single vector have none.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.session import fresh_dir

ROWS_A_STEP = 4096
ROOT_BITS, DIGITS, ITERATIONS = 70, 90, 4


@dataclass(frozen=True)
class Whitening:
    """``components`` has a unit vector per row; ``values`` are variances of the quantised vectors along them."""

    scale: int
    n: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def quantised(frame: DataFrame, vector: str, scale: int) -> DataFrame:
    """All rows with ``__x``: the entries times ``scale``, rounded down; null where one isn't finite."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return frame.withColumn("__x", F.when(finite, F.transform(values, lambda c: F.floor(c * scale))))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def peak(x: np.ndarray) -> int:
    """The largest absolute value, as a Python number."""
    return max(int(x.max()), -int(x.min())) if x.size else 0


def scatter(x: np.ndarray) -> np.ndarray:
    """The exact sums of all products of two columns, as Python numbers."""
    exact = len(x) * peak(x) ** 2 < 2 ** 53
    x = x.astype(np.float64 if exact else object)
    found = x.T @ x
    return (found.astype(np.int64) if exact else found).astype(object)


def total_scatter(vectors: DataFrame, size: int) -> np.ndarray:
    """``scatter`` of all vectors with a 1 put before each, so that row 0 holds their number and sums.

    Each task adds up its own; other tasks add those, one row of the matrix each.
    """
    schema = "line int, sums array<string>"

    def rows(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([[str(v) for v in x] for x in sums.values()], pa.list_(pa.string()))],
                                          names=["line", "sums"])

    def own(batches):
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for at in range(0, len(batch), ROWS_A_STEP):
                x = matrix(batch.column(0).slice(at, ROWS_A_STEP))
                total += scatter(np.concatenate([np.ones((len(x), 1), np.int64), x], 1))
        yield rows(dict(enumerate(total)))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[line] = sums.get(line, 0) + np.array([int(v) for v in x], object)
        yield rows(sums)

    lines = vectors.select("x").mapInArrow(own, schema).repartition("line").mapInArrow(add, schema).collect()
    total = np.zeros((size + 1, size + 1), object)
    for r in lines:
        total[r["line"]] = [int(v) for v in r["sums"]]
    return total


def in_tasks(spark: SparkSession, count: int, function: Callable[[int], list]) -> list[list[str]]:
    """``function`` of 0 to ``count`` - 1, each a short list whose items return as text."""
    def run(batches):
        for batch in batches:
            made = [[str(x) for x in function(i)] for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.list_(pa.string()))], names=["id", "made"])

    return [r["made"] for r in sorted(spark.range(count).mapInArrow(run, "id long, made array<string>").collect())]


def polynomial_modulo(m: list[list[int]], p: int) -> list[int]:
    """Coefficients of det(xI - m) modulo the prime ``p``, the constant one first."""
    h, size = np.array([[v % p for v in row] for row in m], np.int64), len(m)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        other = k + pivots[0]
        h[[k, other]] = h[[other, k]]
        h[:, [k, other]] = h[:, [other, k]]
        times = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - times[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + h[:, k + 1:] @ times) % p

    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0], chain = 1, np.zeros(0, np.int64)
    for k in range(size):
        below = int(h[k, k - 1]) if k else 0
        chain = np.append(chain * below % p, 1)
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (h[:k + 1, k] * chain % p) @ leading[:k + 1]) % p
    return leading[size].tolist()


def primes(below: int, product: int) -> list[int]:
    """The largest primes under ``below`` whose product exceeds ``product``."""
    divisors, found = np.arange(3, int(below ** 0.5) + 2, 2), []
    p = below - 1 - below % 2
    while product > 0:
        if np.all(p % divisors):
            found.append(p)
            product //= p
        p -= 2
    return found


def characteristic_polynomial(spark: SparkSession, m: list[list[int]]) -> list[int]:
    """Coefficients of det(xI - m) for a symmetric matrix without negative eigenvalues, the constant one first."""
    size = len(m)
    # No coefficient exceeds the product of all (1 + eigenvalue), which is largest when those are equal.
    bound = (2 + sum(m[i][i] for i in range(size)) // size) ** size
    chosen = primes(1 << (62 - size.bit_length()) // 2, 2 * bound)
    residues = in_tasks(spark, len(chosen), lambda i: polynomial_modulo(m, chosen[i]))
    whole, found = 1, [0] * (size + 1)
    for p, residue in zip(chosen, residues, strict=True):
        inverse = pow(whole, -1, p)
        found = [c + whole * ((int(r) - c) * inverse % p) for c, r in zip(found, residue, strict=True)]
        whole *= p
    return [c - whole if 2 * c > whole else c for c in found]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``at``, by the signs after moving it there."""
    left, moved = polynomial[::-1], []
    while left:
        *left, rest = accumulate(left, lambda above, c: above * at + c)
        moved.append(rest)
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int, most: int) -> list[Fraction]:
    """The ``count`` largest roots that exceed 0, falling; equal ones repeat. None exceeds ``most``."""
    found: list[Fraction] = []

    def bisect(scaled: list[int], low: int, high: int) -> int:
        """The smallest number in (low, high] that fewer roots exceed than have been asked for."""
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) > len(found) else (low, middle)
        return high

    for _ in range(min(count, roots_above(polynomial, 0))):
        high = bisect(polynomial, 0, most + 1)
        bits = max(0, ROOT_BITS - high.bit_length())
        scaled = [c << bits * (len(polynomial) - 1 - i) for i, c in enumerate(polynomial)]
        found.append(Fraction(2 * bisect(scaled, (high - 1) << bits, high << bits) - 1, 2 << bits))
        most = high
    return found


def null_vector(m: list[list[int]], root: Fraction, seed: int) -> list[Decimal]:
    """A unit vector that ``m`` multiplies by ``root``: inverse iteration from a random start."""
    with localcontext() as context:
        context.prec = DIGITS
        size, shift = len(m), Decimal(root.numerator) / Decimal(root.denominator)
        a = np.array([[Decimal(v) for v in row] for row in m], object)
        a[np.arange(size), np.arange(size)] -= shift
        order = np.arange(size)
        for k in range(size):
            other = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, other]], order[[k, other]] = a[[other, k]], order[[other, k]]
            if not a[k, k]:
                a[k, k] = shift.scaleb(-DIGITS)
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= a[k + 1:, k, None] * a[k, k + 1:]
        rng = random.Random(seed)
        v = np.array([Decimal(rng.randint(-999, 999)) for _ in range(size)], object)
        for _ in range(ITERATIONS):
            v = v[order]
            for k in range(size):
                v[k + 1:] -= a[k + 1:, k] * v[k]
            for k in reversed(range(size)):
                v[k] /= a[k, k]
                v[:k] -= a[:k, k] * v[k]
            v /= (v @ v).sqrt()
        return v.tolist()


def orthonormal(vectors: list[list[str]]) -> np.ndarray:
    """Each vector without its part along earlier ones, which only equal eigenvalues leave."""
    with localcontext() as context:
        context.prec = DIGITS
        found: list[np.ndarray] = []
        for vector in vectors:
            v = np.array([Decimal(x) for x in vector], object)
            for _ in range(2):
                for u in found:
                    v = v - (u @ v) * u
                v = v / (v @ v).sqrt()
            found.append(v)
        return np.array([v.astype(np.float64) for v in found])


def fit(frame: DataFrame, vector: str = "embedding", components: int = 16, scale: int = 64) -> tuple[Whitening, DataFrame]:
    """The whitening of all vectors, and the table of distinct quantised vectors ``x`` it was fitted on.

    Only sums and matrices of the vectors' length squared reach the driver.
    """
    spark = frame.sparkSession
    path = f"{fresh_dir(spark, 'whitening')}/distinct"
    quantised(frame, vector, scale).where("__x is not null").select(F.col("__x").alias("x")).distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    length = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 0
    distinct = distinct.where(F.size("x") == size)
    total = total_scatter(distinct, size)
    n, sums = int(total[0, 0]), [int(v) for v in total[0, 1:]]
    m = [[n * int(total[i + 1, j + 1]) - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(m[i][i] for i in range(size))
    if not trace:
        return Whitening(scale, n, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0)), distinct
    unit = gcd(*(v for row in m for v in row))
    m, trace = [[v // unit for v in row] for row in m], trace // unit
    roots = largest_roots(characteristic_polynomial(spark, m), components, trace)
    found = orthonormal(in_tasks(spark, len(roots), lambda i: null_vector(m, roots[i], i)))
    return Whitening(scale, n, sums, found, np.array([float(r * unit / n ** 2) for r in roots]), np.array([float(r / trace) for r in roots])), distinct


def centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times each vector less the sums of all, exact."""
    exact = model.n * peak(x) + max(map(abs, model.sums), default=0) < 2 ** 62
    return x.astype(np.int64 if exact else object) * model.n - np.array(model.sums, np.int64 if exact else object)


def whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    return centred(x, model).astype(np.float64) @ (model.components / np.sqrt(model.values)[:, None]).T / model.n


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the whitened distinct vectors' covariance is from the identity, in its worst entry."""
    size = len(model.values)

    def products(batches):
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            w = whitened(matrix(batch.column(0)), model)
            w = np.concatenate([np.ones((len(w), 1)), w], 1)
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"])

    if not size:
        return 0.0
    total = np.zeros((size + 1) ** 2)
    for r in distinct.select("x").mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[r["place"]] = r["total"]
    total = total.reshape(size + 1, size + 1) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max())


def whiten(frame: DataFrame, model: Whitening, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of each row that has a usable vector, its ``deviation`` and its ``whitened`` vector.

    ``deviation`` sums the squares of ``n`` times the quantised entries less their sums over the
    fit; it is null where it exceeds a long. Columns of the same names are replaced.
    """
    keep = [c for c in (frame.columns if keep is None else keep) if c not in ("deviation", "whitened")]
    source = quantised(frame, vector, model.scale).where((F.size("__x") == len(model.sums)) & F.col("__x").isNotNull()).select("__x", *keep)
    schema = T.StructType([*source.schema.fields[1:], T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            x = matrix(batch.column(0))
            far = centred(x, model)
            if peak(far) ** 2 * max(1, x.shape[1]) >= 2 ** 63:
                far = far.astype(object)
            squares = [int(v) if v < 2 ** 63 else None for v in (far * far).sum(1)]
            made = whitened(x, model)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * made.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(squares, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(made.ravel()))], names=schema.names)

    return source.mapInArrow(run, schema)
