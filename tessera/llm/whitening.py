"""Whitening of embeddings with exactly determined components.

Vectors are taken as whole numbers (entries times 64, rounded down), so their sums,
their scatter matrix and its characteristic polynomial are exact, in whatever order
the machines add.  Every run gives the same components, also for eigenvalues that
nearly coincide.

1. Each distinct vector counts once.  Tasks add up its sums and products.
2. The polynomial is found modulo many primes, each by reducing the matrix to
   Hessenberg form, and put together by the Chinese remainder theorem.
3. All its roots are real, so the sign changes of its shifted coefficients count the
   roots above any point.  Halving intervals isolates the largest roots and then
   narrows them down to 128 binary places.
4. Inverse iteration in long decimal numbers gives each root's component.

Steps 2 to 4 grow with the fourth power of the dimension and suit vectors of up to a
few hundred entries.  They don't grow with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import count, islice
from math import prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir, ship_package
from tessera.sources.tables import read_table, stored

STEPS = 64          # steps of a vector entry per unit
LARGEST = 2.0**56   # entries from here on don't fit whole numbers
LIMB_BITS = 40      # exact sums travel in pieces of so many bits
ROOT_BITS = 128     # binary places of the roots
DIGITS = 100        # decimal digits while solving for components


@dataclass
class Fit:
    """Number and sums of the distinct vectors, and their components: unit vectors
    (one per row) with the variance along each and its share of the whole."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray


# --- exact sums over all vectors ---------------------------------------------

def whole_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of the rows whose vector is complete and finite, ``x`` in whole steps."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))) & (F.size(vector) > 0)
    return table.where(vector.isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.transform(vector, lambda c: F.floor(c * STEPS)).alias("x"))


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def product_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all columns, those of a column of ones in front."""
    largest = max(int(x.max()), -int(x.min()), 1)
    exact_in_floats = largest**2 * len(x) < 2**53
    x = np.column_stack([np.ones(len(x), np.int64), x]).astype(float if exact_in_floats else object)
    return (x.T @ x).astype(np.int64 if exact_in_floats else object).astype(object)


def limbs(value: int) -> Iterator[tuple[int, int]]:
    """A whole number in pieces that can be added apart: (power, piece)."""
    power = 0
    while abs(value) >> LIMB_BITS:
        yield power, value & (1 << LIMB_BITS) - 1
        value, power = value >> LIMB_BITS, power + 1
    yield power, value


def total_products(vectors: DataFrame, dimension: int) -> np.ndarray:
    """``product_sums`` of a whole table of vectors ``x``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product_sums(matrix_of(b.column(0))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            cells = [(i, j, *limb) for i in range(dimension + 1) for j in range(i + 1) for limb in limbs(total[i, j])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*cells)], ["i", "j", "power", "piece"])

    total = np.zeros((dimension + 1, dimension + 1), object)
    cells = vectors.select("x").mapInArrow(add, "i long, j long, power long, piece long").groupBy("i", "j", "power")
    for i, j, power, piece in cells.agg(F.sum("piece")).collect():
        total[i, j] += piece << LIMB_BITS * power
    return total + np.tril(total, -1).T


# --- characteristic polynomial -----------------------------------------------

def is_prime(n: int) -> bool:
    """Whether an odd number below 2**32 is prime (Miller-Rabin; three bases suffice there)."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    return all(pow(a, n - 1 >> twos, n) == 1 or any(pow(a, n - 1 >> k, n) == n - 1 for k in range(1, twos + 1))
               for a in (2, 7, 61))


def polynomials_modulo(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients, highest power first, of the characteristic polynomial of an
    integer matrix modulo each of some 31-bit primes."""
    p = np.array(primes, np.int64)
    h = np.array([[[v % q for v in row] for row in matrix] for q in primes], np.int64)
    size, row, cube = len(matrix), p[:, None], p[:, None, None]
    for k in range(1, size - 1):
        for q in np.flatnonzero(h[:, k, k - 1] == 0):
            others = np.flatnonzero(h[q, k:, k - 1])
            if len(others):
                swap = [k, k + others[0]]
                h[q, swap] = h[q, swap[::-1]]
                h[q][:, swap] = h[q][:, swap[::-1]]
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, k, k - 1], primes)])
        factors = h[:, k + 1:, k - 1] * inverse[:, None] % row
        h[:, k + 1:] = (h[:, k + 1:] - factors[:, :, None] * h[:, None, k] % cube) % cube
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factors[:, None] % cube).sum(2)) % row
    minors = [np.zeros((len(primes), size + 1), np.int64)]  # lowest power first
    minors[0][:, 0] = 1
    for k in range(size):
        new = np.roll(minors[k], 1, axis=1) - minors[k] * h[:, k, k, None] % row
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new -= minors[i] * (h[:, i, k] * below % p)[:, None] % row
        minors.append(new % row)
    return minors[-1][:, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients, highest power first, for an integer matrix without negative
    eigenvalues.  Groups of primes are separate tasks."""
    size = len(matrix)
    mean = -(-sum(matrix[i][i] for i in range(size)) // size)
    bits = size * (1 + mean).bit_length()  # no coefficient exceeds (1 + mean eigenvalue) ** size
    primes = list(islice(filter(is_prime, count(2**31 - 1, -2)), bits // 30 + 1))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mine = batch["prime"].tolist()
            yield pd.DataFrame({"prime": mine, "coefficients": polynomials_modulo(matrix, mine).tolist()})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
             .mapInPandas(reduce, "prime long, coefficients array<long>").collect())
    modulus = prod(primes)
    parts = [(modulus // q * pow(modulus // q, -1, q), residues) for q, residues in found]
    values = [sum(unit * residues[k] for unit, residues in parts) % modulus for k in range(size + 1)]
    return [v if k % 2 == 0 else -(-v % modulus) for k, v in enumerate(values)]


# --- roots and components ------------------------------------------------------

def value_at(polynomial: list[int], x: int) -> int:
    total = 0
    for c in polynomial:
        total = total * x + c
    return total


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, by the sign changes of the polynomial moved there."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += x * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[int]:
    """The largest positive roots, falling, in units of 2**-ROOT_BITS, each as often
    as it occurs.  All roots must be real and none negative."""
    while not polynomial[-1]:
        polynomial = polynomial[:-1]
    scaled = [c << ROOT_BITS * k for k, c in enumerate(polynomial)]
    top = -scaled[1] if len(scaled) > 1 else 0  # the sum of all roots
    roots: list[int] = []
    intervals = [(0, top, len(polynomial) - 1, 0)]  # (low, high], roots above each end
    while intervals and len(roots) < wanted:
        low, high, above_low, above_high = intervals.pop()
        if above_low == above_high:
            continue
        if above_low == above_high + 1:
            roots.append(narrowed(scaled, low, high))
        elif high - low == 1:
            roots += [high] * (above_low - above_high)
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots[:wanted]


def narrowed(polynomial: list[int], low: int, high: int) -> int:
    """The single root in (low, high], rounded up."""
    sign = value_at(polynomial, high) > 0
    if not value_at(polynomial, high):
        return high
    while high - low > 1:
        middle = (low + high) // 2
        value = value_at(polynomial, middle)
        if not value:
            return middle
        low, high = (low, middle) if (value > 0) == sign else (middle, high)
    return high


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a nearly singular system of decimal numbers, of any length."""
    work = np.column_stack([matrix, right])
    size = len(work)
    for k in range(size):
        best = k + int(np.argmax(np.abs(work[k:, k])))
        work[[k, best]] = work[[best, k]]
        work[k, k] = work[k, k] or Decimal(10)**-DIGITS
        work[k + 1:, k:] -= np.outer(work[k + 1:, k] / work[k, k], work[k, k:])
    x = work[:, size]
    for k in range(size - 1, -1, -1):
        x[k] = (x[k] - work[k, k + 1:size] @ x[k + 1:]) / work[k, k]
    return x


def components(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvector for each root, by inverse iteration at right angles to those before."""
    rng, found = np.random.default_rng(1), []
    with localcontext(prec=DIGITS):
        entries = np.array([[Decimal(v) for v in row] for row in matrix.tolist()])
        for root in roots:
            shifted = entries - np.diag([Decimal(root) / 2**ROOT_BITS] * len(matrix))
            vector = np.array([Decimal(int(v)) for v in rng.integers(1, 1000, len(matrix))])
            for _ in range(2):
                vector = solve(shifted, vector)
                for _ in range(2):
                    for other in found:
                        vector = vector - (vector @ other) * other
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(roots), len(matrix))


def fit(distinct: DataFrame, dimension: int, wanted: int) -> Fit:
    """Components of a table of distinct vectors ``x``; directions without variance are left out."""
    totals = total_products(distinct, dimension)
    n, sums = totals[0, 0], totals[0, 1:]
    scatter = n * totals[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(distinct.sparkSession, scatter.tolist()), wanted) if trace else []
    scale = 2**ROOT_BITS
    return Fit(n, sums.tolist(), components(scatter, roots), np.array([r / (scale * n * n) for r in roots]),
               np.array([r / (scale * trace) for r in roots]))


# --- whitening -------------------------------------------------------------------

def centred(x: np.ndarray, model: Fit) -> np.ndarray:
    """n times the distance of vectors from the mean, exact."""
    bound = model.n * max(int(x.max()), -int(x.min())) + max(map(abs, model.sums))
    kind = np.int64 if bound * bound * x.shape[1] < 2**63 else object
    return x.astype(kind) * model.n - np.array(model.sums, kind)


def projected(distances: np.ndarray, model: Fit) -> np.ndarray:
    return (distances.astype(float) / model.n) @ model.directions.T / np.sqrt(model.variances)


def largest_identity_error(distinct: DataFrame, model: Fit) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        white = (projected(centred(matrix_of(b.column(0)), model), model) for b in batches if b.num_rows)
        total = sum(w.T @ w for w in white)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], ["cell", "part"])

    k = len(model.variances)
    cells = distinct.select("x").mapInArrow(add, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total"))
    off = F.abs(F.col("total") / model.n - F.when(F.col("cell") % (k + 1) == 0, 1.0).otherwise(0.0))
    return cells.agg(F.max(off)).first()[0]


WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def whiten(table: DataFrame, wanted: int = 16) -> DataFrame:
    """One row per vector and component, up to ``wanted`` components:
    ``(vec_id, component, n, deviation, whitened, explained, identity_error)``.

    ``n`` is the number of distinct vectors.  ``deviation`` is the squared distance from
    the mean times n squared (null beyond 38 digits), ``whitened`` the coordinate along the component in
    standard deviations, ``explained`` the component's share of the variance.
    Components have either sign, the same for all rows.

    Left out are vectors that are null or empty, that hold a null, a non-finite or an enormous
    entry (2**56 or more), or whose length isn't the most frequent one among
    distinct vectors.  Repeated rows give rows each.  There are only as many components
    as directions with variance, so equal vectors or an empty table give no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    vectors = whole_vectors(table)
    distinct = stored(vectors.select("x").distinct(), f"{new_work_dir(spark, 'whitening')}/distinct")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not lengths:
        return spark.createDataFrame([], WHITENED)
    distinct, vectors = [df.where(F.size("x") == lengths["length"]) for df in (distinct, vectors)]
    model = fit(distinct, lengths["length"], wanted)
    k = len(model.variances)
    if not k:
        return spark.createDataFrame([], WHITENED)
    error = largest_identity_error(distinct, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = centred(matrix_of(batch.column("x")), model)
                squares = (distances * distances).sum(1).tolist()
                exact = pa.array([Decimal(v) if v < 10**38 else None for v in squares], pa.decimal128(38, 0))
                rows = pa.array(np.repeat(np.arange(batch.num_rows), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                     exact.take(rows), pa.array(projected(distances, model).ravel()),
                     pa.array(np.tile(model.shares, batch.num_rows))],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    rows = vectors.mapInArrow(project, "vec_id long, component int, deviation decimal(38,0), whitened double, explained double")
    return rows.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
                       F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their sixteen strongest components."""
    white = whiten(read_table(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
