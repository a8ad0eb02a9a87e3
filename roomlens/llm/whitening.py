"""Principal components and whitening of embeddings from an exact characteristic polynomial.

Embeddings are rounded down to a grid, so their scatter matrix consists of whole numbers and
Spark sums it without error. Its characteristic polynomial is computed modulo many primes, one
task for a few primes, by reduction to Hessenberg form, and put together by Chinese
remaindering. All its roots are real, so sign changes after a shift count the roots
above any point exactly; bisection with these counts finds the largest roots. Each component
follows by inverse iteration on the nearly singular matrix in decimals of 60 digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.llm.vectors import common_length, finite_rows
from roomlens.session import ship_package

GRID = 1024
OFFSET = 100000
#: Entries from this many grid steps on count as not finite.
LARGEST = 1 << 31
DIGITS = 60
#: Roots are found to within the trace divided by two to this power.
ROOT_BITS = 110
PRIMES_PER_TASK = 8


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with grid sums ``sums``, and one row of ``directions`` for every variance above zero."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def on_grid(vectors: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their entries in whole grid steps, without the offset."""
    usable, matrix = finite_rows(vectors, length)
    steps = np.floor(GRID * matrix)
    small = (np.abs(steps) < LARGEST).all(axis=1)
    usable[usable] = small
    return usable, steps[small].astype(np.int64)


def _products(steps: np.ndarray) -> np.ndarray:
    """``steps.T @ steps`` as Python integers. Halves of 16 bits keep the products of a batch exact in doubles."""
    high = (steps + (1 << 15)) >> 16
    halves = (steps - (high << 16)).astype(float), high.astype(float)
    total = np.zeros((steps.shape[1],) * 2, object)
    for i, one in enumerate(halves):
        for j, two in enumerate(halves):
            if one.any() and two.any():
                total += (one.T @ two).astype(np.int64).astype(object) << 16 * (i + j)
    return total


def _sums(df: DataFrame, column: str, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of usable vectors, their sums and their summed products, all exact."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((length + 1,) * 2, object)
        for batch in batches:
            for at in range(0, len(batch), 1 << 13):
                steps = on_grid(batch[column].iloc[at:at + (1 << 13)], length)[1]
                total += _products(np.hstack((steps, np.ones((len(steps), 1), np.int64))))
        i, j = np.triu_indices(length + 1)
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(v)) for v in total[i, j]]})

    summed = df.select(column).mapInPandas(partial, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    full = np.zeros((length + 1,) * 2, object)
    for row in summed.collect():  # half the square of the vectors' length
        full[row.i, row.j] = full[row.j, row.i] = int(row.total)
    return full[length, length], full[length, :length], full[:length, :length]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(xI - matrix)`` modulo a prime below 2**31, constant term first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        swap = [m, m + filled[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m]) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    below = np.ones(0, np.int64)
    for k in range(1, size + 1):
        below = np.append(below * (h[k - 1, k - 2] if k > 1 else 1) % prime, 1)
        weights = below * h[:k, k - 1] % prime
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % prime).sum(axis=0)) % prime
    return leading[size]


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``."""
    small = np.ones(math.isqrt(limit) + 1, bool)
    small[:2] = False
    for i in range(2, math.isqrt(len(small)) + 1):
        small[i * i::i] = False
    divisors = np.flatnonzero(small)
    found: list[int] = []
    while len(found) < count:
        limit -= 1
        if (limit % divisors).all():
            found.append(limit)
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(xI - matrix)``, constant term first, for whole-number matrices without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Sums of products of eigenvalues are largest when all eigenvalues are equal.
    bits = size * ((trace // size + 2).bit_length()) + 1
    primes = primes_below(1 << 31, bits // 30 + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in batch["id"]:
                own = primes[k * PRIMES_PER_TASK:(k + 1) * PRIMES_PER_TASK]
                yield pd.DataFrame({"prime": own, "coefficients": [polynomial_modulo(matrix, p) for p in own]})

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    residues = spark.range(0, tasks, 1, tasks).mapInPandas(reduce, "prime bigint, coefficients array<bigint>")
    total, modulus = np.zeros(size + 1, object), 1
    for prime, coefficients in residues.collect():
        step = (np.array(coefficients, object) - total) * pow(modulus, -1, prime) % prime
        total, modulus = total + step * modulus, modulus * prime
    # Coefficients alternate in sign: take the residue on the side where each one lies.
    return [int(-(-c % modulus) if (size - k) % 2 else c) for k, c in enumerate(total)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, repeated ones counted, for polynomials with real roots only."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, start - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots in falling order, repeated ones repeated; no root may be negative."""
    size = len(polynomial) - 1
    zeros = next(k for k, c in enumerate(polynomial) if c)
    trace = -polynomial[size - 1]
    scale = max(0, ROOT_BITS - trace.bit_length())
    fine = [c << scale * (size - k) for k, c in enumerate(polynomial)][zeros:]
    known = {0: size - zeros, (trace << scale) + 1: 0}
    roots = []
    for nth in range(1, min(count, size - zeros) + 1):
        low = max(p for p, above in known.items() if above >= nth)
        high = min(p for p, above in known.items() if above < nth)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(fine, middle)
            low, high = (middle, high) if known[middle] >= nth else (low, middle)
        roots.append(Decimal(low + high) / (2 << scale))
    return roots + [Decimal(0)] * (min(count, size) - len(roots))


def _null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray], seed: int) -> np.ndarray:
    """Unit vector that ``matrix - root`` sends nearly to zero, at right angles to ``others``."""
    size = len(matrix)
    left = matrix - np.diag([root] * size)
    tiny = (abs(root) + 1).scaleb(8 - DIGITS)
    order = list(range(size))
    for k in range(size):
        pivot = max(range(k, size), key=lambda r: abs(left[r, k]))
        left[[k, pivot]] = left[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        if abs(left[k, k]) < tiny:
            left[k, k] = tiny
        left[k + 1:, k] /= left[k, k]
        left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:])
    vector = np.array([Decimal(float(v)) for v in np.random.default_rng(seed).normal(size=size)], object)
    for _ in range(3):
        vector = vector[order]
        for k in range(1, size):
            vector[k] -= left[k, :k] @ vector[:k]
        for k in range(size - 1, -1, -1):
            vector[k] = (vector[k] - left[k, k + 1:] @ vector[k + 1:]) / left[k, k]
        for _ in range(2):
            vector = vector / (vector @ vector).sqrt()
            for other in others:
                vector = vector - other * (other @ vector)
        vector = vector / (vector @ vector).sqrt()
    return vector


def fit_whitening(df: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Fit on every vector of ``df`` that has finite entries and the most frequent length.

    Only sums of the vectors' products reach the driver. Vectors of up to a few hundred entries are practical.
    """
    spark = df.sparkSession
    ship_package(spark)
    length = common_length(df, column)
    n, sums, products = _sums(df, column, length) if length else (0, np.zeros(0, object), np.zeros((0, 0), object))
    scatter = n * products - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    if not trace:
        none = np.zeros(0)
        return Whitening(n, sums, np.zeros((0, length)), none, none, None)
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        roots = [r for r in largest_roots(characteristic_polynomial(spark, scatter), components) if r]
        exact = np.array([[Decimal(v) for v in row] for row in scatter], object)
        for k, root in enumerate(roots):
            found.append(_null_vector(exact, root, found, k))
        variances = np.array([float(r / n / n) for r in roots])
        explained = np.array([float(r / trace) for r in roots])
        covariance = (exact / (Decimal(n) * n)).astype(float)
    directions = np.array(found).astype(float)
    scaled = directions / np.sqrt(variances)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(roots))).max()
    return Whitening(n, sums, directions, variances, explained, float(error))


def whiten(df: DataFrame, model: Whitening, id_column: str, column: str = "embedding") -> DataFrame:
    """``(id, deviation, whitened)`` for every vector of the fitted length with finite entries; others go.

    ``whitened`` has one entry for each component, by falling variance, and is empty where all fitted vectors are equal.
    ``deviation`` is the exact squared distance from the mean, times the squared number of fitted vectors. Repeated rows and rows
    without an id are kept. Entries of 2**31 grid steps or more count as not finite.
    """
    n, sums, length = model.n, model.sums, len(model.sums)
    ship_package(df.sparkSession)
    mean = np.array([float(Decimal(int(s)) / n) for s in sums])
    scaled = model.directions / np.sqrt(model.variances)[:, None]
    constant = int((sums * sums).sum())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            usable, steps = on_grid(batch["vector"], length)
            if n == 0 or not usable.any():
                continue
            # The sum of (n x - S)^2, multiplied out: only whole rows need integers of any size.
            squares = (steps.astype(object) ** 2).sum(axis=1) if np.abs(steps).max() >= 1 << 24 else (steps ** 2).sum(axis=1)
            crossed = steps.astype(object) @ sums
            deviation = [Decimal(n * n * int(a) - 2 * n * int(b) + constant) for a, b in zip(squares, crossed)]
            yield pd.DataFrame({"id": batch["id"][usable], "deviation": deviation, "whitened": list((steps - mean) @ scaled.T)})

    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    return rows.mapInPandas(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")
