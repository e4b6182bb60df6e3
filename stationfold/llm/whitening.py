"""Whitening of integer vectors by principal components that are exact up to the last rounding.

The scatter matrix of integer vectors has integer entries, which Spark sums without
error. Its characteristic polynomial is computed modulo many primes, by reduction to
Hessenberg form, and put together by Chinese remaindering. All roots are real, so the
sign changes of the shifted polynomial count those above any value; halving intervals
isolates the eigenvalues to far more digits than a double has. Inverse iteration at
such an eigenvalue gives the component.

The matrix has one row per dimension. It is small next to the data, and all that the
session's driver ever holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationfold.session import materialize

# Eigenvalues are isolated to this many bits, relative to the largest.
ROOT_BITS = 160
# Decimal digits of the inverse iteration.
DIGITS = 60
# Whole numbers up to this are exact as doubles.
_EXACT = 1 << 53


def usable(vector: Column) -> Column:
    """Whether a vector of floating-point numbers is there and has no missing or infinite entry."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(broken, F.lit(True))


def scatter(vectors: DataFrame, centre: list[int]) -> tuple[list[int], list[list[int]]]:
    """Sums and sums of products of ``vectors`` (vector: array<long>) less ``centre``, exactly.

    Each task multiplies blocks small enough for doubles to be exact; Spark adds up the whole numbers.
    """
    size = len(centre)
    upper = np.triu_indices(size)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["vector"].to_numpy()).astype(np.int64) - np.array(centre, np.int64)
            rows = _EXACT // max(1, int(np.abs(x).max())) ** 2
            # Entries too large for that are multiplied row by row as whole numbers of any length.
            kind = np.float64 if rows else object
            for some in np.split(x, range(max(rows, 1), len(x), max(rows, 1))):
                products = (some.T.astype(kind) @ some.astype(kind))[upper]
                numbers = [*some.astype(object).sum(axis=0), *products]
                yield pd.DataFrame({"at": range(len(numbers)), "n": [str(int(n)) for n in numbers]})

    parts = vectors.select("vector").mapInPandas(sums, "at int, n string")
    added = parts.groupBy("at").agg(F.sum(F.col("n").cast("decimal(38, 0)")).alias("n"))
    total = {r["at"]: int(r["n"]) for r in added.collect()}
    products = [[0] * size for _ in range(size)]
    for k, (i, j) in enumerate(zip(*(u.tolist() for u in upper), strict=True)):
        products[i][j] = products[j][i] = total[size + k]
    return [total[i] for i in range(size)], products


def _is_prime(n: int) -> bool:
    """For odd numbers below 2**31."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31, from the largest down, whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomials_modulo(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """The characteristic polynomial of ``matrix`` modulo each prime: a row of coefficients, the constant first."""
    size, count = len(matrix), len(primes)
    p = np.array(primes, np.int64)[:, None]
    h = np.array([[[entry % q for entry in row] for row in matrix] for q in primes], np.int64)
    every = np.arange(count)
    for m in range(1, size - 1):
        # Bring an entry other than 0 below the diagonal, by the same exchange of rows and columns.
        pivot = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        h[every, m], h[every, pivot] = h[every, pivot], h[every, m]
        h[every, :, m], h[every, :, pivot] = h[every, :, pivot], h[every, :, m]
        inverse = np.array([pow(int(a), -1, q) if a else 0 for a, q in zip(h[:, m, m - 1], primes, strict=True)], np.int64)
        factors = h[:, m + 1 :, m - 1] * inverse[:, None] % p
        h[:, m + 1 :] = (h[:, m + 1 :] - factors[:, :, None] * h[:, m, None, :] % p[:, :, None]) % p[:, :, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * factors[:, None, :] % p[:, :, None]).sum(axis=2)) % p
    # Polynomials of the leading blocks, each from those before it.
    poly = np.zeros((count, size + 1, size + 1), np.int64)
    poly[:, 0, 0] = 1
    below = np.ones((count, 0), np.int64)
    for k in range(1, size + 1):
        if k > 1:
            # Products of the entries under the diagonal from each block's end to this one.
            below = np.concatenate((below, np.ones((count, 1), np.int64)), axis=1) * h[:, k - 1, k - 2, None] % p
        weights = np.concatenate((below * h[:, : k - 1, k - 1] % p, h[:, k - 1, k - 1, None]), axis=1)
        poly[:, k, 1:] = poly[:, k - 1, :-1]
        poly[:, k] = (poly[:, k] - (weights[:, :, None] * poly[:, :k] % p[:, :, None]).sum(axis=1)) % p
    return poly[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients, the constant first, of a symmetric matrix of whole numbers without negative eigenvalues.

    Tasks share out the primes. Each coefficient is a sum of products of eigenvalues, at most what equal ones would give.
    """
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    primes = primes_beyond(2 * max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1)))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            some = batch["prime"].tolist()
            yield pd.DataFrame({"prime": some, "rest": list(polynomials_modulo(matrix, some))})

    rests = spark.createDataFrame([(q,) for q in primes], "prime long").mapInPandas(reduce, "prime long, rest array<long>").collect()
    product, coefficients = 1, [0] * (size + 1)
    for q in primes:
        product *= q
    for q, rest in rests:
        others = product // q
        unit = others * pow(others, -1, q)
        coefficients = [(c + r * unit) % product for c, r in zip(coefficients, rest, strict=True)]
    return [c - product if 2 * c > product else c for c in coefficients]


def _scaled(polynomial: list[int], bits: int) -> list[int]:
    """The polynomial whose roots are 2**bits times as large."""
    return [c << bits * (len(polynomial) - 1 - i) for i, c in enumerate(polynomial)]


def roots_above(polynomial: list[int], value: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``value``: the sign changes after a shift by it."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += value * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int, int]]:
    """(root, bits, multiplicity), falling, of the ``most`` largest positive roots; each root is given times 2**bits.

    All roots must be real and none negative. Roots that agree to 64 bits of the largest count as one.
    """
    polynomial = polynomial[next(i for i, c in enumerate(polynomial) if c) :]
    if len(polynomial) == 1:
        return []
    largest = (-polynomial[-2]).bit_length()
    coarse, fine = max(0, 64 - largest), max(0, ROOT_BITS - largest)
    rough, exact = _scaled(polynomial, coarse), _scaled(polynomial, fine)
    found: list[tuple[int, int, int]] = []
    # Intervals (low, high] with the numbers of roots above either end, the uppermost last.
    todo = [(0, 1 << (largest + coarse), len(polynomial) - 1, 0)]
    while todo and sum(r[2] for r in found) < most:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if above_low - above_high > 1 and high - low > 1:
            middle = (low + high) // 2
            above = roots_above(rough, middle)
            todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
            continue
        low, high = low << (fine - coarse), high << (fine - coarse)
        while above_low - above_high == 1 and high - low > 1:
            middle, value = (low + high) // 2, 0
            for c in reversed(exact):
                value = value * middle + c
            # The sign tells whether the number of roots above is odd.
            if value and (value < 0) == (above_low % 2 == 1):
                low = middle
            else:
                high = middle
        found.append((high, fine, above_low - above_high))
    return found


def null_vectors(matrix: list[list[int]], root: Decimal, count: int) -> list[np.ndarray]:
    """``count`` orthogonal unit vectors that ``matrix`` multiplies by its eigenvalue ``root``, by inverse iteration."""
    size = len(matrix)
    m = np.array([[Decimal(e) for e in row] for row in matrix], object)
    m[range(size), range(size)] -= root
    order = np.arange(size)
    tiny = Decimal(10) ** -DIGITS
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(m[k:, k])))
        m[[k, pivot]], order[[k, pivot]] = m[[pivot, k]], order[[pivot, k]]
        m[k, k] = m[k, k] or tiny
        m[k + 1 :, k] /= m[k, k]
        m[k + 1 :, k + 1 :] -= np.outer(m[k + 1 :, k], m[k, k + 1 :])
    found: list[np.ndarray] = []
    for n in range(count):
        x = np.array([Decimal((i + 1) * (n + 3) % 101 + 1) for i in range(size)], object)
        for _ in range(3):
            x = x[order]
            for k in range(size):
                x[k + 1 :] -= m[k + 1 :, k] * x[k]
            for k in reversed(range(size)):
                x[k] = (x[k] - (m[k, k + 1 :] * x[k + 1 :]).sum()) / m[k, k]
            for earlier in found:
                x = x - earlier * (earlier * x).sum()
            x = x / (x * x).sum().sqrt()
        found.append(x)
    return found


def principal_components(spark: SparkSession, matrix: list[list[int]], most: int) -> list[tuple[Decimal, np.ndarray]]:
    """(eigenvalue, unit eigenvector) of the ``most`` largest positive eigenvalues, falling."""
    found = []
    roots = largest_roots(characteristic_polynomial(spark, matrix), most)
    with localcontext(prec=2 * DIGITS):
        for root, bits, count in roots:
            value = Decimal(root) / (1 << bits)
            found += [(value, v) for v in null_vectors(matrix, value, count)]
    return found[:most]


def whiten(spark: SparkSession, vectors: DataFrame, most_components: int = 32) -> DataFrame:
    """The whitened components of ``vectors`` (vec_id, vector: array<long>), one row per vector and component.

    Columns: vec_id, component (from 1, by falling eigenvalue), n (vectors in all),
    deviation (squared distance of n times the vector from the sum of all, exact),
    whitened, explained (the component's share of the variance) and
    identity_error (the largest difference between the covariance of the whitened
    values and the identity, over all rows). Components without variance are left
    out, so equal vectors, and an empty table, give no rows. Vectors must not be
    NULL or hold NULL. If they differ in length, those of the most common length
    count (the longest of several). Repeated rows count each time.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.where("length > 0").orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    size, n = usual
    vectors = vectors.where(F.size("vector") == size)
    # Entries are taken from some vector on, which keeps them short and changes no covariance.
    centre = list(vectors.select("vector").first()[0])
    sums, products = scatter(vectors, centre)
    matrix = [[n * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    components = principal_components(spark, matrix, most_components)
    if not components:
        return spark.createDataFrame([], schema)
    with localcontext(prec=DIGITS):
        # The matrix is n * n times the covariance.
        axes = np.array([[float(e / (value.sqrt() / n)) for e in v] for value, v in components]).T
        trace = sum(matrix[i][i] for i in range(size))
        explained = [float(value / trace) for value, _ in components]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["vector"].to_numpy()).astype(np.int64) - np.array(centre, np.int64)
            most = n * int(np.abs(x).max()) + max(map(abs, sums))
            away = x.astype(object if most >= 1 << 63 else np.int64) * n - np.array(sums, object if most >= 1 << 63 else np.int64)
            squares = (away.astype(object if size * most**2 >= 1 << 63 else np.int64) ** 2).sum(axis=1)
            values = (away.astype(np.float64) / n) @ axes
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": [str(s) for s in squares], "values": list(values)})

    projected = vectors.select("vec_id", "vector").mapInPandas(project, "vec_id long, deviation string, values array<double>")
    projected = materialize(spark, projected, "whitened")
    error = _identity_error(projected, len(components), n)
    shares = F.array(*[F.lit(e) for e in explained])
    rows = projected.select("vec_id", F.col("deviation").cast("decimal(38, 0)").alias("deviation"), F.posexplode("values").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _identity_error(projected: DataFrame, size: int, n: int) -> float:
    """The largest absolute entry of the covariance of ``values``, which are centred, minus the identity."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.stack(batch["values"].to_numpy())
            numbers = np.concatenate((values.sum(axis=0), (values.T @ values).ravel()))
            yield pd.DataFrame({"at": range(len(numbers)), "x": numbers})

    added = projected.select("values").mapInPandas(sums, "at int, x double").groupBy("at").agg(F.sum("x").alias("x"))
    total = np.zeros(size + size * size)
    for at, x in added.collect():
        total[at] = x / n
    mean, products = total[:size], total[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())
