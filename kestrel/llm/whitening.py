"""Whiten embeddings on principal components that are computed exactly.

Vectors are taken on a grid of 1/1024, so their scatter matrix is one of integers
and is summed without rounding. Its characteristic polynomial is found modulo many
primes, by reduction to Hessenberg form, and put together by the Chinese remainder
theorem. All roots of this polynomial are real, so the changes of sign among its
coefficients count the roots above any number: halving intervals encloses each
eigenvalue, multiple ones with their multiplicity, in as many digits as wanted. Its
components are then solved for in long integers.

Each prime and each eigenvalue is a task of its own. What the driver holds depends
on the length of the vectors, not on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import column
from kestrel.runtime import read_table, stored

GRID = 1024
OFFSET = 100_000
COMPONENTS = 8
# Eigenvalues of the integer scatter are enclosed to this many binary digits behind the point.
_DIGITS = 128
_LIMBS = 5
# Entries below 2**21 in blocks of 2**10 rows have products that add up exactly as doubles.
_SMALL, _BLOCK = 1 << 21, 1 << 10

_WHITE = "vec_id bigint, deviation decimal(38,0), whitened array<double>"


def _usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is whole: no entry is null, not finite or off the 64-bit grid."""
    vector = column(embeddings, "embedding").cast("array<double>")
    on_grid = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float(2**53 - 128)))
    return embeddings.select(column(embeddings, "vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")).where(F.forall("vector", on_grid))


def _grids(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    """Blocks of the vectors, all of one length, as whole numbers of grid steps."""
    length = len(vectors[0])
    for start in range(0, len(vectors), _BLOCK):
        block = vectors.slice(start, _BLOCK)
        yield np.floor(block.flatten().to_numpy(zero_copy_only=False) * GRID).astype(np.int64).reshape(len(block), length)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of any two entries, one row each; a last entry of 1 gives the sums and the count too."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors = batch.column(0)
        lengths = pc.list_value_length(vectors)
        for length in pc.unique(lengths).to_pylist():
            for grid in _grids(vectors.filter(pc.equal(lengths, length))):
                rows = np.hstack([grid, np.ones((len(grid), 1), np.int64)])
                small = (np.abs(rows) < _SMALL).all(axis=1)
                exact = rows[small].astype(float)
                large = rows[~small].astype(object)
                totals[length] = totals.get(length, 0) + (exact.T @ exact).astype(np.int64).astype(object) + (large.T @ large if len(large) else 0)
    for length, total in totals.items():
        i, j = np.triu_indices(length + 1)
        values = total[i, j]
        # Parts of 32 bits, the last one with the sign, can be added up as bigints.
        limbs = [(values >> 32 * k & (2**32 - 1) if k < _LIMBS - 1 else values >> 32 * k).astype(np.int64) for k in range(_LIMBS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), length, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), *map(pa.array, limbs)],
            names=["length", "i", "j", *(f"limb{k}" for k in range(_LIMBS))],
        )


def exact_moments(vectors: DataFrame) -> np.ndarray | None:
    """Sums of products over the vectors of the most frequent length, the longest of equals; None without vectors."""
    limbs = [f"limb{k}" for k in range(_LIMBS)]
    parts = vectors.select("vector").mapInArrow(_moments, "length int, i int, j int, " + ", ".join(f"{x} bigint" for x in limbs))
    sums = stored(parts.groupBy("length", "i", "j").agg(*[F.sum(x).alias(x) for x in limbs]), "moments")
    largest = sums.where("i = length AND j = length").orderBy(F.desc("limb1"), F.desc("limb0"), F.desc("length")).first()
    if not largest or not largest["length"]:
        return None
    total = np.zeros((largest["length"] + 1,) * 2, object)
    for row in sums.where(F.col("length") == largest["length"]).collect():
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = sum(row[x] << 32 * k for k, x in enumerate(limbs))
    return total


def _is_prime(n: int) -> bool:
    """For odd numbers from 9 to 3,215,031,750."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x != 1 and all(pow(x, 1 << k, n) != n - 1 for k in range(twos)):
            return False
    return True


def _polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, that of x**0 first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + int(below[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m]) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from those before it.
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        factors, below = np.empty(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factors[i] = int(h[i, k - 1]) * below % p
            below = below * int(h[i, i - 1]) % p
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (factors[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), that of x**0 first, for a positive semidefinite matrix of integers."""
    d, trace = len(matrix), int(np.trace(matrix))
    # The sizes of all coefficients add up to the product of (1 + eigenvalue), largest when these are equal.
    bound = 2 * (trace // d + 2) ** d
    primes, modulus, candidate = [], 1, 2**31 - 1
    while modulus <= bound:
        if _is_prime(candidate):
            primes.append((candidate,))
            modulus *= candidate
        candidate -= 2

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(residues=[_polynomial_modulo(matrix, int(p)) for p in batch["prime"]])

    coefficients, modulus = [0] * (d + 1), 1
    for p, residues in spark.createDataFrame(primes, "prime bigint").mapInPandas(reduced, "prime bigint, residues array<bigint>").collect():
        inverse = pow(modulus, -1, p)
        coefficients = [c + modulus * ((r - c) * inverse % p) for c, r in zip(coefficients, residues)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def largest_roots(coefficients: list[int], wanted: int, digits: int = _DIGITS) -> list[tuple[int, int]]:
    """(root, multiplicity) of at least ``wanted`` positive roots, largest first, in units of 2**-digits rounded up.

    All roots must be real and none negative. Roots closer than a unit count as one.
    """
    d = len(coefficients) - 1
    scaled = [c << digits * (d - k) for k, c in enumerate(coefficients)]

    def above(x: int) -> int:
        shifted = scaled[::-1]
        for end in range(d, 0, -1):
            for k in range(1, end + 1):
                shifted[k] += x * shifted[k - 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * x + c
        return total

    roots, found, positive = [], 0, above(0)
    while found < min(wanted, positive):
        low, high, over_low, over_high = 0, 1 - scaled[d - 1], positive, 0
        while high - low > 1:
            middle = (low + high) // 2
            if over_low - over_high > 1:
                over = above(middle)
            else:
                # With one root between them, the sign tells on which side it is.
                at = value(middle)
                over = over_high if at == 0 or (at > 0) == (over_high % 2 == 0) else over_low
            if over > found:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
        roots.append((high, over_low - found))
        found = over_low
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray, digits: int) -> np.ndarray:
    """Solves for the columns of ``right`` by elimination in integers, up to a common factor."""
    a, d = np.hstack([matrix, right]), len(matrix)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        # A singular matrix has its null space amplified, not divided by zero.
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1 :, k] << digits) // a[k, k]
        a[k + 1 :, k:] -= factors[:, None] * a[k, k:] >> digits
    x = np.zeros(right.shape, object)
    for k in range(d - 1, -1, -1):
        x[k] = ((a[k, d:] << digits) - (a[k, k + 1 : d] @ x[k + 1 :] if k + 1 < d else 0)) // a[k, k]
    return x


def components_of_root(matrix: np.ndarray, root: int, multiplicity: int, digits: int = _DIGITS) -> np.ndarray:
    """Orthonormal rows that span the null space of matrix - root, by inverse iteration from a fixed start."""
    shifted = (matrix << digits) - np.diag([root] * len(matrix)).astype(object)
    x = np.random.default_rng(multiplicity).integers(1 << 40, 1 << 41, (len(matrix), multiplicity)).astype(object)
    for _ in range(2):
        x = _solve(shifted, x << digits, 3 * digits)
        x = (x << 2 * digits) // max(1, *map(abs, x.ravel()))
    floats = np.array([[v / (1 << 2 * digits) for v in row] for row in x])
    rows = np.linalg.qr(floats / np.linalg.norm(floats, axis=0))[0].T
    return rows * np.sign(rows[np.arange(multiplicity), np.abs(rows).argmax(axis=1)])[:, None]


def principal_components(spark, matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of an integer scatter matrix, their shares of its trace, and unit components as rows."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), wanted)
    if not roots:
        return np.zeros(0), np.zeros(0), np.zeros((0, len(matrix)))

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, root, multiplicity in batch.itertuples(index=False):
                yield pd.DataFrame({"place": place, "component": list(components_of_root(matrix, int(root), int(multiplicity)))})

    jobs = spark.createDataFrame([(i, str(root), m) for i, (root, m) in enumerate(roots)], "place int, root string, multiplicity int")
    solutions = jobs.mapInPandas(solved, "place int, component array<double>").collect()
    rows = np.array([r["component"] for r in sorted(solutions, key=lambda r: r["place"])])[:wanted]
    trace = int(np.trace(matrix)) << _DIGITS
    repeated = [root for root, m in roots for _ in range(m)][:wanted]
    return np.array([r / (1 << _DIGITS) for r in repeated]), np.array([r / trace for r in repeated]), rows


def _whitener(count: int, sums: np.ndarray, scaled: np.ndarray):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), len(sums)))
            deviations, whitened = [], []
            for grid in _grids(batch.column(1)) if len(batch) else ():
                away = count * grid.astype(object) - sums if (np.abs(grid).max() + 1) * float(count) >= 2**61 else count * grid - sums.astype(np.int64)
                if float(np.abs(away).max()) ** 2 * len(sums) >= 2**62:
                    away = away.astype(object)
                deviations += [Decimal(x) if x < 10**38 else None for x in (away * away).sum(axis=1).tolist()]
                whitened.append(away.astype(float) @ scaled.T)
            values = np.concatenate(whitened).ravel() if whitened else np.zeros(0)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, len(scaled), dtype=np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviations, pa.decimal128(38, 0)), lists], names=["vec_id", "deviation", "whitened"]
            )

    return whiten


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Reads ``vec_id`` and ``embedding``. Left out are vectors that are null or
    hold null, non-finite or huge entries (2**53 or so), and those of another
    length than most. ``deviation`` is the exact sum over dimensions of the
    squares of n * x - (sum of x), where x is the entry in steps of 1/1024;
    it is null beyond 38 digits. Components without any variance are left out,
    so equal vectors, or a single one, give no rows. Rows that repeat a vec_id,
    or have none, are vectors like others. ``identity_error`` tells how far the
    covariance of all whitened rows is from the identity.
    """
    spark = embeddings.sparkSession
    vectors = _usable(embeddings)
    moments = exact_moments(vectors)
    values = np.zeros(0)
    if moments is not None:
        # Moments are the same whether or not OFFSET is added to each entry first.
        count, sums = moments[-1, -1], moments[:-1, -1]
        values, explained, rows = principal_components(spark, count * moments[:-1, :-1] - np.outer(sums, sums), components)
    if not len(values):
        return spark.createDataFrame(
            [], "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        )
    white = stored(vectors.mapInArrow(_whitener(count, sums, rows / np.sqrt(values)[:, None]), _WHITE), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    covariances = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(x)) for x in explained])[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings_job(spark, data_dir: str) -> DataFrame:
    """Whiten all embeddings of a data set; deviations beyond 64 bits are null."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
