"""Whitening of embeddings through the exact characteristic polynomial of their scatter.

Vectors are taken as whole numbers, so their scatter matrix is one of whole
numbers too and is summed up without rounding.  Its characteristic polynomial
is worked out modulo many primes and put together by the Chinese remainder
theorem.  All its roots are real, which lets sign changes count the roots above
any point: halving the range finds each variance to far more digits than a
float holds.  Inverse iteration on the matrix less its root gives the direction.

Spark sums the scatter and projects the rows; what is left to the calling
process depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.session import cut_lineage

# Roots are found to this many binary digits behind the point, and directions to these decimal digits.
BITS = 64
DIGITS = 80


class Whitening(NamedTuple):
    """What projecting a row needs; sums and directions are those of shifted whole numbers."""

    n: int
    sums: list[int]
    directions: np.ndarray  # a column per component, divided by its standard deviation
    explained: list[float]


# ---- the characteristic polynomial --------------------------------------------

def primes_below(top: int) -> Iterator[int]:
    """Primes from ``top`` downwards; ``top`` is at most 2**31."""
    small = [p for p in range(3, 1 << 16, 2) if all(p % q for q in range(3, int(p ** 0.5) + 1, 2))]
    divisors = np.array(small)
    for candidate in range(top - 1 - top % 2, 2, -2):
        if (candidate % divisors[divisors * divisors <= candidate]).all():
            yield candidate


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """det(x - matrix) modulo a prime below 2**31, constant term first, by way of a Hessenberg matrix."""
    h = matrix.copy()
    size = len(h)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        row = k + int(pivots[0])
        h[[k, row]] = h[[row, k]]
        h[:, [k, row]] = h[:, [row, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    # The polynomial of each leading square follows from those of the smaller ones.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - h[k, k] * found[k]) % p
        factors, below = np.zeros((k, 1), np.int64), 1
        for j in range(k - 1, -1, -1):
            below = below * int(h[j + 1, j]) % p
            factors[j] = int(h[j, k]) * below % p
        found[k + 1] = (found[k + 1] - (factors * found[:k] % p).sum(axis=0)) % p
    return found[size].tolist()


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Exact det(x - matrix) of a symmetric matrix of whole numbers without negative roots, constant term first."""
    trace = sum(matrix[k][k] for k in range(len(matrix)))
    # Coefficients are greatest where all roots are equal, and roots add up to the trace.
    needed = 2 * (2 + trace // len(matrix)) ** len(matrix) + 1
    product, found = 1, [0] * (len(matrix) + 1)
    for p in primes_below(1 << 31):
        if product >= needed:
            break
        residues = polynomial_modulo(np.array([[x % p for x in row] for row in matrix], np.int64), p)
        inverse = pow(product, -1, p)
        found = [have + product * ((new - have) * inverse % p) for have, new in zip(found, residues)]
        product *= p
    return [x - product if 2 * x > product else x for x in found]


# ---- roots and directions -------------------------------------------------------

def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``: the sign changes after moving it to 0, as all roots are real."""
    moved = list(polynomial)
    for start in range(len(moved) - 1):
        for k in range(len(moved) - 2, start - 1, -1):
            moved[k] += point * moved[k + 1]
    signs = [x > 0 for x in moved if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def greatest_roots(polynomial: list[int], most: int) -> list[int]:
    """The ``most`` greatest roots times 2**BITS, falling; roots of 0 are left out and equal ones repeated."""
    size = len(polynomial) - 1
    scaled = [x << (BITS * (size - k)) for k, x in enumerate(polynomial)]
    top = 1 - scaled[size - 1] if size else 1  # roots add up to minus this coefficient
    counts = {0: roots_above(scaled, 0), top: 0}
    roots = []
    for wanted in range(1, min(most, counts[0]) + 1):
        low = max(point for point, above in counts.items() if above >= wanted)
        high = min(point for point, above in counts.items() if above < wanted)
        while high - low > 1:
            middle = (low + high) // 2
            counts[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if counts[middle] >= wanted else (low, middle)
        roots.append(high)
    return roots


def direction(matrix: list[list[int]], root: int, earlier: list[list[Decimal]]) -> list[Decimal]:
    """Unit vector that the matrix stretches by ``root`` / 2**BITS, at right angles to ``earlier`` ones.

    ``earlier`` holds the vectors found for an equal root.
    """
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        shift, tiny = Decimal(root) / (1 << BITS), Decimal(10) ** -DIGITS * max(1, root >> BITS)
        rows = [[Decimal(x) - (shift if i == j else 0) for j, x in enumerate(row)] for i, row in enumerate(matrix)]
        order = list(range(size))
        for k in range(size):
            best = max(range(k, size), key=lambda i: abs(rows[i][k]))
            rows[k], rows[best], order[k], order[best] = rows[best], rows[k], order[best], order[k]
            rows[k][k] = rows[k][k] if abs(rows[k][k]) > tiny else tiny
            for i in range(k + 1, size):
                factor = rows[i][k] / rows[k][k]
                if factor:
                    pivot, row = rows[k], rows[i]
                    for j in range(k + 1, size):
                        row[j] -= factor * pivot[j]
                rows[i][k] = factor  # the lower half keeps the factors
        # Any start will do that isn't at right angles to the result.
        vector = [Decimal(1 + (k * 7919) % 101) for k in range(size)]
        for _ in range(4):
            vector = _unit(vector, earlier)
            solved = [vector[i] for i in order]
            for i in range(size):
                solved[i] -= sum((rows[i][j] * solved[j] for j in range(i)), Decimal(0))
            for i in range(size - 1, -1, -1):
                rest = sum((rows[i][j] * solved[j] for j in range(i + 1, size)), Decimal(0))
                solved[i] = (solved[i] - rest) / rows[i][i]
            vector = solved
        return _unit(vector, earlier)


def _unit(vector: list[Decimal], earlier: list[list[Decimal]]) -> list[Decimal]:
    for other in earlier:
        shared = sum(a * b for a, b in zip(vector, other))
        vector = [a - shared * b for a, b in zip(vector, other)]
    length = sum(a * a for a in vector).sqrt()
    return [a / length for a in vector]


def fit(n: int, sums: list[int], products: dict[tuple[int, int], int], components: int) -> Whitening:
    """The whitening of ``n`` whole vectors, from their sums and the sums of their products."""
    size = len(sums)
    scatter = [[n * products[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[k][k] for k in range(size))
    roots = greatest_roots(characteristic_polynomial(scatter), components)
    vectors: list[list[Decimal]] = []
    for k, root in enumerate(roots):
        vectors.append(direction(scatter, root, [v for v, r in zip(vectors, roots[:k]) if abs(r - root) <= 1]))
    # The scatter is n * n times the covariance.
    scaled = [[float(x / ((Decimal(root) / (1 << BITS)).sqrt() / n)) for x in vector]
              for vector, root in zip(vectors, roots)]
    return Whitening(n, sums, np.array(scaled).reshape(len(roots), size).T,
                     [root / ((1 << BITS) * trace) for root in roots])


# ---- rows -------------------------------------------------------------------------

def whole_numbers(lists: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every entry, a row per vector; floats hold these whole numbers exactly."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * values).reshape(len(lists), -1)


def _exact(rows: np.ndarray, factor: int) -> np.ndarray:
    """``rows`` as floats where sums of their products with numbers up to ``factor`` stay exact, else as integers."""
    fits = np.abs(rows).max(initial=0) * max(factor, 1) * max(rows.shape) < 2.0 ** 53
    return rows if fits else np.array([[int(x) for x in row] for row in rows], dtype=object).reshape(rows.shape)


def _add_products(scale: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = whole_numbers(batch["embedding"], scale)
            rows = _exact(rows, int(np.abs(rows).max(initial=0)))
            extended = np.concatenate([np.ones((len(rows), 1), rows.dtype), rows], axis=1)  # sums come along
            product = extended.T @ extended
            total = total + np.array([[int(x) for x in row] for row in product], dtype=object)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                              pa.array([str(x) for x in total[i, j]])], names=["i", "j", "total"])
    return add


def _project(scale: int, model: Whitening):
    n, sums = model.n, np.array(model.sums, dtype=object)
    centre = np.array([total / n for total in model.sums])
    spread = int((sums * sums).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch["embedding"], scale)
            squares = (_exact(rows, int(np.abs(rows).max(initial=0))) ** 2).sum(axis=1)
            along = _exact(rows, max(map(abs, model.sums))) @ np.array(model.sums, dtype=object)
            deviation = [str(n * n * int(a) - 2 * n * int(b) + spread) for a, b in zip(squares, along)]
            whitened = (rows - centre) @ model.directions
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviation), pa.array(whitened.tolist(), pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "whitened"])
    return project


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024) -> DataFrame:
    """Coordinates of each vector on the strongest components, each with a variance of one.

    ``vectors`` has vec_id and embedding; each entry counts as the whole number
    at or below ``scale`` times its value.  Returns a row per vector and
    component: vec_id, component (from 1, by falling variance), n (vectors
    fitted), deviation (the exact sum over dimensions of (n * entry - sum over
    all vectors) squared, as decimal(38, 0); null beyond that), whitened,
    explained (the component's share of all variance) and identity_error (how
    far the covariance of the whitened rows is from the identity, at most).

    Vectors that are null or empty, hold a null, NaN or infinite entry, or have
    fewer entries than the longest one take no part.  Repeated rows count as
    often as they occur.  Components without variance are left out, so equal
    vectors, a single one or none give no rows.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN isn't less
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(usable)
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = rows.where((F.size("embedding") == size) & (F.size("embedding") > 0))
    sums = {(r["i"], r["j"]): int(r["total"])
            for r in (rows.mapInArrow(_add_products(scale), "i int, j int, total string").groupBy("i", "j")
                      .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())}
    if not sums:
        model = Whitening(1, [0] * size, np.zeros((size, 0)), [])
    else:
        model = fit(sums[0, 0], [sums[0, k + 1] for k in range(size)],
                    {(i - 1, j - 1): total for (i, j), total in sums.items() if i}, components)
    found = cut_lineage(rows.mapInArrow(_project(scale, model), "vec_id long, deviation string, whitened array<double>"))
    kept = range(len(model.explained))
    pairs = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
             for i in kept for j in kept if i <= j]
    error = max(found.agg(*pairs).first(), default=0.0) if pairs else 0.0
    explained = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings on their eight strongest components."""
    return (whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
