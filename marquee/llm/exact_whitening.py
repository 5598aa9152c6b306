"""Whitening of embeddings, with principal components from exact arithmetic.

Vectors are rounded to integers, so their scatter matrix is one of integers
that Spark sums without error.  Its characteristic polynomial is found modulo
many primes, in parallel, and put together from the remainders.  All roots of
the polynomial are real, so the signs of its coefficients tell how many lie
above any number; bisection narrows each root down to far more digits than a
double has.  A component spans the null space of the scatter matrix less its
root, found by inverse iteration with as many digits.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.vectors import common_width, integer_vectors, matrix

SCALE = 256
COMPONENTS = 4
# Roots are narrowed down to this many binary digits, components are computed with DIGITS decimal ones.
ROOT_BITS, DIGITS = 110, 60
# Below this, the product of two numbers and its remainder fit into 64 bits.
PRIMES_BELOW = 1 << 31

SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


class Component(NamedTuple):
    """A unit eigenvector of the scatter matrix with its eigenvalue, and that one's share of the trace."""

    direction: np.ndarray
    root: float
    explained: float


def _sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their sum, and the sum of their outer products, all exact."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            own = matrix(batch.column(0), width)
            own = np.hstack((np.ones((len(own), 1), np.int64), own))
            for i in range(0, len(own), 4096):
                part = own[i:i + 4096]
                # Products of doubles are exact up to 2 ** 53; larger numbers are multiplied as Python's integers.
                small = float(np.abs(part.astype(float)).max()) ** 2 * len(part) < 2 ** 53
                part = part.astype(float if small else object)
                product = part.T @ part
                total = total + (product.astype(np.int64) if small else product)
        rows = []
        for (i, j), value in np.ndenumerate(total):
            digit, value = 0, int(value)
            # Digits of 32 bits, the last one with the sign: their sums over all tasks fit into 64.
            while i <= j and value:
                last = -(1 << 31) <= value < 1 << 31
                rows.append((i, j, digit, value if last else value & 0xFFFFFFFF))
                digit, value = digit + 1, 0 if last else value >> 32
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                                         names=["i", "j", "digit", "value"])

    found = np.zeros((width + 1, width + 1), object)
    for i, j, digit, value in vectors.select("vector").mapInArrow(add_up, "i long, j long, digit long, value long") \
            .groupBy("i", "j", "digit").agg(F.sum("value")).collect():
        found[i, j] += value << 32 * digit
        found[j, i] = found[i, j]
    return found[0, 0], found[0, 1:], found[1:, 1:]


def primes(bits: int) -> list[int]:
    """The largest primes below PRIMES_BELOW, as many as have a product of more than `bits` bits."""
    few = np.arange(3, int(PRIMES_BELOW ** 0.5) + 1, 2)
    few = few[[all(n % d for d in range(3, int(n ** 0.5) + 1, 2)) for n in few.tolist()]]
    out, candidate = [], PRIMES_BELOW - 1
    while 30 * len(out) <= bits:
        if (candidate % few).all():
            out.append(candidate)
        candidate -= 2
    return out


def polynomial_modulo(rows: np.ndarray, p: int) -> list[int]:
    """The characteristic polynomial of `rows` (a square matrix) modulo the prime p, constant term first.

    The matrix is brought to Hessenberg form by similar matrices, from which
    the polynomials of its leading blocks follow one by one.
    """
    h, n = (rows % p).astype(np.int64), len(rows)
    for m in range(1, n - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        pivot = m + filled[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(1)) % p
    # blocks[m]: the polynomial of the leading m rows and columns.
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    below = np.zeros(0, np.int64)
    for m in range(n):
        if m:
            below = np.append(below, 1) * h[m, m - 1] % p
        rest = (below * h[:m, m] % p)[:, None] * blocks[:m] % p
        blocks[m + 1] = (np.roll(blocks[m], 1) - h[m, m] * blocks[m] % p - rest.sum(0)) % p
    return blocks[n].tolist()


def characteristic_polynomial(spark, scatter: np.ndarray) -> list[int]:
    """The exact coefficients of det(x - scatter), constant term first; no eigenvalue may be negative."""
    n = len(scatter)
    # The coefficients alternate in sign and add up to at most this in size.
    bound = (int(scatter.trace()) // n + 2) ** n
    moduli = primes(bound.bit_length() + 2)
    sent = spark.sparkContext.broadcast(scatter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array([polynomial_modulo(sent.value, p) for p in own],
                                                     pa.list_(pa.int64()))], names=["p", "coefficients"])

    found = spark.createDataFrame([(p,) for p in moduli], "p long") \
        .repartition(min(len(moduli), spark.sparkContext.defaultParallelism)) \
        .mapInArrow(run, "p long, coefficients array<long>").collect()
    whole, product = [0] * (n + 1), 1
    for p, coefficients in found:
        inverse = pow(product, -1, p)
        whole = [w + product * ((c - w) * inverse % p) for w, c in zip(whole, coefficients)]
        product *= p
    return [w - product if 2 * w > product else w for w in whole]


def roots_above(polynomial: list[int], number: int, bits: int) -> int:
    """How many roots are above number / 2 ** bits (> 0), if all are real; repeated ones count as often.

    The polynomial is stretched and shifted so that this number becomes 0; its
    positive roots are then as many as its coefficients' changes of sign.
    """
    n = len(polynomial) - 1
    shifted = np.array([c * number ** k << bits * (n - k) for k, c in enumerate(polynomial)], object)[::-1]
    for i in range(n):
        shifted[:n + 1 - i] = np.add.accumulate(shifted[:n + 1 - i])
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[Decimal]:
    """The `most` largest roots (all positive ones, if fewer), falling; all roots must be real and at least 0."""
    positive = len(polynomial) - 1 - next(k for k, c in enumerate(polynomial) if c)
    highest = abs(polynomial[-2]).bit_length() if positive else 0
    out = []
    for place in range(1, min(most, positive) + 1):
        low, high, bits = 0, 1 << highest, 0
        while (high - low) << ROOT_BITS > low:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(polynomial, middle, bits) >= place else (low, middle)
        out.append((Decimal(low) + Decimal(high)) / 2 / (1 << bits))
    return out


def _solved(rows: np.ndarray, right: np.ndarray) -> np.ndarray:
    """x with rows @ x = right, by elimination; a vanishing pivot counts as a tiny one."""
    rows, n = np.column_stack((rows, right)), len(right)
    tiny = max(abs(x) for x in rows.flat) * Decimal(10) ** -DIGITS
    for i in range(n):
        pivot = i + int(np.abs(rows[i:, i]).argmax())
        rows[[i, pivot]] = rows[[pivot, i]]
        rows[i, i] = rows[i, i] or tiny
        rows[i + 1:, i:] -= (rows[i + 1:, i] / rows[i, i])[:, None] * rows[i, i:]
    x = rows[:, n].copy()
    for i in reversed(range(n)):
        x[i] = (x[i] - rows[i, i + 1:n] @ x[i + 1:]) / rows[i, i] if i + 1 < n else x[i] / rows[i, i]
    return x


def components(polynomial: list[int], scatter: np.ndarray, most: int = COMPONENTS) -> list[Component]:
    """The eigenvectors of `scatter` with the largest eigenvalues above 0, at right angles to each other."""
    with localcontext() as context:
        context.prec = DIGITS
        rows = np.array([[Decimal(int(x)) for x in row] for row in scatter], object)
        trace, drawn, found, out = rows.trace(), random.Random(0), [], []
        for root in largest_roots(polynomial, most):
            x = np.array([Decimal(drawn.random()) for _ in rows], object)
            for _ in range(4):
                x = _solved(rows - np.diag([root] * len(rows)), x)
                # Equal eigenvalues share a null space: take what is new in it.
                for other in found * 2:
                    x = x - (x @ other) * other
                x = x / (x @ x).sqrt()
            found.append(x * (1 if x[np.abs(x).argmax()] > 0 else -1))
            out.append(Component(found[-1].astype(float), float(root), float(root / trace)))
    return out


def whiten(rows: DataFrame, most: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Each vector's coordinates on the main components, scaled to unit variance.

    rows: vec_id and embedding; other columns are ignored.  Components become
    x = floor(scale * x).  The mean and covariance are those of the n distinct
    vectors, so copies do not shift them.  One result row for each row and
    component: vec_id, component (1 has the largest variance), n, deviation
    (squared distance from the mean, times n squared), whitened, explained
    (the component's share of the variance) and identity_error (the largest
    entry by which the covariance of the whitened vectors misses the identity).

    Vectors that are null, hold null or non-finite numbers, or have another
    length than most are left out.  Directions without variance are no
    components, so equal vectors, or a single one, give no rows.  Repeated
    rows are returned as often as they occur.
    """
    spark, width = rows.sparkSession, common_width(rows)
    if not width:
        return spark.createDataFrame([], SCHEMA)
    vectors = integer_vectors(rows, scale, width)
    n, total, products = _sums(vectors.select("vector").distinct(), width)
    scatter = n * products - np.outer(total, total)
    if not scatter.trace():
        return spark.createDataFrame([], SCHEMA)
    found = components(characteristic_polynomial(spark, scatter), scatter, most)
    directions = np.array([c.direction for c in found]).T
    spread = np.sqrt([c.root for c in found])
    covariance = directions.T @ (scatter / int(scatter.trace())).astype(float) @ directions \
        / np.outer(spread, spread) * float(scatter.trace())
    error = float(np.abs(covariance - np.eye(len(found))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            if not len(x):
                continue
            largest = float(np.abs(x.astype(float)).max()) * n + float(np.abs(total).max())
            x = x.astype(np.int64 if largest ** 2 * width < 2 ** 62 else object)
            centred = x * n - total.astype(x.dtype)
            deviation = [Decimal(d) for d in (centred * centred).sum(1).tolist()]
            whitened = centred.astype(float) @ directions / spread
            at = np.repeat(np.arange(len(x)), len(found))
            each = lambda values: np.tile(values, len(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(at)), pa.array(each(np.arange(1, len(found) + 1)), pa.int32()),
                 pa.array(each([n]).repeat(len(found)), pa.int64()),
                 pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(at)), pa.array(whitened.ravel()),
                 pa.array(each([c.explained for c in found])), pa.array(np.full(len(at), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, SCHEMA)
