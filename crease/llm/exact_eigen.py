"""Eigenvalues and eigenvectors of a symmetric integer matrix to any wanted precision.

The characteristic polynomial is computed modulo many primes, each by reducing
the matrix to Hessenberg form, and put together by Chinese remaindering. Its
roots are all real, so the number of roots above any point is the number of sign
changes of the polynomial shifted there. Halving by that count isolates each
root. Inverse iteration then finds the null space of the shifted matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import accumulate, pairwise
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Bits to which roots are isolated, relative to their size, and digits of the inverse iteration.
ROOT_BITS = 96
DIGITS = 60


def primes_above(product: int) -> list[int]:
    """Primes below 2**31, greatest first, whose product is greater than this."""
    found, total, n = [], 1, 2**31 + 1
    while total <= product:
        n -= 2
        # For numbers of this size these bases prove a prime.
        if all(n % q for q in (3, 5, 7, 11, 13, 17, 19)) and all(_passes(n, base) for base in (2, 3, 5, 7)):
            found.append(n)
            total *= n
    return found


def _passes(n: int, base: int) -> bool:
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    x = pow(base, odd, n)
    return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomial of the matrix modulo each prime, lowest power first."""
    size, count = len(matrix), len(primes)
    p = np.array(primes, np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    each = np.arange(count)
    for m in range(1, size - 1):
        # The first row below the diagonal that isn't zero in this column becomes the pivot.
        pivot = m + (h[:, m:, m - 1] != 0).argmax(1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m].copy()
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m].copy()
        inverse = np.array([pow(int(x), -1, q) if x else 0 for x, q in zip(h[:, m, m - 1], primes)])
        factor = h[:, m + 1:, m - 1] * inverse[:, None] % p[:, None]
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, None, m] % p[:, None, None]) % p[:, None, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p[:, None, None]).sum(2)) % p[:, None]
    # Polynomials of the leading blocks, each from those before it.
    leading = np.zeros((size + 1, count, size + 1), np.int64)
    leading[0, :, 0] = 1
    for k in range(1, size + 1):
        leading[k, :, 1:] = leading[k - 1, :, :-1]
        below = np.ones(count, np.int64)
        for i in range(k, 0, -1):
            weight = h[:, i - 1, k - 1] * below % p
            leading[k] = (leading[k] - weight[:, None] * leading[i - 1]) % p[:, None]
            if i > 1:
                below = below * h[:, i - 1, i - 2] % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients, lowest power first, for a matrix of Python integers with no negative eigenvalue.

    The primes are shared out over tasks. The driver gets a number for each prime and power.
    """
    size = len(matrix)
    # By the inequality of arithmetic and geometric means no coefficient is greater.
    bound = (int(matrix.trace()) // size + 2) ** size
    primes = primes_above(2 * bound)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mine = batch["prime"].tolist()
            for at in range(0, len(mine), 16):
                some = mine[at:at + 16]
                yield pd.DataFrame({"prime": some, "found": polynomials_modulo(matrix, some).tolist()})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = (
        spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks)
        .mapInPandas(run, "prime long, found array<long>").collect()
    )
    total = prod(primes)
    weights = [total // q * pow(total // q, -1, q) for q, _ in rows]
    whole = [sum(w * r.found[k] for w, r in zip(weights, rows)) % total for k in range(size + 1)]
    return [c - total if 2 * c > total else c for c in whole]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are greater than ``at`` >= 0, with multiplicity; all roots must be real."""
    scaled = [c * at**k for k, c in enumerate(polynomial)] if at else polynomial
    terms, signs = scaled[::-1], []
    if not at:
        signs = terms
    while at and terms:
        terms = list(accumulate(terms))
        signs.append(terms.pop())
    signs = [s > 0 for s in signs if s]
    return sum(a != b for a, b in pairwise(signs))


def greatest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """Up to ``count`` positive roots, greatest first, repeated as often as they occur."""
    size = len(polynomial) - 1
    # Roots are found as whole numbers after a shift to the left.
    shift = ROOT_BITS
    scaled = [c << (shift * (size - k)) for k, c in enumerate(polynomial)]
    top = 1 << (abs(polynomial[size - 1]).bit_length() + shift)
    known: dict[int, int] = {0: roots_above(scaled, 0), top: 0}
    found = []
    for k in range(1, min(count, known[0]) + 1):
        low = max(a for a, n in known.items() if n >= k)
        high = min(a for a, n in known.items() if n < k)
        while high - low > max(1, high >> ROOT_BITS):
            middle = (low + high) // 2
            known[middle] = roots_above(scaled, middle)
            if known[middle] >= k:
                low = middle
            else:
                high = middle
        with localcontext(prec=DIGITS):
            found.append(Decimal(low + high) / Decimal(2 << shift))
    return found


def null_vectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each root, at right angles to each other, as rows of doubles."""
    size, found = len(matrix), []
    with localcontext(prec=DIGITS):
        whole = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        for root in roots:
            lower, order = whole - np.diag([root] * size), np.arange(size)
            least = root.scaleb(5 - DIGITS)
            for m in range(size):
                pivot = m + int(np.abs(lower[m:, m]).argmax())
                lower[[m, pivot]], order[[m, pivot]] = lower[[pivot, m]], order[[pivot, m]]
                if abs(lower[m, m]) < least:
                    lower[m, m] = least
                lower[m + 1:, m] /= lower[m, m]
                lower[m + 1:, m + 1:] -= np.outer(lower[m + 1:, m], lower[m, m + 1:])
            vector = np.array([Decimal(int(x)) for x in np.random.default_rng(5).integers(1, 1000, size)], object)
            for _ in range(3):
                vector = vector[order]
                for m in range(size):
                    vector[m] -= lower[m, :m] @ vector[:m] if m else 0
                for m in reversed(range(size)):
                    vector[m] = (vector[m] - (lower[m, m + 1:] @ vector[m + 1:] if m < size - 1 else 0)) / lower[m, m]
                for other in found * 2:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(found), size)
