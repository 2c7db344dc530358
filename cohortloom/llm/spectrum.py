"""Compute the leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

No floating-point solver is used, so the rank is exact and every eigenvalue has the same relative precision, however
small it is compared with the largest. The two steps that are cubic in the matrix size, one per prime and one per
eigenvalue, run as Spark tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cohortloom.session import parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

ROOT_BITS = 128

# The product of two residues fits in a signed 64-bit integer.
_PRIME_BITS = 31
_GUARD_DIGITS = 75
_INVERSE_ITERATIONS = 3
_OPERATIONS_PER_TASK = 1 << 22


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, limit: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return the `limit` largest positive eigenvalues in descending order, and their unit eigenvectors as rows.

    `matrix` must hold Python integers and be positive semidefinite. The vectors of a repeated eigenvalue form an
    orthonormal basis of its eigenspace, and each vector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    roots = list(
        islice(find_positive_roots(characteristic_polynomial(spark, matrix)), limit)
    )
    # Cluster roots that agree in half their bits, since their shifts alone cannot separate them.
    boundaries = [
        i
        for i in range(1, len(roots))
        if not _is_within_tolerance(roots[i], roots[i - 1], ROOT_BITS // 2)
    ]
    clusters = [
        roots[start:end]
        for start, end in pairwise([0, *boundaries, len(roots)])
        if end > start
    ]
    vectors = _parallel_map(
        spark,
        clusters,
        lambda cluster: compute_eigenvectors(matrix, cluster).ravel(),
        "double",
        size,
    )
    return roots, np.concatenate([[], *vectors]).reshape(len(roots), size)


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Compute the coefficients of det(xI - matrix), highest power first, using the Chinese remainder theorem."""
    # The absolute coefficients sum to det(I + matrix), which Hadamard's inequality bounds by the product of its diagonal.
    bound = math.prod(1 + entry for entry in matrix.diagonal())
    primes = list(
        islice(_generate_primes(), (2 * bound).bit_length() // (_PRIME_BITS - 1) + 1)
    )
    residues = _parallel_map(
        spark,
        primes,
        lambda prime: characteristic_polynomial_mod(matrix, prime),
        "long",
        len(matrix),
    )
    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residue in zip(primes, residues):
        coefficients += (
            (np.array(residue, object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo a prime by recurrence over the Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    block_polys[0, 0] = 1
    # Entry i is the product of the subdiagonal entries from row i + 1 to the current row.
    products = np.ones(size, np.int64)
    for row in range(size):
        products[:row] = products[:row] * hessenberg[row, row - 1] % prime
        weights = hessenberg[: row + 1, row] * products[: row + 1] % prime
        block_polys[row + 1] = (
            np.roll(block_polys[row], 1)
            - (weights[:, None] * block_polys[: row + 1] % prime).sum(0)
        ) % prime
    return block_polys[size, ::-1].copy()


def find_positive_roots(polynomial: Sequence[int]) -> Iterator[Fraction]:
    """Yield the positive roots of a monic polynomial in descending order, with multiplicity.

    All roots must be real and non-negative, so Descartes' rule of signs gives the exact number above any point.
    Intervals are bisected by that count until they isolate one root, then by the polynomial's sign, to a relative
    precision of `ROOT_BITS` bits.
    """
    root_sum = -sum(polynomial[1:2])
    intervals = [
        (
            Fraction(0),
            Fraction(1 << root_sum.bit_length()),
            _count_roots_above(polynomial, Fraction(0)),
            0,
        )
    ]
    while intervals:
        low, high, n_above_low, n_above_high = intervals.pop()
        if n_above_low == n_above_high or _is_within_tolerance(low, high, ROOT_BITS):
            yield from [high] * (n_above_low - n_above_high)
            continue
        mid = (low + high) / 2
        if n_above_low - n_above_high == 1:
            value = next(_taylor_coefficients(polynomial, mid))
            n_above_mid = (
                n_above_low if value * (-1) ** n_above_low > 0 else n_above_high
            )
        else:
            n_above_mid = _count_roots_above(polynomial, mid)
        intervals += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]


def compute_eigenvectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> np.ndarray:
    """Approximate one eigenvector per root by inverse iteration. The returned vectors are orthonormal."""
    size, eigenvectors = len(matrix), []
    initial_vectors = (
        np.random.default_rng(0)
        .integers(-(1 << 40), 1 << 40, (len(roots), size))
        .astype(object)
    )
    with localcontext(
        prec=_GUARD_DIGITS
        + math.ceil(math.log10(math.ceil(matrix.trace() / roots[-1])))
    ):
        lu_by_root = {
            root: _lu_factor(matrix, Decimal(root.numerator) / root.denominator)
            for root in set(roots)
        }
        for root, vector in zip(roots, initial_vectors):
            for _ in range(_INVERSE_ITERATIONS):
                vector = _lu_solve(*lu_by_root[root], vector)
                for previous in eigenvectors:
                    vector = vector - previous * previous.dot(vector)
                vector = vector / vector.dot(vector).sqrt().copy_sign(
                    max(vector, key=abs)
                )
            eigenvectors.append(vector)
    return np.array(eigenvectors, float)


def _parallel_map(
    spark: SparkSession,
    items: Sequence,
    func: Callable,
    element_type: str,
    matrix_size: int,
) -> list[list]:
    """Apply `func` to each item in Spark tasks and collect the arrays in order. Each call costs about `matrix_size` cubed."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield pa.record_batch({"place": [index], "result": [func(items[index])]})

    n_tasks = (
        min(
            len(items) * matrix_size**3 // _OPERATIONS_PER_TASK,
            len(items),
            parallelism(spark),
        )
        or 1
    )
    results = spark.range(0, len(items), 1, n_tasks).mapInArrow(
        process_batches, f"place long, result array<{element_type}>"
    )
    return [result for _, result in sorted(results.collect())]


def _generate_primes() -> Iterator[int]:
    """Generate the `_PRIME_BITS`-bit primes in descending order."""
    divisors = np.arange(3, math.isqrt(1 << _PRIME_BITS) + 1, 2)
    return (
        candidate
        for candidate in range((1 << _PRIME_BITS) - 1, 1 << (_PRIME_BITS - 1), -2)
        if (candidate % divisors).all()
    )


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to upper Hessenberg form in place, pairing each row operation with its inverse on the columns."""
    for row in range(1, len(matrix) - 1):
        pivot_rows = row + np.flatnonzero(matrix[row:, row - 1])
        if len(pivot_rows):
            swap = [row, pivot_rows[0]]
            matrix[swap] = matrix[swap[::-1]]
            matrix[:, swap] = matrix[:, swap[::-1]]
            multipliers = (
                matrix[row + 1 :, row - 1]
                * pow(int(matrix[row, row - 1]), -1, prime)
                % prime
            )
            matrix[row + 1 :] = (
                matrix[row + 1 :] - np.outer(multipliers, matrix[row])
            ) % prime
            matrix[:, row] = (
                matrix[:, row] + (matrix[:, row + 1 :] * multipliers % prime).sum(1)
            ) % prime
    return matrix


def _is_within_tolerance(low: Fraction, high: Fraction, bits: int) -> bool:
    return (high - low) * (1 << bits) <= low


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the polynomial's value and derivatives at a point with a power-of-two denominator."""
    shift = point.denominator.bit_length() - 1
    remaining = [coefficient << (shift * i) for i, coefficient in enumerate(polynomial)]
    while remaining:
        *remaining, value = accumulate(
            remaining, lambda acc, coefficient: acc * point.numerator + coefficient
        )
        yield value


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    signs = [value > 0 for value in _taylor_coefficients(polynomial, point) if value]
    return sum(left != right for left, right in pairwise(signs))


def _lu_factor(matrix: np.ndarray, shift: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Return the LU factors of `matrix - shift * I` packed into one array, and the row permutation."""
    lu = matrix * Decimal(1)
    permutation = np.arange(len(matrix))
    # A root may be exact, so perturb the shift to keep the matrix invertible. All null vectors are amplified equally.
    lu[permutation, permutation] -= shift * (
        1 + Decimal(2).sqrt() / (1 << (ROOT_BITS - 8))
    )
    for row in range(len(matrix) - 1):
        swap = [row, row + np.argmax(np.abs(lu[row:, row]))]
        lu[swap], permutation[swap] = lu[swap[::-1]], permutation[swap[::-1]]
        lu[row + 1 :, row] /= lu[row, row]
        lu[row + 1 :, row + 1 :] -= np.outer(lu[row + 1 :, row], lu[row, row + 1 :])
    return lu, permutation


def _lu_solve(
    lu: np.ndarray, permutation: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    vector = vector[permutation]
    for row in range(len(vector)):
        vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector
