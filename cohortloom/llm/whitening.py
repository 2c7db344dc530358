"""PCA whitening: rotate and scale embeddings so that their leading components are uncorrelated with unit variance.

Vectors are quantised to integers, so the scatter matrix is exact and the fit is bit-for-bit reproducible regardless
of partitioning or row order. Each task computes partial sums of products, Spark aggregates them, and
`cohortloom.llm.spectrum` computes the components. The vectors themselves are never shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.spectrum import leading_eigenpairs
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Ensures that the difference of any two entries fits in 64 bits.
_MAX_ENTRY = 1 << 61
# A sum of this many products of two limbs is exact in double precision.
_ROWS_PER_BATCH = 1 << 11
_LIMB_BITS = 21
# Partial sums are split into digits of this width so that the Spark aggregation cannot overflow.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to `n` integer vectors with exact per-dimension `sums`.

    The rows of `components` are unit eigenvectors of the population covariance (divisor n), in descending order of
    `variances`. `explained` is each component's explained variance ratio.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        # Subtract the integer part of the mean first, in integer arithmetic, so a large offset loses no precision.
        centred = (vectors - (self.sums // self.n).astype(np.int64)) - (
            self.sums % self.n / self.n
        ).astype(float)
        return centred @ self.components.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        deltas = vectors - (self.sums // self.n).astype(np.int64)
        remainders = self.sums % self.n
        if len(remainders) * (self.n * (int(np.abs(deltas).max()) + 1)) ** 2 < 1 << 63:
            return pa.array(
                ((self.n * deltas - remainders.astype(np.int64)) ** 2).sum(1)
            ).cast(pa.decimal128(38))
        exact_deviations = ((self.n * deltas.astype(object) - remainders) ** 2).sum(1)
        return pa.array(
            [value if value < 10**38 else None for value in exact_deviations],
            pa.decimal128(38),
        )


def quantise(
    embeddings: DataFrame, steps_per_unit: int = 64, offset: int = 0
) -> DataFrame:
    """Quantise `embedding` as floor(steps_per_unit * entry) + offset, returning `vec_id` and `vector`.

    Embeddings are dropped if they are null or empty, or if any entry is null, non-finite or beyond 2^61 steps.
    IDs are not validated, so duplicate rows and null IDs are kept. Other columns are ignored.
    """
    scaled_expr = f"{steps_per_unit} * double(entry)"
    in_range_expr = f"forall(embedding, entry -> coalesce(abs({scaled_expr} + {offset}) < {_MAX_ENTRY}, false))"
    valid_df = embeddings.select("vec_id", "embedding").filter(
        f"size(embedding) > 0 AND {in_range_expr}"
    )
    return valid_df.selectExpr(
        "vec_id",
        f"transform(embedding, entry -> floor({scaled_expr}) + {offset}) AS vector",
    )


def fit_whitening(vectors: DataFrame, n_components: int = 32) -> Whitening:
    """Fit a whitening transform to the `quantise` vectors of the most common length, preferring the longer on a tie.

    Zero-variance directions cannot be whitened, so the number of components is capped at the exact rank, which is
    zero for empty input or identical vectors. Repeated eigenvalues get an orthonormal basis of their eigenspace.
    """
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    length = (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )
    moments = _compute_exact_moments(_filter_by_length(vectors, length), length)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = leading_eigenpairs(
        vectors.sparkSession, scatter, n_components
    )
    variances, explained = (
        np.array([value / scale for value in eigenvalues], float)
        for scale in (n * n, scatter.trace())
    )
    return Whitening(n, sums, components, variances, explained)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Whiten the vectors that match the model's dimension, returning `vec_id`, `whitened` and `deviation`.

    The input need not be the training data. `whitened` has one entry per component. `deviation` is the squared
    distance from the mean multiplied by n squared. It is an exact integer, and null only if it exceeds 38 digits.
    """

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_matrices(batches, "vector"):
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(model.variances)
            whitened = pa.ListArray.from_arrays(offsets, model.project(matrix).ravel())
            deviations = model.deviations(matrix)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "whitened": whitened,
                    "deviation": deviations,
                }
            )

    schema = f"vec_id {dict(vectors.dtypes)['vec_id']}, whitened array<double>, deviation decimal(38)"
    return _filter_by_length(vectors, len(model.sums)).mapInArrow(
        whiten_batches, schema
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` over all rows and the identity."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        augmented = (
            np.insert(matrix, 0, 1, axis=1)
            for _, matrix in _iter_matrices(batches, "whitened")
        )
        sums = np.ravel(sum((matrix.T @ matrix for matrix in augmented), 0.0))
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    cell_sums = (
        whitened.select("whitened")
        .mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(cell_sums.collect())])
    if len(sums) <= 1:
        return 0.0
    moments = sums.reshape(round(len(sums) ** 0.5), -1) / sums[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _filter_by_length(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.select("vec_id", "vector").filter(F.size("vector") == length)


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            yield chunk, chunk[column].flatten().to_numpy().reshape(len(chunk), -1)


def _compute_exact_moments(vectors: DataFrame, length: int) -> np.ndarray:
    """Compute the exact Gram matrix, as Python integers, of the vectors with a 1 prepended to each."""
    upper_indices = np.triu_indices(length + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(upper_indices[0]), object)
        for _, matrix in _iter_matrices(batches, "vector"):
            sums += _compute_gram_matrix(np.insert(matrix, 0, 1, axis=1))[upper_indices]
        signs, magnitudes = np.sign(sums), np.abs(sums)
        for shift in count(0, _DIGIT_BITS):
            if not (magnitudes >> shift).any():
                return
            digits = (signs * ((magnitudes >> shift) % (1 << _DIGIT_BITS))).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "cell": np.arange(len(sums)),
                    "shift": np.full(len(sums), shift),
                    "digit": digits,
                }
            )

    digits_df = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell long, shift long, digit long"
    )
    cells, shifts, sums = (
        column.to_numpy()
        for column in digits_df.groupBy("cell", "shift").sum("digit").toArrow()
    )
    moments = np.zeros((length + 1, length + 1), object)
    np.add.at(
        moments,
        (upper_indices[0][cells], upper_indices[1][cells]),
        sums.astype(object) << shifts.astype(object),
    )
    return moments + np.triu(moments, 1).T


def _compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
    """Compute `matrix.T @ matrix` without rounding or overflow, using floating-point products of narrow limbs."""
    column_mins = matrix.min(0)
    augmented = np.insert(matrix - column_mins, 0, 1, axis=1)
    shifts = range(0, int(augmented.max()).bit_length(), _LIMB_BITS)
    limbs = {
        shift: ((augmented >> shift) % (1 << _LIMB_BITS)).astype(float)
        for shift in shifts
    }
    products = sum(
        (limbs[left_shift].T @ limbs[right_shift]).astype(np.int64).astype(object)
        << (left_shift + right_shift)
        for left_shift in shifts
        for right_shift in shifts
    )
    column_mins = column_mins.astype(object)
    sums = products[0, 1:]
    return (
        products[1:, 1:]
        + np.outer(column_mins, sums)
        + np.outer(sums + len(matrix) * column_mins, column_mins)
    )
