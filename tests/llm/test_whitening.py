"""Tests for whitening against NumPy where floating point is reliable, and against exact results elsewhere."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pytest

from cohortloom.llm import jobs
from cohortloom.llm.spectrum import (
    characteristic_polynomial,
    leading_eigenpairs,
    find_positive_roots,
)
from cohortloom.llm.whitening import fit_whitening, identity_error, quantise, whiten
from tests.helpers import collect_sorted_rows

# The rows are orthogonal, each with an L2 norm of 2.
HADAMARD_MATRIX = np.array(
    [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
)


@pytest.fixture
def embeddings(cluttered):
    return lambda *rows: cluttered("vec_id bigint, embedding array<double>", *rows)


def compute_reference_charpoly(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial using the Faddeev-LeVerrier recurrence in exact integer arithmetic."""
    coefficients = [1]
    aux_matrix = np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        aux_matrix = matrix @ (
            aux_matrix
            + coefficients[-1] * np.eye(len(matrix), dtype=int).astype(object)
        )
        coefficients.append(-aux_matrix.trace() // step)
    return coefficients


def test_whitened_sample_embeddings_match_numpy(spark, corpus_dir):
    input_pdf = pd.read_parquet(f"{corpus_dir}/embeddings.parquet").sort_values(
        "vec_id"
    )
    x = (
        np.floor(64 * np.stack(input_pdf.embedding).astype(float)).astype(np.int64)
        + 1_000_000
    )
    centred = (x - x[0]) - (x - x[0]).mean(0)
    eigenvalues, eigenvectors = (
        part[..., :-33:-1] for part in np.linalg.eigh(centred.T @ centred / len(x))
    )
    result_pdf = (
        jobs.whitened_embeddings(spark, corpus_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = result_pdf.whitened.to_numpy().reshape(len(x), 32)
    expected = centred @ eigenvectors / np.sqrt(eigenvalues)
    np.testing.assert_allclose(
        whitened, expected * np.sign(expected[0] * whitened[0]), atol=1e-10
    )
    np.testing.assert_allclose(
        result_pdf.explained[:32], eigenvalues / centred.var(0).sum(), rtol=1e-12
    )
    assert (
        result_pdf.deviation[::32].tolist()
        == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    )
    assert result_pdf.component[:32].tolist() == list(range(1, 33)) and set(
        result_pdf.n
    ) == {len(x)}
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error.max() < 1e-12
    )


def test_characteristic_polynomial_is_exact_with_zero_pivots(spark):
    rows = np.random.default_rng(1).integers(-(10**9), 10**9, (12, 9)).astype(object)
    rows[:6, :2] = rows[6:, 2:7] = rows[:, 4] = 0
    matrix = (rows.T @ rows)[
        np.ix_(permutation := [0, 2, 4, 1, 3, 7, 5, 6, 8], permutation)
    ]
    assert characteristic_polynomial(spark, matrix) == compute_reference_charpoly(
        matrix
    )


def test_finds_positive_roots_with_multiplicity_at_any_scale():
    roots = [10**30 + 1, 10**30, 1024, 7, 7, 7, 1, 0, 0]
    polynomial = reduce(np.convolve, (np.array([1, -root], object) for root in roots))
    actual_roots = list(find_positive_roots(list(polynomial)))
    assert all(
        abs(actual - root) <= Fraction(root, 2**127)
        for actual, root in zip(actual_roots, roots[:-2], strict=True)
    )


def test_ill_conditioned_eigenvalues_keep_double_precision(spark):
    matrix = (
        HADAMARD_MATRIX.T
        @ np.diag(np.array([10**40, 10**20, 3, 0], object))
        @ HADAMARD_MATRIX
    )
    eigenvalues, eigenvectors = leading_eigenpairs(spark, matrix, 4)
    assert list(map(float, eigenvalues)) == [4e40, 4e20, 12.0]
    assert np.array_equal(
        np.abs(eigenvectors @ HADAMARD_MATRIX.T.astype(float)), 2 * np.eye(3, 4)
    )


def test_repeated_eigenvalues_yield_orthonormal_basis(embeddings):
    points = [
        sign * scale * row
        for scale, row in zip((3, 3, 3, 1), HADAMARD_MATRIX.astype(float))
        for sign in (1, -1)
    ]
    vectors_df = quantise(embeddings(*enumerate(map(list, points))), steps_per_unit=1)
    model = fit_whitening(vectors_df)
    assert model.variances.tolist() == [9, 9, 9, 1]
    np.testing.assert_allclose(
        model.components @ model.components.T, np.eye(4), atol=1e-15
    )
    assert identity_error(whiten(vectors_df, model)) < 1e-14


def test_invalid_vectors_are_dropped_and_duplicates_are_kept(embeddings):
    valid_rows = [
        (1, [0.0, 5.0, 0.0]),
        (1, [0.0, 5.0, 0.0]),
        (None, [1.0, 5.0, 2.0]),
        (3, [-1.0, 5.0, -2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
        [1e300, 1.0, 1.0],
    ]
    vectors_df = quantise(embeddings(*valid_rows, *enumerate(invalid_vectors, 10)))
    model = fit_whitening(vectors_df)
    assert model.n == 4 and model.explained.tolist() == [1.0]
    deviation = 4**2 * (64**2 + 128**2)
    expected = [
        (None, [pytest.approx(2**0.5)], deviation),
        *[(1, [0], 0)] * 2,
        (3, [pytest.approx(-(2**0.5))], deviation),
    ]
    assert collect_sorted_rows(whiten(vectors_df, model)) == expected


def test_large_values_stay_exact_regardless_of_partitioning(spark):
    elements_sql = ", ".join(
        f"shiftright(xxhash64(id, {dim}), 14) + {2**60}" for dim in range(3)
    )
    dfs = [
        spark.range(0, 5000, 1, num_partitions).selectExpr(
            "id vec_id", f"array({elements_sql}) vector"
        )
        for num_partitions in (1, 7)
    ]
    single_partition_model, multi_partition_model = map(fit_whitening, dfs)
    x = np.array([vector for _, vector in collect_sorted_rows(dfs[0])], object)
    assert single_partition_model.sums.tolist() == x.sum(0).tolist() and np.array_equal(
        single_partition_model.components, multi_partition_model.components
    )
    whitened_df = whiten(dfs[1], single_partition_model)
    assert [row[2] for row in collect_sorted_rows(whitened_df)] == (
        (len(x) * x - x.sum(0)) ** 2
    ).sum(1).tolist()
    assert identity_error(whitened_df) < 1e-12


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]]
)
def test_zero_variance_yields_no_components(spark, embeddings, tmp_path, rows):
    embeddings(*rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted_rows(jobs.whitened_embeddings(spark, str(tmp_path))) == []
