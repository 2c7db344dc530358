from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortloom.llm import jobs
from cohortloom.llm.multi_index import Codebooks, build_index, search
from tests.helpers import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def find_nearest_brute_force(
    vectors: dict[int, np.ndarray], query_ids, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - np.array(vectors[query_id], float), axis=1)
        top_k = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], distances[i]) for rank, i in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_nearest_cells_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    vector = rng.normal(size=5)
    centroids = [
        np.append(first, second)
        for first in codebooks.first
        for second in codebooks.second
    ]
    assert (
        list(codebooks.nearest_cells(vector))
        == np.argsort(np.linalg.norm(centroids - vector, axis=1)).tolist()
    )


def test_sample_embeddings_meet_recall_target_with_exact_distances(spark, sample_dir):
    embeddings_table = pq.read_table(sample_dir / "sf0.1/embeddings.parquet")
    vectors = dict(
        zip(
            embeddings_table["vec_id"].to_pylist(),
            embeddings_table["embedding"].to_pylist(),
        )
    )
    expected = find_nearest_brute_force(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0), 10
    )
    actual = collect_sorted_rows(
        jobs.nearest_neighbours(spark, str(sample_dir / "sf0.1"))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual]
    )


def test_clustered_search_probes_few_cells_and_is_exact_for_duplicates(cluttered):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(50, 9))[rng.integers(50, size=6000)] * 4 + rng.normal(
        size=(6000, 9)
    )
    points[::3] = points[0]
    embeddings_df = cluttered(VECTORS_SCHEMA, *enumerate(points.tolist()))
    index = build_index(embeddings_df, sample_rows=2000)
    result = search(index, embeddings_df.filter("vec_id % 2 = 0"), k=5, block_rows=100)
    actual = collect_sorted_rows(result.neighbours)
    expected = find_nearest_brute_force(dict(enumerate(points)), range(0, 6000, 2), 5)
    assert index.entries.count() == 6000 and result.depth < 600
    assert result.recall >= 0.95 and recall(actual, expected) >= 0.9
    assert result.held_out_recall >= 0.9
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]


def test_duplicate_queries_do_not_degrade_recall_of_other_queries(cluttered):
    points = np.random.default_rng(2).normal(size=(6000, 16))
    points[2000:] = points[0]
    embeddings_df = cluttered(VECTORS_SCHEMA, *enumerate(points.tolist()))
    neighbours_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id >= 1700")
    ).neighbours.filter("query_id < 2000")
    assert (
        recall(
            collect_sorted_rows(neighbours_df),
            find_nearest_brute_force(dict(enumerate(points)), range(1700, 2000), 10),
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(cluttered):
    valid = {
        1: [1e8, 0.0],
        2: [1e8, 1e-3],
        3: [1e8, -1e-3],
        4: [1e8, 0.0],
        5: [-1.0, 2.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    embeddings_df = cluttered(
        VECTORS_SCHEMA,
        *valid.items(),
        (2, valid[2]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    )
    actual = collect_sorted_rows(
        search(build_index(embeddings_df), embeddings_df).neighbours
    )
    assert_same_rows(actual, find_nearest_brute_force(valid, valid, 10))


def test_float32_vectors_keep_their_type_and_use_float64_distances(cluttered):
    vectors = dict(
        enumerate(
            np.float32([[3e38, 0.1], [-3e38, 0.2], [0.1, 0.3], [0.1, 0.30001]]).tolist()
        )
    )
    index = build_index(
        cluttered("vec_id bigint, embedding array<float>", *vectors.items())
    )
    assert dict(index.entries.dtypes)["vector"] == "array<float>"
    actual = collect_sorted_rows(
        search(index, cluttered(VECTORS_SCHEMA, *vectors.items())).neighbours
    )
    assert_same_rows(actual, find_nearest_brute_force(vectors, vectors, 10))


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_neighbours_without_candidates(cluttered, rows):
    embeddings_df = cluttered(VECTORS_SCHEMA, *rows)
    assert (
        collect_sorted_rows(
            search(build_index(embeddings_df), embeddings_df).neighbours
        )
        == []
    )
