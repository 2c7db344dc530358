"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, each with its own k-means codebook, and each pair of
centroids defines a cell. A query uses a heap to probe cells in order of summed distance until it has
enough candidates. The candidates are then reranked by exact Euclidean distance.

The number of candidates needed (the search depth) depends on the data, so each search calibrates it: a sample
of the queries is also answered by brute force, and the depth is set to reach the target recall on that sample.
The sample is deduplicated by vector, because identical vectors match each other immediately and would bias
the depth too low for the other queries.

For reranking, the cells are concatenated and split into equal-sized blocks. A large cell spans several blocks,
and a block probed by many queries is salted across several tasks. Instead of a list of cells, each query carries
only its probe radius (`reach`), the summed distance of the last cell probed, which each block uses to filter its cells.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.batches import places
from cohortloom.llm.rows import uniform
from cohortloom.operators.joins import join_lookup
from cohortloom.session import parallelism, register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_MAX_CENTROIDS = 1024
_ROWS_PER_CELL = 16
_QUERIES_PER_TASK = 512
_MATCHES_SCHEMA = "query_id long, vec_id long, cell long, score double"


class Codebooks(NamedTuple):
    """The centroids for each half of a vector. Centroid pair (i, j) maps to cell `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _squared_distances(half, centroids)
            for half, centroids in zip(_split_halves(vectors), self)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (
            distances.argmin(axis=1) for distances in self.distances(vectors)
        )
        return first * len(self.second) + second

    def summed_distances(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        (first, second), (rows, columns) = self.distances(vectors), np.divmod(
            cells, len(self.second)
        )
        return first[:, rows] + second[:, columns]

    def nearest_cells(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of summed distance, using the multi-sequence algorithm."""
        first, second = (
            sorted(zip(distances[0].tolist(), range(distances.size)))
            for distances in self.distances(vector[None])
        )
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i][1] * len(second) + second[j][1]
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1][0] + second[0][0], i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i][0] + second[j + 1][0], i, j + 1))


class MultiIndex(NamedTuple):
    """An inverted multi-index. `entries` holds the `vec_id`, `vector` and `cell` of every valid row."""

    codebooks: Codebooks
    dimension: int
    entries: DataFrame


class SearchResult(NamedTuple):
    """The `neighbours` found, the minimum number of entries probed per query (`depth`), and the `recall` at that depth.

    `recall` is measured on the tuning queries, and `held_out_recall` on up to as many held-out queries, if there are any.
    """

    neighbours: DataFrame
    depth: int
    recall: float
    held_out_recall: float


def build_index(embeddings: DataFrame, sample_rows: int = 20_000) -> MultiIndex:
    """Index all rows of `vec_id` and `embedding`, fitting the codebooks on at most `sample_rows` of them.

    A row is excluded if its id is null, or if its vector is null, empty, all zeros, contains a null or non-finite
    component, or does not have the most common dimension. Extra columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    dimension_counts = valid_vectors.groupBy(
        F.size("vector").alias("dimension")
    ).count()
    dimension, n_rows = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (0, 0)
    vectors = valid_vectors.filter(F.size("vector") == dimension)
    sample = (
        _to_matrix(_sample_vectors(vectors, n_rows, sample_rows)["vector"])
        if n_rows
        else np.zeros((1, 0))
    )
    n_centroids = min(
        math.ceil(math.sqrt(max(n_rows, 1) / _ROWS_PER_CELL)), _MAX_CENTROIDS
    )
    codebooks = Codebooks(
        *(_k_means(half, n_centroids) for half in _split_halves(sample))
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(_to_matrix(batch)))

    entries = vectors.withColumn("cell", F.arrow_udf(assign_cells, "long")("vector"))
    return MultiIndex(codebooks, dimension, materialize(entries, "index"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    n_tuning_queries: int = 200,
    block_rows: int = 4096,
) -> SearchResult:
    """Find up to `k` approximate nearest neighbours per query, as rows of `query_id`, `rank`, `vec_id` and `score`.

    The score is the Euclidean distance in double precision. Ranks start at 1, ties go to the smaller id,
    and rows with the query's own id are excluded. Queries are rows of `vec_id` and `embedding`, validated
    as in `build_index`. If several queries share an id, the smallest vector is used. Index rows are
    deduplicated. If either the index or the queries are empty, the result is empty.
    """
    spark = queries.sparkSession
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("vector") == index.dimension
    )
    valid_queries = materialize(
        valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries"
    )
    # Ties go to the smaller id, so only the first k + 1 ids of a duplicated vector can appear in any result.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = (
        index.entries.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )
    entries = materialize(entries, "entries")

    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(index.codebooks.first) * len(index.codebooks.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    distinct_queries = valid_queries.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id")
    )
    sampled_queries = _sample_vectors(
        distinct_queries, distinct_queries.count(), 2 * n_tuning_queries
    )
    depths = _compute_true_neighbour_depths(
        entries, index.codebooks, sizes, sampled_queries, k
    )
    tuning, held_out = (
        np.hstack(split or depths or [0])
        for split in (depths[:n_tuning_queries], depths[n_tuning_queries:])
    )
    depth = int(max(np.quantile(tuning, target_recall, method="higher"), k + 1))

    probe_cells = partial(_probe_cells, index.codebooks, sizes, depth, block_rows)
    partitioned_queries = valid_queries.repartition(parallelism(spark), "vec_id")
    vector_type = dict(valid_queries.dtypes)["vector"]
    probes = partitioned_queries.mapInArrow(
        probe_cells,
        f"vec_id long, vector {vector_type}, reach double, blocks array<long>",
    )
    probes = materialize(probes, "probes").selectExpr(
        "* EXCEPT (blocks)", "explode(blocks) AS block"
    )
    cell_offsets = spark.createDataFrame(
        pa.table(
            {"cell": np.arange(len(sizes)), "size": sizes, "end": np.cumsum(sizes)}
        )
    )
    block_sql = (
        f"(end - 1 - pmod(xxhash64(vec_id, vector), size)) DIV {block_rows} AS block"
    )
    block_entries = entries.join(F.broadcast(cell_offsets), "cell").selectExpr(
        *entries.columns, block_sql
    )
    recalls = (
        float(np.mean(required_depths <= depth))
        for required_depths in (tuning, held_out)
    )
    return SearchResult(
        _rerank(index.codebooks, probes, block_entries, k), depth, *recalls
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are stored and shuffled as is; `_to_matrix` upcasts them inside the task.
    """
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vectors = embeddings.selectExpr(
        "cast(vec_id AS bigint) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS vector",
    )
    is_finite_sql = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(vector, x -> x != 0)"
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    presampled = vectors.filter(uniform("vec_id") * n_rows < 2 * max_rows + 50)
    return presampled.orderBy(uniform("vec_id"), "vector").limit(max_rows).toArrow()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm until an iteration reduces the distortion by less than 0.1%."""
    centroids = points[:n_centroids].copy()
    previous_distortion = np.inf
    while True:
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        distortion = ((points - centroids[assignments]) ** 2).sum()
        if not distortion < 0.999 * previous_distortion:
            return centroids
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
        previous_distortion = distortion


def _compute_true_neighbour_depths(
    entries: DataFrame,
    codebooks: Codebooks,
    sizes: np.ndarray,
    sampled_queries: pa.Table,
    k: int,
) -> list[list[int]]:
    """For each sampled query that has true neighbours, return the minimum depth needed to probe each neighbour's cell."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            approx_distances = _squared_distances(
                _to_matrix(sampled_queries["vector"]), _to_matrix(batch["vector"])
            )
            yield from _find_k_nearest(
                sampled_queries, pa.table(batch), approx_distances, k
            ).to_batches()

    depths = []
    if len(sampled_queries):
        ground_truth = (
            _top_k_per_query(entries.mapInArrow(brute_force_search, _MATCHES_SCHEMA), k)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
        )
        cells_by_query = dict(ground_truth.collect())
        for query_id, vector in zip(
            sampled_queries["vec_id"].to_pylist(), _to_matrix(sampled_queries["vector"])
        ):
            cell_distances = np.add.outer(
                *(half[0] for half in codebooks.distances(vector[None]))
            ).ravel()
            depths.append(
                [
                    sizes[cell_distances <= cell_distances[cell]].sum()
                    - sizes[cell]
                    + 1
                    for cell in cells_by_query.get(query_id, [])
                ]
            )
    return list(filter(None, depths))


def _probe_cells(
    codebooks: Codebooks,
    sizes: np.ndarray,
    depth: int,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append each query's probe radius (`reach`) and the `blocks` that contain its probed cells."""
    counts = sizes.tolist()
    end_offsets = np.cumsum(sizes).tolist()

    def probe(vector: np.ndarray) -> tuple[float, list[int]]:
        blocks, n_candidates = set(), 0
        for cell in filter(counts.__getitem__, codebooks.nearest_cells(vector)):
            blocks.update(
                range(
                    (end_offsets[cell] - counts[cell]) // block_rows,
                    (end_offsets[cell] - 1) // block_rows + 1,
                )
            )
            n_candidates += counts[cell]
            if n_candidates >= depth:
                break
        radius = codebooks.summed_distances(vector[None], np.array([cell])).item()
        # Add a tolerance: the same distance may round differently when recomputed in a batch of queries.
        return radius + 1e-12 * (radius + vector @ vector), sorted(blocks)

    for batch in filter(len, batches):
        radii, blocks = map(pa.array, zip(*map(probe, _to_matrix(batch["vector"]))))
        yield batch.append_column("reach", radii).append_column("blocks", blocks)


def _rerank(
    codebooks: Codebooks, probes: DataFrame, entries: DataFrame, k: int
) -> DataFrame:
    salt_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
    )
    salt_counts = materialize(salt_counts, "demand")
    salted_probes = join_lookup(probes, salt_counts, "block").selectExpr(
        "*", "pmod(xxhash64(vec_id), lanes) AS lane"
    )
    replicated_entries = join_lookup(entries, salt_counts, "block").selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS lane"
    )

    def rank_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        approx_distances = np.full((len(queries), len(candidates)), np.inf)
        if approx_distances.size:
            query_vectors = _to_matrix(queries["vector"])
            cell_distances = codebooks.summed_distances(
                query_vectors, candidates["cell"].to_numpy()
            )
            is_probed = cell_distances <= queries["reach"].to_numpy()[:, None]
            approx_distances = np.where(
                is_probed,
                _squared_distances(query_vectors, _to_matrix(candidates["vector"])),
                np.inf,
            )
        return _find_k_nearest(queries, candidates, approx_distances, k)

    cogrouped = (
        salted_probes.drop("lanes")
        .groupBy("block", "lane")
        .cogroup(replicated_entries.drop("lanes").groupBy("block", "lane"))
    )
    return _top_k_per_query(
        cogrouped.applyInArrow(rank_block, _MATCHES_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table, approx_distances: np.ndarray, k: int
) -> pa.Table:
    """Return each query's `k` nearest candidates among those with a finite approximate squared distance.

    The approximations have rounding error, so exact distances are computed for all candidates up to the
    k-th distance plus a tolerance.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_idx = candidate_idx = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if approx_distances.size:
        query_vectors = _to_matrix(queries["vector"])
        vectors = _to_matrix(candidates["vector"])
        approx_distances[query_ids[:, None] == vec_ids] = np.inf
        kth = min(k, len(candidates)) - 1
        tolerance = 1e-12 * (
            (query_vectors**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
        )
        is_shortlisted = np.isfinite(approx_distances) & (
            approx_distances
            <= (np.partition(approx_distances, kth)[:, kth] + tolerance)[:, None]
        )
        query_idx, candidate_idx = np.nonzero(is_shortlisted)
        scores = np.concatenate(
            [
                np.linalg.norm(vectors[mask] - query, axis=1)
                for query, mask in zip(query_vectors, is_shortlisted)
            ]
        )
    top_k = np.lexsort((vec_ids[candidate_idx], scores, query_idx))[
        places(np.bincount(query_idx)) < k
    ]
    matches = candidates.select(["vec_id", "cell"]).take(candidate_idx[top_k])
    return pa.table(
        [query_ids[query_idx[top_k]], *matches.columns, scores[top_k]],
        ["query_id", "vec_id", "cell", "score"],
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)
