"""Cluster patients with similar conditions using k-means on binary term vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.sources.scratch import materialize


def assign_clusters(
    conditions: DataFrame, n_clusters: int = 8, seed: int = 42
) -> DataFrame:
    """Return each patient's `terms` and assigned `cluster`.

    The feature dimension is bounded by the number of codelist terms. K-means runs until the centroids converge.
    """
    histories = conditions.groupBy("subject_id").agg(
        *aliased_exprs(terms="sort_array(collect_set(term))")
    )
    histories = materialize(histories, "histories")
    vocabulary = sorted(
        row[0] for row in histories.selectExpr("explode(terms)").distinct().collect()
    )
    if not vocabulary:
        return histories.selectExpr("*", "0 AS cluster")
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features")
    # Deduplicate identical histories into weighted points, which also keeps the initial centroids distinct.
    weighted_points = vectorizer.transform(histories.groupBy("terms").count())
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        weightCol="count",
        predictionCol="cluster",
        initMode="random",
    )
    model = kmeans.setMaxIter(2**31 - 1).fit(weighted_points)
    return materialize(
        model.transform(vectorizer.transform(histories)).drop("features"), "clusters"
    )


def compute_cluster_means(assignments: DataFrame) -> DataFrame:
    """Return each cluster's `size` and sparse mean vector: the `share` of its members with each observed term."""
    member_terms = assignments.selectExpr(
        "cluster", "posexplode(terms) AS (place, term)"
    )
    counts = member_terms.groupBy("cluster", "term").agg(
        *aliased_exprs(n="count(*)", n_leading="count_if(place = 0)")
    )
    counts_with_size = counts.selectExpr(
        "*", "sum(n_leading) OVER (PARTITION BY cluster) AS size"
    )
    return counts_with_size.selectExpr("cluster", "size", "term", "n / size AS share")


def compute_distances_to_means(assignments: DataFrame, means: DataFrame) -> DataFrame:
    """Return each patient's `n_terms`, `cluster` and squared Euclidean `distance` to the cluster mean."""
    means_with_norms = means.selectExpr(
        "*", "sum(share * share) OVER (PARTITION BY cluster) AS squared_length"
    )
    patient_terms = assignments.selectExpr(
        "subject_id", "size(terms) AS n_terms", "cluster", "explode(terms) AS term"
    )
    return (
        join_lookup(patient_terms, means_with_norms, ["cluster", "term"])
        .groupBy("subject_id", "n_terms", "cluster")
        .agg(
            *aliased_exprs(
                distance="greatest(max(squared_length) + sum(1 - 2 * share), 0D)"
            )
        )
    )
