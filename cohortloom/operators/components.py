"""Connected components via large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import RollingCheckpoint, materialize, scratch_scope

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, max_edges_per_task: int = 200_000
) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. Each iteration reconnects nodes to smaller neighbours, which shortens paths
    geometrically, and removes components that have converged to stars from the active set. Once at most
    `max_edges_per_task` edges remain active, a single task resolves them with union-find to skip the last iterations.
    """
    active_edges = materialize(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        ),
        "links",
    )
    converged = []
    checkpoint = RollingCheckpoint(edges.sparkSession)
    while True:
        with scratch_scope(edges.sparkSession):
            flagged_edges = checkpoint.pass_on(
                _mark_stars(
                    materialize(_small_star(_large_star(active_edges)), "links")
                )
            )
        stars = flagged_edges.filter("is_star").select("node", "root")
        active_edges = flagged_edges.filter("NOT is_star").select("node", "root")
        if active_edges.count() <= max_edges_per_task:
            resolved_edges = active_edges.coalesce(1).mapInArrow(
                _union_find, active_edges.schema
            )
            return reduce(DataFrame.union, [*converged, stars, resolved_edges])
        converged.append(materialize(stars, "stars"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*aliased_exprs(smallest="min(root)"))
        .withColumnRenamed("node", "root")
    )
    return join_lookup(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(*aliased_exprs(smallest="min(root)"))
    new_edges = join_lookup(edges, min_neighbours, "node").selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _mark_stars(edges: DataFrame) -> DataFrame:
    """Add `is_star`, true when the root has no parent and all its children are leaves with no other parent."""
    endpoints = edges.selectExpr("root", "stack(2, node, 1, root, 0) AS (end, hangs)")
    non_star_nodes = (
        endpoints.groupBy("end")
        .agg(*aliased_exprs(tangled="sum(hangs) > 0 AND count(*) > 1"))
        .filter("tangled")
    )
    non_star_roots = (
        join_lookup(endpoints, non_star_nodes, "end")
        .select("root", "tangled")
        .distinct()
    )
    return join_lookup(edges, non_star_roots, "root", "left").selectExpr(
        "node", "root", "tangled IS NULL AS is_star"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent, schema = {}, None

    def find(node):
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for batch in batches:
        schema = batch.schema
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            smaller_root, larger_root = sorted(map(find, edge))
            if smaller_root != larger_root:
                parent[larger_root] = smaller_root
    if parent:
        yield pa.record_batch(
            [list(parent), [find(node) for node in parent]], schema=schema
        )
