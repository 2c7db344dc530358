"""Iterative outlier removal, repeated to convergence because extreme errors widen the bounds and mask smaller ones."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.cleaning import (
    BOUND_TOLERANCE,
    compute_outlier_bounds,
    within_bounds_expr,
)
from cohortloom.operators.joins import join_lookup
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "identifier string, n_start bigint, n_kept bigint, rounds int, min_kept double, max_kept double"


def trim_outliers(
    counts: DataFrame, deviations: float = 3.0, values_per_task: int = 500_000
) -> DataFrame:
    """Trim each identifier's `value_counts` to convergence; `rounds` counts the iterations that removed values.

    The retained values always form a contiguous range, so an iteration only narrows `min_kept` and
    `max_kept`. Iterations are distributed while an identifier has more than `values_per_task` distinct
    values, and the remaining ones run in a single task.
    """
    counts = materialize(counts, "values")
    remaining = counts.selectExpr(
        "*", "bigint(NULL) AS n_start", "0 AS rounds", "true AS kept"
    )
    results = []
    while True:
        ranges = materialize(_aggregate_kept_ranges(remaining), "ranges")
        remaining = join_lookup(
            counts, ranges.filter("NOT is_stable"), "identifier"
        ).filter("value BETWEEN min_kept AND max_kept")
        small_groups = remaining.filter(f"n_distinct <= {values_per_task}").select(
            "identifier", "n_start", "rounds", "value", "weight"
        )
        results.append(
            small_groups.groupBy("identifier").applyInArrow(
                lambda group: _trim_group(group, deviations), _RESULT_SCHEMA
            )
        )
        results.append(ranges.filter("is_stable").drop("n_distinct", "is_stable"))
        if ranges.filter(f"NOT is_stable AND n_distinct > {values_per_task}").isEmpty():
            return reduce(DataFrame.unionByName, results)
        large_groups = remaining.filter(f"n_distinct > {values_per_task}")
        bounds = materialize(
            compute_outlier_bounds(large_groups.select(*counts.columns), deviations),
            "bounds",
        )
        remaining = join_lookup(large_groups, bounds, "identifier").selectExpr(
            "*", f"{within_bounds_expr('value')} AS kept"
        )


def _aggregate_kept_ranges(values: DataFrame) -> DataFrame:
    """Aggregate each identifier's state from the latest iteration's `kept` flags. `n_start` is initially null."""
    return values.groupBy("identifier").agg(
        *aliased_exprs(
            n_start="coalesce(max(n_start), sum(weight))",
            n_kept="sum(if(kept, weight, 0))",
            rounds="max(rounds) + int(any(NOT kept))",
            min_kept="min(if(kept, value, NULL))",
            max_kept="max(if(kept, value, NULL))",
            n_distinct="count_if(kept)",
            is_stable="every(kept AND n_start IS NOT NULL) OR NOT any(kept)",
        )
    )


def _trim_group(group: pa.Table, deviations: float) -> pa.Table:
    group = group.sort_by("value")
    values = group["value"].to_numpy()
    weights = group["weight"].to_numpy()
    n_rounds = group["rounds"][0].as_py()
    while (
        len(values)
        and not (inlier_mask := _compute_inlier_mask(values, weights, deviations)).all()
    ):
        values = values[inlier_mask]
        weights = weights[inlier_mask]
        n_rounds = n_rounds + 1
    return pa.table(
        {
            "identifier": group["identifier"][:1],
            "n_start": group["n_start"][:1],
            "n_kept": pa.array([weights.sum()], pa.int64()),
            "rounds": pa.array([n_rounds], pa.int32()),
            "min_kept": pa.array([values[0] if len(values) else None], pa.float64()),
            "max_kept": pa.array([values[-1] if len(values) else None], pa.float64()),
        }
    )


def _compute_inlier_mask(
    values: np.ndarray, weights: np.ndarray, deviations: float
) -> np.ndarray:
    """Flag inliers using the rule in `cleaning.compute_outlier_bounds`. `values` must be distinct and ascending."""
    n = weights.sum()
    if n == 1:
        return np.zeros(1, dtype=bool)
    median = values[
        np.searchsorted(weights.cumsum(), [(n - 1) // 2, n // 2], side="right")
    ].mean()
    std = np.sqrt(
        (weights * (values - np.average(values, weights=weights)) ** 2).sum() / (n - 1)
    )
    margin = (deviations + BOUND_TOLERANCE) * std
    return (values >= max(0.0, median - margin)) & (values <= median + margin)
