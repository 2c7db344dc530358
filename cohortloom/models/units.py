"""Infer the unit of a lab value from its magnitude."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs, sum_where
from cohortloom.operators.joins import join_lookup
from cohortloom.sources.scratch import materialize

# Units differ by multiplicative factors, so values are binned on a log scale, with 16 bins per doubling.
# Negative values are treated as sign errors, and zero gets its own bin.
_LOG_BIN_EXPR = "coalesce(floor(log2(abs(numeric_value)) * 16), -100000)"
_KERNEL_RADIUS = 24


def infer_units(lab_results: DataFrame, held_out_expr: str = "false") -> DataFrame:
    """Return the `predicted_unit` and count of rows without a unit (`n_unitless`) for each distinct term and value.

    Uses a kernel density classifier. Each result that has a unit and does not match `held_out_expr` votes for its
    unit in nearby bins, with a weight that decays with distance. Bins with no votes fall back to the term's most
    frequent unit.
    """
    counts = lab_results.groupBy("term", "numeric_value", "numunitid").agg(
        *aliased_exprs(
            n="count(*)",
            n_training=f"count_if(numunitid IS NOT NULL AND NOT {held_out_expr})",
        )
    )
    counts = materialize(counts.selectExpr("*", f"{_LOG_BIN_EXPR} AS step"), "values")
    training_counts = counts.filter("n_training > 0")
    top_unit_expr = "min_by(numunitid, struct(-votes, numunitid))"
    units_by_bin = (
        training_counts.groupBy("term", "numunitid", "step")
        .agg(*aliased_exprs(n="sum(n_training)"))
        .selectExpr(
            "*", f"explode(sequence({-_KERNEL_RADIUS}, {_KERNEL_RADIUS})) AS distance"
        )
        .groupBy("term", "numunitid", *aliased_exprs(step="step + distance"))
        .agg(
            *aliased_exprs(
                votes="sum(n * decimal(1e9 * pow(1 + distance * distance / 8, -4)))"
            )
        )
        .groupBy("term", "step")
        .agg(*aliased_exprs(nearby_unit=top_unit_expr))
    )
    fallback_units = (
        training_counts.groupBy("term", "numunitid")
        .agg(*aliased_exprs(votes="sum(n_training)"))
        .groupBy("term")
        .agg(*aliased_exprs(commonest_unit=top_unit_expr))
    )
    values = counts.groupBy("term", "numeric_value", "step").agg(
        *aliased_exprs(n_unitless=sum_where("n", "numunitid IS NULL"))
    )
    return join_lookup(
        join_lookup(values, units_by_bin, ["term", "step"], "left"),
        fallback_units,
        "term",
        "left",
    ).selectExpr(
        "term",
        "numeric_value",
        "n_unitless",
        "coalesce(nearby_unit, commonest_unit) AS predicted_unit",
    )
