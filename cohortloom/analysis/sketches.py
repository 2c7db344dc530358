"""Single-pass, bounded-memory approximate aggregations over the whole population."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.curation import TEST_UNIT_KEY, get_values_with_units
from cohortloom.operators.extraction import dated


def approximate_deciles(events: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Return nine approximate deciles per test and unit, one per row.

    Each estimate is a recorded value whose rank is within `relative_error` of the exact decile.
    """
    percentiles = ", ".join(str(decile / 10) for decile in range(1, 10))
    estimates_expr = f"percentile_approx(numeric_value, array({percentiles}), {round(1 / relative_error)})"
    return (
        get_values_with_units(events)
        .groupBy(*TEST_UNIT_KEY)
        .agg(*aliased_exprs(n="count(*)", estimates=estimates_expr))
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(*TEST_UNIT_KEY, "place + 1 AS decile", "n", "estimate")
    )


def patient_sketches(events: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return the event count and a HyperLogLog `sketch` of subject IDs per term and year.

    At 15 bits the standard error is 0.6%.
    """
    return (
        dated(events)
        .groupBy("term", *aliased_exprs(year="year(time)"))
        .agg(
            *aliased_exprs(
                n_events="count(*)",
                sketch=f"hll_sketch_agg(subject_id, {precision_bits})",
            )
        )
    )


def estimate_patients(
    sketches: DataFrame, first_year: int = 0, last_year: int = 9999
) -> DataFrame:
    """Return the event count and approximate distinct patient count per term over an inclusive year range."""
    return (
        sketches.filter(f"year BETWEEN {first_year} AND {last_year}")
        .groupBy("term")
        .agg(
            *aliased_exprs(
                n_events="sum(n_events)",
                approx_patients="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def estimate_patients_per_period(sketches: DataFrame) -> DataFrame:
    """Return the estimates per term and year, plus a rollup across all years with period `all`."""
    yearly = sketches.selectExpr(
        "term",
        "string(year) AS period",
        "n_events",
        "hll_sketch_estimate(sketch) AS approx_patients",
    )
    return yearly.unionByName(
        estimate_patients(sketches).selectExpr("*", "'all' AS period")
    )


def find_frequent_codes(
    observations: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every code whose share of the coded rows exceeds `min_support`.

    Codes below half that threshold are never returned. The sketch tracks enough codes to keep its
    error under a tenth of `min_support`.
    """
    top_k_expr = (
        f"approx_top_k(medcodeid, {round(2 / min_support)}, {round(30 / min_support)})"
    )
    return (
        observations.filter("medcodeid IS NOT NULL")
        .agg(*aliased_exprs(top=top_k_expr, total_rows="count(*)"))
        .selectExpr("inline(top) AS (medcodeid, approx_count)", "total_rows")
        .filter(f"approx_count > {0.75 * min_support}D * total_rows")
    )
