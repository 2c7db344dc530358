"""Value cleaning: rule-based unit conversion for lab tests and outlier removal for other measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.codes import term_identifier
from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.quantiles import describe, value_counts
from cohortloom.operators.ranking import first_per_key

RULE_KEY = ("identifiertype", "identifier", "unitid")
RULE_NUMERIC_COLUMNS = ("conversionfactor", "conversionbias", "validmin", "validmax")

# Prevents rounding error in the standard deviation from excluding a value that lies exactly on a bound.
BOUND_TOLERANCE = 1e-12


def repeated_rules(rules: DataFrame) -> DataFrame:
    """Return the duplicate rule keys, with the row number of the applied rule and whether the rules conflict."""
    values_struct = f"struct({', '.join(RULE_NUMERIC_COLUMNS)})"
    return (
        rules.dropna(subset=list(RULE_KEY))
        .groupBy(*RULE_KEY)
        .agg(
            *aliased_exprs(
                n_rules="count(*)",
                used_row_no="min(row_no)",
                disagree=f"min({values_struct}) != max({values_struct})",
            )
        )
        .filter("n_rules > 1")
    )


def convert_labs(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `clean_value`, the value converted to the test's standard unit, and the conversion `status`.

    The first rule for the term and unit applies. The status is `no_rule`, `incomplete_rule`,
    `out_of_range` or `ok`, and only `ok` rows have a clean value. Arithmetic uses 32-bit floats to match the shards.
    """
    first_rules = first_per_key(
        rules.filter("identifiertype = 'MedicalTerm'"), ["identifier", "unitid"]
    )
    is_complete = " AND ".join(
        f"NOT isnan({name}) AND {name} IS NOT NULL"
        for name in RULE_NUMERIC_COLUMNS
        if "bias" not in name
    )
    lookup = first_rules.selectExpr(
        "identifier AS term",
        "unitid AS numunitid",
        "float(conversionfactor) AS _factor",
        "coalesce(float(conversionbias), 0F) AS _bias",
        "float(validmin) AS _lowest",
        "float(validmax) AS _highest",
        f"{is_complete} AS _complete",
    )
    converted_value = "float(numeric_value) * _factor + _bias"
    is_valid = (
        f"_complete AND {converted_value} >= _lowest AND {converted_value} <= _highest"
    )
    return join_lookup(events, lookup, ["term", "numunitid"], "left").selectExpr(
        *events.columns,
        f"CASE WHEN {is_valid} THEN {converted_value} END AS clean_value",
        f"""CASE WHEN _complete IS NULL THEN 'no_rule' WHEN NOT _complete THEN 'incomplete_rule'
                 WHEN {is_valid} THEN 'ok' ELSE 'out_of_range' END AS status""",
    )


def clean_labs(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace LAB values with their clean values. Events with a null result are kept, as the test was still performed."""
    cleaned_value = F.expr("if(kind = 'LAB', clean_value, numeric_value)")
    return (
        convert_labs(events, rules)
        .withColumn("numeric_value", cleaned_value)
        .drop("clean_value", "status")
    )


def count_measurement_values(
    events: DataFrame, keys: Sequence[str] = ("identifier",)
) -> DataFrame:
    """Return the `value_counts` of MEASUREMENT events. By default, all units of an identifier are pooled."""
    measurements = events.filter("kind = 'MEASUREMENT'").selectExpr(
        "*", f"{term_identifier('term')} AS identifier"
    )
    return value_counts(measurements, keys, "numeric_value")


def compute_outlier_bounds(
    counts: DataFrame, deviations: float = 3.0, keys: Sequence[str] = ("identifier",)
) -> DataFrame:
    """Compute each group's bounds: the exact median +/- `deviations` standard deviations, with the lower clamped at zero.

    A single-value group has no standard deviation and therefore no upper bound, so no value is within its bounds.
    """
    return describe(counts, keys).selectExpr(
        *keys,
        "n",
        "median",
        "std",
        f"greatest(0D, median - {deviations}D * std) AS lower_bound",
        f"median + {deviations}D * std AS upper_bound",
    )


def within_bounds_expr(column: str) -> str:
    """Return a SQL predicate that tests `column` against the inclusive bounds joined from `compute_outlier_bounds`."""
    tolerance = f"std * {BOUND_TOLERANCE}D"
    return f"coalesce({column} >= greatest(0D, lower_bound - {tolerance}) AND {column} <= upper_bound + {tolerance}, false)"


def count_inliers(counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return each identifier's bounds with `n_kept`, the number of values within them."""
    joined = join_lookup(counts, bounds, "identifier")
    return joined.groupBy(*bounds.columns).agg(
        *aliased_exprs(n_kept=f"sum(if({within_bounds_expr('value')}, weight, 0))")
    )


def remove_outliers(
    events: DataFrame, bounds: DataFrame, keys: Sequence[str] = ("identifier",)
) -> DataFrame:
    """Drop MEASUREMENT events outside `bounds`. Other event kinds pass through unchanged.

    The bounds may be computed from a different set of events, such as the training split only.
    """
    keyed_events = events.selectExpr("*", f"{term_identifier('term')} AS identifier")
    return (
        join_lookup(keyed_events, bounds, list(keys), "left")
        .filter(f"kind != 'MEASUREMENT' OR {within_bounds_expr('numeric_value')}")
        .selectExpr(*events.columns)
    )


def clean_timelines(
    events: DataFrame, rules: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Convert lab values and drop measurement outliers in a single pass over the events."""
    return clean_labs(remove_outliers(events, bounds), rules)
