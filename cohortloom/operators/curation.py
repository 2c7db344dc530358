"""Build profiles and templates for curators, and merge their revisions into the rules and codelists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cohortloom.functions.codes import BODY_TERMS, LAB_TERMS, term_identifier
from cohortloom.functions.sql import is_in
from cohortloom.operators.cleaning import RULE_KEY, RULE_NUMERIC_COLUMNS
from cohortloom.operators.codelists import MEDICAL_LISTS
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.lookups import get_lookup_list
from cohortloom.operators.quantiles import describe, nearest_quantile_expr, value_counts
from cohortloom.operators.ranking import first_per_key, last_per_key, with_running_total

TEST_UNIT_KEY = ("identifier", "numunitid")

_SHEET_ORDER_EXPR = "struct(file_name, record_no)"


def get_values_with_units(events: DataFrame) -> DataFrame:
    """Return the `identifier`, unit and value of events of any kind that have both a value and a unit."""
    return events.filter(
        "numeric_value IS NOT NULL AND numunitid IS NOT NULL"
    ).selectExpr(
        f"{term_identifier('term')} AS identifier", "numunitid", "numeric_value"
    )


def profile_measurements(events: DataFrame) -> DataFrame:
    """Compute the count, range, mean and exact deciles of the values for each test and unit."""
    deciles = {
        f"quantile_{10 * decile}": nearest_quantile_expr(decile / 10)
        for decile in range(1, 10)
    }
    counts = value_counts(get_values_with_units(events), TEST_UNIT_KEY, "numeric_value")
    return describe(counts, TEST_UNIT_KEY, **deciles).selectExpr(
        *TEST_UNIT_KEY, "n AS count", "min", "max", "mean", *deciles
    )


def rules_template(
    profile: DataFrame,
    lookups: DataFrame,
    terms: Iterable[str] = LAB_TERMS + BODY_TERMS,
) -> DataFrame:
    """Return the profile of the curated tests, with unit names and blank columns for a curator to fill in."""
    curated_profile = profile.filter(is_in("identifier", terms)).selectExpr(
        "*", "string(numunitid) AS code"
    )
    return join_lookup(
        curated_profile, get_lookup_list(lookups, "unit"), "code", "left"
    ).selectExpr(
        "'MedicalTerm' AS identifiertype",
        "identifier",
        "numunitid AS unitid",
        "label AS unitname",
        "mean",
        *(
            f"'' AS {column}"
            for column in ("targetunit", "conversionfactor", "validmin", "validmax")
        ),
        "count",
        "min",
        "max",
        "quantile_10",
        "quantile_90",
    )


def order_report(report: DataFrame, unit_column: str) -> DataFrame:
    """Sort a report by test, with each test's most frequent unit first."""
    return report.orderBy(
        "identifier", "count", unit_column, ascending=[True, False, True]
    )


def upsert_rules(existing_rules: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one rule per key: the latest revision, including its nulls, or else the first existing row.

    `action` is `inserted`, `updated` or `kept`. Rows with a null in any key column are dropped.
    """
    key_columns = list(RULE_KEY)
    values_struct = f"struct({', '.join(RULE_NUMERIC_COLUMNS)})"
    old_rules = first_per_key(
        existing_rules.dropna(subset=key_columns), key_columns
    ).selectExpr(*key_columns, f"{values_struct} AS old")
    new_rules = last_per_key(
        revisions.dropna(subset=key_columns), key_columns, _SHEET_ORDER_EXPR
    ).selectExpr(*key_columns, f"{values_struct} AS new")
    return old_rules.join(new_rules, key_columns, "full").selectExpr(
        *key_columns,
        *(f"coalesce(new, old).{name} AS {name}" for name in RULE_NUMERIC_COLUMNS),
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'updated' END AS action",
    )


def rules_left_out(existing_rules: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows that `upsert_rules` skips, with the `reason`. Existing rules have a null `file_name`."""
    all_rules = revisions.selectExpr(
        "file_name", "record_no", *RULE_KEY, "record_no AS recency"
    ).unionByName(
        existing_rules.selectExpr(
            "string(NULL) AS file_name",
            "row_no AS record_no",
            *RULE_KEY,
            "-row_no AS recency",
        )
    )
    partition_clause = f"PARTITION BY file_name IS NULL, {', '.join(RULE_KEY)}"
    reason_expr = f"""CASE WHEN {" OR ".join(f"{name} IS NULL" for name in RULE_KEY)} THEN 'null_key'
        WHEN row_number() OVER ({partition_clause} ORDER BY file_name DESC, recency DESC) > 1 THEN 'repeated_key' END"""
    return all_rules.selectExpr(
        "* EXCEPT (recency)", f"{reason_expr} AS reason"
    ).filter("reason IS NOT NULL")


def revise_codelists(codelists: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each term's latest revision, overwriting all three medical list columns, even with nulls.

    New terms are appended in code point order after all existing rows, so existing terms keep precedence within a tier.
    """
    latest_revisions = last_per_key(
        revisions.filter("medicalterm IS NOT NULL"), ["medicalterm"], _SHEET_ORDER_EXPR
    )
    revised_lists = latest_revisions.selectExpr(
        "medicalterm", f"struct({', '.join(MEDICAL_LISTS)}) AS revised"
    )
    updated = codelists.join(revised_lists, "medicalterm", "left").selectExpr(
        *(
            (
                f"if(revised IS NULL, {name}, revised.{name}) AS {name}"
                if name in MEDICAL_LISTS
                else name
            )
            for name in codelists.columns
        )
    )
    max_row_no = codelists.selectExpr("coalesce(max(row_no), 0)").scalar()
    new_terms = revised_lists.join(codelists, "medicalterm", "left_anti").withColumn(
        "last_row", max_row_no
    )
    inserted = with_running_total(
        new_terms, ["last_row"], order="medicalterm", band="left(medicalterm, 2)"
    ).selectExpr("last_row + running AS row_no", "medicalterm", "revised.*")
    return updated.unionByName(inserted, allowMissingColumns=True)
