"""Code-to-label lookup tables for regions, units, ethnicities and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import quote
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import first_per_key


def get_lookup_list(lookups: DataFrame, list_name: str) -> DataFrame:
    """Return the named lookup list as `code, label`, keeping the first row for each code."""
    entries = lookups.filter(f"list_name = {quote(list_name)}").selectExpr(
        "row_no", "code", "label"
    )
    return first_per_key(entries, ["code"]).drop("row_no")


def label_events(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `label` and `label_source`, using the term's lab label, then its general label, then the term itself.

    Null and blank labels are ignored. If a list has several labels for a term, the first is used.
    """
    valid_labels = lookups.filter(
        "list_name IN ('lab_label', 'term_label') AND trim(label) != ''"
    )
    labels = first_per_key(
        valid_labels, ["code"], "struct(list_name != 'lab_label', row_no)"
    )
    return join_lookup(
        events, labels.selectExpr("code AS term", "label", "list_name"), "term", "left"
    ).selectExpr(
        *events.columns,
        "coalesce(label, term) AS label",
        "coalesce(list_name, 'term') AS label_source",
    )
