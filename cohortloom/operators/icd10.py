"""Map medical codes to ICD-10 via their SNOMED concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import is_in
from cohortloom.operators.codelists import get_dictionary_field
from cohortloom.operators.ranking import first_per_key

# Sentinel map targets for concepts that are out of scope or cannot be classified.
NON_TARGETS = ("#NIS", "#NC")


def select_best_icd10_target(icd10_map: DataFrame) -> DataFrame:
    """Return each concept's `target` and `meaningful` flag from its active row with the lowest group and priority."""
    best_mappings = first_per_key(
        icd10_map.filter("active = 1"),
        ["referencedcomponentid"],
        "struct(mapgroup, mappriority, row_no)",
    )
    return best_mappings.selectExpr(
        "referencedcomponentid AS concept",
        "maptarget AS target",
        f"coalesce(NOT {is_in('maptarget', NON_TARGETS)}, false) AS meaningful",
    )


def icd10_crosswalk(dictionary: DataFrame, icd10_map: DataFrame) -> DataFrame:
    """Map each `medcodeid` that has a `concept` to its ICD-10 target. `meaningful` is null for unmapped concepts."""
    concepts = get_dictionary_field(dictionary, "snomedctconceptid", "concept")
    return concepts.join(select_best_icd10_target(icd10_map), "concept", "left")
