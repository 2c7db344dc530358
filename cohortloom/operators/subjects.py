"""The subject table: index date, demographics, region and ethnicity of every cohort member.

Any source may have several rows per patient. Each row gets a `precedence` that `join_first_per_key`
uses to select one, so a second tumour or a duplicate row never produces a duplicate subject.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs, quote
from cohortloom.operators.joins import join_lookup, prefilter_by_subjects
from cohortloom.operators.lookups import get_lookup_list


def demographics(patients: DataFrame) -> DataFrame:
    """Select patient demographics, with file order as `precedence`.

    `yob` comes from the linked birth date, not the birth year used for matching.
    """
    return patients.selectExpr(
        "e_patid AS subject_id",
        "row_no AS precedence",
        "true AS is_patient",
        "e_pracid",
        "gender",
        "year(dobdate) AS yob",
        "gen_ethnicity",
    )


def rank_index_tumours(
    tumours: DataFrame, site: str, start_date: date | None = None
) -> DataFrame:
    """Add a `precedence` by date that puts dated tumours of `site` (on or after `start_date`, if given) first."""
    in_period = (
        f"cancerdate >= date'{start_date}'" if start_date else "cancerdate IS NOT NULL"
    )
    priority = f"if(site = {quote(site)} AND {in_period}, 0, 1)"
    return tumours.selectExpr(
        "*",
        f"struct({priority}, cancerdate IS NULL, cancerdate, site IS NULL, site) AS precedence",
    )


def get_case_list_details(case_list: DataFrame) -> DataFrame:
    """Select patient attributes from the case list regardless of cancer flags, with file order as `precedence`."""
    return case_list.selectExpr(
        "epatid AS subject_id",
        "row_no AS precedence",
        "ethnicity AS listed_ethnicity",
        "imd",
        "smokingstatus",
    )


def record_spans(
    events: DataFrame, members: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute each member's `first_time` and `last_time` per ethnicity code, and for all other events combined.

    The subject table and the trajectory windows need nothing else from the events, so they share one scan.
    """
    ethnicity_codes = lookups.filter("list_name = 'ethnicity'").selectExpr(
        "code AS medcodeid", "true AS is_ethnicity"
    )
    flagged = join_lookup(
        prefilter_by_subjects(events, members), ethnicity_codes, "medcodeid", "left"
    )
    grouped = flagged.groupBy(
        "subject_id", *aliased_exprs(medcodeid="if(is_ethnicity, medcodeid, NULL)")
    )
    return grouped.agg(
        *aliased_exprs(first_time="min(time)", last_time="max(time)")
    ).join(members, "subject_id", "left_semi")


def get_ethnicity_observations(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return ethnicity observations with a `precedence` by ascending time, nulls last, breaking ties by code."""
    ethnicity_codes = get_lookup_list(
        lookups.filter("label IS NOT NULL"), "ethnicity"
    ).withColumnRenamed("code", "medcodeid")
    return join_lookup(events, ethnicity_codes, "medcodeid").selectExpr(
        "subject_id",
        "struct(time IS NULL, time, medcodeid) AS precedence",
        "label AS observed_ethnicity",
    )


def resolve_ethnicity(
    joined_sources: DataFrame, trust_hospital_unknown: bool = False
) -> DataFrame:
    """Add `ethnicity` and its `source` to the join of the sources above.

    The case list takes precedence, followed by the hospital record and then the observations. A hospital
    value of `Unknown` is treated as missing unless `trust_hospital_unknown` is set.
    """
    source_exprs = {
        "predefined": "listed_ethnicity",
        "hospital": (
            "gen_ethnicity"
            if trust_hospital_unknown
            else "nullif(gen_ethnicity, 'Unknown')"
        ),
        "observation": "observed_ethnicity",
    }
    when_clauses = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{name}'" for name, expr in source_exprs.items()
    )
    return joined_sources.selectExpr(
        "*",
        f"coalesce({', '.join(source_exprs.values())}, 'Unknown') AS ethnicity",
        f"CASE {when_clauses} ELSE 'none' END AS source",
    )


def with_region(subjects: DataFrame, lookups: DataFrame) -> DataFrame:
    regions = get_lookup_list(lookups, "region").withColumnRenamed("label", "region")
    return join_lookup(
        subjects.selectExpr("*", "string(e_pracid) AS code"), regions, "code", "left"
    ).drop("code")
