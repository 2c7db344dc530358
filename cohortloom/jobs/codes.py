"""Jobs for codelists, code dictionaries and ICD-10 mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import codes, sketches
from cohortloom.jobs._setup import (
    DEFAULT_DESIGN,
    merge_codelist_sheets,
    open_stored_study,
    open_study,
    resolve_output_folder,
)
from cohortloom.operators import codelists, icd10
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign
from cohortloom.sources.outputs import write_report


def expand_codelists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the codelists into one row per tier and code."""
    return codelists.expand_codelists(Population(spark, data_dir).tables["codelists"])


def read_code_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Read code headings and their descriptions as a lookup for rolled-up codes."""
    vocabulary = codelists.read_vocabulary(
        Population(spark, data_dir).tables["medical_dictionary"]
    )
    return write_report(
        vocabulary, f"{resolve_output_folder(spark, output_dir)}/read_vocabulary"
    )


def distinct_raw_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct medical code in the observations with its exact row count."""
    return codes.distinct_raw_codes(Population(spark, data_dir).events)


def mapping_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Count the distinct codes in a study's sorted events that each codelist tier maps."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    study.require(study.sorted_events)
    raw_codes = codes.distinct_raw_codes(study.sorted_events.read())
    return codes.mapping_coverage(
        raw_codes, study.tables["codelists"], study.tables["medical_dictionary"]
    )


def icd10_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Map the codes in a study's sorted events to their SNOMED concept and preferred ICD-10 target."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    study.require(study.sorted_events)
    crosswalk = icd10.icd10_crosswalk(
        study.tables["medical_dictionary"], study.tables["icd10_map"]
    )
    study_codes = crosswalk.join(
        codes.distinct_raw_codes(study.sorted_events.read()), "medcodeid"
    )
    return study_codes.filter("meaningful IS NOT NULL").selectExpr(
        "medcodeid AS raw_code", "concept", "target", "meaningful"
    )


def icd10_crosswalk_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Report the attrition of a study's codes and events at each step of the ICD-10 mapping."""
    study = open_study(spark, data_dir, output_dir, design)
    crosswalk = icd10.icd10_crosswalk(
        study.tables["medical_dictionary"], study.tables["icd10_map"]
    )
    return codes.compute_crosswalk_funnel(
        codes.distinct_raw_codes(study.events), crosswalk
    )


def unmapped_code_ranking(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Rank the most frequent unmapped codes so that curators can prioritise codelist additions."""
    population = Population(spark, data_dir)
    tables = population.tables
    return codes.rank_unmapped_codes(
        tables["observations"], population.code_map, tables["medical_dictionary"], top
    )


def codelist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes that match multiple terms, the term that takes precedence, and the affected observation count."""
    tables = Population(spark, data_dir).tables
    return codes.codelist_conflicts(
        tables["codelists"], tables["medical_dictionary"], tables["observations"]
    )


def codelist_revision_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Merge sheets into the codelists used by studies in `output_dir`, and count observations whose term changes."""
    population = Population(spark, data_dir, resolve_output_folder(spark, output_dir))
    tables = population.tables
    previous_map = population.code_map
    revised_map = codelists.build_code_map(
        merge_codelist_sheets(tables, folder), tables["medical_dictionary"]
    )
    return codes.compute_revision_impact(
        tables["observations"], previous_map, revised_map
    )


def code_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group medical codes by shared Read code or concept to find synonyms missing from the codelists."""
    tables = Population(spark, data_dir).tables
    return codes.find_synonym_groups(
        tables["medical_dictionary"], tables["codelists"], tables["observations"]
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw codes in the observations using a bounded-memory sketch."""
    return sketches.find_frequent_codes(
        Population(spark, data_dir).tables["observations"]
    )
