"""Jobs that compute disease statistics and analyze the conditions that precede a cancer diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import epidemiology, patterns, sketches
from cohortloom.jobs._setup import DEFAULT_DESIGN, open_study, resolve_output_folder
from cohortloom.operators.codelists import IS_CONDITION
from cohortloom.operators.icd10 import icd10_crosswalk
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign
from cohortloom.sources.outputs import write_table
from cohortloom.sources.scratch import materialize


def term_odds_ratios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute the crude and matched odds ratios between each medical term and the study's cancer."""
    study = open_study(spark, data_dir, output_dir, design)
    exposures_df = materialize(
        epidemiology.exposures(study.mapped_events, design.cancer_type), "exposures"
    )
    return epidemiology.term_odds_ratios(
        exposures_df, study.pairs, study.size.n_cases, study.size.n_controls
    )


def prediagnosis_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Mine frequent sequences of three condition onsets before diagnosis, and count them in controls."""
    study = open_study(spark, data_dir, output_dir, design)
    onsets_df = epidemiology.get_onset_dates(
        study.mapped_events.filter(IS_CONDITION), "is_case"
    )
    return patterns.mine_frequent_sequences(onsets_df, study.size.n_cases)


def frequent_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of conditions that frequently co-occur in the same patient."""
    return patterns.frequent_term_sets(Population(spark, data_dir).conditions)


def diagnosis_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from each condition's first record to diagnosis, per cancer site."""
    population = Population(spark, data_dir)
    return epidemiology.diagnosis_lead_times(population.conditions, population.tumours)


def icd10_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients and first occurrences per ICD-10 category and year across the population."""
    population = Population(spark, data_dir)
    crosswalk_df = icd10_crosswalk(
        population.tables["medical_dictionary"], population.tables["icd10_map"]
    )
    return epidemiology.icd10_category_counts(population.events, crosswalk_df)


def cancer_incidence_rates(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Compute population incidence rates of the study's cancer by year and age, with subtotals."""
    population = Population(spark, data_dir)
    return epidemiology.compute_incidence_rates(
        population.patients, population.tumours, population.events, design.cancer_type
    )


def approx_patients_per_term(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write patient sketches per term and year, and estimate distinct patient counts per year and overall."""
    sketches_df = sketches.patient_sketches(Population(spark, data_dir).mapped_events)
    return sketches.estimate_patients_per_period(
        write_table(
            sketches_df, f"{resolve_output_folder(spark, output_dir)}/patient_sketches"
        )
    )
