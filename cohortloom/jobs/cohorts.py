"""Jobs for cohort selection, case-control matching and cohort reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import cohorts
from cohortloom.jobs._setup import DEFAULT_DESIGN, open_study
from cohortloom.operators import cohort, matching, neighbours, splits, subjects
from cohortloom.operators.extraction import filter_to_windows
from cohortloom.operators.ranking import join_first_per_key
from cohortloom.plans.population import Population
from cohortloom.settings import CANCER_TYPES, StudyDesign
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import empty_table


def select_predefined_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Return the predefined cases not used by an earlier study, with their matching variables."""
    study = open_study(spark, data_dir, output_dir, design)
    predefined_cases = cohort.predefined_cases(
        study.tables["predefined_cases"], design.cancer_type
    )
    empty_tumours = empty_table(spark, "subject_id bigint")
    screened = cohort.screen_patients(
        study.tables["patients"], study.used, predefined_cases, empty_tumours
    )
    return screened.filter("role = 'case'").drop("role")


def screen_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Assign each patient a study role: previously used, case, excluded for another tumour, or candidate control."""
    return open_study(spark, data_dir, output_dir, design).screened


def match_controls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Pair each case with sampled cancer-free controls, matched on practice, gender and age."""
    return open_study(spark, data_dir, output_dir, design).pairs


def match_controls_without_reuse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Match controls to cases without replacement, preferring the closest birth years."""
    patients = open_study(spark, data_dir, output_dir, design).people
    return matching.match_without_reuse(
        patients, design.controls_per_case, design.yob_window, design.seed
    )


def match_feasibility(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Count each case's eligible controls under several birth-year windows, to help choose one before sampling."""
    return matching.count_candidates(
        open_study(spark, data_dir, output_dir, design).people
    )


def similar_history_controls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """For each case, find the cancer-free patients with the most similar condition history across all practices."""
    study = open_study(spark, data_dir, output_dir, design)
    windows = study.windows_of(study.indexed(study.people))
    histories = filter_to_windows(study.population.conditions, windows)
    return neighbours.find_similar_controls(
        histories, design.controls_per_case, design.seed
    )


def first_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest ethnicity recorded in each patient's observations, ignoring other sources."""
    population = Population(spark, data_dir)
    return join_first_per_key(
        "subject_id",
        subjects.get_ethnicity_observations(
            population.events, population.tables["lookups"]
        ),
    )


def resolve_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a single ethnicity for each patient and report its source."""
    population = Population(spark, data_dir)
    tables = population.tables
    subject_attributes = join_first_per_key(
        "subject_id",
        subjects.demographics(tables["patients"]),
        subjects.get_case_list_details(tables["predefined_cases"]),
        subjects.get_ethnicity_observations(population.events, tables["lookups"]),
    )
    return subjects.resolve_ethnicity(subject_attributes.filter("is_patient")).select(
        "subject_id", "ethnicity", "source"
    )


def assign_splits_and_shards(
    spark: SparkSession, data_dir: str, design: StudyDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Assign every patient a split and a shard, stratified by presence of any tumour, for unmatched studies."""
    population = Population(spark, data_dir)
    subject_attributes = join_first_per_key(
        "subject_id",
        subjects.demographics(population.tables["patients"]),
        population.tumours.selectExpr("subject_id", "true AS has_tumour"),
    )
    labelled_patients = subject_attributes.filter("is_patient").selectExpr(
        "subject_id", "if(has_tumour, 1, 0) AS is_case"
    )
    split_assignments = materialize(
        splits.stratified_split(labelled_patients, seed=design.seed), "splits"
    )
    return splits.assign_shards(split_assignments, design.shard_size)


def cohort_attrition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Count the patients remaining at each step of cohort selection."""
    study = open_study(spark, data_dir, output_dir, design)
    return cohorts.cohort_attrition(
        study.screened, study.used, study.pairs, design.controls_per_case
    )


def cohort_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compare cases and controls on gender, birth decade, region and ethnicity, overall and per split."""
    study = open_study(spark, data_dir, output_dir, design)
    return cohorts.cohort_balance(
        study.subject_table(study.cohort, study.record_spans(study.cohort))
    )


def case_source_reconciliation(
    spark: SparkSession, data_dir: str, sites: tuple[str, ...] = CANCER_TYPES
) -> DataFrame:
    """Report mismatches between the case list and the registry. Cases missing from the registry retain no events."""
    population = Population(spark, data_dir)
    return cohorts.reconcile_case_sources(
        population.tables["predefined_cases"], population.tumours, sites
    )


def index_aligned_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Measure calendar-time bias by comparing each control's window with that of its matched case."""
    study = open_study(spark, data_dir, output_dir, design)
    return cohorts.index_aligned_windows(
        study.pairs, study.windows, study.population.events
    )
