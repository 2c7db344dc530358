"""Jobs that transform observations into events and audit a study's timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import timelines as audits
from cohortloom.analysis.cohorts import reconcile_case_sources
from cohortloom.jobs._setup import (
    DEFAULT_DESIGN,
    find_stored_study,
    create_subject_ids_df,
    open_study,
    open_study_for_reading,
)
from cohortloom.operators import lookups, timelines
from cohortloom.operators.codelists import with_code_parts
from cohortloom.operators.joins import filter_by_patients
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign
from cohortloom.sources.outputs import write_report


def standardize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observation to a typed event. Invalid dates become null, and long codes are preserved."""
    return Population(spark, data_dir).events.drop("medcodeid")


def map_observation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that map to a curated term or roll up to a Read code heading."""
    return Population(spark, data_dir).mapped_events.select(
        "subject_id",
        "time",
        "code",
        "kind",
        "term",
        "tier",
        "numeric_value",
        "numunitid",
    )


def first_lifestyle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's earliest record of each smoking or drinking status."""
    return timelines.get_first_lifestyle_events(
        Population(spark, data_dir).mapped_events
    )


def dedupe_same_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by patient, day and term, and count the source rows and readings in each group."""
    return timelines.summarize_same_day_groups(
        Population(spark, data_dir).mapped_events
    )


def birth_and_diagnosis_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Derive a birth event for every cohort member and a diagnosis event for each case with a diagnosis date."""
    members_df = open_study(spark, data_dir, output_dir, design).life_dates
    derived_events_df = timelines.build_birth_events(members_df).union(
        timelines.build_diagnosis_events(members_df, design.cancer_type)
    )
    return derived_events_df.select("subject_id", "time", "code")


def label_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Return a study's cleaned timelines with a display label for each event."""
    study = open_study(spark, data_dir, output_dir, design)
    return lookups.label_events(
        study.cleaned_timelines, study.tables["lookups"]
    ).selectExpr(
        "subject_id",
        "cast(time AS timestamp_ntz) AS time",
        "code",
        "numeric_value",
        "label",
        "label_source",
    )


def trajectory_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    subject_ids: list[int] | None = None,
) -> DataFrame:
    """Report how each subject's window was derived and how much of their history it retains.

    If `subject_ids` is given, only those patients' observations are read, and a stored cohort is reused if available.
    """
    study = open_study(spark, data_dir, output_dir, design)
    if subject_ids is None:
        return audits.trajectory_audit(study.population.events, study.windows)
    stored_study = find_stored_study(spark, data_dir, output_dir, design)
    subject_ids_df = create_subject_ids_df(spark, subject_ids)
    if stored_study and stored_study.subjects.exists():
        study = stored_study.plan
        members_df = stored_study.require(stored_study.subjects).read()
    else:
        members_df = study.members
    events_df = filter_by_patients(study.population.events, subject_ids_df)
    return audits.trajectory_audit(
        events_df,
        study.windows_of(filter_by_patients(members_df, subject_ids_df), events_df),
    )


def trace_patient_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    subject_ids: list[int] | None = None,
) -> DataFrame:
    """Trace each observation of `subject_ids` through the study, reporting its outcome and the reason.

    Defaults to the patients for whom the case list and the registry disagree, plus their matched controls.
    """
    study = open_study_for_reading(spark, data_dir, output_dir, design, stage="3c")
    if subject_ids is not None:
        return study.trace(create_subject_ids_df(spark, subject_ids))
    reconciled_df = reconcile_case_sources(
        study.tables["predefined_cases"], study.population.tumours, [design.cancer_type]
    )
    discrepant_cases_df = reconciled_df.filter("status != 'agree'").selectExpr(
        "subject_id AS case_id"
    )
    pairs_df = discrepant_cases_df.join(study.plan.pairs, "case_id", "left")
    return study.trace(
        pairs_df.selectExpr(
            "explode(array_compact(array(case_id, control_id))) AS subject_id"
        )
    )


def event_attrition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Count the case and control events remaining after each pipeline step, to show where data is dropped."""
    study = open_study(spark, data_dir, output_dir, design)
    population = study.population
    return audits.event_attrition(
        population.events,
        study.windows,
        population.code_map,
        study.timelines,
        study.cleaned_timelines,
        design.cancer_type,
    )


def window_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Measure how much data is retained under alternative lookback and pre-diagnosis blackout periods."""
    study = open_study(spark, data_dir, output_dir, design)
    return audits.window_sensitivity(study.population.mapped_events, study.windows)


def validate_timelines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Validate the stored cleaned shards, write failing subjects under `reports`, and count them per check."""
    study = open_study_for_reading(spark, data_dir, output_dir, design, stage="5")
    study.cleaned_shards.check_schema()
    events_df = with_code_parts(study.cleaned_shards.read())
    failures_df = audits.timeline_faults(
        events_df, study.subjects.read(), design.cancer_type
    )
    return audits.count_check_failures(
        write_report(failures_df, f"{study.settings.reports_dir}/timeline_faults")
    )
