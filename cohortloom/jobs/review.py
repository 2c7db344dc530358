"""Jobs for inspecting stored studies and individual patients. None of them modifies an existing study.

If `subject_ids` is omitted, it defaults to the patients with tumours at multiple sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.jobs._setup import (
    DEFAULT_DESIGN,
    resolve_output_folder,
    select_patients_to_review,
    open_study_for_reading,
)
from cohortloom.plans.charts import PatientCharts
from cohortloom.plans.inspection import ReadOnlyStudy, inspect_studies
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign


def inspect_stored_studies(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """List each stage of each study in a folder, with its settings, size, and whether and why it is missing or stale."""
    return inspect_studies(spark, data_dir, str(output_dir))


def show_stored_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    study: str = DEFAULT_DESIGN.cancer_type,
    stage: str = "5",
    split_dir: str | None = None,
    shard: int | None = None,
) -> DataFrame:
    """Read a study's stored rows for a stage, split or shard, even if they are stale."""
    return ReadOnlyStudy(spark, data_dir, str(output_dir), study).rows(
        stage, split_dir, shard
    )


def build_patient_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every patient's observations, prescriptions and tumours with their descriptions, clustered by patient."""
    return _open_charts(spark, output_dir).build(
        Population(spark, data_dir, output_dir)
    )


def fetch_patient_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subject_ids: list[int] | None = None,
) -> DataFrame:
    """Fetch the selected patients' charts in chronological order, building the charts first if none exist."""
    population = Population(spark, data_dir, output_dir)
    return _get_or_build_charts(population, output_dir).fetch(
        select_patients_to_review(population, subject_ids)
    )


def charted_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    subject_ids: list[int] | None = None,
) -> DataFrame:
    """Compute the selected subjects' windows and retained time spans from the stored charts and subject table."""
    study = open_study_for_reading(spark, data_dir, output_dir, design, stage="2")
    charts = _get_or_build_charts(study.population, output_dir)
    subject_ids_df = select_patients_to_review(study.population, subject_ids)
    return charts.trajectories(
        subject_ids_df, study.subjects.read(), study.settings.design
    )


def _open_charts(spark: SparkSession, output_dir: str | None) -> PatientCharts:
    return PatientCharts(
        spark, f"{resolve_output_folder(spark, output_dir)}/patient_charts"
    )


def _get_or_build_charts(
    population: Population, output_dir: str | None
) -> PatientCharts:
    charts = _open_charts(population.spark, output_dir)
    if not charts.exists():
        charts.build(population)
    return charts
