"""Jobs for processing and analysing prescriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import drugs as drug_use
from cohortloom.jobs._setup import DEFAULT_DESIGN, open_study
from cohortloom.operators import drugs
from cohortloom.operators.joins import prefilter_by_subjects
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign


def standardize_drug_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each dated prescription to a typed event with its raw product code, including unmapped products."""
    return drugs.standardize_drug_issues(
        Population(spark, data_dir).tables["drug_issues"]
    )


def map_drug_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map dated prescriptions to formulation-independent drug names, dropping unmapped products."""
    return Population(spark, data_dir).prescriptions


def refill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient, drug and issue date, with the number of days since the previous issue."""
    return drugs.compute_refill_gaps(Population(spark, data_dir).prescriptions)


def refill_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refill gap statistics per patient and drug, including the gap threshold that ends an episode."""
    return drugs.compute_refill_gap_stats(Population(spark, data_dir).prescriptions)


def drug_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group prescriptions into treatment episodes using patient-specific refill gap thresholds."""
    return drugs.build_drug_episodes(Population(spark, data_dir).prescriptions)


def episode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start and end timeline events for every treatment episode in the population."""
    return drugs.episode_events(drug_episodes(spark, data_dir))


def drug_exposure_at_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compare cases and controls on past, current and new drug exposure at the end of their windows."""
    study = open_study(spark, data_dir, output_dir, design)
    episodes = drugs.build_drug_episodes(
        prefilter_by_subjects(study.population.prescriptions, study.windows)
    )
    return drug_use.summarize_exposure_at_index(episodes, study.windows)


def concurrent_drug_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure polypharmacy: each patient's peak number of concurrent drugs and the duration of concurrent use."""
    return drug_use.concurrent_drug_peaks(drug_episodes(spark, data_dir))


def lab_change_after_drug_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patients' last lab result before starting a drug with their first result afterwards."""
    population = Population(spark, data_dir)
    return drug_use.compute_lab_change_after_start(
        population.prescriptions, population.clean_lab_results
    )
