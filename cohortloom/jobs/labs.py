"""Jobs that clean and profile lab results and other measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import labs, quality, sketches
from cohortloom.jobs._setup import DEFAULT_DESIGN, open_study, resolve_output_folder
from cohortloom.operators import cleaning, trimming
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign
from cohortloom.sources import schemas
from cohortloom.sources.outputs import write_report
from cohortloom.sources.scratch import materialize


def convert_lab_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert lab results to standard units, with a status explaining failures. Write a report of duplicate rules."""
    population = Population(spark, data_dir)
    duplicate_rules_df = cleaning.repeated_rules(population.tables["cleaning_rules"])
    write_report(
        duplicate_rules_df, f"{resolve_output_folder(spark, output_dir)}/repeated_rules"
    )
    return population.lab_results.selectExpr(
        "subject_id",
        "time",
        "term",
        "numunitid",
        "float(numeric_value) AS raw_value",
        "clean_value",
        "status",
    )


def review_lab_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaning outcomes per lab unit, and suggest a conversion factor inferred from the data."""
    return labs.review_lab_units(Population(spark, data_dir).lab_results)


def measurement_outlier_bounds(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute the outlier bounds of each uncurated measurement, and count the values within them."""
    value_counts_df = materialize(
        cleaning.count_measurement_values(Population(spark, data_dir).mapped_events),
        "values",
    )
    return cleaning.count_inliers(
        value_counts_df, cleaning.compute_outlier_bounds(value_counts_df, deviations)
    )


def remove_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Return the population's uncurated measurements that fall within their outlier bounds."""
    measurements_df = Population(spark, data_dir).mapped_events.filter(
        "kind = 'MEASUREMENT'"
    )
    bounds_df = materialize(
        cleaning.compute_outlier_bounds(
            cleaning.count_measurement_values(measurements_df), deviations
        ),
        "bounds",
    )
    return schemas.conform(
        cleaning.remove_outliers(measurements_df, bounds_df), schemas.EVENTS
    )


def iterative_outlier_trimming(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Trim outliers from each uncurated measurement until convergence, and report what remains."""
    return trimming.trim_outliers(
        cleaning.count_measurement_values(Population(spark, data_dir).mapped_events),
        deviations,
    )


def approx_measurement_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles per test and unit across the population."""
    return sketches.approximate_deciles(Population(spark, data_dir).mapped_events)


def practice_lab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect practices whose lab values deviate from other practices, which suggests a unit or calibration error."""
    population = Population(spark, data_dir)
    return quality.practice_lab_shifts(
        population.clean_lab_results, population.patients
    )


def lab_reference_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the expected value of each lab test by age and gender in cancer-free patients."""
    population = Population(spark, data_dir)
    cancer_free_df = population.patients.join(
        population.tumours.select("subject_id").distinct(), "subject_id", "left_anti"
    )
    return labs.fit_lab_age_regression(population.clean_lab_results, cancer_free_df)


def lab_trends_before_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compare quarterly lab value trends before diagnosis between cases and controls."""
    study = open_study(spark, data_dir, output_dir, design)
    return labs.compute_lab_trends(materialize(study.lab_values, "labs"), study.windows)


def subject_lab_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Summarize the level, latest value and trend per subject and lab test."""
    return labs.subject_lab_summary(
        open_study(spark, data_dir, output_dir, design).lab_values
    )
