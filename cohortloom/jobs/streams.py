"""Jobs that process a growing table incrementally as a stream.

Each job processes all available data in micro-batches of at most `files_per_batch` files and returns its
stored result. A rerun with the same `output_dir` processes only the data that arrived since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.sql import aliased_exprs
from cohortloom.jobs._setup import (
    DEFAULT_DESIGN,
    open_study,
    resolve_output_folder,
    resolve_study_folder,
)
from cohortloom.operators.codelists import IS_LAB_RESULT
from cohortloom.operators.extraction import case_window
from cohortloom.operators.splits import stratified_split
from cohortloom.plans.population import StreamingPopulation
from cohortloom.settings import StudyDesign
from cohortloom.sources.scratch import materialize
from cohortloom.streaming import drugs, files, observations


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest each observation file in `source_files` or `folder` exactly once, and aggregate the rows per patient."""
    population = StreamingPopulation(spark, data_dir, output_dir, files_per_batch)
    if folder:
        files_df = files.read_file_stream(spark, folder, files_per_batch)
    else:
        files_df = population.records("source_files").filter("kind = 'observation'")
    lines_df = files.FileLoader(
        spark, f"{resolve_output_folder(spark, output_dir)}/loaded_files", files_df
    ).catch_up()
    return lines_df.groupBy(*aliased_exprs(subject_id="source_id")).agg(
        *aliased_exprs(
            n_rows="count(*)",
            n_valued="count(value)",
            first_time="min(time)",
            last_time="max(time)",
        )
    )


def stream_case_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Update case timelines incrementally by mapping new observations and filtering them to each case's window."""
    study = open_study(spark, data_dir, output_dir, design)
    # Cases form a separate stratum, so their splits don't depend on the controls.
    cases_df = stratified_split(
        study.people.select("subject_id", "is_case").filter("is_case = 1"),
        seed=design.seed,
    )
    windows_df = study.indexed(cases_df).select(
        "subject_id",
        "split",
        *aliased_exprs(**case_window("cancerdate", design.lookback_years)),
    )
    mapped_events_df = StreamingPopulation(
        spark, data_dir, output_dir, files_per_batch
    ).mapped_events
    folder = f"{resolve_study_folder(spark, output_dir, design)}/case_events"
    return observations.CaseEvents(
        spark, folder, mapped_events_df, materialize(windows_df, "windows")
    ).catch_up()


def stream_same_day_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate events by patient, day and term, replacing an event when a higher-priority reading arrives late."""
    mapped_events_df = StreamingPopulation(
        spark, data_dir, output_dir, files_per_batch
    ).mapped_events
    return observations.SameDayDeduplicator(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/daily_events",
        mapped_events_df,
    ).catch_up()


def stream_control_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each patient's latest record and the window it would give them as a control."""
    events_df = StreamingPopulation(spark, data_dir, output_dir, files_per_batch).events
    return observations.ControlWindows(
        spark, f"{resolve_output_folder(spark, output_dir)}/control_windows", events_df
    ).catch_up()


def stream_monthly_lab_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming lab results, and monitor rejections and value levels per test and month."""
    lab_results_df = StreamingPopulation(
        spark, data_dir, output_dir, files_per_batch
    ).lab_results
    return observations.MonthlyLabQuality(
        spark, f"{resolve_output_folder(spark, output_dir)}/lab_quality", lab_results_df
    ).catch_up()


def stream_drug_supply_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain spells of continuous drug supply, merging them when a late-arriving prescription closes the gap."""
    prescriptions_df = StreamingPopulation(
        spark, data_dir, output_dir, files_per_batch
    ).prescriptions
    return drugs.SupplySpells(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/supply_spells",
        prescriptions_df,
    ).catch_up()


def stream_labs_after_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the prescription and lab streams to find drug issues followed by a lab test within four weeks."""
    population = StreamingPopulation(spark, data_dir, output_dir, files_per_batch)
    lab_tests_df = population.mapped_events.filter(IS_LAB_RESULT)
    folder = f"{resolve_output_folder(spark, output_dir)}/labs_after_issues"
    return drugs.LabsAfterIssues(
        spark, folder, population.prescriptions, lab_tests_df
    ).catch_up()
