"""Jobs that run the stages of a study.

Each job writes its output and returns the stored result. Upstream stages run first, unless
`output_dir` already contains their outputs for the same design and input tables. The timeline
lookup is read-only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cohortloom.jobs._setup import (
    DEFAULT_DESIGN,
    open_stored_study,
    open_study,
    resolve_output_folder,
    select_patients_to_review,
    resolve_study_folder,
    open_study_for_reading,
)
from cohortloom.operators.timelines import with_positions
from cohortloom.plans.population import Population
from cohortloom.plans.refresh import RefreshableEvents
from cohortloom.plans.stages import StoredStudy
from cohortloom.settings import CANCER_TYPES, StudyDesign, StudySettings
from cohortloom.sources import schemas
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import empty_table

LIVER_DISCOVERY = StudyDesign(cancer_type="liver", mode="discovery")

_MAX_DELTAS = 100
_MANIFEST_SCHEMA = (
    "split_dir string, shard int, n_subjects bigint, n_cases bigint, n_events bigint, n_valued bigint, "
    "first_subject bigint, last_subject bigint"
)


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = LIVER_DISCOVERY,
    stage: str = "all",
    resume: bool = False,
) -> DataFrame:
    """Run a whole study or a single stage, and return the manifest of its cleaned shards.

    The manifest is empty if the shards are missing or were built from different inputs or settings.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    StoredStudy(spark, StudySettings(data_dir, output_dir, design)).run(
        stage, resume=resume
    )
    study = open_stored_study(spark, data_dir, output_dir, design)
    return (
        study.manifest()
        if study.is_current(study.cleaned_shards)
        else empty_table(spark, _MANIFEST_SCHEMA)
    )


def define_cohort_predefined(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Match controls to the predefined cases, write the cohort and add its members to the subject log."""
    study = open_stored_study(
        spark, data_dir, output_dir, replace(design, mode="predefined")
    )
    return study.rebuild(study.cohort).read().drop("site")


def define_cohort_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Match controls to the cases found in the registry, write the cohort and add its members to the subject log."""
    study = open_stored_study(
        spark, data_dir, output_dir, replace(design, mode="discovery")
    )
    return study.rebuild(study.cohort).read()


def update_subject_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Add a study's members to the subject log, rebuild the cohort against that log, and return the log.

    The merge is idempotent, because a study's own log entries never exclude patients from it.
    """
    study = open_stored_study(spark, data_dir, output_dir, design)
    study.require(study.cohort)
    study.rebuild(study.cohort)
    return study.log.read()


def successive_studies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    cancer_types: tuple[str, ...] = CANCER_TYPES,
) -> DataFrame:
    """Build one discovery cohort per cancer type sequentially, so that no patient appears in more than one study."""
    population = Population(spark, data_dir, output_dir)
    folder = resolve_output_folder(spark, output_dir)
    members_df = empty_table(spark, "subject_id bigint, study string, is_case int")
    for cancer_type in cancer_types:
        settings = StudySettings(
            data_dir, folder, replace(design, cancer_type=cancer_type, mode="discovery")
        )
        study = StoredStudy(spark, settings, population)
        study.run("1")
        members_df = members_df.union(
            study.cohort.read().selectExpr("subject_id", f"'{cancer_type}'", "is_case")
        )
    return members_df


def build_subject_info(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write the subject table: index date, demographics, region, ethnicity and split."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    return study.rebuild(study.subjects).read()


def extract_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write the observations that fall within each subject's window."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    return study.rebuild(study.extracted_events).read()


def extract_full_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write each subject's full history up to diagnosis."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    study.require(study.subjects)
    return study.extract_full_history()


def refresh_extracted_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    delivered_from: date = date(2022, 1, 1),
) -> DataFrame:
    """Incrementally merge the observations entered on or after `delivered_from` into the stored events.

    Returns the number of events added and removed for each affected subject. Earlier dates are first
    reconciled with the source table, so a rerun never duplicates or misses a row.
    """
    events_table, observations_df = _open_refreshable_events(
        spark, data_dir, output_dir, design
    )
    history_filter, increment_filter = _build_delivery_filters([delivered_from])
    events_table.merge(observations_df, history_filter)
    return events_table.merge(observations_df, increment_filter)


def extract_events_by_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    delivered_from: Sequence[date] = (date(2020, 1, 1), date(2022, 1, 1)),
) -> DataFrame:
    """Write the extracted events as one delta per delivery, and return the merged view of the deltas.

    The dates in `delivered_from` split the rows into deliveries by entry date. The result matches `extract_events`.
    """
    events_table, observations_df = _open_refreshable_events(
        spark, data_dir, output_dir, design
    )
    for delivery_filter in _build_delivery_filters(delivered_from):
        events_table.merge(observations_df, delivery_filter)
    return events_table.read()


def sort_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write the extracted events and birth events in timeline order, and return them with their positions."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    return with_positions(study.rebuild(study.sorted_events).read())


def map_and_shard_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Map the sorted events, add diagnosis events, deduplicate and write the timelines as shards."""
    study = open_stored_study(
        spark, data_dir, output_dir, design, keep_intermediates=True
    )
    return study.rebuild(study.shards).read()


def clean_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Convert lab values, drop measurement outliers and write the final shards.

    If the rules table is missing, this warns, writes nothing and returns an empty DataFrame.
    """
    study = open_stored_study(spark, data_dir, output_dir, design)
    shards = study.rebuild(study.cleaned_shards)
    if not study.is_current(shards):
        return empty_table(
            spark, f"split_dir string, shard int, {schemas.CLEANED_SHARD}"
        )
    return shards.read()


def event_streams_with_drugs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write sharded full-history timelines of observations and drug episode start and end events."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    study.require(study.subjects)
    return study.build_drug_shards()


def profile_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write the exact deciles of the study's values per test and unit, to identify units that need conversion."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    return study.rebuild(study.profile).read()


def create_rules_template(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write the template in which a curator enters conversion factors and valid ranges."""
    study = open_stored_study(spark, data_dir, output_dir, design)
    return study.rebuild(study.rules_template).read()


def subject_timeline_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    subject_ids: list[int] | None = None,
) -> DataFrame:
    """Fetch the stored timelines of `subject_ids` for review. Defaults to patients with tumours at multiple sites."""
    study = open_study_for_reading(spark, data_dir, output_dir, design, stage="3c")
    return study.timelines_of(select_patients_to_review(study.population, subject_ids))


def _open_refreshable_events(
    spark: SparkSession, data_dir: str, output_dir: str | None, design: StudyDesign
) -> tuple[RefreshableEvents, DataFrame]:
    """Return a study's incremental events table, compacted if it has too many deltas, and its source observations."""
    study = open_study(spark, data_dir, output_dir, design)
    subjects_df = materialize(study.indexed(study.cohort.drop("site")), "subjects")
    events_table = RefreshableEvents(
        spark,
        f"{resolve_study_folder(spark, output_dir, design)}/refreshed_events",
        subjects_df,
        design,
    )
    events_table.compact(_MAX_DELTAS)
    return events_table, study.tables["observations"]


def _build_delivery_filters(start_dates: Sequence[date]) -> list[str]:
    """Build `enterdate` filters that split all rows at the given dates and support Parquet predicate pushdown."""
    date_literals = [f"date'{start_date}'" for start_date in sorted(start_dates)]
    range_filters = (
        f"enterdate >= {start} AND enterdate < {end}"
        for start, end in pairwise(date_literals)
    )
    return (
        [
            f"enterdate IS NULL OR enterdate < {date_literals[0]}",
            *range_filters,
            f"enterdate >= {date_literals[-1]}",
        ]
        if date_literals
        else ["true"]
    )
