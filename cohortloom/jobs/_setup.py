"""Shared job helpers for resolving directories and opening studies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.sql import aliased_exprs, is_in
from cohortloom.operators import curation
from cohortloom.plans.inspection import ReadOnlyStudy, UnknownStudyError
from cohortloom.plans.population import Population
from cohortloom.plans.stages import StoredStudy
from cohortloom.plans.study import Study
from cohortloom.settings import StudyDesign, StudySettings
from cohortloom.sources import sheets
from cohortloom.sources.scratch import new_scratch_folder
from cohortloom.sources.tables import InputTables, create_small_dataframe

DEFAULT_DESIGN = StudyDesign()


def get_source_files(tables: InputTables, *kinds: str) -> DataFrame:
    return tables["source_files"].filter(is_in("kind", kinds))


def merge_codelist_sheets(tables: InputTables, folder: str | None) -> DataFrame:
    """Merge the sheets in `folder` (default: those in `source_files`) into the codelists and return the result."""
    files = (
        sheets.read_sheets(tables.spark, folder)
        if folder
        else get_source_files(tables, "codelist")
    )
    revisions = sheets.load_sheets(files, sheets.CODELIST_SHEET)
    return tables.revise(
        "codelists", curation.revise_codelists(tables["codelists"], revisions)
    )


def create_subject_ids_df(spark: SparkSession, subject_ids: Sequence[int]) -> DataFrame:
    return create_small_dataframe(
        spark, [(subject_id,) for subject_id in subject_ids], "subject_id bigint"
    )


def select_patients_to_review(
    population: Population, subject_ids: Sequence[int] | None
) -> DataFrame:
    """Return the given subject IDs, defaulting to all patients with tumours at multiple sites."""
    if subject_ids is not None:
        return create_subject_ids_df(population.spark, subject_ids)
    multi_site_flags = population.tumours.groupBy("subject_id").agg(
        *aliased_exprs(several="min(site) != max(site)")
    )
    return multi_site_flags.filter("several").select("subject_id")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return str(output_dir) if output_dir else new_scratch_folder(spark, "output")


def resolve_study_folder(
    spark: SparkSession, output_dir: str | None, design: StudyDesign
) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/{design.folder_name}"


def open_study(
    spark: SparkSession, data_dir: str, output_dir: str | None, design: StudyDesign
) -> Study:
    """Return the lazily evaluated study. Like the stored study, it excludes patients logged in `output_dir`."""
    population = Population(spark, data_dir, output_dir)
    if not output_dir:
        return Study(population, design)
    return StoredStudy(
        spark, StudySettings(data_dir, str(output_dir), design), population
    ).plan


def open_stored_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    design: StudyDesign,
    keep_intermediates: bool = False,
) -> StoredStudy:
    """Return a study that persists its stage outputs.

    Unless `keep_intermediates` is set, intermediate events are not written to a scratch directory, where
    they could not be inspected later, and are not backfilled for a study that was built without them.
    """
    settings = StudySettings(data_dir, resolve_output_folder(spark, output_dir), design)
    study = StoredStudy(spark, settings)
    can_skip_intermediates = not output_dir or (
        study.shards.exists() and not study.sorted_events.exists()
    )
    if can_skip_intermediates and not keep_intermediates:
        return StoredStudy(
            spark, replace(settings, keep_intermediates=False), study.population
        )
    return study


def find_stored_study(
    spark: SparkSession, data_dir: str, output_dir: str | None, design: StudyDesign
) -> ReadOnlyStudy | None:
    """Return the study in `output_dir` for the design's cancer type, read-only with its saved settings, or None."""
    try:
        return (
            ReadOnlyStudy(spark, data_dir, str(output_dir), design.cancer_type)
            if output_dir
            else None
        )
    except UnknownStudyError:
        return None


def open_study_for_reading(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    design: StudyDesign,
    stage: str,
) -> StoredStudy:
    """Open a study for a read-only job and ensure that the output of `stage` is available.

    An existing study is used as is, even if its design differs from `design`: a stale output triggers a warning,
    and a missing one raises `MissingOutputError`. The study is built only if `output_dir` does not contain it.
    """
    study = find_stored_study(spark, data_dir, output_dir, design)
    study = study or open_stored_study(spark, data_dir, output_dir, design)
    study.require(study.output(stage))
    return study
