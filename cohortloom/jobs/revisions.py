"""Jobs that apply later data deliveries and patient opt-outs to a completed study.

Deliveries are merged into a copy of the input table in `output_dir`, which overrides the original for all
subsequent jobs in that directory. Only the stages that depend on that table are recomputed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import changes
from cohortloom.jobs import deliveries
from cohortloom.jobs._setup import (
    DEFAULT_DESIGN,
    create_subject_ids_df,
    merge_codelist_sheets,
    open_stored_study,
    resolve_output_folder,
)
from cohortloom.plans import withdrawal
from cohortloom.plans.inspection import ReadOnlyStudy
from cohortloom.plans.stages import StoredStudy
from cohortloom.settings import StudyDesign
from cohortloom.sources import schemas

logger = logging.getLogger(__name__)


def apply_curation_to_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    rules_folder: str | None = None,
    codelists_folder: str | None = None,
) -> DataFrame:
    """Apply revised cleaning rules (release 1), then revised codelists (release 2), and return the changed events.

    Sheets are read from the given folders, or from the delivered files if neither folder is set.
    A completed rules template is a valid rules sheet.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    use_folders = rules_folder or codelists_folder
    study = open_stored_study(spark, data_dir, output_dir, design)
    original_df = study.release()
    if rules_folder or not use_folders:
        deliveries.upsert_cleaning_rules(spark, data_dir, output_dir, rules_folder)
    recleaned_df = open_stored_study(spark, data_dir, output_dir, design).release()
    if codelists_folder or not use_folders:
        merge_codelist_sheets(study.tables, codelists_folder)
    remapped_df = open_stored_study(spark, data_dir, output_dir, design).release()
    rules_diff_df = changes.diff_events(original_df, recleaned_df)
    codelists_diff_df = changes.diff_events(recleaned_df, remapped_df)
    return rules_diff_df.selectExpr("1 AS release", "*").union(
        codelists_diff_df.selectExpr("2 AS release", "*")
    )


def apply_registry_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
) -> DataFrame:
    """Merge new registry files into a study, and return the subjects that were removed, added or changed.

    Controls now known to have cancer are replaced, and index dates and splits are recomputed.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    study = open_stored_study(spark, data_dir, output_dir, design)
    study.release()
    previous_subjects_df = study.subjects.read()
    registry_df = study.tables["cancer_registry"]
    delivered_df = deliveries.ingest_stata_registry(
        spark, data_dir, output_dir, folder
    ).filter("epatid IS NOT NULL")
    new_records_df = schemas.conform(
        delivered_df, schemas.INPUTS["cancer_registry"]
    ).subtract(registry_df)
    study.tables.revise("cancer_registry", registry_df.union(new_records_df))
    updated_study = open_stored_study(spark, data_dir, output_dir, design)
    events_df = updated_study.release()
    return changes.diff_subjects(
        previous_subjects_df, updated_study.subjects.read(), events_df
    )


def withdraw_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    subject_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Remove opted-out patients from the study in `output_dir`, and count the changed rows per subject and stage.

    The study keeps its stored settings. Previous versions are not deleted: a warning lists the folders that must
    be removed to complete the erasure.

    Without `output_dir`, this is a trial run on a new study, and `subject_ids` defaults to the patients with
    multiple rows in `patients`.
    """
    if not output_dir:
        study = open_stored_study(
            spark, data_dir, None, design, keep_intermediates=True
        )
        study.run()
    elif subject_ids is None:
        raise ValueError(
            f"name the subject_ids to withdraw from the study in {output_dir}"
        )
    else:
        existing_study = ReadOnlyStudy(
            spark, data_dir, str(output_dir), design.cancer_type
        )
        study = StoredStudy(spark, existing_study.settings, existing_study.population)
    duplicate_patients_df = (
        study.tables["patients"]
        .groupBy("e_patid")
        .count()
        .filter("count > 1")
        .toDF("subject_id", "count")
    )
    change_counts_df = withdrawal.withdraw(
        study,
        (
            duplicate_patients_df
            if subject_ids is None
            else create_subject_ids_df(spark, subject_ids)
        ),
    )
    if folders_to_erase := withdrawal.list_folders_to_erase(study):
        logger.warning(
            "withdrawn patients' rows remain until these folders are deleted: %s",
            ", ".join(folders_to_erase),
        )
    if unmanaged_folders := withdrawal.list_unmanaged_folders(study):
        logger.warning(
            "these outputs of other jobs may hold withdrawn patients too: %s",
            ", ".join(unmanaged_folders),
        )
    return change_counts_df
