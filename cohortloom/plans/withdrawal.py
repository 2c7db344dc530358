"""Remove patients who have opted out from a stored study, without resampling the cohort.

Their ids are recorded first. Each output then gets a new version without their rows, whose metadata identifies the
withdrawal list that was applied. The operation is therefore resumable and idempotent: rerunning completes an
interrupted withdrawal, and writes nothing after a completed one.

No files are deleted here, so earlier versions still contain the patients' rows. Erasure is complete once the storage
owner has deleted the folders returned by `list_folders_to_erase`; the study depends on none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.analysis.changes import count_row_changes
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.timelines import order_timelines
from cohortloom.plans.stages import STAGE_GROUPS, StoredStudy
from cohortloom.sources import schemas
from cohortloom.sources.outputs import StoredTable, version_number
from cohortloom.sources.scratch import materialize
from cohortloom.sources.shards import ShardedTable
from cohortloom.sources.tables import empty_table

_RECEIPT_SCHEMA = "stage string, subject_id bigint, withdrawn boolean, n_removed bigint, n_added bigint, n_left bigint"


def withdraw(study: StoredStudy, patients: DataFrame) -> DataFrame:
    """Rewrite the study's outputs without the `subject_id`s in `patients`, and return a receipt based on the files.

    No replacements are sampled, and the remaining subjects keep their split and shard. The shards are cleaned again
    with outlier bounds that exclude the withdrawn values, so other subjects may lose or regain measurements there.

    The receipt has one row per stage and subject whose rows changed, and is empty if there was nothing left to do.
    Null and duplicate ids are ignored. Ids outside the study are also recorded, which excludes them from later sampling.
    """
    _record_withdrawals(study, patients)
    pending = [
        output
        for output in _get_patient_outputs(study)
        if output.exists()
        and not _reflects_withdrawals(study, output, output.current())
    ]
    for output in pending:
        if output is study.cleaned_shards and "cleaning_rules" in study.tables:
            study.run("5")
        else:
            _rewrite_without_withdrawn(study, output)
    version_pairs = {
        stage: _find_replacement_versions(study, study.output(stage))
        for stage in STAGE_GROUPS["all"]
        if pending
    }
    snapshots = {
        stage: tuple(map(study.output(stage).read_files, pair))
        for stage, pair in version_pairs.items()
        if pair
    }
    if not snapshots:
        return empty_table(study.population.spark, _RECEIPT_SCHEMA)
    withdrawn_ids = study.withdrawn.read().selectExpr("subject_id", "true AS listed")
    receipt = join_lookup(
        count_row_changes(snapshots), withdrawn_ids, "subject_id", "left"
    )
    return schemas.conform(
        receipt.selectExpr("*", "listed IS NOT NULL AS withdrawn"), _RECEIPT_SCHEMA
    )


def list_folders_to_erase(study: StoredStudy) -> list[str]:
    """List the superseded versions, committed or not, that may contain rows of withdrawn patients."""
    if not study.withdrawn.exists():
        return []
    folders = []
    for output in _get_patient_outputs(study):
        compliant_versions = {
            version
            for version in output.versions()
            if _reflects_withdrawals(study, output, version)
        }
        folders += [
            folder for folder in output.superseded() if folder not in compliant_versions
        ]
    return folders


def list_unmanaged_folders(study: StoredStudy) -> list[str]:
    """List the paths in the study folder that a withdrawal does not modify, such as models and streamed events."""
    managed_names = {
        _basename(output.path)
        for output in (
            *_get_patient_outputs(study),
            study.withdrawn,
            study.profile,
            study.rules_template,
        )
    }
    return [
        folder
        for folder in study.withdrawn.files.glob(study.path("*"))
        if _basename(folder) not in managed_names
    ]


def _get_patient_outputs(study: StoredStudy) -> list[StoredTable]:
    """Return the outputs that contain patient-level rows, in dependency order."""
    return [
        *map(study.output, STAGE_GROUPS["all"]),
        study.record_spans,
        study.full_history,
        study.drug_shards,
    ]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _record_withdrawals(study: StoredStudy, patients: DataFrame) -> None:
    new_ids = materialize(
        study.remaining(patients.select("subject_id").dropna().distinct()), "withdrawn"
    )
    if not new_ids.isEmpty():
        study.withdrawn.write(
            new_ids.union(study.withdrawn.read())
            if study.withdrawn.exists()
            else new_ids
        )


def _reflects_withdrawals(
    study: StoredStudy, output: StoredTable, version: str
) -> bool:
    return study.withdrawal_note().items() <= output.note(version).items()


def _find_replacement_versions(
    study: StoredStudy, output: StoredTable
) -> tuple[str, str] | None:
    """Return the last version before the latest withdrawal and the version that replaced it, or None."""
    versions = output.versions()
    n_earlier = sum(
        not _reflects_withdrawals(study, output, version) for version in versions
    )
    return (
        (versions[n_earlier - 1], versions[n_earlier])
        if 0 < n_earlier < len(versions)
        else None
    )


def _rewrite_without_withdrawn(study: StoredStudy, output: StoredTable) -> None:
    with output.new_version(_build_updated_metadata(study, output)) as folder:
        if isinstance(output, ShardedTable):
            if output.has_index("subjects"):
                output.write_index(
                    "subjects", study.remaining(output.index("subjects")), folder
                )
            output.rewrite_files(output, study.remaining, folder)
        else:
            remaining_df = study.remaining(output.read())
            output.write_files(
                (
                    order_timelines(remaining_df)
                    if output is study.sorted_events
                    else remaining_df
                ),
                folder,
            )


def _build_updated_metadata(study: StoredStudy, output: StoredTable) -> dict:
    """Return the output's metadata with its lineage pointing to the rewritten sources. A stale output stays stale."""
    metadata = output.note() | study.withdrawal_note()
    for source in _get_patient_outputs(study):
        name = _basename(source.path)
        if (
            name in metadata
            and (pair := _find_replacement_versions(study, source))
            and metadata[name] == version_number(pair[0])
        ):
            metadata[name] = version_number(pair[1])
    return metadata
