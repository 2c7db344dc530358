"""Read-only inspection of stored studies. Nothing here builds or writes an output, or touches the subject log."""

from __future__ import annotations

import ast
import logging
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.sql import quote
from cohortloom.operators.ranking import union_all
from cohortloom.plans.population import Population
from cohortloom.plans.stages import STAGE_GROUPS, StoredStudy
from cohortloom.settings import STUDY_FOLDER_SUFFIX, StudyDesign, StudySettings
from cohortloom.sources import schemas
from cohortloom.sources.filesystem import FileSystem
from cohortloom.sources.outputs import StoredTable
from cohortloom.sources.shards import ShardedTable
from cohortloom.sources.tables import empty_table, create_small_dataframe

logger = logging.getLogger(__name__)

_STATUS_SCHEMA = "study string, stage string, mode string, controls_per_case int, status string, changed_inputs string"


class UnknownStudyError(LookupError):
    """Raised when a directory contains no completed stage of the requested study."""


class ReadOnlyStudy(StoredStudy):
    """A read-only view of a cancer type's study in `output_dir`, using the settings its outputs were built with.

    Stages never run, even if their inputs have changed. Raises `UnknownStudyError` if no stage has completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        name: str,
        population: Population | None = None,
    ) -> None:
        study = StoredStudy(
            spark, StudySettings(data_dir, output_dir, StudyDesign(name)), population
        )
        if not (metadata := study.notes()):
            raise UnknownStudyError(f"there is no study {name!r} in {output_dir}")
        keep_intermediates = "3c" not in metadata or "sorted_events" in metadata["3c"]
        settings = StudySettings(
            data_dir,
            output_dir,
            _design_from_metadata(name, metadata),
            keep_intermediates,
        )
        super().__init__(spark, settings, study.population)

    def run(self, *stages: str, resume: bool = False) -> dict[str, bool]:
        raise PermissionError(
            f"the study in {self.settings.study_dir} was opened only to be read"
        )

    def require(self, output: StoredTable) -> StoredTable:
        """Return the output as stored, warning if it is stale. Raises `MissingOutputError` if it is missing."""
        version_dir = output.current()
        if changed := self.changed_inputs(output):
            logger.warning(
                "%s is out of date, since these have changed: %s",
                version_dir,
                ", ".join(changed),
            )
        return output

    def status(self) -> DataFrame:
        """Return each stage's status (`current`, `outdated` or `missing`), output counts and `changed_inputs`."""
        design = self.settings.design
        rows = []
        completed = []
        for stage in STAGE_GROUPS["all"]:
            status, changed = "missing", []
            if self.output(stage).exists():
                changed = self.changed_inputs(self.output(stage))
                status = "outdated" if changed else "current"
                completed.append(stage)
            rows.append(
                (
                    design.cancer_type,
                    stage,
                    design.mode,
                    design.controls_per_case,
                    status,
                    ", ".join(changed),
                )
            )
        status_df = create_small_dataframe(self.population.spark, rows, _STATUS_SCHEMA)
        if not completed:
            return status_df
        return status_df.join(
            self.describe_outputs(dict.fromkeys(completed, True)).drop("reused"),
            "stage",
            "left",
        )

    def rows(
        self, stage: str, split_dir: str | None = None, shard: int | None = None
    ) -> DataFrame:
        """Read a stage's output, or one split or shard of it. Raises `LookupError` if any of these is unknown."""
        output = self.require(self.output(stage))
        if split_dir is None and shard is None:
            return output.read()
        if not isinstance(output, ShardedTable):
            raise LookupError(f"stage {stage} has no splits or shards")
        if split_dir not in schemas.SPLIT_DIRS.values():
            raise LookupError(
                f"unknown split {split_dir!r}; choose from {', '.join(schemas.SPLIT_DIRS.values())}"
            )
        split_df = output.read().filter(f"split_dir = {quote(split_dir)}")
        if shard is None:
            return split_df
        if not output.files.exists(f"{output.current()}/{split_dir}/shard={shard:d}"):
            raise LookupError(f"stage {stage} has no shard {shard} in {split_dir}")
        return split_df.filter(f"shard = {shard:d}")


def list_stored_studies(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[ReadOnlyStudy]:
    """List the studies in `output_dir` with a completed stage. They read the input tables via a shared `Population`."""
    population = Population(spark, data_dir, output_dir)
    study_dirs = FileSystem(spark, output_dir).glob(
        f"{output_dir}/*{STUDY_FOLDER_SUFFIX}"
    )
    studies = []
    for name in (
        study_dir.rpartition("/")[2].removesuffix(STUDY_FOLDER_SUFFIX)
        for study_dir in study_dirs
    ):
        try:
            studies.append(ReadOnlyStudy(spark, data_dir, output_dir, name, population))
        except (UnknownStudyError, ValueError) as error:
            logger.warning("passing over %s%s: %s", name, STUDY_FOLDER_SUFFIX, error)
    return studies


def inspect_studies(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Return `ReadOnlyStudy.status` for every stored study. `n_rows` and `n_subjects` are null for missing stages."""
    statuses = (
        study.status() for study in list_stored_studies(spark, data_dir, output_dir)
    )
    return union_all(
        empty_table(spark, f"{_STATUS_SCHEMA}, n_rows bigint, n_subjects bigint"),
        *statuses,
    )


def _design_from_metadata(name: str, metadata: dict[str, dict]) -> StudyDesign:
    """Reconstruct a design, taking each setting from the earliest stage that recorded it, or else its default."""
    recorded = {
        k: v for entry in reversed(metadata.values()) for k, v in entry.items()
    } | {"cancer_type": name}
    parsers = {str: str, date: date.fromisoformat}
    known_fields = (field for field in fields(StudyDesign) if field.name in recorded)
    return StudyDesign(
        **{
            f.name: parsers.get(type(f.default), ast.literal_eval)(recorded[f.name])
            for f in known_fields
        }
    )
