"""Log of the patients used by each study, which prevents a patient from being included in more than one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import quote
from cohortloom.sources import schemas
from cohortloom.sources.outputs import VersionedFolder
from cohortloom.sources.tables import empty_table


class SubjectLog(VersionedFolder):
    """An append-only table of `subject_id, study`.

    Each merge atomically commits one version containing only the new ids. Ids inherited from before
    this log have a null study. Concurrent writers are not supported, so define one cohort at a time.
    """

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            return empty_table(self.spark, schemas.SUBJECT_LOG)
        return self.spark.read.schema(schemas.SUBJECT_LOG).parquet(*versions)

    def used_by_others(self, study: str, inherited: DataFrame) -> DataFrame:
        """Return the ids that `study` must exclude. Its own entries are ignored, so a rerun selects the same cohort."""
        return (
            self.read()
            .filter(f"study IS DISTINCT FROM {quote(study)}")
            .select("subject_id")
            .union(inherited)
        )

    def merge(self, study: str, members: DataFrame, inherited: DataFrame) -> None:
        """Append the member ids and inherited ids that are not yet in the log."""
        study_entries = members.join(inherited, "subject_id", "left_anti").selectExpr(
            "subject_id", f"{quote(study)} AS study"
        )
        entries = study_entries.unionByName(inherited, allowMissingColumns=True)
        new_entries = entries.join(
            self.read().select("subject_id"), "subject_id", "left_anti"
        )
        with self.new_version({"study": study}) as folder:
            new_entries.write.parquet(folder)

    def _needed(self) -> list[str]:
        return self.versions()
