"""Input tables, each stored as a Parquet file or folder named `<table>.parquet`, or a versioned folder `<table>`."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources import schemas
from cohortloom.sources.filesystem import FileSystem
from cohortloom.sources.manifest import Manifest, take_manifest
from cohortloom.sources.outputs import ParquetTable, VersionedFolder
from cohortloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

REVISABLE_TABLES = ("cleaning_rules", "codelists", "cancer_registry")


class UnreadableTableError(OSError):
    """Raised when an input table is missing or corrupt."""


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    return schemas.conform_leniently(spark.range(0), schema).filter("false")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    if not rows:
        return empty_table(spark, schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schemas.column_types(schema), zip(*rows)))), schema
    )


class InputTables:
    """The input tables in `folder`, each validated against its declared schema on first use.

    A table in `REVISABLE_TABLES` is read from the `revisions` folder instead if it has a revision there.
    Each table's files are listed once, so a job sees a consistent snapshot; a later job lists them again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, revisions: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.revisions = revisions
        self._files = FileSystem(spark, self.folder)
        self._opened: dict[str, DataFrame] = {}
        self._manifests: dict[str, Manifest | None] = {}

    def path(self, name: str) -> str:
        revision = self._revised(name)
        return revision.current() if revision else self._given_path(name)

    def revise(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as a new revision if they differ from the table's current contents, and return the table."""
        rows = materialize(schemas.conform(rows, schemas.INPUTS[name]), name)
        signed_df = rows.selectExpr("*", "1 AS sign").union(
            self.or_empty(name).selectExpr("*", "-1 AS sign")
        )
        if (
            not signed_df.groupBy(*rows.columns)
            .sum("sign")
            .filter("`sum(sign)` != 0")
            .isEmpty()
        ):
            previous_revision = self._revised(name)
            metadata = (
                previous_revision.note()
                if previous_revision
                else {"given": self._manifest_at(self._given_path(name))}
            )
            ParquetTable(
                self.spark, f"{self.revisions}/{name}", schemas.INPUTS[name]
            ).write(rows, metadata)
            self._opened.pop(name, None)
        return self.or_empty(name)

    def __contains__(self, name: str) -> bool:
        path = self.path(name)
        return FileSystem(self.spark, path).exists(path)

    def manifest(self, name: str) -> list[int] | None:
        """Return the table's `Manifest` as a list, as stored in version metadata, or None if the table is missing."""
        return self._manifest_at(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            # The case list also has a 0/1 indicator column per cancer type, and these are not known in advance.
            keep_extra_columns = name == "predefined_cases"
            self._opened[name] = schemas.conform(
                self._read(name),
                schemas.INPUTS[name],
                self.path(name),
                keep_extra_columns,
            )
        return self._opened[name]

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it doesn't exist."""
        return (
            self[name]
            if name in self
            else empty_table(self.spark, schemas.INPUTS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(self._read(name).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so the path is accepted whether the table is a folder or a single file.
        parent, _, basename = self.path(name).rpartition("/")
        stream_df = reader.parquet(f"{parent}/{{{basename}}}")
        return schemas.conform(stream_df, schemas.INPUTS[name], self.path(name))

    def _manifest_at(self, path: str) -> list[int] | None:
        if path not in self._manifests:
            self._manifests[path] = take_manifest(self.spark, path)
        return self._manifests[path] and list(self._manifests[path])

    def _given_path(self, name: str) -> str:
        import_folder = VersionedFolder(self.spark, f"{self.folder}/{name}")
        was_imported = self._files.exists(import_folder.path) and import_folder.exists()
        return (
            import_folder.current() if was_imported else f"{import_folder.path}.parquet"
        )

    def _revised(self, name: str) -> VersionedFolder | None:
        revision = VersionedFolder(self.spark, f"{self.revisions}/{name}")
        return (
            revision
            if self.revisions and name in REVISABLE_TABLES and revision.exists()
            else None
        )

    def _read(self, name: str) -> DataFrame:
        revision = self._revised(name)
        if revision and revision.note().get("given") != self._manifest_at(
            self._given_path(name)
        ):
            logger.warning(
                "%s has changed since it was revised; the revision in %s still counts",
                name,
                revision.path,
            )
        # Infer the schema: with an explicit one, the reader would silently fill missing columns with nulls.
        try:
            return self.spark.read.parquet(self.path(name))
        except Exception as error:
            raise UnreadableTableError(
                f"cannot read the table {name} at {self.path(name)}"
            ) from error
