"""Versioned outputs with atomic commits.

Every write goes to a new numbered folder, `<output>/v000001`, and commits by creating a `_FINISHED`
marker there. Readers only see committed versions, so a rerun replaces the previous output atomically
and a partial write is never read. Nothing is overwritten or deleted: `superseded` lists the
folders that a retention policy may delete.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources import schemas
from cohortloom.sources.filesystem import FileSystem
from cohortloom.sources.sizes import TableSize, register_table_size, write_and_measure

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_FINISHED"
ROW_GROUP_SETTING = "spark.cohortloom.clusteredRowGroupRows"
DEFAULT_ROW_GROUP_ROWS = 100_000

_SIZE_FILE = "_SIZE"

# Use standard quoting and disable trimming so that any text round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required output has no committed version."""


def version_number(version: str) -> int:
    return int(version.rpartition("/v")[2])


class VersionedFolder:
    """A folder of numbered versions, each with metadata describing how it was produced."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def versions(self) -> list[str]:
        """List the folders of the committed versions, oldest first."""
        markers = self.files.glob(f"{self.path}/v[0-9]*/{COMMIT_MARKER}")
        return sorted(
            (marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers),
            key=version_number,
        )

    def version(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> str:
        """Return the folder of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise MissingOutputError(f"there is no finished output in {self.path}")
        return versions[-1]

    def superseded(self) -> list[str]:
        """List the older version folders, committed or not, that readers no longer need."""
        retained = set(map(version_number, self._needed()))
        obsolete = set(range(max(retained, default=0))) - retained
        return [
            folder for folder in self._started() if version_number(folder) in obsolete
        ]

    def note(self, version: str | None = None) -> dict:
        return json.loads(
            self.files.read_text(f"{version or self.current()}/{COMMIT_MARKER}")
        )

    @contextmanager
    def new_version(self, metadata: dict | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it on success with `metadata` as of the block's exit."""
        folder = self.version(max(map(version_number, self._started()), default=0) + 1)
        yield folder
        self.files.write_text(f"{folder}/{COMMIT_MARKER}", json.dumps(metadata or {}))
        logger.info("wrote %s", folder)

    def _started(self) -> list[str]:
        return self.files.glob(f"{self.path}/v[0-9]*")

    def _needed(self) -> list[str]:
        return self.versions()[-1:]


class StoredTable(VersionedFolder):
    """A table with a declared schema, where each version is a full snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = schema

    def write(self, df: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Write `df` as a new version of the table, and return it read back from storage."""
        with self.new_version(metadata) as folder:
            self.write_files(df, folder)
        return self.read_files(folder)

    def read(self) -> DataFrame:
        return self.read_files(self.current())

    def write_files(self, df: DataFrame, folder: str) -> None:
        raise NotImplementedError

    def read_files(self, folder: str) -> DataFrame:
        raise NotImplementedError

    def _write_sized(
        self, df: DataFrame, folder: str, write_fn: Callable[[DataFrame], None]
    ) -> None:
        """Write a lookup table along with its size statistics, so downstream jobs don't have to compute them."""
        if size := write_and_measure(df, write_fn):
            self.files.write_text(f"{folder}/{_SIZE_FILE}", json.dumps(size))

    def _sized(self, df: DataFrame, folder: str) -> DataFrame:
        path = f"{folder}/{_SIZE_FILE}"
        return register_table_size(
            df,
            (
                TableSize(*json.loads(self.files.read_text(path)))
                if self.files.exists(path)
                else None
            ),
        )


class ParquetTable(StoredTable):
    """A Snappy Parquet table, optionally limited to `max_rows` rows per file or partitioned by `partition_by`.

    With `cluster_by`, rows are globally sorted and written in small row groups, so a filter on the first clustering
    column prunes nearly all row groups. The input is then evaluated twice, once to sample the range boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        max_rows: int = 0,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.max_rows = max_rows
        self.partition_by = partition_by
        self.cluster_by = cluster_by

    def write_files(self, df: DataFrame, folder: str) -> None:
        df = schemas.conform(df, self.schema)
        self._write_ranges(
            partition_by_range(df, self.cluster_by) if self.cluster_by else df, folder
        )

    def _write_ranges(self, df: DataFrame, folder: str) -> None:
        """Write a DataFrame that already has the required partitioning."""
        options = {"maxRecordsPerFile": self.max_rows}
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.cluster_by)
            options["parquet.block.row.count.limit"] = self.spark.conf.get(
                ROW_GROUP_SETTING, str(DEFAULT_ROW_GROUP_ROWS)
            )
        df.write.options(**options).parquet(
            folder, partitionBy=self.partition_by, compression="snappy"
        )

    def read_files(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)


class CsvTable(StoredTable):
    """A CSV table with a header row, where null is written as an empty field and the empty string as `""`."""

    def write_files(self, df: DataFrame, folder: str) -> None:
        self._write_sized(
            schemas.conform(df, self.schema),
            folder,
            lambda output_df: output_df.write.csv(folder, **_CSV_DIALECT),
        )

    def read_files(self, folder: str) -> DataFrame:
        """Read with the declared schema, failing on a header mismatch or a malformed value."""
        return self._sized(
            self._reader().csv(
                folder, schema=self.schema, enforceSchema=False, mode="FAILFAST"
            ),
            folder,
        )

    def read_leniently(self) -> DataFrame:
        """Read columns by header name and fill missing ones with null, since these files may be edited by hand."""
        return schemas.conform_leniently(
            self._reader().csv(self.current()), self.schema
        )

    def _reader(self):
        # Empty fields are always read as null. A nullValue that never occurs keeps `""` from becoming null too.
        return self.spark.read.options(
            **_CSV_DIALECT, multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex
        )


def partition_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `columns`. The input is evaluated twice, once to sample the range boundaries."""
    # Use the source partition id as a tiebreaker so that rows with equal keys can be spread across partitions.
    keyed_df = df.selectExpr("*", "spark_partition_id() AS _source")
    return keyed_df.repartitionByRange(*columns, "_source").drop("_source")


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def write_table(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write a new version of the Parquet table at `path`, and return it read back from storage."""
    return ParquetTable(
        df.sparkSession, path, get_schema_ddl(df), cluster_by=cluster_by
    ).write(df)


def write_load_results(df: DataFrame, path: str, problems: Sequence[str]) -> DataFrame:
    """Write load results in a single pass, partitioned by `outcome`, and return the `accepted` rows.

    Logs a warning with the partition path for each outcome in `problems` that occurred.
    """
    table = ParquetTable(
        df.sparkSession, path, get_schema_ddl(df), partition_by="outcome"
    )
    stored_df = table.write(df)
    for outcome in problems:
        if table.files.exists(folder := f"{table.current()}/outcome={outcome}"):
            logger.warning("some input was %s; the reasons are in %s", outcome, folder)
    return stored_df.filter("outcome = 'accepted'").drop("outcome", "reason")


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of the CSV report at `path`, and return it read back from storage."""
    return CsvTable(df.sparkSession, path, get_schema_ddl(df)).write(df)
