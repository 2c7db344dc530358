"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.filesystem import FileSystem
from cohortloom.sources.sizes import (
    get_plan_node_types,
    register_table_size,
    write_and_measure,
)

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the active `scratch_scope` (or, if none, the application) ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created inside the block, e.g. after a micro-batch."""
    parent = _get_application_folder(spark)
    folder, cleanup = FileSystem(spark, parent).working_folder(parent)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        cleanup()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back. Unlike caching, this survives executor loss and truncates lineage."""
    return _write(df, new_scratch_folder(df.sparkSession, prefix))


class RollingCheckpoint:
    """Checkpoints for iterative jobs. Each scratch table is deleted once the next one has been written."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = _scope_folder.get() or _get_application_folder(spark)
        self._remove_latest = None

    def pass_on(self, df: DataFrame) -> DataFrame:
        folder, cleanup = FileSystem(df.sparkSession, self._parent).working_folder(
            self._parent
        )
        checkpointed_df = _write(df, f"{folder}/rows")
        if self._remove_latest:
            self._remove_latest()
        self._remove_latest = cleanup
        return checkpointed_df


def is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is a plain file scan, with at most projections applied."""
    return get_plan_node_types(df) <= {"Relation", "Project"}


def ensure_materialized(df: DataFrame, prefix: str) -> DataFrame:
    """Make `df` cheap to re-read by materializing it, unless it is already a plain file scan."""
    return df if is_file_scan(df) else materialize(df, prefix)


def _write(df: DataFrame, path: str) -> DataFrame:
    size = write_and_measure(
        df,
        lambda observed_df: observed_df.write.options(
            **_NO_SUCCESS_MARKER_OPTIONS
        ).parquet(path),
    )
    return register_table_size(
        df.sparkSession.read.schema(df.schema).parquet(path), size
    )


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = FileSystem(spark, shared_folder).application_folder(
            shared_folder
        )
    return _application_folders[key]
