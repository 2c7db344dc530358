"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def open_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    for name in schemas.INPUTS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def write_rows(path: Path, schema: str, rows: list[tuple]) -> None:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in schemas.column_types(schema).items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )


def to_stata_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    pd.DataFrame(columns).to_stata(buffer, write_index=False, version=114)
    return buffer.getvalue()


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert (
            row == expected_row
            or all(map(_is_close, row, expected_row))
            and len(row) == len(expected_row)
        ), f"{row} != {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field.name} is {actual_field.type} instead of {expected_field.type}"
    if not any(pa.types.is_nested(field.type) for field in actual.schema):
        sort_keys = [(name, "ascending") for name in actual.column_names]
        if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
            return
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_plans_since(spark: SparkSession, start_time: float) -> list[str]:
    """Return the physical plans retained in the status store for queries submitted since `start_time`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .reverseIterator()
    )
    plans = []
    while (
        executions.hasNext()
        and (execution := executions.next()).submissionTime() >= start_time * 1000
    ):
        plans.append(execution.physicalPlanDescription())
    assert plans
    return plans


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the metrics of the Spark jobs this thread ran in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    metrics.update(get_job_group_metrics(spark, group_id))


def get_job_group_metrics(spark: SparkSession, group_id: str) -> Counter:
    """Return a job group's `jobs` and `tasks` counts and its total rows and bytes read and shuffled."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(group_id)
    metrics = Counter(jobs=len(job_ids))
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    stage_infos = map(
        tracker.getStageInfo,
        {stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds},
    )
    for stage_id in (
        info.stageId for info in stage_infos if info and info.numCompletedTasks
    ):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(rows_read=stage.inputRecords(), bytes_read=stage.inputBytes())
        metrics.update(
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )
        metrics.update(tasks=stage.numCompleteTasks())
    return metrics


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_csv_report(directory: Path) -> list[dict[str, str]]:
    """Read all rows from a directory of CSV files with headers, using the Excel dialect."""
    texts = (path.read_bytes().decode() for path in sorted(directory.glob("*.csv")))
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
