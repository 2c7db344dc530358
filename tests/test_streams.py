"""Tests that streaming results are independent of batching, arrival order and restarts."""

from __future__ import annotations

import random
import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortloom.jobs import sql, streams
from cohortloom.operators.drugs import merge_intervals, build_supply_intervals
from cohortloom.plans.population import StreamingPopulation
from cohortloom.sources import observation_files, schemas
from cohortloom.sources.scratch import new_scratch_folder
from cohortloom.streaming.drugs import SupplySpells
from cohortloom.streaming.files import FileLoader, read_file_stream
from cohortloom.streaming.observations import MonthlyLabQuality, SameDayDeduplicator
from cohortloom.streaming.tables import BatchTable
from tests.helpers import (
    assert_same_table,
    local,
    get_query_plan,
    collect_sorted_rows,
    work_done,
    get_job_group_metrics,
    write_rows,
)

STREAM_INPUT_TABLES = {
    "stream_ingest_files": ["source_files"],
    "stream_case_events": ["observations"],
    "stream_same_day_dedup": ["observations"],
    "stream_control_windows": ["observations"],
    "stream_monthly_lab_quality": ["observations"],
    "stream_drug_supply_spells": ["drug_issues"],
    "stream_labs_after_issues": ["observations", "drug_issues"],
}
ISSUES_SCHEMA = "subject_id bigint, drug string, time date, duration int"


def run_with_restart(spark, data_dir: str, job_name: str, work_dir: Path):
    input_dir = work_dir / "tables"
    output_dir = work_dir / "output"
    shutil.copytree(
        data_dir,
        input_dir,
        ignore=shutil.ignore_patterns(
            *(f"{source}.parquet" for source in STREAM_INPUT_TABLES[job_name])
        ),
    )

    def write_input_chunks(*chunk_ids: int) -> None:
        for source in STREAM_INPUT_TABLES[job_name]:
            rows = pq.read_table(Path(data_dir, f"{source}.parquet"))
            permutation = random.Random(6).sample(range(len(rows)), len(rows))
            (input_dir / f"{source}.parquet").mkdir(exist_ok=True)
            for chunk_id in chunk_ids:
                pq.write_table(
                    rows.take(permutation[chunk_id::3]),
                    input_dir / f"{source}.parquet/{chunk_id}.parquet",
                )

    job = getattr(streams, job_name)
    write_input_chunks(0)
    job(spark, str(input_dir), str(output_dir))
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    commits = list(output_dir.glob("**/progress/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    write_input_chunks(1, 2)
    return job(spark, str(input_dir), str(output_dir), files_per_batch=1).toArrow()


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory, start_all):
    base_dir = tmp_path_factory.mktemp("streams")
    return start_all(
        lambda job_name: run_with_restart(
            spark, data_dir, job_name, base_dir / job_name
        )
    )


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_matches_sql_with_out_of_order_input_and_replayed_batch(
    results, database, name
):
    assert_same_table(
        results[name].result(), database.sql(sql.statement(name)).to_arrow_table()
    )


def test_rejected_lab_results_are_quarantined_with_their_status(
    spark, data_dir, database, tmp_path
):
    job = MonthlyLabQuality(
        spark, str(tmp_path), StreamingPopulation(spark, data_dir).lab_results
    )
    job.catch_up()
    query = (
        "SELECT subject_id, term, status FROM convert_lab_units WHERE status != 'ok'"
    )
    expected = database.sql(sql.with_dependencies(query)).fetchall()
    assert collect_sorted_rows(
        job.rejected(), "subject_id", "term", "status"
    ) == sorted(expected)


def test_file_loader_deduplicates_files_by_content(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    # Synthetic files: one with a missing field, a renamed duplicate of it, and one without a patient ID column.
    text = "e_patid\tvalue\n7\t1.5\n7\n"
    job = FileLoader(spark, str(tmp_path), read_file_stream(spark, str(input_dir)))
    (query,) = job.start(every="100 milliseconds")
    try:
        for name, content in (("a", text), ("b", text), ("c", "consid\n1\n")):
            (tmp_path / name).write_text(content)
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.catch_up(), "file_name", "source_id", "value") == [
        ("a", 7, 1.5)
    ]
    assert collect_sorted_rows(job.quarantine(), "file_name", "line_no", "reason") == [
        ("a", 3, "field_count"),
        ("c", 1, "no_id_column"),
    ]


def test_large_file_is_parsed_in_parallel_and_duplicates_are_skipped(
    spark, configured, monkeypatch, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    # Synthetic files. The second has the same lines as the first, in a different order.
    lines = [f"{patient_id}\t{patient_id}.5\n" for patient_id in range(5000)]
    text, reordered_text = (
        "".join(["e_patid\tvalue\n", *body]) for body in (lines, lines[::-1])
    )
    parse_lines = observation_files.parse_lines
    task_counts = []

    def parse_and_count_tasks(lines_df, keep):
        task_counts.append(
            lines_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return parse_lines(lines_df, keep)

    def ingest_files(split_bytes: int, files: dict[str, str]) -> list[tuple]:
        for name, content in files.items():
            (input_dir / name).write_text(content)
        with configured({"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
            job = FileLoader(
                spark, str(tmp_path / "out"), read_file_stream(spark, str(input_dir))
            )
            return collect_sorted_rows(
                job.catch_up(), "file_name", "line_no", "source_id"
            )

    monkeypatch.setattr(observation_files, "parse_lines", parse_and_count_tasks)
    name = "a [1] {x} 5%+*"
    expected = [(name, patient_id + 2, patient_id) for patient_id in range(5000)]
    assert (
        ingest_files(10_000, {name: text, "b": text})
        == ingest_files(7_000, {"c": text})
        == expected
    )
    assert ingest_files(10_000, {"d": reordered_text}) == expected + [
        ("d", line_no, 4999 - patient_id) for _, line_no, patient_id in expected
    ]
    assert task_counts == [6, 0, 6]


def test_directory_ingestion_matches_source_files_table_ingestion(
    spark, data_dir, database, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    source_files = database.sql(
        "SELECT file_name, text_content FROM source_files WHERE kind = 'observation'"
    )
    for name, text in source_files.fetchall():
        (input_dir / name).write_bytes((text or "").encode())
    loaded_df = streams.stream_ingest_files(
        spark, data_dir, str(tmp_path), files_per_batch=120, folder=str(input_dir)
    )
    assert_same_table(
        loaded_df.toArrow(),
        database.sql(sql.statement("stream_ingest_files")).to_arrow_table(),
    )


def test_supply_spells_have_constant_batch_cost_and_merge_late_issues(spark, tmp_path):
    # Each patient has twenty non-overlapping drug issues, then five late-arriving issues that each fill a gap.
    day_offsets = [*range(0, 1200, 60), *range(30, 600, 120)]
    (input_dir := tmp_path / "inbox").mkdir()
    job = SupplySpells(
        spark,
        str(tmp_path / "out"),
        spark.readStream.schema(ISSUES_SCHEMA).parquet(str(input_dir)),
    )
    (query,), rows_read = job.start(every="10 milliseconds"), [0]
    try:
        for offset in day_offsets:
            issues = [
                (
                    subject_id,
                    "drug",
                    date(1969, 1, 1) + timedelta(offset + subject_id),
                    30,
                )
                for subject_id in range(1000)
            ]
            write_rows(tmp_path / "next.parquet", ISSUES_SCHEMA, issues)
            (tmp_path / "next.parquet").rename(input_dir / f"{offset}.parquet")
            query.processAllAvailable()
            rows_read.append(
                get_job_group_metrics(spark, query.runId)["rows_read"] - sum(rows_read)
            )
    finally:
        query.stop()
    # Each batch reads only its own issues. Every eighth batch also compacts the changes from the last eight.
    assert [
        row_count for batch_no, row_count in enumerate(rows_read) if batch_no % 8
    ] == [1000] * 22
    assert rows_read[8::8] == [9000, 9000, 13_000]
    expected = collect_sorted_rows(
        merge_intervals(build_supply_intervals(spark.read.parquet(str(input_dir))))
    )
    assert collect_sorted_rows(job.read()) == expected and len(expected) == 15_000


def test_skewed_drug_course_is_preaggregated_before_shuffle(spark, tmp_path):
    exprs = (
        "if(id % 1000 = 0, id, 7)",
        "'drug'",
        "date'2000-01-01' + pmod(hash(id), 200) * 40",
        "int(id % 27)",
    )
    issues_df = (
        spark.range(0, 300_000, 1, 3)
        .selectExpr(*exprs)
        .toDF(*schemas.column_types(ISSUES_SCHEMA))
    )
    issues_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    job = SupplySpells(
        spark,
        str(tmp_path / "out"),
        spark.readStream.schema(ISSUES_SCHEMA).parquet(input_dir),
    )
    (query,) = job.start()
    query.awaitTermination()
    assert get_job_group_metrics(spark, query.runId)["rows_shuffled"] < 1000
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        merge_intervals(build_supply_intervals(issues_df))
    )


def test_keyed_table_upserts_deletes_and_compacts(spark, table, tmp_path):
    keyed_table = BatchTable(
        spark, str(tmp_path), "key int, value string", ["key"], fold_every=2
    )
    batches = [
        (0, [(1, "a", False), (2, "b", False), (3, "c", False)]),
        (1, [(1, None, False), (2, None, True)]),
        (1, [(1, "repeated", False)]),
        (2, [(4, "d", False)]),
        (3, [(3, None, True)]),
    ]
    for batch_id, rows in batches:
        keyed_table.write(
            table("key int, value string, deleted boolean", *rows), batch_id
        )
    for version_dir in keyed_table.superseded():
        assert not any(
            Path(version_dir).name in file for file in keyed_table.read().inputFiles()
        )
    assert len(keyed_table.superseded()) == len(keyed_table.versions()) - 1
    assert collect_sorted_rows(keyed_table.read()) == [(1, None), (4, "d")]


def test_long_running_stream_touches_only_affected_partitions_and_cleans_up_scratch(
    spark, tmp_path
):
    schema = f"{schemas.EVENTS}, kind string, term string"

    def write_event_file(index: int, event_date: date) -> None:
        write_rows(
            tmp_path / f"inbox/{index}.parquet",
            schema,
            [(1, event_date, "c", 100.0 - index, 1, "LAB", "CRP")],
        )

    write_event_file(0, date(2001, 1, 1))
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    job = SameDayDeduplicator(spark, str(tmp_path / "out"), stream_df)
    scratch_root = local(new_scratch_folder(spark, "any")).parent
    scratch_dirs_before = set(scratch_root.iterdir())
    job.catch_up()
    (untouched_file,) = tmp_path.glob("out/table/*/part=2001-01-01/*.parquet")
    original_bytes = untouched_file.read_bytes()
    untouched_file.write_bytes(b"damaged on purpose, so that reading it would fail")
    for index in range(1, 26):
        write_event_file(index, date(2020, 1, 1 + index % 2))
    assert len(job.catch_up().inputFiles()) <= 5
    assert list(tmp_path.glob("out/table/*/part=2001-01-01/*.parquet")) == [
        untouched_file
    ]
    assert set(scratch_root.iterdir()) == scratch_dirs_before
    untouched_file.write_bytes(original_bytes)
    assert collect_sorted_rows(job.read(), "numeric_value") == [
        (75.0,),
        (76.0,),
        (100.0,),
    ]


def test_small_files_share_tasks_and_are_scanned_once(spark, executed_plans, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    # Synthetic files; all but three are duplicates.
    for index in range(600):
        (input_dir / f"{index:03d}").write_text(f"e_patid\n{index % 3}\n")
    job = FileLoader(
        spark, str(tmp_path / "out"), read_file_stream(spark, str(input_dir))
    )
    (query,) = job.start()
    query.awaitTermination()
    assert get_job_group_metrics(spark, query.runId)["tasks"] < 600
    assert sum("Scan text" in plan for plan in executed_plans()) == 1
    assert collect_sorted_rows(job.read(), "file_name", "source_id") == [
        ("000", 0),
        ("001", 1),
        ("002", 2),
    ]


def test_drug_courses_share_state_buckets_without_being_merged(spark, tmp_path):
    def ingest_and_count_state_updates(n_patients: int, day_offset_expr: str) -> int:
        exprs = (
            "nullif(id, 0) + 9007199254740992",
            "'drug'",
            f"date'2000-01-01' + {day_offset_expr}",
            "30",
        )
        issues_df = (
            spark.range(n_patients)
            .selectExpr(*exprs)
            .toDF(*schemas.column_types(ISSUES_SCHEMA))
        )
        issues_df.write.parquet(str(input_dir), "append")
        (query,) = job.start()
        query.awaitTermination()
        assert collect_sorted_rows(job.read()) == collect_sorted_rows(
            merge_intervals(build_supply_intervals(spark.read.parquet(str(input_dir))))
        )
        return query.lastProgress["stateOperators"][0]["numRowsUpdated"]

    (input_dir := tmp_path / "inbox").mkdir()
    job = SupplySpells(
        spark,
        str(tmp_path / "out"),
        spark.readStream.schema(ISSUES_SCHEMA).parquet(str(input_dir)),
    )
    # 512 buckets, plus one state key for issues with a null subject_id.
    assert ingest_and_count_state_updates(10_000, "0") == 513
    assert ingest_and_count_state_updates(9000, "int(id % 120 - 60)") == 513


def test_skewed_same_day_duplicates_are_preaggregated_without_sort_before_shuffle(
    spark,
):
    events_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "7L AS subject_id",
        "date(NULL) AS time",
        "'LAB' AS kind",
        "'CRP' AS term",
        "'LAB//CRP//' || id % 2 AS code",
        "double(nullif(id % 3, 0)) AS numeric_value",
        "nullif(id % 5, 0) AS numunitid",
    )
    deduplicated_df = SameDayDeduplicator(spark, "unused", events_df).combine(events_df)
    assert "Sort" not in get_query_plan(deduplicated_df).rpartition("Exchange")[2]
    with work_done(spark) as metrics:
        assert collect_sorted_rows(deduplicated_df) == [
            (7, None, "LAB", "CRP", "LAB//CRP//0", 1.0, 1)
        ]
    assert metrics["rows_shuffled"] == 4 * 30
