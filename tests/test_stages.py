"""Tests for study stage outputs, reruns, failure recovery and input validation."""

from __future__ import annotations

import os
import re
import shutil
import time
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortloom.jobs.events import trajectory_audit
from cohortloom.operators.codelists import read_vocabulary, with_code_parts
from cohortloom.plans.stages import StoredStudy
from cohortloom.plans.subject_log import SubjectLog
from cohortloom.settings import StudyDesign, StudySettings
from cohortloom.sources import manifest, schemas, tables
from cohortloom.sources.outputs import CsvTable, MissingOutputError, ParquetTable
from cohortloom.sources.tables import InputTables, UnreadableTableError
from tests.awkward import EDGE_CASE_TEXTS
from tests.helpers import (
    sort_rows,
    local,
    get_plans_since,
    read_csv_report,
    collect_sorted_rows,
    work_done,
    write_rows,
)


@pytest.fixture
def study_copy(spark, stored_study, tmp_path):
    """Return a factory that copies the completed study and its input tables, omitting `missing_tables`."""

    def copy_study(*missing_tables: str, **overrides) -> StoredStudy:
        settings = stored_study.settings
        ignore_missing = shutil.ignore_patterns(
            *(f"{name}.parquet" for name in missing_tables)
        )
        shutil.copytree(settings.data_dir, tmp_path / "tables", ignore=ignore_missing)
        shutil.copytree(settings.output_dir, tmp_path / "out")
        return StoredStudy(
            spark,
            StudySettings(
                str(tmp_path / "tables"),
                str(tmp_path / "out"),
                replace(settings.design, **overrides),
            ),
        )

    return copy_study


def get_timeline_sort_keys(rows: list[dict], min_time) -> list[tuple]:
    return [
        (row["subject_id"], row["code"] != "MEDS_BIRTH", row["time"] or min_time)
        for row in rows
    ]


@pytest.mark.parametrize(
    "stage, schema", [("3c", schemas.SHARD), ("5", schemas.CLEANED_SHARD)]
)
def test_each_shard_is_single_sorted_file(stored_study, stage, schema):
    version_dir = local(stored_study.output(stage).current())
    assert {path.name for path in version_dir.glob("[!_]*/")} == {
        "train",
        "tuning",
        "held_out",
    }
    for split, split_dir in schemas.SPLIT_DIRS.items():
        subject_ids = [
            row[0]
            for row in collect_sorted_rows(
                stored_study.subjects.read().filter(f"split = '{split}'"), "subject_id"
            )
        ]
        ids_by_shard = [
            subject_ids[start : start + 50] for start in range(0, len(subject_ids), 50)
        ]
        assert (
            len(list((version_dir / split_dir).rglob("*.parquet")))
            == len(ids_by_shard)
            > 1
        )
        for shard_id, expected_ids in enumerate(ids_by_shard):
            (file,) = version_dir.glob(f"{split_dir}/shard={shard_id}/*.parquet")
            shard = pq.ParquetFile(file).read()
            assert shard.column_names == list(schemas.column_types(schema))
            sort_keys = get_timeline_sort_keys(shard.to_pylist(), datetime.min)
            assert sort_keys == sorted(sort_keys)
            assert [
                subject_id
                for subject_id, is_non_birth, _ in sort_keys
                if not is_non_birth
            ] == expected_ids


def test_shard_exceeding_max_records_per_file_is_single_sorted_file(
    study_copy, configured
):
    study = study_copy()
    with configured({"spark.sql.files.maxRecordsPerFile": "100"}):
        row_counts = collect_sorted_rows(
            study.build_drug_shards().groupBy("split_dir", "shard").count()
        )
    for split_dir, shard_id, row_count in row_counts:
        (file,) = local(study.drug_shards.current()).glob(
            f"{split_dir}/shard={shard_id}/*.parquet"
        )
        sort_keys = get_timeline_sort_keys(
            pq.ParquetFile(file).read().to_pylist(), date.min
        )
        assert sort_keys == sorted(sort_keys) and len(sort_keys) == row_count


def read_cleaned_files(study: StoredStudy) -> list[tuple[tuple, list]]:
    files = local(study.cleaned_shards.current()).glob("[!_]*/*/*.parquet")
    return sorted(
        (file.parts[-3:-1], pq.ParquetFile(file).read().to_pylist()) for file in files
    )


def test_cleaning_processes_whole_shards_without_shuffle_or_sort(
    spark, study_copy, stored_study, configured
):
    study = study_copy()
    for file in local(study.shards.current()).glob("[!_]*/*/*.parquet"):
        pq.write_table(pq.ParquetFile(file).read(), file, row_group_size=20)
        file.with_name(f".{file.name}.crc").unlink()
    small_file_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.files.maxRecordsPerFile": "100",
    }
    with configured(small_file_conf | {"spark.sql.files.maxPartitionNum": "5"}):
        start_time = time.time()
        study.run("5")
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "3000"
    (write_plan,) = (
        plan
        for plan in get_plans_since(spark, start_time)
        if re.search(r"cleaned_shards/v\d+,", plan)
    )
    assert not re.search(r"\) (Exchange|Sort)\b", write_plan)
    assert read_cleaned_files(study) == read_cleaned_files(stored_study)


def test_cleaning_preserves_shard_layout_when_broadcast_is_disabled(
    study_copy, stored_study, configured
):
    study = study_copy()
    with configured(
        {
            "spark.cohortloom.broadcastLimitBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        study.run("5")
    assert read_cleaned_files(study) == read_cleaned_files(stored_study)


def test_manifest_detects_file_changes_and_ignores_table_location(spark, tmp_path):
    files = [
        tmp_path / f"table/{name}.parquet"
        for name in ("a", "b", "year=2020/c", "year=2021/d")
    ]
    for file in files:
        write_rows(file, "id bigint", [(1,)])
    manifests = [manifest.take_manifest(spark, str(tmp_path / "table"))]
    (tmp_path / "table/_SUCCESS").write_text("ignored by readers")
    assert manifests == [
        manifest.take_manifest(
            spark, str(shutil.copytree(tmp_path / "table", tmp_path / "a copy"))
        )
    ]
    for file in files:
        os.utime(file, (1, 1))
        manifests.append(manifest.take_manifest(spark, str(tmp_path / "table")))
    files[0].rename(files[0].with_stem("z"))
    manifests.append(manifest.take_manifest(spark, str(tmp_path / "table")))
    assert len(set(manifests)) == 6 and {entry[:2] for entry in manifests} == {
        (4, 4 * files[1].stat().st_size)
    }
    assert manifest.take_manifest(spark, str(tmp_path / "nothing")) is None


def test_same_size_file_replacement_reruns_dependent_stage(
    spark, study_copy, monkeypatch
):
    study = study_copy("cleaning_rules")
    manifest_calls = []
    files = [
        Path(study.tables.path("cleaning_rules"), f"{index}.parquet")
        for index in range(3)
    ]

    def write_rule(index: int, factor: float) -> int:
        rule = (index, "MedicalTerm", "CRP", index, factor, 0.0, 0.0, 9.0)
        write_rows(files[index], schemas.INPUTS["cleaning_rules"], [rule])
        return files[index].stat().st_size

    def rerun_stale_stages() -> list[str]:
        manifest_calls.clear()
        job = StoredStudy(spark, study.settings)
        reused = job.run(resume=True)
        assert (
            job.is_current(job.cleaned_shards)
            and len(manifest_calls) == len(set(manifest_calls)) == 9
        )
        return [stage for stage in reused if not reused[stage]]

    monkeypatch.setattr(
        tables,
        "take_manifest",
        lambda *args: manifest_calls.append(args) or manifest.take_manifest(*args),
    )
    file_sizes = [write_rule(index, 2.0) for index in range(3)]
    assert rerun_stale_stages() == ["5"] and rerun_stale_stages() == []
    for index in range(3):
        assert write_rule(index, 3.0) == file_sizes[index] and rerun_stale_stages() == [
            "5"
        ]


def test_study_scans_observations_twice(spark, data_dir, tmp_path, executed_plans):
    with work_done(spark) as metrics:
        StoredStudy(spark, StudySettings(data_dir, str(tmp_path))).run()
    assert metrics["jobs"] < 85
    # AQE lists each scan twice: once in the initial plan and once in the final plan.
    assert "".join(executed_plans()).count("/observations.parquet") == 2 * 2


def test_sorted_events_are_ordered_across_files(study_copy, configured):
    study = study_copy()
    study.sorted_events.max_rows = 1500
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        study.run("3b")
    rows_by_file = [
        pq.read_table(path).to_pylist()
        for path in sorted(local(study.sorted_events.current()).glob("*.parquet"))
    ]
    assert len(rows_by_file) > 4 and max(map(len, rows_by_file)) == 1500
    sort_keys = get_timeline_sort_keys(
        [row for rows in rows_by_file for row in rows], date.min
    )
    assert sort_keys == sorted(sort_keys)


def test_rules_template_is_single_csv_with_most_frequent_units_first(stored_study):
    version_dir = local(stored_study.rules_template.current())
    assert len(list(version_dir.glob("*.csv"))) == 1
    sort_keys = [
        (row["identifier"], -int(row["count"])) for row in read_csv_report(version_dir)
    ]
    assert sort_keys == sorted(sort_keys) != []


def test_edited_profile_allows_missing_columns(study_copy):
    study = study_copy()
    with study.profile.new_version() as version_dir:
        Path(version_dir).mkdir()
        Path(version_dir, "profile.csv").write_text(
            "count,identifier,numunitid,min,max,quantile_10\n3,CRP,1,1,2,1\n4,x,1,1,2,1\n"
        )
    study.run("4b")
    assert collect_sorted_rows(
        study.rules_template.read(), "identifier", "count", "mean", "quantile_90"
    ) == [("CRP", 3, None, None)]


def test_rerun_leaves_no_stale_shards(study_copy, stored_study):
    study = study_copy(shard_size=100_000)
    study.run("3c")
    assert [path.name for path in local(study.shards.current()).glob("*/shard=*")] == [
        "shard=0"
    ] * 3
    assert collect_sorted_rows(
        study.shards.read().drop("shard")
    ) == collect_sorted_rows(stored_study.shards.read().drop("shard"))


def test_interrupted_study_resumes_from_incomplete_stage(spark, stored_study, tmp_path):
    shutil.copytree(
        stored_study.settings.output_dir,
        tmp_path / "out",
        ignore=shutil.ignore_patterns("*shards"),
    )
    study = StoredStudy(
        spark, replace(stored_study.settings, output_dir=str(tmp_path / "out"))
    )
    shutil.copytree(
        local(stored_study.shards.current()) / "train",
        Path(study.shards.path, "v000001/train"),
    )
    with pytest.raises(MissingOutputError):
        study.run("5")
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*") if path.is_file()
    }

    assert study.run(resume=True) == {
        "1": True,
        "2": True,
        "3a": True,
        "3b": True,
        "3c": False,
        "5": False,
    }
    assert collect_sorted_rows(study.cleaned_shards.read()) == collect_sorted_rows(
        stored_study.cleaned_shards.read()
    )
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}

    study.run("3a")
    assert study.run("2", "3a", "3b", resume=True) == {
        "2": True,
        "3a": True,
        "3b": False,
    }


def test_resume_reruns_only_stages_affected_by_changed_settings_or_inputs(
    spark, study_copy
):
    study = study_copy()
    study.run(resume=True)
    stricter_settings = replace(
        study.settings, design=replace(study.settings.design, outlier_deviations=2.0)
    )
    reused = StoredStudy(spark, stricter_settings).run(resume=True)
    assert [stage for stage in reused if not reused[stage]] == ["5"]

    write_rows(
        Path(study.tables.path("cleaning_rules")), schemas.INPUTS["cleaning_rules"], []
    )
    reused = StoredStudy(spark, stricter_settings).run(resume=True)
    assert [stage for stage in reused if not reused[stage]] == ["5"]
    assert (
        study.cleaned_shards.read()
        .filter("code LIKE 'LAB//%' AND numeric_value IS NOT NULL")
        .isEmpty()
    )


def test_timeline_lookup_prunes_unrelated_shards(stored_study, study_copy, table):
    study = study_copy()
    for file in local(study.shards.current()).glob("*/shard=*/*.parquet"):
        if 1 not in pq.ParquetFile(file).read()["subject_id"].to_pylist():
            file.write_bytes(b"damaged on purpose")
    timelines_df = study.timelines_of(table("subject_id bigint", (1,), (1,), (999,)))
    expected_count = stored_study.shards.read().filter("subject_id = 1").count()
    assert collect_sorted_rows(timelines_df.groupBy("subject_id", "found").count()) == [
        (1, True, expected_count),
        (999, False, 1),
    ]
    assert stored_study.timelines_of(table("subject_id bigint")).isEmpty()


def test_missing_rules_warn_and_other_missing_tables_raise(study_copy, caplog):
    study = study_copy("cleaning_rules", "codelists", "lookups")
    study.run("5")
    assert "no cleaned shards are written" in caplog.text
    with pytest.raises(UnreadableTableError, match="codelists"):
        study.run("3c")
    with pytest.raises(LookupError, match="unit list"):
        study.run("4b")
    assert [len(study.output(stage).versions()) for stage in ("5", "3c", "4b")] == [
        1,
        1,
        1,
    ]


def test_rejects_invalid_settings_and_stages(stored_study):
    with pytest.raises(ValueError, match="unknown stage"):
        stored_study.run("1", "9")
    for overrides in (
        {"mode": "guess"},
        {"cancer_type": "../up"},
        {"controls_per_case": 0},
        {"start_date": "soon"},
    ):
        with pytest.raises(ValueError):
            StudyDesign(**overrides)


def test_missing_column_raises_and_missing_log_reads_as_empty(spark, table, tmp_path):
    write_rows(
        tmp_path / "cancer_registry.parquet",
        "epatid bigint, site string",
        [(1, "lung")],
    )
    input_tables = InputTables(spark, str(tmp_path))
    with pytest.raises(schemas.SchemaError, match="cancerdate"):
        input_tables["cancer_registry"]
    assert input_tables.or_empty("subject_log").isEmpty()
    with pytest.raises(schemas.SchemaError, match="term"):
        read_vocabulary(table("cleansedreadcode string"))


def test_subject_log_merge_is_idempotent_and_ignores_interrupted_writes(
    spark, table, tmp_path
):
    def make_ids_df(*subject_ids):
        return table(
            "subject_id bigint", *((subject_id,) for subject_id in subject_ids)
        )

    log = SubjectLog(spark, str(tmp_path / "log"))
    for _ in range(2):
        log.merge("lung", make_ids_df(2, 3), inherited=make_ids_df(1))
    with pytest.raises(InterruptedError), log.new_version() as version_dir:
        make_ids_df(8).write.parquet(version_dir)
        raise InterruptedError
    log.merge("skin", make_ids_df(4), inherited=make_ids_df(1))
    assert collect_sorted_rows(log.read()) == [
        (1, None),
        (2, "lung"),
        (3, "lung"),
        (4, "skin"),
    ]
    assert collect_sorted_rows(
        log.used_by_others("lung", make_ids_df(1)).distinct()
    ) == [(1,), (4,)]
    assert [local(path) for path in log.superseded()] == [Path(version_dir)]


def test_later_study_and_its_analyses_exclude_logged_patients(spark, study_copy):
    later_study = study_copy(cancer_type="liver")
    cohort_ids = collect_sorted_rows(
        later_study.rebuild(later_study.cohort).read(), "subject_id"
    )
    assert set(cohort_ids).isdisjoint(
        collect_sorted_rows(
            later_study.log.read().filter("study = 'pancreas'"), "subject_id"
        )
    )
    settings = later_study.settings
    audit_df = trajectory_audit(
        spark, settings.data_dir, settings.output_dir, settings.design
    )
    assert collect_sorted_rows(audit_df, "subject_id") == cohort_ids != []


def test_cohort_stage_fails_on_concurrent_subject_log_update(study_copy, table):
    study = study_copy(cancer_type="liver")
    other_cohort_df = table("subject_id bigint", (9,))
    empty_df = table("subject_id bigint")
    study.cohort.write_files = lambda *_: study.log.merge(
        "lung", other_cohort_df, inherited=empty_df
    )
    with pytest.raises(RuntimeError, match="another study"):
        study.run("1")
    assert (
        not study.cohort.exists()
        and study.log.read().filter("study = 'liver'").isEmpty()
    )


def test_outlier_bounds_can_use_training_split_only(study_copy, stored_study):
    study = study_copy(bounds_from_training=True)
    study.run("5")
    train_filter = "split_dir = 'train'"
    columns = ("subject_id", "time", "code", "numeric_value")
    expected = collect_sorted_rows(
        stored_study.plan.clean(
            with_code_parts(study.shards.read().filter(train_filter))
        ),
        *columns,
    )
    assert (
        collect_sorted_rows(study.cleaned_shards.read().filter(train_filter), *columns)
        == expected
    )
    assert (
        collect_sorted_rows(
            stored_study.cleaned_shards.read().filter(train_filter), *columns
        )
        != expected
    )


def test_shard_with_mismatched_columns_fails_schema_check(study_copy):
    shards = study_copy().cleaned_shards
    shards.check_schema()
    write_rows(
        local(shards.current()) / "train/shard=99/part.parquet",
        "subject_id bigint, extra int",
        [(1, 1)],
    )
    with pytest.raises(schemas.SchemaError):
        shards.check_schema()


def test_csv_round_trips_edge_case_strings(spark, table, tmp_path):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                None,
                '"',
                '""',
                "\r",
                "\0",
                "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
                ",",
            ]
        )
    )
    csv_table = CsvTable(spark, str(tmp_path / "with space"), "id int, text string")
    assert collect_sorted_rows(
        csv_table.write(table(csv_table.schema, *rows))
    ) == sort_rows(rows)
    assert {
        int(row["id"]): row["text"]
        for row in read_csv_report(local(csv_table.current()))
    } == {row_id: text or "" for row_id, text in rows}


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    parquet_table = ParquetTable(spark, str(tmp_path), "id bigint")
    parquet_table.write(spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        parquet_table.write(
            spark.range(9).filter("id < 5 OR raise_error('made to fail')")
        )
    assert collect_sorted_rows(parquet_table.read()) == [(0,), (1,)]
