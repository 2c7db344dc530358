"""Tests that withdrawal permanently removes opted-out patients from a stored study without reassigning others."""

from __future__ import annotations

import shutil
from collections import Counter
from dataclasses import replace

import pytest

from cohortloom.analysis.changes import count_row_changes
from cohortloom.jobs.revisions import withdraw_patients
from cohortloom.plans.stages import STAGE_GROUPS, StoredStudy
from cohortloom.plans.withdrawal import list_unmanaged_folders, list_folders_to_erase
from cohortloom.sources.shards import ShardedTable
from tests.helpers import assert_same_rows, get_file_mtimes, local, collect_sorted_rows


def collect_rows_by_stage(
    study: StoredStudy, condition: str = "true"
) -> dict[str, list[tuple]]:
    output_dfs = {stage: study.output(stage).read() for stage in STAGE_GROUPS["all"]}
    filtered_dfs = {
        stage: df.withColumnRenamed("e_patid", "subject_id").filter(condition)
        for stage, df in output_dfs.items()
    }
    return {
        stage: collect_sorted_rows(df.selectExpr("subject_id AS id", "*"))
        for stage, df in filtered_dfs.items()
    }


def test_interrupted_withdrawal_completes_on_retry_and_persists_after_rerun(
    spark, stored_study, tmp_path, monkeypatch
):
    output_dir = shutil.copytree(stored_study.settings.output_dir, tmp_path / "out")
    study = StoredStudy(
        spark, replace(stored_study.settings, output_dir=str(output_dir))
    )
    min_ids_df = study.subjects.read().groupBy("is_case", "split").min("subject_id")
    withdrawn_ids = [subject_id for *_, subject_id in collect_sorted_rows(min_ids_df)]
    expected = collect_rows_by_stage(study, f"subject_id NOT IN {tuple(withdrawn_ids)}")
    withdrawn_rows = collect_rows_by_stage(
        study, f"subject_id IN {tuple(withdrawn_ids)}"
    )
    withdrawn_counts = Counter(
        (stage, row[0]) for stage, rows in withdrawn_rows.items() for row in rows
    )

    def withdraw() -> list[tuple]:
        ids = [*withdrawn_ids, withdrawn_ids[0], -7]
        return collect_sorted_rows(
            withdraw_patients(
                spark, study.settings.data_dir, str(output_dir), subject_ids=ids
            )
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ShardedTable, "rewrite_files", lambda *_: 1 / 0)
        withdraw()
    assert "withdrawn" in study.changed_inputs(study.shards)
    assert study.shards.current() not in list_folders_to_erase(study)

    change_report = withdraw()
    rows_after = collect_rows_by_stage(study)
    assert all(
        rows_after[stage] == expected[stage] for stage in ("1", "2", "3a", "3b", "3c")
    )
    assert [row for row in change_report if row[2]] == sorted(
        (*key, True, n, 0, 0) for key, n in withdrawn_counts.items()
    )
    assert {
        stage for stage, _, is_withdrawn, *_ in change_report if not is_withdrawn
    } <= {"5"}
    assert (
        study.is_current(study.cleaned_shards) and list_unmanaged_folders(study) == []
    )
    for auxiliary_df in (study.record_spans.read(), study.shards.index("subjects")):
        assert auxiliary_df.filter(f"subject_id IN {tuple(withdrawn_ids)}").isEmpty()

    mtimes_before = get_file_mtimes(output_dir)
    assert withdraw() == [] and get_file_mtimes(output_dir) == mtimes_before

    dirs_to_erase = {str(local(path)) for path in list_folders_to_erase(study)}
    pruned_dir = shutil.copytree(
        output_dir,
        tmp_path / "rest",
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in dirs_to_erase
        ],
    )
    study = StoredStudy(spark, replace(study.settings, output_dir=str(pruned_dir)))
    assert all(
        len(study.output(stage).versions()) == 1 for stage in STAGE_GROUPS["all"]
    )
    assert study.is_current(study.cleaned_shards) and list_folders_to_erase(study) == []
    study.run()
    for stage, rows in collect_rows_by_stage(study).items():
        assert_same_rows(rows, rows_after[stage])
    assert collect_sorted_rows(study.log.read()) == collect_sorted_rows(
        stored_study.log.read()
    )


def test_withdrawal_requires_subject_ids_and_existing_study(spark, tmp_path):
    with pytest.raises(ValueError, match="subject_ids"):
        withdraw_patients(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(LookupError, match="no study"):
        withdraw_patients(spark, str(tmp_path), str(tmp_path), subject_ids=[1])


def test_row_changes_count_duplicates_and_use_null_safe_equality(table):
    schema = "subject_id bigint, a int, b int"
    before_df = table(
        schema, (1, None, 1), (1, None, 1), (2, None, 5), (3, None, None), (4, 1, 1)
    )
    after_df = table(schema, (1, None, 1), (2, 5, None), (3, None, None))
    assert collect_sorted_rows(count_row_changes({"x": (before_df, after_df)})) == [
        ("x", 1, 1, 0, 1),
        ("x", 2, 1, 1, 1),
        ("x", 4, 1, 0, 0),
    ]


def test_detects_changed_subjects_without_json_serialization(spark, executed_plans):
    before_df = spark.range(1000).selectExpr("id AS subject_id", "id AS a")
    changes_df = count_row_changes({"x": (before_df, before_df.filter("a != 7"))})
    assert not any("ToJson" in plan or "to_json" in plan for plan in executed_plans())
    assert collect_sorted_rows(changes_df) == [("x", 7, 1, 0, 0)]
