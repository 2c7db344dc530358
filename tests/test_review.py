"""Inspecting a study or selected patients leaves stored data unchanged and scans only a small part of it."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortloom.jobs import events, review, sql
from cohortloom.jobs import study as study_jobs
from cohortloom.operators.joins import MAX_PUSHED_IDS, filter_by_patients
from cohortloom.plans.charts import PatientCharts
from cohortloom.plans.inspection import ReadOnlyStudy
from cohortloom.plans.stages import StoredStudy
from cohortloom.settings import StudyDesign, StudySettings
from cohortloom.sources import schemas
from cohortloom.sources.outputs import ROW_GROUP_SETTING, MissingOutputError
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    work_done,
)

ALTERNATIVE_DESIGN = StudyDesign(controls_per_case=1, lookback_years=2)


def run_query(database, query: str) -> list[tuple]:
    return database.sql(sql.with_dependencies(query)).fetchall()


@pytest.fixture
def members(stored_study) -> list[int]:
    return [
        subject_id
        for (subject_id,) in collect_sorted_rows(
            stored_study.subjects.read(), "subject_id"
        )
    ][::40]


def test_inspection_jobs_read_outdated_study_without_rebuilding(
    spark, stored_study, study_folders, members, database, caplog
):
    tables_dir, output_dir = study_folders
    os.utime(tables_dir / "observations.parquet", (1, 1))
    mtimes_before = get_file_mtimes(output_dir)
    job_args = (spark, str(tables_dir), str(output_dir), ALTERNATIVE_DESIGN)
    subject_filter = f"subject_id IN {tuple(members)}"

    retained_records = events.trace_patient_records(*job_args, members).filter(
        "fate = 'kept'"
    )
    released_events = stored_study.cleaned_shards.read().filter(
        f"{subject_filter} AND code NOT RLIKE 'BIRTH|_cancer//$'"
    )
    columns = ("subject_id", "code", "numeric_value")
    assert (
        collect_sorted_rows(retained_records, *columns)
        == collect_sorted_rows(released_events, *columns)
        != []
    )
    timelines = study_jobs.subject_timeline_lookup(*job_args, members)
    assert collect_sorted_rows(timelines, *columns) == collect_sorted_rows(
        stored_study.shards.read().filter(subject_filter), *columns
    )
    expected_audit = run_query(
        database, f"SELECT * FROM trajectory_audit WHERE {subject_filter}"
    )
    assert_same_rows(
        collect_sorted_rows(events.trajectory_audit(*job_args, members)), expected_audit
    )
    assert_same_rows(
        collect_sorted_rows(review.charted_trajectories(*job_args, members)),
        expected_audit,
    )
    assert_same_rows(
        collect_sorted_rows(events.validate_timelines(*job_args)),
        run_query(database, "SELECT * FROM validate_timelines"),
    )

    mtimes_after = get_file_mtimes(output_dir)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and "these have changed: observations" in caplog.text
    )
    assert {
        path.relative_to(output_dir).parts[0]
        for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"reports", "patient_charts"}


def test_inspection_does_not_run_unfinished_stages(spark, study_folders):
    tables_dir, output_dir = study_folders
    (output_dir / "pancreas_study/cleaned_shards/v000001/_FINISHED").unlink()
    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(MissingOutputError):
        events.validate_timelines(spark, str(tables_dir), str(output_dir))
    with pytest.raises(PermissionError):
        ReadOnlyStudy(spark, str(tables_dir), str(output_dir), "pancreas").run("5")
    assert get_file_mtimes(output_dir) == mtimes_before


def test_inspection_reports_changed_inputs_for_each_outdated_stage(
    spark, stored_study, study_folders
):
    tables_dir, output_dir = study_folders
    liver_design = StudyDesign(
        "liver", "discovery", date(2015, 2, 3), controls_per_case=2, seed=7
    )
    StoredStudy(
        spark, StudySettings(str(tables_dir), str(output_dir), liver_design)
    ).run("1")
    shutil.copytree(
        output_dir / "pancreas_study/subjects", output_dir / "liver_study/subjects"
    )
    (output_dir / "liver_study/subjects/v000001/_FINISHED").unlink()
    (output_dir / "empty_study").mkdir()
    for name in ("codelists", "cleaning_rules"):
        os.utime(tables_dir / f"{name}.parquet", (1, 1))

    mtimes_before = get_file_mtimes(output_dir)
    report = review.inspect_stored_studies(spark, str(tables_dir), str(output_dir))
    assert collect_sorted_rows(
        report, "study", "controls_per_case", "stage", "status", "changed_inputs"
    ) == [
        ("liver", 2, "1", "current", ""),
        *(("liver", 2, stage, "missing", "") for stage in ("2", "3a", "3b", "3c", "5")),
        *(("pancreas", 5, stage, "current", "") for stage in ("1", "2", "3a", "3b")),
        ("pancreas", 5, "3c", "outdated", "codelists"),
        ("pancreas", 5, "5", "outdated", "cleaning_rules, codelists"),
    ]
    assert collect_sorted_rows(report.filter("stage = '5'"), "n_rows") == [
        (None,),
        (stored_study.cleaned_shards.read().count(),),
    ]
    for design in (liver_design, stored_study.settings.design):
        assert (
            ReadOnlyStudy(
                spark, str(tables_dir), str(output_dir), design.cancer_type
            ).settings.design
            == design
        )
    assert get_file_mtimes(output_dir) == mtimes_before
    assert (
        collect_sorted_rows(
            review.inspect_stored_studies(
                spark, str(tables_dir), str(output_dir / "elsewhere")
            )
        )
        == []
    )


def test_resampling_cohort_marks_downstream_stages_outdated(
    spark, stored_study, study_folders
):
    tables_dir, output_dir = map(str, study_folders)
    StoredStudy(
        spark,
        StudySettings(
            tables_dir, output_dir, replace(stored_study.settings.design, seed=1)
        ),
    ).run("1")
    statuses = collect_sorted_rows(
        review.inspect_stored_studies(spark, tables_dir, output_dir),
        "status",
        "changed_inputs",
    )
    assert statuses == [("current", ""), *[("outdated", "cohort, seed")] * 5]


def test_show_stored_rows_reads_stages_and_shards_and_rejects_unknown_ones(
    spark, stored_study
):
    def show_rows(*selector):
        return review.show_stored_rows(
            spark,
            stored_study.settings.data_dir,
            stored_study.settings.output_dir,
            *selector,
        )

    assert collect_sorted_rows(show_rows("pancreas", "1")) == collect_sorted_rows(
        stored_study.cohort.read()
    )
    (shard_file,) = Path(stored_study.shards.path).glob("v*/tuning/shard=1/*.parquet")
    shard_df = show_rows("pancreas", "3c", "tuning", 1).drop("split_dir", "shard")
    assert collect_sorted_rows(shard_df) == collect_sorted_rows(
        pq.ParquetFile(shard_file).read()
    )
    invalid_selectors = {
        "no study": ("lung",),
        "unknown stage": ("pancreas", "9"),
        "no splits": ("pancreas", "2", "train"),
        "unknown split": ("pancreas", "5", "val"),
        "no shard 99": ("pancreas", "5", "train", 99),
    }
    for message, selector in invalid_selectors.items():
        with pytest.raises(LookupError, match=message):
            show_rows(*selector)


def test_patient_filter_is_pushed_down_without_rebuilding_cohort(
    spark, stored_study, members, executed_plans
):
    settings = stored_study.settings
    for job in (events.trace_patient_records, events.trajectory_audit):
        assert collect_sorted_rows(
            job(spark, settings.data_dir, settings.output_dir, subject_ids=members[:1])
        )
    plans = executed_plans()
    scans = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "/observations.parquet" in node
    ]
    assert scans and all(f"EqualTo(e_patid,{members[0]})" in scan for scan in scans)
    assert not any("/patients.parquet" in plan or "/shards/" in plan for plan in plans)


def test_audit_by_subject_ids_does_not_require_stored_study(
    spark, data_dir, database, members
):
    expected = run_query(
        database, f"SELECT * FROM trajectory_audit WHERE subject_id IN {tuple(members)}"
    )
    assert_same_rows(
        collect_sorted_rows(
            events.trajectory_audit(spark, data_dir, subject_ids=[*members, -5])
        ),
        expected,
    )


def test_filter_by_patients_handles_id_lists_below_and_above_pushdown_limit(
    spark, table
):
    df = spark.range(-50, 5000).selectExpr("string(id) AS note", "id AS e_patid")
    for n_ids in (0, 1, 25, MAX_PUSHED_IDS - 2, MAX_PUSHED_IDS + 1):
        ids = [(3 * i - 9,) for i in range(n_ids)]
        filtered_df = filter_by_patients(
            df, table("subject_id bigint", *ids, *ids[:1], (None,)), "e_patid"
        )
        assert (
            filtered_df.columns == df.columns
            and collect_sorted_rows(filtered_df, "e_patid") == ids
        )


def test_fetching_patients_scans_small_fraction_of_charts(
    spark, table, configured, tmp_path
):
    time_expr = "if(id % 11 = 0, NULL, date'2000-01-01' + pmod(hash(id), 9000)) AS time"
    entries = spark.range(0, 600_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id % 20000) AS subject_id", time_expr
    )
    charts = PatientCharts(spark, str(tmp_path))
    with configured({ROW_GROUP_SETTING: "1000"}):
        charts.write(schemas.conform_leniently(entries, schemas.CHARTS))
    ids = [*range(7, 20_000, 1500), 7, 10**6]
    with work_done(spark) as metrics:
        fetched = [
            row[:2] + (row.time,)
            for row in charts.fetch(table("subject_id bigint", *zip(ids))).collect()
        ]
    assert metrics["rows_read"] < 60_000
    expected = [
        (subject_id, True, time)
        for subject_id, time in entries.filter(f"subject_id IN {tuple(ids)}").collect()
    ]
    assert fetched == [
        *sorted(expected, key=lambda row: (row[0], row[2] or date.max)),
        (10**6, False, None),
    ]
