"""Later deliveries update a completed study, and reruns never duplicate rows, drop rows or return stale ones."""

from __future__ import annotations

import csv
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from cohortloom.jobs import deliveries, events, revisions, sql
from cohortloom.jobs import study as study_jobs
from tests.helpers import (
    assert_same_rows,
    local,
    open_database,
    read_csv_report,
    collect_sorted_rows,
    to_stata_bytes,
)

RELEASED_EVENTS_QUERY = (
    "SELECT split_dir, shard, subject_id, time, code, numeric_value FROM clean_events"
)


@pytest.fixture
def output(stored_study, tmp_path) -> Path:
    """Return a copy of the completed study's output directory. The input tables are shared."""
    return Path(shutil.copytree(stored_study.settings.output_dir, tmp_path / "out"))


def run_query(database, query: str) -> list[tuple]:
    return database.sql(sql.with_dependencies(query)).fetchall()


def versions(output_dir: Path) -> Counter:
    return Counter(
        path.parts[-3] for path in output_dir.glob("pancreas_study/*/v*/_FINISHED")
    )


def test_curation_reports_changed_events_per_release(spark, data_dir, tmp_path):
    changes = collect_sorted_rows(
        revisions.apply_curation_to_study(spark, data_dir, str(tmp_path))
    )
    database, expected = open_database(data_dir), []
    old_events = {row[:5]: row[5] for row in run_query(database, RELEASED_EVENTS_QUERY)}
    for release, table_name in enumerate(("cleaning_rules", "codelists"), 1):
        database.read_parquet(f"{tmp_path}/{table_name}/v000001/*.parquet").create_view(
            table_name
        )
        new_events = {
            row[:5]: row[5] for row in run_query(database, RELEASED_EVENTS_QUERY)
        }
        for key in {key for key, _ in old_events.items() ^ new_events.items()}:
            change_type = (
                "added"
                if key not in old_events
                else "removed" if key not in new_events else "revalued"
            )
            expected.append(
                (release, *key, change_type, old_events.get(key), new_events.get(key))
            )
        old_events = new_events
    assert_same_rows(changes, expected)
    assert {(row[0], row[6]) for row in changes} >= {
        (1, "revalued"),
        (2, "added"),
        (2, "removed"),
    }


def test_completed_rules_template_reruns_only_cleaning_stage(
    spark, stored_study, output, tmp_path
):
    rule = next(
        row
        for row in read_csv_report(local(stored_study.rules_template.current()))
        if row["identifier"] == "BP"
    )
    (tmp_path / "sheets").mkdir()
    with open(tmp_path / "sheets/filled.csv", "w", newline="") as file:
        completed_rule = rule | {
            "conversionfactor": "0",
            "validmin": "0",
            "validmax": "1",
        }
        csv.writer(file).writerows([completed_rule.keys(), completed_rule.values()])
    settings = stored_study.settings
    versions_before = versions(output)
    job_args = spark, settings.data_dir, str(output), settings.design
    for _ in range(2):
        revisions.apply_curation_to_study(
            *job_args, rules_folder=str(tmp_path / "sheets")
        )
    assert versions(output) - versions_before == {"cleaned_shards": 1}
    zeroed_events = study_jobs.clean_events(*job_args).filter(
        "code LIKE 'LAB//BP//%' AND numeric_value = 0"
    )
    assert zeroed_events.count() == int(rule["count"])


def test_upsert_preserves_previously_merged_rules(spark, data_dir, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).write_text(
            f"identifiertype,identifier,unitid,conversionfactor\nMedicalTerm,{name},1,2\n"
        )
        merged_rules = deliveries.upsert_cleaning_rules(
            spark, data_dir, str(tmp_path / "out"), str(tmp_path / name)
        )
    assert collect_sorted_rows(
        merged_rules.filter("identifier IN ('first', 'second')"), "identifier", "action"
    ) == [
        ("first", "kept"),
        ("second", "inserted"),
    ]


def test_registry_update_replaces_control_with_new_tumour_and_is_idempotent(
    spark, stored_study, database, output, tmp_path
):
    subjects_query = (
        "SELECT subject_id, is_case, cancerdate, site, split FROM build_subject_info"
    )
    old_subjects = {row[0]: row[1:] for row in run_query(database, subjects_query)}
    (control_id,), *_ = run_query(
        database, "SELECT max(control_id) FROM match_controls WHERE draw_rank = 5"
    )
    case_id = max(
        subject_id
        for subject_id, row in old_subjects.items()
        if row[0] and subject_id < 2**53
    )
    (tmp_path / "files").mkdir()
    registry_bytes = to_stata_bytes(
        epatid=[float(control_id), case_id, None],
        site=["skin", "pancreas", "x"],
        cancerdate=[1, 2, 3],
    )
    (tmp_path / "files/whole.dta").write_bytes(registry_bytes)
    (tmp_path / "files/cut.dta").write_bytes(registry_bytes[:-1])

    settings = stored_study.settings
    job_args = (
        spark,
        settings.data_dir,
        str(output),
        settings.design,
        str(tmp_path / "files"),
    )
    changes = collect_sorted_rows(revisions.apply_registry_update(*job_args))
    updated_db = open_database(settings.data_dir)
    updated_db.read_parquet(f"{output}/cancer_registry/v000001/*.parquet").create_view(
        "cancer_registry"
    )
    new_subjects = {row[0]: row[1:] for row in run_query(updated_db, subjects_query)}
    assert {
        row[0]: (row[1], *row[3:9:2]) for row in changes if row[2] != "joined"
    } == old_subjects
    assert {
        row[0]: (row[1], *row[4:9:2]) for row in changes if row[2] != "left"
    } == new_subjects
    assert Counter({row[0]: row[9] for row in changes}) == Counter(
        row[2] for row in run_query(updated_db, RELEASED_EVENTS_QUERY)
    )
    assert {row[0] for row in changes if row[2] == "same"} == {
        subject_id for subject_id, _ in old_subjects.items() & new_subjects.items()
    }
    assert old_subjects.keys() - new_subjects.keys() == {control_id} and new_subjects[
        case_id
    ][1] == date(1960, 1, 3)
    subject_log = spark.read.parquet(f"{output}/subject_log/v*")
    assert new_subjects.keys() <= {
        subject_id for (subject_id,) in collect_sorted_rows(subject_log, "subject_id")
    }

    versions_before = versions(output)
    assert {
        row[2]
        for row in collect_sorted_rows(revisions.apply_registry_update(*job_args))
    } == {"same"}
    assert versions(output) == versions_before


def test_stale_outputs_are_not_returned_after_inputs_or_settings_change(
    spark, stored_study, output, tmp_path
):
    settings = stored_study.settings
    assert not study_jobs.run_study(
        spark, settings.data_dir, str(output), settings.design, stage="5"
    ).isEmpty()
    one_control_design = replace(settings.design, controls_per_case=1)
    assert study_jobs.run_study(
        spark, settings.data_dir, str(output), one_control_design, stage="1"
    ).isEmpty()
    shutil.copytree(
        settings.data_dir,
        tmp_path / "tables",
        ignore=shutil.ignore_patterns("cleaning_rules.*"),
    )
    assert study_jobs.clean_events(
        spark, str(tmp_path / "tables"), str(output), one_control_design
    ).isEmpty()


def test_retained_trace_records_match_released_events(spark, stored_study, output):
    settings = stored_study.settings
    versions_before = versions(output)
    traced_records = events.trace_patient_records(
        spark, settings.data_dir, str(output), settings.design
    )
    released_events = stored_study.cleaned_shards.read().join(
        traced_records, "subject_id", "left_semi"
    )
    observed_events = released_events.filter(
        "code NOT IN ('MEDS_BIRTH', 'MEDICAL//pancreas_cancer//')"
    )
    columns = ("subject_id", "date(time)", "code", "numeric_value")
    assert (
        collect_sorted_rows(traced_records.filter("fate = 'kept'").selectExpr(*columns))
        == collect_sorted_rows(observed_events.selectExpr(*columns))
        != []
    )
    assert versions(output) == versions_before
