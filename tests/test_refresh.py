"""Incrementally refreshed events match a full extraction, and each delivery writes only its own delta."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortloom.jobs import sql
from cohortloom.jobs import study as study_jobs
from cohortloom.plans.refresh import RefreshableEvents
from cohortloom.settings import StudyDesign
from cohortloom.sources import schemas
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    sort_rows,
    local,
    open_database,
    collect_sorted_rows,
)

SUBJECTS_SCHEMA = "subject_id bigint, is_case int, cancerdate date"


def run_query(database, query: str) -> list[tuple]:
    return database.sql(sql.with_dependencies(query)).fetchall()


def rows_in(version: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in local(version).rglob("*.parquet")
    )


def compute_expected_extraction(
    subjects: list[tuple], observations: list[tuple]
) -> Counter:
    """Return the expected event counts. Assumes observations are dated 1 June, so only years are compared."""
    events = Counter()
    for subject_id, is_case, diagnosis_date in subjects:
        subject_rows = [
            (int(day[-4:]), *rest)
            for patient_id, day, *rest in observations
            if patient_id == subject_id and day
        ]
        end_year = (
            diagnosis_date and diagnosis_date.year
            if is_case
            else max((row[0] - 1 for row in subject_rows), default=None)
        )
        window_rows = (
            row
            for row in subject_rows
            if end_year and end_year - 5 <= row[0] <= end_year
        )
        for year, code, value, unit, _ in window_rows:
            events[
                subject_id, date(year, 6, 1), unit, code and f"medcodeid//{code}", value
            ] += 1
    return events


def test_refresh_matches_full_extraction_after_each_rerun(
    spark, data_dir, table, tmp_path
):
    tables_dir = Path(
        shutil.copytree(
            data_dir,
            tmp_path / "tables",
            ignore=shutil.ignore_patterns("observations.*"),
        )
    )
    observations = pq.read_table(f"{data_dir}/observations.parquet")
    (tables_dir / "observations.parquet").mkdir()
    empty_subjects = table("subject_id bigint, is_case int, cancerdate date")
    event_store = RefreshableEvents(
        spark,
        f"{tmp_path}/pancreas_study/refreshed_events",
        empty_subjects,
        StudyDesign(),
    )

    def refresh_and_verify(**options) -> list[tuple]:
        changes = collect_sorted_rows(
            study_jobs.refresh_extracted_events(
                spark, str(tables_dir), str(tmp_path), **options
            )
        )
        assert_same_rows(
            collect_sorted_rows(event_store.read()),
            run_query(open_database(tables_dir), "SELECT * FROM extract_events"),
        )
        return changes

    is_late = pc.equal(pc.day(observations["enterdate"]), 7).fill_null(False)
    pq.write_table(
        observations.filter(pc.invert(is_late)),
        tables_dir / "observations.parquet/first.parquet",
    )
    assert refresh_and_verify()
    assert (
        refresh_and_verify(delivered_from=date(2022, 7, 1)) == []
        and len(event_store.versions()) == 2
    )
    # The late-arriving data has both rows for new dates and duplicates of rows already merged.
    pq.write_table(observations[::9], tables_dir / "observations.parquet/late.parquet")
    assert refresh_and_verify()
    registry = pq.read_table(tables_dir / "cancer_registry.parquet")
    pq.write_table(
        registry.slice(0, len(registry) // 2), tables_dir / "cancer_registry.parquet"
    )
    assert refresh_and_verify()


def test_merge_recovers_from_failure_and_updates_window_with_one_row(
    spark, stored_study, tmp_path
):
    observations = stored_study.tables["observations"]
    event_store = RefreshableEvents(
        spark, str(tmp_path), stored_study.subjects.read(), StudyDesign()
    )
    for entry_date_filter in (
        "year(enterdate) > 2017",
        "year(enterdate) <= 2017 OR enterdate IS NULL",
    ):
        assert not event_store.merge(observations, entry_date_filter).isEmpty()
    with pytest.raises(Exception, match="made to fail"):
        event_store.merge(
            observations.filter("e_patid < 5 OR raise_error('made to fail')")
        )
    # Simulate a job that crashed after writing its delta but before writing the _FINISHED marker.
    shutil.copytree(
        local(event_store.current()),
        event_store.version(3),
        ignore=shutil.ignore_patterns("*_FINISHED*"),
    )
    expected_events = collect_sorted_rows(stored_study.extracted_events.read())
    assert collect_sorted_rows(event_store.read()) == expected_events

    control_ids = {
        row[0]
        for row in collect_sorted_rows(
            stored_study.subjects.read().filter("is_case = 0")
        )
    }
    control_id = max(control_ids & {row[0] for row in expected_events})
    future_visit_query = f"SELECT {control_id}L, '01/01/2200', 'x', double(NULL), bigint(NULL), date'2200-01-01'"
    changes = event_store.merge(
        observations.limit(0).union(spark.sql(future_visit_query)),
        "year(enterdate) = 2200",
    )
    assert collect_sorted_rows(changes, "subject_id", "n_after") == [(control_id, 0)]
    assert [
        rows_in(f"{event_store.current()}/{subdir}")
        for subdir in ("events", "windows", "retracted")
    ] == [1, 1, 0]
    event_store.merge(observations)
    assert collect_sorted_rows(event_store.read()) == expected_events


def test_delta_size_is_proportional_to_changed_subjects(spark, tmp_path):
    subjects = spark.range(5000).selectExpr(
        "id subject_id", "int(id % 7 = 0) is_case", "date'2016-01-01' cancerdate"
    )
    date_expr = "date'2008-01-01' + pmod(hash(id), 4000)"
    column_exprs = (
        "id % 5000",
        f"date_format({date_expr}, 'dd/MM/yyyy')",
        "string(id % 91)",
        "double(id)",
        "1L",
        f"{date_expr} + 9",
    )
    observations = (
        spark.range(200_000)
        .selectExpr(*column_exprs)
        .toDF(*schemas.column_types(schemas.INPUTS["observations"]))
    )
    incremental_store = RefreshableEvents(
        spark, str(tmp_path / "in_steps"), subjects, StudyDesign()
    )
    incremental_store.merge(observations.filter("e_patid % 100 != 0"))
    mtimes_before = get_file_mtimes(tmp_path)
    assert incremental_store.merge(observations).count() == 50
    base_count, delta_count = map(rows_in, incremental_store.versions())
    assert (
        0.009 < delta_count / base_count < 0.011
        and mtimes_before.items() < get_file_mtimes(tmp_path).items()
    )

    full_load_store = RefreshableEvents(
        spark, str(tmp_path / "at_once"), subjects, StudyDesign()
    )
    full_load_store.merge(observations)
    assert Counter(incremental_store.read().collect()) == Counter(
        full_load_store.read().collect()
    )


def test_appends_updates_and_deletes_are_reported_and_compacted(spark, table, tmp_path):
    rng = random.Random(8)
    subjects = [
        (1, 1, date(2012, 6, 1)),
        (2, 1, None),
        *((subject_id, 0, None) for subject_id in range(3, 9)),
    ]
    event_store = RefreshableEvents(
        spark, str(tmp_path), table(SUBJECTS_SCHEMA, *subjects), StudyDesign()
    )

    def generate_rows(n_rows: int) -> list[tuple]:
        days = [None, *(f"1/6/{year}" for year in range(2004, 2020))]
        choices = (
            range(1, 10),
            days,
            ("a", None),
            (1.5, None),
            (None,),
            (date(2020, 1, 1), None),
        )
        return [tuple(map(rng.choice, choices)) for _ in range(n_rows)]

    def assert_events_and_changes(
        changes, old_rows: list[tuple], new_rows: list[tuple]
    ) -> None:
        before = compute_expected_extraction(subjects, old_rows)
        after = compute_expected_extraction(subjects, new_rows)
        assert collect_sorted_rows(event_store.read()) == sort_rows(after.elements())
        subject_counts = [
            Counter(row[0] for row in events.elements())
            for events in (before, after, after - before, before - after)
        ]
        expected = [
            (subject_id, is_case, *(counts[subject_id] for counts in subject_counts))
            for subject_id, is_case, _ in subjects
        ]
        assert collect_sorted_rows(changes) == [
            row for row in expected if row[4] or row[5]
        ]

    def create_observations(rows: list[tuple]):
        return table(schemas.INPUTS["observations"], *rows)

    first_batch = generate_rows(40) + [(1, "1/6/2010", "a", None, None, None)] * 2001
    assert_events_and_changes(
        event_store.append(create_observations(first_batch), "first"), [], first_batch
    )
    all_rows = first_batch + (second_batch := generate_rows(30) + first_batch[:45])
    assert_events_and_changes(
        event_store.append(create_observations(second_batch), "second"),
        first_batch,
        all_rows,
    )
    assert_events_and_changes(
        event_store.append(create_observations(second_batch), "second"),
        all_rows,
        all_rows,
    )
    corrected_rows = all_rows[::2] + generate_rows(5)
    assert_events_and_changes(
        event_store.merge(create_observations(corrected_rows)), all_rows, corrected_rows
    )
    assert_events_and_changes(
        event_store.merge(create_observations(all_rows)), corrected_rows, all_rows
    )
    event_store.compact()
    assert len(event_store.superseded()) == 4
    assert_events_and_changes(
        event_store.merge(create_observations(all_rows)), all_rows, all_rows
    )
    assert_events_and_changes(event_store.merge(create_observations([])), all_rows, [])
