"""Tests for time windows, code mapping, deduplication and ordering, using hand-computed examples."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cohortloom.analysis.timelines import count_check_failures, timeline_faults
from cohortloom.operators import codelists, extraction, subjects, timelines
from cohortloom.operators.icd10 import select_best_icd10_target
from cohortloom.operators.ranking import join_first_per_key
from cohortloom.sources import schemas
from tests.helpers import collect_sorted_rows

SUBJECTS_SCHEMA = "subject_id bigint, is_case int, cancerdate date, yob int"
DAY = date(2020, 1, 1)


@pytest.fixture
def mapped(table):
    """Return a factory that builds mapped events for subject 1 from `(time, code, numeric_value, numunitid)` rows."""
    return lambda *rows: codelists.with_code_parts(
        table(schemas.EVENTS, *((1, *row) for row in rows))
    )


def test_windows_are_inclusive_and_clamp_leap_days(table):
    subjects_df = table(
        SUBJECTS_SCHEMA,
        (1, 1, date(2020, 2, 29), 0),
        (2, 0, None, 0),
        (3, 0, None, 0),
        (4, 1, None, 0),
    )
    in_window = [
        (1, date(2015, 2, 28)),
        (1, date(2020, 2, 29)),
        (2, date(2014, 6, 15)),
        (2, date(2019, 6, 15)),
    ]
    out_of_window = [
        (1, date(2015, 2, 27)),
        (1, date(2020, 3, 1)),
        (1, None),
        (2, date(2014, 6, 14)),
        (2, date(2019, 6, 16)),
    ]
    events_df = table(
        "subject_id bigint, time date",
        *in_window,
        *out_of_window,
        (2, date(2020, 6, 15)),
        (3, DAY),
        (4, DAY),
        (5, DAY),
    )
    filtered_df = extraction.filter_to_windows(
        events_df, extraction.compute_trajectory_bounds(subjects_df, events_df)
    )
    assert collect_sorted_rows(filtered_df, "subject_id", "time") == in_window


def test_censoring_keeps_undated_events_only_for_undiagnosed_subjects(table):
    events_df = table(
        "subject_id bigint, time date",
        (1, None),
        (1, DAY),
        (1, date(2020, 1, 2)),
        (2, None),
        (3, DAY),
    )
    subjects_df = table(SUBJECTS_SCHEMA, (1, 1, DAY, 0), (2, 0, None, 0))
    assert collect_sorted_rows(extraction.censor_at_index(events_df, subjects_df)) == [
        (1, DAY),
        (2, None),
    ]


def test_code_mapping_applies_tiers_in_order_and_rolls_up_unmatched_codes(table):
    codelists_df = table(
        "row_no bigint, medicalterm string, medcodes string, readcodelist string, medcodes2 string",
        (1, "asthma", "[]", "['H33..00']", "['11', '21', '13']"),
        (2, "CRP", "['11', \"12\", ]", None, None),
        (3, "ESR", "12", None, None),
        (0, None, "11", None, None),
    )
    read_codes = {
        "21": "H33..00",
        "31": "44J3.00",
        "41": "0a",
        "42": "9N",
        "43": "EMIS1",
        "44": "^ESCT1",
        "45": "ES123",
    }
    dictionary_df = table(
        "row_no bigint, medcodeid string, cleansedreadcode string",
        (-1, "31", None),
        (99, "31", "H33..00"),
        *((row_no, *entry) for row_no, entry in enumerate(read_codes.items())),
    )
    raw_rows = [
        (1, DAY, f"medcodeid//{code}", None, None)
        for code in ["11", "12", "13", " 11", *read_codes]
    ]
    events_df = table(
        schemas.EVENTS,
        *raw_rows,
        (1, DAY, "medcodeid//31", 1.0, None),
        (1, DAY, None, 1.0, None),
    )
    assert collect_sorted_rows(
        codelists.map_codes(
            events_df, codelists.build_code_map(codelists_df, dictionary_df)
        ),
        "tier",
        "code",
    ) == [
        (1, "LAB//CRP//11"),
        (1, "LAB//CRP//12"),
        (2, "MEDICAL//asthma//H33..00"),
        (3, "MEDICAL//asthma//13"),
        (4, "MEASUREMENT//44J..00//31"),
        (4, "MEDICAL//44J..00//31"),
        (4, "MEDICAL//ES1..00//45"),
    ]


def test_timelines_keep_first_statuses_and_deduplicate_same_day_events(table, mapped):
    events_df = mapped(
        (date(2015, 1, 1), "MEDICAL//ex-smoker//2", 3.0, 9),
        (date(2016, 1, 1), "MEDICAL//ex-smoker//1", 3.0, 9),
        (date(2017, 1, 1), "MEDICAL//non-smoker//3", 3.0, None),
        (DAY, "LAB//CRP//11", None, 1),
        (DAY, "LAB//CRP//12", 5.0, None),
        (DAY, "LAB//CRP//12", 5.0, 2),
        (DAY, "LAB//CRP//13", 4.0, 1),
        (DAY, "MEDICAL//44J..00//31", None, None),
        (DAY, "MEASUREMENT//44J..00//31", 1.0, None),
    )
    timelines_df = timelines.build_timelines(
        events_df, table(SUBJECTS_SCHEMA, (1, 1, DAY, 1950)), "lung"
    )
    assert collect_sorted_rows(
        timelines_df, "time", "code", "numeric_value", "numunitid"
    ) == [
        (date(1950, 1, 1), "MEDS_BIRTH", None, None),
        (date(2015, 1, 1), "MEDICAL//ex-smoker//2", None, 9),
        (date(2017, 1, 1), "MEDICAL//non-smoker//3", None, None),
        (DAY, "LAB//CRP//12", 5.0, 2),
        (DAY, "MEASUREMENT//44J..00//31", 1.0, None),
        (DAY, "MEDICAL//44J..00//31", None, None),
        (DAY, "MEDICAL//lung_cancer//", None, None),
    ]


def test_timelines_sort_birth_first_then_undated_events(mapped):
    events_df = mapped(
        *(
            (time, code, None, None)
            for time, code in [
                (date(2021, 1, 1), "last"),
                (date(1900, 1, 1), "a"),
                (date(1900, 1, 1), "b"),
                (DAY, "MEDS_BIRTH"),
                (None, "undated"),
            ]
        )
    )
    assert [row.code for row in timelines.order_timelines(events_df).collect()] == [
        "MEDS_BIRTH",
        "undated",
        "a",
        "b",
        "last",
    ]
    positions = collect_sorted_rows(
        timelines.with_positions(events_df), "position", "code"
    )
    assert positions == [
        (1, "MEDS_BIRTH"),
        (2, "undated"),
        (3, "a"),
        (3, "b"),
        (5, "last"),
    ]


def test_index_tumour_is_earliest_at_studied_cancer_site(table):
    tumours_df = table(
        "subject_id bigint, site string, cancerdate date",
        *(
            (1, "lung", date(2005, 1, 1)),
            (1, "pancreas", None),
            (1, "pancreas", date(2009, 1, 1)),
            (1, "pancreas", DAY),
        ),
        *((2, "pancreas", None), (2, None, DAY), (2, "skin", DAY)),
    )
    for start_date, expected_date in (
        (None, date(2009, 1, 1)),
        (date(2011, 1, 1), DAY),
    ):
        index_tumours_df = join_first_per_key(
            "subject_id",
            subjects.rank_index_tumours(tumours_df, "pancreas", start_date),
        )
        assert collect_sorted_rows(index_tumours_df) == [
            (1, "pancreas", expected_date),
            (2, "skin", DAY),
        ]


def test_unknown_hospital_ethnicity_falls_back_to_observation_unless_trusted(table):
    ethnicity_df = table(
        "listed_ethnicity string, gen_ethnicity string, observed_ethnicity string",
        (None, "Unknown", "A"),
    )
    assert collect_sorted_rows(
        subjects.resolve_ethnicity(ethnicity_df), "ethnicity", "source"
    ) == [("A", "observation")]
    assert collect_sorted_rows(
        subjects.resolve_ethnicity(ethnicity_df, True), "ethnicity", "source"
    ) == [("Unknown", "hospital")]


def test_selects_first_active_icd10_target(table):
    rows = [
        (1, "c", 0, 1, 1, "A"),
        (2, "c", 1, 2, 1, "B"),
        (3, "c", 1, 1, 2, "C"),
        (4, "d", 1, 1, 1, "#NC"),
    ]
    assert collect_sorted_rows(
        select_best_icd10_target(table(schemas.INPUTS["icd10_map"], *rows))
    ) == [("c", "C", True), ("d", "#NC", False)]


def test_timeline_validation_reports_each_failed_check(table):
    birth_time = datetime(1950, 1, 1)
    event_time = datetime(2020, 1, 1)
    birth = (0, birth_time, "MEDS_BIRTH")
    lab_result = (0, event_time, "LAB//CRP//1")
    diagnosis = (0, event_time, "MEDICAL//lung_cancer//")
    # One deliberately invalid timeline per validation check.
    invalid_timelines = {
        "several_shards": [birth, (1, event_time, "LAB//CRP//1")],
        "birth_count": [lab_result],
        "same_day_repeat": [birth, lab_result, (0, event_time, "LAB//CRP//2")],
        "control_with_diagnosis": [birth, lab_result, diagnosis],
        "undated_birth": [(0, None, "MEDS_BIRTH"), lab_result],
        "event_before_birth": [birth, (0, datetime(1949, 12, 31), "LAB//CRP//1")],
        "case_without_diagnosis": [birth, lab_result],
        "empty_timeline": [birth],
    }
    rows = [
        ("train", subject_id, *event)
        for subject_id, events in enumerate(invalid_timelines.values())
        for event in events
    ]
    shards_df = table(
        "split_dir string, subject_id bigint, shard int, time timestamp_ntz, code string",
        *rows,
    )
    subjects_df = table(
        SUBJECTS_SCHEMA,
        *(
            (subject_id, int(check.startswith("case")), None, 0)
            for subject_id, check in enumerate(invalid_timelines)
        ),
    )
    failures_df = timeline_faults(
        codelists.with_code_parts(shards_df), subjects_df, "lung"
    )
    assert collect_sorted_rows(failures_df) == list(enumerate(invalid_timelines))
    assert collect_sorted_rows(count_check_failures(failures_df.limit(0))) == sorted(
        (check, 0) for check in invalid_timelines
    )
