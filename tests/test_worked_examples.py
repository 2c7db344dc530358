"""Test jobs against hand-calculated results for small synthetic patient datasets covering boundary conditions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from cohortloom.__main__ import discover_jobs
from cohortloom.settings import CANCER_TYPES
from cohortloom.sources import schemas
from tests.helpers import assert_same_rows, collect_sorted_rows, write_rows

CODELISTS = [
    *(
        (position, term, term, None, None, None, None)
        for position, term in enumerate(["a", "b", "c", "e", "CRP"])
    ),
    (5, "ex-smoker", "s1, s2", None, None, None, None),
    *(
        (10 + drug_id, f"drug{drug_id}", None, None, None, str(drug_id), None)
        for drug_id in range(1, 6)
    ),
]
SHARED_TABLES = {
    "codelists": CODELISTS,
    "medical_dictionary": [(1, "m", "44J3.00", None, None, None)],
    "cleaning_rules": [(1, "MedicalTerm", "CRP", 1, 1.0, None, 0.0, 1000.0)],
}


def patient(subject_id: int, practice_id: int | None, gender: int, yob: int) -> tuple:
    return subject_id, subject_id, practice_id, gender, yob, datetime(yob, 7, 1), None


def seen(
    subject_id: int,
    code: str,
    obs_date: str | date | None,
    value=None,
    unit=None,
    entered=None,
) -> tuple:
    return (
        subject_id,
        obs_date and f"{date.fromisoformat(str(obs_date)):%d/%m/%Y}",
        code,
        value,
        unit,
        entered,
    )


def make_crp_observation(
    subject_id: int, obs_date: str | date | None, value: float
) -> tuple:
    return seen(subject_id, "CRP", obs_date, value, 1)


def make_drug_issue(
    subject_id: int, drug_id: int, issue_date: str, duration: int | None
) -> tuple:
    return (
        subject_id,
        f"{date.fromisoformat(issue_date):%d/%m/%Y}",
        str(drug_id),
        duration,
        None,
    )


# Case 1 is matched to controls 2 and 3, and case 4 to control 5. Patient 6 is born one year too late to match.
# Observation windows end on 31 March 2015 (patients 1 and 2), 31 March 2020 (3) and 30 June 2018 (4); 5 has none.
STUDY_TABLES = {
    "patients": [
        *(
            patient(subject_id, 1, 1, yob)
            for subject_id, yob in ((1, 1950), (2, 1950), (3, 1953), (6, 1954))
        ),
        *(patient(subject_id, 2, 2, yob) for subject_id, yob in ((4, 1960), (5, 1959))),
    ],
    "cancer_registry": [
        (1, "pancreas", datetime(2015, 3, 31)),
        (4, "pancreas", datetime(2018, 6, 30, 23)),
    ],
    "predefined_cases": [
        (1, 1, "male", "31mar2015", 65.0, None, None, None, 1),
        (2, 4, "female", "30jun2018", 58.0, None, None, None, 1),
    ],
    "observations": [
        *(seen(1, "a", obs_date) for obs_date in ("2010-03-30", "2010-03-31", None)),
        *(
            seen(1, "b", obs_date)
            for obs_date in ("2013-03-31", "2013-03-31", "2015-04-01")
        ),
        seen(1, "c", "2014-12-31"),
        seen(1, "unknown", "2015-03-31"),
        seen(2, "a", "2011-01-01"),
        *(seen(2, code, "2012-01-01") for code in "bce"),
        seen(2, "unknown", "2016-03-31"),
        seen(3, "unknown", "2012-01-01"),
        seen(3, "c", "2015-03-31"),
        seen(3, "a", "2021-03-31"),
        seen(4, "a", "2016-06-29"),
        seen(4, "e", "2018-03-31"),
        seen(4, "b", "2018-06-30"),
        seen(5, "a", None),
    ],
    "drug_issues": [
        make_drug_issue(1, 1, "2014-03-31", 365),
        make_drug_issue(1, 2, "2014-03-30", 365),
        make_drug_issue(1, 3, "2015-04-01", None),
        make_drug_issue(2, 1, "2015-03-31", 0),
        *(
            make_drug_issue(6, drug_id, f"2020-01-0{drug_id}", 10)
            for drug_id in range(1, 6)
        ),
    ],
}
# Case 1 has six codes, one or two per mapping outcome (including failures). Patient 6 is outside the study cohort.
CODE_MAPPING_TABLES = STUDY_TABLES | {
    "codelists": [
        (1, "first", "x1", "R1", None, None, None),
        (2, "second", "['x1']", None, "x2, x3", None, None),
        (3, "First", None, "R1", None, None, None),
    ],
    "medical_dictionary": [
        (1, "x1", None, None, "c1", None),
        (2, "x2", "R1", "R1", "c2", None),
        (3, "x3", None, None, "c3", None),
        (4, "x4", "9abc.00", "9abc", None, None),
        (5, "x5", None, None, None, None),
    ],
    "icd10_map": [
        (1, "c1", 0, 1, 1, "A000"),
        (2, "c1", 1, 2, 1, "B000"),
        (3, "c1", 1, 1, 2, "C259"),
        (4, "c2", 1, 1, 1, "#NIS"),
        (5, "c3", 0, 1, 1, "D000"),
    ],
    "observations": [
        *(
            seen(1, f"x{code_number}", "2014-01-01")
            for code_number in (1, 1, 2, 3, 4, 5, 6)
        ),
        seen(1, "x1", "2013-12-31"),
        *(seen(6, code, "2014-12-31") for code in ("x1", "x6")),
        *(seen(6, code, None) for code in ("x1", "x7", "x7")),
    ],
}
# Case 1 has lab results 90, 89, 58 (value out of range) and 0 days before diagnosis. The lower day-0 value is kept.
LAB_TABLES = STUDY_TABLES | {
    "observations": [
        *STUDY_TABLES["observations"],
        *(
            make_crp_observation(1, obs_date, value)
            for obs_date, value in (
                ("2014-12-31", 8),
                ("2015-01-01", 3),
                ("2015-02-01", 2000),
            )
        ),
        *(
            make_crp_observation(subject_id, "2015-03-31", value)
            for subject_id, value in ((1, 9), (1, 1), (2, 5))
        ),
    ]
}
START = date(2020, 1, 1)

# Maps each job name to (input tables, SQL filter on the output, expected rows).
EXAMPLES = {
    "term_odds_ratios": (
        STUDY_TABLES,
        "true",
        [
            ("a", 2, 1, 25 / 3, None),
            ("b", 2, 1, 25 / 3, None),
            ("c", 1, 2, 0.6, None),
            ("e", 1, 1, 5 / 3, 1.5),
        ],
    ),
    # Lead times are 730 and 0 days (b), 90 (c) and 91 (e). The 731-day lead time (a) exceeds the maximum.
    "diagnosis_lead_times": (
        STUDY_TABLES,
        "true",
        [
            ("pancreas", "b", 2, 1, 365.0),
            ("pancreas", "c", 1, 1, 90.0),
            ("pancreas", "e", 1, 0, 91.0),
        ],
    ),
    # Control 2 has all four terms but no sequence, because three of the terms share a date.
    "prediagnosis_sequences": (
        STUDY_TABLES,
        "true",
        [("a", "b", "c", 1, 0), ("a", "e", "b", 1, 0)],
    ),
    "index_aligned_windows": (
        STUDY_TABLES,
        "true",
        [(1, 2, 0, 1827, 4, 4), (1, 3, 1827, 1, 1, 2), (4, 5, None, None, 0, 0)],
    ),
    "event_attrition": (
        STUDY_TABLES,
        "true",
        [
            *[
                ("raw", 1, 11, 2),
                ("dated", 1, 10, 2),
                ("windowed", 1, 8, 2),
                ("mapped", 1, 7, 2),
            ],
            *[
                ("deduplicated", 1, 6, 2),
                ("cleaned", 1, 6, 2),
                ("raw", 0, 9, 3),
                ("dated", 0, 8, 2),
            ],
            *[
                (step, 0, 5, 2)
                for step in ("windowed", "mapped", "deduplicated", "cleaned")
            ],
        ],
    ),
    # A three-month blackout moves the window end from 31 March to 31 December (includes c) and from
    # 30 June to 30 March (excludes e).
    "window_sensitivity": (
        STUDY_TABLES,
        "(lookback_years, blackout_months) IN ((1, 3), (2, 0), (10, 0))",
        [
            (1, 3, 1, 1, 1),
            (2, 0, 1, 5, 2),
            (10, 0, 1, 8, 2),
            (1, 3, 0, 0, 0),
            (2, 0, 0, 0, 0),
            (10, 0, 0, 5, 2),
        ],
    ),
    "cohort_balance": (
        STUDY_TABLES,
        "scope = 'all' AND level IN ('1', '1960', '(missing)')",
        [
            (
                "all",
                "gender",
                "1",
                1,
                2,
                0.5,
                2 / 3,
                -1 / 6 / math.sqrt((1 / 4 + 2 / 9) / 2),
            ),
            ("all", "birth_decade", "1960", 1, 0, 0.5, 0.0, math.sqrt(2)),
            ("all", "region", "(missing)", 2, 3, 1.0, 1.0, None),
        ],
    ),
    "drug_exposure_at_index": (
        STUDY_TABLES,
        "true",
        [("drug1", 0, 1, 1, 1), ("drug1", 1, 1, 1, 1), ("drug2", 1, 1, 0, 0)],
    ),
    "concurrent_drug_peaks": (
        STUDY_TABLES,
        "true",
        [(1, 2, date(2014, 3, 31), 366 + 60, 0), (6, 5, date(2020, 1, 5), 14, 6)],
    ),
    "cancer_incidence_rates": (
        {
            "patients": [
                patient(1, 1, 1, 1950),
                patient(2, 1, 1, 1951),
                patient(3, 1, 1, 1950),
            ],
            "cancer_registry": [
                (1, "pancreas", datetime(2010, 12, 31)),
                (2, "Pancreas", datetime(2010, 1, 1)),
                (3, "pancreas", datetime(2009, 12, 31)),
            ],
            "observations": [
                *(seen(1, "a", f"{year}-01-01") for year in (1999, 2009, 2012)),
                *(
                    seen(subject_id, "a", f"{year}-01-01")
                    for subject_id in (2, 3)
                    for year in (2010, 2023)
                ),
            ],
        },
        "level IN ('year_age', 'all')",
        [
            ("year_age", 2009, 50, 1, 0, 0.0),
            ("year_age", 2010, 50, 1, 0, 0.0),
            ("year_age", 2010, 60, 1, 1, 100_000.0),
            ("all", None, None, 3, 1, 100_000 / 3),
        ],
    ),
    # Ten of twenty patients have a and b, and only nine of those have c.
    "frequent_term_sets": (
        {
            "observations": [
                *(
                    seen(subject_id, code, None)
                    for subject_id in range(10)
                    for code in "aab"
                ),
                *(seen(subject_id, "c", None) for subject_id in range(1, 20)),
            ]
        },
        "true",
        [(["a", "b"], 10, 2.0)],
    ),
    # Practice 2 has no output row because it is one valid value below the minimum sample size.
    "practice_lab_shifts": (
        {
            "patients": [
                patient(1, 1, 1, 1950),
                patient(2, 2, 1, 1950),
                patient(3, None, 1, 1950),
            ],
            "observations": [
                *[make_crp_observation(1, None, 10), make_crp_observation(3, None, 500)]
                * 30,
                *(
                    make_crp_observation(2, None, value)
                    for value in [1, 3] * 14 + [2, 5000]
                ),
            ],
        },
        "true",
        [(1, "CRP", 30, 10.0, 2.0, 1.0, True)],
    ),
    "practice_data_quality": (
        {
            "patients": [patient(1, 7, 1, 2020)],
            "observations": [
                *(
                    seen(1, "a", START, entered=START + timedelta(days))
                    for days in (-1, 0, 30, 31)
                ),
                seen(1, "a", "2019-12-31", value=1.0),
                seen(1, "unknown", None, value=math.nan, entered=START),
                seen(2, None, START),
            ],
        },
        "true",
        [(7, 6, 1, 1, 1, 1, 1, 1, 3), (None, 1, 0, 0, 0, 0, 0, 1, 0)],
    ),
    # At ages 18 and 100, every value equals the age plus or minus one.
    "lab_reference_curves": (
        {
            "patients": [
                patient(1, 1, 1, 1900),
                patient(2, 1, 1, 1900),
                patient(3, 1, 2, 1900),
            ],
            "cancer_registry": [(2, None, None)],
            "observations": [
                *(
                    make_crp_observation(1, "1918-01-01", value)
                    for value in [17, 19] * 8
                ),
                *(
                    make_crp_observation(1, "2000-12-31", value)
                    for value in [99, 101] * 7
                ),
                *(
                    make_crp_observation(1, obs_date, 900)
                    for obs_date in ("1917-12-31", "2001-01-01")
                ),
                *(
                    make_crp_observation(subject_id, "1950-01-01", 900)
                    for subject_id in [2, 3] * 30
                ),
            ],
        },
        "true",
        [("CRP", 1, 30, 50.0, 80.0, math.sqrt(30 / 28))],
    ),
    "lab_change_after_drug_start": (
        {
            "drug_issues": [
                make_drug_issue(subject_id, 1, issue_date, 1)
                for subject_id in range(4)
                for issue_date in (str(START), "2020-06-01")
            ],
            "observations": [
                make_crp_observation(subject_id, START + timedelta(days), value)
                for subject_id, lab_results in enumerate(
                    [
                        [(-1, 50), (0, 2), (0, 4), (365, 7)],
                        [(-365, 5), (1, 9), (2, 50)],
                        [(-366, 50), (1, 50)],
                        [(0, 50), (366, 50)],
                    ]
                )
                for days, value in lab_results
            ],
        },
        "true",
        [("drug1", "CRP", 2, 4.0, 8.0)],
    ),
    "match_feasibility": (
        STUDY_TABLES,
        "true",
        [(1, 1, 1, 2, 3, 3), (4, 0, 1, 1, 1, 1)],
    ),
    "cohort_attrition": (
        STUDY_TABLES | {"subject_log": [(6,), (99,)]},
        "true",
        [
            *(
                ("patients", 6),
                ("available", 5),
                ("cases", 2),
                ("pool", 3),
                ("matched_cases", 2),
            ),
            *(
                ("fully_matched_cases", 0),
                ("controls", 3),
                ("cohort", 5),
                ("logged", 7),
            ),
        ],
    ),
    "case_source_reconciliation": (
        {
            "cancer_registry": [
                *STUDY_TABLES["cancer_registry"],
                *(
                    (1, "pancreas", datetime(2015, 3, 1)),
                    (1, "liver", None),
                    (2, "Pancreas", None),
                ),
                (3, "pancreas", None),
            ],
            "predefined_cases": [
                *STUDY_TABLES["predefined_cases"],
                *(
                    (
                        subject_id + 5,
                        subject_id,
                        None,
                        "01JAN2020",
                        None,
                        None,
                        None,
                        None,
                        1,
                    )
                    for subject_id in (2, 3, 4)
                ),
            ],
        },
        "true",
        [
            (1, "liver", None, None, None, "registry_only"),
            (1, "pancreas", date(2015, 3, 31), date(2015, 3, 1), 30, "date_differs"),
            (2, "pancreas", START, None, None, "list_only"),
            (3, "pancreas", START, None, None, "undated"),
            (4, "pancreas", date(2018, 6, 30), date(2018, 6, 30), 0, "agree"),
        ],
    ),
    # Patient 1 is eligible for two studies, and control 3 would also match case 7. The lung cancer
    # diagnosis is one day before the earliest eligible date.
    "successive_studies": (
        {
            "patients": [
                *STUDY_TABLES["patients"],
                patient(7, 1, 1, 1956),
                patient(8, 1, 1, 1956),
            ],
            "cancer_registry": [
                *STUDY_TABLES["cancer_registry"],
                *((subject_id, "liver", datetime(2011, 1, 1)) for subject_id in (1, 7)),
                (8, "lung", datetime(2010, 12, 31, 23)),
            ],
        },
        "true",
        [
            *(
                (subject_id, "pancreas", int(subject_id in (1, 4)))
                for subject_id in range(1, 6)
            ),
            (6, "liver", 0),
            (7, "liver", 1),
        ],
    ),
    "label_events": (
        STUDY_TABLES
        | {
            "lookups": [
                *(
                    (1, "term_label", "a", "General"),
                    (2, "lab_label", "a", "Lab"),
                    (3, "lab_label", "b", "  "),
                ),
                *(
                    (4, "term_label", "b", " Padded "),
                    (5, "term_label", "b", "Later"),
                    (6, "term_label", "E", "No"),
                ),
            ]
        },
        "subject_id = 4",
        [
            (4, datetime(1960, 1, 1), "MEDS_BIRTH", None, "MEDS_BIRTH", "term"),
            (4, datetime(2016, 6, 29), "MEDICAL//a//a", None, "Lab", "lab_label"),
            (4, datetime(2018, 3, 31), "MEDICAL//e//e", None, "e", "term"),
            (4, datetime(2018, 6, 30), "MEDICAL//b//b", None, " Padded ", "term_label"),
            (
                4,
                datetime(2018, 6, 30),
                "MEDICAL//pancreas_cancer//",
                None,
                "pancreas_cancer",
                "term",
            ),
        ],
    ),
    "distinct_raw_codes": (
        STUDY_TABLES,
        "true",
        [("a", 7), ("b", 5), ("c", 3), ("e", 2), ("unknown", 3)],
    ),
    "mapping_coverage": (
        CODE_MAPPING_TABLES,
        "true",
        [
            *(
                (bucket, 1, 1 / 6)
                for bucket in (
                    "medcodes",
                    "readcodelist",
                    "medcodes2",
                    "read_code_only",
                )
            ),
            ("unmapped", 2, 1 / 3),
        ],
    ),
    "icd10_crosswalk_funnel": (
        CODE_MAPPING_TABLES,
        "true",
        [
            ("checked", 6, 8),
            ("with_concept", 3, 5),
            ("with_map_row", 2, 4),
            ("meaningful", 1, 3),
        ],
    ),
    "icd10_category_counts": (
        CODE_MAPPING_TABLES,
        "true",
        [("C25", 2013, 1, 1, 1), ("C25", 2014, 3, 2, 1)],
    ),
    "unmapped_code_ranking": (
        CODE_MAPPING_TABLES,
        "true",
        [
            *(("excluded_prefix", 1, "x4", 1, 1), ("no_read_code", 1, "x5", 1, 1)),
            *(
                ("not_in_dictionary", 1, "x6", 2, 2),
                ("not_in_dictionary", 2, "x7", 2, 1),
            ),
        ],
    ),
    "codelist_conflicts": (
        CODE_MAPPING_TABLES,
        "true",
        [
            ("x1", ["first", "second"], "first", 5),
            ("x2", ["First", "first", "second"], "first", 1),
        ],
    ),
    # The two units tie on frequency, so the lower unit ID becomes the target unit.
    "review_lab_units": (
        {
            "observations": [
                seen(1, "CRP", None, value, unit)
                for unit, values in ((1, (10, 20, 2000)), (2, (1, 3, 4)), (None, (0,)))
                for value in values
            ]
        },
        "true",
        [
            ("CRP", None, 1, 0, 0, 1, 0.0, 1, None),
            ("CRP", 1, 3, 2, 1, 0, 20.0, 1, 1.0),
            ("CRP", 2, 3, 0, 0, 3, 3.0, 1, 20 / 3),
        ],
    ),
    "lab_trends_before_index": (
        LAB_TABLES,
        "true",
        [
            ("CRP", 0, 0, 1, 1, 5.0, 5.0),
            ("CRP", 1, 0, 2, 1, 2.0, 2.0),
            ("CRP", 1, 1, 1, 1, 8.0, 8.0),
        ],
    ),
    # The values 8, 3 and 1 are recorded on days 0, 1 and 90.
    "subject_lab_summary": (
        LAB_TABLES,
        "true",
        [
            (
                1,
                "CRP",
                3,
                8.0,
                1.0,
                date(2015, 3, 31),
                4.0,
                (93 - 91 * 4) / (8101 - 91**2 / 3) * 365.25,
            ),
            (2, "CRP", 1, 5.0, 5.0, date(2015, 3, 31), 5.0, None),
        ],
    ),
    # Gaps of 10, 10, 10, 10 and 160 days give a 91-day threshold, so the last drug issue starts a new 60-day episode.
    "episode_events": (
        {
            "drug_issues": [
                *(
                    make_drug_issue(1, 1, str(START + timedelta(days)), 28)
                    for days in range(0, 50, 10)
                ),
                make_drug_issue(1, 1, str(START + timedelta(200)), None),
            ]
        },
        "true",
        [
            (1, START + timedelta(days), f"{boundary}_PRESCRIPTION//drug1")
            for boundary, days in (
                ("START", 0),
                ("END", 68),
                ("START", 200),
                ("END", 260),
            )
        ],
    ),
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table_name, schema in schemas.INPUTS.items():
        rows = (SHARED_TABLES | tables).get(table_name, [])
        if table_name == "predefined_cases":
            schema += "".join(f", {cancer_type} int" for cancer_type in CANCER_TYPES)
            rows = [row + (0,) * (len(CANCER_TYPES) - 1) for row in rows]
        write_rows(data_dir / f"{table_name}.parquet", schema, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_all):
    base_dir = tmp_path_factory.mktemp("examples")
    jobs = discover_jobs()

    def run_job(name):
        tables, row_filter, _ = EXAMPLES[name]
        return collect_sorted_rows(
            jobs[name](spark, write_tables(base_dir / name, tables)).filter(row_filter)
        )

    return start_all(run_job)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])


def test_trace_assigns_first_matching_outcome_to_each_record(spark, tmp_path):
    record_outcomes = [
        (seen(1, "a", None), "undated"),
        (seen(1, "unknown", "2015-04-01"), "outside_window"),
        (seen(1, "unknown", "2015-03-31"), "unmapped"),
        (seen(1, "s1", "2011-01-01", 5.0), "kept"),
        (seen(1, "s1", "2011-01-01", 6.0), "lifestyle_repeat"),
        (seen(1, "s2", "2012-01-01"), "lifestyle_repeat"),
        (seen(1, "CRP", "2012-01-01"), "same_day_repeat"),
        (make_crp_observation(1, "2012-01-01", 3), "kept"),
        (make_crp_observation(1, "2012-01-01", 3), "same_day_repeat"),
        (seen(1, "m", "2012-01-01", -1.0), "outlier"),
        (seen(1, "m", "2012-01-02", 2.0), "kept"),
        (seen(5, "a", None), "no_window"),
        (seen(6, "a", None), "not_in_study"),
    ]
    data_dir = write_tables(
        tmp_path,
        STUDY_TABLES | {"observations": [record for record, _ in record_outcomes]},
    )
    trace_df = discover_jobs()["trace_patient_records"](
        spark, data_dir, subject_ids=[1, 1, 4, 5, 6, 99]
    )
    expected = [
        (record[0], f"medcodeid//{record[2]}", record[3], outcome)
        for record, outcome in record_outcomes
    ]
    no_observation_rows = [
        (subject_id, None, None, "no_observations") for subject_id in (4, 99)
    ]
    assert_same_rows(
        collect_sorted_rows(trace_df, "subject_id", "raw_code", "raw_value", "fate"),
        expected + no_observation_rows,
    )
    assert collect_sorted_rows(
        trace_df.filter("code IS NOT NULL"), "code", "numeric_value"
    ) == [
        ("LAB//CRP//CRP", 3.0),
        ("MEASUREMENT//44J..00//m", 2.0),
        ("MEDICAL//ex-smoker//s1", None),
    ]
    assert collect_sorted_rows(trace_df.filter("subject_id > 1"), "window_end") == [
        (None,)
    ] * 3 + [(date(2018, 6, 30),)]
