"""Tests for sketches, synonym groups and models against exact results and held-out data."""

from __future__ import annotations

import bisect
import inspect
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from cohortloom.__main__ import discover_jobs
from cohortloom.analysis.sketches import estimate_patients
from cohortloom.jobs import sql
from cohortloom.operators.codelists import with_code_parts
from tests import brute_force
from tests.helpers import collect_sorted_rows

TIMELINES_SCHEMA = "subject_id bigint, time date, code string, numeric_value double"
SUBJECTS_SCHEMA = "subject_id bigint, split string, is_case int, gender int"


def parametrize_job(name: str):
    """Select the job whose output the `result` fixture returns."""
    return pytest.mark.parametrize("name", [name])


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("estimates")


@pytest.fixture(scope="module")
def results(spark, data_dir, sample_dir, output_dir, start_all):
    jobs = discover_jobs()

    def run_job(name):
        # Only the largest sample has enough held-out cases to evaluate a risk model.
        input_dir = str(sample_dir / "sf0.1") if name.endswith("_model") else data_dir
        accepts_output_dir = "output_dir" in inspect.signature(jobs[name]).parameters
        return jobs[name](
            spark,
            input_dir,
            **({"output_dir": str(output_dir / name)} if accepts_output_dir else {}),
        ).toArrow()

    return start_all(run_job)


@pytest.fixture
def result(results, name):
    return results[name].result()


@pytest.fixture
def ask(database):
    return lambda query: database.sql(sql.with_dependencies(query)).fetchall()


def compute_auc(scores: list[tuple[int, float]]) -> float:
    positive_scores, negative_scores = (
        np.array([score for label, score in scores if label == target_label])
        for target_label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@parametrize_job("approx_measurement_deciles")
def test_approx_deciles_are_observed_values_within_rank_tolerance(result, ask):
    exact_rows = ask(
        """SELECT replace(term, '/', ''), numunitid, list_sort(list(numeric_value)) FROM map_observation_codes
        WHERE numeric_value IS NOT NULL AND numunitid IS NOT NULL GROUP BY ALL"""
    )
    values_by_group = {row[:2]: row[2] for row in exact_rows}
    actual = collect_sorted_rows(result)
    assert len(actual) == 9 * len(values_by_group)
    for identifier, unit, decile, n, estimate in actual:
        sorted_values = values_by_group[identifier, unit]
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        assert n == len(sorted_values) and min_rank <= max_rank
        assert min_rank - 0.002 * n - 1 <= n * decile / 10 <= max_rank + 0.002 * n + 1


@parametrize_job("approx_patients_per_term")
def test_stored_sketches_estimate_distinct_patients_for_any_year_range(
    spark, result, ask, output_dir
):
    counts_sql = "count(*), count(DISTINCT subject_id) FROM map_observation_codes"
    actual = collect_sorted_rows(result)
    exact_rows = sorted(
        ask(f"""SELECT term, coalesce(year(time)::VARCHAR, 'all'), {counts_sql}
        WHERE time IS NOT NULL GROUP BY term, ROLLUP (year(time))""")
    )
    sketches_df = spark.read.parquet(
        str(output_dir / "approx_patients_per_term/patient_sketches/v000001")
    )
    actual += collect_sorted_rows(estimate_patients(sketches_df, 2010, 2014))
    exact_rows += sorted(
        ask(
            f"SELECT term, {counts_sql} WHERE year(time) BETWEEN 2010 AND 2014 GROUP BY term"
        )
    )
    for (*group, estimate), (*expected_group, exact_count) in zip(
        actual, exact_rows, strict=True
    ):
        assert group == expected_group and abs(estimate - exact_count) <= max(
            2, 0.03 * exact_count
        )


@parametrize_job("approx_frequent_codes")
def test_finds_all_frequent_codes(result, ask):
    exact_counts = dict(
        ask(
            "SELECT medcodeid, count(*) FROM observations WHERE medcodeid IS NOT NULL GROUP BY 1"
        )
    )
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(result)
    assert {row[0] for row in actual} >= {
        code for code, count in exact_counts.items() if count > 0.002 * total
    }
    for code, estimate, total_rows in actual:
        assert (
            total_rows == total
            and abs(estimate - exact_counts[code])
            <= 0.001 * total
            <= exact_counts[code]
        )


@parametrize_job("code_synonym_groups")
def test_synonym_groups_match_connected_components(result, ask):
    rows = ask(
        "SELECT medcodeid, cleansedreadcode, snomedctconceptid FROM medical_dictionary WHERE medcodeid IS NOT NULL"
    )
    edges = [
        ((0, row[0]), (code_system, key))
        for row in rows
        for code_system, key in enumerate(row)
        if key or code_system == 0
    ]
    codes_by_root = defaultdict(list)
    for (code_system, code), (_, root) in brute_force.find_component_roots(
        edges
    ).items():
        if code_system == 0:
            codes_by_root[root].append(code)
    codelist_codes = {
        code for (code,) in ask("SELECT code FROM expand_codelists WHERE tier != 2")
    }
    observation_counts = Counter(
        dict(ask("SELECT medcodeid, count(*) FROM observations GROUP BY 1"))
    )
    totals = {
        root: (
            len(group),
            len(codelist_codes & set(group)),
            sum(observation_counts[code] for code in group),
        )
        for root, group in codes_by_root.items()
    }
    expected = [
        (code, root, *totals[root])
        for root, group in codes_by_root.items()
        for code in group
    ]
    assert collect_sorted_rows(result) == sorted(expected)


def build_term_order_cohort() -> tuple[list[tuple], list[tuple]]:
    """Build a synthetic cohort in which cases and controls have the same two terms, but in opposite order."""
    rng, events, subjects = random.Random(7), [], []
    for subject_id in range(300):
        is_case, start_date = subject_id % 2, date(2020, 1, 1) + timedelta(
            rng.randrange(500)
        )
        subjects.append(
            (subject_id, "test" if subject_id < 60 else "train", is_case, None)
        )
        codes = ["MEDICAL//a//1", "MEDICAL//b//2"][:: 1 if is_case else -1] + [
            "MEDICAL//lung_cancer//"
        ] * is_case
        events += [
            (subject_id, start_date + timedelta(10 * i), code, None)
            for i, code in enumerate(codes)
        ]
    return events, subjects
