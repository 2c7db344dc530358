"""Tests for the shuffle, sort and scan costs of building and querying patient charts."""

from __future__ import annotations

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from cohortloom.operators.extraction import standardize_observations
from cohortloom.operators.joins import BROADCAST_LIMIT_SETTING
from cohortloom.plans.charts import PatientCharts, build_chart_entries
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign
from cohortloom.sources import schemas
from tests.helpers import get_query_plan, collect_sorted_rows, write_rows

# Synthetic records in which a medical code, a product code and a cancer site all share the value 11.
RECORDS = {
    "observations": {
        "e_patid": 1,
        "obsdate": "3/2/2020",
        "medcodeid": "11",
        "value": 1.5,
        "numunitid": 4,
    },
    "drug_issues": {
        "e_patid": 1,
        "issuedate": "04/02/2020",
        "prodcodeid": "11",
        "duration": -3,
    },
    "cancer_registry": {
        "epatid": 1,
        "site": "11",
        "cancerdate": datetime(2020, 2, 5, 9),
    },
    "medical_dictionary": {"row_no": 1, "medcodeid": "11", "term": "a test"},
    "codelists": {"row_no": 1, "medicalterm": "a drug", "prodcodes": "['11']"},
    "lookups": {"row_no": 1, "list_name": "unit", "code": "4", "label": "mg"},
}


@pytest.fixture
def population(spark, tmp_path) -> Population:
    for name, record in RECORDS.items():
        schema = schemas.INPUTS[name]
        write_rows(
            tmp_path / f"{name}.parquet",
            schema,
            [tuple(map(record.get, schemas.column_types(schema)))],
        )
    return Population(spark, str(tmp_path))


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_shuffle_precedes_joins_when_lookup_tables_are_broadcast(
    spark, population, configured, tmp_path, limit
):
    with configured({BROADCAST_LIMIT_SETTING: str(limit)}):
        post_shuffle_plan, shuffle, pre_shuffle_plan = get_query_plan(
            build_chart_entries(population)
        ).partition("Exchange rangepartitioning")
        stored_rows = collect_sorted_rows(
            PatientCharts(spark, str(tmp_path / "charts")).build(population)
        )
    assert (
        shuffle
        and "hashpartitioning" not in post_shuffle_plan
        and ("Join" in pre_shuffle_plan) == (limit == 0)
    )
    assert stored_rows == [
        (1, "cancer_registry", date(2020, 2, 5), "11", None, None, None, None, None),
        (1, "drug_issues", date(2020, 2, 4), "11", "a drug", None, None, None, -3),
        (1, "observations", date(2020, 2, 3), "11", "a test", 1.5, 4, "mg", None),
    ]


def test_trajectories_scan_the_charts_once(
    spark, population, table, executed_plans, tmp_path
):
    charts = PatientCharts(spark, str(tmp_path / "charts"))
    charts.build(population)
    subjects_df = table("subject_id bigint, is_case int, cancerdate date", (1, 0, None))
    assert (
        collect_sorted_rows(
            charts.trajectories(subjects_df, subjects_df, StudyDesign())
        )[0][0]
        == 1
    )
    assert sum("EqualTo(source,observations)" in plan for plan in executed_plans()) == 1


def test_charts_are_sorted_once_by_patient_before_joining_descriptions(
    spark, population, executed_plans, tmp_path
):
    records = [(i * 37 % 101, "03/02/2020", "11", None, 4, None) for i in range(500)]
    write_rows(
        tmp_path / "observations.parquet", schemas.INPUTS["observations"], records
    )
    assert (
        PatientCharts(spark, str(tmp_path / "charts")).build(population).count() == 502
    )

    (plan,) = (plan for plan in executed_plans() if "rangepartitioning" in plan)
    sort_nodes = [
        node for node in plan.split("\n\n") if re.match(r"\s*\(\d+\) Sort\b", node)
    ]
    assert sort_nodes and all(
        node.count(" ASC ") == 1 and "description" not in node for node in sort_nodes
    )
    ids_per_file = [
        pq.read_table(path)["subject_id"].to_pylist()
        for path in sorted(tmp_path.glob("charts/v*/*.parquet"))
    ]
    assert sum(ids_per_file, []) == sorted([1, 1, *(record[0] for record in records)])


def test_chart_dates_match_observation_date_parser(population, tmp_path):
    years = ("0000", "0999", "1899", "1900", "2000", "2023", "2099", "2100")
    date_strings = [
        f"{day:02d}/{month:02d}/{year}"
        for day in range(33)
        for month in range(14)
        for year in years
    ]
    date_strings += ["1/2/2020", "2020-02-01", " 01/02/2020", "01/02/2020 ", "", None]
    records = [
        (subject_id, text, None, None, None, None)
        for subject_id, text in enumerate(date_strings)
    ]
    write_rows(
        tmp_path / "observations.parquet", schemas.INPUTS["observations"], records
    )
    chart_entries_df = build_chart_entries(population).filter("source = 'observations'")
    parsed_df = standardize_observations(population.tables["observations"])
    assert collect_sorted_rows(
        chart_entries_df, "subject_id", "time"
    ) == collect_sorted_rows(parsed_df, "subject_id", "time")


def test_unit_lookup_matches_only_canonical_integer_strings(population, tmp_path):
    codes = ["04", " 4", "+4", "4.0", "four", None, "4", "4"]
    unit_rows = [
        (row_no, "unit", code, f"unit {row_no}") for row_no, code in enumerate(codes)
    ]
    write_rows(tmp_path / "lookups.parquet", schemas.INPUTS["lookups"], unit_rows)
    assert collect_sorted_rows(build_chart_entries(population), "unit_name") == [
        (None,),
        (None,),
        ("unit 6",),
    ]
