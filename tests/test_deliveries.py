"""Tests for source file ingestion. The corrupt and malformed files are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from cohortloom.jobs import codes, deliveries, sql
from cohortloom.sources import observation_files
from tests import brute_force
from tests.awkward import BOM
from tests.helpers import (
    assert_same_rows,
    sort_rows,
    open_database,
    read_csv_report,
    collect_sorted_rows,
    to_stata_bytes,
)

FILES_SCHEMA = "file_name string, text_content string"


def fetch_source_files(
    database, kind: str, content_column: str = "text_content"
) -> list[tuple]:
    return database.sql(
        f"SELECT file_name, {content_column} FROM source_files WHERE kind = '{kind}'"
    ).fetchall()


@pytest.fixture
def inbox(database, tmp_path):
    """Return a function that writes the source text files of a given kind to a directory."""

    def write_source_files(kind: str) -> Path:
        (tmp_path / kind).mkdir()
        for name, text in fetch_source_files(database, kind):
            (tmp_path / kind / name).write_bytes((text or "").encode())
        return tmp_path / kind

    return write_source_files


def test_invalid_lines_and_files_are_flagged_with_a_reason(table):
    files_df = table(
        FILES_SCHEMA,
        (
            "a",
            "value\te_patid\tnumunitid\n1.5\t7\t\n\n1\t7\n1\tx\t2\n1\t7\t-2\n1,5\t7\t2",
        ),
        ("b", "e_pracid\tvalue\n7\t1\n"),
        ("c", None),
    )
    assert collect_sorted_rows(
        observation_files.parse_files(files_df),
        "file_name",
        "line_no",
        "outcome",
        "reason",
    ) == [
        ("a", 1, "loaded", None),
        ("a", 2, "accepted", None),
        ("a", 4, "rejected", "field_count"),
        ("a", 5, "rejected", "bad_id"),
        ("a", 6, "rejected", "bad_unit"),
        ("a", 7, "rejected", "bad_value"),
        ("b", 1, "skipped", "no_id_column"),
        ("c", 1, "skipped", "no_header"),
    ]


def test_directory_read_in_splits_matches_table_ingestion(
    spark, data_dir, database, configured, inbox, tmp_path
):
    input_dir = inbox("observation")
    with configured(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "0",
        }
    ):
        ingested_df = deliveries.ingest_observation_files(
            spark, data_dir, str(tmp_path), str(input_dir)
        )
    assert collect_sorted_rows(ingested_df) == sort_rows(
        database.sql(sql.statement("ingest_observation_files")).fetchall()
    )
    headers_df = spark.read.parquet(str(tmp_path / "observation_lines/v000001")).where(
        "line_no = 1"
    )
    assert collect_sorted_rows(headers_df, "file_name") == sorted(
        (path.name,) for path in input_dir.iterdir()
    )


def test_extraction_from_directory_stores_only_cohort_members(
    spark, data_dir, database, inbox, tmp_path, executed_plans
):
    events_df = deliveries.extract_events_from_files(
        spark, data_dir, str(tmp_path), folder=str(inbox("observation"))
    )
    assert_same_rows(
        collect_sorted_rows(events_df),
        database.sql(sql.statement("extract_events_from_files")).fetchall(),
    )
    member_ids = {
        int(row["subject_id"])
        for row in read_csv_report(tmp_path / "pancreas_study/subjects/v000001")
    }
    accepted_df = spark.read.parquet(
        str(tmp_path / "pancreas_study/observation_lines/v000001/outcome=accepted")
    )
    assert {
        subject_id for (subject_id,) in collect_sorted_rows(accepted_df, "subject_id")
    } <= member_ids
    text_scan_plans = "".join(plan for plan in executed_plans() if "Scan text" in plan)
    assert set(
        re.findall(r"Arguments: file:\S*/([a-z_]+)[-/]\w+,", text_scan_plans)
    ) == {"splits", "observation_lines"}


def test_audit_counts_fields_in_every_file(spark, data_dir, database, inbox):
    def parse_tsv_records(text):
        return [
            line.split("\t")
            for line in re.split("\r?\n", (text or "").removeprefix(BOM))
            if line
        ]

    expected = []
    for kind in ("observation", "rules", "codelist"):
        for name, text in fetch_source_files(database, kind):
            records = (
                parse_tsv_records(text)
                if kind == "observation"
                else brute_force.parse_csv_records(text)
            )
            num_columns, *field_counts = map(len, records or [[]])
            expected.append(
                (
                    name,
                    kind,
                    num_columns,
                    len(field_counts),
                    sum(n < num_columns for n in field_counts),
                    sum(n > num_columns for n in field_counts),
                )
            )
    assert collect_sorted_rows(
        deliveries.audit_delimited_files(spark, data_dir)
    ) == sorted(expected)
    for kind in ("observation", "rules"):
        audit_df = deliveries.audit_delimited_files(
            spark, data_dir, str(inbox(kind)), kind
        )
        assert collect_sorted_rows(audit_df) == sorted(
            row for row in expected if row[1] == kind
        )


def test_codelist_revision_impact_matches_remapped_terms(spark, data_dir, database):
    code_columns = ["medcodes", "readcodelist", "medcodes2"]
    records = brute_force.parse_csv_files(
        fetch_source_files(database, "codelist"), ["medicalterm", *code_columns]
    )
    latest_by_term = {
        row[2]: dict(zip(code_columns, row[3:]))
        for row in records
        if row[2] is not None
    }
    original_codelists = database.table("codelists").to_arrow_table()
    revised_rows = [
        row | latest_by_term.get(row["medicalterm"], {})
        for row in original_codelists.to_pylist()
    ]
    new_terms = sorted(
        latest_by_term.keys() - {row["medicalterm"] for row in revised_rows}
    )
    revised_rows += [
        {"row_no": 10**12 + i, "medicalterm": term, **latest_by_term[term]}
        for i, term in enumerate(new_terms)
    ]

    revised_database = open_database(data_dir)
    revised_database.from_arrow(
        pa.Table.from_pylist(revised_rows, original_codelists.schema)
    ).create_view("codelists")
    query = sql.with_dependencies(
        "SELECT e_patid, medcodeid, term FROM coded_observations"
    )
    revised_term_by_code = {
        code: term for _, code, term in revised_database.sql(query).fetchall()
    }
    patients_by_term_change = defaultdict(list)
    for patient_id, code, term in database.sql(query).fetchall():
        if term != revised_term_by_code[code]:
            patients_by_term_change[term, revised_term_by_code[code]].append(patient_id)
    expected = [
        (*terms, len(patient_ids), len(set(patient_ids)))
        for terms, patient_ids in patients_by_term_change.items()
    ]
    assert collect_sorted_rows(
        codes.codelist_revision_impact(spark, data_dir)
    ) == sort_rows(expected)


def test_stata_files_round_trip_and_invalid_files_yield_no_records(
    spark, data_dir, tmp_path
):
    valid_bytes = to_stata_bytes(
        cancerdate=pd.array([0, None, -1], "Int32"),
        grade=[1, 2, 3],
        site=["lung ", "", "skin"],
        epatid=[2.0**53, 1.0, None],
    )
    labelled_bytes = to_stata_bytes(
        epatid=[5], site=pd.Categorical(["liver"]), cancerdate=[366]
    )
    files = {
        "whole": valid_bytes,
        "labelled": labelled_bytes,
        "cut": valid_bytes[:-1],
        "junk": b"junk" * 99,
        "partial": to_stata_bytes(epatid=[1]),
    }
    (input_dir := tmp_path / "files").mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content)

    assert collect_sorted_rows(
        deliveries.ingest_stata_registry(spark, data_dir, str(tmp_path), str(input_dir))
    ) == [
        ("labelled", 1, 5, "liver", date(1961, 1, 1)),
        ("whole", 1, 2**53, "lung ", date(1960, 1, 1)),
        ("whole", 2, 1, None, None),
        ("whole", 3, None, "skin", date(1959, 12, 31)),
    ]
    unreadable_df = spark.read.parquet(
        str(tmp_path / "registry_records/v000001/outcome=unreadable")
    )
    assert collect_sorted_rows(unreadable_df, "file_name") == [
        ("cut",),
        ("junk",),
        ("partial",),
    ]


def test_ingests_stata_files_from_source_table(spark, data_dir, database):
    expected = []
    for name, content in fetch_source_files(database, "registry", "binary_content"):
        for record_no, record in enumerate(brute_force.parse_stata_records(content), 1):
            days_since_epoch = record["cancerdate"]
            cancer_date = (
                None
                if days_since_epoch is None
                else date(1960, 1, 1) + timedelta(days_since_epoch)
            )
            expected.append(
                (name, record_no, record["epatid"], record["site"], cancer_date)
            )
    assert (
        collect_sorted_rows(deliveries.ingest_stata_registry(spark, data_dir))
        == sort_rows(expected)
        != []
    )
