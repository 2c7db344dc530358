"""Jobs that validate and ingest source files.

Files are read from the `source_files` table, or from `folder` for jobs that accept one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import quality
from cohortloom.functions.codes import raw_code
from cohortloom.functions.sql import quote
from cohortloom.jobs._setup import (
    DEFAULT_DESIGN,
    get_source_files,
    open_stored_study,
    resolve_output_folder,
)
from cohortloom.operators import curation
from cohortloom.operators.extraction import filter_by_subjects_or_condition
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign
from cohortloom.sources import lines, observation_files, schemas, sheets, stata
from cohortloom.sources.outputs import ParquetTable, write_load_results, write_report
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import InputTables


def audit_delimited_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    kind: str = "observation",
) -> DataFrame:
    """Audit the field counts of all records in each delimited source file, as a check before ingestion.

    Files in `folder` are parsed as TSV if `kind` is `observation`, and as CSV otherwise.
    """
    tables = Population(spark, data_dir).tables
    if not folder:
        tsv_counts = quality.count_tsv_fields(
            partial(
                lines.split_lines,
                get_source_files(tables, "observation"),
                keep=["kind"],
            )
        )
        return quality.audit_field_counts(
            tsv_counts.union(
                quality.count_csv_fields(get_source_files(tables, "rules", "codelist"))
            )
        )
    kind_expr = f"{quote(kind)} AS kind"
    if kind == "observation":
        return quality.audit_field_counts(
            quality.count_tsv_fields(
                partial(lines.read_lines, spark, folder, constants=[kind_expr])
            )
        )
    return quality.audit_field_counts(
        quality.count_csv_fields(
            sheets.read_sheets(spark, folder).selectExpr("*", kind_expr)
        )
    )


def practice_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each practice's observations on invalid dates, duplicates, late entry, missing units and unmapped codes."""
    population = Population(spark, data_dir)
    return quality.practice_data_quality(
        population.tables["observations"], population.patients, population.code_map
    )


def ingest_observation_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest observation files into one typed table, and write rejected lines and skipped files alongside it.

    Files without patient IDs fall back to practice or consultation IDs; `id_source` records which was used.
    """
    parsed = _parse_observations(
        Population(spark, data_dir).tables, folder, observation_files.ALL_ID_COLUMNS
    )
    return _write_parsed_lines(
        parsed, f"{resolve_output_folder(spark, output_dir)}/observation_lines"
    )


def extract_events_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: StudyDesign = DEFAULT_DESIGN,
    folder: str | None = None,
) -> DataFrame:
    """Extract and write a study's in-window events directly from observation files.

    Only patient ID columns are trusted. Lines for patients outside the study are written only if rejected.
    """
    study = open_stored_study(spark, data_dir, output_dir, design)
    study.require(study.subjects)
    subjects = study.subjects.read()
    parsed = _parse_observations(
        study.tables, folder, observation_files.PATIENT_ID_COLUMNS
    )
    filtered_lines = filter_by_subjects_or_condition(
        parsed.withColumnRenamed("source_id", "subject_id"),
        subjects,
        "outcome != 'accepted'",
    )
    events = _write_parsed_lines(
        filtered_lines, study.path("observation_lines")
    ).selectExpr(
        "subject_id",
        "time",
        f"{raw_code('medcodeid')} AS code",
        "value AS numeric_value",
        "numunitid",
    )
    extracted = study.plan.extract(subjects, events).withColumnRenamed(
        "subject_id", "e_patid"
    )
    return ParquetTable(
        spark, study.path("events_from_files"), schemas.EXTRACTED_EVENTS
    ).write(extracted)


def ingest_stata_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the registry's Stata files into one typed table, and write a list of unreadable files alongside it."""
    tables = Population(spark, data_dir).tables
    files = (
        stata.read_stata_folder(spark, folder)
        if folder
        else get_source_files(tables, "registry")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/registry_records"
    return write_load_results(stata.ingest_stata(files), path, problems=["unreadable"])


def load_rule_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the curators' rule sheets into one typed table, quarantining records with the wrong field count."""
    files = (
        sheets.read_sheets(spark, folder)
        if folder
        else get_source_files(Population(spark, data_dir).tables, "rules")
    )
    write_report(
        sheets.ragged_records(files),
        f"{resolve_output_folder(spark, output_dir)}/ragged_rule_records",
    )
    return sheets.load_sheets(files, sheets.RULE_SHEET)


def upsert_cleaning_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert rule sheets into the cleaning rules used by studies in `output_dir`, and report the discarded rows.

    Upserts are cumulative, and the result has one rule per test and unit.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    tables = Population(spark, data_dir, output_dir).tables
    existing_rules = tables.or_empty("cleaning_rules")
    revisions = materialize(
        load_rule_sheets(spark, data_dir, output_dir, folder), "revisions"
    )
    write_report(
        curation.rules_left_out(existing_rules, revisions),
        f"{output_dir}/rules_left_out",
    )
    merged_rules = materialize(
        curation.upsert_rules(existing_rules, revisions), "rules"
    )
    # Keys are unique, so row order does not matter. Hashing the key keeps `row_no` deterministic.
    tables.revise(
        "cleaning_rules",
        merged_rules.selectExpr(
            "xxhash64(identifiertype, identifier, unitid) AS row_no", "*"
        ),
    )
    return merged_rules


def _parse_observations(
    tables: InputTables, folder: str | None, id_columns: Sequence[str]
) -> DataFrame:
    if folder:
        return observation_files.parse_folder(tables.spark, folder, id_columns)
    return observation_files.parse_files(
        get_source_files(tables, "observation"), id_columns
    )


def _write_parsed_lines(parsed: DataFrame, path: str) -> DataFrame:
    return write_load_results(parsed, path, problems=["rejected", "skipped"]).drop(
        "line"
    )
