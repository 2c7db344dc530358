"""Record-level lineage: whether a study kept or dropped each observation of selected patients, and why."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortloom.functions.codes import is_lifestyle
from cohortloom.operators import timelines
from cohortloom.operators.codelists import map_codes
from cohortloom.operators.extraction import IN_WINDOW
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import union_all
from cohortloom.sources.scratch import materialize


def trace_records(
    requested_patients: DataFrame,
    events: DataFrame,
    windows: DataFrame,
    diagnoses: DataFrame,
    code_map: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Label each raw event of `requested_patients` with a `fate`: its drop reason, or `kept`.

    Kept events carry the `code` and `numeric_value` produced by `clean_fn`. A patient without events gets
    one placeholder row. `windows` and `diagnoses` cover the requested patients who are in the study.
    Diagnoses are deduplicated together with recorded events of the same day and term. Ties are broken by
    the smallest raw code and value.
    """
    patients = materialize(
        requested_patients.join(windows, "subject_id", "left"), "patients"
    )
    raw_events = join_lookup(
        events.selectExpr("*", "code AS raw_code", "numeric_value AS raw_value"),
        patients,
        "subject_id",
    )
    drop_reason_expr = f"""CASE WHEN is_case IS NULL THEN 'not_in_study' WHEN window_end IS NULL THEN 'no_window'
        WHEN time IS NULL THEN 'undated' WHEN NOT {IN_WINDOW} THEN 'outside_window'
        WHEN code IS NULL THEN 'unmapped' END AS dropped"""
    mapped = timelines.nullify_lifestyle_values(
        map_codes(raw_events, code_map, keep_unmapped=True)
    )
    records = materialize(
        mapped.selectExpr(
            "*", drop_reason_expr, "monotonically_increasing_id() AS record"
        ),
        "records",
    )

    candidates = union_all(records.filter("dropped IS NULL"), diagnoses)
    deduped = timelines.dedupe_events(
        candidates, "raw_code", "raw_value IS NULL", "raw_value", "record"
    )
    deduped = materialize(
        deduped.selectExpr("* EXCEPT (best)", "best.record").dropna(subset="record"),
        "survivors",
    )
    cleaned = clean_fn(deduped).select("record", "code", "numeric_value")
    outcomes = deduped.selectExpr("record", "true AS survived").join(
        cleaned, "record", "left"
    )
    outcome_expr = f"""CASE WHEN code IS NOT NULL THEN 'kept' WHEN survived THEN 'outlier'
        WHEN {is_lifestyle("term")} THEN 'lifestyle_repeat' ELSE 'same_day_repeat' END"""

    patient_cols = ["subject_id", "window_start", "window_end"]
    traced = records.drop("code", "numeric_value").join(outcomes, "record", "left")
    record_cols = [*patient_cols, "time", "raw_code", "raw_value", "numunitid"]
    patients_without_events = patients.join(
        records.select("subject_id").distinct(), "subject_id", "left_anti"
    )
    return union_all(
        traced.selectExpr(
            *record_cols,
            f"coalesce(dropped, {outcome_expr}) AS fate",
            "code",
            "numeric_value",
        ),
        patients_without_events.selectExpr(*patient_cols, "'no_observations' AS fate"),
    )
