"""Extract typed events from raw observations and filter them to each subject's study window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.codes import raw_code
from cohortloom.functions.dates import day_month_year, subtract_years
from cohortloom.functions.numbers import null_if_outside_float32
from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import (
    prepare_lookup,
    join_lookup,
    is_broadcastable,
    prefilter_by_subjects,
)
from cohortloom.operators.ranking import union_all

IN_WINDOW = "(time >= window_start AND time <= window_end)"


def standardize_observations(
    observations: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one event per observation: `subject_id, time, code, numeric_value, numunitid` and the raw `medcodeid`.

    Invalid dates and values become null. Codes remain strings, exactly as recorded.
    """
    return observations.selectExpr(
        "e_patid AS subject_id",
        f"{day_month_year('obsdate')} AS time",
        f"{raw_code('medcodeid')} AS code",
        f"{null_if_outside_float32('value')} AS numeric_value",
        "numunitid",
        "medcodeid",
        *keep,
    )


def dated(events: DataFrame) -> DataFrame:
    """Drop events with a null `time`.

    Date parsing is the most expensive part of a scan, and the optimizer inlines the parsing expression into
    every filter on `time`. The single-element explode blocks predicate pushdown, so only rows that reach
    this step are parsed, and only once.
    """
    return events.withColumn("time", F.expr("explode(array(time))")).filter(
        "time IS NOT NULL"
    )


def case_window(cancerdate: str, lookback_years: int = 5) -> dict[str, str]:
    """Return SQL expressions for the bounds of a case's window, which ends on the diagnosis date."""
    return {
        "window_start": subtract_years(cancerdate, lookback_years),
        "window_end": cancerdate,
    }


def control_window(
    last_event: str, lookback_years: int = 5, lag_years: int = 1
) -> dict[str, str]:
    """Return SQL expressions for the bounds of a control's window, which ends `lag_years` before their last record."""
    return {
        "window_start": subtract_years(last_event, lookback_years + lag_years),
        "window_end": subtract_years(last_event, lag_years),
    }


def compute_trajectory_bounds(
    subjects: DataFrame,
    events: DataFrame,
    lookback_years: int = 5,
    control_lag_years: int = 1,
) -> DataFrame:
    """Return `is_case, window_start, window_end` for each subject, given their `cancerdate`.

    A control's last record is their latest event of any kind, mapped or not. The bounds are null for a
    case without a diagnosis date and for a control without a dated record. `subjects` may contain duplicates.
    """
    event_times = prefilter_by_subjects(
        events, subjects.filter("is_case = 0")
    ).selectExpr("subject_id", "time")
    latest_dates = (
        union_all(
            subjects.selectExpr("subject_id", "is_case", "cancerdate"), event_times
        )
        .groupBy("subject_id")
        .agg(
            *aliased_exprs(
                is_case="max(is_case)",
                cancerdate="max(cancerdate)",
                last_event="max(time)",
            )
        )
    )
    case_bounds = case_window("cancerdate", lookback_years)
    control_bounds = control_window("last_event", lookback_years, control_lag_years)
    return latest_dates.filter("is_case IS NOT NULL").selectExpr(
        "subject_id",
        "is_case",
        *(
            f"if(is_case = 1, {case_bounds[bound]}, {control_bounds[bound]}) AS {bound}"
            for bound in case_bounds
        ),
    )


def get_cohort_events(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Inner join events to `subjects` on `subject_id`, keeping the columns of both."""
    subjects = prepare_lookup(subjects, "subjects")
    if is_broadcastable(subjects):
        return events.join(F.broadcast(subjects), "subject_id")
    return join_lookup(prefilter_by_subjects(events, subjects), subjects, "subject_id")


def filter_by_subjects_or_condition(
    df: DataFrame, subjects: DataFrame, condition: str
) -> DataFrame:
    """Keep rows that belong to `subjects` or satisfy `condition`, in a single pass. `subjects` must be distinct."""
    members = prepare_lookup(
        subjects.selectExpr("subject_id", "true AS _is_member"), "members"
    )
    joined = join_lookup(
        prefilter_by_subjects(df, members, keeping=condition),
        members,
        "subject_id",
        "left",
    )
    return joined.filter(f"_is_member OR {condition}").select(*df.columns)


def filter_to_windows(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep events within their subject's window (inclusive) and add the window's columns."""
    return dated(get_cohort_events(events, windows)).filter(IN_WINDOW)


def censor_at_index(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Keep each subject's events up to diagnosis. Subjects with no `cancerdate` keep all events, even undated ones."""
    cohort_events = get_cohort_events(
        events, subjects.select("subject_id", "cancerdate")
    )
    return cohort_events.filter("cancerdate IS NULL OR time <= cancerdate").drop(
        "cancerdate"
    )
