"""Screening: apply a study's stored model to all patients who are cancer-free on a given date.

To avoid training-serving skew, timelines are mapped and cleaned as in the study, using its stored outlier bounds.
They are point-in-time correct: only data that was known on the screening date is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cohortloom.functions.codes import BIRTH_CODE
from cohortloom.functions.dates import subtract_years
from cohortloom.functions.sql import aliased_exprs, quote
from cohortloom.models import logistic
from cohortloom.models.risk import TimelineModel
from cohortloom.operators import extraction
from cohortloom.plans.population import Population
from cohortloom.plans.stages import StoredStudy
from cohortloom.sources.scratch import materialize

FOLLOW_UP_DAYS = 180


def get_cancer_free_patients(
    population: Population, as_of_date: date, site: str, follow_up_days: int
) -> DataFrame:
    """Return patients with no undated tumour and no tumour dated on or before `as_of_date`.

    `diagnosed` flags those diagnosed with a tumour at `site` within the next `follow_up_days`.
    """
    days_to_diagnosis = f"datediff(cancerdate, date'{as_of_date}')"
    outcomes = population.tumours.groupBy("subject_id").agg(
        *aliased_exprs(
            had_cancer=f"any(cancerdate IS NULL OR {days_to_diagnosis} <= 0)",
            diagnosed=f"any(site = {quote(site)} AND {days_to_diagnosis} BETWEEN 1 AND {follow_up_days})",
        )
    )
    cancer_free = population.patients.join(outcomes, "subject_id", "left").filter(
        "had_cancer IS NOT TRUE"
    )
    return cancer_free.selectExpr(
        "subject_id", "gender", "year(dobdate) AS yob", "diagnosed IS TRUE AS diagnosed"
    )


def build_timelines_as_of(
    study: StoredStudy, patients: DataFrame, as_of_date: date
) -> DataFrame:
    """Build cleaned timelines for the lookback window ending on `as_of_date`, excluding rows entered after it."""
    window_end = f"date'{as_of_date}'"
    known_observations = study.tables["observations"].filter(
        f"enterdate IS NULL OR enterdate <= {window_end}"
    )
    in_window = f"time BETWEEN {subtract_years(window_end, study.settings.design.lookback_years)} AND {window_end}"
    # All patients share the same window, so filter before any join.
    events = extraction.dated(
        extraction.standardize_observations(known_observations)
    ).filter(in_window)
    cohort_events = extraction.get_cohort_events(events, patients.select("subject_id"))
    return study.clean_like_shards(
        study.plan.timelines_of(
            cohort_events, patients.selectExpr("*", "date(NULL) AS cancerdate")
        )
    )


def score_patients(
    study: StoredStudy,
    model: TimelineModel,
    as_of_date: date,
    follow_up_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Return each cancer-free patient's `score` on `as_of_date`, timeline event counts and `diagnosed` flag."""
    cancer_free = get_cancer_free_patients(
        study.population, as_of_date, study.settings.design.cancer_type, follow_up_days
    )
    patients = materialize(cancer_free, "patients")
    events = materialize(
        build_timelines_as_of(study, patients, as_of_date), "timelines"
    )
    events_by_subject = events.filter(f"code != {quote(BIRTH_CODE)}").groupBy(
        "subject_id"
    )
    event_counts = events_by_subject.agg(
        *aliased_exprs(n_events="count(*)", n_valued="count(numeric_value)")
    )
    scores = model.score(
        events,
        patients.selectExpr(
            "subject_id", "gender", "'screened' AS split", "0 AS is_case"
        ),
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in ("n_events", "n_valued")
    )
    scored = patients.join(scores, "subject_id").join(
        event_counts, "subject_id", "left"
    )
    return scored.selectExpr("subject_id", *count_exprs, "score", "diagnosed")


def evaluate_screening(scores: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute discrimination metrics against `diagnosed`, for `all` patients and for those `outside_training`."""
    scores_with_split = scores.join(
        subjects.select("subject_id", "split"), "subject_id", "left"
    )
    groups_expr = "explode(array_compact(array('all', if(split <=> 'train', NULL, 'outside_training')))) AS patients"
    return logistic.discrimination(
        scores_with_split.selectExpr("score", "int(diagnosed) AS label", groups_expr),
        "patients",
    )
