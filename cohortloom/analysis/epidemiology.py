"""Measures of occurrence and association: incidence, lead times and odds ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.codes import diagnosis_term
from cohortloom.functions.numbers import floor_to_decade
from cohortloom.functions.sql import aliased_exprs, quote
from cohortloom.operators.extraction import dated
from cohortloom.operators.joins import join_lookup, prefilter_by_subjects


def get_onset_dates(conditions: DataFrame, *subject_columns: str) -> DataFrame:
    """Return the date on which each term is first recorded for each subject."""
    return (
        dated(conditions)
        .groupBy("subject_id", *subject_columns, "term")
        .agg(*aliased_exprs(onset="min(time)"))
    )


def exposures(windowed_events: DataFrame, cancer_type: str) -> DataFrame:
    """Return the distinct `subject_id, is_case, term` of the MEDICAL events in a study's timelines.

    Deduplication never removes a term from a subject, so this can use the mapped events in the window directly.
    The exception is a record of the cancer itself with a null value on the diagnosis date: the
    diagnosis event replaces it, and it does not count as an exposure.
    """
    is_diagnosis = f"""term = {quote(diagnosis_term(cancer_type))} AND is_case = 1 AND time = window_end
        AND numeric_value IS NULL"""
    medical_events = windowed_events.filter(
        f"kind = 'MEDICAL' AND NOT ({is_diagnosis})"
    )
    return medical_events.select("subject_id", "is_case", "term").distinct()


def build_matched_sets(pairs: DataFrame) -> DataFrame:
    """Return one `case_id, set_size, subject_id` row per member of each matched set. Unmatched cases have no set."""
    matched_sets = pairs.groupBy("case_id").agg(
        *aliased_exprs(members="array_prepend(collect_list(control_id), case_id)")
    )
    return matched_sets.selectExpr(
        "case_id", "size(members) AS set_size", "explode(members) AS subject_id"
    )


def term_odds_ratios(
    subject_exposures: DataFrame, pairs: DataFrame, n_cases: int, n_controls: int
) -> DataFrame:
    """Compute the crude odds ratio (with 0.5 added to each cell) and the Mantel-Haenszel odds ratio per term.

    `subject_exposures` is read twice, so pass a materialised table.
    """
    exposure_counts = subject_exposures.groupBy("term").agg(
        *aliased_exprs(
            exposed_cases="count_if(is_case = 1)",
            exposed_controls="count_if(is_case = 0)",
        )
    )
    set_counts = (
        join_lookup(subject_exposures, build_matched_sets(pairs), "subject_id")
        .groupBy("case_id", "set_size", "term")
        .agg(*aliased_exprs(case_exposed="any(is_case = 1)", n_exposed="count(*)"))
    )
    matched_odds = set_counts.groupBy("term").agg(
        *aliased_exprs(
            matched_odds="""try_divide(sum(if(case_exposed, set_size - n_exposed, 0) / set_size),
                                       sum(if(case_exposed, 0, n_exposed) / set_size))"""
        )
    )
    crude_odds_expr = f"""(exposed_cases + 0.5D) * ({n_controls} - exposed_controls + 0.5D)
        / ((exposed_controls + 0.5D) * ({n_cases} - exposed_cases + 0.5D))"""
    return exposure_counts.join(matched_odds, "term", "left").selectExpr(
        *exposure_counts.columns, f"{crude_odds_expr} AS crude_odds", "matched_odds"
    )


def diagnosis_lead_times(
    conditions: DataFrame, tumours: DataFrame, max_lead_days: int = 730
) -> DataFrame:
    """Summarise, per site and term, the lead time from the term's first record to the patient's first diagnosis."""
    diagnoses = (
        tumours.dropna()
        .groupBy("subject_id", "site")
        .agg(*aliased_exprs(diagnosed="min(cancerdate)"))
    )
    onsets = get_onset_dates(prefilter_by_subjects(conditions, tumours)).join(
        diagnoses, "subject_id"
    )
    # The built-in median keeps a count per distinct value, and there is at most one value per day of lead time.
    return (
        onsets.selectExpr("site", "term", "datediff(diagnosed, onset) AS lead")
        .filter(f"lead BETWEEN 0 AND {max_lead_days}")
        .groupBy("site", "term")
        .agg(
            *aliased_exprs(
                n_patients="count(*)",
                n_last_90_days="count_if(lead <= 90)",
                median_lead="median(lead)",
            )
        )
    )


def icd10_category_counts(events: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count the events, patients and first-time patients per three-character ICD-10 category and year."""
    categories = crosswalk.filter("meaningful").selectExpr(
        "medcodeid", "left(target, 3) AS category"
    )
    return (
        dated(join_lookup(events, categories, "medcodeid"))
        .groupBy("subject_id", "category", *aliased_exprs(year="year(time)"))
        .count()
        .selectExpr(
            "*", "min(year) OVER (PARTITION BY subject_id, category) AS first_year"
        )
        .groupBy("category", "year")
        .agg(
            *aliased_exprs(
                n_events="sum(count)",
                n_patients="count(*)",
                n_new_patients="count_if(year = first_year)",
            )
        )
    )


def compute_incidence_rates(
    patients: DataFrame,
    tumours: DataFrame,
    events: DataFrame,
    site: str,
    first_year: int = 2000,
    last_year: int = 2022,
) -> DataFrame:
    """Compute cases per 100,000 person-years by calendar year and ten-year age band, with subtotals.

    Follow-up runs from a patient's first to last year with a record, and stops at the year of diagnosis.
    """
    follow_up = (
        dated(events)
        .filter(f"time BETWEEN date'{first_year}-01-01' AND date'{last_year}-12-31'")
        .groupBy("subject_id")
        .agg(*aliased_exprs(entry="year(min(time))", exit="year(max(time))"))
    )
    diagnoses = (
        tumours.filter(f"site = {quote(site)}")
        .groupBy("subject_id")
        .agg(*aliased_exprs(onset="year(min(cancerdate))"))
    )
    strata = (
        follow_up.join(patients.select("subject_id", "yob").dropna(), "subject_id")
        .join(diagnoses, "subject_id", "left")
        .selectExpr("yob", "onset", "explode(sequence(entry, exit)) AS year")
        .filter("onset IS NULL OR year <= onset")
        .groupBy("year", *aliased_exprs(age_band=floor_to_decade("year - bigint(yob)")))
        .agg(*aliased_exprs(person_years="count(*)", n_cases="count_if(year = onset)"))
    )
    grouping_level = "array('year_age', 'year', 'age', 'all')[int(grouping_id())]"
    return (
        strata.cube("year", "age_band")
        .agg(
            *aliased_exprs(
                level=grouping_level,
                person_years="sum(person_years)",
                n_cases="sum(n_cases)",
            )
        )
        .filter("person_years > 0")
        .selectExpr(
            "level", *strata.columns, "100000D * n_cases / person_years AS rate"
        )
    )
