"""Reports on cohort selection and matching quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.functions.dates import day_month_name_year
from cohortloom.functions.numbers import floor_to_decade
from cohortloom.functions.sql import inline_rows, aliased_exprs, is_in, quote, sum_where
from cohortloom.operators.extraction import dated
from cohortloom.operators.joins import join_lookup, prefilter_by_subjects
from cohortloom.operators.ranking import union_all
from cohortloom.sources.schemas import require_columns


def cohort_attrition(
    screened: DataFrame,
    used_subjects: DataFrame,
    pairs: DataFrame,
    controls_per_case: int = 5,
) -> DataFrame:
    """Count the patients (`n`) at each selection `step`, for a study's attrition flow chart."""
    combined = union_all(
        screened.select("role"),
        pairs.select("draw_rank"),
        pairs.select("control_id").distinct(),
        used_subjects.selectExpr("subject_id AS logged_id").distinct(),
    )
    cohort_size_expr = "count_if(role = 'case') + count(control_id)"
    count_exprs = {
        "patients": "count(role)",
        "available": "count_if(role != 'used')",
        "cases": "count_if(role = 'case')",
        "pool": "count_if(role = 'pool')",
        "matched_cases": "count_if(draw_rank = 1)",
        "fully_matched_cases": f"count_if(draw_rank = {controls_per_case})",
        "controls": "count(control_id)",
        "cohort": cohort_size_expr,
        "logged": f"count(logged_id) + {cohort_size_expr}",
    }
    return combined.selectExpr(
        inline_rows(
            {"step": quote(step), "n": expr} for step, expr in count_exprs.items()
        )
    )


def cohort_balance(subjects: DataFrame) -> DataFrame:
    """Compute the proportions of cases and controls at each demographic level, overall and per split.

    `std_diff` is the standardised difference; a magnitude above about 0.1 indicates imbalance.
    """
    covariates = {
        "gender": "gender",
        "birth_decade": floor_to_decade("yob"),
        "region": "region",
        "ethnicity": "ethnicity",
    }
    unpivot_expr = inline_rows(
        {"variable": quote(name), "level": f"coalesce(string({expr}), '(missing)')"}
        for name, expr in covariates.items()
    )
    counts = (
        subjects.selectExpr("is_case", "split", unpivot_expr)
        .selectExpr("*", "explode(array('all', split)) AS scope")
        .groupBy("scope", "variable", "level")
        .agg(
            *aliased_exprs(
                n_cases="count_if(is_case = 1)", n_controls="count_if(is_case = 0)"
            )
        )
    )
    pooled_std = "sqrt((case_share * (1 - case_share) + control_share * (1 - control_share)) / 2)"
    return counts.selectExpr(
        "*",
        "try_divide(n_cases, sum(n_cases) OVER (PARTITION BY scope, variable)) AS case_share",
        "try_divide(n_controls, sum(n_controls) OVER (PARTITION BY scope, variable)) AS control_share",
    ).selectExpr(
        "*", f"try_divide(case_share - control_share, {pooled_std}) AS std_diff"
    )


def reconcile_case_sources(
    case_list: DataFrame, tumours: DataFrame, sites: Sequence[str]
) -> DataFrame:
    """Compare the diagnosis dates in the case list and the registry for each patient and site."""
    require_columns(case_list, list(sites), "the case list")
    listed_cases = (
        case_list.selectExpr(
            "row_no",
            "epatid AS subject_id",
            f"{day_month_name_year('cancerdate')} AS day",
            inline_rows(
                {"site": quote(site), "flagged": f"`{site}` = 1"} for site in sites
            ),
        )
        .filter("flagged")
        .groupBy("subject_id", "site")
        .agg(*aliased_exprs(listed_date="min_by(day, row_no)", n_listed="count(*)"))
    )
    registry_cases = (
        tumours.filter(is_in("site", sites))
        .groupBy("subject_id", "site")
        .agg(*aliased_exprs(registry_date="min(cancerdate)", n_registered="count(*)"))
    )
    return listed_cases.join(registry_cases, ["subject_id", "site"], "full").selectExpr(
        "subject_id",
        "site",
        "listed_date",
        "registry_date",
        "datediff(listed_date, registry_date) AS gap_days",
        """CASE WHEN n_registered IS NULL THEN 'list_only' WHEN n_listed IS NULL THEN 'registry_only'
                WHEN listed_date = registry_date THEN 'agree' WHEN listed_date != registry_date THEN 'date_differs'
                ELSE 'undated' END AS status""",
    )


def index_aligned_windows(
    pairs: DataFrame, windows: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each pair's offset between control and case windows, and count the control's events in each window.

    A control may be matched to many cases. To avoid joining its events to every pair, a cumulative daily
    count is computed once; a window's count is the difference between the values at its two boundaries.
    """
    control_windows = windows.selectExpr(
        "subject_id AS control_id", "window_start AS own_start", "window_end AS own_end"
    )
    case_windows = windows.selectExpr(
        "subject_id AS case_id", "window_start AS case_start", "window_end AS case_end"
    )
    boundaries = join_lookup(
        join_lookup(pairs, control_windows, "control_id"), case_windows, "case_id"
    ).selectExpr(
        "case_id",
        "control_id",
        "datediff(own_end, case_end) AS shift_days",
        """CASE WHEN own_end IS NOT NULL AND case_end IS NOT NULL THEN
            greatest(datediff(least(own_end, case_end), greatest(own_start, case_start)) + 1, 0) END AS overlap_days""",
        inline_rows(
            {"whose": quote(prefix), "time": boundary_date, "sign": sign}
            for prefix in ("own", "case")
            for boundary_date, sign in (
                (f"{prefix}_end", "1"),
                (f"date_sub({prefix}_start, 1)", "-1"),
            )
        ),
    )
    control_events = dated(prefilter_by_subjects(events, windows.filter("is_case = 0")))
    cumulative_counts = (
        control_events.selectExpr("subject_id AS control_id", "time", "1 AS n")
        .union(boundaries.selectExpr("control_id", "time", "0"))
        .groupBy("control_id", "time")
        .agg(*aliased_exprs(n="sum(n)", is_end="any(n = 0)"))
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY control_id ORDER BY time) AS so_far"
        )
        .filter("is_end")
    )
    return (
        boundaries.join(cumulative_counts, ["control_id", "time"], "left")
        .groupBy("case_id", "control_id", "shift_days", "overlap_days")
        .agg(
            *aliased_exprs(
                n_own=sum_where("sign * so_far", "whose = 'own'"),
                n_aligned=sum_where("sign * so_far", "whose = 'case'"),
            )
        )
    )
