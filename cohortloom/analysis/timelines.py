"""Window and timeline audits: per-step attrition and pre-release data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from cohortloom.functions import codes
from cohortloom.functions.sql import inline_rows, aliased_exprs, quote, sum_where
from cohortloom.operators.codelists import map_codes
from cohortloom.operators.extraction import IN_WINDOW, get_cohort_events, dated
from cohortloom.operators.timelines import SAME_DAY_KEY

# The first four checks detect pipeline errors; the rest flag anomalies in the source data.
TIMELINE_CHECKS = {
    "several_shards": "in_several_shards",
    "birth_count": "coalesce(n_births, 0) != 1",
    "same_day_repeat": "most_in_a_day > 1",
    "control_with_diagnosis": "is_case = 0 AND n_diagnoses > 0",
    "undated_birth": "has_undated_birth",
    "event_before_birth": "first_event < birth",
    "case_without_diagnosis": "is_case = 1 AND coalesce(n_diagnoses, 0) = 0",
    "empty_timeline": "coalesce(n_events - n_births - n_diagnoses, 0) = 0",
}


def trajectory_audit(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each subject's event date range, window bounds, and the count and date range of in-window events."""
    event_stats = (
        dated(get_cohort_events(events, windows))
        .groupBy("subject_id")
        .agg(
            *aliased_exprs(
                first_event="min(time)",
                last_event="max(time)",
                n_kept=f"count_if({IN_WINDOW})",
                first_kept=f"min(if({IN_WINDOW}, time, NULL))",
                last_kept=f"max(if({IN_WINDOW}, time, NULL))",
            )
        )
    )
    return windows.join(event_stats, "subject_id", "left").selectExpr(
        "subject_id",
        "is_case",
        "first_event",
        "last_event",
        "window_start",
        "window_end",
        "coalesce(n_kept, 0) AS n_kept",
        "first_kept",
        "last_kept",
        "datediff(last_kept, first_kept) AS span_days",
        "datediff(last_kept, first_kept) / 365.25D AS span_years",
    )


def event_attrition(
    events: DataFrame,
    windows: DataFrame,
    code_map: DataFrame,
    timelines: DataFrame,
    cleaned: DataFrame,
    cancer_type: str,
) -> DataFrame:
    """Count the recorded events remaining after each step, and the subjects with at least one, by `is_case`."""
    step_filters = {
        "raw": "true",
        "dated": "time IS NOT NULL",
        "windowed": IN_WINDOW,
        "mapped": f"{IN_WINDOW} AND tier > 0",
    }
    step_outputs = {"deduplicated": timelines, "cleaned": cleaned}
    mapped = map_codes(get_cohort_events(events, windows), code_map, keep_unmapped=True)
    flagged = mapped.select("subject_id", *aliased_exprs(**step_filters))
    for step, step_df in step_outputs.items():
        recorded = step_df.filter(codes.is_recorded("code", cancer_type)).selectExpr(
            "subject_id", f"true AS {step}"
        )
        flagged = flagged.unionByName(recorded, allowMissingColumns=True)
    steps = [*step_filters, *step_outputs]
    subject_counts = flagged.groupBy("subject_id").agg(
        *aliased_exprs(**{step: f"count_if({step})" for step in steps})
    )
    return _totals_by_status(
        get_cohort_events(subject_counts, windows),
        {step: {"step": quote(step)} for step in steps},
    )


def window_sensitivity(
    mapped_events: DataFrame,
    windows: DataFrame,
    lookback_years: Sequence[int] = (1, 2, 3, 5, 10),
    blackout_months: Sequence[int] = (0, 3, 6, 12),
) -> DataFrame:
    """Count the events and subjects retained by each combination of lookback and blackout period.

    Each candidate window ends one blackout period before the index date. All windows are counted in a
    single pass, without duplicating events per window.
    """
    param_grid = {
        f"n_{years}_{months}": (years, months)
        for years, months in product(lookback_years, blackout_months)
    }
    offsets = sorted(
        {
            offset
            for years, months in param_grid.values()
            for offset in (months, 12 * years + months)
        }
    )
    bounds = windows.selectExpr(
        "subject_id",
        "is_case",
        *(f"add_months(window_end, {-offset}) AS back_{offset}" for offset in offsets),
    )
    count_exprs = {
        name: f"count_if(time >= back_{12 * years + months} AND time <= back_{months})"
        for name, (years, months) in param_grid.items()
    }
    subject_counts = (
        dated(get_cohort_events(mapped_events, bounds))
        .groupBy("subject_id", "is_case")
        .agg(*aliased_exprs(**count_exprs))
    )
    labels = {
        name: {"lookback_years": years, "blackout_months": months}
        for name, (years, months) in param_grid.items()
    }
    return _totals_by_status(subject_counts, labels)


def timeline_faults(
    shards: DataFrame, subjects: DataFrame, cancer_type: str
) -> DataFrame:
    """Run `TIMELINE_CHECKS` and return one row per `subject_id` and failed `check_name`."""
    shard_hash = "xxhash64(split_dir, shard)"
    same_day_stats = shards.groupBy(*SAME_DAY_KEY).agg(
        *aliased_exprs(
            n_events="count(*)",
            n_births=f"count_if(code = {quote(codes.BIRTH_CODE)})",
            n_diagnoses=f"count_if(code = {quote(codes.diagnosis_code(cancer_type))})",
            one_place=f"min({shard_hash})",
            other_place=f"max({shard_hash})",
        )
    )
    subject_stats = same_day_stats.groupBy("subject_id").agg(
        *aliased_exprs(
            in_several_shards="min(one_place) != max(other_place)",
            most_in_a_day="max(n_events)",
            n_events="sum(n_events)",
            n_births="sum(n_births)",
            n_diagnoses="sum(n_diagnoses)",
            has_undated_birth="any(n_births > 0 AND time IS NULL)",
            birth="max(if(n_births > 0, time, NULL))",
            first_event="min(if(n_events > n_births, time, NULL))",
        )
    )
    checks_expr = inline_rows(
        {"check_name": quote(name), "fails": condition}
        for name, condition in TIMELINE_CHECKS.items()
    )
    joined = subject_stats.join(
        subjects.select("subject_id", "is_case"), "subject_id", "full"
    )
    return joined.selectExpr("subject_id", checks_expr).filter("fails").drop("fails")


def count_check_failures(failures: DataFrame) -> DataFrame:
    """Count the subjects that fail each check, including checks with zero failures."""
    totals = failures.agg(
        *aliased_exprs(
            **{
                name: f"count_if(check_name = {quote(name)})"
                for name in TIMELINE_CHECKS
            }
        )
    )
    return totals.selectExpr(
        inline_rows(
            {"check_name": quote(name), "n_subjects": name} for name in TIMELINE_CHECKS
        )
    )


def _totals_by_status(subject_counts: DataFrame, labels: dict[str, dict]) -> DataFrame:
    """Aggregate each event count column in `labels` into one row for controls and one for cases."""
    agg_exprs = {
        f"{column}_{status}": f"""struct(
            {sum_where(column, f"is_case = {status}")} AS n_events,
            count_if(is_case = {status} AND {column} > 0) AS n_subjects)"""
        for column in labels
        for status in (0, 1)
    }
    unpivot_expr = inline_rows(
        {**label, "is_case": status, "totals": f"{column}_{status}"}
        for column, label in labels.items()
        for status in (0, 1)
    )
    return (
        subject_counts.agg(*aliased_exprs(**agg_exprs))
        .selectExpr(unpivot_expr)
        .selectExpr("* EXCEPT (totals)", "totals.*")
    )
