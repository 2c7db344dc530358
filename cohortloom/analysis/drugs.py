"""Drug utilisation: exposure at the index date, concurrent use, and lab tests around prescriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs, sum_where
from cohortloom.operators.drugs import merge_intervals
from cohortloom.operators.extraction import get_cohort_events, dated


def summarize_exposure_at_index(
    episodes: DataFrame, windows: DataFrame, new_within_days: int = 365
) -> DataFrame:
    """Count the ever, current and new users of each drug at the index date, for cases and controls."""
    users = (
        get_cohort_events(episodes, windows)
        .filter("start_date <= window_end")
        .groupBy("subject_id", "drug", "is_case")
        .agg(
            *aliased_exprs(
                is_current="any(end_date >= window_end)",
                days_on="max(datediff(window_end, start_date))",
            )
        )
    )
    return users.groupBy("drug", "is_case").agg(
        *aliased_exprs(
            n_ever="count(*)",
            n_current="count_if(is_current)",
            n_new=f"count_if(days_on <= {new_within_days})",
        )
    )


def concurrent_drug_peaks(episodes: DataFrame) -> DataFrame:
    """Compute each subject's peak concurrent drug count, its first date, and the days on 1+ and on 5+ drugs.

    Episodes are half-open intervals, `[start_date, end_date)`. A sweep line over their start and end
    dates tracks the count, so the cost does not depend on episode length.
    """
    merged_episodes = merge_intervals(
        episodes.filter("end_date > start_date"), grace_days=0
    )
    over_clause = "OVER (PARTITION BY subject_id ORDER BY day)"
    concurrent_counts = (
        merged_episodes.selectExpr(
            "subject_id", "stack(2, start_date, 1, end_date, -1) AS (day, change)"
        )
        .groupBy("subject_id", "day")
        .agg(*aliased_exprs(change="sum(change)"))
        .selectExpr(
            "*",
            f"sum(change) {over_clause} AS n_drugs",
            f"datediff(lead(day) {over_clause}, day) AS n_days",
        )
    )
    return concurrent_counts.groupBy("subject_id").agg(
        *aliased_exprs(
            peak_drugs="int(max(n_drugs))",
            peak_date="min_by(day, struct(-n_drugs, day))",
            days_any=sum_where("n_days", "n_drugs >= 1"),
            days_five_plus=sum_where("n_days", "n_drugs >= 5"),
        )
    )


def compute_lab_change_after_start(
    prescriptions: DataFrame, lab_results: DataFrame, within_days: int = 365
) -> DataFrame:
    """Average, per drug and test, each subject's last result up to their first prescription and first result after it.

    Both sides are pre-aggregated, to one start date per drug and one result per test and day. The range join is
    binned by date, so a start date is only joined to the results in the two bins that its window overlaps.
    """
    drug_starts = prescriptions.groupBy("subject_id", "drug").agg(
        *aliased_exprs(start="min(time)")
    )
    daily_results = (
        dated(lab_results)
        .groupBy("subject_id", "term", "time")
        .agg(*aliased_exprs(result="avg(clean_value)"))
    )
    first_bin = f"floor((unix_date(start) - {within_days}) / {2 * within_days})"
    binned_starts = drug_starts.selectExpr(
        "*", f"explode(array({first_bin}, {first_bin} + 1)) AS period"
    )
    nearest_results = (
        daily_results.selectExpr(
            "*", f"floor(unix_date(time) / {2 * within_days}) AS period"
        )
        .join(binned_starts, ["subject_id", "period"])
        .filter(f"abs(datediff(time, start)) <= {within_days}")
        .groupBy("subject_id", "drug", "term")
        .agg(
            *aliased_exprs(
                before="max_by(result, if(time <= start, time, NULL))",
                after="min_by(result, if(time > start, time, NULL))",
            )
        )
    )
    return (
        nearest_results.dropna(subset=["before", "after"])
        .groupBy("drug", "term")
        .agg(
            *aliased_exprs(
                n_subjects="count(*)",
                mean_before="avg(before)",
                mean_after="avg(after)",
            )
        )
    )


def labs_after_issues(
    issue_days: DataFrame, test_days: DataFrame, within_days: int = 28
) -> DataFrame:
    """Join each issue (`subject_id, drug, time`) to the tests (`subject_id, term, time`) 1 to `within_days` days later.

    The range join uses date bins of that length, so an issue is only joined to the tests in two bins.
    """
    date_bin = f"floor(unix_date(time) / {within_days})"
    issues = issue_days.selectExpr(
        "subject_id",
        "drug",
        "time AS issue_date",
        f"explode(array({date_bin}, {date_bin} + 1)) AS period",
    )
    tests = test_days.selectExpr(
        "subject_id", "term", "time AS test_date", f"{date_bin} AS period"
    )
    return (
        issues.join(tests, ["subject_id", "period"])
        .selectExpr(
            "* EXCEPT (period)", "datediff(test_date, issue_date) AS days_after"
        )
        .filter(f"days_after BETWEEN 1 AND {within_days}")
    )
