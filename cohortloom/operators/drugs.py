"""Prescriptions: product-to-drug mapping, refill gap statistics, treatment episodes and supply intervals.

Issues are aggregated to one row per subject, drug and day before any sorting. This bounds each window
partition by the number of calendar days, regardless of how many issues a patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.codes import PRODUCT_PREFIX, event_code
from cohortloom.functions.dates import day_month_year
from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.codelists import explode_codelists
from cohortloom.operators.extraction import dated
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import first_per_key

PRODUCT_LISTS = ("prodcodes", "dmdcodes")
COURSE_KEY = ("subject_id", "drug")
GRACE_DAYS = 14
DEFAULT_SUPPLY_DAYS = 60
MAX_SUPPLY_DAYS = 36_500

_COURSE_WINDOW = "PARTITION BY subject_id, drug"


def standardize_drug_issues(issues: DataFrame) -> DataFrame:
    """Return issues with a valid date as `subject_id, time, code, duration`. Durations over 100 years become null."""
    return dated(
        issues.selectExpr(
            "e_patid AS subject_id",
            f"{day_month_year('issuedate')} AS time",
            f"concat('{PRODUCT_PREFIX}', prodcodeid) AS code",
            f"""CASE WHEN duration BETWEEN {-MAX_SUPPLY_DAYS} AND {MAX_SUPPLY_DAYS}
                THEN int(duration) END AS duration""",
        )
    )


def build_product_map(codelists: DataFrame) -> DataFrame:
    """Map each product `code` to the first term that lists it as a product code, falling back to dm+d codes."""
    return first_per_key(
        explode_codelists(codelists, PRODUCT_LISTS), ["code"], "struct(tier, row_no)"
    )


def map_products(issues: DataFrame, product_map: DataFrame) -> DataFrame:
    """Return the issues of mapped products, with their event code and `drug`, the term without its formulation."""
    lookup = product_map.selectExpr(
        f"concat('{PRODUCT_PREFIX}', code) AS code",
        f"""{event_code("'PRESCRIPTION'", "term", "code")} AS mapped_code""",
        "substring_index(term, '/', 1) AS drug",
    )
    return join_lookup(issues, lookup, "code").selectExpr(
        "subject_id", "time", "mapped_code AS code", "drug", "duration"
    )


def compute_refill_gaps(prescriptions: DataFrame) -> DataFrame:
    """Compute `n_issues`, the maximum `duration` and the `gap` since the previous issue date per subject, drug and day."""
    daily_issues = prescriptions.groupBy(*COURSE_KEY, "time").agg(
        *aliased_exprs(n_issues="count(*)", duration="max(duration)")
    )
    with_previous = daily_issues.selectExpr(
        "*", f"lag(time) OVER ({_COURSE_WINDOW} ORDER BY time) AS previous"
    )
    return with_previous.selectExpr(
        *daily_issues.columns, "datediff(time, previous) AS gap"
    )


def with_refill_stats(gaps: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Add gap statistics per subject and drug, and the `threshold` above which a gap is a treatment break.

    Each additional issue on the same day is a gap of 0. These gaps are counted rather than expanded into rows.
    The first day's row, which has no gap of its own, contributes them to the median as a frequency weight.
    """
    over_clause = f"OVER ({_COURSE_WINDOW} ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    with_counts = gaps.selectExpr(
        "*",
        f"sum(n_issues) {over_clause} - 1 AS n_gaps",
        f"sum(n_issues - 1) {over_clause} AS n_zeros",
    )
    variance_numerator = (
        f"n_gaps * sum(pow(gap, 2)) {over_clause} - pow(sum(gap) {over_clause}, 2)"
    )
    with_stats = with_counts.selectExpr(
        "* EXCEPT (n_zeros)",
        f"percentile(coalesce(gap, 0), 0.5, if(gap IS NULL, n_zeros, 1)) {over_clause} AS median_gap",
        f"coalesce(sqrt(try_divide({variance_numerator}, double(n_gaps) * (n_gaps - 1))), 0D) AS std_gap",
        f"CASE WHEN n_gaps > 0 THEN coalesce(max(gap) {over_clause}, 0) END AS max_gap",
    )
    return with_stats.selectExpr(
        "*", f"median_gap + std_gap + {grace_days} AS threshold"
    )


def compute_refill_gap_stats(
    prescriptions: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return one row per subject and drug, with refill gap statistics and the treatment break threshold."""
    first_days = with_refill_stats(
        compute_refill_gaps(prescriptions), grace_days
    ).filter("gap IS NULL")
    return first_days.selectExpr(
        *COURSE_KEY,
        "n_gaps + 1 AS n_issues",
        "median_gap",
        "std_gap",
        "max_gap",
        "threshold",
    )


def build_drug_episodes(
    prescriptions: DataFrame,
    grace_days: int = GRACE_DAYS,
    default_supply_days: int = DEFAULT_SUPPLY_DAYS,
) -> DataFrame:
    """Build treatment episodes, numbered from 1 and split at gaps above the threshold for the subject and drug.

    An episode ends on its last issue date plus the longest supply duration issued that day.
    """
    is_episode_start = "gap IS NULL OR gap - threshold > 1e-9"
    with_episode = with_refill_stats(
        compute_refill_gaps(prescriptions), grace_days
    ).selectExpr(
        "*",
        f"int(count_if({is_episode_start}) OVER ({_COURSE_WINDOW} ORDER BY time)) AS episode",
    )
    return with_episode.groupBy(*COURSE_KEY, "episode").agg(
        *aliased_exprs(
            start_date="min(time)",
            end_date=f"date_add(max(time), coalesce(max_by(duration, time), {default_supply_days}))",
            n_issues="sum(n_issues)",
        )
    )


def episode_events(episodes: DataFrame) -> DataFrame:
    """Return a START_PRESCRIPTION and an END_PRESCRIPTION event for each episode."""
    return episodes.selectExpr(
        "subject_id",
        """inline(array(struct(start_date AS time, concat('START_PRESCRIPTION//', drug) AS code),
                        struct(end_date AS time, concat('END_PRESCRIPTION//', drug) AS code)))""",
    )


def build_supply_intervals(
    prescriptions: DataFrame, default_supply_days: int = DEFAULT_SUPPLY_DAYS
) -> DataFrame:
    """Convert each issue to the date interval its supply covers, in the schema that `merge_intervals` expects."""
    return prescriptions.selectExpr(
        *COURSE_KEY,
        "time AS start_date",
        f"date_add(time, greatest(coalesce(duration, {default_supply_days}), 0)) AS end_date",
        "1L AS n_issues",
    )


def merge_intervals(intervals: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Merge intervals of the same subject and drug that overlap or are at most `grace_days` apart.

    Merging can be incremental: merging the output with new intervals gives the same result as merging all at once.
    """
    agg_exprs = aliased_exprs(end_date="max(end_date)", n_issues="sum(n_issues)")
    window_spec = f"{_COURSE_WINDOW} ORDER BY start_date"
    previous_max_end = f"max(end_date) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.groupBy(*COURSE_KEY, "start_date")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"datediff(start_date, {previous_max_end}) > {grace_days} AS after_break",
        )
        .selectExpr("*", f"count_if(after_break) OVER ({window_spec}) AS spell")
        .groupBy(*COURSE_KEY, "spell")
        .agg(*aliased_exprs(start_date="min(start_date)"), *agg_exprs)
        .drop("spell")
    )
