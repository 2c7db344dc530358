"""Lab result statistics by unit, subject, age and time before the index date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.extraction import get_cohort_events, dated
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.quantiles import describe, value_counts


def review_lab_units(lab_results: DataFrame) -> DataFrame:
    """Count the validation outcomes per test and unit, and suggest a conversion factor from the data.

    The suggested factor is the median in the test's most common unit divided by the median in this unit.
    """
    keys = ("term", "numunitid")
    counts = lab_results.groupBy(
        *keys, *aliased_exprs(value="double(float(numeric_value))")
    ).agg(
        *aliased_exprs(
            weight="count(*)",
            ok="count_if(status = 'ok')",
            out_of_range="count_if(status = 'out_of_range')",
        )
    )
    unit_stats = describe(
        counts, keys, n_ok="sum(ok)", n_out_of_range="sum(out_of_range)"
    )
    most_common_unit = "min(if(numunitid IS NULL, NULL, struct(-n, numunitid, median))) OVER (PARTITION BY term)"
    return unit_stats.selectExpr("*", f"{most_common_unit} AS target").selectExpr(
        *keys,
        "n",
        "n_ok",
        "n_out_of_range",
        "n - n_ok - n_out_of_range AS n_without_rule",
        "median",
        "target.numunitid AS target_unit",
        "try_divide(target.median, median) AS suggested_factor",
    )


def compute_lab_trends(
    lab_values: DataFrame, windows: DataFrame, period_days: int = 90
) -> DataFrame:
    """Compute each test's mean and median for cases and controls, per period before the index date (0 is nearest).

    `lab_values` is read twice, so pass a materialised table.
    """
    keys = ["term", "is_case", "period"]
    binned_values = get_cohort_events(lab_values, windows).selectExpr(
        "*", f"int(floor(datediff(window_end, time) / {period_days})) AS period"
    )
    subject_counts = binned_values.groupBy(*keys).agg(
        *aliased_exprs(n_subjects="count(DISTINCT subject_id)")
    )
    stats = describe(value_counts(binned_values, keys, "numeric_value"), keys)
    return stats.join(subject_counts, keys).selectExpr(
        *keys, "n AS n_values", "n_subjects", "mean", "median"
    )


def subject_lab_summary(lab_values: DataFrame) -> DataFrame:
    """Compute the first, latest and mean value and the least-squares slope per year for each subject and test."""
    points = lab_values.selectExpr(
        "subject_id", "term", "date(time) AS day", "double(numeric_value) AS value"
    )
    return points.groupBy("subject_id", "term").agg(
        *aliased_exprs(
            n_values="count(*)",
            first_value="min_by(value, day)",
            last_value="max_by(value, day)",
            last_date="max(day)",
            mean="avg(value)",
            slope_per_year="""CASE WHEN min(value) < max(value) THEN regr_slope(value, unix_date(day)) * 365.25D
                WHEN count(*) > 1 THEN 0D END""",
        )
    )


def fit_lab_age_regression(
    lab_results: DataFrame, healthy_subjects: DataFrame, min_values: int = 30
) -> DataFrame:
    """Fit a least-squares regression of `clean_value` on age per test and gender, for adults in `healthy_subjects`."""
    demographics = healthy_subjects.select("subject_id", "gender", "yob").filter(
        "gender IN (1, 2)"
    )
    points = dated(join_lookup(lab_results, demographics, "subject_id")).selectExpr(
        "term",
        "gender",
        "year(time) - double(yob) AS age",
        "double(clean_value) AS value",
    )
    stats = (
        points.filter("age BETWEEN 18 AND 100")
        .groupBy("term", "gender")
        .agg(
            *aliased_exprs(
                n="count(*)",
                ages_vary="min(age) < max(age)",
                mean_age="avg(age)",
                mean_value="avg(value)",
                age_variance="var_pop(age)",
                value_variance="var_pop(value)",
                covariance="covar_pop(value, age)",
            )
        )
    )
    slope = "covariance / age_variance"
    return stats.filter(f"n >= {max(min_values, 3)} AND ages_vary").selectExpr(
        "term",
        "gender",
        "n",
        *(
            f"mean_value + {slope} * ({age} - mean_age) AS expected_at_{age}"
            for age in (50, 80)
        ),
        f"sqrt(greatest(value_variance - {slope} * covariance, 0) * n / (n - 2)) AS residual_std",
    )
