"""Data quality checks for the files and records supplied by practices and curators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from cohortloom.functions.dates import day_month_year
from cohortloom.functions.numbers import null_if_outside_float32
from cohortloom.functions.sql import aliased_exprs, is_in, sum_where
from cohortloom.operators.gathering import preaggregate_and_repartition
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import union_all
from cohortloom.sources.lines import tab_fields
from cohortloom.sources.scratch import materialize
from cohortloom.sources.sheets import sheet_records

LATE_AFTER_DAYS = 30

_PRACTICE_GROUPS = 256
# Maps each summary statistic to the aggregate function that merges its partial results.
_MOMENT_AGGREGATES = {
    "n": "sum",
    "offsets": "sum",
    "squares": "sum",
    "low": "min",
    "high": "max",
}
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def count_tsv_fields(read_lines: Callable[[Mapping[str, str]], DataFrame]) -> DataFrame:
    """Count TSV fields for `audit_field_counts`. `read_lines` takes a layout and returns the lines with their `kind`."""
    n_fields = f"if(line_no > 1 AND line != '', size({tab_fields('line')}), NULL)"
    has_text = "line_no > 1 OR line != ''"
    return read_lines({"n_columns": "size(names)"}).selectExpr(
        "file_name",
        "kind",
        f"if({has_text}, n_columns, 0) AS n_columns",
        f"{n_fields} AS n_fields",
    )


def count_csv_fields(csv_files: DataFrame) -> DataFrame:
    """Count CSV fields for `audit_field_counts`. `csv_files` has the columns `file_name, kind, text_content`."""
    return sheet_records(csv_files, ["kind"]).selectExpr(
        "file_name",
        "kind",
        "size(names) AS n_columns",
        "if(record_no > 0, size(fields), NULL) AS n_fields",
    )


def audit_field_counts(field_counts: DataFrame) -> DataFrame:
    """Count each file's header columns, its records, and the records with too few or too many fields."""
    return field_counts.groupBy("file_name", "kind").agg(
        *aliased_exprs(
            n_columns="greatest(max(n_columns), 0)",
            n_records="count(n_fields)",
            n_short="count_if(n_fields < n_columns)",
            n_long="count_if(n_fields > n_columns)",
        )
    )


def audit_records(records: DataFrame, patient_kinds: Iterable[str]) -> DataFrame:
    """Report the status of each file in the validated `records`, with its ragged, bad-id and accepted record counts.

    Accepted records of the `patient_kinds` are orphans if no accepted `patients` record has their id.
    """
    is_valid = "record_no > 0 AND reason IS NULL"
    patient_id_expr = f"CASE WHEN {is_valid} AND {is_in('kind', patient_kinds)} THEN try_cast(get(values, 0) AS bigint) END"
    keys = aliased_exprs(is_record="record_no > 0", patient=patient_id_expr)
    counts = materialize(
        records.groupBy("file_name", "kind", "reason", *keys).count(), "counts"
    )
    known_patients = (
        counts.filter("kind = 'patients'")
        .selectExpr("patient", "true AS is_listed")
        .distinct()
    )
    return (
        join_lookup(counts, known_patients, "patient", "left")
        .groupBy("file_name", "kind")
        .agg(
            *aliased_exprs(
                status="coalesce(max(if(is_record, NULL, reason)), 'ok')",
                n_ragged=sum_where("count", "reason = 'ragged'"),
                n_bad_id=sum_where("count", "reason = 'bad_id'"),
                n_accepted=sum_where("count", "is_record AND reason IS NULL"),
                n_orphans=sum_where(
                    "count", "patient IS NOT NULL AND is_listed IS NULL"
                ),
            )
        )
    )


def practice_data_quality(
    observations: DataFrame, patients: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Count the observations failing each quality check per practice. Unknown patients count under a null practice.

    Row-level checks are aggregated map-side. Only duplicate detection shuffles the observations.
    """
    dedup_keys = ("e_patid", "obsdate", "value", "numunitid", "medcodeid")
    is_first = (
        f"row_number() OVER (PARTITION BY {', '.join(dedup_keys)} ORDER BY n_rows) = 1"
    )
    duplicates = (
        preaggregate_and_repartition(
            observations.select(*dedup_keys),
            ["e_patid", "obsdate", "medcodeid"],
            "medcodeid",
        )
        .selectExpr("e_patid", f"n_rows - int({is_first}) AS n_repeats")
        .filter("n_repeats > 0")
    )
    entry_delay = "datediff(enterdate, time)"
    conditions = {
        "n_rows": "true",
        "n_future": f"{entry_delay} < 0",
        "n_late": f"{entry_delay} > {LATE_AFTER_DAYS}",
        "n_unitless": f"numunitid IS NULL AND {null_if_outside_float32('value')} IS NOT NULL",
        "n_unmapped": "tier IS NULL",
    }
    flagged = (
        join_lookup(
            observations, code_map.select("medcodeid", "tier"), "medcodeid", "left"
        )
        .selectExpr("*", f"{day_month_year('obsdate')} AS time")
        .select("e_patid", *aliased_exprs(year="year(time)", **conditions))
    )
    patient_years = (
        union_all(flagged, duplicates)
        .groupBy(*aliased_exprs(subject_id="e_patid"), "year")
        .agg(
            *aliased_exprs(
                **{name: f"count_if({name})" for name in conditions},
                n_repeats=sum_where("n_repeats"),
            )
        )
    )
    return (
        patient_years.join(
            patients.select("subject_id", "e_pracid", "yob"), "subject_id", "left"
        )
        .groupBy("e_pracid")
        .agg(
            *aliased_exprs(
                n_rows="sum(n_rows)",
                n_undated=sum_where("n_rows", "year IS NULL"),
                n_before_birth=sum_where("n_rows", "year < yob"),
                **{
                    name: f"sum({name})"
                    for name in (
                        "n_future",
                        "n_late",
                        "n_unitless",
                        "n_unmapped",
                        "n_repeats",
                    )
                },
            )
        )
    )


def practice_lab_shifts(
    lab_results: DataFrame, patients: DataFrame, min_values: int = 30
) -> DataFrame:
    """Compare each practice's mean `clean_value` per term with the pooled values of all other practices.

    A practice is `shifted` if its mean is more than one standard deviation of those values from their mean.
    """
    practices = patients.select("subject_id", "e_pracid").filter("e_pracid IS NOT NULL")
    practice_stats = (
        join_lookup(
            lab_results.selectExpr(
                "subject_id", "term", "double(clean_value) AS value"
            ),
            practices,
            "subject_id",
        )
        .groupBy("e_pracid", "term")
        .agg(
            *aliased_exprs(
                n="count(*)",
                mean="avg(value)",
                variance="var_pop(value)",
                low="min(value)",
                high="max(value)",
            )
        )
    )
    practice_stats = materialize(practice_stats, "practices")
    centres = practice_stats.groupBy("term").agg(
        *aliased_exprs(centre="percentile_approx(mean, 0.5)")
    )
    moments = join_lookup(practice_stats, centres, "term").selectExpr(
        "*",
        "n * (mean - centre) AS offsets",
        "n * (variance + pow(mean - centre, 2)) AS squares",
        f"pmod(xxhash64(e_pracid), {_PRACTICE_GROUPS}) AS practice_group",
    )

    # Merge the rest of a practice's hash group with all other groups, so no task holds every row of a term.
    group_keys = ["term", "practice_group"]
    group_totals = moments.groupBy(*group_keys).agg(
        *aliased_exprs(
            **{
                name: f"{agg_func}({name})"
                for name, agg_func in _MOMENT_AGGREGATES.items()
            }
        )
    )
    other_group_totals = group_totals.select(
        *group_keys,
        *aliased_exprs(
            **{
                f"far_{name}": _leave_one_out_moment(name, *group_keys)
                for name in _MOMENT_AGGREGATES
            }
        ),
    )
    leave_one_out_exprs = {
        f"other_{name}": _MERGE_TEMPLATES[agg_func].format(
            f"far_{name}",
            _leave_one_out_moment(name, ", ".join(group_keys), "e_pracid"),
        )
        for name, agg_func in _MOMENT_AGGREGATES.items()
    }
    compared = moments.join(other_group_totals, group_keys).select(
        "*", *aliased_exprs(**leave_one_out_exprs)
    )
    sum_squared_deviations = "if(other_low < other_high, greatest(other_squares - pow(other_offsets, 2) / other_n, 0), 0)"
    return (
        compared.filter(f"n >= {min_values}")
        .selectExpr(
            "e_pracid",
            "term",
            "n",
            "mean",
            "centre + try_divide(other_offsets, other_n) AS other_mean",
            f"CASE WHEN other_n > 1 THEN sqrt({sum_squared_deviations} / (other_n - 1)) END AS other_std",
        )
        .selectExpr(
            "*",
            "coalesce(other_std > 0 AND abs(mean - other_mean) > other_std, false) AS shifted",
        )
    )


def _leave_one_out_moment(moment: str, partition_by: str, order_by: str) -> str:
    """Build a SQL expression that aggregates a moment over the rows before and after the current row.

    Subtracting the row from the total would lose precision for outliers, which are exactly the rows of interest.
    """
    agg_func = _MOMENT_AGGREGATES[moment]
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_exprs = (
        f"{agg_func}({moment}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {direction} {frame})"
        for direction in ("ASC", "DESC")
    )
    return _MERGE_TEMPLATES[agg_func].format(*window_exprs)
