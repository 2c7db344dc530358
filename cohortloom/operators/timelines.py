"""Timeline construction: derived birth and diagnosis events, deduplication and event ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions import codes
from cohortloom.functions.sql import aliased_exprs, quote
from cohortloom.operators.gathering import preaggregate_and_repartition
from cohortloom.operators.ranking import union_all

SAME_DAY_KEY = ("subject_id", "time", "kind", "term")

# Among events with the same day and term, keep the one that sorts first by these fields.
_DEDUPE_ORDER = (
    "numeric_value IS NULL, code, numeric_value, numunitid IS NULL, numunitid"
)
_BEST_EVENT_FIELDS = ("best.code", "best.numeric_value", "best.numunitid")


def build_birth_events(subjects: DataFrame) -> DataFrame:
    """Build one birth event per subject, dated 1 January of `yob`, or with a null time if `yob` is unknown."""
    birth_code = quote(codes.BIRTH_CODE)
    return subjects.selectExpr(
        "subject_id",
        "make_date(yob, 1, 1) AS time",
        f"{birth_code} AS code",
        f"{birth_code} AS kind",
        f"{birth_code} AS term",
    )


def build_diagnosis_events(subjects: DataFrame, cancer_type: str) -> DataFrame:
    """Build one diagnosis event per subject with a `cancerdate`. Models must drop it to avoid label leakage."""
    return subjects.filter("cancerdate IS NOT NULL").selectExpr(
        "subject_id",
        "cancerdate AS time",
        f"{quote(codes.diagnosis_code(cancer_type))} AS code",
        "'MEDICAL' AS kind",
        f"{quote(codes.diagnosis_term(cancer_type))} AS term",
    )


def order_timelines(events: DataFrame) -> DataFrame:
    """Sort by subject and timeline sort key, with the birth first even if another event predates it.

    The last two sort keys let Spark split one subject's day, and even identical rows, across partitions.
    """
    keyed = events.selectExpr(
        "*", f"{codes.TIMELINE_SORT_KEY} AS _slot", "spark_partition_id() AS _source"
    )
    return keyed.orderBy("subject_id", "_slot", "code", "_source").drop(
        "_slot", "_source"
    )


def with_positions(events: DataFrame) -> DataFrame:
    """Add `position`: 1 plus the number of the subject's events with a lower timeline sort key.

    The window sorts only daily counts, so its size per subject is bounded by the number of days
    rather than the number of events.
    """
    keyed = events.selectExpr("*", f"{codes.TIMELINE_SORT_KEY} AS _slot")
    positions = (
        keyed.groupBy("subject_id", "_slot")
        .count()
        .selectExpr(
            "subject_id",
            "_slot",
            "sum(count) OVER (PARTITION BY subject_id ORDER BY _slot) - count + 1 AS position",
        )
    )
    return keyed.join(positions, ["subject_id", "_slot"]).selectExpr(
        *events.columns, "position"
    )


def nullify_lifestyle_values(events: DataFrame) -> DataFrame:
    """Set `numeric_value` to null for smoking and drinking events, where it has no consistent meaning."""
    return events.withColumn(
        "numeric_value",
        F.expr(f"if({codes.is_lifestyle('term')}, NULL, numeric_value)"),
    )


def get_first_lifestyle_events(events: DataFrame) -> DataFrame:
    """Return the first event per subject and lifestyle term, with a null value and the event count in `n_events`."""
    lifestyle_events = nullify_lifestyle_values(
        events.filter(codes.is_lifestyle("term"))
    )
    return (
        lifestyle_events.groupBy("subject_id", "term")
        .agg(
            *aliased_exprs(
                best=f"min(struct(time, {_DEDUPE_ORDER}))", n_events="count(*)"
            )
        )
        .selectExpr("subject_id", "term", "best.time", *_BEST_EVENT_FIELDS, "n_events")
    )


def dedupe_same_day(events: DataFrame) -> DataFrame:
    """Deduplicate to one event per subject, day, kind and term. `events` may be a streaming DataFrame.

    Events with a non-null value are preferred; ties are broken by the lowest code, value and unit.
    """
    # Grouping by term first emits runs of identical strings, which keeps a downstream shuffle small.
    grouped = _preaggregate_same_day(events).groupBy(
        "term", "subject_id", "time", "kind"
    )
    return grouped.agg(*aliased_exprs(best=f"min(struct({_DEDUPE_ORDER}))")).selectExpr(
        *SAME_DAY_KEY, *_BEST_EVENT_FIELDS
    )


def _preaggregate_same_day(events: DataFrame) -> DataFrame:
    """Pre-aggregate events, with row counts in `n_rows`, and partition them by subject, day, kind and term."""
    return preaggregate_and_repartition(
        events.select(*SAME_DAY_KEY, "numeric_value", "numunitid", "code"),
        SAME_DAY_KEY,
        "code",
    )


def summarize_same_day_groups(events: DataFrame) -> DataFrame:
    """Return the rows kept by `dedupe_same_day`, with each group's `n_rows` and distinct value count `n_values`."""
    # The window and the aggregation share a single sort.
    previous_value = f"lag(numeric_value) OVER (PARTITION BY {', '.join(SAME_DAY_KEY)} ORDER BY numeric_value NULLS FIRST)"
    return (
        _preaggregate_same_day(events)
        .selectExpr(
            "*", f"numeric_value IS DISTINCT FROM {previous_value} AS is_new_value"
        )
        .groupBy(*SAME_DAY_KEY)
        .agg(
            *aliased_exprs(
                best=f"min(struct({_DEDUPE_ORDER}))",
                n_rows="sum(n_rows)",
                n_values="count_if(is_new_value)",
            )
        )
        .selectExpr(*SAME_DAY_KEY, *_BEST_EVENT_FIELDS, "n_rows", "n_values")
    )


def dedupe_events(events: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate lifestyle terms as in `get_first_lifestyle_events` and other terms as in `dedupe_same_day`.

    This needs only one shuffle, because each lifestyle term is grouped across all days. Values are cast
    to 32-bit floats. The retained row's `tie_breakers` are available as fields of `best`.
    """
    return (
        events.groupBy(
            "subject_id",
            *aliased_exprs(day=f"if({codes.is_lifestyle('term')}, NULL, time)"),
            "kind",
            "term",
        )
        .agg(
            *aliased_exprs(
                best=f"min(struct({', '.join(['time', _DEDUPE_ORDER, *tie_breakers])}))"
            )
        )
        .selectExpr(
            "subject_id",
            "best.time",
            "best.code",
            "float(best.numeric_value) AS numeric_value",
            "string(NULL) AS text_value",
            "best.numunitid",
            "kind",
            "term",
            "best",
        )
    )


def build_timelines(
    mapped_events: DataFrame, subjects: DataFrame, cancer_type: str
) -> DataFrame:
    """Union the subjects' mapped events with their birth and diagnosis events, then deduplicate."""
    derived_events = build_birth_events(subjects), build_diagnosis_events(
        subjects, cancer_type
    )
    return dedupe_events(
        union_all(nullify_lifestyle_values(mapped_events), *derived_events)
    ).drop("best")
