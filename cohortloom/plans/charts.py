"""Patient charts: every patient's full raw record in readable form, stored for fast single-patient lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.analysis.timelines import trajectory_audit
from cohortloom.operators.codelists import get_dictionary_field
from cohortloom.operators.extraction import (
    standardize_observations,
    compute_trajectory_bounds,
)
from cohortloom.operators.joins import join_lookup, is_broadcastable, filter_by_patients
from cohortloom.operators.lookups import get_lookup_list
from cohortloom.operators.ranking import union_all
from cohortloom.plans.population import Population
from cohortloom.settings import StudyDesign
from cohortloom.sources import schemas
from cohortloom.sources.outputs import ParquetTable, partition_by_range
from cohortloom.sources.scratch import materialize

_CALENDAR_START = date(1900, 1, 1)
_CALENDAR_END = date(2100, 1, 1)


def build_chart_entries(population: Population) -> DataFrame:
    """Build one row per observation, prescription and tumour, with its table name as `source`.

    Duplicate, undated and unrecognized records are all kept. Each code has at most one description, so duplicates in
    the lookup tables cause no join fan-out.

    The entries are range-partitioned by patient. If the lookups can be broadcast, the raw records are partitioned and
    sorted before enrichment, so each is enriched only once and descriptions are never shuffled or sorted.
    """
    tables = population.tables
    terms = get_dictionary_field(tables["medical_dictionary"], "term", "description")
    products = population.product_map.selectExpr(
        "code AS medcodeid", "term AS description"
    )
    descriptions = materialize(_union_with_origin(terms, products), "descriptions")
    units = materialize(_build_unit_lookup(tables["lookups"]), "units")
    can_broadcast = is_broadcastable(descriptions) and is_broadcastable(units)

    # Map drug issues and tumours onto the observation columns.
    records = _union_with_origin(
        tables["observations"].select(
            "e_patid", "obsdate", "medcodeid", "value", "numunitid"
        ),
        tables["drug_issues"].selectExpr(
            "e_patid", "issuedate AS obsdate", "prodcodeid AS medcodeid", "duration"
        ),
        population.tumours.selectExpr(
            "subject_id AS e_patid", "cancerdate", "site AS medcodeid"
        ),
    )
    records = _sort_by_patient(records) if can_broadcast else records
    records = records.join(
        F.broadcast(_build_date_lookup(population.spark)), "obsdate", "left"
    )
    events = standardize_observations(
        records, keep=["origin", "duration", "cancerdate", "day"]
    )
    enriched = join_lookup(
        events, descriptions, ["origin", "medcodeid"], "left"
    ).selectExpr(
        "* EXCEPT (time)",
        "coalesce(cancerdate, day, time) AS time",
        "elt(origin, 'observations', 'drug_issues', 'cancer_registry') AS source",
        "medcodeid AS raw_code",
    )
    entries = schemas.conform(
        join_lookup(enriched, units, "numunitid", "left"), schemas.CHARTS
    )
    return entries if can_broadcast else partition_by_range(entries, ["subject_id"])


def _union_with_origin(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames, tagging each row with the 1-based index of its input as `origin`."""
    return union_all(
        *(df.selectExpr("*", f"{index} AS origin") for index, df in enumerate(dfs, 1))
    )


def _sort_by_patient(records: DataFrame) -> DataFrame:
    """Sort records by patient. Broadcast joins preserve this order, and a single numeric key allows radix sort."""
    sorted_records = partition_by_range(records, ["e_patid"]).sortWithinPartitions(
        "e_patid"
    )
    # The optimizer eliminates a sort before a join unless a nondeterministic step, like this filter, separates them.
    return sorted_records.filter("spark_partition_id() >= 0")


def _build_date_lookup(spark: SparkSession) -> DataFrame:
    """Map standard `obsdate` strings to their `day`. A lookup is cheaper than parsing, which remains the fallback."""
    day_offsets = spark.range((_CALENDAR_END - _CALENDAR_START).days, numPartitions=1)
    days = day_offsets.selectExpr(f"date'{_CALENDAR_START}' + int(id) AS day")
    return days.selectExpr(
        "array_join(reverse(split(string(day), '-')), '/') AS obsdate", "day"
    )


def _build_unit_lookup(lookups: DataFrame) -> DataFrame:
    """Map each `numunitid` to its `unit_name`. Only canonical integer codes match: `4` does, but `04` does not."""
    units = get_lookup_list(lookups, "unit").selectExpr(
        "*", "try_cast(code AS bigint) AS numunitid"
    )
    return units.filter("code = string(numunitid)").selectExpr(
        "numunitid", "label AS unit_name"
    )


class PatientCharts(ParquetTable):
    """The output of `build_chart_entries`, clustered by patient.

    Lookup methods are read-only and take DataFrames of `subject_id`s.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.CHARTS, cluster_by=("subject_id",))

    def build(self, population: Population) -> DataFrame:
        """Overwrite the table with the population's charts and return the stored rows."""
        entries = build_chart_entries(population)
        with self.new_version() as version_dir:
            self._write_ranges(entries, version_dir)
        return self.read_files(version_dir)

    def fetch(self, requested_ids: DataFrame) -> DataFrame:
        """Return the requested patients' entries, ordered by patient and time with nulls last.

        A patient with no entries gets a single row with `found` set to false.
        """
        distinct_ids = materialize(
            requested_ids.select("subject_id").distinct(), "requested"
        )
        entries = filter_by_patients(self.read(), distinct_ids).selectExpr(
            "subject_id", "true AS found", "* EXCEPT (subject_id)"
        )
        missing_ids = distinct_ids.join(
            entries.select("subject_id").distinct(), "subject_id", "left_anti"
        )
        combined = union_all(entries, missing_ids.selectExpr("*", "false AS found"))
        return combined.orderBy(
            "subject_id", F.asc_nulls_last("time"), "source", "raw_code"
        )

    def trajectories(
        self, requested_ids: DataFrame, subjects: DataFrame, design: StudyDesign
    ) -> DataFrame:
        """Run `trajectory_audit` for the requested patients in `subjects`, reading only that table and their charts."""
        members = materialize(filter_by_patients(subjects, requested_ids), "members")
        events = (
            filter_by_patients(self.read(), members)
            .filter("source = 'observations'")
            .select("subject_id", "time")
        )
        events = materialize(events, "events")
        windows = compute_trajectory_bounds(
            members, events, design.lookback_years, design.control_lag_years
        )
        return trajectory_audit(events, materialize(windows, "windows"))
