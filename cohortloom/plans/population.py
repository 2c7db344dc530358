"""Population-wide records, exposed as lazy DataFrames derived from the input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import cleaning, codelists, cohort, drugs, extraction
from cohortloom.session import apply_defaults
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import InputTables


class Population:
    """All patients in the `data_dir` tables, with any revisions from `output_dir`. Tables are loaded on first use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = apply_defaults(spark)
        self.tables = InputTables(spark, data_dir, output_dir)

    def records(self, table_name: str) -> DataFrame:
        return self.tables[table_name]

    @cached_property
    def patients(self) -> DataFrame:
        return cohort.deduplicate_patients(self.tables["patients"])

    @cached_property
    def tumours(self) -> DataFrame:
        return cohort.standardize_registry(self.tables["cancer_registry"])

    @cached_property
    def events(self) -> DataFrame:
        """All observations as typed events with their raw codes."""
        return extraction.standardize_observations(self.records("observations"))

    @cached_property
    def code_map(self) -> DataFrame:
        codelists_df = self.tables["codelists"]
        dictionary_df = self.tables["medical_dictionary"]
        return materialize(
            codelists.build_code_map(codelists_df, dictionary_df), "code-map"
        )

    @cached_property
    def mapped_events(self) -> DataFrame:
        return codelists.map_codes(self.events, self.code_map)

    @cached_property
    def conditions(self) -> DataFrame:
        """Events mapped to curated terms, excluding lab tests."""
        return self.mapped_events.filter(codelists.IS_CONDITION)

    @cached_property
    def lab_results(self) -> DataFrame:
        """Lab events that have a value, with `clean_value` and `status` columns added."""
        return cleaning.convert_labs(
            self.mapped_events.filter(codelists.IS_LAB_RESULT),
            self.tables["cleaning_rules"],
        )

    @cached_property
    def clean_lab_results(self) -> DataFrame:
        return self.lab_results.filter("status = 'ok'")

    @cached_property
    def product_map(self) -> DataFrame:
        return drugs.build_product_map(self.tables["codelists"])

    @cached_property
    def prescriptions(self) -> DataFrame:
        return drugs.map_products(
            drugs.standardize_drug_issues(self.records("drug_issues")), self.product_map
        )


class StreamingPopulation(Population):
    """A population whose events and prescriptions are streaming DataFrames. All other tables are static."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        self.files_per_batch = files_per_batch

    def records(self, table_name: str) -> DataFrame:
        return self.tables.stream(table_name, self.files_per_batch)
