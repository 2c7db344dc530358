"""Streaming jobs for prescriptions. Results are independent of arrival order and batch size."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.analysis.drugs import labs_after_issues
from cohortloom.operators.drugs import COURSE_KEY, build_supply_intervals
from cohortloom.operators.extraction import dated, prefilter_by_subjects
from cohortloom.sources.scratch import materialize
from cohortloom.streaming.runner import RunningAggregate, StreamJob
from cohortloom.streaming.spells import stream_spell_changes
from cohortloom.streaming.tables import BatchTable, quarter_partition_expr


@dataclass
class SupplySpells(RunningAggregate):
    """Maintains spells of continuous supply from `prescriptions`. A late-arriving issue can merge two spells."""

    prescriptions: DataFrame

    KEYS = (*COURSE_KEY, "start_date")

    def rows(self) -> DataFrame:
        return stream_spell_changes(build_supply_intervals(self.prescriptions))


@dataclass
class LabsAfterIssues(StreamJob):
    """Joins drug issues to lab tests in the next four weeks, appending each pair once regardless of arrival order.

    Either side may arrive years late, so no records can be evicted. The distinct daily records of both sides are
    therefore stored in a table rather than in join state, and each batch joins its new records to the
    surrounding quarterly partitions.
    """

    prescriptions: DataFrame
    lab_events: DataFrame

    WITHIN_DAYS = 28
    DAYS = "subject_id bigint, is_issue boolean, name string, time date"
    MATCHES = "subject_id bigint, drug string, issue_date date, term string, test_date date, days_after int"

    @cached_property
    def days(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.folder}/days",
            self.DAYS,
            partition=quarter_partition_expr("time"),
        )

    @cached_property
    def matches(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/matches", self.MATCHES)

    def writers(self) -> dict[str, DataStreamWriter]:
        issues_df = self.prescriptions.selectExpr(
            "subject_id", "true AS is_issue", "drug AS name", "time"
        )
        labs_df = dated(self.lab_events).selectExpr(
            "subject_id", "false AS is_issue", "term AS name", "time"
        )
        return {"matches": self.each_batch(issues_df.unionByName(labs_df), self._match)}

    def read(self) -> DataFrame:
        return self.matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        def join_issues_to_labs(issues_df: DataFrame, labs_df: DataFrame) -> DataFrame:
            return labs_after_issues(
                issues_df.filter("is_issue").withColumnRenamed("name", "drug"),
                labs_df.filter("NOT is_issue").withColumnRenamed("name", "term"),
                self.WITHIN_DAYS,
            )

        incoming_df = materialize(batch_df.distinct(), "arrived")
        window_bounds_df = incoming_df.selectExpr(
            f"explode(array(time - {self.WITHIN_DAYS}, time + {self.WITHIN_DAYS})) AS time"
        )
        quarters = self.days.partitions_of(window_bounds_df)
        existing_df = prefilter_by_subjects(
            self.days.read(quarters, batches=f"batch < {batch_id}"), incoming_df
        )
        new_df = materialize(
            incoming_df.join(existing_df, batch_df.columns, "left_anti"), "new"
        )
        self.days.write(new_df, batch_id)
        self.matches.write(
            join_issues_to_labs(new_df, new_df.unionByName(existing_df)).union(
                join_issues_to_labs(existing_df, new_df)
            ),
            batch_id,
        )
