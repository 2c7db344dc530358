"""Streaming jobs for observations. Results are independent of arrival order and batch size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.extraction import control_window, dated, filter_to_windows
from cohortloom.operators.timelines import SAME_DAY_KEY, dedupe_same_day
from cohortloom.sources import schemas
from cohortloom.streaming.runner import IncrementalMergeJob, RunningAggregate, StreamJob
from cohortloom.streaming.tables import quarter_partition_expr


@dataclass
class CaseEvents(StreamJob):
    """Appends the `mapped` events that fall within one of the `windows`, partitioned by `split`."""

    mapped: DataFrame
    windows: DataFrame

    SCHEMA = "subject_id bigint, split string, time date, code string, numeric_value double, numunitid bigint"

    def writers(self) -> dict[str, DataStreamWriter]:
        events_df = schemas.conform(
            filter_to_windows(self.mapped, self.windows), self.SCHEMA
        )
        return {"events": self.append_to("events", events_df).partitionBy("split")}

    def read(self) -> DataFrame:
        return self.appended("events", self.SCHEMA)


@dataclass
class SameDayDeduplicator(IncrementalMergeJob):
    """Deduplicates dated `mapped` events by patient, day and term.

    A higher-priority reading replaces the stored one, no matter how late it arrives.
    """

    mapped: DataFrame

    KEYS = GROUP = SAME_DAY_KEY
    PARTITION = quarter_partition_expr("time")

    def rows(self) -> DataFrame:
        return dated(self.mapped).select(
            *self.KEYS, "code", "numeric_value", "numunitid"
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return dedupe_same_day(df)


@dataclass
class ControlWindows(RunningAggregate):
    """Tracks each patient's first and last event dates in `events`, and the window they would have as a control."""

    events: DataFrame
    lookback_years: int = 5
    lag_years: int = 1

    KEYS = ("subject_id",)

    def rows(self) -> DataFrame:
        summary_df = self.events.groupBy(*self.KEYS).agg(
            *aliased_exprs(
                n_rows="count(*)", first_event="min(time)", last_event="max(time)"
            )
        )
        return summary_df.select(
            "*",
            *aliased_exprs(
                **control_window("last_event", self.lookback_years, self.lag_years)
            ),
        )


@dataclass
class MonthlyLabQuality(RunningAggregate):
    """Tracks accepted and rejected counts, mean and max of lab `results` per test and month, and quarantines rejects."""

    results: DataFrame

    KEYS = ("term", "month_start")
    REJECTED = "subject_id bigint, time date, term string, numunitid bigint, numeric_value double, status string"

    def rows(self) -> DataFrame:
        return (
            dated(self.results)
            .groupBy("term", *aliased_exprs(month_start="trunc(time, 'month')"))
            .agg(
                *aliased_exprs(
                    n_ok="count_if(status = 'ok')",
                    n_rejected="count_if(status != 'ok')",
                    mean="avg(clean_value)",
                    max="double(max(clean_value))",
                )
            )
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        rejected_df = schemas.conform(
            self.results.filter("status != 'ok'"), self.REJECTED
        )
        return {
            **super().writers(),
            "rejected": self.append_to("rejected", rejected_df),
        }

    def rejected(self) -> DataFrame:
        return self.appended("rejected", self.REJECTED)
