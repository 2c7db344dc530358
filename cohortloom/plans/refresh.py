"""Incremental refresh of a study's extracted events as new deliveries of observations arrive.

Each delivery is written as a new delta version, and existing files are never rewritten. A delta contains:

    events      distinct rows with their `repeats` count; for controls, this includes rows outside the window
    retracted   tombstones: the `row_id`s of any earlier rows that the delivery corrects or deletes
    windows     the window of each affected subject
    changes     the number of in-window events added and removed per affected subject

Reads join the non-retracted rows to each subject's latest window (merge-on-read). Moving a control's window after a
new observation therefore takes one small row, and write volume scales with the delivery, not with the stored data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.sql import aliased_exprs, sum_where
from cohortloom.operators import extraction
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import last_per_key
from cohortloom.settings import StudyDesign
from cohortloom.sources import schemas
from cohortloom.sources.outputs import VersionedFolder, version_number
from cohortloom.sources.scratch import materialize, scratch_scope
from cohortloom.sources.tables import empty_table

_CONTENT_COLUMNS = [*schemas.column_types(schemas.EVENTS), "enterdate"]
_ROW_KEY = ["version", "row_id"]
_PART_SCHEMAS = {
    "events": f"{schemas.EVENTS}, enterdate date, repeats bigint, version int, row_id bigint",
    "retracted": "version int, row_id bigint",
    "windows": "subject_id bigint, is_case int, window_start date, window_end date, version int",
}
_CHANGES_SCHEMA = "subject_id bigint, is_case int, n_before bigint, n_after bigint, n_added bigint, n_removed bigint"


def _row_hash_expr(columns: str) -> str:
    """Return a SQL row hash expression, cast to decimal so that summing it over a table does not overflow."""
    return f"cast(xxhash64(to_json(struct({columns}))) AS decimal(19))"


class _RefreshState(NamedTuple):
    """Version metadata: a fingerprint of subjects and window settings, each part's versions and appended deliveries."""

    basis: list
    events: list[int]
    retracted: list[int]
    windows: list[int]
    deliveries: list[str]


class RefreshableEvents(VersionedFolder):
    """The in-window events of `subjects` across all deliveries ingested so far.

    Changing the subjects or window settings invalidates the stored data, so all deliveries must be ingested again.
    """

    def __init__(
        self, spark: SparkSession, path: str, subjects: DataFrame, design: StudyDesign
    ) -> None:
        super().__init__(spark, path)
        self.subjects = subjects.select("subject_id", "is_case", "cancerdate")
        self._years = design.lookback_years, design.control_lag_years
        (checksum,) = self.subjects.selectExpr(
            f"string(sum({_row_hash_expr('*')}))"
        ).collect()[0]
        self._basis = [checksum, *self._years]

    def read(self) -> DataFrame:
        """Return the events within the current windows, including duplicates."""
        state = _RefreshState(**self.note())
        in_window = join_lookup(
            self._rows(state), self._windows(state), "subject_id"
        ).filter(extraction.IN_WINDOW)
        # Explode in two steps, in chunks of 1000, to avoid building a huge array for a heavily duplicated row.
        chunks = in_window.selectExpr(
            "*", "explode(sequence(repeats, 1L, -1000L)) AS remaining"
        )
        exploded = chunks.selectExpr(
            "*",
            "subject_id AS e_patid",
            "explode(sequence(1L, least(remaining, 1000)))",
        )
        return schemas.conform(exploded, schemas.EXTRACTED_EVENTS)

    def merge(
        self, observations: DataFrame, enterdate_filter: str = "true"
    ) -> DataFrame:
        """Sync the stored rows matching `enterdate_filter`, a SQL predicate on `enterdate`, with `observations`.

        Only the diff is written: new rows, additional duplicates and deletions. It is computed only for subjects
        whose checksum differs. Returns the changes to each subject's in-window events.
        """
        state = self._state()
        with scratch_scope(self.spark):
            incoming = self._offered(observations.filter(enterdate_filter))
            if not state.events:
                return self._add_delta(state, incoming)
            existing = (
                self._rows(state)
                .filter(enterdate_filter)
                .selectExpr(*_CONTENT_COLUMNS, "repeats AS old", "0L AS new")
            )
            combined = existing.union(materialize(incoming, "offered"))
            checksums = combined.groupBy("subject_id").agg(
                *aliased_exprs(
                    balance=f"sum((new - old) * {_row_hash_expr(', '.join(_CONTENT_COLUMNS))})"
                )
            )
            changed_ids = materialize(
                checksums.filter("balance != 0").select("subject_id"), "differing"
            )
            return self._add_delta(
                state, extraction.get_cohort_events(combined, changed_ids)
            )

    def append(self, observations: DataFrame, delivery_id: str) -> DataFrame:
        """Append a delivery without diffing against stored rows. No-op if `delivery_id` was already appended."""
        state = self._state()
        if delivery_id in state.deliveries:
            return empty_table(self.spark, _CHANGES_SCHEMA)
        with scratch_scope(self.spark):
            updated_state = state._replace(deliveries=[*state.deliveries, delivery_id])
            return self._add_delta(updated_state, self._offered(observations))

    def compact(self, max_deltas: int = 1) -> None:
        """Compact the deltas into one if there are more than `max_deltas`. The old deltas become `superseded`."""
        state = self._state()
        if len(state.windows) <= max_deltas:
            return
        with scratch_scope(self.spark), self.new_version(
            metadata := state._asdict()
        ) as version_dir:
            compacted = (
                self._rows(state)
                .groupBy(*_CONTENT_COLUMNS)
                .agg(*aliased_exprs(repeats="sum(repeats)"))
            )
            metadata.update(
                events=[self._write("events", compacted, version_dir)], retracted=[]
            )
            metadata.update(
                windows=[self._write("windows", self._windows(state), version_dir)]
            )

    def _state(self) -> _RefreshState:
        is_valid = self.exists() and self.note()["basis"] == self._basis
        return (
            _RefreshState(**self.note())
            if is_valid
            else _RefreshState(self._basis, [], [], [], [])
        )

    def _offered(self, observations: DataFrame) -> DataFrame:
        """Return the subjects' dated events, excluding those that can never fall within a window."""
        events = extraction.standardize_observations(observations, keep=["enterdate"])
        start, end = extraction.case_window("cancerdate", self._years[0]).values()
        cohort_events = extraction.dated(
            extraction.get_cohort_events(events, self.subjects)
        )
        eligible = cohort_events.filter(
            f"is_case = 0 OR time BETWEEN {start} AND {end}"
        )
        return eligible.selectExpr(*_CONTENT_COLUMNS, "0L AS old", "1L AS new")

    def _add_delta(self, before: _RefreshState, df: DataFrame) -> DataFrame:
        """Write a delta for the rows whose `old` and `new` counts differ, and return the per-subject changes."""
        counts = df.groupBy(*_CONTENT_COLUMNS).agg(
            *aliased_exprs(old="sum(old)", repeats="sum(new)")
        )
        diff = materialize(counts.filter("old != repeats"), "difference")
        if before.events and diff.isEmpty():
            return empty_table(self.spark, _CHANGES_SCHEMA)

        with self.new_version(metadata := before._asdict()) as version_dir:
            metadata["events"] = [
                *before.events,
                self._write("events", diff.filter("repeats > 0"), version_dir),
            ]
            # Use a struct as the join key so that null fields compare equal.
            key_expr = f"struct({', '.join(_CONTENT_COLUMNS)}) AS content"
            stale_keys = diff.filter("old > 0").selectExpr(key_expr)
            if before.events and not stale_keys.isEmpty():
                retracted = join_lookup(
                    self._rows(before).selectExpr(*_ROW_KEY, key_expr),
                    stale_keys,
                    "content",
                    "left_semi",
                )
                metadata["retracted"] = [
                    *before.retracted,
                    self._write("retracted", retracted, version_dir),
                ]
            affected_ids = diff.select("subject_id").distinct()
            affected_subjects = materialize(
                self.subjects.join(affected_ids, "subject_id"), "touched"
            )
            windows = extraction.compute_trajectory_bounds(
                affected_subjects, self._rows(_RefreshState(**metadata)), *self._years
            )
            metadata["windows"] = [
                *before.windows,
                self._write("windows", windows, version_dir),
            ]
            self._changes(before, _RefreshState(**metadata)).write.parquet(
                f"{version_dir}/changes"
            )
        return self.spark.read.schema(_CHANGES_SCHEMA).parquet(f"{version_dir}/changes")

    def _changes(self, before: _RefreshState, after: _RefreshState) -> DataFrame:
        """Count in-window events before and after the latest delta, for each subject whose events changed."""
        new_windows = self._read("windows", after.windows[-1:]).drop("version")
        old_windows = self._windows(before).selectExpr(
            "subject_id", "window_start AS old_start", "window_end AS old_end"
        )
        events = self._read("events", after.events)
        for flag_col, state in (("was_gone", before), ("is_gone", after)):
            if state.retracted:
                retracted = self._read("retracted", state.retracted).selectExpr(
                    "*", f"true AS {flag_col}"
                )
                events = join_lookup(events, retracted, _ROW_KEY, "left")
            else:
                events = events.selectExpr("*", f"boolean(NULL) AS {flag_col}")
        in_old_window = f"version < {after.events[-1]} AND was_gone IS NULL AND time BETWEEN old_start AND old_end"
        in_new_window = f"is_gone IS NULL AND {extraction.IN_WINDOW}"
        return (
            extraction.get_cohort_events(
                events, new_windows.join(old_windows, "subject_id", "left")
            )
            .groupBy("is_case", *schemas.column_types(schemas.EVENTS))
            .agg(
                *aliased_exprs(
                    old=sum_where("repeats", in_old_window),
                    new=sum_where("repeats", in_new_window),
                )
            )
            .groupBy("subject_id", "is_case")
            .agg(
                *aliased_exprs(n_before="sum(old)", n_after="sum(new)"),
                *aliased_exprs(
                    n_added="sum(greatest(new - old, 0))",
                    n_removed="sum(greatest(old - new, 0))",
                ),
            )
            .filter("n_added + n_removed > 0")
        )

    def _rows(self, state: _RefreshState) -> DataFrame:
        events = self._read("events", state.events)
        if not state.retracted:
            return events
        return join_lookup(
            events, self._read("retracted", state.retracted), _ROW_KEY, "left_anti"
        )

    def _windows(self, state: _RefreshState) -> DataFrame:
        windows = self._read("windows", state.windows)
        return (
            last_per_key(windows, ["subject_id"], "version")
            if len(state.windows) > 1
            else windows
        ).drop("version")

    def _read(self, part: str, versions: list[int]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, _PART_SCHEMAS[part])
        return self.spark.read.schema(_PART_SCHEMAS[part]).parquet(
            *(f"{self.version(v)}/{part}" for v in versions)
        )

    def _write(self, part: str, df: DataFrame, version_dir: str) -> int:
        """Write one part of a version, assigning surrogate keys to new rows, and return the version number."""
        version = version_number(version_dir)
        if "version" not in df.columns:
            df = df.selectExpr(
                "*", f"{version} AS version", "monotonically_increasing_id() AS row_id"
            )
        schemas.conform(df, _PART_SCHEMAS[part]).write.parquet(f"{version_dir}/{part}")
        return version

    def _needed(self) -> list[str]:
        return (
            [self.current(), *map(self.version, self.note()["events"])]
            if self.exists()
            else []
        )
