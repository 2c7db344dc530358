"""Staged execution of a study, where each stage persists its output for downstream stages.

| Stage | Output in the study directory                                 |
|-------|---------------------------------------------------------------|
| 1     | `cohort`; members are also merged into the shared subject log |
| 2     | `subjects`, and the `record_spans` used to compute windows    |
| 3a    | `extracted_events`                                            |
| 3b    | `sorted_events`                                               |
| 3c    | `shards`                                                      |
| 4a    | `measurement_profile`                                         |
| 4b    | `rules_template`                                              |
| 5     | `cleaned_shards`                                              |

Patients listed in `withdrawn` still count in sampling, split and shard assignment, but no stage writes their rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortloom.analysis import tracing
from cohortloom.functions.sql import inline_rows, aliased_exprs, sum_where
from cohortloom.operators import cleaning, curation, extraction, splits, timelines
from cohortloom.operators.codelists import with_code_parts
from cohortloom.operators.joins import join_lookup, filter_by_patients
from cohortloom.operators.ranking import union_all
from cohortloom.plans.population import Population
from cohortloom.plans.study import Study
from cohortloom.plans.subject_log import SubjectLog
from cohortloom.settings import StudySettings
from cohortloom.sources import schemas
from cohortloom.sources.outputs import (
    CsvTable,
    MissingOutputError,
    ParquetTable,
    StoredTable,
    version_number,
)
from cohortloom.sources.scratch import materialize
from cohortloom.sources.shards import ShardedTable

logger = logging.getLogger(__name__)

STAGE_GROUPS = {
    "all": ("1", "2", "3a", "3b", "3c", "5"),
    "3": ("3a", "3b", "3c", "5"),
    "4": ("4a", "4b"),
}
INTERMEDIATE_STAGES = ("3a", "3b")

# The first stage affected by each setting. Unlisted settings affect all stages.
_FIRST_STAGE_BY_SETTING = {
    "trust_hospital_unknown": "2",
    "lookback_years": "3a",
    "control_lag_years": "3a",
    "shard_size": "3c",
    "outlier_deviations": "5",
    "bounds_from_training": "5",
}


class Stage(NamedTuple):
    """A pipeline stage: `action` writes `output` with the given metadata, from upstream outputs and input tables."""

    action: Callable[[dict], None]
    output: StoredTable
    inputs: tuple[StoredTable | str, ...]


class StoredStudy:
    """The pipeline stages and persisted outputs of the study configured by `settings`."""

    def __init__(
        self,
        spark: SparkSession,
        settings: StudySettings,
        population: Population | None = None,
    ) -> None:
        self.settings = settings
        self.population = population or Population(
            spark, settings.data_dir, settings.output_dir
        )
        self.tables = self.population.tables
        self.log = SubjectLog(spark, f"{settings.output_dir}/subject_log")
        self.plan = Study(self.population, settings.design, self.log)

        self.cohort = CsvTable(spark, self.path("cohort"), schemas.COHORT)
        self.subjects = CsvTable(spark, self.path("subjects"), schemas.SUBJECTS)
        self.record_spans = ParquetTable(
            spark, self.path("record_spans"), schemas.RECORD_SPANS
        )
        self.extracted_events = ParquetTable(
            spark, self.path("extracted_events"), schemas.EXTRACTED_EVENTS
        )
        self.sorted_events = ParquetTable(
            spark, self.path("sorted_events"), schemas.EVENTS, max_rows=100_000
        )
        self.shards = ShardedTable(spark, self.path("shards"), schemas.SHARD)
        self.profile = CsvTable(
            spark, self.path("measurement_profile"), schemas.PROFILE
        )
        self.rules_template = CsvTable(
            spark, self.path("rules_template"), schemas.RULES_TEMPLATE
        )
        self.cleaned_shards = ShardedTable(
            spark, self.path("cleaned_shards"), schemas.CLEANED_SHARD
        )
        self.full_history = ParquetTable(
            spark, self.path("full_history"), schemas.FULL_HISTORY, max_rows=100_000
        )
        self.drug_shards = ShardedTable(
            spark, self.path("drug_shards"), schemas.DRUG_SHARD
        )
        self.withdrawn = ParquetTable(
            spark, self.path("withdrawn"), "subject_id bigint"
        )

        patient_tables = ("patients", "cancer_registry", "predefined_cases")
        event_source = (
            self.sorted_events if settings.keep_intermediates else "observations"
        )
        self._stages = {
            "1": Stage(
                self._define_cohort, self.cohort, (*patient_tables, "subject_log")
            ),
            "2": Stage(
                self._build_subjects,
                self.subjects,
                (self.cohort, *patient_tables, "observations", "lookups"),
            ),
            "3a": Stage(
                self._extract_events,
                self.extracted_events,
                (self.subjects, "observations"),
            ),
            "3b": Stage(
                self._sort_events,
                self.sorted_events,
                (self.subjects, self.extracted_events),
            ),
            "3c": Stage(
                self._build_shards,
                self.shards,
                (self.subjects, event_source, "codelists", "medical_dictionary"),
            ),
            "4a": Stage(self._profile_measurements, self.profile, (self.shards,)),
            "4b": Stage(
                self._create_rules_template,
                self.rules_template,
                (self.profile, "lookups"),
            ),
            "5": Stage(
                self._clean_shards, self.cleaned_shards, (self.shards, "cleaning_rules")
            ),
        }

    def path(self, name: str) -> str:
        return f"{self.settings.study_dir}/{name}"

    def output(self, stage: str) -> StoredTable:
        if stage not in self._stages:
            raise LookupError(
                f"unknown stage {stage!r}; choose from {', '.join(self._stages)}"
            )
        return self._stages[stage].output

    def notes(self) -> dict[str, dict]:
        """Return the metadata (settings and inputs) recorded by each completed stage, in stage order."""
        return {
            name: stage.output.note()
            for name, stage in self._stages.items()
            if stage.output.exists()
        }

    def changed_inputs(self, output: StoredTable) -> list[str]:
        """List the settings, tables and outputs that changed since `output` or any upstream output was built."""
        completed = (
            name for name in self._stages_up_to(output) if self.output(name).exists()
        )
        metadata_pairs = (
            (self._note(name), self.output(name).note()) for name in completed
        )
        return sorted(
            {
                key
                for current, stored in metadata_pairs
                for key in current
                if current[key] != stored.get(key)
            }
        )

    def run(self, *stages: str, resume: bool = False) -> dict[str, bool]:
        """Run stages or `STAGE_GROUPS` in the given order (all by default) and return whether each was reused.

        With `resume`, a completed stage is skipped if its settings and inputs are unchanged.
        Raises `MissingOutputError` if a required upstream stage has never completed.
        """
        reused = {}
        for name in self._expand(stages or ("all",)):
            stage = self._stages[name]
            metadata = self._note(name)
            reused[name] = resume and self._is_done(name, metadata)
            logger.info(
                "stage %s: %s",
                name,
                "reusing its output" if reused[name] else "running",
            )
            if not reused[name]:
                stage.action(metadata)
        return reused

    def require(self, output: StoredTable) -> StoredTable:
        """Bring an output up to date, running only the stale or missing stages in its lineage."""
        self.run(*self._stages_up_to(output), resume=True)
        return output

    def rebuild(self, output: StoredTable) -> StoredTable:
        """Force a rebuild of an output after bringing its upstream outputs up to date."""
        *upstream, target = self._stages_up_to(output)
        for name in upstream:
            self.run(name, resume=True)
        self.run(target)
        return output

    def is_current(self, output: StoredTable) -> bool:
        """Return whether an output and all its upstream outputs match the current settings and tables."""
        return all(map(self._is_done, self._stages_up_to(output)))

    def release(self) -> DataFrame:
        """Return the up-to-date cleaned shards. Raises `MissingOutputError` if there are no cleaning rules."""
        if not self.is_current(self.require(self.cleaned_shards)):
            raise MissingOutputError(
                f"there are no rules to clean the shards in {self.settings.study_dir} by"
            )
        return self.cleaned_shards.read()

    def remaining(self, df: DataFrame) -> DataFrame:
        """Filter out withdrawn patients, matching on `subject_id` if present and `e_patid` otherwise."""
        if not self.withdrawn.exists():
            return df
        join_key = "subject_id" if "subject_id" in df.columns else "e_patid"
        return join_lookup(
            df, self.withdrawn.read().toDF(join_key), join_key, "left_anti"
        ).select(*df.columns)

    def withdrawal_note(self) -> dict:
        """Return the metadata entry for the current version of the withdrawal list, if one exists."""
        return (
            {"withdrawn": version_number(self.withdrawn.current())}
            if self.withdrawn.exists()
            else {}
        )

    def extract_full_history(self) -> DataFrame:
        """Write the subjects' full history up to diagnosis, for studies that do not use a window."""
        history = extraction.censor_at_index(
            self.population.events, self.subjects.read()
        )
        return self.full_history.write(
            history.withColumnRenamed("subject_id", "e_patid"), self.withdrawal_note()
        )

    def build_drug_shards(self) -> DataFrame:
        """Write full-history timelines that include drug episode start and end events."""
        self._write_sharded(
            self.drug_shards,
            self.plan.drug_timelines_of(self.subjects.read()),
            self.withdrawal_note(),
        )
        return self.drug_shards.read()

    def manifest(self) -> DataFrame:
        """Return one summary row per cleaned shard, computed from the written files."""
        per_subject = (
            self.cleaned_shards.read()
            .groupBy("split_dir", "shard", "subject_id")
            .agg(*aliased_exprs(n_events="count(*)", n_valued="count(numeric_value)"))
        )
        return (
            join_lookup(
                per_subject,
                self.subjects.read().select("subject_id", "is_case"),
                "subject_id",
                "left",
            )
            .groupBy("split_dir", "shard")
            .agg(
                *aliased_exprs(
                    n_subjects="count(*)",
                    n_cases="count_if(is_case = 1)",
                    n_events="sum(n_events)",
                    n_valued="sum(n_valued)",
                    first_subject="min(subject_id)",
                    last_subject="max(subject_id)",
                )
            )
        )

    def describe_outputs(self, reused: dict[str, bool]) -> DataFrame:
        """Return row and distinct subject counts for each stage of a `run`, and whether its output was reused."""
        outputs = {
            stage: self.output(stage).read().withColumnRenamed("e_patid", "subject_id")
            for stage in reused
        }
        id_dfs = [
            df.selectExpr(f"'{stage}' AS stage", "subject_id")
            for stage, df in outputs.items()
        ]
        per_subject = (
            reduce(DataFrame.union, id_dfs).groupBy("stage", "subject_id").count()
        )
        summary_expr = inline_rows(
            {
                "stage": f"'{stage}'",
                "n_rows": sum_where("count", f"stage = '{stage}'"),
                "n_subjects": f"count_if(stage = '{stage}')",
                "reused": str(was_reused),
            }
            for stage, was_reused in reused.items()
        )
        return per_subject.selectExpr(summary_expr)

    def timelines_of(self, requested: DataFrame) -> DataFrame:
        """Return the stored timelines for the `subject_id`s in `requested`, scanning only their shards.

        A patient who is not in the study gets a single row with `found` set to false.
        """
        ids = requested.select("subject_id").distinct()
        ids_with_shard = materialize(
            ids.join(self.shards.index("subjects"), "subject_id", "left"), "located"
        )
        members = ids_with_shard.filter("shard IS NOT NULL")
        events = filter_by_patients(self.shards.read_shards(members), members)
        return events.selectExpr(
            "subject_id", "true AS found", "* EXCEPT (subject_id, text_value)"
        ).unionByName(
            ids_with_shard.filter("shard IS NULL").selectExpr(
                "subject_id", "false AS found"
            ),
            allowMissingColumns=True,
        )

    def trace(self, requested: DataFrame) -> DataFrame:
        """Trace each observation of the `requested` subjects through the pipeline; see `tracing.trace_records`."""
        ids = materialize(requested.select("subject_id").distinct(), "requested")
        members = materialize(filter_by_patients(self.subjects.read(), ids), "members")
        events = materialize(filter_by_patients(self.population.events, ids), "events")
        return tracing.trace_records(
            ids,
            events,
            self.plan.windows_of(members, events),
            timelines.build_diagnosis_events(members, self.settings.design.cancer_type),
            self.population.code_map,
            self.clean_like_shards,
        )

    def clean_like_shards(self, events: DataFrame) -> DataFrame:
        """Clean `events` with the shards' outlier bounds, reusing stage 5's bounds if it ran on the current shards."""
        cleaned = self.cleaned_shards
        version = version_number(self.shards.current())
        has_bounds = (
            cleaned.exists()
            and cleaned.note().get("shards") == version
            and cleaned.has_index("bounds")
        )
        bounds = cleaned.index("bounds") if has_bounds else self._bounds()
        return cleaning.clean_timelines(events, self.tables["cleaning_rules"], bounds)

    def _is_done(self, name: str, metadata: dict | None = None) -> bool:
        return self.output(name).exists() and self.output(name).note() == (
            metadata or self._note(name)
        )

    def _stages_up_to(self, output: StoredTable) -> list[str]:
        dependencies, names = [output], []
        for name, stage in reversed(self._stages.items()):
            if stage.output in dependencies:
                dependencies += stage.inputs
                names.insert(0, name)
        return names

    def _note(self, name: str) -> dict:
        """Build a stage's dependency metadata: settings, upstream output versions and input file manifests."""
        design = asdict(self.settings.design)
        metadata = {
            setting: str(value)
            for setting, value in design.items()
            if _FIRST_STAGE_BY_SETTING.get(setting, "1") <= name
        }
        for source in self._stages[name].inputs:
            if isinstance(source, str):
                metadata[source] = self.tables.manifest(source)
            else:
                metadata[source.path.rpartition("/")[2]] = (
                    version_number(source.current()) if source.exists() else None
                )
        return metadata | self.withdrawal_note()

    def _expand(self, names: tuple[str, ...]) -> list[str]:
        stages = [stage for name in names for stage in STAGE_GROUPS.get(name, [name])]
        for stage in stages:
            if stage not in self._stages:
                raise ValueError(
                    f"unknown stage {stage!r}; choose from {', '.join([*self._stages, *STAGE_GROUPS])}"
                )
        if self.settings.keep_intermediates:
            return stages
        return [
            stage
            for stage in stages
            if stage in names or stage not in INTERMEDIATE_STAGES
        ]

    def _define_cohort(self, metadata: dict) -> None:
        design = self.settings.design
        log_versions = self.log.versions()
        # Use a new plan so that it reads the current log. The cohort is only committed once its members are logged.
        members = Study(self.population, design, self.log).cohort
        with self.cohort.new_version(metadata) as version_dir:
            self.cohort.write_files(self.remaining(members), version_dir)
            if self.log.versions() != log_versions:
                raise RuntimeError(
                    "another study was logged while this cohort was drawn; run stage 1 again"
                )
            self.log.merge(
                design.cancer_type,
                self.cohort.read_files(version_dir),
                self.tables.or_empty("subject_log"),
            )

    def _build_subjects(self, metadata: dict) -> None:
        members = self.remaining(self.cohort.read())
        with self.subjects.new_version(metadata) as version_dir:
            spans = self.record_spans.write(
                self.plan.record_spans(members), self._spans_note(version_dir)
            )
            self.subjects.write_files(
                self.remaining(self.plan.subject_table(self._as_drawn(members), spans)),
                version_dir,
            )

    def _as_drawn(self, members: DataFrame) -> DataFrame:
        """Add withdrawn members back to `members`, recomputing the cohort because only their IDs are stored."""
        if not self.withdrawn.exists():
            return members
        withdrawn = join_lookup(
            self.plan.cohort, self.withdrawn.read(), "subject_id", "left_semi"
        )
        return materialize(
            union_all(
                *(df.select("subject_id", "is_case") for df in (members, withdrawn))
            ),
            "drawn",
        )

    def _shard_places(self) -> DataFrame:
        members = self.remaining(self.subjects.read())
        if self.withdrawn.exists():
            members = materialize(
                splits.stratified_split(
                    self._as_drawn(members), seed=self.plan.design.seed
                ),
                "split",
            )
        return self.remaining(self.plan.shards_of(members))

    def _spans_note(self, subjects_dir: str) -> dict:
        metadata = {
            "subjects": version_number(subjects_dir),
            "observations": self.tables.manifest("observations"),
        }
        return metadata | self.withdrawal_note()

    def _windowed_events(self) -> DataFrame:
        """Extract the subjects' in-window events, reusing stored spans unless stale (e.g. after new observations)."""
        spans = self.record_spans
        is_valid = spans.exists() and spans.note() == self._spans_note(
            self.subjects.current()
        )
        return self.plan.extract(
            self.subjects.read(),
            self.population.events,
            spans.read() if is_valid else None,
        )

    def _extract_events(self, metadata: dict) -> None:
        self.extracted_events.write(
            self._windowed_events().withColumnRenamed("subject_id", "e_patid"), metadata
        )

    def _sort_events(self, metadata: dict) -> None:
        extracted = self.extracted_events.read().withColumnRenamed(
            "e_patid", "subject_id"
        )
        events = union_all(
            extracted, timelines.build_birth_events(self.subjects.read())
        )
        self.sorted_events.write(timelines.order_timelines(events), metadata)

    def _build_shards(self, metadata: dict) -> None:
        events = (
            self.sorted_events.read()
            if self.settings.keep_intermediates
            else self._windowed_events()
        )
        self._write_sharded(
            self.shards, self.plan.timelines_of(events, self.subjects.read()), metadata
        )

    def _write_sharded(
        self, output: ShardedTable, events: DataFrame, metadata: dict
    ) -> None:
        with output.new_version(metadata) as version_dir:
            shard_assignments = output.write_index(
                "subjects", self._shard_places(), version_dir
            )
            output.write_files(
                join_lookup(events, shard_assignments, "subject_id"), version_dir
            )

    def _profile_measurements(self, metadata: dict) -> None:
        profile = curation.profile_measurements(with_code_parts(self.shards.read()))
        self.profile.write(curation.order_report(profile, "numunitid"), metadata)

    def _create_rules_template(self, metadata: dict) -> None:
        lookups = self.tables.or_empty("lookups")
        if lookups.filter("list_name = 'unit'").isEmpty():
            raise LookupError(f"there is no unit list in {self.tables.path('lookups')}")
        template = curation.rules_template(self.profile.read_leniently(), lookups)
        # Coalesce to a single file for manual editing. It is small: one row per unit for each of 35 tests.
        self.rules_template.write(
            curation.order_report(template, "unitid").coalesce(1), metadata
        )

    def _clean_shards(self, metadata: dict) -> None:
        if "cleaning_rules" not in self.tables:
            logger.warning(
                "no rules at %s: no cleaned shards are written",
                self.tables.path("cleaning_rules"),
            )
            return
        rules = self.tables["cleaning_rules"]
        with self.cleaned_shards.new_version(metadata) as version_dir:
            bounds = self.cleaned_shards.write_index(
                "bounds", self._bounds(), version_dir
            )
            self.cleaned_shards.rewrite_files(
                self.shards,
                lambda events: cleaning.clean_timelines(
                    with_code_parts(events), rules, bounds
                ),
                version_dir,
            )

    def _bounds(self) -> DataFrame:
        return self.plan.bounds_of(
            with_code_parts(self.shards.read()), self.subjects.read()
        )
