"""A case-control study as DataFrames, for analyses that need no stored outputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators import (
    cleaning,
    codelists,
    cohort,
    drugs,
    extraction,
    matching,
    splits,
    subjects,
    timelines,
)
from cohortloom.operators.joins import (
    prepare_lookup,
    join_lookup,
    prefilter_by_subjects,
)
from cohortloom.operators.ranking import join_first_per_key, union_all
from cohortloom.plans.population import Population
from cohortloom.plans.subject_log import SubjectLog
from cohortloom.settings import StudyDesign
from cohortloom.sources import schemas
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import empty_table


class Study:
    """A study design applied to a population.

    The properties form the pipeline from patients to cleaned timelines. Each is evaluated lazily,
    and those that later steps read repeatedly are materialized as scratch tables. The methods apply
    the same steps to caller-supplied inputs, such as the stored output of an earlier stage.

    Patients in the `subject_log` table, and those that `log` records for other studies, are excluded.
    """

    def __init__(
        self,
        population: Population,
        design: StudyDesign | None = None,
        log: SubjectLog | None = None,
    ):
        self.population = population
        self.tables = population.tables
        self.design = design or StudyDesign()
        self.log = log

    @cached_property
    def used(self) -> DataFrame:
        inherited = self.tables.or_empty("subject_log")
        return (
            self.log.used_by_others(self.design.cancer_type, inherited)
            if self.log
            else inherited
        )

    @cached_property
    def screened(self) -> DataFrame:
        """All patients with their `role` in this study."""
        design = self.design
        tumours = self.population.tumours
        if design.uses_case_list:
            cases = cohort.predefined_cases(
                self.tables["predefined_cases"], design.cancer_type
            )
        else:
            cases = cohort.discover_cases(
                tumours, design.cancer_type, design.start_date
            )
        return cohort.screen_patients(
            self.tables["patients"], self.used, cases, tumours
        )

    @cached_property
    def people(self) -> DataFrame:
        """The cases and candidate controls, with their matching variables."""
        return materialize(cohort.get_eligible_patients(self.screened), "people")

    @cached_property
    def pairs(self) -> DataFrame:
        design = self.design
        return matching.sample_controls(
            self.people, design.controls_per_case, design.yob_window, design.seed
        )

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort.build_cohort(
            self.people.filter("is_case = 1"), self.pairs, self.design.cancer_type
        )

    @cached_property
    def members(self) -> DataFrame:
        """The cases with their `cancerdate`, and the controls, each repeated once per matched case."""
        cases = self.indexed(self.people.filter("is_case = 1"))
        return union_all(
            cases, self.pairs.selectExpr("control_id AS subject_id", "0 AS is_case")
        )

    @cached_property
    def windows(self) -> DataFrame:
        """All members with `is_case` and their observation window, which ends on their index date."""
        return self.windows_of(self.members)

    @cached_property
    def splits(self) -> DataFrame:
        """All members with `is_case` and their `split`."""
        return splits.stratified_split(
            self.windows.select("subject_id", "is_case"), seed=self.design.seed
        )

    @cached_property
    def size(self) -> Row:
        """The cohort's `n_cases` and `n_controls`."""
        return self.windows.agg(
            *aliased_exprs(
                n_cases="count_if(is_case = 1)", n_controls="count_if(is_case = 0)"
            )
        ).first()

    @cached_property
    def events(self) -> DataFrame:
        """The members' raw events within their observation windows, with the columns of `windows`."""
        return extraction.filter_to_windows(self.population.events, self.windows)

    @cached_property
    def mapped_events(self) -> DataFrame:
        return codelists.map_codes(self.events, self.population.code_map)

    @cached_property
    def life_dates(self) -> DataFrame:
        """Each member's `yob` and `cancerdate`, computed without building the full subject table."""
        birth_years = self.population.patients.selectExpr(
            "subject_id", "year(dobdate) AS yob"
        )
        members = self.windows.selectExpr(
            "subject_id", "if(is_case = 1, window_end, NULL) AS cancerdate"
        )
        return members.join(birth_years, "subject_id", "left")

    @cached_property
    def timelines(self) -> DataFrame:
        return materialize(self.timelines_of(self.events, self.life_dates), "timelines")

    @cached_property
    def cleaned_timelines(self) -> DataFrame:
        return self.clean(self.timelines)

    @cached_property
    def lab_values(self) -> DataFrame:
        """The LAB events of `cleaned_timelines` that have a value, computed without building the other events."""
        labs = timelines.dedupe_same_day(
            self.mapped_events.filter(codelists.IS_LAB_RESULT)
        )
        converted = cleaning.convert_labs(labs, self.tables["cleaning_rules"]).filter(
            "status = 'ok'"
        )
        return converted.selectExpr(
            "subject_id", "time", "term", "clean_value AS numeric_value"
        )

    def indexed(self, members: DataFrame, *sources: DataFrame) -> DataFrame:
        """Join each member to their index tumour (`cancerdate`, `site`) and their first row in each source."""
        start_date = None if self.design.uses_case_list else self.design.start_date
        tumours = subjects.rank_index_tumours(
            self.population.tumours, self.design.cancer_type, start_date
        )
        return join_first_per_key("subject_id", members, tumours, *sources).filter(
            "is_case IS NOT NULL"
        )

    def record_spans(self, members: DataFrame) -> DataFrame:
        return subjects.record_spans(
            self.population.events, members, self.tables["lookups"]
        )

    def subject_table(self, members: DataFrame, spans: DataFrame) -> DataFrame:
        lookups = self.tables["lookups"]
        if self.design.uses_case_list:
            case_list = self.tables["predefined_cases"]
        else:
            case_list = empty_table(
                self.population.spark, schemas.INPUTS["predefined_cases"]
            )
        members = prepare_lookup(members.select("subject_id", "is_case"), "members")
        enriched = self.indexed(
            splits.stratified_split(members, seed=self.design.seed),
            prefilter_by_subjects(
                subjects.demographics(self.tables["patients"]), members
            ),
            prefilter_by_subjects(subjects.get_case_list_details(case_list), members),
            subjects.get_ethnicity_observations(
                spans.withColumnRenamed("first_time", "time"), lookups
            ),
        )
        resolved = subjects.resolve_ethnicity(
            enriched, self.design.trust_hospital_unknown
        )
        return schemas.conform(
            subjects.with_region(resolved, lookups), schemas.SUBJECTS
        )

    def windows_of(
        self, members: DataFrame, events: DataFrame | None = None
    ) -> DataFrame:
        events = self.population.events if events is None else events
        bounds = extraction.compute_trajectory_bounds(
            members, events, self.design.lookback_years, self.design.control_lag_years
        )
        return materialize(bounds, "windows")

    def extract(
        self, members: DataFrame, events: DataFrame, spans: DataFrame | None = None
    ) -> DataFrame:
        """Filter events to the members' windows. Passing their `record_spans` saves a scan of the events."""
        windows = self.windows_of(
            members,
            events if spans is None else spans.withColumnRenamed("last_time", "time"),
        )
        return schemas.conform(
            extraction.filter_to_windows(events, windows), schemas.EVENTS
        )

    def timelines_of(self, events: DataFrame, members: DataFrame) -> DataFrame:
        """Build timelines. Birth events in `events` have no code mapping, so they are rebuilt from `members`."""
        mapped = codelists.map_codes(events, self.population.code_map)
        return timelines.build_timelines(mapped, members, self.design.cancer_type)

    def drug_timelines_of(self, members: DataFrame) -> DataFrame:
        """Build full histories up to diagnosis: births, observations in the first two tiers and drug episodes.

        Drug issues are censored at diagnosis, but the resulting episode may end after it.
        """
        curated = self.population.mapped_events.filter(f"tier <= {codelists.READ_TIER}")
        observations = extraction.censor_at_index(extraction.dated(curated), members)
        episodes = drugs.build_drug_episodes(
            extraction.censor_at_index(self.population.prescriptions, members)
        )
        events = union_all(
            observations,
            drugs.episode_events(episodes),
            timelines.build_birth_events(members),
        )
        return schemas.conform(events, schemas.DRUG_SHARD)

    def shards_of(self, members: DataFrame) -> DataFrame:
        return splits.assign_shards(
            members.select("subject_id", "split"), self.design.shard_size
        ).drop("split")

    def clean(self, events: DataFrame, members: DataFrame | None = None) -> DataFrame:
        """Clean timelines using outlier bounds computed from them. `events` is read twice, so materialize it first."""
        return cleaning.clean_timelines(
            events, self.tables["cleaning_rules"], self.bounds_of(events, members)
        )

    def bounds_of(
        self, events: DataFrame, members: DataFrame | None = None
    ) -> DataFrame:
        sample = events
        if self.design.bounds_from_training:
            train_members = (self.splits if members is None else members).filter(
                "split = 'train'"
            )
            sample = join_lookup(
                events, train_members.select("subject_id"), "subject_id", "left_semi"
            )
        return cleaning.compute_outlier_bounds(
            cleaning.count_measurement_values(sample), self.design.outlier_deviations
        )
