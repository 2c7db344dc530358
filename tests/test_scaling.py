"""Tests for the query plans of full-table operations and the fallbacks for tables too large to broadcast."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from cohortloom.analysis.quality import practice_data_quality
from cohortloom.jobs import sql
from cohortloom.jobs import study as study_jobs
from cohortloom.operators import extraction
from cohortloom.operators.codelists import map_codes
from cohortloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    is_broadcastable,
    prefilter_by_subjects,
)
from cohortloom.operators.timelines import summarize_same_day_groups
from cohortloom.plans.population import Population
from cohortloom.plans.study import Study
from cohortloom.session import build_session, with_settings
from cohortloom.sources import schemas, sizes
from cohortloom.sources.scratch import (
    RollingCheckpoint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from cohortloom.sources.sizes import get_size_upper_bound, measure_table_size
from tests.helpers import (
    assert_same_table,
    local,
    get_query_plan,
    collect_sorted_rows,
    work_done,
    write_rows,
)

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_is_broadcastable_uses_decoded_size_of_result(spark, configured):
    small_df = materialize(spark.range(3), "three")
    assert not is_broadcastable(small_df.union(spark.range(10**12)))
    assert not is_broadcastable(
        small_df.selectExpr("explode(sequence(1, 10000))").selectExpr(
            "explode(sequence(1, 10000))"
        )
    )
    assert is_broadcastable(materialize(spark.range(0, 300, 1, 300), "scattered"))
    with configured({BROADCAST_LIMIT_SETTING: "100000"}):
        assert is_broadcastable(small_df.selectExpr("struct(map(id, array('x')))"))
        assert not is_broadcastable(
            materialize(
                small_df.selectExpr(
                    "struct(map(id, array(repeat('x', 40000)))) AS wide"
                ),
                "wide",
            )
        )


def test_measuring_materialized_table_avoids_single_partition_limit(
    spark, configured, executed_plans
):
    with configured({BROADCAST_LIMIT_SETTING: "32000"}):
        assert is_broadcastable(materialize(spark.range(0, 1000, 1, 4), "fitting"))
        assert not is_broadcastable(materialize(spark.range(0, 1001, 1, 4), "larger"))
    assert "Limit" not in "".join(executed_plans())


def test_table_size_is_measured_by_write_job(spark):
    columns = (
        "repeat('é', id) AS `a.b`",
        "array(id, NULL)",
        "struct(id, array(string(id), NULL))",
        "map('k', id) AS m",
    )
    with work_done(spark) as metrics:
        materialized_df = materialize(
            spark.range(0, 100, 1, 3).selectExpr(*columns), "measured"
        )
        size = get_size_upper_bound(materialized_df)
    assert metrics["jobs"] == 1 and size == measure_table_size(materialized_df) == (
        100,
        [9900, 1600, 3390, 1700],
    )
    assert get_size_upper_bound(
        materialize(spark.range(5).filter("id < 0").distinct(), "empty")
    ) == (0, [0])


def test_materialized_lookup_is_broadcast_without_sizing_job(spark, stored_study):
    materialized_df = materialize(
        spark.range(100).selectExpr("id AS subject_id", "string(id) AS name"), "lookup"
    )
    filtered_df = materialized_df.filter("subject_id > 3").selectExpr(
        "*", "name = '5' AS flag"
    )
    with work_done(spark) as metrics:
        for lookup in (
            materialized_df,
            filtered_df,
            stored_study.subjects.read(),
            stored_study.shards.index("subjects"),
        ):
            assert "BroadcastHashJoin" in get_query_plan(
                join_lookup(spark.range(10**9).toDF("subject_id"), lookup, "subject_id")
            )
    assert metrics["jobs"] == 0


def test_size_upper_bound_is_unknown_after_expanding_transformations(spark):
    df = materialize(spark.range(10).selectExpr("id", "string(id) AS name"), "small")
    widened_df = df.selectExpr("repeat(name, 1000) AS name")
    exploded_df = df.selectExpr("explode(sequence(0, id))")
    assert [
        get_size_upper_bound(derived_df)
        for derived_df in (widened_df, exploded_df, df.union(df), df.join(df, "id"))
    ] == [None] * 4


def test_table_size_is_remeasured_after_cache_eviction(spark, monkeypatch, configured):
    monkeypatch.setattr(sizes, "_sizes", type(sizes._sizes)())
    monkeypatch.setattr(sizes, "_REMEMBERED_TABLES", 0)
    at_limit_df, over_limit_df = (
        materialize(spark.range(n_rows), "forgotten") for n_rows in (1000, 1001)
    )
    with configured({BROADCAST_LIMIT_SETTING: "32000"}):
        assert (
            get_size_upper_bound(at_limit_df) is None
            and is_broadcastable(at_limit_df)
            and not is_broadcastable(over_limit_df)
        )


def test_extraction_shuffles_no_events_and_parses_each_date_once(study):
    plan = get_query_plan(study.events.select("subject_id", "time"))
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("array_join") == 1
    assert "ReadSchema: struct<e_patid:bigint,obsdate:string>" in plan


def test_mapping_and_conversion_shuffle_no_events(study):
    assert "Exchange hashpartitioning" not in get_query_plan(
        study.population.lab_results
    )


def test_skewed_patient_and_code_keys_use_skew_join_without_broadcast(
    spark, study, configured
):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": "32",
    }
    events = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id) AS subject_id",
        "date_add(date'2012-01-01', int(pmod(hash(id), 4000))) AS time",
        "concat('medcodeid//', if(id % 3 = 0, 'x1', string(id))) AS code",
        "double(hash(id)) AS numeric_value",
    )
    with configured(NO_BROADCAST_CONF | skew_conf):
        for joined_df in (
            extraction.filter_to_windows(events, study.windows),
            map_codes(events, study.population.code_map),
        ):
            totals = joined_df.groupBy("subject_id").sum("numeric_value")
            totals.collect()
            assert "skew=true" in get_query_plan(totals)


def test_prefilter_drops_most_non_members_when_cohort_is_too_large_to_broadcast(
    spark, configured
):
    all_subjects = spark.range(-500_000, 500_000).toDF("subject_id")
    cohort = all_subjects.filter("subject_id % 5 = 0")
    with configured({BROADCAST_LIMIT_SETTING: "0"}):
        assert (
            prefilter_by_subjects(
                all_subjects, spark.range(4_000_000).toDF("subject_id")
            )
            is all_subjects
        )
    with configured({BROADCAST_LIMIT_SETTING: "4000000"}):
        prefiltered_df = prefilter_by_subjects(all_subjects, cohort)
        assert not is_broadcastable(cohort)
    n_members, n_false_positives = prefiltered_df.selectExpr(
        "count_if(subject_id % 5 = 0)", "count_if(subject_id % 5 != 0)"
    ).first()
    assert n_members == 200_000 and n_false_positives < 1000


def test_study_output_is_unchanged_without_broadcast_in_another_time_zone(
    spark, data_dir, database, configured
):
    conf_overrides = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(NO_BROADCAST_CONF | conf_overrides):
        cleaned_events = study_jobs.clean_events(spark, data_dir).toArrow()
    assert_same_table(
        cleaned_events, database.sql(sql.statement("clean_events")).to_arrow_table()
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    for file in materialize(spark.range(3), "numbers").inputFiles():
        assert local(file).is_relative_to(local(get_shared_folder(spark)))


def test_rolling_checkpoint_retains_only_latest_table(spark):
    checkpoint = RollingCheckpoint(spark)
    first_df = checkpoint.pass_on(spark.range(3))
    with scratch_scope(spark):
        second_df = checkpoint.pass_on(first_df.selectExpr("id + 1 AS id"))
    assert not any(local(file).exists() for file in first_df.inputFiles())
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]


def test_derived_session_inherits_settings_that_are_not_overridden(spark, configured):
    build_session(conf={"spark.executor.memory": "3g"})
    with configured(
        {BROADCAST_LIMIT_SETTING: "7", "spark.sql.files.maxPartitionNum": "5"}
    ):
        derived_session = with_settings(
            spark,
            {
                "spark.sql.files.maxPartitionNum": None,
                "spark.sql.shuffle.partitions": "9",
            },
        )
        keys = (
            BROADCAST_LIMIT_SETTING,
            "spark.sql.files.maxPartitionNum",
            "spark.sql.shuffle.partitions",
        )
        assert [derived_session.conf.get(key, None) for key in keys] == ["7", None, "9"]
        assert [spark.conf.get(key) for key in keys] == ["7", "5", "4"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_same_day_grouping_uses_one_shuffle_and_one_sort(table):
    group_key = (1, None, "LAB", "CRP")
    readings = [
        ("a", None, 1),
        ("b", 2.0, None),
        ("b", 2.0, 4),
        ("b", 2.0, 4),
        ("c", 0.0, 1),
        ("c", -0.0, 1),
    ]
    schema = "subject_id bigint, time date, kind string, term string, code string, numeric_value double, numunitid int"
    groups = summarize_same_day_groups(
        table(
            schema,
            *(group_key + reading for reading in readings),
            (2, *group_key[1:], "a", None, None),
        )
    )
    plan = get_query_plan(groups)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert collect_sorted_rows(groups) == [
        (*group_key, "b", 2.0, 4, 6, 2),
        (2, *group_key[1:], "a", None, None, 1, 0),
    ]


def test_practice_quality_shuffles_observations_once(spark, table, configured):
    observations = spark.range(0, 42_000, 1, 2).selectExpr(
        "id % 40000 DIV 20 AS e_patid",
        "'01/02/2020' AS obsdate",
        "string(id % 20) AS medcodeid",
        "double(NULL) AS value",
        "bigint(NULL) AS numunitid",
        "date'2020-02-01' + if(id < 40000, 0, 31) AS enterdate",
    )
    patients = table("subject_id bigint, e_pracid bigint, yob int", (0, 5, 2021))
    code_map = table("medcodeid string, tier int", ("3", 1))
    with configured(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    ):
        with work_done(spark) as metrics:
            scores = collect_sorted_rows(
                practice_data_quality(observations, patients, code_map)
            )
    assert scores == [
        (None, 41_960, 0, 0, 0, 1980, 0, 39_862, 1980),
        (5, 40, 0, 40, 0, 20, 0, 38, 20),
    ]
    assert metrics["rows_shuffled"] < 50_000


def test_subject_table_shuffles_only_cohort_patients(spark, table, tmp_path):
    # Each synthetic patient appears twice, with a different practice each time.
    patients = [
        (i, i % 10_000, i // 10_000, 1, 1950, None, None) for i in range(20_000)
    ]
    for name in ("patients", "cancer_registry", "predefined_cases", "lookups"):
        write_rows(
            tmp_path / f"{name}.parquet",
            schemas.INPUTS[name],
            patients if name == "patients" else [],
        )
    members = table("subject_id bigint, is_case int", (7, 1), (8, 0), (-1, 0))
    with work_done(spark) as metrics:
        subjects = Study(Population(spark, str(tmp_path))).subject_table(
            members, table(schemas.RECORD_SPANS)
        )
        assert collect_sorted_rows(subjects, "subject_id", "is_case", "e_pracid") == [
            (-1, 0, None),
            (7, 1, 0),
            (8, 0, 0),
        ]
    assert metrics["rows_shuffled"] < 100
