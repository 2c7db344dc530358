"""Tests for ranking, quantiles and connected components against pure Python reference results."""

from __future__ import annotations

import hashlib
import random
import statistics
from collections import Counter

import pytest

from cohortloom.operators.components import connected_components
from cohortloom.operators.quantiles import describe, nearest_quantile_expr, value_counts
from cohortloom.operators.ranking import first_per_key, join_first_per_key
from cohortloom.operators.splits import assign_shards, stratified_split
from tests.brute_force import find_component_roots
from tests.helpers import assert_same_rows, collect_sorted_rows


def test_first_per_key_does_not_skip_nulls(table):
    df = table(
        "row_no bigint, key string, value int",
        (2, "a", 5),
        (1, "a", None),
        (3, None, 7),
    )
    assert collect_sorted_rows(first_per_key(df, ["key"]), "key", "value") == [
        (None, 7),
        ("a", None),
    ]


def test_join_first_per_key_keeps_keys_from_both_sides(table):
    left_df = table(
        "key int, precedence int, a string",
        (1, 2, "late"),
        (1, 1, None),
        (2, 1, "only"),
    )
    right_df = table("key int, b boolean", (1, True), (1, True), (3, True))
    assert collect_sorted_rows(join_first_per_key("key", left_df, right_df)) == [
        (1, None, True),
        (2, "only", None),
        (3, None, True),
    ]


def test_deciles_use_nearest_value_and_round_half_up(table):
    counts_df = value_counts(
        table("key int, v double", *((0, value) for value in (1.0, 2.0, 3.0, 4.0))),
        ["key"],
        "v",
    )
    decile_exprs = {
        f"q{decile}": nearest_quantile_expr(decile / 10) for decile in range(1, 10)
    }
    assert collect_sorted_rows(
        describe(counts_df, ["key"], **decile_exprs), *decile_exprs
    ) == [(1, 2, 2, 2, 3, 3, 3, 3, 4)]


def test_summary_statistics_are_exact_across_signs_and_magnitudes(table):
    rng = random.Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(2000)
        ],
        "narrow": [1e9 + rng.random() for _ in range(1001)],
        "tiny": [5e-324, -5e-324, 0.0, -0.0, 1e-300],
        "equal": [0.1] * 7,
        None: [float(rng.randrange(5)) for _ in range(500)],
    }
    df = table(
        "key string, v double",
        ("lone", 7.0),
        ("lone", None),
        *((k, v) for k, vs in groups.items() for v in vs),
    )
    stats_df = describe(value_counts(df.repartition(5), ["key"], "v"), ["key"])
    stats_by_key = {row.key: row for row in stats_df.collect()}
    assert (
        stats_by_key["lone"].n,
        stats_by_key["lone"].median,
        stats_by_key["lone"].std,
    ) == (1, 7, None)
    assert stats_by_key["equal"].std == 0
    for key, values in groups.items():
        assert (stats_by_key[key].n, stats_by_key[key].median) == (
            len(values),
            statistics.median(values),
        )
        assert stats_by_key[key].std == pytest.approx(
            statistics.stdev(values), rel=1e-9
        )


def test_stratified_split_has_exact_sizes_and_follows_hash_order(table):
    subjects = [(subject_id, int(subject_id < 20)) for subject_id in range(120)] + [
        (500, 2)
    ]
    assignments = collect_sorted_rows(
        stratified_split(table("subject_id bigint, is_case int", *subjects))
    )
    assert Counter(row[1:] for row in assignments) == {
        (1, "train"): 16,
        (1, "val"): 2,
        (1, "test"): 2,
        (0, "train"): 80,
        (0, "val"): 10,
        (0, "test"): 10,
        (2, "test"): 1,
    }
    sorted_by_hash = sorted(
        assignments[:20],
        key=lambda row: hashlib.md5(f"42:{row[0]}".encode()).hexdigest(),
    )
    assert [row[2] for row in sorted_by_hash[:5]] == [
        "test",
        "test",
        "val",
        "val",
        "train",
    ]


def test_shards_are_assigned_in_id_order_despite_skew(table):
    ids = sorted(
        {-(2**63), *range(1500), *(2**63 - 1 - offset for offset in range(500))}
    )
    subjects_df = table(
        "subject_id bigint, split string",
        (-7, "unknown"),
        *((subject_id, "val") for subject_id in ids),
    )
    expected = [
        (subject_id, "val", "tuning", rank // 1000)
        for rank, subject_id in enumerate(ids)
    ]
    assert_same_rows(collect_sorted_rows(assign_shards(subjects_df)), expected)


@pytest.mark.parametrize("links_per_task", [0, 10_000])
def test_connected_components_handles_long_chains_and_high_degree_nodes(
    table, links_per_task
):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    components_df = connected_components(table("a int, b int", *edges), links_per_task)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )
