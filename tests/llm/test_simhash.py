from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from cohortloom.llm import gray_index, jobs
from cohortloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_groups_brute_force(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def expected_rows(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = find_groups_brute_force({value for _, value in doc_fingerprints}, 2)
    min_id_by_group = {
        groups[value]: doc_id
        for doc_id, value in reversed(sort_rows(doc_fingerprints))
        if doc_id is not None
    }
    return sort_rows(
        (doc_id, f"{value:016x}", min_id_by_group.get(groups[value]))
        for doc_id, value in doc_fingerprints
    )


def generate_clustered_fingerprints() -> set[int]:
    """Generate random fingerprints, short chains of near-duplicates, and one dense cluster."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1, 2**63, 1]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    cluster = [
        fingerprints[0]
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(400)
    ]
    return {*fingerprints, *cluster}


def create_fingerprint_df(table, fingerprints):
    return table(
        "fingerprint bigint",
        *zip(np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()),
    )


@pytest.mark.parametrize(("distance", "page_size"), [(2, 16), (3, 1024)])
def test_index_connected_components_match_brute_force(
    table, configured, distance, page_size
):
    fingerprints = generate_clustered_fingerprints()
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges = collect_sorted_rows(
            gray_index.find_near_duplicate_edges(
                create_fingerprint_df(table, fingerprints),
                distance,
                page_size,
                fan_out=8,
            )
        )
    assert find_connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == find_groups_brute_force(fingerprints, distance)


def test_internal_nodes_prune_candidate_page_pairs(spark):
    pages_df, last_page = gray_index._build_pages(
        spark.range(20_000).selectExpr("xxhash64(id) AS fingerprint"), 2, 21, 64
    )
    assert (
        gray_index._find_candidate_page_pairs(pages_df, last_page, 32, 2, 21).count()
        < 6 * pages_df.count()
    )


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir):
    actual = collect_sorted_rows(jobs.near_duplicates(spark, corpus_dir))
    assert actual == expected_rows(
        collect_sorted_rows(
            pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    assert len({row[2] for row in actual}) < len(actual)


def test_edge_case_fingerprints_and_groups_match_reference(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, "É"),
        (22, "é"),
        (23, "a  b\x0bc"),
        (24, "A b c"),
        (None, "a b c"),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(*rows))
    ) == expected_rows(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    duplicates = [(100 + i, generate_text(20, 30)) for i in range(300)]
    docs_df = documents(
        *EDGE_CASE_ROWS,
        *duplicates,
        (50, f"{generate_text(6, 120_000)} end"),
        (None, "one"),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip([1, 4, 5, 6, 7, 8, 8, None, -(2**63), 2**63 - 1, 100])
    )


def test_empty_input_returns_no_groups(documents):
    assert collect_sorted_rows(find_near_duplicate_groups(documents())) == []
