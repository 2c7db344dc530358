from __future__ import annotations

import random
import re
import unicodedata
from functools import cache

import pyarrow.parquet as pq
import pytest

from cohortloom.llm import jobs
from cohortloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from cohortloom.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import sort_rows, collect_sorted_rows, work_done
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[str]:
    cjk_chars = (
        char
        for char in set(text or "")
        if unicodedata.name(char, "").startswith(("CJK", "HIRAGANA"))
    )
    return re.findall(
        r"[^\W_]+",
        (text or "").translate({ord(char): f" {char} " for char in cjk_chars}),
    )


@cache
def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text and text.lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def find_matches_brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    matches = []
    for item_id, item_text in set(items):
        if width := min(len(split_words(item_text)), 5):
            item_shingles = shingles(item_text, width)
            overlaps = (
                (doc_id, len(shingles(text, width) & item_shingles))
                for doc_id, text in set(rows)
            )
            matches += [
                (doc_id, item_id, n, len(item_shingles), n / len(item_shingles))
                for doc_id, n in overlaps
            ]
    return sort_rows(row for row in matches if 5 * row[2] >= 4 * row[3])


@pytest.mark.parametrize("broadcast_limit", ["0", "10000000"])
def test_partial_overlaps_match_brute_force_across_item_sizes(
    documents, cluttered, configured, broadcast_limit
):
    rng = random.Random(2)
    items = [
        (size, generate_text(1000 + size, size))
        for size in (*range(5, 41), 68, 69, 200, 1000)
    ]
    rows = []
    for doc_id in range(600):
        words = rng.choice(items)[1].split()
        prefix = " ".join(words[: round(4 + (len(words) - 4) * rng.uniform(0.7, 0.9))])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 10, 300]))} {prefix} {generate_text(doc_id + 600, 5)}",
            )
        )
    expected = find_matches_brute_force(rows, items)
    assert 200 < len(expected) < 400 and any(row[4] == 0.8 for row in expected)
    with configured(
        {
            BROADCAST_LIMIT_SETTING: broadcast_limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        assert (
            collect_sorted_rows(
                find_contamination(documents(*rows), cluttered(ITEMS_SCHEMA, *items))
            )
            == expected
        )


def test_sample_corpus_flags_match_brute_force_without_python_udfs(
    spark, corpus_dir, executed_plans
):
    rows = collect_sorted_rows(
        pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    items = collect_sorted_rows(pq.read_table(f"{corpus_dir}/benchmark.parquet"))
    contaminated_ids = {row[0] for row in find_matches_brute_force(rows, items)}
    flags = collect_sorted_rows(
        jobs.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and flags == [
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    ]
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", "".join(executed_plans())
    )


def test_edge_case_rows_are_evaluated_independently(documents, cluttered):
    item_text = generate_text(100, 14)
    items = [
        (1, item_text),
        (1, item_text),
        (None, generate_text(9, 40)),
        (2, None),
        (3, ""),
        (4, "ONE!"),
        (5, "ab"),
    ]
    contaminated_text = (
        f"{generate_text(101, 100_000)}\n{item_text.upper().replace(' ', ',\n')}."
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, contaminated_text),
        (21, item_text),
        (21, item_text),
        (None, item_text),
    ]
    docs_df = documents(*rows)
    benchmark_df = cluttered(ITEMS_SCHEMA, *items)
    expected = find_matches_brute_force(rows, items)
    assert [row[:2] for row in expected if row[1] != 5] == [
        (None, 1),
        (4, 4),
        (8, None),
        (20, 1),
        (21, 1),
    ]
    assert {6, 20} <= {row[0] for row in expected if row[1] == 5}
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == expected
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row in rows if not find_matches_brute_force([row], items)
    )


def test_finds_short_and_cjk_items_in_long_documents(
    documents, cluttered, executed_plans
):
    items = [
        (1, "Who painted Mona Lisa?"),
        (2, "世界上最高的山是哪一座？"),
        (3, "首都は"),
        (4, generate_text(1, 20)),
    ]
    rows = [
        (
            1,
            f"{generate_text(2, 5000)} who painted\nMona Lisa {generate_text(3, 5000)}",
        ),
        (
            2,
            f"{generate_text(4, 5000)}请问世界上最高的山是哪一座呢{generate_text(5, 5000)}",
        ),
        (3, "Who painted the Mona Lisa? 世界上最深的海是哪一个？"),
        (4, f"{generate_text(1, 20)} 日本の首都は"),
    ]
    actual = collect_sorted_rows(
        find_contamination(documents(*rows), cluttered(ITEMS_SCHEMA, *items))
    )
    assert actual == find_matches_brute_force(rows, items)
    assert [row[:2] for row in actual] == [(1, 1), (2, 2), (4, 3), (4, 4)]
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", "".join(executed_plans())
    )


def test_clean_text_shuffles_few_hashes_when_broadcast_is_disabled(
    spark, documents, cluttered, configured
):
    benchmark_df = cluttered(
        ITEMS_SCHEMA, *((item_id, generate_text(item_id, 20)) for item_id in range(300))
    )
    with configured(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with work_done(spark) as metrics:
            assert (
                collect_sorted_rows(
                    find_contamination(
                        documents((1, generate_text(1000, 1_000_000))), benchmark_df
                    )
                )
                == []
            )
    assert metrics["rows_shuffled"] < 50_000


def test_empty_input_has_no_matches(documents, cluttered):
    assert collect_sorted_rows(
        flag_contamination(documents((1, "some words")), cluttered(ITEMS_SCHEMA))
    ) == [(1, False, 0, 0.0)]
    assert (
        collect_sorted_rows(
            flag_contamination(documents(), cluttered(ITEMS_SCHEMA, (1, "some words")))
        )
        == []
    )
