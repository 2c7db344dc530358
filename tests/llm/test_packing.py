from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import jobs
from cohortloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    lower_bound,
    pack,
)
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS


def compute_min_sequences(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = [
        (*loads, first),
        *((*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)),
    ]
    return min(
        compute_min_sequences(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def expected_pieces(tokenizer, rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -capacity))])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return sort_rows(pieces)


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=7)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(problem):
    capacity, lengths = problem
    best_fit_count = len(set(pack_best_fit(sorted(lengths, reverse=True), capacity)[0]))
    bound = lower_bound(np.array(lengths, np.int64), capacity)
    assert (
        -(-sum(lengths) // capacity)
        <= bound
        <= compute_min_sequences(lengths, capacity)
        <= best_fit_count
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([51] * 10), 100) == 10
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([80] * 4 + [25] * 8), 100) == 6


def test_best_fit_picks_fullest_sequence_with_enough_capacity():
    assert pack_best_fit([7, 4, 4, 2], 10) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_repacking_partitions_above_lower_bound_reduces_sequence_count(table):
    rng = random.Random(3)
    pieces_df = table(
        "doc_id bigint, length bigint", *((7, rng.randint(15, 45)) for _ in range(1500))
    )
    baseline = pack(pieces_df, 100, 60, exchanges=0)
    packing = pack(pieces_df, 100, 60)
    certificates = packing.certificates.toArrow().to_pandas()
    initial = certificates[certificates.attempt == 0]
    repacked = certificates[certificates.attempt > 0]
    assert (certificates.lower_bound <= certificates.sequences).all() and (
        initial.lower_bound == initial.sequences
    ).any()
    sequences_saved = (repacked.sequences_before - repacked.sequences).sum()
    final = certificates[certificates.attempt == certificates.attempt.max()]
    assert (final.sequences == final.sequences_before).all() or (
        final.sequences > final.lower_bound
    ).sum() < 2
    assert (
        packing.pieces.where("lower_bound BETWEEN 1 AND partition_sequences").count()
        == 1500
    )
    assert sequences_saved > 0 and packing.pieces.count() == 1500
    assert (
        count_valid_sequences(packing.pieces, 100)
        == count_valid_sequences(baseline.pieces, 100) - sequences_saved
    )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(
    spark, corpus_dir, tokenizer
):
    rows = collect_sorted_rows(
        pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer, rows, 2048)
    ]
    packed_df = jobs.packed_sequences(spark, corpus_dir)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert count_valid_sequences(packed_df, 2048) <= 1.01 * lower_bound(
        np.array([piece[3] for piece in expected]), 2048
    )


def test_packing_edge_case_rows_preserves_all_token_ids(documents, encoder, tokenizer):
    rows = [*EDGE_CASE_ROWS, (30, " a" * 511), (31, " a" * 512), (32, " a" * 1023)]
    packed_df = pack(chunk_documents(documents(*rows), encoder, 512), 512).pieces
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == expected_pieces(tokenizer, rows, 512)
    expected = defaultdict(bytes)
    for sequence_id, _, token_ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        expected[sequence_id] += token_ids
    assert (
        dict(collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected
    )
    assert count_valid_sequences(packed_df, 512) == len(expected)


def test_empty_input_returns_no_sequences(documents, encoder):
    assert collect_sorted_rows(jobs.packed_token_ids(documents(), encoder)) == []


def test_rejects_piece_longer_than_capacity(table):
    with pytest.raises(Exception, match="lengths must be 1 to 10"):
        pack(table("length bigint", (11,)), 10)
