"""Pack documents into bounded-length sequences using best-fit decreasing, with lower bounds to certify optimality.

Document chunks (pieces) are randomly assigned to partitions of bounded size, and each partition is packed
independently. Dual-feasible functions (Fekete and Schepers, 2001) give a lower bound on the sequences it needs.
A partition that reaches its bound is optimal and final. The others keep their full sequences, reshuffle the
rest, and repack. Only keys and lengths are shuffled during these iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    to_binary_array,
    select_id_and_text,
    places,
    slice_batches,
)
from cohortloom.llm.tokenizer import DocumentEncoder
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_LOWER_BOUND_STEPS = 20
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition_sequences", "lower_bound")
_PLACEMENT_SCHEMA = (
    "piece_key long, length long, sequence_id long, offset long, is_full boolean, "
    "partition long, sequences_before long, sequences long, lower_bound long"
)


class PackingResult(NamedTuple):
    """The `pieces` with their placements, and `certificates` with one row per `attempt` and `partition` giving its
    `sequences_before`, `sequences` and `lower_bound`. Pieces that fill a whole sequence need no certificate.
    """

    pieces: DataFrame
    certificates: DataFrame


def chunk_documents(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize and chunk documents into rows of `doc_id`, `piece`, `start`, `length` and `ids` (32-bit little-endian).

    Only documents longer than `capacity` tokens are split, with no limit on length, and only the first piece may
    be short. A null or empty text produces one piece containing the end-of-text token. Rows with null or duplicate
    ids are processed normally, extra columns are ignored, and empty input produces no pieces.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = places(piece_counts)
            piece_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    return select_id_and_text(documents).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 50_000,
    exchanges: int | None = None,
) -> PackingResult:
    """Assign each row a `sequence_id` and `offset` so that the total `length` of a sequence is within `capacity`.

    Each row also gets the `partition_sequences` and `lower_bound` of the last partition that packed it.
    Offsets are contiguous from 0. Sequences are reshuffled between partitions until their count stops decreasing,
    or at most `exchanges` times if set; a reshuffle never increases the count. Every row, including duplicates, is
    placed exactly once, and rows of equal length are placed in input order. Other columns are preserved unless they
    collide with the output columns or `piece_key`. A length outside 1 to `capacity` raises an error.
    """
    is_valid = F.col("length").between(1, capacity)
    valid_length = F.when(is_valid, F.col("length").cast("long")).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    validated_df = pieces.drop(*_PLACEMENT_COLUMNS).withColumn("length", valid_length)
    keyed_df = materialize(
        validated_df.withColumn("piece_key", F.monotonically_increasing_id()), "pieces"
    )
    singleton_df = keyed_df.withColumns(
        dict(zip(_PLACEMENT_COLUMNS, map(F.expr, ("piece_key", "0L", "1L", "1L"))))
    )

    pending_df = singleton_df.filter(F.col("length") < capacity)
    n_pending = pending_df.count()
    finalized_dfs = []
    certificate_dfs = []
    needs_repack = (F.col("sequences") > F.col("lower_bound")) & ~F.col("is_full")
    for attempt in count():
        packed_df = _pack_partitions(
            pending_df, math.ceil(n_pending / partition_pieces) or 1, attempt, capacity
        )
        by_partition = packed_df.groupBy(
            "partition", "sequences_before", "sequences", "lower_bound"
        )
        summary_df = by_partition.agg(F.count_if(needs_repack).alias("open"))
        certificate_dfs.append(
            summary_df.drop("open").withColumn("attempt", F.lit(attempt))
        )
        finalized_dfs.append(packed_df.filter(~needs_repack))
        pending_df = packed_df.filter(needs_repack)
        totals_df = summary_df.selectExpr(
            "sum(open)", "count_if(open > 0)", "sum(sequences_before - sequences)"
        )
        n_pending, n_pending_partitions, n_saved = totals_df.first()
        if n_pending_partitions < 2 or not n_saved or attempt == exchanges:
            break

    placements_df = reduce(
        DataFrame.union, finalized_dfs, pending_df
    ).withColumnRenamed("sequences", "partition_sequences")
    short_pieces_df = keyed_df.filter(F.col("length") < capacity).join(
        placements_df.select("piece_key", *_PLACEMENT_COLUMNS), "piece_key"
    )
    result_df = singleton_df.filter(F.col("length") == capacity).unionByName(
        short_pieces_df
    )
    return PackingResult(
        result_df.drop("piece_key"), reduce(DataFrame.union, certificate_dfs)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated `ids` and the `doc_ids` and `lengths` of its pieces.

    Extra columns are ignored, and empty input produces no sequences.
    """
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    concat_ids_sql = (
        "aggregate(pieces.ids, X'', (so_far, next) -> concat(so_far, next)) AS ids"
    )
    return sequences_df.selectExpr(
        "sequence_id",
        concat_ids_sql,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the fullest bin that fits it. Return each item's bin id (the bin's first item) and offset."""
    bins_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has exactly r tokens of free space.
    space_mask = 0
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        bin_id, free_space = item_idx, capacity
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack `lengths`.

    A dual-feasible function rescales items so that any set that fit together still fits, so the rescaled total
    also gives a bound. This tries the identity and step functions with up to 20 steps, each composed with every
    threshold that rounds small items down to zero and large items up to the full capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    step_functions = (
        np.where(
            sizes * (steps + 1) % capacity == 0,
            sizes * steps,
            sizes * (steps + 1) // capacity * capacity,
        )
        for steps in range(1, _LOWER_BOUND_STEPS + 1)
    )
    thresholds = np.arange(capacity // 2 + 1)
    n_rounded_up = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for scaled_sizes in (sizes, *step_functions):
        prefix_sums = np.append(0, np.cumsum(counts * scaled_sizes))
        midrange_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        best_bound = max(
            best_bound,
            int((n_rounded_up - (-midrange_totals // scaled_sizes[capacity])).max()),
        )
    return best_bound


def _pack_partitions(
    placements_df: DataFrame, n_partitions: int, attempt: int, capacity: int
) -> DataFrame:
    """Hash-partition whole sequences, salting the hash with `attempt`, and repack each partition."""

    def repack(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("piece_key", "ascending")])
        keys, lengths, sequence_ids, offsets, partition = (
            column.to_numpy() for column in pieces.columns
        )
        n_before = len(np.unique(sequence_ids))
        bin_ids, new_offsets = pack_best_fit(lengths.tolist(), capacity)
        if len(set(bin_ids)) < n_before:
            sequence_ids = keys[bin_ids]
            offsets = np.array(new_offsets)
        unique_ids, sequence_idx = np.unique(sequence_ids, return_inverse=True)
        columns = {
            "piece_key": keys,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
        columns |= {
            "is_full": np.bincount(sequence_idx, lengths)[sequence_idx] == capacity,
            "partition": partition,
        }
        stats = dict(
            sequences_before=n_before,
            sequences=len(unique_ids),
            lower_bound=lower_bound(lengths, capacity),
        )
        return pa.table(
            columns | {name: np.full(len(keys), value) for name, value in stats.items()}
        )

    partition_col = F.pmod(
        F.xxhash64("sequence_id", F.lit(attempt)), F.lit(n_partitions)
    ).alias("partition")
    by_partition = placements_df.select(
        "piece_key", "length", "sequence_id", "offset", partition_col
    ).groupBy("partition")
    return materialize(
        by_partition.applyInArrow(repack, _PLACEMENT_SCHEMA), "placements"
    )
