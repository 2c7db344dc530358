"""Count id pairs across a corpus with an external merge sort, then aggregate the counts per document.

Every occurrence of a pair in a document is a record, and there are far too many to represent as Spark rows.

1. Each task sorts the records of a block of documents, partitions them by the low bits (radix) of the pair's major id,
   and spills each partition as a compressed run: the distinct `pairs` with their counts, and the records' `owners`.
2. The runs of each radix are combined by a multi-pass heap merge with bounded fan-in. Only `pairs` is read, so even
   a pair that accounts for a third of all records is a single entry in a run. Runs are sorted by major id, so the
   maximum count per major id is computed in the same pass.
3. The runs are streamed and looked up against the totals of their radix to compute each document's contribution.
   Each radix is split into tiles by record count, so a skewed radix is spread across as many tasks as it needs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.sql import aliased_exprs
from cohortloom.llm.parcels import pack, unpack
from cohortloom.llm.tokenizer_pair import ID_BITS
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import create_small_dataframe

register_pickle_by_value(__name__)

OWNER_BITS = 16
RUNS_SCHEMA = "block long, radix int, n_records long, n_pairs long, pairs array<binary>, owners array<binary>"

_TOTALS_SCHEMA = RUNS_SCHEMA.rpartition(", ")[0]
_FRAME_PAIRS = 1 << 14
# Minimum records in a tile per pair in the totals, since each tile needs its own copy of the totals.
_RECORDS_PER_COPIED_PAIR = 64
_COPIES_PER_TASK = 128


@dataclass(frozen=True)
class SpillPlan:
    """Size limits that bound each task's memory and work. They do not affect results."""

    block_records: int = 1 << 22
    radix_bits: int = 5
    fan_in: int = 32
    tile_records: int = 1 << 23

    def __post_init__(self) -> None:
        if (
            not 0 <= self.radix_bits <= 16
            or self.fan_in < 2
            or min(self.block_records, self.tile_records) < 1
        ):
            raise ValueError(f"{self} cannot be carried out")

    def records(
        self, major: np.ndarray, minor: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Pack each record into an integer that sorts by radix, major id, minor id and the owner's index in its block."""
        radix = major & ((1 << self.radix_bits) - 1)
        records = (
            radix << (ID_BITS - self.radix_bits) | major >> self.radix_bits
        ).astype(np.uint64)
        for field, bits in ((minor, ID_BITS), (owners, OWNER_BITS)):
            records <<= bits
            records |= field.astype(np.uint32)
        return records

    def runs(self, block: int, records: np.ndarray) -> list[dict]:
        """Sort a block's records in place and encode them as `RUNS_SCHEMA` rows, one per non-empty radix."""
        records.sort()
        lower_bounds = np.arange(1 << self.radix_bits, dtype=np.uint64) << (
            64 - self.radix_bits
        )
        rows = []
        for radix, (start, end) in enumerate(
            pairwise([*np.searchsorted(records, lower_bounds), len(records)])
        ):
            if end > start:
                keys = (records[start:end] >> OWNER_BITS).view(np.int64)
                starts = _find_group_starts(keys)
                pair_counts = np.stack(
                    [keys[starts], np.diff(starts, append=len(keys))]
                )
                owners = _encode_owners(records[start:end].astype(np.uint16))
                rows.append(
                    _encode_run(block, radix, [pair_counts]) | {"owners": owners}
                )
        return rows


def count_pairs(runs: DataFrame, plan: SpillPlan) -> DataFrame:
    """Materialize one merged run per radix, with each pair's total and whether it is the maximum for its major id."""

    def merge_group(group: pa.Table) -> pa.Table:
        stream = map(
            _with_max_flag,
            merge_sorted_runs([_decode_frames(pairs) for pairs in group["pairs"]]),
        )
        row = _encode_run(group["block"][0].as_py(), group["radix"][0].as_py(), stream)
        return pa.Table.from_pylist([row], group.schema)

    n_runs = runs.groupBy("radix").count().agg(F.max("count")).first()[0] or 1
    totals = runs.drop("owners")
    while True:
        n_runs = math.ceil(n_runs / plan.fan_in)
        grouped = totals.withColumn(
            "block", F.expr(f"pmod(xxhash64(block), {n_runs})")
        ).groupBy("radix", "block")
        totals = grouped.applyInArrow(merge_group, _TOTALS_SCHEMA)
        if n_runs == 1:
            return materialize(totals, "totals")


def compute_owner_contributions(
    runs: DataFrame, totals: DataFrame, plan: SpillPlan
) -> DataFrame:
    """Return `count_sum` and `n_best` for each `owner` that has records.

    `count_sum` is the sum of the records' pair totals, and `n_best` counts the records whose pair has the maximum
    total for its major id. An owner id is the block number followed by `OWNER_BITS` bits for the index in that block.
    """
    radix_sizes = totals.select("radix", "n_records", "n_pairs").collect()
    tile_counts = [
        math.ceil(n / max(plan.tile_records, _RECORDS_PER_COPIED_PAIR * n_pairs))
        for _, n, n_pairs in radix_sizes
    ]
    tile_ranges = list(
        zip(
            (row.radix for row in radix_sizes),
            accumulate(tile_counts, initial=0),
            tile_counts,
        )
    )
    tiles = F.broadcast(
        create_small_dataframe(
            runs.sparkSession, tile_ranges, "radix int, first_tile int, n_tiles int"
        )
    )
    # Replicate the totals in two stages so that no single task writes every copy for a skewed radix.
    replicated_totals = (
        totals.join(tiles, "radix")
        .selectExpr("pairs", "first_tile + n_tiles - 1 AS last", "first_tile")
        .selectExpr(
            "pairs",
            "last",
            f"explode(sequence(first_tile, last, {_COPIES_PER_TASK})) AS first",
        )
        .repartition(sum(tile_counts) // _COPIES_PER_TASK + 1, "first")
        .selectExpr(
            "pairs",
            f"explode(sequence(first, least(first + {_COPIES_PER_TASK - 1}, last))) AS tile",
        )
    )
    tiled_runs = runs.join(tiles, "radix").selectExpr(
        "pairs",
        "first_tile + int(pmod(xxhash64(block), n_tiles)) AS tile",
        "block",
        "owners",
    )
    # The totals have a null block, so they sort first within their tile.
    combined = tiled_runs.unionByName(
        replicated_totals, allowMissingColumns=True
    ).repartitionById(max(sum(tile_counts), 1), "tile")
    partial_sums = combined.sortWithinPartitions("block").mapInArrow(
        _compute_tile_contributions, "owner long, n_best long, count_sum long"
    )
    return partial_sums.groupBy("owner").agg(
        *aliased_exprs(n_best="sum(n_best)", count_sum="sum(count_sum)")
    )


def explode_pair_counts(totals: DataFrame, plan: SpillPlan) -> DataFrame:
    """Decode the totals into one row per pair, with `major`, `minor`, `count` and `is_best`."""
    low_bits = ID_BITS - plan.radix_bits

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts, is_best in (
            frame
            for batch in batches
            for run in batch["pairs"]
            for frame in _decode_frames(run)
        ):
            rotated_major, minor = np.divmod(keys, 1 << ID_BITS)
            radix, major_prefix = np.divmod(rotated_major, 1 << low_bits)
            major = major_prefix << plan.radix_bits | radix
            yield pa.record_batch(
                {
                    "major": major,
                    "minor": minor,
                    "count": counts,
                    "is_best": is_best > 0,
                }
            )

    return totals.select("pairs").mapInArrow(
        decode_batches, "major long, minor long, count long, is_best boolean"
    )


def merge_sorted_runs(
    runs: Sequence[Iterator[np.ndarray]], buffer_pairs: int = 4 * _FRAME_PAIRS
) -> Iterator[np.ndarray]:
    """Merge sorted runs of keys and counts, summing the counts per key. A major id never spans two output chunks.

    The heap orders each run's next frame by its first key, so all keys before the major id at the top are complete.
    """
    buffer, n_new_pairs = [], 0
    for frame in heapq.merge(*runs, key=lambda frame: frame[0, 0]):
        if n_new_pairs >= buffer_pairs:
            summed = _sum_by_key(buffer)
            n_complete = np.searchsorted(summed[0], frame[0, 0] >> ID_BITS << ID_BITS)
            if n_complete:
                yield summed[:, :n_complete]
            buffer, n_new_pairs = [summed[:, n_complete:]], 0
        buffer.append(frame[:2])
        n_new_pairs += frame.shape[1]
    if buffer:
        yield _sum_by_key(buffer)


def _find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )


def _sum_by_key(frames: list[np.ndarray]) -> np.ndarray:
    keys, counts = np.hstack(frames)
    order = np.argsort(keys, kind="stable")
    starts = _find_group_starts(keys[order])
    return np.stack([keys[order[starts]], np.add.reduceat(counts[order], starts)])


def _with_max_flag(counted: np.ndarray) -> np.ndarray:
    keys, counts = counted
    starts = _find_group_starts(keys >> ID_BITS)
    max_counts = np.repeat(
        np.maximum.reduceat(counts, starts), np.diff(starts, append=len(keys))
    )
    return np.vstack([counted, counts == max_counts])


def _encode_run(block: int, radix: int, stream: Iterable[np.ndarray]) -> dict:
    """Compress a stream of keys and counts into frames with delta-encoded keys."""
    run = {"block": block, "radix": radix, "n_records": 0, "n_pairs": 0, "pairs": []}
    for pair_counts in stream:
        run["n_records"] += int(pair_counts[1].sum())
        run["n_pairs"] += pair_counts.shape[1]
        for start in range(0, pair_counts.shape[1], _FRAME_PAIRS):
            keys, *values = pair_counts[:, start : start + _FRAME_PAIRS]
            run["pairs"].append(pack(np.stack([np.diff(keys, prepend=0), *values])))
    return run


def _decode_frames(pairs: pa.ListScalar) -> Iterator[np.ndarray]:
    for packed in pairs.values:
        frame = unpack(packed.as_py())
        frame[0] = np.cumsum(frame[0])
        yield frame


def _encode_owners(owners: np.ndarray) -> list[bytes]:
    """Delta-encode owners and compress the low and high bytes separately. Deltas wrap around at pair boundaries."""
    deltas = np.diff(owners, prepend=np.uint16(0))
    return [
        zstandard.compress(byte_plane.astype(np.uint8).tobytes(), 1)
        for byte_plane in (deltas, deltas >> 8)
    ]


def _decode_owners(packed: list[bytes]) -> np.ndarray:
    low, high = (
        np.frombuffer(zstandard.decompress(byte_plane), np.uint8)
        for byte_plane in packed
    )
    return np.cumsum(high.astype(np.uint16) << 8 | low, dtype=np.uint16).astype(np.intp)


def _compute_tile_contributions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-owner sums for each run in a tile, looking up pair counts in the tile's totals (its first row)."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["block"].to_pylist(), batch["pairs"], batch["owners"])
    )
    totals = None
    for block, pairs, packed_owners in rows:
        pair_counts = np.hstack(list(_decode_frames(pairs)))
        if totals is None:
            totals = pair_counts
            continue
        (keys, run_counts), owners = pair_counts, _decode_owners(packed_owners.as_py())
        _, total_counts, is_best = totals[:, np.searchsorted(totals[0], keys)]
        count_sum = np.zeros(owners.max() + 1, np.int64)
        np.add.at(count_sum, owners, np.repeat(total_counts, run_counts))
        n_best = np.bincount(
            owners[np.repeat(is_best > 0, run_counts)], minlength=len(count_sum)
        )
        owner_indices = np.flatnonzero(count_sum)
        sums = {
            "owner": owner_indices + (block << OWNER_BITS),
            "n_best": n_best[owner_indices],
            "count_sum": count_sum[owner_indices],
        }
        yield pa.record_batch(sums)
