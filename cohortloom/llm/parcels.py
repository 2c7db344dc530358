"""Shuffle large numbers of small integer records as compressed blocks (parcels).

Storing a token as a Spark row takes more space than its original text. Instead, each task sorts its records
by destination and emits one row per destination. Records are the columns of an int64 matrix whose first row
is the destination. When there are more destinations than one task can fill parcels for, the shuffle runs in
multiple stages, as in a radix sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import release_memory
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
Producer = Callable[[Batches], Iterable[np.ndarray]]

FAN_OUT = 1024
_SEND_BATCH_RECORDS = 1 << 18
_READ_BATCH_RECORDS = 1 << 16
_WIDTH_SAMPLE_SIZE = 256
_POSITION_BYTES = 4


def pack(records: np.ndarray) -> bytes:
    """Compress a matrix, splitting each field into as many byte planes as most of its values need.

    Wider outliers are stored after those planes as delta-encoded positions and the remaining high bytes.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    header = list(records.shape)
    parts = []
    for field in np.ascontiguousarray(records, "<i8").view("<u8"):
        sample = np.sort(field[:: len(field) // _WIDTH_SAMPLE_SIZE + 1])
        width = (
            int(sample[: len(sample) - len(sample) // 8].max(initial=0)).bit_length()
            + 7
        ) // 8
        outlier_idx = np.flatnonzero(field > (1 << 8 * width) - 1)
        header += [width, len(outlier_idx)]
        planes = list(_byte_planes(field)[:width])
        if len(outlier_idx):
            planes += [
                *_byte_planes(np.diff(outlier_idx, prepend=0))[:_POSITION_BYTES],
                *_byte_planes(field[outlier_idx])[width:],
            ]
        for plane in planes:
            parts += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([np.array(header, "<u4").tobytes(), *parts, compressor.flush()])


def unpack(parcel: bytes) -> np.ndarray:
    records = np.zeros(np.frombuffer(parcel, "<u4", 2), "<i8")
    header = np.frombuffer(parcel, "<u4", 2 + 2 * len(records))
    stream = zstandard.ZstdDecompressor().stream_reader(
        memoryview(parcel)[header.nbytes :]
    )

    def read_into(planes: np.ndarray) -> None:
        for plane in planes:
            plane[:] = np.frombuffer(stream.read(len(plane)), np.uint8)

    for field, (width, n_outliers) in zip(records, header[2:].reshape(-1, 2).tolist()):
        read_into(_byte_planes(field)[:width])
        if n_outliers:
            position_deltas, high_bytes = np.zeros((2, n_outliers), "<i8")
            read_into(_byte_planes(position_deltas)[:_POSITION_BYTES])
            read_into(_byte_planes(high_bytes)[width:])
            field[np.cumsum(position_deltas)] |= high_bytes
    return records


def produce_parcels(
    df: DataFrame, produce: Producer, kind: int, n_destinations: int
) -> DataFrame:
    """Apply `produce` to each partition and serialize its records into rows of `address`, `kind` and `parcel`."""
    schema = "address long, kind int, parcel binary"
    stride = 1
    while stride * FAN_OUT < n_destinations:
        stride *= FAN_OUT
    parcels_df = df.mapInArrow(
        partial(_serialize_partition, produce, kind, stride), schema
    )
    while stride > 1:
        # Each address still covers `stride` destinations, so salt it across that many tasks.
        shuffled_df = shuffle_parcels(
            parcels_df, n_destinations, F.pmod(F.xxhash64("parcel"), F.lit(stride))
        )
        stride //= FAN_OUT
        parcels_df = shuffled_df.mapInArrow(
            partial(_serialize_partition, _forward_records, kind, stride), schema
        )
    return parcels_df


def shuffle_parcels(parcels_df: DataFrame, tasks: int, *salt: Column) -> DataFrame:
    """Repartition parcels by address and sort by address and kind, in an order that is stable across task retries."""
    return parcels_df.repartition(tasks, "address", *salt).sortWithinPartitions(
        "address", "kind", F.xxhash64("parcel")
    )


def read_parcels(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (address, kind, records) from shuffled parcels, coalescing the records into matrices of bounded size."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (address, kind), parcels in groupby(rows, key=lambda row: row[:2]):
        for records in _coalesce_records(
            (unpack(parcel) for *_, parcel in parcels), _READ_BATCH_RECORDS
        ):
            yield address, kind, records
        release_memory()


def concat_and_clear(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate `parts` into one matrix, then clear the list so the records are not held in memory twice."""
    combined = np.hstack(parts) if len(parts) > 1 else parts[0]
    parts.clear()
    return combined


def _byte_planes(values: np.ndarray) -> np.ndarray:
    """Return a view of 64-bit values with one row per byte position, least significant first."""
    return values.view(np.uint8).reshape(-1, 8).T


def _coalesce_records(
    parts: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Coalesce `parts` into non-empty matrices of at least `min_records` records. The last may be smaller."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += part.shape[1]
        if n_buffered >= min_records:
            yield concat_and_clear(buffer)
            n_buffered = 0
    if n_buffered:
        yield concat_and_clear(buffer)


def _forward_records(batches: Batches) -> Iterator[np.ndarray]:
    return (records for _, _, records in read_parcels(batches))


def _serialize_partition(
    produce: Producer, kind: int, stride: int, batches: Batches
) -> Batches:
    def serialize_records(records: np.ndarray) -> pa.RecordBatch:
        addresses = records[0] // stride
        # Downcast the addresses, since narrow integer types sort in linear time (radix sort).
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
        )
        group_starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
        parcels = [
            pack(records.take(order[start:end], axis=1))
            for start, end in pairwise([*group_starts, len(order)])
        ]
        kinds = np.full(len(group_starts), kind, np.int32)
        return pa.record_batch(
            {
                "address": addresses[order[group_starts]],
                "kind": kinds,
                "parcel": parcels,
            }
        )

    return map(
        serialize_records, _coalesce_records(produce(batches), _SEND_BATCH_RECORDS)
    )
