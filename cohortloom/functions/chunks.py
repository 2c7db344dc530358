"""Buffer Arrow batches into tables large enough to aggregate efficiently and small enough to fit in memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_BYTES = 32 << 20


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a task's record batches as non-empty tables of bounded size."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
