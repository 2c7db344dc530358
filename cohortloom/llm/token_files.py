"""Store token ids in binary files, with Elias-Fano encoded document offsets.

A folder holds shards of consecutive documents. Each shard consists of two files:

    <shard>.ids   concatenated little-endian token ids, 2 bytes each if the vocabulary fits and 4 otherwise
    <shard>.idx   `EFTOKEN1`, the bytes per id (1 byte) and the first doc_id (8 bytes), then two Elias-Fano
                  sequences: the document offsets into the ids, and the doc_ids relative to the first

The Parquet table `manifest` lists the shards and their global token offsets. Each task attempt writes to
unique file names and only successful attempts reach the manifest, so retries after executor loss are safe.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import to_binary_array, select_id_and_text, slice_batches
from cohortloom.llm.elias_fano import EliasFano
from cohortloom.llm.locations import resolve_filesystem
from cohortloom.llm.tokenizer import ID_TYPE, DocumentEncoder
from cohortloom.operators.ranking import with_running_total
from cohortloom.session import parallelism, register_pickle_by_value
from cohortloom.sources.filesystem import FileSystem
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_MAGIC = b"EFTOKEN1"
_HEADER_FORMAT = "<8sBq"
_MAX_SHARD_DOCUMENTS = 1 << 19
_IDS_PER_READ = 1 << 21


class TokenShard:
    """Random-access reader for a shard, given its URI without an extension. Only the encoded index is held in memory."""

    def __init__(self, uri: str) -> None:
        self._files, self._path = resolve_filesystem(uri)
        with self._files.open_input_file(f"{self._path}.idx") as index_file:
            magic, bytes_per_id, self._first_doc_id = struct.unpack(
                _HEADER_FORMAT, index_file.read(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != _MAGIC:
                raise ValueError(f"{uri}.idx is not the index of a token shard")
            self._bounds = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
        self._id_type = np.dtype(f"<u{bytes_per_id}")

    def __len__(self) -> int:
        return len(self._doc_ids)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this doc_id."""
        index = bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        if index == len(self) or self._doc_ids[index] != doc_id - self._first_doc_id:
            raise KeyError(doc_id)
        return self._read(self._bounds[index], self._bounds[index + 1])

    def batches(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order as record batches, with `start` offset by `first_token`."""
        start = 0
        while start < len(self):
            end = max(
                bisect_right(self._bounds, self._bounds[start] + _IDS_PER_READ) - 1,
                start + 1,
            )
            offsets = self._bounds.select(np.arange(start, end + 1)).view(np.int64)
            columns = {
                "doc_id": self._doc_ids.select(np.arange(start, end)).view(np.int64)
                + self._first_doc_id,
                "start": first_token + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    self._read(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)
            start = end

    def _read(self, start: int, end: int) -> np.ndarray:
        bytes_per_id = self._id_type.itemsize
        with self._files.open_input_file(f"{self._path}.ids") as file:
            buffer = file.read_at((end - start) * bytes_per_id, start * bytes_per_id)
        return np.frombuffer(buffer, self._id_type, end - start).astype(ID_TYPE)


def write_token_files(
    documents: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize documents and write them in ascending `doc_id` order, in shards of up to about `shard_tokens` tokens.

    `folder` must not exist, and must be on a file system that Arrow can open from every executor. Texts
    are never truncated, and a null or empty text is stored as just the end-of-document id. Rows with a
    duplicate `doc_id` are all stored, sorted by text; rows with a null `doc_id` cannot be ordered and are
    dropped. Extra columns are ignored, and an empty input produces an empty manifest.
    """
    fs = FileSystem(documents.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    uri = fs.qualified(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = slice_batches(batches)
        for first_batch in batch_iter:
            yield _write_shard(
                chain([first_batch], batch_iter), encoder, uri, shard_tokens
            )

    texts_df = select_id_and_text(documents).filter("doc_id IS NOT NULL")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    metadata_df = sorted_df.mapInArrow(
        write_partition,
        "shard string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long",
    )
    indexed_df = metadata_df.select(
        "*",
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("place"),
    )
    shards_df = materialize(indexed_df, "shards").withColumn("corpus", F.lit(0))
    cumulative_df = with_running_total(
        shards_df, ["corpus"], order="place", band="task", weight="n_tokens"
    )
    cumulative_df.selectExpr(
        *metadata_df.columns, "running - n_tokens AS first_token"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (32-bit little-endian)."""
    uri = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from TokenShard(f"{uri}/{row['shard']}").batches(
                    row["first_token"]
                )

    shards_df = spark.read.parquet(f"{folder}/manifest").select("shard", "first_token")
    repartitioned_df = shards_df.repartition(parallelism(spark), "shard")
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    folder: str,
    shard_tokens: int,
) -> pa.RecordBatch:
    """Write batches until the shard is full, and return its metadata row."""
    shard_name = f"shard-{uuid.uuid4().hex}"
    fs, path = resolve_filesystem(f"{folder}/{shard_name}")
    id_type = np.dtype("<u2") if encoder.largest_id < 1 << 16 else ID_TYPE
    doc_id_chunks = []
    offset_chunks = [[0]]
    n_tokens = 0
    n_docs = 0
    with fs.open_output_stream(f"{path}.ids") as file:
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            file.write(token_ids.astype(id_type))
            doc_id_chunks.append(batch["doc_id"].to_numpy().copy())
            offset_chunks.append(n_tokens + offsets[1:])
            n_tokens, n_docs = n_tokens + len(token_ids), n_docs + len(batch)
            if n_tokens >= shard_tokens or n_docs >= _MAX_SHARD_DOCUMENTS:
                break
    doc_ids = np.concatenate(doc_id_chunks)
    with fs.open_output_stream(f"{path}.idx") as file:
        file.write(struct.pack(_HEADER_FORMAT, _MAGIC, id_type.itemsize, doc_ids[0]))
        file.write(EliasFano.encode(np.concatenate(offset_chunks)).to_bytes())
        file.write(EliasFano.encode(doc_ids - doc_ids[0]).to_bytes())
    row = dict(
        shard=shard_name,
        first_doc_id=doc_ids[0],
        last_doc_id=doc_ids[-1],
        n_docs=n_docs,
        n_tokens=n_tokens,
    )
    return pa.RecordBatch.from_pylist([row])
