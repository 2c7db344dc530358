"""Spark data source for the `warc` format.

The reader packs files, and splits of large files, into partitions of about `splitBytes`. The read schema acts as the
projection: it may contain any of `COLUMNS`, plus string columns named after a header, such as `WARC-IP-Address`.
Predicates on WARC headers are evaluated before a record's block is read, and predicates on the HTTP status and content
type before its payload is read. The payload is only decoded if it is selected.

Spark 4.1 retains one query's pushed filters for all later queries on the same `load`. Predicate pushdown therefore
requires the `pushdown` option; `cohortloom.llm.warc.read_warc` enables it safely.

The writer requires `record_type`, `record_id` and `date`, and also accepts the other header columns, `http_status`,
`http_content_type` and `payload`. Each task attempt writes new files, and only those of successful attempts are listed
in the write's `.paths` manifest. If a directory contains manifests, the reader ignores its unlisted files.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.locations import resolve_filesystem
from cohortloom.llm.warc_records import (
    Archive,
    CorruptArchiveError,
    Record,
    encode_record,
    encode_header_block,
)
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maps column names to standard WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
COLUMNS = {
    "file": "string",
    "offset": "bigint",
    **dict.fromkeys(HEADERS, "string"),
    "date": "timestamp",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_BLOCK_EXTRACTORS: dict[str, Callable[[Record], object]] = {
    "http_status": lambda record: record.http()[0],
    "http_content_type": lambda record: record.http()[1].get("content-type"),
    "http_headers": lambda record: record.http()[1],
    "payload": Record.payload,
}
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_PATH_LIST_SUFFIX = ".paths"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_OPEN_COST_BYTES = 1 << 18


class WarcSource(source.DataSource):
    """The `warc` data source.

    Read options: `splitBytes`, `minPartitions` and `pushdown`. Write options: `fileBytes` and `compression`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(map(" ".join, COLUMNS.items()))

    def reader(self, schema: StructType) -> WarcReader:
        reader_cls = (
            PushdownWarcReader
            if self.options.get("pushdown", "").lower() == "true"
            else WarcReader
        )
        return reader_cls(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or name another folder"
            )
        if missing_columns := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"every record needs {', '.join(sorted(missing_columns))}")
        return WarcWriter(self.options)


@dataclass
class FileRanges(source.InputPartition):
    ranges: list[tuple[str, int, int]]


class WarcReader(source.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self._location = options["path"]
        self._schema = to_arrow_schema(schema)
        self._split_bytes = int(options.get("splitBytes", 256 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._filters: list[tuple[str, source.Filter]] = []

    def partitions(self) -> list[FileRanges]:
        sizes = _get_archive_sizes(*resolve_filesystem(self._location))
        target_bytes = min(
            self._split_bytes,
            (sum(sizes.values()) + _OPEN_COST_BYTES * len(sizes))
            / self._min_partitions,
        )
        partitions, partition_bytes = [FileRanges([])], 0
        for path, size in sorted(sizes.items()):
            for start in range(0, size, self._split_bytes):
                end = min(start + self._split_bytes, size)
                if (
                    partition_bytes
                    and partition_bytes + (end - start) / 2 > target_bytes
                ):
                    partitions.append(FileRanges([]))
                    partition_bytes = 0
                partitions[-1].ranges.append((path, start, end))
                partition_bytes += end - start + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        columns, rows, n_bytes = self._schema.names, [], 0
        for row in self._rows(partition, columns):
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, partition: FileRanges, columns: list[str]) -> Iterator[dict]:
        fs, _ = resolve_filesystem(self._location)
        for path, start, end in partition.ranges:
            try:
                with io.BufferedReader(fs.open_input_file(path), 1 << 16) as file:
                    for record in Archive(file).records(start, end):
                        if all(
                            _evaluate_filter(
                                predicate, _get_column_value(record, path, name)
                            )
                            for name, predicate in self._filters
                        ):
                            yield {
                                name: _get_column_value(record, path, name)
                                for name in columns
                            }
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


class PushdownWarcReader(WarcReader):
    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        for predicate in filters:
            unwrapped = (
                predicate.child if isinstance(predicate, source.Not) else predicate
            )
            is_supported = isinstance(
                unwrapped,
                (*_COMPARISONS, source.IsNull, source.IsNotNull, source.EqualNullSafe),
            )
            if (
                is_supported
                and len(unwrapped.attribute) == 1
                and unwrapped.attribute[0] != "payload"
            ):
                self._filters.append((unwrapped.attribute[0], predicate))
            else:
                yield predicate
        self._filters.sort(
            key=lambda pushed_filter: pushed_filter[0] in _BLOCK_EXTRACTORS
        )


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self._location = options["path"]
        self._file_bytes = int(options.get("fileBytes", 128 << 20))
        compression = options.get("compression", "3")
        self._level = None if compression == "none" else int(compression)
        # Write an empty manifest up front so that readers ignore this write's files if it never commits.
        self._add_list([])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        (fs, directory), filenames = resolve_filesystem(self._location), []
        rows = (row for batch in iterator for row in batch.to_pylist())
        records = (
            encode_record(*_build_headers_and_block(row), self._level) for row in rows
        )
        for first_record in records:
            filenames.append(
                f"part-{uuid.uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            )
            with fs.open_output_stream(
                f"{directory}/{filenames[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(filenames)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        self._add_list([name for message in messages for name in message.names])

    def _add_list(self, filenames: list[str]) -> None:
        fs, directory = resolve_filesystem(self._location)
        fs.create_dir(directory)
        with fs.open_output_stream(
            temp_path := f"{directory}/{uuid.uuid4().hex}"
        ) as file:
            file.write("".join(f"{name}\n" for name in filenames).encode())
        fs.move(temp_path, temp_path + _PATH_LIST_SUFFIX)


def _get_archive_sizes(fs: pafs.FileSystem, path: str) -> dict[str, int]:
    """Return file sizes by path for a single archive, or recursively for the archives in a directory."""
    if (path_info := fs.get_file_info(path)).is_file:
        return {path: path_info.size}
    file_infos = fs.get_file_info(pafs.FileSelector(path, recursive=True))
    sizes = {info.path: info.size for info in file_infos if info.is_file}
    committed_by_dir: dict[str, set[str]] = {}
    for manifest_path in (
        file_path for file_path in sizes if file_path.endswith(_PATH_LIST_SUFFIX)
    ):
        with fs.open_input_stream(manifest_path) as file:
            committed_by_dir.setdefault(manifest_path.rpartition("/")[0], set()).update(
                file.read().decode().split()
            )

    def should_read(file_path: str) -> bool:
        directory, _, filename = file_path.rpartition("/")
        return (
            filename in committed_by_dir[directory]
            if directory in committed_by_dir
            else filename.endswith(_ARCHIVE_SUFFIXES)
        )

    return {
        file_path: size for file_path, size in sizes.items() if should_read(file_path)
    }


def _get_column_value(record: Record, path: str, column: str) -> object:
    if column in _BLOCK_EXTRACTORS:
        return _BLOCK_EXTRACTORS[column](record)
    if column in ("file", "offset", "headers"):
        return path if column == "file" else getattr(record, column)
    header_value = record.headers.get(HEADERS.get(column, column).lower())
    if column == "date":
        return _parse_timestamp(header_value)
    return int(header_value) if column == "content_length" else header_value


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _evaluate_filter(predicate: source.Filter, value: object) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, source.Not):
        result = _evaluate_filter(predicate.child, value)
        return None if result is None else not result
    if isinstance(predicate, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _build_headers_and_block(row: dict) -> tuple[dict, bytes]:
    block = row.get("payload") or b""
    status = row.get("http_status")
    headers = {
        HEADERS.get(name, name): row[name]
        for name in row
        if name in HEADERS or name not in COLUMNS
    }
    headers["WARC-Date"] = f"{row['date'].astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    if status is None:
        return headers, block
    content_length = None if row["record_type"] == "revisit" else len(block)
    http_headers = {
        "Content-Type": row.get("http_content_type"),
        "Content-Length": content_length,
    }
    http_message = (
        encode_header_block(
            f"HTTP/1.1 {status} {'OK' if status == 200 else ''}", http_headers
        )
        + block
    )
    return (
        headers | {"Content-Type": "application/http; msgtype=response"},
        http_message,
    )
