"""Low-level WARC (ISO 28500) encoding and lazy, header-first record parsing.

A compressed archive has one gzip member per record. Members written by this module store their length in the gzip
extra field `sl`, so a reader can skip a record after decompressing only its header.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_GZIP_MAGIC = b"\x1f\x8b\x08"
# Gzip header with no mtime or filename and one 8-byte extra field, `sl`: the member length and uncompressed length.
_GZIP_MEMBER_PREFIX = _GZIP_MAGIC + struct.pack(
    "<BIBBH2sH", gzip.FEXTRA, 0, 0, 255, 12, b"sl", 8
)
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r?\n")
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[^\r\n]*\r\n")
_HEADER_BYTES = 1 << 10
_READ_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


def encode_header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode a start line, the non-null headers and a blank line. Control characters are percent-encoded."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
    ]
    return "".join(
        _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line) + "\r\n"
        for line in lines
    ).encode()


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Encode a complete record as a gzip member, or uncompressed if `compression_level` is None."""
    record = b"".join(
        [
            encode_header_block("WARC/1.1", {**headers, "Content-Length": len(block)}),
            block,
            b"\r\n\r\n",
        ]
    )
    if compression_level is None:
        return record
    compressed = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    lengths = struct.pack(
        "<II", len(_GZIP_MEMBER_PREFIX) + len(compressed) + 16, len(record)
    )
    return b"".join(
        [
            _GZIP_MEMBER_PREFIX,
            lengths,
            compressed,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


class Record:
    """A lazily read WARC record, valid only until the next record is fetched.

    Only `headers`, keyed by lowercase name, is parsed up front.
    """

    def __init__(self, offset: int, stream: BinaryIO) -> None:
        self.offset, self._stream = offset, stream
        self.headers = _parse_headers(iter(stream.readline, b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"the record at byte {offset} has no length")
        self.unread = int(self.headers["content-length"])
        self._http: tuple[int | None, dict[str, str]] | None = None

    def http(self) -> tuple[int | None, dict[str, str]]:
        """Return the HTTP status and headers, or `(None, {})` if the record has no HTTP message."""
        if self._http is None:
            self._http = None, {}
            if (
                self.headers.get("content-type", "")
                .lower()
                .startswith("application/http")
            ):
                status_match = re.match(rb"HTTP/\S+ +(\d{3})", self._line())
                self._http = status_match and int(status_match[1]), _parse_headers(
                    iter(self._line, b"")
                )
        return self._http

    def payload(self) -> bytes:
        """Return the HTTP body, or the whole block of a non-HTTP record. Chunked transfer encoding is decoded."""
        is_chunked = self.http()[1].get("transfer-encoding", "").lower() == "chunked"
        body = self._stream.read(self.unread)
        self.unread -= len(body)
        if self.unread:
            raise CorruptArchiveError(f"the record at byte {self.offset} is cut short")
        return _decode_chunked_body(body) if is_chunked else body

    def _line(self) -> bytes:
        line = self._stream.readline(self.unread)
        self.unread -= len(line)
        return line


class Archive:
    """A reader for an open WARC file, either uncompressed or gzip-compressed."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._size = file.seek(0, io.SEEK_END)

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in the byte range [start, end).

        The first record boundary is found heuristically, so a payload that is itself an archive can cause a false
        match. The reader of the previous split detects this and raises, so a bogus record never passes silently.
        """
        position = self._next_start(start)
        while position < end:
            position = yield from (
                self._member(position)
                if self._is_compressed
                else self._plain_record(position)
            )
        if position > self._size:
            raise CorruptArchiveError("the last record is cut short")
        if position != self._next_start(end):
            raise CorruptArchiveError(
                f"a payload after byte {end} looks like a record; read the file in one split"
            )

    def _plain_record(self, offset: int) -> Iterator[Record]:
        self._file.seek(offset)
        if _advance_to_next_record(self._file, offset):
            yield (record := Record(offset, self._file))
            self._file.seek(record.unread, io.SEEK_CUR)
            while self._file.peek(1)[:1] in (b"\r", b"\n"):
                self._file.read(1)
        return self._file.tell()

    def _member(self, offset: int) -> Iterator[Record]:
        member = _GzipMember(self._file, offset)
        stream = io.BufferedReader(member, _HEADER_BYTES)
        while _advance_to_next_record(stream, offset):
            yield (record := Record(offset, stream))
            if (
                record.unread
                and member.stated
                and stream.tell() + record.unread + 4 == member.stated[1]
            ):
                return offset + member.stated[0]
            while record.unread:
                if not (skipped := stream.read(min(record.unread, _READ_BYTES))):
                    raise CorruptArchiveError(
                        f"the record at byte {offset} is cut short"
                    )
                record.unread -= len(skipped)
        return member.end()

    def _next_start(self, position: int) -> int:
        """Return the offset of the first apparent record at or after `position`, or the file size if there is none."""
        if not position:
            return 0
        prefix_len, marker = (
            (0, _GZIP_MAGIC) if self._is_compressed else (1, b"\nWARC/")
        )
        for window_start in range(position - prefix_len, self._size, _READ_BYTES):
            self._file.seek(window_start)
            for match in re.finditer(
                re.escape(marker), self._file.read(_READ_BYTES + len(marker) - 1)
            ):
                if self._looks_like_record(
                    offset := window_start + match.start() + prefix_len
                ):
                    return offset
        return self._size

    def _looks_like_record(self, offset: int) -> bool:
        self._file.seek(offset)
        stream = (
            io.BufferedReader(_GzipMember(self._file, offset), _HEADER_BYTES)
            if self._is_compressed
            else self._file
        )
        try:
            return (
                _advance_to_next_record(stream, offset)
                and "warc-type" in Record(offset, stream).headers
            )
        except CorruptArchiveError:
            return False


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses one gzip member. `stated` holds the two `sl` lengths, if present."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        file.seek(offset)
        self._file = file
        self._offset = offset
        self._n_inflated = 0
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self._waiting = file.read(_HEADER_BYTES)
        has_sl_field = (
            len(self._waiting) >= 24
            and self._waiting[3] & gzip.FEXTRA
            and self._waiting[12:16] == b"sl\x08\0"
        )
        self.stated = (
            struct.unpack_from("<II", self._waiting, 16) if has_sl_field else None
        )

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._n_inflated

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._waiting or self._file.read(min(len(buffer), _READ_BYTES))
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at byte {self._offset} cannot be inflated"
                ) from error
            if not compressed and not data:
                raise CorruptArchiveError(
                    f"the record at byte {self._offset} is cut short"
                )
            self._waiting = self._inflater.unconsumed_tail
        buffer[: len(data)] = data
        self._n_inflated += len(data)
        return len(data)

    def end(self) -> int:
        return self._file.tell() - len(self._inflater.unused_data)


def _advance_to_next_record(stream: BinaryIO, offset: int) -> bool:
    """Advance the stream to the next record's headers. Return False if only blank lines remain."""
    line = next(
        (
            line
            for line in iter(lambda: stream.readline(_HEADER_BYTES), b"")
            if line.strip()
        ),
        None,
    )
    if line and not _VERSION_PATTERN.fullmatch(line):
        raise CorruptArchiveError(f"no record begins at byte {offset}")
    return line is not None


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to a blank line. Folded lines are joined with a space, and repeated headers with a comma."""
    headers, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name is not None:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Crawlers often decode the chunks but keep the header, so a body that is not validly chunked is returned unchanged.
    """
    chunks, position = [], 0
    while match := _CHUNK_SIZE_PATTERN.match(body, position):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        position = min(match.end() + size, len(body))
        chunks.append(body[match.end() : position])
    return body
