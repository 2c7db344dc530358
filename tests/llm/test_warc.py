"""Tests for lossless WARC round trips, third-party archives, split reads and header predicate pushdown."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from base64 import b32encode
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from cohortloom.llm import jobs
from cohortloom.llm.warc import read_pages, read_warc, write_pages
from cohortloom.llm.warc_records import Archive, CorruptArchiveError, encode_record
from tests.helpers import sort_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpus import generate_text

# All addresses and records in this file are synthetic.
NESTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
RECORD_TYPES = ("request", "response", "metadata")


@pytest.fixture
def pages(table):
    conflicting_columns = [
        f"'x' AS {name}"
        for name in (
            "payload",
            "key",
            "page",
            "original",
            "content",
            "record_id",
            "date",
        )
    ]
    return lambda *rows: table(
        "page_id bigint, url string, html string", *rows
    ).selectExpr("*", *conflicting_columns)


def crawled(number: int) -> bytes:
    """Build a WARC record that mimics the output of a third-party crawler."""
    record_type = RECORD_TYPES[number % 3]
    body = generate_text(number, 40).encode()
    http_response = b"HTTP/1.0 %d X\r\ncontent-TYPE: text/plain\r\n\r\n%b" % (
        404 if number % 2 else 200,
        body,
    )
    header_lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Date: {'soon' if number == 7 else f'20{number % 20:02d}-01-02T03:04:05Z'}",
        f"WARC-Target-URI: http://site{number % 4}.example/{number}",
        *([f"WARC-IP-Address: 192.0.2.{number % 5}"] if number % 5 else []),
        *(
            ["Content-Type: application/http;", " msgtype=response"]
            if record_type == "response"
            else []
        ),
        f"Content-Length: {len(http_response if record_type == 'response' else body)}",
    ]
    return (
        "\r\n".join([*header_lines, "", ""]).encode()
        + (http_response if record_type == "response" else body)
        + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def crawl(tmp_path_factory) -> str:
    crawl_dir = tmp_path_factory.mktemp("crawl")
    (crawl_dir / "plain.warc").write_bytes(b"".join(map(crawled, range(40))))
    (crawl_dir / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(crawled(i)) for i in range(40, 80))
    )
    (crawl_dir / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(map(crawled, range(80, 120))))
    )
    (crawl_dir / "empty.warc").touch()
    (crawl_dir / "notes.txt").write_text("no archive")
    return str(crawl_dir)


def read_payloads(content: bytes, split_bytes: int | None = None) -> list[bytes]:
    archive = Archive(io.BufferedReader(io.BytesIO(content)))
    split_size = split_bytes or len(content)
    byte_ranges = [
        (start, min(start + split_size, len(content)))
        for start in range(0, len(content), split_size)
    ]
    return [
        record.payload()
        for start, end in byte_ranges
        for record in archive.records(start, end)
    ]


def test_sample_pages_round_trip_with_matching_digests(spark, corpus_dir):
    expected, first_id_by_payload = [], {}
    for page_id, html in collect_sorted_rows(
        pq.read_table(f"{corpus_dir}/pages.parquet", columns=["page_id", "html"])
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None)
            if first_id_by_payload.setdefault(payload, page_id) == page_id
            else ("revisit", first_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    with ThreadPoolExecutor(1) as thread_pool:
        assert (
            thread_pool.submit(
                lambda: collect_sorted_rows(jobs.archived_pages(spark, corpus_dir))
            ).result()
            == expected
        )


@pytest.mark.parametrize(
    "compression, broadcast_bytes", [("3", "1000000"), ("none", "0")]
)
def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, pages, tmp_path, configured, compression, broadcast_bytes
):
    long_html = generate_text(1, 400_000) + "東京 🙂"
    rows = [
        (5, "e", None),
        (4, None, ""),
        (3, "c\r\nWARC-Type: x", NESTED_WARC_RECORD),
        (None, "n", long_html),
        (2, "b", long_html),
    ]
    rows += [
        (2, "b", long_html),
        (2, "z", long_html),
        (2, "z", long_html),
        (2, "b", "other"),
        (-(2**63), "é", " \x00 "),
    ]
    with configured({"spark.cohortloom.broadcastLimitBytes": broadcast_bytes}):
        write_pages(
            pages(*rows), str(tmp_path / "a b"), compression=compression, fileBytes=900
        )
        actual = collect_sorted_rows(read_pages(spark, str(tmp_path / "a b")))
    assert actual == sort_rows(
        [
            (5, "e", "revisit", 4, b""),
            (4, None, "response", None, b""),
            (3, "c%0D%0AWARC-Type: x", "response", None, NESTED_WARC_RECORD.encode()),
            (None, "n", "revisit", 2, long_html.encode()),
            (2, "b", "response", None, long_html.encode()),
            (2, "z", "revisit", 2, long_html.encode()),
            (2, "b", "response", None, b"other"),
            (-(2**63), "é", "response", None, b" \x00 "),
        ]
    )


def test_archives_are_standard_gzip_and_small_payloads_are_not_deduplicated(
    spark, pages, tmp_path
):
    rows = [
        (page_id, f"u{page_id}", html)
        for page_id, html in enumerate(["tiny", "tiny", "large", "large", "large"])
    ]
    write_pages(
        pages(*rows, rows[0]), archive_dir := str(tmp_path / "out"), min_revisit_bytes=5
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert [
        decompressed.count(text)
        for text in (b"WARC/1.1\r\n", b"tiny", b"large", b"Type: revisit")
    ] == [5, 2, 1, 2]
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "out/part-lost.warc.gz").write_bytes(gzip.compress(decompressed)[:-20])
    assert collect_sorted_rows(
        read_pages(spark, archive_dir), "page_id", "refers_to"
    ) == list(enumerate([None, None, None, 2, 2]))
    with pytest.raises(FileExistsError):
        write_pages(pages(), archive_dir)


def test_empty_input_writes_no_records(spark, pages, tmp_path):
    write_pages(pages(), str(tmp_path / "out"))
    assert collect_sorted_rows(read_pages(spark, str(tmp_path / "out"))) == []


def test_third_party_archives_are_read_in_splits(spark, crawl):
    records_df = read_warc(spark, crawl, splitBytes=5000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows_by_index = {
        int(row.target_uri.rpartition("/")[2]): row for row in records_df.collect()
    }
    assert (
        records_df.count() == 120
        and len({rows_by_index[i].task for i in range(40, 80)}) > 1
    )
    for i in range(120):
        expected_http = (
            ((404 if i % 2 else 200), "text/plain") if i % 3 == 1 else (None, None)
        )
        assert (
            rows_by_index[i].http_status,
            rows_by_index[i].http_content_type,
        ) == expected_http
        assert (rows_by_index[i].record_type, rows_by_index[i].payload) == (
            RECORD_TYPES[i % 3],
            generate_text(i, 40).encode(),
        )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_each_record_is_read_once_for_any_split_size(pack):
    content = b"".join(pack(crawled(i)) for i in range(4))
    for split_bytes in (1, 2, 7, 100, len(pack(crawled(0)))):
        assert read_payloads(content, split_bytes) == [
            generate_text(i, 40).encode() for i in range(4)
        ]


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('response', 'metadata') AND target_uri LIKE 'http://site1%' AND content_length > 158",
        "`WARC-IP-Address` != '192.0.2.1' AND http_status = 200 AND target_uri NOT LIKE '%4'",
        "`WARC-IP-Address` IS NULL AND NOT (http_status <=> 404) AND date >= timestamp'2005-01-02 03:04:05Z'",
    ],
)
def test_predicate_pushdown_matches_spark_filter(spark, crawl, condition):
    columns = [
        "record_type",
        "target_uri",
        "content_length",
        "http_status",
        "date",
        "WARC-IP-Address",
    ]
    pushdown_df = read_warc(spark, crawl, columns, condition)
    assert (
        collect_sorted_rows(pushdown_df)
        == collect_sorted_rows(read_warc(spark, crawl, columns).filter(condition))
        != []
    )
    assert not any(
        name in line
        for line in get_query_plan(pushdown_df).splitlines()
        if " Filter " in line
        for name in columns
    )


def test_predicates_do_not_leak_between_queries(spark, crawl):
    records_df = read_warc(spark, crawl, ["record_type"], "record_type != 'metadata'")
    requests_df, responses_df = (
        records_df.filter(f"record_type = '{record_type}'")
        for record_type in RECORD_TYPES[:2]
    )
    assert requests_df.count() == 40 and records_df.count() == 80
    assert collect_sorted_rows(requests_df.union(responses_df)) == collect_sorted_rows(
        records_df
    )


def test_filtered_or_pruned_payload_is_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, random.Random(1).randbytes(300_000), 6)
    )
    # Corrupt the payload so that any attempt to decompress it fails.
    corrupt_record[100_000:200_000] = bytes(100_000)
    (tmp_path / "one.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"wanted", 6)
    )
    columns = ["record_type", "payload"]
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), columns, "record_type = 'metadata'")
    ) == [("metadata", b"wanted")]
    assert collect_sorted_rows(read_warc(spark, str(tmp_path), ["content_length"])) == [
        (6,),
        (300_000,),
    ]
    with pytest.raises(
        Exception, match="one.warc.gz: the record at byte 0 cannot be inflated"
    ):
        collect_sorted_rows(read_warc(spark, str(tmp_path), columns))


def test_modified_payload_fails_integrity_check(spark, pages, tmp_path):
    write_pages(
        pages((1, "u", "as written")), str(tmp_path / "out"), compression="none"
    )
    (archive_path,) = tmp_path.glob("out/*.warc")
    archive_path.write_bytes(
        archive_path.read_bytes().replace(b"as written", b"as changed")
    )
    with pytest.raises(Exception, match="is damaged"):
        read_pages(spark, str(tmp_path / "out"))


def test_raises_on_truncation_non_warc_input_and_false_record_boundaries():
    nested_record = encode_record(
        {"WARC-Type": "resource"}, NESTED_WARC_RECORD.encode(), None
    )
    assert read_payloads(nested_record) == [NESTED_WARC_RECORD.encode()]
    truncated_cases = [(pack(crawled(0))[:-9], None) for pack in (bytes, gzip.compress)]
    for content, split_bytes in (*truncated_cases, (b"x", 1), (nested_record, 9)):
        with pytest.raises(CorruptArchiveError):
            read_payloads(content, split_bytes)


def test_decodes_chunked_transfer_encoding():
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    warc_headers = {"Content-Type": "application/http"}
    bodies = (b"3\r\nab\n\r\nA;note\r\n0123456789\r\n0\r\n\r\n", b"joined already")
    content = b"".join(
        encode_record(warc_headers, http_headers + body, 1) for body in bodies
    )
    assert read_payloads(content) == [b"ab\n0123456789", b"joined already"]
