"""Read and write web pages as WARC archives, deduplicating identical payloads with revisit records."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.sql import aliased_exprs
from cohortloom.llm.warc_source import COLUMNS, WarcSource
from cohortloom.operators.joins import join_lookup
from cohortloom.session import apply_defaults, parallelism
from cohortloom.sources.filesystem import FileSystem
from cohortloom.sources.scratch import materialize

PAGE_ID_HEADER = "X-Page-ID"

_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
# The WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: str = "true",
    **options: object,
) -> DataFrame:
    """Read the records of a WARC file or folder that match the predicate `where` on the selected `columns`.

    A column is one of `warc_source.COLUMNS` or any header name. Simple predicates in `where` are pushed down to the
    headers, so the payloads of non-matching records are not decoded; filters added later are evaluated by Spark.
    A missing header or an invalid date is null, an empty file has no records, and a corrupt file fails the job.
    """
    pushdown = register_warc_source(spark).conf.get(_PUSHDOWN_SETTING)
    reader = spark.read.format("warc").options(
        **{"minPartitions": parallelism(spark), "pushdown": pushdown, **options}
    )
    schema = ", ".join(f"`{name}` {COLUMNS.get(name, 'string')}" for name in columns)
    records_df = reader.schema(schema).load(FileSystem(spark, path).qualified(path))
    # A non-deterministic filter blocks further pushdown, so every query on this load pushes the same predicates.
    return records_df.filter(where).filter(F.spark_partition_id() >= 0)


def write_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, **options: object
) -> None:
    """Write `page_id`, `url` and `html` to a new folder, one WARC record per page, with the UTF-8 html as its payload.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id (nulls last, ties
    broken by url) is written as a response and the rest as revisits. Duplicates are detected by SHA-256, with each task
    shuffling one row per digest. Duplicate payloads are not shuffled as long as their digests are few enough to broadcast.

    A null html is stored as empty, and html is never truncated. Control characters in a url are percent-encoded, and a
    null url is omitted. Exact duplicate rows are written once, while rows that only share an id, or have a null id, are
    separate pages. Extra columns are ignored, and an empty input produces a folder without archives.
    """
    fs = FileSystem(register_warc_source(pages.sparkSession), folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    payloads_df = pages.selectExpr(
        "struct(page_id IS NULL AS lacks_id, cast(page_id AS bigint) AS id, cast(url AS string) AS url) AS page",
        "cast(coalesce(cast(html AS string), '') AS binary) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    # Payloads below `min_revisit_bytes` are also keyed by page, so they only group with exact duplicate rows.
    keyed_df = payloads_df.selectExpr(
        "*",
        f"struct(content, if(length(payload) < {min_revisit_bytes:d}, page, NULL)) AS key",
    )
    groups_df = keyed_df.groupBy("key").agg(
        *aliased_exprs(original="min(page)", n_rows="count(*)")
    )
    duplicate_keys_df = materialize(
        groups_df.filter("n_rows > 1").drop("n_rows"), "repeated"
    )

    def select_record_fields(df: DataFrame) -> DataFrame:
        digest_expr = f"{base32_sha1('payload')} AS digest"
        return df.selectExpr(
            "page",
            "original",
            "content",
            digest_expr,
            "if(page = original, payload, NULL) AS payload",
        )

    unique_df = select_record_fields(
        join_lookup(keyed_df, duplicate_keys_df, "key", "left_anti").selectExpr(
            "*", "page AS original"
        )
    )
    records_df = unique_df.union(
        select_record_fields(join_lookup(keyed_df, duplicate_keys_df, "key")).distinct()
    ).select(
        *aliased_exprs(
            record_type="if(page = original, 'response', 'revisit')",
            record_id=_build_record_id("page"),
            date="current_timestamp()",
            target_uri="page.url",
            payload_digest="'sha1:' || digest",
            profile=f"if(page = original, NULL, '{_REVISIT_PROFILE}')",
            refers_to=f"if(page = original, NULL, {_build_record_id('original')})",
            refers_to_uri="if(page = original, NULL, original.url)",
            **{PAGE_ID_HEADER: "page.id"},
            http_status="200",
            http_content_type="'text/html; charset=utf-8'",
            payload="payload",
        )
    )
    records_df.write.format("warc").options(**options).mode("append").save(
        fs.qualified(folder)
    )


def read_pages(spark: SparkSession, folder: str, **payload_exprs: str) -> DataFrame:
    """Read each archived page's `page_id`, `url`, `record_type`, `refers_to` (the original page's id) and full `payload`.

    If given, `payload_exprs` are named SQL expressions over `payload` that replace that column. They are evaluated
    once per response during the scan, and only the headers of revisits are read. A response whose payload does not
    match its declared SHA-1 fails the job. A revisit whose response is not in the folder gets nulls.
    """
    payload_exprs = payload_exprs or {"payload": "payload"}
    common_columns = ["record_type", PAGE_ID_HEADER, "target_uri"]
    page_columns = aliased_exprs(
        page_id=f"bigint(`{PAGE_ID_HEADER}`)", url="target_uri"
    )
    responses_df = read_warc(
        spark,
        folder,
        [*common_columns, "record_id", "payload_digest", "payload"],
        "record_type = 'response'",
    )
    is_corrupt = f"regexp_substr(payload_digest, '(?<=^sha1:)[A-Z2-7]{{32}}$') != {base32_sha1('payload')}"
    validated_df = responses_df.filter(
        f"if({is_corrupt}, raise_error('the payload of ' || record_id || ' is damaged'), true)"
    )
    response_pages_df = materialize(
        validated_df.select(
            *page_columns, "record_type", "record_id", *aliased_exprs(**payload_exprs)
        ),
        "responses",
    )

    revisits_df = read_warc(
        spark, folder, [*common_columns, "refers_to"], "record_type = 'revisit'"
    )
    revisits_df = materialize(
        revisits_df.select(
            *page_columns, "record_type", F.col("refers_to").alias("record_id")
        ),
        "revisits",
    )
    referenced_df = join_lookup(
        response_pages_df,
        revisits_df.select("record_id").distinct(),
        "record_id",
        "left_semi",
    )
    originals_df = referenced_df.select(
        "record_id", *aliased_exprs(refers_to="page_id"), *payload_exprs
    )
    all_pages_df = response_pages_df.unionByName(
        join_lookup(revisits_df, originals_df, "record_id", "left"),
        allowMissingColumns=True,
    )
    return all_pages_df.select(
        "page_id", "url", "record_type", "refers_to", *payload_exprs
    )


def register_warc_source(spark: SparkSession) -> SparkSession:
    """Register the `warc` data source for reads and writes from the current thread, and return the session."""
    apply_defaults(spark, {_PUSHDOWN_SETTING: "true"})
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(WarcSource.name())
    ):
        spark.dataSource.register(WarcSource)
    return spark


def base32_sha1(column: str) -> str:
    """Build a SQL expression for the SHA-1 of a binary column in Base32 (A-Z, 2-7), as used in WARC digests."""
    chunk_exprs = (
        f"lpad(conv(substr(hex, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    base32_alphabet = string.ascii_uppercase + "234567"
    base32_expr = f"translate(concat({', '.join(chunk_exprs)}), '{conv_alphabet}', '{base32_alphabet}')"
    return f"transform(array(sha1({column})), hex -> {base32_expr})[0]"


def _build_record_id(page_column: str) -> str:
    """Build a SQL expression for a name-based UUID, so revisits can derive their response's id and retries reproduce it."""
    hash_expr = f"md5(to_json(struct({page_column}.id, {page_column}.url, content)))"
    return f"regexp_replace({hash_expr}, '^(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.*)$', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
