"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortloom.functions.sql import aliased_exprs
from cohortloom.llm.batches import HASH_SEED, apply_text_udf
from cohortloom.llm.gray_index import find_near_duplicate_edges
from cohortloom.llm.rows import DOCUMENT_KEY, filter_by_key, unique_column_name
from cohortloom.operators.components import connected_components
from cohortloom.operators.joins import join_lookup
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, duplicates included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` (16 hex digits) and `component_id` of each row.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`, and
    `component_id` is the smallest id in the document's connected component. Text is never truncated.
    Null and empty texts have fingerprint 0 and are linked like any other, as are rows with duplicate or
    null ids. A group whose ids are all null has a null `component_id`. Extra columns are ignored,
    and empty input produces an empty result.
    """
    return _with_group_representatives(
        documents, shingle_words, max_distance
    ).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(leader, key).doc_id AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row from each group of `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash; among rows with the
    same id and text, an arbitrary one is kept.
    """
    grouped = _with_group_representatives(
        documents, shingle_words, max_distance
    ).filter("leader IS NOT NULL")
    key_counts = grouped.groupBy("key", *aliased_exprs(leads="key = leader")).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"), "surplus")
    deduplicated = filter_by_key(documents, duplicate_keys, "left_anti")
    duplicated_representatives = duplicate_keys.filter("leads")
    if duplicated_representatives.isEmpty():
        return deduplicated
    key_column = unique_column_name(documents, "key")
    exact_duplicates = filter_by_key(
        documents, duplicated_representatives, "left_semi"
    ).withColumn(key_column, F.expr(DOCUMENT_KEY))
    return deduplicated.union(
        exact_duplicates.dropDuplicates([key_column]).drop(key_column)
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and group representative key (`leader`), which is null for singletons.

    Fingerprints are deduplicated before the search, so any number of exact copies is searched only once.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    fingerprinted = documents.select(
        *aliased_exprs(key=DOCUMENT_KEY),
        apply_text_udf(compute_fingerprints, "long").alias("fingerprint"),
    )
    doc_fingerprints = materialize(fingerprinted, "fingerprints")
    aggregations = aliased_exprs(
        first="min(struct(key.doc_id IS NULL AS unnamed, key))", copies="count(*)"
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(*aggregations), "distinct"
    )

    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = components.union(
        components.selectExpr("root AS fingerprint", "root").distinct()
    )
    duplicates = distinct_fingerprints.join(members, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = materialize(
        duplicates.selectExpr(
            "fingerprint", "first", "coalesce(root, fingerprint) AS root"
        ),
        "shared",
    )
    representatives = duplicates.groupBy("root").agg(
        *aliased_exprs(leader="min(first).key")
    )
    return join_lookup(
        doc_fingerprints,
        join_lookup(duplicates, representatives, "root").select(
            "fingerprint", "leader"
        ),
        "fingerprint",
        "left",
    )
