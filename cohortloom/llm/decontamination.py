"""Benchmark contamination detection using a size-partitioned MinHash containment search in Spark SQL.

A document contains an item if it includes a given fraction of the item's distinct word shingles.
Fixed-length MinHash signatures estimate containment poorly when the item is short and the document is
long, so signature length depends on size:

- Items are partitioned by shingle count into power-of-two size classes. Each class sets the signature
  length k, and an item's signature is its k smallest shingle hashes.
- A document's signature for a size class is all of its hashes up to the class's ceiling, the largest hash
  in any item signature of that class. It therefore grows with the document and is short for long items.
  Size classes whose items are too large for the document to contain are skipped.

k exceeds the number of shingles of the class's largest item that a containing document may be missing. Such
a document must therefore share a known number of the item's k hashes, so there are no false negatives.
Candidate pairs are then verified against the actual shingles.

An item with fewer words than the shingle width becomes a single, shorter shingle, and documents are also shingled
at every such width in the benchmark. If the signatures are too large to broadcast, document hashes are prefiltered
with a Bloom filter before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.functions.sql import any_of, aliased_exprs
from cohortloom.llm.batches import SANITIZED_TEXT
from cohortloom.llm.rows import DOCUMENT_KEY, filter_by_key
from cohortloom.operators.joins import (
    join_lookup,
    is_broadcastable,
    prefilter_by_subjects,
)
from cohortloom.sources.scratch import materialize

# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}\x{20000}-\x{3ffff}"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_WORDS_EXPR = f"regexp_extract_all(lower({SANITIZED_TEXT}), r'[a-z[{_WORD_CHAR_PATTERN}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|{_WORD_CHAR_PATTERN}', 0)"
# A candidate must share at least this many hashes with an item's signature, unless the item has fewer.
_MIN_SHARED_HASHES = 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return (`doc_id`, `item_id`) pairs whose `containment` (`shared / item_shingles`) is at least `min_containment`.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. Texts are
    never truncated. An item shorter than one shingle matches wherever its full word sequence occurs. Null texts and
    texts without words match nothing. Duplicate rows in either table count once; rows with a null ID, or with the
    same ID but different texts, are searched separately. Extra columns are ignored. The result is empty if either
    table is empty.
    """
    matches = _find_matches(documents, benchmark, shingle_words, min_containment)
    return matches.selectExpr(
        "key.doc_id", "item.item_id", "shared", "item_shingles", "containment"
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id` with a `contaminated` flag based on `find_contamination`.

    Also includes the number of matched items (`n_items`) and their maximum `containment`, or 0 if none match.
    """
    matches = _find_matches(documents, benchmark, shingle_words, min_containment)
    match_stats = matches.groupBy("key").agg(
        *aliased_exprs(n_items="count(*)", containment="max(containment)")
    )
    return join_lookup(
        documents.select(*aliased_exprs(key=DOCUMENT_KEY)), match_stats, "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop the rows that `find_contamination` matches to a benchmark item, preserving all columns."""
    return filter_by_key(
        documents,
        _find_matches(documents, benchmark, shingle_words, min_containment),
        "left_anti",
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    # Use a decimal literal to avoid floating-point error: 0.8 * 15 is exactly 12.
    threshold = f"{min_containment:.12f}BD"
    items = benchmark.selectExpr(
        "struct(item_id, xxhash64(text) AS digest) AS item", "text"
    )
    item_shingles = materialize(_rank_shingles(items, shingle_words), "items")
    texts = documents.select("doc_id", "text")
    widths = [
        width
        for (width,) in item_shingles.selectExpr("size(split(shingle, ' '))")
        .distinct()
        .collect()
    ] or [1]

    candidates = _find_candidate_pairs(
        texts,
        materialize(_build_signatures(item_shingles, threshold), "signatures"),
        widths,
        threshold,
    )
    candidates = materialize(candidates, "candidates")
    candidate_docs = filter_by_key(texts, candidates, "left_semi").selectExpr(
        f"{DOCUMENT_KEY} AS key", "text"
    )
    shingle_lookup = item_shingles.select("shingle", "item", "item_shingles")
    matched_shingles = join_lookup(
        _explode_shingles(candidate_docs, "key", widths).drop("hash"),
        shingle_lookup,
        "shingle",
    )
    return (
        matched_shingles.join(candidates, ["key", "item"], "left_semi")
        .groupBy("key", "item", "item_shingles")
        .agg(*aliased_exprs(shared="count(DISTINCT shingle)"))
        .filter(f"shared >= {threshold} * item_shingles")
        .selectExpr("*", "shared / item_shingles AS containment")
    )


def _explode_shingles(
    texts: DataFrame, key_col: str, widths: Sequence[int]
) -> DataFrame:
    """Explode texts into one row per `shingle` and width, with its `hash` and the text's shingle count (`size`).

    Duplicate shingles are kept. Shingles that extend past the end of the text are truncated.
    """
    word_exprs = ", ".join(
        f"get(words, if({offset} < width, place + {offset}, NULL))"
        for offset in range(max(widths))
    )
    width_expr = (
        f"explode(array({', '.join(map(str, widths))}))"
        if len(widths) > 1
        else widths[0]
    )
    return (
        texts.selectExpr(key_col, f"explode(array({_WORDS_EXPR})) AS words")
        .selectExpr(
            "*",
            f"greatest(size(words) - {min(widths) - 1}, least(size(words), 1)) AS size",
        )
        .selectExpr("*", "explode(if(size > 0, sequence(0, size - 1), NULL)) AS place")
        .selectExpr("*", f"{width_expr} AS width")
        .selectExpr(
            key_col,
            "size",
            f"xxhash64({word_exprs}) AS hash",
            f"concat_ws(' ', {word_exprs}) AS shingle",
        )
    )


def _rank_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    distinct_shingles = (
        _explode_shingles(items, "item", [shingle_words]).drop("size").distinct()
    )
    return distinct_shingles.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY item ORDER BY hash, shingle) AS slot",
        "count(*) OVER (PARTITION BY item) AS item_shingles",
    )


def _build_signatures(item_shingles: DataFrame, threshold: str) -> DataFrame:
    """Return each item's bottom-k hashes, its `size_class`, and how many hashes a candidate must match (`needed`)."""
    return (
        item_shingles.selectExpr(
            "*", "shiftleft(1L, int(ceil(log2(item_shingles)))) AS size_class"
        )
        .selectExpr(
            "*",
            f"size_class - ceil({threshold} * size_class) + {_MIN_SHARED_HASHES} AS length",
        )
        .filter("slot <= length")
        .selectExpr(
            "*", f"item_shingles - ceil({threshold} * item_shingles) AS may_lack"
        )
        .selectExpr(
            "* EXCEPT (shingle, length, may_lack)",
            "int(least(length, item_shingles) - may_lack) AS needed",
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, widths: Sequence[int], threshold: str
) -> DataFrame:
    """Return the (document `key`, `item`) pairs whose signatures share the required number of hashes."""
    bound_exprs = aliased_exprs(
        ceiling="max(hash)",
        least_size=f"bigint(ceil({threshold} * min(item_shingles)))",
    )
    class_predicates = {
        size_class: f"(hash <= {max_hash}L AND size >= {min_size})"
        for size_class, max_hash, min_size in signatures.groupBy("size_class")
        .agg(*bound_exprs)
        .collect()
    }
    hashes = _explode_shingles(
        texts.selectExpr(f"{DOCUMENT_KEY} AS key", "text"), "key", widths
    )
    # The explode blocks predicate pushdown, so the hash is computed once rather than once per predicate.
    hashes = hashes.selectExpr("key", "size", "explode(array(hash)) AS hash").filter(
        any_of(class_predicates.values())
    )
    lookup = signatures.drop("item_shingles")
    return (
        join_lookup(
            (
                hashes
                if is_broadcastable(lookup)
                else prefilter_by_subjects(hashes, lookup, key="hash")
            ),
            lookup,
            "hash",
        )
        .filter(
            any_of(
                f"(size_class = {size_class} AND {predicate})"
                for size_class, predicate in class_predicates.items()
            )
        )
        .groupBy("key", "item", "needed")
        .agg(*aliased_exprs(found="count(DISTINCT slot)"))
        .filter("found >= needed")
        .select("key", "item")
    )
