"""Hamming-distance search over 64-bit fingerprints using a Gray-order hierarchical index (Tang et al., 2015).

Fingerprints adjacent in Gray order differ in few bits, so a contiguous run shares most of its leading
bits. Each node stores the bits common to all fingerprints in its subtree as a `mask` and a `pattern`.
The search traverses pairs of nodes top-down. At each level it counts the differences in the bits newly
covered by both masks, and prunes the pair and its subtrees once the total exceeds the maximum distance.

Fingerprints within distance d match exactly on at least one of any d + 1 disjoint bit blocks. One index is
built per block, with fingerprints rotated so that block comes first, and any difference in that block
prunes the pair. This prunes near the root without losing any edges.

The upper levels are DataFrames that Spark traverses with joins. Their leaves are fixed-size pages of
fingerprints, whose lower levels are built within a task. A task therefore never compares more than two
pages at a time, no matter how many fingerprints are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_PAGE_FAN_OUT = 4


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 1024, fan_out: int = 32
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that connect near duplicates.

    The edges have the same connected components as the graph of all pairs within `max_distance`. Each task
    reduces the pairs it finds to one edge per fingerprint.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63")
    block_bits = 64 // (max_distance + 1)
    pages, max_page_id = _build_pages(fingerprints, max_distance, block_bits, page_size)
    pairs = _find_candidate_page_pairs(
        pages, max_page_id, fan_out, max_distance, block_bits
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *page_keys in zip(
                batch["rotation"].to_pylist(), batch["left_keys"], batch["right_keys"]
            ):
                left, right = (
                    keys.values.to_numpy().view(np.uint64) for keys in page_keys
                )
                edges = _build_spanning_edges(
                    find_close_pairs(left, right, max_distance, block_bits)
                )
                yield pa.record_batch(
                    list(
                        (edges >> rotation | edges << (-rotation % 64)).view(np.int64)
                    ),
                    ["a", "b"],
                )

    pairs_with_keys = _join_node_column(pairs, pages, "keys").select(
        "rotation", "left_keys", "right_keys"
    )
    return pairs_with_keys.mapInArrow(generate_edges, "a long, b long")


def _build_pages(
    fingerprints: DataFrame, max_distance: int, block_bits: int, page_size: int
) -> tuple[DataFrame, int]:
    """Sort rotated fingerprints in Gray order and group them into pages of `keys`.

    Return the pages, with `node` IDs assigned in that order, and an inclusive upper bound on the IDs.
    """
    rotation_expr = (
        f"explode(sequence(0, {max_distance * block_bits}, {block_bits})) AS rotation"
    )
    key_expr = "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    entries = fingerprints.selectExpr("fingerprint", rotation_expr)
    entries = entries.selectExpr(
        "rotation", f"{key_expr} AS key", f"{key_expr} AS rank"
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.selectExpr(
            "rotation", "key", f"rank ^ shiftrightunsigned(rank, {shift}) AS rank"
        )
    # Flip the sign bit so Spark's signed sort order matches the unsigned rank.
    entries = entries.selectExpr("rotation", "key", "rank ^ shiftleft(1L, 63) AS rank")

    sorted_entries = entries.repartitionByRange(
        "rotation", "rank"
    ).sortWithinPartitions("rotation", "rank")
    page_expr = (
        f"(monotonically_increasing_id() & {(1 << 33) - 1}) DIV {page_size} AS page"
    )
    grouped = sorted_entries.selectExpr(
        "*", "spark_partition_id() AS part", page_expr
    ).groupBy("rotation", "part", "page")
    common_bit_exprs = aliased_exprs(
        mask="~(bit_and(key) ^ bit_or(key))", pattern="bit_and(key)"
    )
    pages = materialize(
        grouped.agg(
            *common_bit_exprs,
            *aliased_exprs(keys="sort_array(collect_list(struct(rank, key))).key"),
        ),
        "pages",
    )
    n_partitions, stride = pages.selectExpr(
        "coalesce(max(part), 0) + 1", "coalesce(max(page), 0) + 1"
    ).first()
    return (
        pages.selectExpr("* EXCEPT (part, page)", f"part * {stride}L + page AS node"),
        n_partitions * stride - 1,
    )


def _find_candidate_page_pairs(
    pages: DataFrame, max_node_id: int, fan_out: int, max_distance: int, block_bits: int
) -> DataFrame:
    """Return the page pairs (`left` <= `right`) that cannot be pruned based on their common bits."""
    levels, nodes = [], pages
    while max_node_id:
        nodes = nodes.groupBy(
            "rotation", *aliased_exprs(parent=f"node DIV {fan_out}")
        ).agg(
            *aliased_exprs(
                shared="bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))",
                common="bit_and(pattern)",
                children="collect_list(struct(node, mask, pattern))",
            )
        )
        nodes = nodes.withColumnsRenamed(
            {"parent": "node", "shared": "mask", "common": "pattern"}
        )
        levels.append(nodes)
        max_node_id //= fan_out

    pairs = nodes.selectExpr(
        "rotation", "node AS left", "node AS right", "0L AS compared", "0 AS distance"
    )
    for level in reversed(levels):
        pairs = (
            _join_node_column(pairs, level, "children")
            .selectExpr("*", "explode(left_children) AS a")
            .selectExpr("*", "explode(right_children) AS b")
            .selectExpr(
                "*",
                "(a.pattern ^ b.pattern) & a.mask & b.mask & ~compared AS differing",
            )
            .filter(
                f"a.node <= b.node AND shiftrightunsigned(differing, {64 - block_bits}) = 0"
            )
            .selectExpr(
                "rotation",
                "a.node AS left",
                "b.node AS right",
                "a.mask & b.mask AS compared",
                "distance + bit_count(differing) AS distance",
            )
            .filter(f"distance <= {max_distance}")
        )
    return pairs


def _join_node_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join `column` from both nodes of each pair as `left_<column>` and `right_<column>`."""
    for side in ("left", "right"):
        renamed = nodes.selectExpr(
            "rotation", f"node AS {side}", f"{column} AS {side}_{column}"
        )
        pairs = pairs.join(renamed, ["rotation", side])
    return pairs


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, block_bits: int
) -> np.ndarray:
    """Return a (2, n) array of key pairs from two pages that are within `max_distance` and share their leading block."""
    trees = [[(np.full(len(keys), ~np.uint64(0)), keys)] for keys in (left, right)]
    while any(len(levels[-1][0]) > _PAGE_FAN_OUT for levels in trees):
        for levels in trees:
            levels.append(_build_parent_nodes(*levels[-1]))

    left_offsets, right_offsets = np.divmod(np.arange(_PAGE_FAN_OUT**2), _PAGE_FAN_OUT)
    a = b = distance = np.zeros(1, np.int64)
    compared_mask = np.zeros(1, np.uint64)
    for (left_masks, left_patterns), (right_masks, right_patterns) in zip(
        *map(reversed, trees)
    ):
        a = a[:, None] * _PAGE_FAN_OUT + left_offsets
        b = b[:, None] * _PAGE_FAN_OUT + right_offsets
        shared_mask = left_masks.take(a, mode="clip") & right_masks.take(b, mode="clip")
        diff_bits = left_patterns.take(a, mode="clip") ^ right_patterns.take(
            b, mode="clip"
        )
        diff_bits &= shared_mask & ~compared_mask[:, None]
        distance = distance[:, None] + np.bitwise_count(diff_bits)
        in_bounds = (a < len(left_masks)) & (b < len(right_masks))
        is_close = (
            in_bounds
            & (distance <= max_distance)
            & (diff_bits >> (64 - block_bits) == 0)
        )
        a = a[is_close]
        b = b[is_close]
        distance = distance[is_close]
        compared_mask = shared_mask[is_close]
    return np.stack([left[a], right[b]])


def _build_parent_nodes(
    masks: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    group_starts = np.arange(0, len(masks), _PAGE_FAN_OUT)
    and_bits = np.bitwise_and.reduceat(patterns, group_starts)
    or_bits = np.bitwise_or.reduceat(patterns, group_starts)
    return (
        np.bitwise_and.reduceat(masks, group_starts) & ~(and_bits ^ or_bits),
        and_bits,
    )


def _build_spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each key to the smallest key in its connected component, omitting self-loops."""
    keys, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(keys))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return np.stack([keys, keys[roots]]).compress(keys != keys[roots], axis=1)
