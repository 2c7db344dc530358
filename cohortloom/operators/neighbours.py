"""Approximate nearest neighbour search for the controls whose history is most similar to each case's.

Uses an LSH forest (Bawa, Condie and Ganesan, "LSH Forest") to avoid an all-pairs comparison. Each tree
sorts the histories by a few MinHash values, which places similar ones together, and splits them into
equal-sized blocks. The cost is linear in the number of patients, and the fixed block size prevents skew.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs, sum_where
from cohortloom.operators.ranking import with_running_total
from cohortloom.session import parallelism, register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)
logger = logging.getLogger(__name__)

_PAIRS_SCHEMA = "case_id bigint, control_id bigint, similarity double"
_HASHES_PER_TREE = 5
_CASES_PER_BATCH = 256


def find_similar_controls(
    events: DataFrame,
    per_case: int = 5,
    seed: int = 42,
    num_trees: int = 2,
    block_size: int = 8192,
    min_gain: float = 0.01,
) -> DataFrame:
    """Return up to `per_case` controls for each case, ranked by the exact Jaccard `similarity` of their term sets.

    `events` has `subject_id, is_case, term`. Control selection is approximate. The forest starts with
    `num_trees` trees and doubles in size for as long as the total similarity over all cases improves
    by more than the fraction `min_gain`.
    """
    histories = events.groupBy("subject_id", "is_case").agg(
        *aliased_exprs(terms="sort_array(collect_set(xxhash64(term)))")
    )
    histories = materialize(histories, "histories")
    # Identical histories are interchangeable, so keep one case and at most `per_case` controls for each.
    row_number_expr = (
        "row_number() OVER (PARTITION BY is_case, terms ORDER BY subject_id)"
    )
    deduped = (
        histories.selectExpr("*", f"{row_number_expr} AS place")
        .filter(f"place <= {per_case} AND (is_case = 0 OR place = 1)")
        .repartition(parallelism(events.sparkSession), "subject_id")
    )
    deduped = materialize(deduped.drop("place"), "distinct")

    cases = histories.filter("is_case = 1").selectExpr("subject_id AS case_id", "terms")
    case_groups = materialize(
        cases.groupBy("terms").agg(
            *aliased_exprs(case_id="min(case_id)", n_cases="count(*)")
        ),
        "alike",
    )

    top_pairs = None
    tree_ids = range(num_trees)
    previous_score = -math.inf
    while True:
        blocks = _assign_blocks(deduped, tree_ids, block_size, seed)
        pairs = blocks.groupBy("tree", "block").applyInArrow(
            lambda block: _find_top_pairs_in_block(block, per_case), _PAIRS_SCHEMA
        )
        top_pairs = materialize(
            _select_top_pairs(
                pairs if top_pairs is None else pairs.union(top_pairs), per_case
            ),
            "neighbours",
        )
        pairs_by_history = top_pairs.join(case_groups, "case_id")
        score = pairs_by_history.selectExpr(sum_where("similarity * n_cases")).first()[
            0
        ]
        logger.info("with %d trees the similarities sum to %.1f", tree_ids.stop, score)
        if score <= (1 + min_gain) * previous_score:
            return cases.join(
                pairs_by_history.drop("case_id", "n_cases"), "terms"
            ).drop("terms")
        tree_ids = range(tree_ids.stop, 2 * tree_ids.stop)
        previous_score = score


def _assign_blocks(
    histories: DataFrame, tree_ids: range, block_size: int, seed: int
) -> DataFrame:
    minhash_exprs = {
        f"hash_{depth}": f"array_min(transform(terms, term -> xxhash64({seed}, tree, {depth}, term)))"
        for depth in range(_HASHES_PER_TREE)
    }
    exploded = histories.selectExpr(
        "*", f"explode(sequence({tree_ids[0]}, {tree_ids[-1]})) AS tree"
    )
    hashed = exploded.select("*", *aliased_exprs(**minhash_exprs))
    ranked = with_running_total(
        hashed,
        ["tree"],
        f"{', '.join(minhash_exprs)}, subject_id",
        "struct(hash_0, hash_1, hash_2)",
    )
    blocks = ranked.selectExpr(
        *histories.columns, "tree", f"running DIV {block_size} AS block"
    )
    return blocks.repartition(parallelism(histories.sparkSession), "tree", "block")


def _select_top_pairs(pairs: DataFrame, per_case: int) -> DataFrame:
    rank_expr = (
        "dense_rank() OVER (PARTITION BY case_id ORDER BY similarity DESC, control_id)"
    )
    return (
        pairs.selectExpr("*", f"{rank_expr} AS rank")
        .filter(f"rank <= {per_case}")
        .drop("rank")
        .distinct()
    )


def _find_top_pairs_in_block(block: pa.Table, per_case: int) -> pa.Table:
    block = block.sort_by("subject_id")
    return _find_most_similar(
        block.filter(pc.field("is_case") == 1),
        block.filter(pc.field("is_case") == 0),
        per_case,
    )


def _find_most_similar(cases: pa.Table, controls: pa.Table, per_case: int) -> pa.Table:
    """Return each case's top pairs with positive similarity, counting shared terms by multiplying indicator matrices."""
    schema = pa.schema(
        [
            ("case_id", pa.int64()),
            ("control_id", pa.int64()),
            ("similarity", pa.float64()),
        ]
    )
    if not len(cases) or not len(controls):
        return schema.empty_table()
    vocabulary = pc.unique(pc.list_flatten(cases["terms"]))
    control_matrix = _build_indicator_matrix(controls, vocabulary).T
    control_sizes = pc.list_value_length(controls["terms"]).to_numpy()
    top_k = min(per_case, len(controls))
    results = []
    for start in range(0, len(cases), _CASES_PER_BATCH):
        batch = cases.slice(start, _CASES_PER_BATCH)
        case_matrix = _build_indicator_matrix(batch, vocabulary)
        intersection = (case_matrix @ control_matrix).astype(np.float64)
        similarity = intersection / (
            case_matrix.sum(axis=1, keepdims=True) + control_sizes - intersection
        )
        control_indices = np.argpartition(-similarity, top_k - 1, axis=1)[
            :, :top_k
        ].ravel()
        case_indices = np.repeat(np.arange(len(batch)), top_k)
        arrays = [
            batch["subject_id"].take(case_indices),
            controls["subject_id"].take(control_indices),
            similarity[case_indices, control_indices],
        ]
        results.append(pa.table(arrays, schema=schema))
    return pa.concat_tables(results).filter(pc.field("similarity") > 0)


def _build_indicator_matrix(histories: pa.Table, vocabulary: pa.Array) -> np.ndarray:
    terms = histories["terms"].combine_chunks()
    term_indices = (
        pc.index_in(terms.flatten(), vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    matrix = np.zeros((len(terms), len(vocabulary) + 1), dtype=np.float32)
    matrix[pc.list_parent_indices(terms).to_numpy(), term_indices] = 1
    return matrix[:, :-1]
