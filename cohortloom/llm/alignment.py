"""Align two tokenizers on a corpus, as required to distil a model into one with a different vocabulary.

Both tokenizations, A and B, cover the same bytes. A group ends at each token boundary they share; within a group,
an A token and a B token with overlapping byte ranges form a link. `cohortloom.llm.spill_counting` counts the links
per id pair across the corpus and finds the most frequently linked A id for each B id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    select_id_and_text,
    slice_batches,
)
from cohortloom.llm.spill_counting import (
    OWNER_BITS,
    RUNS_SCHEMA,
    SpillPlan,
    compute_owner_contributions,
    count_pairs,
    explode_pair_counts,
)
from cohortloom.llm.tokenizer_pair import TokenizerPair, Tokens
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.schemas import column_types
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENTS_SCHEMA = "owner long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_SLICE_BYTES = 1 << 20
_BLOCKS_PER_TASK = 1 << 20


class Alignment(NamedTuple):
    """Result of `align_tokenizers`: one row per document in `documents`, one per linked (`a_id`, `b_id`) in `pairs`."""

    documents: DataFrame
    pairs: DataFrame


class TokenLinks(NamedTuple):
    """Token links for a batch of texts, in byte order. Each link references its two tokens by index."""

    in_a: np.ndarray
    in_b: np.ndarray
    ends_group: np.ndarray
    bounds: np.ndarray


def align_tokenizers(
    documents_df: DataFrame, tokenizers: TokenizerPair, plan: SpillPlan = SpillPlan()
) -> Alignment:
    """Link the tokens of each document, and count the links per id pair across all documents.

    Each document row contains `doc_id`, the token, group and link counts, `n_best` (the number of links with the
    highest count for their B id, ties included), `count_sum` (the sum of its links' counts) and the SHA-256 of its
    `compute_token_groups` output.
    Each pair row contains `count` and `is_best`, which is true if no other A id is linked to the B id more often.

    Texts are encoded once and never truncated. A text that is null, empty or does not round-trip through both
    tokenizers gets zero counts and an empty digest. Every row is counted and returned, including duplicates and
    rows with a null or duplicate id. Extra columns are ignored, and empty input produces empty results.
    """
    schema = StructType.fromDDL(f"{_DOCUMENTS_SCHEMA}, {RUNS_SCHEMA}")
    align_partition = partial(
        _align_and_spill, tokenizers, plan, to_arrow_schema(schema)
    )
    spilled_df = materialize(
        select_id_and_text(documents_df).mapInArrow(align_partition, schema), "runs"
    )
    runs_df = spilled_df.where("block IS NOT NULL").select(*column_types(RUNS_SCHEMA))
    pair_counts_df = count_pairs(runs_df, plan)
    document_stats_df = spilled_df.where("block IS NULL").join(
        compute_owner_contributions(runs_df, pair_counts_df, plan), "owner", "left"
    )
    sum_exprs = (f"coalesce({name}, 0) AS {name}" for name in ("n_best", "count_sum"))
    return Alignment(
        document_stats_df.selectExpr(
            "doc_id", *_COUNT_COLUMNS, *sum_exprs, "groups_sha256"
        ),
        explode_pair_counts(pair_counts_df, plan).selectExpr(
            "minor AS a_id", "major AS b_id", "count", "is_best"
        ),
    )


def compute_token_groups(
    documents_df: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Return each row's `doc_id` and token id `groups`, e.g. `a1,a2|b1;a3|b2,b3`. See `align_tokenizers` for edge cases."""

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens_a, tokens_b = tokenizers.encode(batch["text"])
            groups = _format_groups(
                tokens_a,
                tokens_b,
                _link_tokens(tokens_a, tokens_b),
                tokenizers.numerals(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "groups": groups.cast(pa.string())}
            )

    return select_id_and_text(documents_df).mapInArrow(
        format_batches, "doc_id long, groups string"
    )


def _link_tokens(tokens_a: Tokens, tokens_b: Tokens) -> TokenLinks:
    """Link overlapping tokens. Each span between consecutive A or B boundaries overlaps exactly one token of each."""
    offset_flags = np.zeros(tokens_a.ends.max(initial=0) + 1, np.uint8)
    offset_flags[tokens_a.ends] = 1
    offset_flags[tokens_b.ends] |= 2
    boundary_flags = offset_flags[np.flatnonzero(offset_flags != 0)]
    a_indices, b_indices = (
        np.cumsum(is_end, dtype=np.intp) - is_end
        for is_end in (boundary_flags & 1, boundary_flags >> 1)
    )
    return TokenLinks(
        a_indices,
        b_indices,
        boundary_flags == 3,
        np.searchsorted(a_indices, tokens_a.bounds),
    )


def _format_groups(
    tokens_a: Tokens, tokens_b: Tokens, links: TokenLinks, id_strings: pa.Array
) -> pa.Array:
    group_end_indices = np.flatnonzero(links.ends_group)
    token_counts = np.diff(
        np.column_stack([links.in_a[group_end_indices], links.in_b[group_end_indices]]),
        axis=0,
        prepend=-1,
    ).ravel()
    is_b_token = np.repeat(np.tile([False, True], len(group_end_indices)), token_counts)
    ids = np.empty(len(is_b_token), np.int32)
    ids[np.flatnonzero(~is_b_token)], ids[np.flatnonzero(is_b_token)] = (
        tokens_a.ids,
        tokens_b.ids,
    )
    buffer, id_offsets = flatten_bytes(id_strings.take(ids))
    buffer = buffer.copy()
    separator_offsets = id_offsets[np.cumsum(token_counts)] - 1
    buffer[separator_offsets[::2]], buffer[separator_offsets[1::2]] = ord("|"), ord(";")
    # Drop the trailing separator after each document's last group.
    doc_offsets = id_offsets[tokens_a.bounds + tokens_b.bounds]
    ends_nonempty_doc = np.diff(doc_offsets, prepend=0) > 0
    return to_binary_array(
        np.delete(buffer, doc_offsets[ends_nonempty_doc] - 1),
        doc_offsets - np.cumsum(ends_nonempty_doc),
    )


def _align_and_spill(
    tokenizers: TokenizerPair,
    plan: SpillPlan,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and, after each block of documents, one row per spill run of that block."""
    block_ids = count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)
    block_id = next(block_ids)
    records = []
    n_owners = 0
    for batch in _limit_batch_size(batches):
        if (
            sum(map(len, records)) >= plan.block_records
            or n_owners + len(batch) > 1 << OWNER_BITS
        ):
            yield pa.RecordBatch.from_pylist(
                plan.runs(block_id, np.concatenate(records)), schema
            )
            block_id = next(block_ids)
            records = []
            n_owners = 0
        tokens_a, tokens_b = tokenizers.encode(batch["text"])
        links = _link_tokens(tokens_a, tokens_b)
        owner_ids = np.arange(n_owners, n_owners + len(batch))
        records.append(
            plan.records(
                tokens_b.ids[links.in_b],
                tokens_a.ids[links.in_a],
                np.repeat(owner_ids, np.diff(links.bounds)),
            )
        )
        n_owners += len(batch)

        buffer, doc_offsets = flatten_bytes(
            _format_groups(tokens_a, tokens_b, links, tokenizers.numerals())
        )
        group_bounds = np.searchsorted(np.flatnonzero(links.ends_group), links.bounds)
        columns = {
            "owner": owner_ids + (block_id << OWNER_BITS),
            "doc_id": batch["doc_id"],
            **dict(
                zip(
                    _COUNT_COLUMNS,
                    map(
                        np.diff,
                        (tokens_a.bounds, tokens_b.bounds, group_bounds, links.bounds),
                    ),
                )
            ),
            "groups_sha256": [
                _hash_groups(buffer[start:end]) for start, end in pairwise(doc_offsets)
            ],
        }
        yield pa.record_batch(
            [
                columns.get(field.name, pa.nulls(len(batch), field.type))
                for field in schema
            ],
            schema,
        )
    if records:
        yield pa.RecordBatch.from_pylist(
            plan.runs(block_id, np.concatenate(records)), schema
        )


def _limit_batch_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        for start in range(0, len(batch), 1 << OWNER_BITS):
            yield batch.slice(start, 1 << OWNER_BITS)


def _hash_groups(groups: np.ndarray) -> str:
    return hashlib.sha256(groups).hexdigest() if len(groups) else ""
