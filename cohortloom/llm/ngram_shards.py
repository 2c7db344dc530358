"""Executor-side logic for the Katz backoff model: word encoding, per-shard n-gram counting and token scoring.

An n-gram is a column of word codes: the predicted word first, then its history, most recent word first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortloom.llm.batches import hash_columns, slice_batches, build_ngrams
from cohortloom.llm.parcels import Batches, concat_and_clear, read_parcels, pack, unpack
from cohortloom.llm.word_keys import compute_word_keys
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Parcel kinds, numbered in the order a shard must receive them.
NGRAMS, CONTEXTS, TOKENS = range(3)

_SLICE_BYTES = 1 << 19


class Discounts(NamedTuple):
    """Katz discounts: `freed[c - 1]` is subtracted from count c for unseen events. Higher counts are not discounted."""

    freed: list[float]

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.freed, 0.0]).take(counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.of(counts)

    def kept_sql(self, count_expr: str) -> str:
        cases = " ".join(
            f"WHEN {count} THEN {discount!r}D"
            for count, discount in enumerate(self.freed, 1)
        )
        return f"({count_expr} - CASE {count_expr} {cases} ELSE 0D END)"


@dataclass
class ShardLayout:
    """Word encoding and assignment of n-grams to shards.

    A common word is encoded as its rank, which compresses well, and its count is available to every task. A rare
    word is encoded as its key. N-grams are sharded by the word preceding the predicted word, so a single shard
    can score a token at every order. Common words are range-partitioned by cumulative count into shards of about
    `shard_tokens` tokens. A skewed ("spread") word that fills several shards is salted by the predicted word.
    """

    order: int
    shards: int
    shard_tokens: int
    common_keys: np.ndarray
    common_counts: np.ndarray

    def counts_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the count of each common word, or 0 for rare words."""
        return np.append(self.common_counts, 0).take(codes, mode="clip")

    def is_spread(self, codes: np.ndarray) -> np.ndarray:
        return codes < len(self._spreads)

    def spread_shards(self) -> int:
        """Return the number of leading shards that may contain a skewed word."""
        return (
            int(self.common_counts[: len(self._spreads)].sum()) // self.shard_tokens + 2
        )

    def shards_of(self, ngrams: np.ndarray, first_shards: np.ndarray) -> np.ndarray:
        word, prev_word = ngrams[:2]
        shards = first_shards.take(prev_word, mode="clip")
        skewed_idx = np.flatnonzero(self.is_spread(prev_word))
        rare_idx = np.flatnonzero(prev_word >= len(self.common_keys))
        shards[skewed_idx] += word[skewed_idx] % self._spreads[prev_word[skewed_idx]]
        shards[rare_idx] += prev_word[rare_idx] % max(self.shards - first_shards[-1], 1)
        return np.minimum(shards, self.shards - 1)

    def ngrams(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its per-row token counts and each token's n-gram and shard."""
        rank_index = pd.Index(self.common_keys)
        counts = np.append(self.common_counts, 0)
        split_sizes = counts // np.pad(
            self._spreads, (0, len(counts) - len(self._spreads)), constant_values=1
        )
        first_shards = (
            np.cumsum(counts) - counts + split_sizes // 2
        ) // self.shard_tokens
        for batch in slice_batches(batches, _SLICE_BYTES):
            keys, offsets = compute_word_keys(batch["text"])
            ranks = rank_index.get_indexer(keys)
            codes = np.where(ranks < 0, keys, ranks)
            # The end-of-text token doubles as start-of-text padding in histories.
            ngrams = build_ngrams(codes, offsets, self.order, padding=codes[-1])
            yield batch, np.diff(offsets), ngrams, self.shards_of(ngrams, first_shards)

    @cached_property
    def _spreads(self) -> np.ndarray:
        shards_per_word = np.rint(self.common_counts / self.shard_tokens).astype(
            np.int64
        )
        return shards_per_word[shards_per_word > 1]


class SaltPlan(NamedTuple):
    """Number of salt buckets for each shard's tokens: `busy` holds per-shard overrides and `usual` is the default."""

    busy: pd.Series
    usual: int


class NgramLookup:
    """Map `hash_ngrams` keys to values, returning NaN for missing keys.

    Backed by sorted arrays, which use a third of the memory of a hash table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = np.append(keys[order], 0)
        self._values = np.append(values[order], np.nan)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.intp)
        positions[order] = np.searchsorted(self._keys, keys[order])
        return np.where(self._keys[positions] == keys, self._values[positions], np.nan)


class Shard:
    """Log10 probabilities and backoff weights of one shard, for orders 2 and above.

    `counted` holds the shard's highest-order n-grams and their counts. `contexts` holds the key, total count, unseen
    probability mass and backoff weight of each history that depends on other shards. Statistics for all other
    histories are derived from the local counts.
    """

    def __init__(
        self,
        layout: ShardLayout,
        discounts: Sequence[Discounts],
        counted: np.ndarray,
        contexts: np.ndarray,
    ):
        self._layout = layout
        self._discounts = discounts
        self._seen = {}
        self._backoffs = {}
        self._add_order(counted, pd.Index(contexts[0]), contexts[1:].view(np.float64))

    def log_probabilities(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply Katz backoff recursively and return each token's partial score along with the unresolved terms.

        The unresolved terms are the indices of tokens that still need their unigram probability, and the token
        indices and keys of histories whose backoff weight, if any, is stored in another shard.
        """
        order, n_tokens = ngrams.shape
        if order == 1:
            return np.zeros(n_tokens), np.arange(n_tokens), np.zeros((2, 0), np.int64)
        scores = self._seen[order][hash_ngrams(ngrams)]
        unseen = np.flatnonzero(np.isnan(scores))
        ngrams = ngrams[:, unseen]
        histories = hash_ngrams(ngrams[1:])
        backoffs = self._backoffs[order][histories]
        lower_scores, unigram_idx, (remote_idx, keys) = self.log_probabilities(
            ngrams[:-1]
        )
        scores[unseen] = np.nan_to_num(backoffs) + lower_scores
        is_remote = np.isnan(backoffs) & self._layout.is_spread(ngrams[1])
        return (
            scores,
            unseen[unigram_idx],
            np.hstack(
                [[unseen[remote_idx], keys], [unseen[is_remote], histories[is_remote]]]
            ),
        )

    def _add_order(
        self, counted: np.ndarray, context_keys: pd.Index, context_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the lookup tables for this and all lower orders. Return each n-gram's probability and unseen mass."""
        order, counts = len(counted) - 1, counted[-1]
        if order > 2:
            lower_ids, lower_counted = _group_ngrams(counted[:-2], counts)
            probabilities, unseen_mass = self._add_order(
                lower_counted, context_keys, context_stats
            )
            del lower_counted
        history_ids, histories = pd.factorize(hash_ngrams(counted[1:-1]))
        remaining_mass = np.ones(len(histories))
        if order > 2:
            remaining_mass[history_ids] = unseen_mass[lower_ids]
            # Clamp to guard against rounding error: the remaining mass is at least the lower-order unseen mass.
            remaining_mass = np.maximum(
                1 - np.bincount(history_ids, probabilities[lower_ids]), remaining_mass
            )
        discount_sums = np.bincount(history_ids, self._discounts[order - 1].of(counts))
        totals = np.bincount(history_ids, counts) + (discount_sums == 0.0)
        unseen_mass = np.where(discount_sums == 0, 1, discount_sums) / totals
        backoffs = unseen_mass / remaining_mass
        rows = context_keys.get_indexer(histories)
        totals[rows >= 0], unseen_mass[rows >= 0], backoffs[rows >= 0] = context_stats[
            :, rows[rows >= 0]
        ]
        probabilities = self._discounts[order - 1].kept(counts) / totals[history_ids]
        self._seen[order] = NgramLookup(
            hash_ngrams(counted[:-1]), np.log10(probabilities)
        )
        self._backoffs[order] = NgramLookup(histories, np.log10(backoffs))
        return probabilities, unseen_mass[history_ids]


def hash_ngrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram or history to a negative 63-bit key, using a linear hash with random odd multipliers."""
    multipliers = (hash_columns(np.arange(len(ngrams) + 1)) | 1).view(np.int64)
    return sum(
        (codes * multiplier for codes, multiplier in zip(ngrams, multipliers)),
        multipliers[-1],
    ) | np.int64(-1 << 63)


def count_words(batches: Batches) -> Batches:
    keys = (
        compute_word_keys(batch["text"])[0]
        for batch in slice_batches(batches, _SLICE_BYTES)
    )
    for key_arrays in batched(keys, 16):
        key_ids, unique_keys = pd.factorize(
            np.concatenate(key_arrays), size_hint=1 << 16
        )
        yield pa.record_batch({"key": unique_keys, "count": np.bincount(key_ids)})


def count_ngrams(layout: ShardLayout, batches: Batches) -> Iterator[np.ndarray]:
    """Yield (shard, highest-order n-gram, count) records, pre-aggregated within each batch slice."""
    for _, _, ngrams, shards in layout.ngrams(batches):
        yield _group_ngrams([shards, *ngrams], np.ones_like(shards))[1]


def merge_counts(layout: ShardLayout, max_discounted: int, batches: Batches) -> Batches:
    """Merge partial counts into one row per shard and order, with the n-grams and their counts in `parcel`."""
    for shard, shard_parcels in groupby(read_parcels(batches), key=itemgetter(0)):
        counted = _aggregate_ngram_stream(
            (records[1:] for _, _, records in shard_parcels), layout.shard_tokens
        )
        # Sort the n-grams by history to improve compression.
        counted = counted.take(
            np.argsort((counted[1] << 24) + np.minimum(counted[-2], 1 << 23)), axis=1
        )
        for order in range(layout.order, 1, -1):
            if order < layout.order:
                _, counted = _group_ngrams(counted[:-2], counted[-1])
            count_of_counts = np.bincount(
                counted[-1].clip(max=max_discounted + 2), minlength=max_discounted + 3
            )[1:-1]
            row = dict(
                shard=shard,
                tokens=counted[-1].sum(),
                spectrum=count_of_counts,
                parcel=pack(counted),
                n=order,
            )
            yield pa.RecordBatch.from_pylist([row])


def sum_contexts(
    layout: ShardLayout, discounts: Sequence[Discounts], order: int, batches: Batches
) -> Batches:
    """Compute partial sums for each history that depends on other shards.

    `seen` is the token count, `freed` the total discount, and `kept` the discounted count of the lower-order n-grams.
    This covers every single-word history, since unigram counts are stored in the vocabulary, and every history that
    ends in a skewed word. When a rare word's count is needed, it gets a separate row with that word's `key`.
    """
    for shard, parcel in (
        row for batch in batches for row in zip(batch["shard"], batch["parcel"])
    ):
        counted = unpack(parcel.as_py())
        if order == 2:
            lower_counts = layout.counts_of(counted[0])
        else:
            counted = counted.compress(layout.is_spread(counted[1]), axis=1)
            lower_ids, lower_counted = _group_ngrams(counted[:-2], counted[-1])
            lower_counts = lower_counted[-1][lower_ids]
        word, *history, counts = counted
        group_ids, (keys, *history, totals) = _group_ngrams(
            [np.where(lower_counts == 0, word, 0), *history], counts
        )
        columns = {
            "history": hash_ngrams(history),
            "shorter": np.broadcast_to(hash_ngrams(history[:-1]), len(totals)),
            "is_spread": layout.is_spread(history[0]),
            "shard": pa.repeat(shard, len(totals)),
            "key": keys,
            "seen": totals,
            "freed": np.bincount(group_ids, discounts[order - 1].of(counts)).astype(
                float
            ),
            "kept": np.bincount(
                group_ids, discounts[order - 2].kept(lower_counts)
            ).astype(float),
        }
        yield pa.record_batch(columns)


def deal_contexts(batches: Batches) -> Iterator[np.ndarray]:
    """Convert (shard, history key, statistics) rows to int64 records for shuffling."""
    for batch_group in batched(batches, 8):
        yield np.vstack(
            [
                column.to_numpy().view(np.int64)
                for column in pa.Table.from_batches(batch_group).columns
            ]
        )


def deal_tokens(
    layout: ShardLayout, lanes: SaltPlan, wave: range, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield a (salted shard, document id, n-gram) record for each token whose shard is in `wave`."""
    for batch, lengths, ngrams, shards in layout.ngrams(batches):
        wave_idx = np.flatnonzero(shards % wave.step == wave.start)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)[wave_idx]
        shards = shards[wave_idx]
        if lanes.busy.max() > 1:
            n_salts = np.append(lanes.busy.to_numpy(), lanes.usual)[
                lanes.busy.index.get_indexer(shards)
            ]
            shards += layout.shards * (_partition_hash(doc_ids) % n_salts)
        yield np.vstack([shards, doc_ids, ngrams.take(wave_idx, axis=1)])


def score_tokens(
    layout: ShardLayout,
    discounts: Sequence[Discounts],
    word_total: int,
    destinations: int,
    batches: Batches,
) -> Iterator[np.ndarray]:
    """Score each shard's tokens and yield per-document (destination, partial sums) records for `document_sums`."""
    for _, shard_parcels in groupby(read_parcels(batches), key=itemgetter(0)):
        records_by_kind, shard = defaultdict(list), None
        for _, kind, records in shard_parcels:
            if kind != TOKENS:
                records_by_kind[kind].append(records)
                continue
            if not shard:
                contexts = np.hstack(
                    [np.zeros((5, 0), np.int64), *records_by_kind.pop(CONTEXTS, [])]
                )[1:]
                empty_ngrams = [np.zeros((layout.order + 1, 0), np.int64)]
                shard = Shard(
                    layout,
                    discounts,
                    records_by_kind.pop(NGRAMS, empty_ngrams)[0],
                    contexts,
                )
            doc_ids, words = records[1], records[2]
            scores, unigram_idx, (remote_idx, histories) = shard.log_probabilities(
                records[2:]
            )
            counts = layout.counts_of(words)
            resolved_idx, is_rare = unigram_idx[counts[unigram_idx] > 0], counts == 0
            scores[resolved_idx] += np.log10(
                discounts[0].kept(counts[resolved_idx]) / word_total
            )
            needs_unigram = np.bincount(unigram_idx, minlength=len(words))

            doc_starts = np.flatnonzero(
                np.concatenate([[True], doc_ids[1:] != doc_ids[:-1]])
            )
            sums = (
                np.add.reduceat(values, doc_starts).view(np.int64)
                for values in (~is_rare, np.log10(counts + 1), scores)
            )
            n_common, log_counts, score = sums
            for fields in (
                (doc_ids[doc_starts], 0, n_common, 0, log_counts, score),
                (doc_ids[is_rare], words[is_rare], 1, needs_unigram[is_rare], 0, 0),
                (doc_ids[remote_idx], histories, 0, 1, 0, 0),
            ):
                yield np.vstack(
                    np.broadcast_arrays(
                        _partition_hash(fields[0]) % destinations, *fields
                    )
                )


def document_sums(batches: Batches) -> Batches:
    """Aggregate partial sums by `doc_id` and `key`, where `key` is a rare word, a history, or 0 for all common words.

    `tokens` is the token count, `waiting` the number of tokens that still need the word's probability or the history's
    backoff weight, `log_counts` the sum of log10(count + 1) over common words, and `score` the partial score.
    """
    for _, _, (_, doc_ids, keys, tokens, pending, log_counts, scores) in read_parcels(
        batches
    ):
        group_ids, (doc_ids, keys, tokens) = _group_ngrams([doc_ids, keys], tokens)
        metrics = {
            "waiting": pending,
            "log_counts": log_counts.view(np.float64),
            "score": scores.view(np.float64),
        }
        sums = {
            name: np.bincount(group_ids, values) for name, values in metrics.items()
        }
        yield pa.record_batch(
            {"doc_id": doc_ids, "key": keys, "tokens": tokens, **sums}
        )


def _partition_hash(values: np.ndarray) -> np.ndarray:
    return (hash_columns(values) >> 16).view(np.int64)


def _group_ngrams(
    ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's group id, and the distinct n-grams with their summed counts as the last row."""
    group_ids, keys = pd.factorize(hash_ngrams(ngrams))
    representative_idx = np.empty(len(keys), np.intp)
    counted = np.zeros((len(ngrams) + 1, len(keys)), np.int64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    for codes, out_row in zip(ngrams, counted):
        codes.take(representative_idx, out=out_row, mode="clip")
    np.add.at(counted[-1], group_ids, counts)
    return group_ids, counted


def _aggregate_ngram_stream(
    parts: Iterable[np.ndarray], max_buffered: int
) -> np.ndarray:
    """Sum a stream of partial counts by n-gram, buffering at most about `max_buffered` unmerged records."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(records.shape[1] for records in buffer[1:]) > max_buffered:
            buffer = [_merge_counts(buffer)]
    return _merge_counts(buffer)


def _merge_counts(parts: list[np.ndarray]) -> np.ndarray:
    combined = concat_and_clear(parts)
    return _group_ngrams(combined[:-1], combined[-1])[1]
