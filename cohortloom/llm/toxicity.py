"""Detect toxic passages as maximal-scoring segments.

Each word is scored by its log-odds of occurring in a toxic rather than a clean document, estimated under
a Dirichlet prior, minus a fixed cost. The Ruzzo-Tompa algorithm (1999) finds all maximal segments of
these scores in linear time. In clean text of n words, the number of segments that score above s is
Poisson with mean K n exp(-lambda s), so the top score follows an extreme value distribution (Karlin and
Altschul, 1990). This gives each passage a p-value adjusted for document length. A document's evidence
is the sum of -log p over its passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    DROP_PUNCTUATION,
    TokenizedTexts,
    to_struct_array,
    split_words,
    flatten_bytes,
    hash_words,
    apply_text_udf,
    slice_batches,
)
from cohortloom.llm.training import (
    SampleLimits,
    Sigmoid,
    fit_sigmoid,
    build_training_sample,
)
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Words are also scored by their prefix, which generalizes to word forms absent from the training data.
_STEM_LENGTH = 4
_PASSAGE_TYPE = (
    "struct<start: bigint, end: bigint, score: double, p_value: double, text: string>"
)
_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "p_value": pa.float64(),
        "text": pa.string(),
    }
)
_SEGMENT_DTYPE = np.dtype(
    [("text", np.int64), ("first", np.int64), ("last", np.int64), ("score", np.float64)]
)


class Lexicon(NamedTuple):
    """Sorted word and stem hashes, with their clean and toxic document frequencies in `counts`."""

    tokens: np.ndarray
    counts: np.ndarray
    prior: np.ndarray
    word_cost: float

    def log_odds(self, tokens: np.ndarray, own_label: int | None) -> np.ndarray:
        """Return each token's posterior log-odds ratio, or 0 for an unseen token.

        The prior pseudocounts are proportional to the class sizes, so those sizes cancel. If `own_label` is
        set, the tokens come from a training text of that class, whose own count is excluded (leave-one-out).
        """
        counts = np.zeros((len(tokens), 2))
        if len(self.tokens):
            indices = np.searchsorted(self.tokens, tokens) % len(self.tokens)
            counts += self.counts[indices] * (self.tokens[indices] == tokens)[:, None]
        if own_label is not None:
            counts[:, own_label] -= 1
        clean, toxic = np.log1p(counts / self.prior).T
        return toxic - clean

    def segments(
        self, words: TokenizedTexts, own_label: int | None = None
    ) -> np.ndarray:
        """Return the maximal segments of all texts: `text` index, `first` and `last` word index, and `score`."""
        word_log_odds, stem_log_odds = (
            self.log_odds(tokens, own_label) for tokens in _hash_tokens(words)
        )
        scores = (np.maximum(word_log_odds, stem_log_odds) - self.word_cost)[
            words.index
        ]
        records = [
            (text_index, start + first, start + last, score)
            for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist()))
            for first, last, score in find_maximal_segments(scores[start:end])
        ]
        return np.array(records, _SEGMENT_DTYPE)


class ExtremeValueDistribution(NamedTuple):
    """Null model for clean text: `rate` segments per word (K), with exponential scores of rate `decay` (lambda)."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return -log of the probability that a clean text of `n_words` words has a segment scoring at least this high."""
        log_expected = np.log(self.rate * n_words) - self.decay * scores
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: ExtremeValueDistribution
    probability: Sigmoid


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal-scoring segment, in order."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry holds the first and last index, the prefix sums before and after the segment, and a link
    # to the nearest earlier entry with a lower starting prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        first, link = last, len(stack) - 1
        while link >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, prev_link = stack[link]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del stack[link:]
            link = prev_link
        stack.append((first, last, start_sum, end_sum, link))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(20_000, 64 << 20),
    prior_count: float = 0.1,
    word_cost: float = 2.5,
) -> ToxicityModel:
    """Fit a model on a sample of the documents that `labels` marks as `toxic` (1) or not (0), up to `bound` per class.

    The Dirichlet prior adds `prior_count` to every token in the minority class, and proportionally more in
    the majority class. A word extends a passage only if its log-odds exceed `word_cost`, which by default
    requires it to occur in at least two toxic texts. The model size is bounded by the sample size. Other
    label values, including null, are ignored.
    """
    sample_df = build_training_sample(
        documents,
        labels.filter("toxic IN (0, 1)").selectExpr("doc_id", "int(toxic) label"),
        bound,
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_tokens, "token long, clean long, toxic long"
    )
    counts_table = (
        partial_counts_df.groupBy("token")
        .agg(*(F.sum(name).cast("int") for name in ("clean", "toxic")))
        .toArrow()
    )
    tokens, *count_columns = (
        column.to_numpy() for column in counts_table.sort_by("token").columns
    )
    counts = np.column_stack(count_columns)
    class_totals = np.maximum(counts.sum(axis=0), 1)
    lexicon = Lexicon(
        tokens, counts, prior_count * class_totals / class_totals.min(), word_cost
    )
    return ToxicityModel(lexicon, *_calibrate(lexicon, sample_df))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    significance: float = 0.01,
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), `predicted` (1 if `score` >= `threshold`) and `passages`.

    `passages` holds all segments with a p-value below `significance`, each with its `text` and its
    character offsets (zero-based, `end` exclusive). Texts are never truncated. Null and empty texts get
    no passages and the minimum score. Tied segments are not merged. Rows with null or duplicate ids are
    scored like any other, extra columns are ignored, and an empty input produces an empty result. A
    model trained without toxic examples scores everything close to 0.
    """
    scored_df = documents.select(
        "doc_id", _build_toxicity_column(model, significance).alias("finding")
    )
    predicted = (F.col("finding.score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", "finding.score", predicted, "finding.passages")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`. Preserves all columns and does not shuffle."""
    return documents.filter(
        _build_toxicity_column(model, significance=0.0)["score"] < threshold
    )


def _build_toxicity_column(model: ToxicityModel, significance: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, DROP_PUNCTUATION)
        segments = model.lexicon.segments(words)
        neg_log_p = model.law.surprise(
            segments["score"], np.diff(words.bounds)[segments["text"]]
        )
        p_values = np.exp(-neg_log_p)
        is_significant = p_values < significance
        return to_struct_array(
            score=model.probability(
                _aggregate_evidence(segments["text"], neg_log_p, len(texts))
            ),
            passages=_build_passages(
                texts, words, segments[is_significant], p_values[is_significant]
            ),
        )

    return apply_text_udf(score_batch, f"score double, passages array<{_PASSAGE_TYPE}>")


def _aggregate_evidence(
    text_indices: np.ndarray, neg_log_p: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.sqrt(np.bincount(text_indices, neg_log_p, n_texts))


def _build_passages(
    texts: pa.Array, words: TokenizedTexts, segments: np.ndarray, p_values: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    word_lengths = pc.binary_length(words.distinct).to_numpy()
    passages: list[list[dict]] = [[] for _ in range(len(texts))]
    byte_cursors = offsets.tolist()
    for (text_index, first, last, score), p_value in zip(
        segments.tolist(), p_values.tolist()
    ):
        first_byte = words.first_bytes[first]
        end_byte = words.first_bytes[last] + word_lengths[words.index[last]]
        skipped_text = data[byte_cursors[text_index] : first_byte].tobytes().decode()
        passage = data[first_byte:end_byte].tobytes().decode()
        start = len(skipped_text) + (
            passages[text_index][-1]["end"] if passages[text_index] else 0
        )
        passages[text_index].append(
            dict(
                start=start,
                end=start + len(passage),
                score=score,
                p_value=p_value,
                text=passage,
            )
        )
        byte_cursors[text_index] = end_byte
    return pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE))


def _hash_tokens(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each distinct word, lowercased, and of its stem."""
    lowercased = pc.utf8_lower(words.distinct)
    stems = pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH).dictionary_encode()
    return (
        hash_words(lowercased).view(np.int64),
        ~hash_words(stems.dictionary).view(np.int64)[stems.indices.to_numpy()],
    )


def _split_batches_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, TokenizedTexts]]:
    for batch in slice_batches(batches):
        for label in batch["label"].unique():
            rows = batch.filter(pc.equal(batch["label"], label))
            yield label.as_py(), rows, split_words(rows["text"], DROP_PUNCTUATION)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count document frequencies per class, so that one text cannot skew a token's odds by repeating it."""
    for label, rows, words in _split_batches_by_label(batches):
        for hashes in _hash_tokens(words):
            tokens, token_indices = np.unique(hashes, return_inverse=True)
            token_text_pairs = pc.unique(
                token_indices[words.index] * len(rows) + words.owners()
            ).to_numpy()
            counts = np.bincount(token_text_pairs // len(rows), minlength=len(tokens))
            yield pa.record_batch(
                {
                    "token": tokens,
                    "clean": counts * (1 - label),
                    "toxic": counts * label,
                }
            )


def _calibrate(
    lexicon: Lexicon, sample_df: DataFrame
) -> tuple[ExtremeValueDistribution, Sigmoid]:
    """Fit the null distribution on the clean texts and the sigmoid on all texts, using leave-one-out scores."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, rows, words in _split_batches_by_label(batches):
            segments = lexicon.segments(words, own_label=label)
            offsets = np.searchsorted(
                segments["text"], np.arange(len(rows) + 1)
            ).astype(np.int32)
            scores = pa.ListArray.from_arrays(offsets, segments["score"])
            n_words = np.diff(words.bounds)
            yield pa.record_batch(
                dict(
                    label=rows["label"],
                    weight=rows["weight"],
                    n_words=n_words,
                    scores=scores,
                )
            )

    scored_table = sample_df.mapInArrow(
        score_partition, "label int, weight double, n_words long, scores array<double>"
    ).toArrow()
    labels, weights, n_words = (
        scored_table[name].to_numpy() for name in ("label", "weight", "n_words")
    )
    scores = pc.list_flatten(scored_table["scores"]).to_numpy()
    text_indices = np.repeat(
        np.arange(len(scored_table)),
        pc.list_value_length(scored_table["scores"]).to_numpy(),
    )
    # Add one pseudo-observation as a prior: in theory, log-odds scores have a decay rate of 1.
    clean_scores = np.append(scores[labels[text_indices] == 0], 1.0)
    null_distribution = ExtremeValueDistribution(
        len(clean_scores) / (n_words[labels == 0].sum() + 1), 1 / clean_scores.mean()
    )
    evidence = _aggregate_evidence(
        text_indices,
        null_distribution.surprise(scores, n_words[text_indices]),
        len(scored_table),
    )
    return null_distribution, fit_sigmoid(evidence, labels, weights)
