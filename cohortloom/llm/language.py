"""Language identification using error-correcting output codes.

Each language is assigned a binary codeword. Each bit splits the languages into two classes, and a naive Bayes
classifier over byte n-grams predicts the class of a text. Decoding is loss-weighted (Escalera, Pujol and
Radeva, 2008): the distance to a codeword is the sum of the classifiers' losses, each weighted by that
classifier's accuracy on that language. This makes predictions robust to a few misclassified bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    to_struct_array,
    flatten_bytes,
    apply_text_udf,
    slice_batches,
    translate,
)
from cohortloom.llm.training import SampleLimits, build_training_sample
from cohortloom.operators.joins import join_lookup
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import create_small_dataframe

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_BUCKET_BITS = 18
# Odd hash multiplier for each n-gram length.
_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_PADDING = max(_HASH_MULTIPLIERS) - 1
_WINDOW_BYTES = 1 << 14
# Digits, punctuation and whitespace all map to 0, so n-grams without a letter hash to bucket 0.
_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Interpolation weight of the all-language background distribution in each language's n-gram distribution.
_SMOOTHING = 0.01
# Shrinks margins toward zero, as if each text had this many extra uninformative bytes.
_NEUTRAL_BYTES = 4


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    `codewords` (+1 or -1) and `trust` (decoding weights) have one row per language, and `weights` has one row
    per hash bucket. All three have one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the per-byte log-odds that the bit is +1, for each text and bit."""
        data, offsets = _extract_letters(texts)
        sums = np.zeros((len(texts), self.weights.shape[1]))
        for start, buckets in _windows(data):
            log_odds = sum(
                self.weights.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            first, last = (
                np.searchsorted(offsets, [start, start + len(log_odds) - 1], "right")
                - 1
            )
            segment_starts = np.maximum(offsets[first : last + 1] - start, 0)
            sums[first : last + 1] += np.add.reduceat(
                log_odds, segment_starts, dtype=np.float64
            )
        return sums / (np.diff(offsets) + _NEUTRAL_BYTES)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return softmax scores over the languages for each text. The nearest codeword scores highest."""
        distances = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        scores = np.exp(
            margins.shape[1] * (distances.min(axis=1, keepdims=True) - distances)
        )
        return scores / scores.sum(axis=1, keepdims=True)


def fit_language_model(
    documents: DataFrame, sample_limits: SampleLimits = SampleLimits(5_000, 16 << 20)
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of a document sample, capped per language by `sample_limits`.

    Rows with a null id or language are ignored. Any number of languages is supported: their n-gram counts stay
    in Spark, and only the model, with one weight per hash bucket and bit, is collected to the driver.
    """
    sample = build_training_sample(
        documents,
        documents.selectExpr("doc_id", "cast(lang AS string) AS label"),
        sample_limits,
    )
    counts = materialize(
        sample.mapInArrow(_count_ngrams, "label string, bucket int, n long"), "ngrams"
    )
    totals = dict(sorted(counts.groupBy("label").sum("n").collect()))
    codewords = build_codewords(len(totals))
    model = LanguageModel(
        list(totals),
        codewords,
        _compute_bit_weights(counts, totals, codewords),
        np.ones(codewords.shape),
    )
    return (
        model._replace(trust=_estimate_bit_reliability(model, sample))
        if codewords.size
        else model
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1), `ambiguous` and `rejected` for each row.

    A text is ambiguous if its score exceeds the runner-up's by less than `min_score_gap`. It is rejected
    if it is ambiguous or contains no letters. Texts are never truncated. Null, empty and letterless texts
    are labelled `und` with score 0. If the model has no languages, all texts get that result, but this alone
    does not reject them. Ties go to the language that sorts first. Rows with null or duplicate ids are
    classified like any other, extra columns are ignored, and empty input returns an empty result.
    """
    return documents.select(
        "doc_id", _predict_language(model, min_score_gap).alias("finding")
    ).select("doc_id", "finding.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects. Preserves all columns and requires no shuffle."""
    return documents.filter(~_predict_language(model, min_score_gap)["rejected"])


def build_codewords(n_languages: int) -> np.ndarray:
    """Build +1/-1 codewords: an exhaustive code for a few languages, otherwise the best of several random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 1 << max(n_languages - 1, 0))
        return (split_masks >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T.astype(float))[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def _predict_language(model: LanguageModel, min_score_gap: float) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Column 0 represents `und`, which is selected only when every language scores 0.
        scores = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            scores[:, 1:-1] = model.decode(model.margins(texts)) * has_letter[:, None]
        runner_up, best = np.sort(scores)[:, -2:].T
        ambiguous = (best > 0) & (best - runner_up < min_score_gap)
        labels = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
        return to_struct_array(
            lang_pred=labels,
            score=best,
            ambiguous=ambiguous,
            rejected=ambiguous | ~has_letter,
        )

    return apply_text_udf(
        predict_batch,
        "lang_pred string, score double, ambiguous boolean, rejected boolean",
    )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase letter bytes and text offsets, padded so that no n-gram spans two texts."""
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), " " * _PADDING, ""
    )
    data, offsets = flatten_bytes(padded)
    return translate(data, _LETTER_TABLE), offsets


def _windows(data: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each window's start offset and, per n-gram length, the hash buckets of the n-grams that end in it."""
    padded = np.pad(data, (_PADDING, 0))
    for start in range(0, len(data), _WINDOW_BYTES):
        window = padded[start : start + _WINDOW_BYTES + _PADDING].astype(np.uint32)
        ngrams, buckets = window[_PADDING:], []
        for length, multiplier in _HASH_MULTIPLIERS.items():
            ngrams = ngrams << 8 | window[_PADDING + 1 - length : 1 - length]
            buckets.append(ngrams * np.uint32(multiplier) >> (32 - _BUCKET_BITS))
        yield start, buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for language in batch["label"].unique():
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            data, _ = _extract_letters(
                batch["text"].filter(pc.equal(batch["label"], language))
            )
            for _, buckets in _windows(data):
                np.add.at(counts, np.concatenate(buckets), 1)
            nonzero_buckets = np.flatnonzero(counts[1:]).astype(np.int32) + 1
            yield pa.record_batch(
                {
                    "label": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )


def _compute_bit_weights(
    counts: DataFrame, totals: dict[str, int], codewords: np.ndarray
) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio between the two classes of each bit, weighting languages equally."""
    weights = np.zeros((1 << _BUCKET_BITS, codewords.shape[1]), np.float32)
    if not codewords.size:
        return weights

    def likelihood_sql(bit: int, sign: int) -> str:
        class_prob_sql = f"sum(if(code[{bit}] = {sign}, n / total, 0)) / {np.sum(codewords[:, bit] == sign)}"
        smoothing_sql = f"{_SMOOTHING}D * sum(n / total) / {len(totals)} + 1 / {sum(totals.values())}"
        return f"({1 - _SMOOTHING}D * {class_prob_sql} + {smoothing_sql})"

    rows = list(zip(totals, totals.values(), codewords.tolist()))
    languages = create_small_dataframe(
        counts.sparkSession, rows, "label string, total bigint, code array<int>"
    )
    log_ratios = (
        F.expr(f"float(ln({likelihood_sql(bit, 1)} / {likelihood_sql(bit, -1)}))")
        for bit in range(weights.shape[1])
    )
    buckets, *columns = (
        join_lookup(counts, languages, "label")
        .groupBy("bucket")
        .agg(*log_ratios)
        .toArrow()
        .columns
    )
    for bit, column in enumerate(columns):
        weights[buckets.to_numpy(), bit] = column.to_numpy()
    return weights


def _estimate_bit_reliability(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Estimate each bit classifier's accuracy on each language, normalised to sum to 1 per language."""
    margins = apply_text_udf(
        lambda texts: pa.array(list(model.margins(texts)), pa.list_(pa.float64())),
        "array<double>",
    )
    predictions = sample.select("label", F.posexplode(margins).alias("bit", "margin"))
    rates_df = predictions.groupBy("label", "bit").agg(
        F.expr("(count_if(margin > 0) + 0.5D) / (count(*) + 1)")
    )
    positive_rates = np.zeros(model.codewords.shape)
    for language, bit, rate in rates_df.filter(
        F.col("label").isin(model.languages)
    ).collect():
        positive_rates[model.languages.index(language), bit] = rate
    accuracy = np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)
