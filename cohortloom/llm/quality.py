"""Text quality classifier using NBSVM: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Features are binary indicators for word unigrams, word bigrams, and word-shape n-grams such as
"uppercase, punctuation, uppercase". Each indicator is scaled by its log-count ratio between high-quality
and low-quality texts. A linear model with hinge loss is then fitted by dual coordinate descent
(Hsieh et al., 2008). Feature hashing keeps the model size fixed without dropping any n-grams.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    PUNCTUATION_AS_TOKENS,
    TokenizedTexts,
    split_words,
    hash_words,
    hash_columns,
    apply_text_udf,
    build_ngrams,
)
from cohortloom.llm.training import (
    SampleLimits,
    Sigmoid,
    fit_sigmoid,
    build_training_sample,
)
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_SHAPE_ORDER = 4
_SHAPE_PREDICATES = (
    "utf8_is_lower",
    "utf8_is_title",
    "utf8_is_upper",
    "utf8_is_numeric",
    "utf8_is_alnum",
)
_NUM_FOLDS = 3


class NbSvmModel(NamedTuple):
    """Linear NBSVM model with a log-count ratio and a weight for each n-gram hash bucket."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                _scale_features(self.ratios, buckets) @ self.weights[buckets]
                + self.bias
                for buckets in features
            ],
            float,
        )


class QualityModel(NamedTuple):
    separator: NbSvmModel
    probability: Sigmoid


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(5_000, 16 << 20),
    penalty: float = 1.0,
) -> QualityModel:
    """Train on a sample of the documents whose `quality` in `labels` is 0 or 1, limited to `bound` per class.

    `penalty` is the weight of the hinge loss (the SVM's C). Other labels, including nulls, are ignored. One task
    fits the full sample while the others each hold out a fold; the out-of-fold margins calibrate the probabilities.
    """
    binary_labels_df = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS label"
    )
    examples_df = build_training_sample(documents, binary_labels_df, bound).select(
        "label",
        "weight",
        F.xxhash64("text").alias("digest"),
        apply_text_udf(_extract_ngram_features, "array<int>").alias("features"),
    )

    def fit_fold(table: pa.Table) -> pa.Table:
        fold = table["fold"][0].as_py()
        features = _to_numpy_arrays(table["features"])
        labels, weights, digests = (
            table[name].to_numpy() for name in ("label", "weight", "digest")
        )
        order = np.lexsort((digests, labels))
        is_holdout = np.arange(len(table)) % _NUM_FOLDS == fold
        train_idx = order[~is_holdout]
        holdout_idx = order[is_holdout]
        classifier = fit_nbsvm(
            [features[row] for row in train_idx], labels[train_idx], penalty
        )
        fold_result = {
            "margins": classifier.margins([features[row] for row in holdout_idx]),
            "labels": labels[holdout_idx].astype(float),
            "row_weights": weights[holdout_idx],
            "separator": np.hstack(classifier) if fold == _NUM_FOLDS else np.zeros(0),
        }
        return pa.table({name: [values] for name, values in fold_result.items()})

    result_columns = ("margins", "labels", "row_weights", "separator")
    folds_df = examples_df.withColumn(
        "fold", F.explode(F.lit(list(range(_NUM_FOLDS + 1))))
    ).repartitionById(_NUM_FOLDS + 1, "fold")
    results_df = folds_df.groupBy("fold").applyInArrow(
        fit_fold, ", ".join(f"{name} array<double>" for name in result_columns)
    )
    *calibration_data, params = (
        pc.list_flatten(column).to_numpy() for column in results_df.toArrow().columns
    )
    params = (params if len(params) else np.zeros(2 * _BUCKETS + 1)).astype(np.float32)
    return QualityModel(
        NbSvmModel(*np.split(params[:-1], 2), float(params[-1])),
        fit_sigmoid(*calibration_data),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1, higher is better) and `predicted` (1 if `score` >= `threshold`).

    Texts are never truncated. Null and empty texts have no n-grams and are scored on the bias alone. Identical
    texts get identical scores, whether their ids are null, duplicated or distinct. Extra columns are ignored,
    and empty input produces an empty result. A model trained on a single class predicts that class for every
    text, and a model trained on no examples scores every text close to 0.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(
                model.separator.margins(
                    _to_numpy_arrays(_extract_ngram_features(texts))
                )
            )
        )

    scored_df = documents.select(
        "doc_id", apply_text_udf(score_texts, "double").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_nbsvm(
    features: list[np.ndarray], labels: np.ndarray, penalty: float
) -> NbSvmModel:
    """Scale each text's hashed features by their log-count ratios and fit a linear SVM."""
    counts = np.zeros((2, _BUCKETS))
    for buckets, label in zip(features, labels):
        counts[label, buckets] += 1
    # Smoothing is proportional to class size, so an unseen n-gram gets a log-count ratio of 0.
    class_totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_negative, log_positive = np.log1p(counts * class_totals.min() / class_totals)
    ratios = (log_positive - log_negative).astype(np.float32)
    sparse_rows = [(buckets, _scale_features(ratios, buckets)) for buckets in features]
    return NbSvmModel(
        ratios, *dual_coordinate_descent(sparse_rows, labels * 2 - 1, _BUCKETS, penalty)
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    penalty: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize (||weights||^2 + bias^2) / 2 + penalty * hinge loss.

    `rows` holds sparse (indices, values) pairs. Each step solves exactly for one row's dual variable.
    Iteration stops once no projected gradient exceeds `tolerance`.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            (indices, values), sign = rows[row], int(signs[row])
            gradient = sign * (float(weights.take(indices) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), penalty)
            if dual != duals[row]:
                max_gradient = max(max_gradient, abs(gradient))
                step, duals[row] = sign * (dual - duals[row]), dual
                weights[indices] += step * values
                bias += step
    return weights, bias


def _scale_features(ratios: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return a text's feature values, L2-normalized so that long and short texts are comparable."""
    values = ratios[buckets]
    return values / (np.linalg.norm(values) or 1)


def _extract_ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct n-gram hash buckets of each text."""
    words = split_words(texts, PUNCTUATION_AS_TOKENS)
    word, prev_word = build_ngrams(
        hash_words(words.distinct)[words.index], words.bounds, 2
    )
    ngram_hashes = [word, hash_columns(word, prev_word)]
    packed_shapes = np.zeros(len(word), np.uint64)
    for shapes in build_ngrams(
        _encode_word_shapes(words, word == prev_word),
        words.bounds,
        _SHAPE_ORDER,
        padding=1,
    ):
        packed_shapes = packed_shapes << 8 | shapes
        ngram_hashes.append(hash_columns(packed_shapes))
    row_prefixes = words.owners() << _BUCKET_BITS
    feature_keys = np.sort(
        np.concatenate(
            [
                row_prefixes | (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
                for hashes in ngram_hashes
            ]
        )
    )
    feature_keys = feature_keys[np.diff(feature_keys, prepend=-1) != 0]
    offsets = np.searchsorted(feature_keys, np.arange(len(texts) + 1) << _BUCKET_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (feature_keys & (_BUCKETS - 1)).astype(np.int32)
    )


def _encode_word_shapes(
    words: TokenizedTexts, repeats_previous: np.ndarray
) -> np.ndarray:
    """Encode each word's case or character class, and whether it repeats the previous word, as an integer above 1."""
    masks = [
        pc.call_function(name, [words.distinct]).to_numpy(zero_copy_only=False)
        for name in _SHAPE_PREDICATES
    ]
    shape_ids = np.select(masks, range(2, len(masks) + 2), 1).astype(np.uint64)
    return shape_ids[words.index] * 2 + repeats_previous


def _to_numpy_arrays(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in list_array]
