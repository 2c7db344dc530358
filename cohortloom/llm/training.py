"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.batches import (
    DROP_PUNCTUATION,
    split_words,
    hash_words,
    select_id_and_text,
    hash_columns,
    apply_text_udf,
    places,
    build_ngrams,
)
from cohortloom.llm.rows import uniform
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import first_per_key, with_running_total
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_MINHASH_NUM_HASHES = 3
_SHINGLE_SIZE = 5
# Each class is ranked in this many bands (range buckets), so that no single task sorts a whole class.
_NUM_BANDS = 64


class SampleLimits(NamedTuple):
    """Per-class limits on the number of rows and bytes of text in a training sample."""

    rows: int
    text_bytes: int


def build_training_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a stratified sample with the full `text`, `label` and `weight` (labelled documents represented per row).

    `labels` has `doc_id` and `label`. Rows with a null in either are ignored, and an id with several labels
    takes the maximum. Texts that share a MinHash value are deduplicated, so that a large cluster of
    near-duplicates cannot dominate the vocabulary of its class. Texts larger than 1/16 of the byte limit are
    excluded; if that leaves a class empty, its shortest text is used. Any number of classes is supported.
    """
    texts = select_id_and_text(documents)
    ids_df = materialize(_sample_ids(texts, labels, limits.rows), "ids")
    candidates_df = join_lookup(texts, ids_df, "doc_id").withColumns(
        {"bytes": F.octet_length("text"), "digest": F.xxhash64("text")}
    )
    eligible_df = candidates_df.filter(
        F.col("bytes") <= limits.text_bytes // 16
    ).withColumn("sketch", apply_text_udf(_compute_minhash, "array<long>"))
    indexed_df = materialize(
        eligible_df.withColumn("row", F.monotonically_increasing_id()), "sample"
    )

    deduplicated_df = indexed_df.drop("text")
    for hash_index in range(_MINHASH_NUM_HASHES):
        minhash_window = Window.partitionBy(
            "label", F.col("sketch")[hash_index]
        ).orderBy("digest", "row")
        deduplicated_df = deduplicated_df.withColumn(
            "copy", F.row_number().over(minhash_window)
        ).filter("copy = 1")
    cumulative_df = with_running_total(
        deduplicated_df,
        ["label"],
        order="digest",
        band=f"digest DIV {(1 << 64) // _NUM_BANDS}",
        weight="bytes",
    )
    selected_df = materialize(
        cumulative_df.filter(F.col("running") <= limits.text_bytes).select(
            "row", "label"
        ),
        "chosen",
    )
    class_counts_df = materialize(selected_df.groupBy("label").count(), "sizes")
    with_counts_df = join_lookup(
        join_lookup(indexed_df, selected_df.select("row"), "row"),
        class_counts_df,
        "label",
    )
    sample_df = with_counts_df.selectExpr(
        "text", "label", "class_size / count AS weight"
    )
    missing_classes_df = materialize(
        join_lookup(
            ids_df.select("label"), class_counts_df, "label", "left_anti"
        ).distinct(),
        "classes",
    )
    if missing_classes_df.isEmpty():
        return sample_df
    shortest_df = first_per_key(
        join_lookup(candidates_df, missing_classes_df, "label"),
        ["label"],
        "struct(bytes, digest)",
    )
    return sample_df.union(
        materialize(
            shortest_df.selectExpr("text", "label", "double(class_size) AS weight"),
            "long",
        )
    )


def _sample_ids(texts: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` labelled ids per class, with their `class_size`. The text column is not read."""
    labelled_ids_df = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled_ids_df = labelled_ids_df.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    downsampled_df = (
        join_lookup(
            labelled_ids_df,
            labelled_ids_df.groupBy("label").agg(F.count("*").alias("class_size")),
            "label",
        )
        .withColumn(
            "draw",
            uniform("doc_id")
            * F.greatest(F.col("class_size") / (2 * max_rows), F.lit(1)),
        )
        .filter("draw < 1")
    )
    ranked_df = with_running_total(
        materialize(downsampled_df, "drawn"),
        ["label"],
        "draw, doc_id",
        band=f"floor(draw * {_NUM_BANDS})",
    )
    return ranked_df.filter(F.col("running") <= max_rows).select(
        "doc_id", "label", "class_size"
    )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute a MinHash signature over each text's word shingles. A text shorter than a shingle counts as one shingle."""
    words = split_words(texts, DROP_PUNCTUATION)
    hashes = hash_columns(
        *build_ngrams(
            hash_words(words.distinct)[words.index], words.bounds, _SHINGLE_SIZE
        )
    )
    word_counts = np.diff(words.bounds)
    is_full_shingle = places(word_counts) + 1 >= np.repeat(
        word_counts.clip(max=_SHINGLE_SIZE), word_counts
    )
    non_empty_indices = np.flatnonzero(word_counts)
    signatures = np.zeros((len(texts), _MINHASH_NUM_HASHES), np.uint64)
    for hash_index in range(_MINHASH_NUM_HASHES):
        hashes = hash_columns(hashes)
        signatures[non_empty_indices, hash_index] = np.minimum.reduceat(
            np.where(is_full_shingle, hashes, ~np.uint64(0)),
            words.bounds[non_empty_indices],
        )
    return pa.array(list(signatures.view(np.int64)), pa.list_(pa.int64()))


class Sigmoid(NamedTuple):
    """A non-decreasing logistic function that maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Sigmoid:
    """Fit Platt scaling with Newton's method. The scores must be out-of-sample predictions.

    If the scores are uninformative, every text gets the base rate of label 1, which is close to 0 without labels.
    """
    is_positive = labels == 1
    base_rate = np.clip(
        weights[is_positive].sum() / max(weights.sum(), 1), 1e-9, 1 - 1e-9
    )
    baseline = Sigmoid(0.0, float(np.log(base_rate / (1 - base_rate))))
    if is_positive.all() or not is_positive.any():
        return baseline
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params, step = np.array(baseline), np.ones(2)
    while np.abs(step).max() > 1e-8:
        predicted = Sigmoid(*params)(scores)
        hessian = features.T * (weights * predicted * (1 - predicted)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (predicted - targets)))[
            0
        ]
        while log_loss(params - step) >= log_loss(params) and np.abs(step).max() > 1e-8:
            step /= 2
        params -= step
    return Sigmoid(*params.tolist()) if params[0] > 0 else baseline
