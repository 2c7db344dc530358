"""Synthetic texts for testing the corpus operators."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame

CLASHING_COLUMNS = (
    "key",
    "_key",
    "id",
    "score",
    "finding",
    "label",
    "fingerprint",
    "count",
    "hash",
    "words",
    "size",
    "item",
    "length",
    "offset",
    "start",
    "ids",
    "lines",
    "root",
    "rank",
    "cell",
    "vector",
    "digest",
    "row",
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefgh") -> str:
    """Generate random words of two to four characters from `alphabet`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(num_words)
    )


# Covers null, empty, blank and very long texts, a duplicate row, and duplicate, null and boundary-value IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Été à Zürich — 東京 🙂 <|endoftext|> it's"),
    (6, generate_text(6, 120_000)),
    (7, "x" * 70_000),
    (8, generate_text(8, 40)),
    (8, generate_text(8, 40)),
    (8, generate_text(9, 40)),
    (None, generate_text(10, 40)),
    (None, None),
    (-(2**63), generate_text(11, 40)),
    (2**63 - 1, "12 + 34 = 46"),
]


def join_ground_truth(
    scores_df: DataFrame, data_dir: str, table_name: str
) -> pd.DataFrame:
    """Join the held-out rows of a job's output to a ground-truth table."""
    return (
        scores_df.where("held_out")
        .toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/{table_name}.parquet"))
    )


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )
