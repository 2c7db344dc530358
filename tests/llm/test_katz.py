from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortloom.llm import jobs, parcels
from cohortloom.llm.katz import KatzModel, fit_katz, good_turing
from cohortloom.llm.word_keys import compute_word_keys
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS

START, END = object(), object()


def tokenize_text(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.after = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self.ngrams(text)):
            for start in range(order):
                self.after[history[start:]][word] += 1
        count_of_counts = Counter(
            (len(history), count)
            for history, counts in self.after.items()
            for count in counts.values()
        )
        spectra = [
            [count_of_counts[length, count] for count in range(1, 7)]
            for length in range(order)
        ]
        self.freed = [
            dict(enumerate(good_turing(spectrum).freed, 1)) for spectrum in spectra
        ]
        self.shares, self.backoff = cache(self._shares), cache(self._backoff)

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize_text(text)
        return [
            (tuple(padded[i : i + self.order - 1]), word)
            for i, word in enumerate(padded[self.order - 1 :])
        ]

    def probability(self, history: tuple, word) -> float:
        if word in self.shares(history):
            return self.shares(history)[word]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def figures(self, text: str | None) -> tuple:
        counts = self.after[()]
        tokens = tokenize_text(text)
        base_score = sum(math.log10(counts[token] + 1) for token in tokens)
        base_score -= len(tokens) * math.log10(counts.total() + len(counts) + 1)
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.ngrams(text))
        return len(tokens), sum(token in counts for token in tokens), base_score, score

    def _shares(self, history: tuple) -> dict:
        counts = self.after.get(history, Counter())
        discounts = self.freed[len(history)]
        total = counts.total() + all(
            count not in discounts for count in counts.values()
        )
        return {
            word: (count - discounts.get(count, 0)) / total
            for word, count in counts.items()
        }

    def _backoff(self, history: tuple) -> float:
        lower_order_mass = (
            math.fsum(
                self.probability(history[1:], word) for word in self.shares(history)
            )
            if history
            else 0
        )
        return (1 - math.fsum(self.shares(history).values())) / (1 - lower_order_mass)


def generate_skewed_texts(seed: int, count: int) -> list[str]:
    """Generate synthetic texts in which one bigram accounts for about a third of the tokens."""
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(3000)]
    weights = [1 / (rank + 1) for rank in range(3000)]
    return [
        " ".join(rng.choices(["of THE", *words], [2.2, *weights], k=rng.randint(0, 60)))
        for _ in range(count)
    ]


def test_discounts_follow_good_turing_and_sum_to_singleton_mass():
    spectrum = [1000, 400, 220, 140, 95, 70]
    discounts = good_turing(spectrum).freed
    assert 1 - discounts[0] == pytest.approx((2 * 400 / 1000 - 0.42) / (1 - 0.42))
    assert np.dot(discounts, spectrum[:5]) == pytest.approx(1000)
    assert len(good_turing([1000, 400, 220, 140, 900, 70]).freed) == 3
    assert good_turing([5, 0, 0, 0, 0, 0]).freed == good_turing([]).freed == [0.5]


def test_pack_and_unpack_round_trip_int64_values():
    records = np.array([[0, 1, 2], [-(2**63), 2**63 - 1, -1]])
    with_outliers = np.arange(3000).reshape(3, -1) << np.where(
        np.arange(1000) % 50, 0, 52
    )
    for matrix in (records, records[:, :0], with_outliers, with_outliers >> 40):
        assert np.array_equal(parcels.unpack(parcels.pack(matrix)), matrix)


def test_word_keys_are_equal_only_for_equal_words():
    texts = [
        "",
        "A a\x00 a\x00\x00 É é",
        "\x0babcdefgh abcdefghi\x0cABCDEFGHI",
        "x" * 16 + "y" * 8,
        "x" * 8 + "y" * 16,
    ]
    texts.append(" ".join(texts[::-1]))
    (keys, offsets), tokens = compute_word_keys(pa.array(texts)), [
        token for text in texts for token in tokenize_text(text)
    ]
    assert [keys.tolist().index(key) for key in keys] == list(map(tokens.index, tokens))
    assert np.diff(offsets).tolist() == [1, 6, 4, 2, 2, 11]


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_scores_match_reference_with_multi_hop_routing(
    spark, documents, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(parcels, "FAN_OUT", 16)
    train_texts = [
        *generate_skewed_texts(1, 300),
        *["always the very same words"] * 20,
        None,
    ]
    reference = ReferenceKatzModel(train_texts, order)
    for history in [*list(reference.after)[:30], (b"very",), (b"unseen",)]:
        assert math.fsum(
            reference.probability(history, word)
            for word in [*reference.after[()], b"?"]
        ) == pytest.approx(1)

    model_dir = str(tmp_path / "model")
    fit_katz(
        documents(*enumerate(train_texts)),
        model_dir,
        order,
        shard_tokens=300,
        common_words=50,
    )
    rows = list(
        enumerate([*train_texts, *generate_skewed_texts(2, 200), "the very opposite"])
    )
    scores = collect_sorted_rows(KatzModel(spark, model_dir).score(documents(*rows)))
    assert_same_rows(
        scores, [(doc_id, *reference.figures(text)) for doc_id, text in rows]
    )


def test_sample_corpus_scores_beat_unigram_baseline(spark, sample_dir):
    rows = collect_sorted_rows(
        pq.read_table(
            sample_dir / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    scores_df = jobs.language_model_scores(spark, str(sample_dir / "sf0.001"))
    actual = collect_sorted_rows(
        scores_df,
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    train_tokens = reference.after[()].total()
    assert_same_rows(
        actual,
        [
            (doc_id, held_out[doc_id], train_tokens, *reference.figures(text))
            for doc_id, text in rows
        ],
    )
    assert sum(row[6] for row in actual if row[1]) > sum(
        row[5] for row in actual if row[1]
    )


def test_edge_case_scores_are_summed_by_doc_id(documents, tmp_path):
    reference = ReferenceKatzModel([text for _, text in EDGE_CASE_ROWS], 3)
    totals_by_id = defaultdict(lambda: np.zeros(4))
    for doc_id, text in EDGE_CASE_ROWS:
        totals_by_id[doc_id] += reference.figures(text)
    model = fit_katz(documents(*EDGE_CASE_ROWS), str(tmp_path / "model"))
    expected = [
        (doc_id, *totals.tolist())
        for doc_id, totals in totals_by_id.items()
        if doc_id is not None
    ]
    assert_same_rows(
        collect_sorted_rows(model.score(documents(*EDGE_CASE_ROWS))), expected
    )


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(documents, tmp_path):
    model = fit_katz(documents(), str(tmp_path / "model"))
    assert collect_sorted_rows(model.score(documents((1, "two words")))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert collect_sorted_rows(model.score(documents())) == []
