"""Tests for the language, toxicity and quality classifiers. All texts and labels built here are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm import jobs
from cohortloom.llm.language import (
    LanguageModel,
    build_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from cohortloom.llm.quality import dual_coordinate_descent, fit_quality, score_quality
from cohortloom.llm.toxicity import (
    ExtremeValueDistribution,
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from cohortloom.llm.training import SampleLimits, fit_sigmoid, build_training_sample
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    compute_auc,
    generate_text,
    join_ground_truth,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
ALPHABETS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwé", "dd": "абвгдежз"}


@pytest.fixture(scope="module")
def large_dir(sample_dir) -> str:
    return str(sample_dir / "sf0.1")


def assert_scores_every_row(scored_df, rows: list[tuple]) -> dict:
    """Assert that each input row has exactly one score in [0, 1]. Return the scored rows keyed by `doc_id`."""
    scored_rows = scored_df.toArrow().to_pylist()
    assert sort_rows((row["doc_id"],) for row in scored_rows) == sort_rows(
        row[:1] for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    return {row["doc_id"]: row for row in scored_rows}


def test_training_sample_is_capped_per_class_and_deduplicated(documents, table):
    distinct_rows = [(i, generate_text(i, 50)) for i in range(400)]
    near_duplicates = [
        (1000 + i, f"{generate_text(-1000, 400)} {i}") for i in range(60)
    ]
    labels_df = table(
        "doc_id bigint, label int",
        *((row[0], row[0] // 1000) for row in distinct_rows + near_duplicates),
        (None, 0),
    )
    docs_df = documents(*distinct_rows, *near_duplicates)
    sample = (
        build_training_sample(docs_df, labels_df, SampleLimits(100, 1 << 20))
        .toArrow()
        .to_pandas()
    )
    assert sample.groupby("label").size().tolist() == [100, 1]
    assert sample.groupby("label").weight.sum().tolist() == pytest.approx([400, 60])
    byte_capped_sample = (
        build_training_sample(docs_df, labels_df, SampleLimits(100, 4000))
        .toArrow()
        .to_pandas()
    )
    assert 3700 < byte_capped_sample.query("label == 0").text.str.len().sum() <= 4000
    assert byte_capped_sample.query("label == 1").text.str.len().tolist() == [
        len(near_duplicates[0][1])
    ]


def test_training_sample_selects_lowest_hashes_per_class_regardless_of_partitioning(
    documents, configured
):
    docs_df = documents(*((i, generate_text(i, 30)) for i in range(600)))
    labels_df = docs_df.selectExpr(
        "doc_id",
        "int(doc_id < 500) AS label",
        "text",
        "xxhash64(doc_id) >>> 11 AS draw",
    )
    expected = (
        labels_df.toArrow().to_pandas().sort_values("draw").groupby("label").head(70)
    )
    with configured(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        sample_df = build_training_sample(
            docs_df.repartition(5), labels_df, SampleLimits(70, 1 << 20)
        )
        assert collect_sorted_rows(sample_df, "label", "text") == sort_rows(
            zip(expected.label, expected.text)
        )


def test_platt_scaling_recovers_known_sigmoid():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 2 * scores))
    assert fit_sigmoid(scores, labels, np.ones(len(scores))) == pytest.approx(
        (2, -1), abs=0.1
    )
    assert fit_sigmoid(-scores, labels, np.ones(len(scores))).slope == 0


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = int(
        (num_bits - (codewords @ codewords.T)[np.triu_indices(languages, 1)].max()) / 2
    )
    margins = codewords.astype(float)
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        [], codewords, np.zeros((0, num_bits)), np.full(codewords.shape, 1 / num_bits)
    )
    assert (
        min_distance >= 4
        and (model.decode(margins).argmax(axis=1) == np.arange(languages)).all()
    )


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = build_codewords(4)
    margins = np.where(codewords[0] == codewords[1], 3.0, -0.2)[None] * codewords[0]
    uniform_weights = np.full(codewords.shape, 1 / 7)
    adjusted_weights = np.full(codewords.shape, 1 / 7)
    adjusted_weights[0] = (codewords[0] == codewords[1]) / 3
    models = [
        LanguageModel([], codewords, np.zeros((0, 7)), weights)
        for weights in (uniform_weights, adjusted_weights)
    ]
    assert [model.decode(margins).argmax() for model in models] == [1, 0]


def test_identifies_languages_of_held_out_documents(spark, corpus_dir):
    held_out = join_ground_truth(
        jobs.document_languages(spark, corpus_dir), corpus_dir, "documents"
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.01


def test_rejects_mixed_language_and_non_alphabetic_texts(cluttered, documents):
    languages = [*ALPHABETS] * 10
    train_rows = [
        (i, generate_text(i, 300, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    invalid_rows = [
        (90, None, "ee"),
        (91, "123", "ee"),
        (92, "xyz", None),
        (None, "xyz", "ee"),
    ]
    model = fit_language_model(
        cluttered(
            "doc_id bigint, text string, lang string",
            *train_rows,
            *train_rows,
            *invalid_rows,
        )
    )
    assert model.languages == sorted(ALPHABETS)

    mixed_text = f"{generate_text(50, 400)} {generate_text(50, 400, ALPHABETS['bb'])}"
    dominant_suffix_text = (
        f"{generate_text(51, 3000)} {generate_text(52, 9000, ALPHABETS['dd']).upper()}"
    )
    rows = [*EDGE_CASE_ROWS, (20, mixed_text), (21, dominant_suffix_text)]
    results = assert_scores_every_row(identify_languages(documents(*rows), model), rows)
    assert [
        results[doc_id]["lang_pred"] for doc_id in (1, 2, 3, 2**63 - 1, 6, 21)
    ] == ["und"] * 4 + ["aa", "dd"]
    assert (
        results[1]["score"] == 0
        and results[20]["ambiguous"]
        and not results[6]["ambiguous"]
    )
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            drop_unidentified(documents(*rows), model), "doc_id"
        )
    }
    assert {6, 8, None, 21} <= retained_ids and not {1, 2, 3, 20} & retained_ids
    texts = [mixed_text, dominant_suffix_text, "", "ab"]
    assert model.margins(pa.array(texts)) == pytest.approx(
        np.vstack([model.margins(pa.array([text])) for text in texts])
    )


def test_language_margins_match_reference_naive_bayes_over_byte_ngrams(cluttered):
    def count_ngrams(text: str) -> Counter:
        padded = f"   {text}   "
        ngrams = (
            padded[end - length : end]
            for end in range(4, len(padded) + 1)
            for length in (2, 3, 4)
        )
        return Counter(ngram for ngram in ngrams if ngram.strip())

    train_rows = [
        (i, generate_text(i, 80, alphabet), alphabet)
        for i, alphabet in enumerate(("aab", "abb", "bc"))
    ]
    model = fit_language_model(
        cluttered("doc_id bigint, text string, lang string", *train_rows)
    )
    counts = [count_ngrams(text) for _, text, _ in train_rows]
    text = generate_text(9, 30, "abc")
    expected = 0
    for ngram in (count_ngrams(text) & sum(counts, Counter())).keys():
        frequencies = np.array(
            [lang_counts[ngram] / lang_counts.total() for lang_counts in counts]
        )
        smoothed = (
            0.99 * frequencies
            + 0.01 * frequencies.mean()
            + 1 / sum(map(Counter.total, counts))
        )
        ratios = [
            smoothed[signs > 0].mean() / smoothed[signs < 0].mean()
            for signs in model.codewords.T
        ]
        expected += count_ngrams(text)[ngram] * np.log(ratios)
    assert model.margins(pa.array([text]))[0] == pytest.approx(
        expected / (len(text) + 7), abs=1e-5
    )


def test_learns_hundreds_of_languages_including_one_with_only_long_texts(cluttered):
    train_rows = [
        (i, generate_text(i, 40, "abcdefghijklmnop"), f"{i:03d}") for i in range(600)
    ]
    train_rows += [
        (600 + i, generate_text(i, 2000, ALPHABETS["dd"]), "long") for i in range(2)
    ]
    docs_df = cluttered("doc_id bigint, text string, lang string", *train_rows)
    model = fit_language_model(docs_df, SampleLimits(10, 16_000))
    assert collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    ) == [row[::2] for row in train_rows]


def find_segments_brute_force(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment, breaking ties by shortest length, then recurse on both sides of it."""
    spans = [
        (first, last)
        for first in range(len(scores))
        for last in range(first, len(scores))
    ]
    first, last = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[first : last + 1])) <= 0:
        return []
    right_segments = find_segments_brute_force(scores[last + 1 :], offset + last + 1)
    return [
        *find_segments_brute_force(scores[:first], offset),
        (offset + first, offset + last, total),
        *right_segments,
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_segments_brute_force(
        scores
    )


def test_segment_surprisal_decreases_with_text_length():
    surprisal = ExtremeValueDistribution(rate=0.01, decay=2).surprise(
        np.array([3.0, 3.0, 1e4]), np.array([100, 10_000, 100])
    )
    assert surprisal == pytest.approx(
        [-np.log(1 - np.exp(-np.exp(-6))), -np.log(1 - np.exp(-100 * np.exp(-6))), 2e4]
    )


def test_detects_held_out_toxic_documents(spark, large_dir):
    held_out = join_ground_truth(
        jobs.toxicity_scores(spark, large_dir), large_dir, "labels"
    )
    assert compute_auc(held_out.score, held_out.toxic) > 0.95
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02


def test_finds_all_toxic_passages_regardless_of_offset(documents, cluttered):
    train_rows = [
        (
            n,
            f"{generate_text(n, 80)} {'zorkish blurgs' if n % 4 == 0 else ''} {generate_text(-n, 80)}",
        )
        for n in range(1, 400)
    ]
    edge_case_labels = [(4, 0, 1), (5, 0, None), (None, 1, 1)]
    labels_df = cluttered(
        LABELS_SCHEMA,
        *((n, None, int(n % 4 == 0)) for n, _ in train_rows),
        *edge_case_labels,
    )
    model = fit_toxicity(documents(*train_rows, (4, None)), labels_df)

    long_text = f"Été — ZORKISH zork ab blurgs! {generate_text(7, 100_000)} «zorkers» blurgs zorkish"
    rows = [*EDGE_CASE_ROWS, (20, long_text)]
    results = assert_scores_every_row(score_toxicity(documents(*rows), model), rows)
    assert [doc_id for doc_id, row in results.items() if row["predicted"]] == [20]
    passages = results[20]["passages"]
    assert [passage["text"] for passage in passages] == [
        "ZORKISH zork ab blurgs",
        "zorkers» blurgs zorkish",
    ]
    assert all(
        long_text[passage["start"] : passage["end"]] == passage["text"]
        for passage in passages
    )
    assert results[1]["passages"] == [] and results[1]["score"] == min(
        row["score"] for row in results.values()
    )
    assert collect_sorted_rows(
        drop_toxic(documents(*rows), model), "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)


def test_toxicity_scores_match_reference_implementation(documents, cluttered):
    def build_text(doc_id: int) -> str:
        toxic_words = [f"xyz{(doc_id + i) % 7}{doc_id % 3}" for i in range(3)]
        injected_words = (
            toxic_words
            if doc_id % 3 == 0
            else toxic_words[:1] if doc_id % 20 == 1 else []
        )
        return " ".join(
            [
                generate_text(doc_id, 10 + doc_id % 9),
                *injected_words,
                generate_text(doc_id + 500, 8),
            ]
        )

    texts = [build_text(i) for i in range(90)]
    labels = np.array([int(i % 3 == 0) for i in range(60)])
    counts = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        counts[label].update(
            {token for word in text.split() for token in (word, f"{word[:4]}-")}
        )
    priors = [
        0.1 * class_counts.total() / min(map(Counter.total, counts))
        for class_counts in counts
    ]

    def score_segments(text: str, train_label: int | None) -> list[float]:
        def log_odds(token: str) -> float:
            clean, toxic = (
                (counts[label][token] - int(label == train_label)) / priors[label]
                for label in (0, 1)
            )
            return np.log1p(toxic) - np.log1p(clean)

        scores = [
            max(log_odds(word), log_odds(f"{word[:4]}-")) - 2.5 for word in text.split()
        ]
        return [score for *_, score in find_segments_brute_force(scores)]

    clean_texts = [text for text, label in zip(texts, labels) if label == 0]
    background_scores = [
        1.0,
        *(score for text in clean_texts for score in score_segments(text, 0)),
    ]
    rate = len(background_scores) / (sum(len(text.split()) for text in clean_texts) + 1)

    def compute_raw_score(text: str, train_label: int | None = None) -> float:
        expected_counts = (
            rate
            * len(text.split())
            * np.exp(
                -np.array(score_segments(text, train_label))
                / np.mean(background_scores)
            )
        )
        return np.sqrt(-np.log(-np.expm1(-expected_counts)).sum())

    calibrator = fit_sigmoid(
        np.array(list(map(compute_raw_score, texts, labels))),
        labels,
        np.ones(len(labels)),
    )
    docs_df = documents(*enumerate(texts))
    model = fit_toxicity(
        docs_df,
        cluttered(
            LABELS_SCHEMA, *((n, None, int(label)) for n, label in enumerate(labels))
        ),
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        calibrator(np.array(list(map(compute_raw_score, texts)))).tolist(), abs=1e-6
    )
    assert min(scores) < 0.1 and max(scores) > 0.9


def test_quality_margins_match_reference_implementation(documents, cluttered):
    def build_text(doc_id: int) -> str:
        words = generate_text(
            doc_id, 15 + doc_id % 10, "abc" if doc_id % 2 else "bcd"
        ).split()
        uppercase_interval = 9 if doc_id % 2 else 4
        return " ".join(
            word.upper() if i % uppercase_interval == 3 else word
            for i, word in enumerate(words)
        )

    def extract_ngrams(text: str) -> set:
        words = text.split()
        bigrams = list(zip([None, *words], words))
        shapes = [None] * 3 + [
            (word.isupper(), word == previous) for previous, word in bigrams
        ]
        shape_ngrams = (
            tuple(shapes[end - length : end])
            for end in range(4, len(shapes) + 1)
            for length in range(1, 5)
        )
        return {*words, *bigrams, *shape_ngrams}

    texts = [build_text(i) for i in range(60)]
    labels = np.arange(40) % 2
    doc_ngrams = list(map(extract_ngrams, texts))
    vocabulary = set().union(*doc_ngrams[:40])
    indicators = np.array(
        [[ngram in ngrams for ngram in vocabulary] for ngrams in doc_ngrams]
    )
    counts = np.array(
        [indicators[:40][labels == label].sum(axis=0) for label in (0, 1)]
    )
    neg_log_counts, pos_log_counts = np.log1p(
        counts * counts.sum(axis=1).min() / counts.sum(axis=1, keepdims=True)
    )
    features = indicators * (pos_log_counts - neg_log_counts)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    # Solve the same SVM dual problem with projected gradient ascent.
    signed_kernel = (features @ features[:40].T + 1) * (2 * labels - 1)
    duals = np.zeros(40)
    for _ in range(20_000):
        duals = np.clip(
            duals + (1 - (2 * labels - 1) * (signed_kernel[:40] @ duals)) / 80, 0, 1
        )

    docs_df = documents(*enumerate(texts))
    model = fit_quality(
        docs_df,
        cluttered(
            LABELS_SCHEMA, *((n, int(label), None) for n, label in enumerate(labels))
        ),
    )
    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                score_quality(docs_df, model), "doc_id", "score"
            )
        ]
    )
    margins = (
        np.log(scores / (1 - scores)) - model.probability.intercept
    ) / model.probability.slope
    assert margins == pytest.approx(signed_kernel @ duals, abs=0.1)


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    signs = np.where(points @ [1, -2, 0.5] + rng.normal(size=60) > 0.5, 1, -1)
    weights, bias = dual_coordinate_descent(
        [(np.arange(3), point) for point in points], signs, 3, 0.7, tolerance=1e-8
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.7 * np.maximum(0, 1 - signs * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-7
        for step in rng.normal(size=(500, 4)) / 100
    )


def test_predicts_quality_of_held_out_documents(spark, large_dir):
    held_out = join_ground_truth(
        jobs.quality_scores(spark, large_dir), large_dir, "labels"
    )
    assert compute_auc(held_out.score, held_out.quality) > 0.99
    assert (held_out.predicted == held_out.quality).mean() > 0.98


def test_quality_scoring_handles_edge_case_rows(documents, cluttered):
    train_rows = [
        (
            n,
            (
                generate_text(n, 60)
                if n % 2
                else generate_text(n, 60).upper().replace(" ", "!! ")
            ),
        )
        for n in range(100, 200)
    ]
    labels_df = cluttered(
        LABELS_SCHEMA,
        *((n, n % 2, None) for n, _ in train_rows),
        (1, 0, 0),
        (8, 1, 0),
        (4, None, 0),
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(8, 40)),
        (21, "SOME!! OTHER!! WORDS!! HERE!!"),
    ]
    model = fit_quality(documents(*train_rows, *EDGE_CASE_ROWS), labels_df)
    results = assert_scores_every_row(score_quality(documents(*rows), model), rows)
    assert [results[doc_id]["predicted"] for doc_id in (6, 20, 21)] == [1, 1, 0]
    assert results[1]["score"] == results[2]["score"] == results[3]["score"]


def test_models_trained_on_empty_data_return_default_scores(documents, cluttered):
    empty_df = cluttered("doc_id bigint, text string, lang string")
    docs_df = documents((1, "some words"))
    language_model = fit_language_model(empty_df)
    assert collect_sorted_rows(identify_languages(docs_df, language_model)) == [
        (1, "und", 0.0, False, False)
    ]
    assert collect_sorted_rows(identify_languages(empty_df, language_model)) == []
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        model = fit(empty_df, cluttered(LABELS_SCHEMA))
        assert (
            collect_sorted_rows(score(docs_df, model), "predicted") == [(0,)]
            and collect_sorted_rows(score(empty_df, model)) == []
        )


def test_models_trained_on_single_class_predict_that_class(documents, cluttered):
    train_df = cluttered(
        "doc_id bigint, text string, lang string", (1, "some words", "aa")
    )
    test_df = documents((2, "other"))
    labels_df = cluttered(LABELS_SCHEMA, (1, 1, 0))
    assert collect_sorted_rows(
        identify_languages(test_df, fit_language_model(train_df))
    ) == [(2, "aa", 1.0, False, False)]
    assert collect_sorted_rows(
        score_quality(test_df, fit_quality(train_df, labels_df)), "predicted"
    ) == [(1,)]
    assert collect_sorted_rows(
        score_toxicity(test_df, fit_toxicity(train_df, labels_df)), "predicted"
    ) == [(0,)]
