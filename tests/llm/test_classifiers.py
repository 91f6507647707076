"""Tests for k-NN quality scoring and language identification on small synthetic corpora."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from duewatch.llm import neighbour_voting
from duewatch.llm.language_codes import LanguageClassifier, codewords
from duewatch.llm.neighbour_voting import KnnScorer
from duewatch.llm.texts import WordUnits
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, table

LETTERS = {
    "aa": "aeioubcdfg",
    "bb": "aeiouhjklm",
    "cc": "aeiounpqrs",
    "dd": "аеиоубвгдж",
}
DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def apply_to_texts(spark, column_fn, texts):
    df = documents(spark, enumerate(texts)).select("doc_id", column_fn(col("text")))
    return [value for _, value in sorted(df.collect())]


def low_quality_text(rng, n_words):
    # Synthetic text, deliberately corrupted for the test.
    words = random_text(rng, n_words).split()
    return rng.choice(["!! ".join(words).upper(), " ".join(words[:2] * n_words)])


@pytest.fixture(scope="module")
def voters(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 60) if n % 4 else low_quality_text(rng, 60))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(450)] + [(1, 1), (2, None), (None, 0)]
    docs = documents(spark, [*rows, (None, "no id"), (400, None)])
    return KnnScorer.fit(docs, table(spark, labels, LABELS), max_examples=300)


@pytest.fixture(scope="module")
def code(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 40, LETTERS[lang]), lang)
        for lang in ["aa"] * 600 + [*LETTERS] * 40
    ]
    rows += [(None, "ee"), ("123", "ff"), ("no language", None)]
    docs = table(spark, [(n or None, *row) for n, row in enumerate(rows)], DOCUMENTS)
    return LanguageClassifier.fit(docs, max_examples=200)


def test_knn_separates_unseen_high_and_low_quality_text(spark, voters):
    rng = random.Random(2)
    high_quality = [random_text(rng, n) for n in (20, 90, 100_000)]
    low_quality = [low_quality_text(rng, n) for n in range(20, 40)]
    scores = apply_to_texts(
        spark,
        voters.score,
        [
            *high_quality,
            *low_quality,
            f"{random_text(rng, 500)} {low_quality_text(rng, 50_000)}",
        ],
    )
    assert len(voters.labels) == 300
    assert min(scores[:3]) > 0.9 and max(scores[3:]) < 0.1


def test_knn_score_is_similarity_weighted_mean_of_neighbour_labels(voters):
    rng = random.Random(3)
    labels = np.array([rng.random() for _ in voters.labels])
    model = KnnScorer(voters.projection, voters.examples, labels, 7)
    texts = pa.array(
        [f"{random_text(rng, 30)} {low_quality_text(rng, n % 30)}" for n in range(300)]
    )
    for score, embedding in zip(model.vote(texts), model.embed(texts)):
        neighbours = sorted(zip(model.examples @ embedding, labels), reverse=True)[:7]
        similarities, neighbour_labels = np.array(neighbours).T
        assert score == pytest.approx(
            np.average(neighbour_labels, weights=similarities**model.sharpness)
        )


def reference_term_features(text):
    words = text.encode().split()
    counts = np.zeros(2024)
    bigrams = list(zip([None, *words], words))
    for (prev_word, word), word_hash in zip(
        bigrams, WordUnits.of(pa.array([text])).each_hash()
    ):
        word_shape = 0
        for byte in (word[0], word[len(word) // 2], word[-1]):
            byte_classes = enumerate(neighbour_voting._BYTE_CLASSES, start=1)
            word_shape = 5 * word_shape + sum(
                class_id for class_id, byte_class in byte_classes if byte in byte_class
            )
        word_shape = 4 * word_shape + min(len(word).bit_length() - 1, 3)
        counts[
            [
                int(word_hash) % 1024,
                1024 + 2 * word_shape + (bigrams.count((prev_word, word)) > 1),
            ]
        ] += 1
    return np.sqrt(counts / len(words))


def test_knn_scores_match_exact_svd_reference(spark):
    rng = random.Random(6)
    texts = [
        f"{random_text(rng, 40 - n % 30)} {n}% {low_quality_text(rng, 1 + n % 30)}"
        for n in range(60)
    ]
    labels = np.array([n % 30 < 15 for n in range(26)], int)
    docs = documents(spark, enumerate(texts))
    labels_df = table(spark, enumerate(labels), LABELS)
    model = KnnScorer.fit(docs, labels_df, neighbours=5, dimensions=10)

    tfidf = np.array([reference_term_features(text) for text in texts])
    tfidf *= 1 + np.log(27 / (1 + (tfidf[:26] > 0).sum(axis=0)))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    embeddings = tfidf @ np.linalg.svd(tfidf[:26], full_matrices=False).Vh[:10].T
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    for score, similarities in zip(
        apply_to_texts(spark, model.score, texts), embeddings @ embeddings[:26].T
    ):
        neighbours = np.argsort(similarities)[-5:]
        expected = np.average(labels[neighbours], weights=similarities[neighbours] ** 8)
        assert score == pytest.approx(expected, abs=0.002)


def test_knn_includes_all_ties_with_kth_neighbour(voters):
    text = pa.array(["some words"])
    model = KnnScorer(
        voters.projection, voters.embed(text).repeat(4, 0), np.eye(4)[0], 1
    )
    assert model.vote(text).tolist() == [0.25]


def test_knn_scores_edge_cases_and_returns_prior_for_empty_text(spark, voters):
    scores = apply_to_texts(spark, voters.score, EDGE_CASE_TEXTS * 2)
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores == scores[: len(EDGE_CASE_TEXTS)] * 2
    )
    assert scores[:3] == pytest.approx([voters.labels.mean()] * 3)


def test_models_fitted_on_empty_data_return_defaults(spark):
    empty_df = table(spark, [], DOCUMENTS)
    scorer = KnnScorer.fit(empty_df, table(spark, [], LABELS))
    classifier = LanguageClassifier.fit(empty_df)
    assert apply_to_texts(spark, scorer.score, ["words"]) == [0.5]
    assert apply_to_texts(spark, classifier.identify, ["words"]) == [("und", 0, True)]
    assert (
        apply_to_texts(spark, scorer.score, [])
        == apply_to_texts(spark, classifier.identify, [])
        == []
    )


def test_identifies_language_from_full_text(spark, code):
    rng = random.Random(4)
    cases = [
        (random_text(rng, n, LETTERS[lang]), lang) for lang in LETTERS for n in (8, 300)
    ]
    cases += [(text.upper(), lang) for text, lang in cases]
    cases += [
        (
            f"{random_text(rng, 2000, LETTERS['aa'])} {random_text(rng, 100_000, LETTERS['bb'])}",
            "bb",
        )
    ]
    predictions = apply_to_texts(spark, code.identify, [text for text, _ in cases])
    assert code.languages == list(LETTERS)
    assert [(p.lang, p.ambiguous) for p in predictions] == [
        (lang, False) for _, lang in cases
    ]


def reference_ngram_frequencies(text):
    words = re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    data = b"".join(word + b" " for word in words)
    ngrams = [
        data[start : start + size]
        for start in range(len(data))
        for size in (1, 2, 3, 4)
    ]
    counts = Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 21 for ngram in ngrams
    )
    return [counts[feature] / len(ngrams) for feature in range(2048)]


def test_language_predictions_match_ridge_reference(spark):
    rng = random.Random(7)
    labels = np.array([0] * 9 + [1, 2, 3] * 5)
    languages, codebook = list(LETTERS), codewords(4)
    rows = [
        (n, random_text(rng, 30, LETTERS[languages[k]]), languages[k])
        for n, k in enumerate(labels)
    ]
    rows[1] = rows[0]
    texts = [
        random_text(rng, 3, a + b + "A7,") for a, b in combinations(LETTERS.values(), 2)
    ]
    classifier = LanguageClassifier.fit(table(spark, rows, DOCUMENTS))

    # Solve weighted ridge regression in dual form, with one coefficient per example.
    frequencies = np.array([reference_ngram_frequencies(text) for _, text, _ in rows])
    sample_weights = 1 / (4 * np.bincount(labels)[labels])
    scaled = frequencies * 400 / (sample_weights @ frequencies + 0.1 / 2048)
    weights = scaled.T @ np.linalg.solve(
        scaled @ frequencies.T + np.diag(1 / sample_weights), codebook[labels]
    )
    correct_counts = [
        1 + (frequencies[labels == k] @ weights * codebook[k] > 0).sum(axis=0)
        for k in range(4)
    ]
    for prediction, text in zip(
        apply_to_texts(spark, classifier.identify, texts), texts
    ):
        squared_hinge = (
            np.maximum(1 - codebook * (reference_ngram_frequencies(text) @ weights), 0)
            ** 2
        )
        losses = [
            np.average(bit_losses, weights=bit_weights)
            for bit_losses, bit_weights in zip(squared_hinge, correct_counts)
        ]
        (best_loss, best_lang), (second_loss, _), *_ = sorted(zip(losses, languages))
        assert prediction[:2] == (
            best_lang,
            pytest.approx(1 - best_loss / second_loss, abs=0.001),
        )


def test_tie_returns_first_language_and_is_ambiguous(code):
    zero_weight_model = replace(code, weights=np.zeros_like(code.weights))
    (prediction,) = zero_weight_model.judge(pa.array(["xyz"]), 0.25).to_pylist()
    assert prediction == {"lang": "aa", "score": 0, "ambiguous": True}


def test_mixed_language_and_non_alphabetic_texts_are_flagged_and_dropped(spark, code):
    rng = random.Random(5)
    bb_text = random_text(rng, 900, LETTERS["bb"])
    cc_text = random_text(rng, 900, LETTERS["cc"])
    texts = [bb_text, f"{bb_text} {cc_text}", None, "", "12 + 34 😀"]
    predictions = apply_to_texts(spark, code.identify, texts + EDGE_CASE_TEXTS)
    assert predictions[1].ambiguous and predictions[2:5] == [("und", 0, True)] * 3
    assert all(0 <= prediction.score <= 1 for prediction in predictions)
    docs = documents(spark, enumerate(texts))
    assert code.keep_identified(docs).collect() == docs.where("doc_id = 0").collect()


def test_single_language_model_always_predicts_that_language(spark):
    classifier = LanguageClassifier.fit(table(spark, [(1, "abc", "aa")], DOCUMENTS))
    assert classifier.judge(pa.array(["xyz"]), 0.25).to_pylist() == [
        {"lang": "aa", "score": 1, "ambiguous": False}
    ]


@pytest.mark.parametrize("n_languages", [2, 4, 7, 8, 50])
def test_codewords_differ_in_at_least_half_their_bits(n_languages):
    codebook = codewords(n_languages)
    assert min((a != b).mean() for a, b in combinations(codebook, 2)) >= 0.5


def test_decoding_corrects_single_bit_errors(code):
    for language, codeword in enumerate(code.codewords):
        corrupted_codewords = codeword * (1 - 2 * np.eye(len(codeword)))
        assert (code.losses(corrupted_codewords).argmin(axis=1) == language).all()


def test_language_classifier_is_fitted_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        np.linalg, "solve", lambda *_: pytest.fail("the sample was fetched")
    )
    rng = random.Random(7)
    rows = [
        (n, random_text(rng, 40, LETTERS[lang]), lang)
        for n, lang in enumerate([*LETTERS] * 20)
    ]
    classifier = LanguageClassifier.fit(table(spark, rows, DOCUMENTS).repartition(3))
    texts = pa.array([random_text(rng, 40, alphabet) for alphabet in LETTERS.values()])
    assert classifier.judge(texts, 0.25).field("lang").to_pylist() == [*LETTERS]
