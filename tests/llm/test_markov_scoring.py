"""Tests for the hidden Markov model against path enumeration, and for document scoring."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from duewatch.llm import hidden_markov, sharded_markov
from duewatch.llm.arrays import sizes_to_offsets
from duewatch.llm.hidden_markov import HiddenMarkov
from duewatch.llm.markov_scoring import markov_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, split_words

SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 1], [3, 0, 2, 2]]
FLAT = np.concatenate(SEQUENCES), sizes_to_offsets(
    [len(sequence) for sequence in SEQUENCES]
)


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    start_probs = rng.dirichlet([1] * 3, 1)
    transition_probs = rng.dirichlet([1] * 3, 3)
    return HiddenMarkov(start_probs, transition_probs, rng.dirichlet([1] * 4, 3).T)


@pytest.fixture(params=[1, 2, 3, 99])
def passage_length(request, monkeypatch):
    monkeypatch.setattr(hidden_markov, "PASSAGE_SYMBOLS", request.param)
    monkeypatch.setattr(hidden_markov, "_SYMBOLS_AT_ONCE", 5)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    topics = [random_text(rng, 40).split() for _ in range(3)]
    texts = [
        " ".join(rng.choices(topics[n % 3], k=80)) + f" {random_text(rng, 2)}"
        for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        " ".join(rng.choices(topics[0], k=40_000)),
    ]
    return [*enumerate(texts), (1, texts[1]), (None, texts[2])]


def enumerate_state_paths(model, sequence):
    for states in product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            model.moves[transition] for transition in pairwise(states)
        )
        emission_prob = model.emissions[sequence, states].prod()
        yield states, model.starts[0, states[0]] * transition_prob * emission_prob


def reference_scores(rows, is_training, passes):
    """Return document scores from single-process Baum-Welch training on unsplit sequences.

    Every word that occurs at least three times in the training set gets its own symbol.
    """
    texts = [
        [f"{word} ".encode() for word in split_words(text, True)] + [b""]
        for _, text in rows
    ]
    training = [text for text, (doc_id, _) in zip(texts, rows) if is_training(doc_id)]
    counts = Counter(word for text in training for word in text)
    vocab = [word for word in counts if word and counts[word] >= 3]
    vocab = [b"", *sorted(vocab, key=lambda word: (-counts[word], word))]
    symbols = {word: n for n, word in enumerate(vocab)}
    smoothed_counts = [counts[word] + 1 for word in vocab]
    smoothed_counts.append(counts.total() + len(counts) + 1 - sum(smoothed_counts))
    frequencies = np.array(smoothed_counts) / sum(smoothed_counts)

    def encode_texts(texts):
        tokens = [symbols.get(word, len(vocab)) for text in texts for word in text]
        return np.array(tokens), sizes_to_offsets([len(text) for text in texts])

    model = HiddenMarkov.initial(frequencies, 8, 0)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hidden_markov, "PASSAGE_SYMBOLS", 10**9)
        for _ in range(passes):
            model = model.expected_counts(*encode_texts(training)).reestimated(
                frequencies
            )
        log_likelihoods = model.log10_likelihoods(*encode_texts(texts))
    oov_probs = [
        [(counts[w] + 1) / smoothed_counts[-1] for w in text if w not in symbols]
        for text in texts
    ]
    scores = log_likelihoods + [np.log10(probs).sum() for probs in oov_probs]
    return {doc_id: score for (doc_id, _), score in zip(rows, scores)}


def test_forward_algorithm_matches_path_enumeration(model, passage_length):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(model, sequence)))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(*FLAT) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration_over_full_sequences(
    model, passage_length
):
    counts = HiddenMarkov.from_rows(np.zeros_like(model.as_rows()))
    for sequence in SEQUENCES:
        total = sum(p for _, p in enumerate_state_paths(model, sequence))
        for states, p in enumerate_state_paths(model, sequence):
            counts.starts[0, states[0]] += p / total
            np.add.at(counts.emissions, (sequence, states), p / total)
            for transition in pairwise(states):
                counts.moves[transition] += p / total
    assert model.expected_counts(*FLAT).as_rows() == pytest.approx(counts.as_rows())


def test_baseline_matches_unigram_counts_and_hmm_improves_held_out_scores(
    spark, corpus
):
    docs = documents(spark, corpus)
    actual = markov_scores(docs, col("doc_id") % 5 > 0, max_head_words=200).collect()
    tokens = {doc_id: [*split_words(text, lower=True), None] for doc_id, text in corpus}
    counts = Counter(
        token for doc_id, _ in corpus if (doc_id or 0) % 5 for token in tokens[doc_id]
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in corpus
    )
    for row in actual:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        baseline = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        assert row[1:5] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(baseline),
        )
        assert -math.inf < row.score < 0
    held_out = [row for row in actual if row.doc_id in range(0, 150, 5)]
    assert (
        np.mean([(row.score - row.base_score) / row.n_tokens for row in held_out]) > 0.3
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, corpus):
    docs = documents(spark, corpus[:160])
    small_head_scores, large_head_scores = (
        markov_scores(
            docs, lit(True), passes=1, max_symbols=20, max_head_words=n
        ).collect()
        for n in (130, 9999)
    )
    assert np.array(sorted(small_head_scores)) == pytest.approx(
        np.array(sorted(large_head_scores))
    )


def test_every_word_seen_three_times_has_its_own_emissions(spark):
    # The synthetic vocabulary exceeds both the broadcast limit and the 16-bit ID range.
    texts = [" ".join(f"w{topic}x{n}" for n in range(700)) for topic in range(100)]
    rows = list(enumerate(texts * 4))
    docs = documents(spark, rows)
    is_training = col("doc_id") < 300
    actual = markov_scores(
        docs, is_training, passes=2, max_symbols=2**15, precision=np.float64
    )
    expected = reference_scores(rows, lambda doc_id: doc_id < 300, passes=2)
    assert dict(actual.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize(
    ("precision", "tolerance"), [(np.float64, 1e-10), (np.float32, 1e-6)]
)
def test_sharded_vocabulary_scores_match_reference(
    spark, corpus, monkeypatch, precision, tolerance
):
    monkeypatch.setattr(sharded_markov, "SHARD_SYMBOLS", 10)
    docs = documents(spark, corpus)
    is_training = col("doc_id") % 5 > 0
    limits = {"max_symbols": 20, "max_head_words": 50}
    actual = markov_scores(docs, is_training, passes=2, precision=precision, **limits)
    expected = reference_scores(corpus, lambda doc_id: (doc_id or 0) % 5, passes=2)
    assert dict(actual.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=tolerance
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = markov_scores(
        documents(spark, [(1, "a b")]), lit(False), passes=1
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0) and -math.inf < row.score < 0
    assert markov_scores(documents(spark, []), lit(True), passes=1).isEmpty()
