"""Tests that tokenization and packing preserve all tokens with no overlap and little padding."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duewatch.llm import tokens
from duewatch.llm.jobs import word_vocabulary
from duewatch.llm.packing import assemble_sequences, pack_pieces
from duewatch.llm.packing_plan import candidate_patterns, fit_repeats, plan_packing
from duewatch.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, tokenize_into_chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, table


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    tokenizer_cases = [
        "it 's IT'S",
        "e ́ é",
        "ΟΔΟΣ Σ İ",
        "a<|endoftext|>b",
        "x\x1cy z\x85w",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_cases,
        random_text(rng, 20_000),
        *["same text"] * 60,
    ]
    texts += [random_text(rng, rng.randint(1, 40)) for _ in range(200)]
    return [*enumerate(texts), (100, texts[100]), (None, "no id")]


def reference_token_chunks(corpus, vocabulary, chunk_size):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for doc_id, text in corpus:
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        )
        for start in range(0, len(ids), chunk_size):
            chunk = ids[start : start + chunk_size]
            yield doc_id, start // chunk_size, start, len(chunk), np.array(
                chunk, TOKEN_ID_DTYPE
            ).tobytes()


def test_packed_sequences_contain_exactly_the_input_tokens(spark, corpus):
    packed = pack_pieces(
        tokenize_into_chunks(documents(spark, corpus), word_vocabulary(), 64), 64
    )
    rows = packed.collect()
    expected = reference_token_chunks(corpus, word_vocabulary(), 64)
    assert Counter(row[:5] for row in rows) == Counter(expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / 64


def test_whitespace_preserving_tokenizer_encodes_whole_texts(spark, corpus):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    )
    actual = tokenize_into_chunks(documents(spark, corpus), vocabulary, 100).collect()
    assert Counter(actual) == Counter(reference_token_chunks(corpus, vocabulary, 100))


def test_word_caching_and_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 20_000)
    encoder = tokens.Encoder(Path(word_vocabulary().path).read_bytes())
    rng = random.Random(1)
    fragments = [
        *"abSİΣé'1.\u0301\u0344\u1100\u1161\x00\x85\u2003日😀   \n",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 300))).encode()
            for _ in range(100)
        ]
        actual = encoder.by_word(pa.array(texts))
        expected = encoder.by_text(pa.array(texts))
        assert all(map(np.array_equal, actual, expected))


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length int, rank string, offset string"
    pieces = table(spark, [(1, 0, 3, "r", "old"), (None, None, 5, "r", "old")], schema)
    actual = pack_pieces(pieces, 8).select(
        "length", "rank", "row", "sequence_id", "offset"
    )
    assert sorted(actual.collect()) == [
        (3, "r", "extra", 0, 5),
        (5, "r", "extra", 0, 0),
    ]
    assert pack_pieces(
        tokenize_into_chunks(documents(spark, []), word_vocabulary(), 8), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 4)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=24))
def test_plan_places_every_piece_without_gaps(counts):
    plan = plan_packing(np.array([0, *counts]))
    sequences = defaultdict(list)
    for length, first_id, n_sequences, offset, copies in plan.slots:
        for sequence_id in range(first_id, first_id + n_sequences):
            sequences[sequence_id] += [
                (offset + copy * length, length) for copy in range(copies)
            ]
    assert sorted(sequences) == list(range(plan.n_sequences))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= len(
            counts
        )
    packed_counts = Counter(
        length for pieces in sequences.values() for _, length in pieces
    )
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_plan_finds_optimum_missed_by_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for every 9 that these lengths can fill exactly.
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 10**9 * np.array([6, 6, 6, 12])
    plan = plan_packing(histogram)
    assert (
        plan.n_sequences == pytest.approx(9 * 10**9, rel=1e-6) and len(plan.slots) < 100
    )


@pytest.mark.parametrize("share_present", [1, 0.3])
def test_candidates_include_all_nearly_full_one_and_two_piece_patterns(share_present):
    rng = np.random.default_rng(0)
    histogram = np.array([0, *(rng.random(4096) < share_present)]) * 10
    lengths = np.array([0, *np.flatnonzero(histogram)])
    sums = np.add.outer(lengths, lengths)
    expected = lengths[np.argwhere(np.tril((sums >= 4092) & (sums <= 4096)))]
    patterns = candidate_patterns(histogram, 6, rng)
    assert np.array_equal(patterns[patterns[:, 2] == 0, :2], expected)


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    rng = np.random.default_rng(0)
    histogram = np.array([0, *rng.integers(0, 100, 16)])
    patterns = candidate_patterns(histogram, 4, rng)
    repeats = fit_repeats(patterns, histogram, tolerance=1e-12)
    token_matrix = np.array(
        [np.bincount(row, minlength=17) * np.arange(17) for row in patterns]
    )
    gradient = token_matrix @ (repeats @ token_matrix - histogram * np.arange(17))
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient * repeats).max() < 0.1
    )
