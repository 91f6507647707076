"""Tests for the wavelet matrix against NumPy arrays, and for token shards against the tokenizer."""

import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC
from tokenizers.pre_tokenizers import Sequence, Split

from duewatch.llm import jobs
from duewatch.llm.token_shards import TokenShards
from duewatch.llm.tokens import Encoder
from duewatch.llm.wavelet_matrix import BitPlane, WaveletMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.word_vocabulary().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder():
    warm_encoder = Encoder(Path(jobs.word_vocabulary().path).read_bytes())
    warm_encoder.by_word(pa.array([b"first"]))
    return warm_encoder


@pytest.fixture(scope="module")
def stored(spark, encode, tmp_path_factory):
    """Return the output directory, shards and all tokens as (position, token ID, doc ID, offset)."""
    rng = random.Random(0)
    out_dir = tmp_path_factory.mktemp("tokens")
    # The quotation mark has the same ID as the end-of-document token.
    texts = [*EDGE_CASE_TEXTS, 'say " twice "', random_text(rng, 9_000)]
    texts += [random_text(rng, rng.randrange(200)) for _ in range(200)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shards = TokenShards.write(
        documents(spark, rows), jobs.word_vocabulary(), str(out_dir), 2_000
    )
    tokens = [
        (token, doc_id, i)
        for doc_id, text in sorted(rows)
        for i, token in enumerate(encode(text))
    ]
    return (
        out_dir,
        shards,
        [(position, *token) for position, token in enumerate(tokens)],
    )


def read_back(shards):
    rows = shards.documents().orderBy("start").collect()
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 1024, 3000]),
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1, max_size=6),
    st.integers(0, 99),
)
def test_access_count_and_select_match_linear_scan(size, alphabet, seed):
    ids = np.random.default_rng(seed).choice(np.array(alphabet, np.uint32), size)
    planes = [
        BitPlane.from_bytes(plane.to_bytes()) for plane in WaveletMatrix.of(ids).planes
    ]
    matrix = WaveletMatrix(size, planes)
    tokens = np.array([*alphabet, 2, -1, 2**32 + alphabet[0]])
    assert (
        matrix.decoded().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for start, end in [(0, size), (size // 3, size // 2)]:
        assert (
            matrix.count(tokens, start, end) == (ids[start:end, None] == tokens).sum(0)
        ).all()
    positions = np.flatnonzero(ids == alphabet[0])
    assert (
        matrix.select(alphabet[0], np.arange(len(positions))).tolist()
        == positions.tolist()
    )


@given(
    st.lists(st.text("abZÉßñµªÿİΣ\u0301.,!'s7 ", max_size=30), min_size=1, max_size=5)
)
def test_word_encoding_matches_full_tokenizer(encoder, texts):
    texts = pa.array([text.encode() for text in texts])
    for by_word, by_text in zip(encoder.by_word(texts), encoder.by_text(texts)):
        assert by_word.tolist() == by_text.tolist()


def test_uppercase_diacritics_and_punctuation_match_full_tokenizer(encoder):
    parts = [*"JjSaÉé×÷ª\u030c\u0338.,<>|*'s1 ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(triple).encode() for triple in product(parts, repeat=3)]
    # The appended byte strings are synthetic and deliberately invalid UTF-8.
    texts = pa.array([*texts, b"A\xc3.", b"\xa9,", b"B\x80 \xe2\xc3\xa9!"])
    assert all(map(np.array_equal, encoder.by_word(texts), encoder.by_text(texts)))


def test_word_variants_share_one_cache_entry():
    encoder = Encoder(Path(jobs.word_vocabulary().path).read_bytes())
    encoder.by_word(pa.array(["Café, café. Café café, Café.".encode()]))
    assert sorted(b"".join(encoder._words.to_pylist()).decode().split()) == [
        ",",
        ".",
        "café",
    ]


def test_preserves_case_for_case_sensitive_tokenizer():
    tokenizer = Tokenizer.from_file(jobs.word_vocabulary().path)
    tokenizer.normalizer = NFC()
    encoder = Encoder(tokenizer.to_str().encode())
    texts = pa.array([b"These these."])
    assert encoder.by_word(texts)[0].tolist() == encoder.by_text(texts)[0].tolist()


def test_pre_tokenizer_that_splits_within_words_is_not_bypassed():
    tokenizer = Tokenizer.from_file(jobs.word_vocabulary().path)
    tokenizer.pre_tokenizer = Sequence(
        [Split("e", "isolated"), tokenizer.pre_tokenizer]
    )
    encoder = Encoder(tokenizer.to_str().encode())
    texts = pa.array([b"These letters, here."])
    assert encoder.by_word(texts)[0].tolist() == encoder.by_text(texts)[0].tolist()


def test_documents_round_trip_in_order(stored):
    out_dir, shards, tokens = stored
    actual = [(token, doc_id) for doc_id, ids in read_back(shards) for token in ids]
    assert actual == [token[1:3] for token in tokens]
    row_counts = [
        pq.read_metadata(file).num_rows for file in out_dir.glob("shards/*.parquet")
    ]
    assert len(row_counts) > 20 and set(row_counts) == {1}


def test_counts_and_locates_tokens_in_shards(stored):
    _, shards, tokens = stored
    query_ids = {1, tokens[500][1], tokens[9_000][1], 49_406, 2**20}
    expected = [token for token in tokens if token[1] in query_ids]
    assert sorted(shards.occurrences(query_ids).collect()) == expected
    counts = {token: [row[1] for row in expected].count(token) for token in query_ids}
    assert dict(shards.counts(query_ids).collect()) == counts


def test_phrase_search_matches_linear_scan_within_documents(stored):
    _, shards, tokens = stored
    ids = [token[1] for token in tokens]
    doc_start = next(position for position, *_, offset in tokens[3_000:] if offset == 0)
    phrases = [
        ids[:3],
        ids[-2:],
        ids[700:702],
        ids[5_000:5_040],
        ids[doc_start - 2 : doc_start + 2],
    ]
    phrases += [[1], [1, 1], [ids[9], 2**20], [-1]]
    expected = [
        (phrase_index, position, doc_id, offset)
        for phrase_index, phrase in enumerate(phrases)
        for position, _, doc_id, offset in tokens
        if ids[position : position + len(phrase)] == phrase
        and tokens[position + len(phrase) - 1][2] == doc_id
    ]
    assert sorted(shards.phrases(phrases).collect()) == expected
    assert {row[0] for row in expected} & {2, 4, 5} == {2, 5}
    assert shards.phrases([]).isEmpty()
    with pytest.raises(ValueError, match="at least one token"):
        shards.phrases([[]])


def test_reads_arbitrary_position_ranges(stored):
    _, shards, tokens = stored
    for start, end in [
        (1_990, 7_000),
        (len(tokens) - 1, len(tokens) + 5),
        (10**9, 10**9 + 1),
    ]:
        assert sorted(shards.tokens_between(start, end).collect()) == tokens[start:end]


def test_preserves_duplicate_rows_and_null_ids(spark, encode, tmp_path):
    rows = [(2, "same")] * 50 + [(None, "no ID"), (2, "other"), (1, None)]
    results = [
        read_back(
            TokenShards.write(
                documents(spark, input_rows), jobs.word_vocabulary(), str(out_dir)
            )
        )
        for input_rows, out_dir in [
            (rows, tmp_path / "a"),
            (rows[::-1], tmp_path / "b"),
        ]
    ]
    assert results[0] == results[1] and [doc_id for doc_id, _ in results[0]] == [
        None,
        1,
        *[2] * 51,
    ]
    assert sorted(ids for _, ids in results[0]) == sorted(
        encode(text) for _, text in rows
    )


def test_writes_empty_corpus_and_refuses_to_overwrite(spark, tmp_path):
    args = documents(spark, []), jobs.word_vocabulary(), str(tmp_path)
    assert read_back(TokenShards.write(*args)) == []
    with pytest.raises(AnalysisException, match="already exists"):
        TokenShards.write(*args)


def test_export_uses_about_two_bytes_per_token(spark, encode, small_data, tmp_path):
    actual = (
        jobs.export_token_shards(spark, small_data, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
    )
    texts = (
        pd.read_parquet(Path(small_data, "documents.parquet"))
        .sort_values("doc_id")
        .text
    )
    encoded_docs = [np.array(encode(text), "<u4") for text in texts]
    assert list(actual.ids_crc32) == [zlib.crc32(ids) for ids in encoded_docs]
    assert list(actual.start + actual.n_tokens) == list(
        np.cumsum([len(ids) for ids in encoded_docs])
    )
    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("shards/*.parquet"))
    assert n_bytes < 2.2 * actual.n_tokens.sum()
