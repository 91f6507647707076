"""Tests for repeated byte and passage detection against a brute-force sliding window search."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm import exchange, prefix_groups
from duewatch.llm.fragments import FRAGMENT_SCHEMA, FragmentBatch, Windows
from duewatch.llm.prefix_groups import FragmentSource, search_groups
from duewatch.llm.suffix_levels import (
    LevelFamily,
    SuffixIndex,
    remove_repeated_bytes,
    find_repeated_bytes,
)
from duewatch.llm.suffix_trees import find_repeated_passages
from duewatch.llm.texts import ByteUnits, WordUnits
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, split_words


def brute_force_removals(rows, length):
    """For each (ID, units) row, find the units covered by a window that also occurs in a lower ID."""
    first_doc_ids = {}
    for doc_id, units in sorted(row for row in rows if row[0] is not None):
        for start in range(len(units) - length + 1):
            first_doc_ids.setdefault(units[start : start + length], doc_id)
    for doc_id, units in rows:
        removed = np.zeros(len(units), bool)
        for start in range(len(units) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[units[start : start + length]] < doc_id
            ):
                removed[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        retained = [unit for unit, is_removed in zip(units, removed) if not is_removed]
        yield doc_id, len(units), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), retained


def expected_bytes(rows, length):
    removals = brute_force_removals(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], length
    )
    return Counter((*row, bytes(retained)) for *row, retained in removals)


def as_counter(df):
    return Counter(
        (*row, tuple(spans), bytes(retained)) for *row, spans, retained in df.collect()
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    passage = random_text(rng, 60, "abcdéü日")
    long_text = random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[261_000:263_500],
        passage,
        passage,
        passage.replace(" ", "\n\t"),
    ]
    texts += [
        f"{random_text(rng, 12)} {passage} {random_text(rng, 12)}" for _ in range(60)
    ]
    texts += [
        " ".join(long_text.split()[i : i + size])
        for i, size in [(0, 49), (100, 50), (200, 51)]
    ]
    texts += [long_text[5000:5049], long_text[6000:6050], long_text[7000:7051]]
    texts += ["a" * 300, "a" * 70 + "b", "la " * 400, "la " * 55 + "x"]
    texts += ["do re mi " * 90, "re mi do " * 30]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(40)]
    doc_ids = rng.sample(range(-50, 10**12), len(texts))
    rows = list(zip(doc_ids, texts))
    return [*rows, rows[12], rows[20], (None, passage)]


@pytest.mark.parametrize(("length", "seed", "batches"), [(50, 16, 4), (17, 3, 7)])
def test_repeated_bytes_match_brute_force(
    spark, corpus, monkeypatch, length, seed, batches
):
    if seed == 3:
        monkeypatch.setattr(prefix_groups, "OVERFLOW_BYTES", 20_000)
        monkeypatch.setattr(exchange, "FAN_OUT", 5)
    result_df = find_repeated_bytes(
        documents(spark, corpus), length, seed, batches, shard_bytes=20_000
    )
    assert as_counter(result_df) == expected_bytes(corpus, length)


@pytest.mark.parametrize(("length", "seed"), [(50, 8), (9, 2)])
def test_repeated_passages_match_brute_force(spark, corpus, length, seed):
    actual = find_repeated_passages(
        documents(spark, corpus), length, seed, group_bytes=20_000
    ).collect()
    expected = brute_force_removals(
        [(doc_id, tuple(split_words(text))) for doc_id, text in corpus], length
    )
    assert Counter(
        (row.doc_id, row.n_words, tuple(row.spans), tuple(split_words(row.text)))
        for row in actual
    ) == Counter((*row, tuple(retained)) for *row, retained in expected)
    text_by_id = dict(corpus)
    for row in actual:
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.spans or row.text == (text_by_id[row.doc_id] or "")


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_bytes(documents(spark, [])).isEmpty()
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_byte_removal_preserves_columns_and_character_boundaries(spark):
    passage = random_text(random.Random(0), 30)
    # "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, f"{passage}é one"),
        (2, f"two{passage}è three"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "0L AS n_chars")
    deduplicated_df = remove_repeated_bytes(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        deduplicated_df.select("doc_id", "text", "n_chars", "spans").collect()
    ) == [
        (1, rows[0][1], 0, "extra"),
        (2, "two three", 9, "extra"),
        (4, None, 0, "extra"),
        (5, "", 0, "extra"),
    ]


def test_incremental_index_matches_full_search_and_merges_levels_pairwise(
    spark, corpus, tmp_path
):
    rows = sorted(
        row for row in corpus if row[0] is not None and len(row[1] or "") < 9999
    )
    actual, levels = Counter(), []
    for _, batch in groupby(enumerate(rows), lambda item: 4 * item[0] // len(rows)):
        index = SuffixIndex(spark, str(tmp_path))
        actual += as_counter(index.add(documents(spark, [row for _, row in batch])))
        levels.append(index.levels())
    assert actual == expected_bytes(rows, 50)
    assert [sorted(sizes) for sizes in levels] == [[1], [2], [1, 2], [4]]
    assert levels[1][2] == levels[2][2]
    with pytest.raises(ValueError, match="does not follow"):
        index.add(documents(spark, rows[:1]))
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path), length=60).levels()


def test_passage_shared_by_all_documents_does_not_skew_groups(spark):
    rng = random.Random(2)
    passage = random_text(rng, 45)
    docs_df = documents(
        spark,
        [
            (i, f"{random_text(rng, 8)} {passage} {random_text(rng, 8)}")
            for i in range(1500)
        ],
    )
    windows = Windows(WordUnits, 50, 8)

    def count_rows(group):
        yield pa.table({"n": [len(group.table)]})

    sources = [FragmentSource.of_documents(docs_df, windows)]
    sizes = [
        n
        for (n,) in search_groups(
            sources, windows, [1, 8], 20_000, count_rows, "n int"
        ).collect()
    ]
    assert len(sizes) >= 24 and max(sizes) < 2 * np.mean(sizes)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab ", max_size=40) | st.text("ab\0", max_size=4).map(lambda x: x * 12)
    ),
    st.integers(1, 12),
    st.integers(1, 12),
    st.integers(1, 5),
)
def test_single_shard_level_family_finds_all_repeats(
    texts, length, seed_length, n_batches
):
    windows = Windows(ByteUnits, length, min(seed_length, length))
    docs = pa.table(
        {"doc_id": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
    )
    fragments = pa.concat_tables(
        [FRAGMENT_SCHEMA.empty_table(), *windows.fragments_of([docs])]
    )
    family = LevelFamily(FragmentBatch(fragments, windows), [])
    family.add_new_fragments(n_batches)
    spans = zip(*family.repeats.spans().to_pydict().values())
    expected = expected_bytes(enumerate(texts), length)
    assert {(doc_id, offset) for doc_id, *span in spans for offset in range(*span)} == {
        (doc_id, offset)
        for doc_id, _, spans, _ in expected
        for span in spans
        for offset in range(*span)
    }
    assert sum(family.levels) == n_batches
