"""Tests for near-duplicate grouping against brute force, and for HyperMinHash sketches."""

import random
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from duewatch.llm import near_duplicates
from duewatch.llm.hyperminhash import HyperMinHash
from duewatch.llm.near_duplicates import (
    ShingleSimilarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_connected_components,
    split_words,
)


def brute_force_groups(rows, width):
    def get_shingles(text):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        return {sys.intern(" ".join(words[start : start + width])) for start in starts}

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return Counter(
        (n, len(get_shingles(text)), roots.get(n), roots.get(n) == n)
        for n, text in rows
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)

    def mutate_text(text, n_edits):
        words = text.split()
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos] = random_text(rng, 1)
        return " ".join(words)

    base = random_text(rng, 150)
    long_text = random_text(rng, 50_000)
    chain_words = random_text(rng, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper(),
        base.replace(" ", "\n"),
        long_text,
        mutate_text(long_text, 500),
    ]
    texts += [mutate_text(base, rng.randint(0, 12)) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += ["q r s t u", "q r s t u v", "k l m n", "k l m n o", "Ö ö", "ö ö"]
    texts += [random_text(rng, rng.randint(1, 80)) for _ in range(40)]
    rows = list(zip(rng.sample(range(-99, 10**12), len(texts)), texts))
    return [*rows, rows[30], (None, base)]


def test_groups_match_brute_force_when_buckets_exceed_tile_size(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 30_000)
    actual = near_duplicate_groups(documents(spark, corpus), ShingleSimilarity(words=2))
    assert Counter(actual.collect()) == brute_force_groups(corpus, 2)


def test_keeps_first_document_per_group_with_all_columns(spark, corpus):
    docs = documents(spark, corpus)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [row[0] for row in brute_force_groups(corpus, 5).elements() if row[-1]]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(expected)


@pytest.fixture
def seated(monkeypatch):
    """Record the number of tile assignments in the final, exhaustive step of each search."""
    counts = []
    assign_tiles = near_duplicates._seats_across_components

    def assign_and_count(*args):
        counts.append(assign_tiles(*args).count())
        return assign_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_seats_across_components", assign_and_count)
    return counts


def test_tile_assignments_scale_linearly_with_edited_copies(spark, seated):
    rng, rows = random.Random(5), []
    base = random_text(rng, 60).split()
    for n in range(3000):
        changed = rng.sample(range(60), 3)
        rows.append(
            (
                n,
                " ".join(
                    f"x{n}" if pos in changed else x for pos, x in enumerate(base)
                ),
            )
        )
    for subset in (rows[:1500], rows):
        actual = near_duplicate_groups(
            documents(spark, subset), ShingleSimilarity(words=2)
        )
        assert Counter(actual.collect()) == brute_force_groups(subset, 2)
    assert 0 < seated[1] < 2.5 * seated[0] and seated[1] < 10 * len(rows)


def test_pages_sharing_a_template_skip_exhaustive_comparison(spark, seated):
    rng = random.Random(4)
    template = random_text(rng, 75)
    texts = [f"{template} {random_text(rng, 25)}" for _ in range(6000)]
    docs = documents(spark, enumerate([*texts, f"{texts[5000]} and more"]))
    actual = near_duplicate_groups(docs, ShingleSimilarity(words=2))
    assert actual.where("NOT kept").select("doc_id", "component_id").collect() == [
        (6000, 5000)
    ]
    assert seated == [0]


def test_one_to_many_comparison_is_split_into_small_tiles(spark):
    hot_bucket = spark.range(3000).selectExpr(
        "id AS doc_id", "99L AS n_shingles", "array(7L) AS bands"
    )
    members = near_duplicates._bucket_members(hot_bucket, 80)
    with_singleton = members.selectExpr(
        "bucket", "doc_id", "load", "doc_id DIV 2999 AS component"
    )
    multi_component = near_duplicates._multi_component_buckets(with_singleton)
    for assignments in (
        near_duplicates._assign_first_member_tiles(members),
        near_duplicates._seats_across_components(with_singleton, multi_component),
    ):
        tiles, doc_ids = zip(*assignments.select("tile", "doc_id").collect())
        assert set(doc_ids) == set(range(3000)) and len(doc_ids) < 3150
        assert max(Counter(tiles).values()) < 64


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("size", "jaccard"), [(60, 0.5), (9000, 0.0), (9000, 0.5), (9000, 0.8)]
)
def test_collision_correction_removes_short_register_bias(size, jaccard):
    sketch = HyperMinHash(mantissa_bits=1)
    rng = np.random.default_rng(0)
    estimates = []
    sizes = np.array([size, size])
    overlap = round(2 * size * jaccard / (1 + jaccard))
    probs = sketch.zero_count_chances(sizes)
    for _ in range(60):
        items = rng.integers(0, 2**64, 2 * size - overlap, np.uint64)
        registers = sketch.registers(
            np.concatenate([items[:size], items[-size:]]), sizes
        )
        estimates.append(
            sketch.jaccard(registers[0], registers[1:], probs[1:] @ probs[0])[0]
        )
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.015)


@pytest.mark.parametrize("size", [9, 90, 900])
def test_lsh_bands_collide_at_threshold_but_not_for_unrelated_sets(size):
    sketch = HyperMinHash()
    items = np.random.default_rng(0).integers(
        0, 2**64, (500, size + size // 9), np.uint64
    )
    left_keys, right_keys = (
        sketch.band_keys(sketch.registers(subset.ravel(), np.full(500, size)))
        for subset in (items[:, :size], items[:, -size:])
    )
    assert (left_keys == right_keys).any(axis=1).all()
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**6, abs=0.02)
    assert not (left_keys[1:] == right_keys[:-1]).any()
