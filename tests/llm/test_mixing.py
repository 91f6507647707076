"""Tests for hierarchical token budget allocation and per-leaf document sampling."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from duewatch.llm import mixing
from duewatch.llm.mixing import (
    Level,
    Mixture,
    sample_mixture,
    allocate_leaf_budgets,
    mix_documents,
)
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, table

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        (80, {"a": 15, "b": 15, "c": 10, "d": 40}),
        # Source a is exhausted, so its sibling b covers the entire shortfall.
        (400, {"a": 20, "b": 130, "c": 50, "d": 200}),
        # All of web/en is exhausted, so the shortfall is reallocated to web/de before books.
        (800, {"a": 20, "b": 200, "c": 180, "d": 400}),
        (2001, {"a": 20, "b": 200, "c": 400, "d": 1381}),
        (99_999, {"a": 20, "b": 200, "c": 400, "d": 2000}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_first(spark, tokens, expected):
    leaves = {
        "web/en/a": 10,
        "web/en/b": 100,
        "web/de/c": 200,
        "books/en/d": 1000,
        "spam/en/e": 99,
    }
    rows = [(path.split("/"), size) for path, size in leaves.items()]
    levels = [
        Level("domain", {"spam": 0}),
        Level("lang", {"web/en": 3}),
        Level("source"),
    ]
    leaf_tokens = make_df(spark, rows, "leaf array<string>, leaf_tokens long")
    budgets = allocate_leaf_budgets(
        leaf_tokens, Mixture(levels, tokens=tokens, max_epochs=2)
    )
    assert {row.leaf[-1]: row.budget for row in budgets.collect()} == expected


def reference_budgets(leaves, tokens, weights, depth=0):
    """Allocate tokens by weight, capping children at capacity and redistributing the remainder."""
    if depth == 3:
        return dict.fromkeys(leaves, tokens)
    children, budgets = defaultdict(dict), {}
    for path, size in leaves.items():
        children[path[depth]][path] = size
    while children:
        tokens_per_weight = tokens / sum(weights[name] for name in children)
        capped = [
            x
            for x, subtree in children.items()
            if sum(subtree.values()) < weights[x] * tokens_per_weight
        ]
        for name in capped or list(children):
            subtree = children.pop(name)
            allocation = min(sum(subtree.values()), weights[name] * tokens_per_weight)
            budgets |= reference_budgets(subtree, allocation, weights, depth + 1)
            tokens -= allocation
    return budgets


def test_budgets_match_recursive_reference(spark):
    rng = random.Random(1)
    weights = {name: rng.choice([1, 1, 2.5, 7]) for name in "abcde"}
    leaves = {
        tuple(rng.choices("abcde", k=3)): round(2 ** rng.uniform(1, 18))
        for _ in range(70)
    }
    rows = [(list(path), size) for path, size in leaves.items()]
    leaf_tokens = make_df(spark, rows, "leaf array<string>, leaf_tokens long")
    for tokens in (sum(leaves.values()) * percent // 100 for percent in (5, 70)):
        budgets = allocate_leaf_budgets(
            leaf_tokens, Mixture([Level("any", weights)] * 3, tokens=tokens)
        )
        actual = {tuple(row.leaf): row.budget for row in budgets.collect()}
        assert actual == pytest.approx(
            reference_budgets(leaves, tokens, weights), abs=3
        )
        assert sum(actual.values()) == tokens


def test_each_leaf_is_sampled_in_seeded_epoch_order_up_to_budget(spark, as_if_large):
    rng = random.Random(0)
    sources = ["hot"] * 400 + ["small"] * 70 + [None] * 10
    rows = [
        (n, random_text(rng, rng.randint(0, 30)), "en", source)
        for n, source in enumerate(sources)
    ]
    docs = table(spark, rows, DOCUMENTS)
    mixture = Mixture(
        [Level("lang"), Level("source")], tokens=6000, max_epochs=3, seed=7
    )
    sampled = sample_mixture(docs, mixture).collect()
    budgets = {row.leaf[1]: row.leaf_budget for row in sampled}
    assert sum(budgets.values()) == 6000

    token_counts, expected = defaultdict(list), set()
    epochs = docs.withColumn("epoch", explode(lit([0, 1, 2]).cast("array<long>")))
    for row in epochs.orderBy("epoch", xxhash64(lit(7), "epoch", "doc_id")).collect():
        token_counts[row.source].append(len(row.text.split()) + 1)
        if sum(token_counts[row.source]) <= budgets[row.source]:
            expected.add((row.doc_id, row.epoch))
    assert sorted((row.doc_id, row.epoch) for row in sampled) == sorted(expected)
    assert {row.epoch for row in sampled if row.leaf[1] == "hot"} == {0}
    assert {row.epoch for row in sampled if row.leaf[1] == "small"} == {0, 1, 2}


def test_sampling_preserves_edge_case_rows_and_all_columns(spark):
    rows = [
        (n, text, None, "s")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    docs = table(spark, [*rows, rows[3], (None, "no id", "en", None)], DOCUMENTS)
    levels = [Level("source", groups={"s": "web"}), Level("lang")]
    two_epoch_mixture = Mixture(levels, share=2, max_epochs=2)
    assert Counter(mix_documents(docs, two_epoch_mixture).collect()) == Counter(
        docs.collect() * 2
    )
    assert mix_documents(docs, replace(two_epoch_mixture, tokens=0)).isEmpty()
    assert mix_documents(docs.limit(0), two_epoch_mixture).isEmpty()


def test_word_count_matches_ascii_whitespace_split(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " led and trailed ",
        "no\u00a0break\x1c",
        "long " * 400_000,
        *EDGE_CASE_TEXTS,
    ]
    actual = documents(spark, enumerate(texts)).select(
        "doc_id", mixing.word_count(col("text"))
    )
    expected = [len((text or "").encode().split()) for text in texts]
    assert sorted(actual.collect()) == list(enumerate(expected))
