"""Tests for lookup-table inner products and hard negative mining against brute force."""

import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from duewatch.llm import bit_planes, hard_negatives
from duewatch.llm.hard_negatives import MiningConfig
from tests.llm.corpora import table

SCHEMA = "vec_id long, label int, embedding array<double>"


def mine_negatives(spark, rows, config=MiningConfig()):
    embeddings = table(spark, rows, SCHEMA)
    is_anchor = col("vec_id") % 5 == 0
    return sorted(
        hard_negatives.hard_negatives(embeddings, is_anchor, config).collect()
    )


def brute_force_negatives(rows, config=MiningConfig()):
    vectors = {}
    for vec_id, label, values in rows:
        if None not in (vec_id, label, values, *(values or [])) and all(
            map(math.isfinite, values)
        ):
            entry = str(label), [math.floor(config.scale * x) for x in values]
            vectors[vec_id] = min(entry, vectors.get(vec_id, entry))
    results = []
    for anchor in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        label, entry = vectors[anchor]
        ranked = sorted(
            (-sum(map(mul, entry, vector)), vec_id, other_label == label)
            for vec_id, (other_label, vector) in vectors.items()
            if vec_id != anchor and len(vector) == len(entry)
        )
        for negated_positive_score, positive, _ in [row for row in ranked if row[2]][
            : config.positives
        ]:
            low, high = (
                -negated_positive_score * config.min_percent,
                -negated_positive_score * config.max_percent,
            )
            candidates = [
                row for row in ranked if not row[2] and low <= -100 * row[0] <= high
            ]
            for rank, (negated_score, vec_id, _) in enumerate(
                candidates[: config.negatives], start=1
            ):
                results.append(
                    (
                        anchor,
                        positive,
                        rank,
                        vec_id,
                        -negated_positive_score,
                        -negated_score,
                    )
                )
    return sorted(results)


def random_rows(n, dimensions, sample_value, first=0):
    return [
        (first + i, i % 3, [sample_value() for _ in range(dimensions)])
        for i in range(n)
    ]


@given(
    st.integers(0, 20),
    st.lists(st.integers(0, 28), min_size=3, max_size=3),
    st.integers(0, 99),
)
def test_lookup_inner_products_are_exact(dimensions, bits, seed):
    rng = np.random.default_rng(seed)
    anchors, *batches = (
        rng.integers(-(2**n), 2**n, (7, dimensions), endpoint=True) for n in bits
    )
    planes = bit_planes.align_planes(
        pa.concat_arrays(map(bit_planes.pack, batches)), dimensions
    )
    assert (
        bit_planes.inner_products(anchors, planes) == anchors @ np.vstack(batches).T
    ).all()


@pytest.mark.parametrize("block_components", [hard_negatives.BLOCK_COMPONENTS, 64 * 50])
def test_mining_matches_brute_force(spark, monkeypatch, block_components):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block_components)
    rows = random_rows(700, 19, random.Random(0).gauss, first=-100)
    actual = mine_negatives(spark, rows)
    assert actual == brute_force_negatives(rows) and len(actual) == 140 * 15


def test_ties_break_by_lowest_id_and_score_band_is_inclusive(spark):
    rng = random.Random(1)
    config = MiningConfig(positives=3, negatives=40, max_percent=100, scale=1)
    rows = random_rows(90, 3, lambda: float(rng.randint(-1, 2)))
    rows += random_rows(45, 3, lambda: 1.0, first=100)
    actual = mine_negatives(spark, rows, config)
    assert actual == brute_force_negatives(rows, config)
    assert {1, 2} <= {row[4] / row[5] for row in actual if row[5]}


def test_handles_invalid_duplicate_and_edge_case_rows(spark):
    rng = random.Random(2)
    rows = random_rows(60, 4, rng.random) + random_rows(
        30, 9, lambda: 1e4 * rng.random(), 100
    )
    invalid = [
        None,
        [None, 1.0, 1.0, 1.0],
        *([x, 1.0, 1.0, 1.0] for x in (math.nan, -math.inf)),
    ]
    rows += [(200 + 5 * n, 0, values) for n, values in enumerate(invalid)]
    rows += [
        (None, 0, [9.0] * 4),
        (300, None, [9.0] * 4),
        (305, 0, [0.0] * 4),
        (310, 7, [1.0] * 4),
    ]
    rows += [
        (400, 0, []),
        (401, 0, []),
        (402, 1, []),
        (500, 0, [1.0]),
        (501, 0, [-1.0]),
    ]
    rows += [(502, 1, [-0.7]), *rows[:6], (5, 0, [0.5] * 4)]
    actual = mine_negatives(spark, rows)
    assert actual == brute_force_negatives(rows) and (400, 401, 1, 402, 0, 0) in actual
    assert {row[0] for row in actual} & {200, 205, 210, 215, 300, 305, 310, 500} == {
        305
    }


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    assert (
        mine_negatives(spark, [])
        == mine_negatives(spark, [(1, 0, [1.0]), (2, 1, [1.0])])
        == []
    )


def test_raises_on_overflow_or_invalid_score_band(spark):
    with pytest.raises(PySparkException, match="too large"):
        mine_negatives(spark, [(0, 0, [1e30])])
    with pytest.raises(ValueError, match="band"):
        MiningConfig(min_percent=96)
