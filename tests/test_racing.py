"""Tests of successive halving against a pure-Python reference and full cross-validation."""

import random
from dataclasses import replace

import pytest
from duewatch.modelling.boosting import TrainingSet
from duewatch.modelling.settings import Effort

FEATURES = ["signal", "noise"]


@pytest.fixture(scope="module")
def folded(spark):
    df = spark.range(2_000).selectExpr(
        "string(id) AS company_id",
        "DATE '2021-01-01' AS due_date",
        "pmod(xxhash64(1, id), 1000) / 1000 AS signal",
        "pmod(xxhash64(2, id), 1000) / 1000 AS noise",
        "int(pmod(xxhash64(3, id), 1000) / 1000 < signal * signal) AS label",
        "int(id % 5) AS fold",
    )
    return TrainingSet.prepare(df, FEATURES, keep=["fold"])


def synthetic_auc(params, fold, is_holdout):
    """Return the AUC on a synthetic learning curve that may overfit early, late or never."""
    rng = random.Random(f"{params.learning_rate} {fold}")
    base_auc = rng.uniform(0.6, 0.8)
    overfit_gap = rng.uniform(0, 0.02) * params.trees**0.3
    return base_auc + 0.01 * params.trees**0.2 + (0 if is_holdout else overfit_gap)


def test_search_budget_requires_at_least_one_finalist():
    with pytest.raises(ValueError, match="finalist"):
        Effort(finalists=0)
