"""Tests that boosting on binned blocks builds the same trees as MLlib with far less Spark overhead."""

from dataclasses import replace
from uuid import uuid4

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr, rand

from duewatch.modelling import binned, boosting, draws
from duewatch.modelling.boosting import TrainingSet
from duewatch.modelling.settings import DEPTHWISE, LEAFCAPPED, DEFAULT_HYPERPARAMETERS

FEATURES = ["signal", "noise", "flag", "constant", "zero", "steps", "state"]
WEIGHTED = replace(
    DEFAULT_HYPERPARAMETERS[DEPTHWISE], trees=7, learning_rate=0.3, positive_weight=2.5
)
PLAIN = replace(DEFAULT_HYPERPARAMETERS[LEAFCAPPED], trees=3, column_fraction=1.0)
DEEP = replace(
    WEIGHTED, trees=2, max_depth=7, min_leaf_share=0.004, column_fraction=0.5
)
UNSPLIT = replace(PLAIN, min_gain=10.0)


@pytest.fixture(scope="module")
def training(spark):
    def uniform_sql(seed):
        return f"pmod(xxhash64({seed}, id), 10000) / 10000"

    df = spark.range(52_000).selectExpr(
        "string(id) AS company_id",
        "DATE '2021-01-01' AS due_date",
        f"{uniform_sql(1)} AS signal",
        f"if(id % 5 = 0, NULL, {uniform_sql(2)} - 0.5) AS noise",
        "int(id % 2) AS flag",
        "3 AS constant",
        "double('NaN') AS zero",
        "id % 11 AS steps",
        "get(array('BA', 'MG', 'SP'), int(id % 7 % 4)) AS state",
        f"int({uniform_sql(3)} < 0.3 + signal * 0.4 + if(state = 'MG', 0.2, 0) - flag * 0.2) AS label",
    )
    return TrainingSet.prepare(df, FEATURES)


def scores(model, training):
    df = training.rows.withColumn("flag", expr("if(steps = 0, 9, flag)"))
    return model.score(df).select("score").toArrow()["score"].to_numpy()


def force_distributed_training(monkeypatch):
    monkeypatch.setattr(binned, "_MIN_PARTITION_BYTES", 0)
    monkeypatch.setattr(binned, "_LEVELS_PER_CACHE", 6)
    monkeypatch.setattr(binned, "_CACHES_PER_LINEAGE", 2)


def test_row_uniforms_match_spark_rand(spark):
    expected = [row[0] for row in spark.range(0, 900, 1, 1).select(rand(-7)).collect()]
    assert draws.generate_row_uniforms(-7, 333, 567).tolist() == expected[333:]


@pytest.mark.parametrize("settings", [WEIGHTED, PLAIN, DEEP, UNSPLIT])
def test_trees_match_mllib(training, settings, monkeypatch):
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 10_000)
    single_partition_model = training.fit(settings, seed=5)
    force_distributed_training(monkeypatch)
    distributed_model = training.fit(settings, seed=5)
    monkeypatch.setattr(boosting, "_MIN_BINNED_ROWS", 10**9)
    mllib_model = training.fit(settings, seed=5)

    for binned_model in (single_partition_model, distributed_model):
        models = binned_model, mllib_model
        np.testing.assert_allclose(
            *(scores(model, training) for model in models), rtol=0, atol=1e-12
        )
        importances = [model.trees.featureImportances.toArray() for model in models]
        np.testing.assert_allclose(*importances, atol=1e-10)


def test_scores_are_identical_across_core_counts(training, monkeypatch):
    force_distributed_training(monkeypatch)
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 10_000)
    results = []
    for n_cores in (2, 9):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        results.append(scores(training.fit(DEEP), training))
    np.testing.assert_array_equal(*results)


def test_job_count_does_not_grow_with_tree_count_on_small_partition(spark, training):
    def count_jobs(n_trees):
        sc, job_group = spark.sparkContext, uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            training.fit(replace(WEIGHTED, trees=n_trees))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(30) < 20


def test_fit_does_not_leak_cached_rdds(spark, training, monkeypatch):
    force_distributed_training(monkeypatch)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    training.fit(PLAIN)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
