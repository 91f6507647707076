"""Tests that model fitting stays within executor memory and avoids too many small tasks."""

from dataclasses import replace
from threading import Barrier

import pytest

from duewatch.modelling import boosting
from duewatch.modelling.boosting import TrainingSet
from duewatch.modelling.settings import LEAFCAPPED, DEFAULT_HYPERPARAMETERS

FEATURES = ["a", "b", "c", "d"]
STUMP = replace(DEFAULT_HYPERPARAMETERS[LEAFCAPPED], trees=2, max_depth=1)


@pytest.fixture
def rows(spark):
    return spark.range(0, 600, numPartitions=2).selectExpr(
        "string(id) AS company_id",
        "date_add(DATE '2021-01-01', int(id)) AS due_date",
        *[f"id % {n} AS {name}" for n, name in enumerate(FEATURES, start=3)],
        "int(id % 3 = 0) AS label",
        "int(id % 5) AS fold",
    )


@pytest.fixture
def fits_at_once(monkeypatch):
    """Record the number of concurrent fits as each starts, with cache memory for only one fit."""
    active_fits = []
    concurrency_counts = []
    original_fit = TrainingSet.fit

    def tracked_fit(*args):
        active_fits.append(None)
        concurrency_counts.append(len(active_fits))
        try:
            return original_fit(*args)
        finally:
            active_fits.pop()

    monkeypatch.setattr(TrainingSet, "fit", tracked_fit)
    monkeypatch.setattr(boosting, "_cache_bytes", lambda _: 150_000)
    return concurrency_counts


def test_small_jobs_run_concurrently(spark):
    barrier = Barrier(3, timeout=30)
    arrival_indices = boosting.run_concurrently(
        spark, lambda _: barrier.wait(), range(3), bytes_each=1_000
    )
    assert sorted(arrival_indices) == [0, 1, 2]


def test_partition_count_is_capped_unless_memory_requires_more(rows, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_PARTITION_ROWS", 10)
    assert TrainingSet.prepare(rows, FEATURES).rated.rdd.getNumPartitions() == 6
    monkeypatch.setattr(boosting, "_MAX_PARTITION_BYTES", 16_000)
    training = TrainingSet.prepare(rows, FEATURES)
    assert (training.rated.rdd.getNumPartitions(), training.rated.count()) == (10, 600)
