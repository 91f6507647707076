"""End-to-end tests of the modelling jobs on the sample tables."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import trunc
from duewatch.modelling.settings import LEAFCAPPED, DEFAULT_HYPERPARAMETERS, Effort
from duewatch.operators.features import HISTORY_FEATURES
from duewatch.operators.metrics import compute_ranking_metrics
from duewatch.operators.splits import with_fold, with_holdout_side
from duewatch.plans import datasets, models
from duewatch.plans.datasets_sql import SMOOTHED_LATE_RATES
from duewatch.plans.workspace import Workspace
from duewatch.sources.scratch import checkpoint
from tests.compare import assert_matches_sql, assert_same_rows

MINIMAL_EFFORT = Effort(
    trials=2, tree_share=0.004, elimination_steps=2, selection_trees=3
)
SHORT = replace(DEFAULT_HYPERPARAMETERS[LEAFCAPPED], trees=10, learning_rate=0.25)


def auc(scored_df):
    return compute_ranking_metrics(scored_df, []).first().auc


def single_feature_auc(df):
    return auc(df.withColumnRenamed("share_late_major_all", "score"))


def stop(*_):
    raise InterruptedError


def commit_marker_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("_receipt.json")}


@pytest.fixture(scope="module")
def split(spark, medium_data):
    workspace = Workspace(spark, medium_data)
    return checkpoint(datasets.build_split_rows(workspace, ["share_late_major_all"]))


def test_categories_are_target_encoded_out_of_fold(spark, small_data):
    encoded_df = datasets.encode_categories(spark, small_data)
    assert_matches_sql(
        encoded_df.drop("fold", "encoded"), SMOOTHED_LATE_RATES, small_data
    )
    pdf = encoded_df.toPandas()
    dev = pdf[pdf.split == "dev"]
    oot = pdf[pdf.split == "oot"]
    assert oot.fold.isna().all() and oot.encoded.equals(oot.saved_rate)
    for (feature, value, fold), group in dev.groupby(["feature", "value", "fold"]):
        other_folds = dev[(dev.feature == feature) & (dev.fold != fold)]
        category_labels = other_folds.label[other_folds.value == value]
        expected = (category_labels.sum() + other_folds.label.mean()) / (
            len(category_labels) + 1
        )
        assert list(group.encoded) == pytest.approx([expected] * len(group))
    folds_df = datasets.stratified_folds(spark, small_data)
    assert_same_rows(
        encoded_df.where("split = 'dev'").select(folds_df.columns).distinct(), folds_df
    )


def test_tree_count_curves_reach_single_feature_baseline(
    spark, medium_data, split, monkeypatch
):
    assert [params.trees for params in models.LONGEST] == [600, 500]
    monkeypatch.setattr(
        models, "LONGEST", [replace(x, trees=30) for x in models.LONGEST]
    )
    curves = models.tree_count_curves(spark, medium_data).toPandas()
    val_df = with_holdout_side(datasets.filter_dev_rows(split)).where("side = 'val'")
    assert sorted(curves.trees) == [10, 10, 20, 20, 30, 30] and set(curves.n_val) == {
        val_df.count()
    }
    assert (
        curves.groupby("model_name").auc_val.max().min()
        > single_feature_auc(val_df) - 0.02
    )


@pytest.mark.parametrize(
    "job", [models.fit_boosted_depthwise, models.fit_boosted_leafcapped]
)
def test_untuned_models_meet_out_of_time_auc_threshold(spark, medium_data, split, job):
    oot_auc = auc(job(spark, medium_data))
    assert oot_auc > max(0.75, single_feature_auc(split.where("split = 'oot'")) - 0.02)


def test_backtest_reaches_single_feature_baseline(spark, medium_data, split):
    backtest_df = models.walk_forward_backtest(
        spark, medium_data, settings=SHORT
    ).where("n_fit >= 5000")
    quarters_df = split.select(
        trunc("due_date", "quarter"), "label", "share_late_major_all"
    )
    baseline_df = compute_ranking_metrics(
        quarters_df.toDF("quarter_start", "label", "score"), ["quarter_start"]
    )
    merged = backtest_df.toPandas().merge(
        baseline_df.toPandas(), on="quarter_start", suffixes=("", "_alone")
    )
    assert list(merged.n_test) == list(merged.n_rows) != []
    assert merged.auc.mean() > merged.auc_alone.mean() - 0.02


def test_feature_importance_is_measured_out_of_time(spark, medium_data, split):
    importances = models.feature_importance(
        spark, medium_data, settings=SHORT
    ).toPandas()
    assert list(importances.n_rows) == [split.where("split = 'oot'").count()] * 20
    assert importances.loss_reduction.max() > 0


def test_tuning_marks_best_trial_per_model_family(spark, small_data):
    trials = models.tune_parameters(spark, small_data, effort=MINIMAL_EFFORT).toPandas()
    assert set(trials.model_name) == {"depthwise", "leafcapped"}
    for _, family_trials in trials.sort_values("trial_no").groupby("model_name"):
        assert list(family_trials.trial_no) == [1, 2]
        assert list(family_trials[family_trials.is_best].index) == [
            family_trials.objective.idxmax()
        ]


def test_cross_validation_reaches_baseline_and_penalizes_overfitting(
    spark, medium_data, split
):
    train_df = with_fold(
        with_holdout_side(datasets.filter_dev_rows(split)).where("side = 'train'")
    )
    baseline_df = compute_ranking_metrics(
        train_df.withColumnRenamed("share_late_major_all", "score"), ["fold"]
    )
    for _, folds in (
        models.guarded_cv(spark, medium_data).toPandas().groupby("model_name")
    ):
        assert folds.test_auc.mean() > baseline_df.toPandas().auc.mean() - 0.02
        assert sorted(folds.fold) == [0, 1, 2, 3, 4]
        is_overfit = abs(folds.train_auc.mean() - folds.test_auc.mean()) > 0.05
        assert list(folds.objective) == pytest.approx(
            [0 if is_overfit else folds.test_auc.mean()] * 5
        )
