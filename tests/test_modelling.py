"""Model tests on synthetic data: accuracy, persistence, tuning, selection and explainability."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.util import JavaMLWriter
from pyspark.sql.functions import col, expr, lit

from duewatch.modelling import boosting
from duewatch.modelling.boosting import RiskModel, SingleClassError, TrainingSet
from duewatch.modelling.categories import CategoryRates, rate_name
from duewatch.modelling.design import is_binary, filter_usable_features
from duewatch.modelling.settings import (
    DEPTHWISE,
    LEAFCAPPED,
    DEFAULT_HYPERPARAMETERS,
    Settings,
)
from duewatch.operators.metrics import compute_ranking_metrics
from duewatch.operators.splits import with_fold, with_holdout_side
from duewatch.schemas import MissingColumnError
from duewatch.sources.scratch import checkpoint
from tests.builders import make_df

FEATURES = ["signal", "noise", "flag", "constant", "state"]
SMALL = replace(
    DEFAULT_HYPERPARAMETERS[LEAFCAPPED], trees=3, learning_rate=0.3, column_fraction=1.0
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic data in which only ``signal`` and one state raise the late-payment rate."""

    def uniform_expr(seed):
        return f"pmod(xxhash64({seed}, id), 10000) / 10000"

    return checkpoint(
        spark.range(6_000).selectExpr(
            "string(id) AS company_id",
            "date_add(DATE '2021-01-01', int(id % 540)) AS due_date",
            f"{uniform_expr(1)} AS signal",
            f"if(id % 50 = 0, NULL, {uniform_expr(2)}) AS noise",
            "int(id % 2) AS flag",
            "3 AS constant",
            "get(array('BA', 'MG', 'SP'), int(id % 7 % 4)) AS state",
            f"int({uniform_expr(3)} < signal * signal * 0.6 + if(state = 'MG', 0.4, 0)) AS label",
        )
    )


@pytest.fixture(scope="module")
def held_out(rows):
    return rows.where("company_id % 3 = 0")


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.prepare(rows.where("company_id % 3 > 0"), FEATURES)


@pytest.fixture(scope="module")
def model(training):
    return training.fit(SMALL)


def scores(model, rows):
    return dict(model.score(rows).select("company_id", "score").collect())


def test_model_learns_synthetic_signal(model, held_out):
    assert compute_ranking_metrics(model.score(held_out), []).first().auc > 0.8


def known_states(encoding):
    return sorted(
        row.value for row in encoding.rates.table.where("feature = 'state'").collect()
    )


def test_detects_binary_and_categorical_features(training):
    assert (training.encoding.binary, training.encoding.texts) == (["flag"], ["state"])
    assert known_states(training.encoding) == ["0", "BA", "MG", "SP"]


def test_target_encoding_is_smoothed_and_out_of_fold(spark):
    records = [
        ("a", 0, 1),
        ("a", 1, 1),
        ("a", 1, 0),
        ("A", 2, 0),
        (None, 2, 1),
        ("0", 0, 0),
    ]
    rows = make_df(spark, records, "state string, fold int, label int")
    fold_col = col("fold")

    def encode_out_of_fold(rows):
        rates = CategoryRates.learn(rows, ["state"], fold_col, smoothing=2)
        return rates, [
            row[-1]
            for row in rates.apply_out_of_fold(rows, ["state"], fold_col).collect()
        ]

    rates, encoded = encode_out_of_fold(rows)
    assert encoded == pytest.approx([2 / 4, 2 / 3, 2 / 3, 1 / 2, 1 / 3, 2 / 3])
    new_df = make_df(spark, [("a",), ("A",), ("a ",)], "state string")
    assert dict(rates.apply(new_df, ["state"]).collect()) == {
        "a": 3 / 5,
        "A": 1 / 3,
        "a ": 1 / 2,
    }
    assert encode_out_of_fold(rows.where("fold = 1"))[1] == [None, None]


def test_fits_high_cardinality_feature_without_target_leakage(spark, as_if_large):
    # A third of the rows share one state with a high late rate. The rest each have a unique state.
    df = spark.range(33_000).selectExpr(
        "string(id) AS company_id",
        "DATE '2021-01-01' AS due_date",
        "if(id % 3 = 0, 'SP', string(id)) AS state",
        "int(pmod(xxhash64(id), 10) < if(id % 3 = 0, 8, 2)) AS label",
    )
    training = TrainingSet.prepare(df, ["state"])
    assert training.encoding.rates.table.count() == 22_001
    singletons_df = training.rated.where("state <> 'SP'").withColumnRenamed(
        rate_name("state"), "score"
    )
    assert compute_ranking_metrics(singletons_df, []).first().auc == pytest.approx(
        0.5, abs=0.02
    )

    model = training.fit(SMALL)
    new_df = make_df(spark, [("SP",), ("unseen",)], "state string")
    prior = df.selectExpr("avg(label)").first()[0]
    assert dict(model.encoding.with_rates(new_df).collect())["unseen"] == pytest.approx(
        prior
    )
    scores_by_state = dict(model.score(new_df).collect())
    assert scores_by_state == pytest.approx({"SP": 0.8, "unseen": 0.2}, abs=0.05)


def test_trees_respect_max_leaves(training):
    trees = training.fit(replace(SMALL, max_leaves=5, trees=2)).trees.trees
    assert all(2 <= (tree.numNodes + 1) // 2 <= 5 for tree in trees)


def test_positive_class_weight_increases_scores(training, model, held_out):
    weighted = training.fit(
        replace(DEFAULT_HYPERPARAMETERS[DEPTHWISE], trees=3, positive_weight=8.0)
    )
    assert sum(scores(weighted, held_out).values()) > 1.5 * sum(
        scores(model, held_out).values()
    )


def test_fit_is_independent_of_row_order(rows, training, held_out):
    subsample_params = replace(SMALL, row_fraction=0.5)
    shuffled_df = rows.where("company_id % 3 > 0").orderBy("noise").repartition(5)
    refitted = TrainingSet.prepare(shuffled_df, FEATURES).fit(subsample_params)
    assert scores(refitted, held_out) == scores(
        training.fit(subsample_params), held_out
    )


def test_fit_is_independent_of_cluster_size(rows, held_out, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_PARTITION_ROWS", 1_000)
    scores_per_run = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        training = TrainingSet.prepare(rows.repartition(cores), FEATURES)
        scores_per_run.append(
            scores(training.fit(replace(SMALL, row_fraction=0.5)), held_out)
        )
    assert scores_per_run[0] == scores_per_run[1]


def test_reloaded_model_matches_original_on_unseen_values(
    spark, tmp_path, model, held_out
):
    unseen_df = held_out.withColumns(
        {
            "state": expr("if(flag = 1, 'XX', state)"),
            "flag": lit(9),
            "noise": lit(math.nan),
        }
    )
    model.save(spark, str(tmp_path / "model"))
    reloaded_scores = scores(RiskModel.load(spark, str(tmp_path / "model")), unseen_df)
    assert reloaded_scores == scores(model, unseen_df)
    assert all(0 < score < 1 for score in reloaded_scores.values())


def test_interrupted_save_leaves_previous_pipeline_usable(
    spark, tmp_path, training, model, held_out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    path = str(tmp_path)
    new_model = training.using(["signal"]).fit(SMALL)
    model.save(spark, path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JavaMLWriter, "save", interrupt)
        new_model.save(spark, path)
    predictions = (
        PipelineModel.load(RiskModel.folder(spark, path)).transform(held_out).collect()
    )
    assert {row.company_id: row[-1][1] for row in predictions} == scores(
        model, held_out
    )
    new_model.save(spark, path)
    assert scores(RiskModel.load(spark, path), held_out) == scores(new_model, held_out)


def test_invalid_inputs_raise_descriptive_errors(rows, model):
    for invalid_df in (rows.where("label = 0"), rows.limit(0)):
        with pytest.raises(SingleClassError):
            TrainingSet.prepare(invalid_df, FEATURES).fit(SMALL)
    with pytest.raises(MissingColumnError, match="signal"):
        model.score(rows.drop("signal"))
    with pytest.raises(ValueError, match="unknown model family"):
        Settings("forest")
    with pytest.raises(ValueError, match="max_leaves"):
        replace(SMALL, max_leaves=None)


def test_key_and_outcome_columns_are_excluded_from_features():
    columns = ["state", None, "outcome", "n_invoices", "state", "company_id", "delay"]
    assert filter_usable_features(columns) == ["state", "n_invoices"]
