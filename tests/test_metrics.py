"""Tests for metrics, estimates and calibration against reference calculations."""

import numpy as np
import pytest

from duewatch.operators import calibration, estimates, metrics
from duewatch.plans import evaluation, evaluation_sql, reports, reports_sql
from tests.builders import make_df
from tests.compare import assert_matches_sql, run_sql

NAN = float("nan")


def make_scored_df(spark, **groups):
    rows = [
        (name, str(index // 4), float(score), int(label))
        for name, (scores, labels) in groups.items()
        for index, (score, label) in enumerate(zip(scores, labels))
    ]
    return make_df(
        spark, rows, "name string, company_id string, score double, label int"
    )


def collect_by_key(df, key_column="name"):
    return {row[key_column]: row for row in df.collect()}


def pairwise_auc(scores, labels, weights):
    concordance = (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]) / 2 + 0.5
    )
    pos_weights = weights[..., labels == 1]
    neg_weights = weights[..., labels == 0]
    return (
        ((pos_weights @ concordance) * neg_weights).sum(-1)
        / pos_weights.sum(-1)
        / neg_weights.sum(-1)
    )


def test_ranking_metrics_match_hand_computed_values(spark, as_if_large):
    scored_df = make_scored_df(
        spark,
        mixed=([0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1, 0, 1, 0, 1, 0]),
        inverted=([0.9, 0.1], [0, 1]),
        tied=([0.5] * 4, [1, 0, 0, 0]),
        all_late=([0.2, 0.7], [1, 1]),
        none_late=([0.2], [0]),
    )
    actual = collect_by_key(
        metrics.compute_ranking_metrics(scored_df, ["name"]).select(
            "name", *metrics.METRICS
        )
    )
    assert actual["mixed"][1:] == pytest.approx(
        (0.722222, 0.333333, 0.755556), abs=1e-6
    )
    assert actual["inverted"][1:] == (0, 0, 0.5)
    assert actual["tied"][1:] == (0.5, 0, 0.25)
    assert actual["all_late"][1:] == actual["none_late"][1:] == (None, None, None)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (evaluation.score_curves, evaluation_sql.SCORE_CURVES),
        (evaluation.metrics_by_segment, evaluation_sql.METRICS_BY_SEGMENT),
    ],
    ids=["curves", "segments"],
)
def test_results_match_sql_when_groups_span_partitions(
    spark, small_data, as_if_large, job, sql
):
    assert_matches_sql(job(spark, small_data), sql, small_data)


def test_approximate_metrics_are_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(0)
    risk = rng.random(30_000)
    is_late = rng.random(30_000) < risk**3
    scored_df = make_scored_df(
        spark,
        spread=(risk, is_late),
        squeezed=(0.5 + risk * 1e-9, is_late),
        mostly_tied=(np.where(abs(risk - 0.6) < 0.3, 0.6, risk), is_late),
        rare=(risk, rng.random(30_000) < risk**900),
        none_late=(risk[:50], [0] * 50),
    )
    exact = collect_by_key(metrics.compute_ranking_metrics(scored_df, ["name"]))
    estimated = collect_by_key(estimates.approximate_metrics(scored_df, ["name"]))
    tolerances = {
        "n_rows": 0,
        "n_positive": 0,
        "auc": 0.0013,
        "ks": 0.0025,
        "aucpr": 0.013,
    }
    for name, row in exact.items():
        for metric, tolerance in tolerances.items():
            assert estimated[name][metric] == pytest.approx(
                row[metric], abs=tolerance
            ), (name, metric)


def test_auc_intervals_match_reference_bootstrap(spark):
    rng = np.random.default_rng(1)
    company_ids = np.arange(320) // 4
    scores = np.round(rng.random(80)[company_ids] * 0.8 + rng.random(320) * 0.2, 2)
    labels = (rng.random(80)[company_ids] < scores).astype(int)
    scored_df = make_scored_df(spark, model=(scores, labels), none_late=([0.3], [0]))
    (actual,) = estimates.bootstrap_auc_intervals(
        scored_df, ["name"], draws=400, seed=0
    ).collect()

    bootstrap_aucs = pairwise_auc(
        scores, labels, rng.poisson(1.0, (20_000, 80))[:, company_ids]
    )
    low, high = np.quantile(bootstrap_aucs, [0.025, 0.975])
    assert actual.n_companies == 80
    assert actual.auc == pytest.approx(pairwise_auc(scores, labels, np.ones(320)))
    assert (actual.auc_low, actual.auc_high) == pytest.approx(
        (low, high), abs=(high - low) / 8
    )
    rerun_df = estimates.bootstrap_auc_intervals(
        scored_df.repartition(3), ["name"], draws=400, seed=0
    )
    assert rerun_df.collect() == [actual]


def test_calibration_minimizes_regularized_log_loss(spark):
    rng = np.random.default_rng(2)
    risk = rng.random(3_000)
    groups = {
        "inflated": (risk, rng.random(3_000) < risk**2),
        "separable": (risk, risk > 0.9),
        "extremes": (np.array([0.0, 1.0, 1.0]), np.array([1, 0, 1])),
        "none_late": (risk[:40], np.zeros(40)),
    }
    coefficients = collect_by_key(
        calibration.fit_calibration(make_scored_df(spark, **groups), ["name"])
    )
    for name, (scores, labels) in groups.items():
        clipped = np.clip(scores, 1e-6, 1 - 1e-6)
        logits = np.log(clipped / (1 - clipped))
        _, slope, intercept = coefficients[name]
        errors = 1 / (1 + np.exp(-(slope * logits + intercept))) - labels
        assert (errors @ logits + slope, errors.sum() + intercept) == pytest.approx(
            (0, 0), abs=1e-6
        )


def test_calibration_is_fitted_on_validation_rows_only(spark):
    rows = [
        ("a", "val", 0.5, 0),
        ("a", "val", 0.5, 1),
        ("a", "oot", 0.9, 0),
        ("b", "oot", 0.9, 0),
    ]
    scored_df = make_df(
        spark, rows, "name string, split string, score double, label int"
    )
    (actual,) = calibration.build_calibration_report(scored_df, ["name"]).collect()
    assert actual[1:] == pytest.approx((2, 1, 0, 0, 0.81, 0.25))


def test_approximate_distinct_company_counts_are_within_tolerance(spark, medium_data):
    estimated = collect_by_key(
        reports.approx_billed_companies(spark, medium_data), "issue_month"
    )
    exact = run_sql(reports_sql.EXACT_BILLED_COMPANIES, medium_data).to_pylist()
    assert len(estimated) == len(exact)
    for expected in exact:
        actual = estimated[expected.pop("issue_month")]
        assert actual.n_rows == expected.pop("n_rows")
        assert {name: actual[name] for name in expected} == pytest.approx(
            expected, rel=0.05, abs=2
        )
