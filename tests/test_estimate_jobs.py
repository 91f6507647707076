"""Tests for jobs without reference SQL against related exact jobs, and for output sort order."""

import pandas as pd
import pytest

from duewatch.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    features,
    invoices,
)
from duewatch.plans.features_sql import TRAINING_TABLE
from duewatch.plans.invoices_sql import LEDGER
from duewatch.schemas import EXPERIMENT_KEY, LEDGER_KEY
from tests.compare import assert_matches_sql, run_sql

USABLE = "label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)"


def by_experiment(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas().set_index(list(EXPERIMENT_KEY))


def test_approximate_auc_is_close_to_exact_auc_per_split(spark, small_data):
    exact = by_experiment(evaluation_sql.LEADERBOARD, small_data)
    estimates = evaluation.approx_leaderboard(spark, small_data).collect()
    assert len(estimates) == 2 * len(exact)
    for row in estimates:
        assert row.auc == pytest.approx(exact[f"auc_{row.split}"][row[:2]], abs=0.002)


def test_confidence_intervals_contain_out_of_time_auc(spark, small_data):
    exact = by_experiment(evaluation_sql.LEADERBOARD, small_data)
    intervals = evaluation.auc_confidence(spark, small_data, draws=100).collect()
    assert len(intervals) == len(exact)
    for row in intervals:
        assert row.auc_low < row.auc < row.auc_high
        assert row.auc == pytest.approx(exact.auc_oot[row[:2]])


def test_calibration_fits_on_validation_and_evaluates_out_of_time(spark, small_data):
    aggregates = "count(*) FILTER (split = 'val'), avg((score - label) ** 2) FILTER (split = 'oot')"
    sql = f"SELECT model_name, feature_set, {aggregates} FROM scored_rows WHERE {USABLE} GROUP BY ALL"
    expected = by_experiment(sql, small_data)
    result_df = evaluation.calibrate_scores(spark, small_data)
    assert {row[:2]: (row.n_val, row.brier_before) for row in result_df.collect()} == {
        key: pytest.approx(tuple(stats)) for key, stats in expected.iterrows()
    }


def test_bin_edges_are_deciles_of_dev_split(spark, small_data):
    join_sql = f"({TRAINING_TABLE}) NATURAL JOIN ({datasets_sql.OUT_OF_TIME_SPLIT})"
    dev_pdf = (
        run_sql(f"FROM {join_sql} WHERE split = 'dev'", small_data).to_pandas().round(6)
    )
    edges = datasets.approx_feature_bins(spark, small_data).collect()
    assert len(edges) == 138 * 9
    for feature, decile, n_rows, edge in edges:
        assert n_rows == len(dev_pdf)
        assert (dev_pdf[feature] < edge - 2e-6).mean() <= decile / 10 + 0.01
        assert (dev_pdf[feature] <= edge + 2e-6).mean() >= decile / 10 - 0.01


def test_sample_contains_full_ledger_for_about_ten_percent_of_companies(
    spark, medium_data
):
    sample_df = invoices.sample_companies(spark, medium_data)
    sampled_ids = tuple({row.company_id for row in sample_df.collect()})
    n_companies = len(
        run_sql(f"SELECT DISTINCT company_id FROM ({LEDGER})", medium_data)
    )
    assert len(sampled_ids) == pytest.approx(
        n_companies / 10, abs=1.5 * n_companies**0.5
    )
    assert_matches_sql(
        sample_df, f"FROM ({LEDGER}) WHERE company_id IN {sampled_ids}", medium_data
    )


def test_exports_and_splits_are_sorted_across_part_files(
    spark, small_data, tmp_path, as_if_large
):
    features.export_training_csv(spark, small_data, str(tmp_path))
    datasets.out_of_time_split(spark, small_data, str(tmp_path))
    for pattern, reader, sort_columns in [
        ("exports/training/*.csv", pd.read_csv, LEDGER_KEY),
        ("dev/*.parquet", pd.read_parquet, LEDGER_KEY[::-1]),
        ("oot/*.parquet", pd.read_parquet, LEDGER_KEY[::-1]),
    ]:
        part_files = sorted(tmp_path.glob(pattern))
        keys = pd.concat(map(reader, part_files))[list(sort_columns)].values.tolist()
        assert len(part_files) > 1 and keys == sorted(keys)
