"""Test that wide feature rows are processed in small partitions with minimal shuffling."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from duewatch.operators import delays, features, history, joins, tasks
from duewatch.plans import datasets
from duewatch.plans.datasets import out_of_time_split
from duewatch.plans.features import export_training_csv, build_lazy_training_table
from duewatch.plans.scoring import training_serving_skew
from duewatch.plans.workspace import Workspace
from duewatch.sources.scratch import checkpoint
from duewatch.sources.stages import StageStore
from tests.builders import make_invoice, write_inputs
from tests.compare import assert_same_rows


@pytest.fixture
def workspace(spark, tmp_path):
    """Return a workspace containing 200 companies with six invoices each."""
    invoices = [
        make_invoice(
            f"{company}000100",
            f"2023-0{month}-01",
            f"2023-0{month}-{10 + company % 9}",
            f"2023-0{month}-{10 + company * month % 17}",
            invoice_id=10 * company + month,
        )
        for company in range(1, 201)
        for month in range(1, 7)
    ]
    data_dir = write_inputs(tmp_path / "data", invoices=invoices, fleet_accounts=[])
    return Workspace(spark, data_dir, str(tmp_path / "out"))


def max_partition_size(df):
    return max(df.select(spark_partition_id()).toPandas().value_counts())


def test_features_are_built_in_tasks_of_bounded_size(workspace, monkeypatch):
    expected = build_lazy_training_table(workspace).toArrow()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    training_df = build_lazy_training_table(workspace)
    assert max_partition_size(training_df) <= 100
    assert max_partition_size(features.with_features(workspace.ledger())) <= 120
    assert_same_rows(training_df, expected)


def test_feature_plan_does_not_sort_wide_rows(workspace, capsys):
    ledger_df = workspace.ledger()
    features_df = features.with_features(ledger_df)
    features_df.explain("formatted")
    sort_input_widths = re.findall(r"\) Sort\nInput \[(\d+)\]", capsys.readouterr().out)
    assert max(map(int, sort_input_widths)) < 60
    assert_same_rows(
        features_df, delays.with_delay_features(history.with_history(ledger_df))
    )
    features_df.select("n_invoices", "delay_mean_all").explain()
    assert "percentile" not in capsys.readouterr().out


def test_design_matrix_ledger_is_sorted_in_tasks_of_bounded_size(
    workspace, monkeypatch
):
    feature_names = ["tenure_days", "n_invoices"]
    checkpoints = []
    expected = datasets.build_split_rows(workspace, feature_names).toArrow()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        datasets,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[0],
    )
    assert_same_rows(datasets.build_split_rows(workspace, feature_names), expected)
    assert max_partition_size(*checkpoints) <= 120


def shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_join_shuffles_profiles_even_if_features_have_fewer_partitions(
    spark, workspace, monkeypatch, capsys
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    exchange_columns = shuffled_columns(
        build_lazy_training_table(Workspace(session, workspace.data_dir)), capsys
    )
    assert "owner_role" in exchange_columns and exchange_columns.isdisjoint(
        features.HISTORY_FEATURES
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the input row count of each salted shuffle join."""
    counts, salted_join = [], joins.salted_join

    def salted_join_spy(df, *args):
        counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    return counts


def test_splits_are_sorted_in_tasks_of_bounded_size(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 150)
    split_df = out_of_time_split(spark, workspace.data_dir, workspace.out_dir)
    parts = [
        pq.read_table(file).to_pylist()
        for file in sorted(tmp_path.glob("out/dev/part-*"))
    ]
    keys = [(row["due_date"], row["company_id"]) for part in parts for row in part]
    assert keys == sorted(keys)
    assert (
        max(map(len, parts))
        <= 200
        < len(keys)
        == split_df.where("split = 'dev'").count()
    )


def test_export_is_sorted_in_tasks_of_bounded_size(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 150)
    export_training_csv(spark, workspace.data_dir, workspace.out_dir)
    files = sorted(tmp_path.glob("out/exports/training/part-*"))
    parts = [file.read_text().splitlines()[1:] for file in files]
    lines = [line for part in parts for line in part]
    assert lines == sorted(lines)
    assert (
        max(map(len, parts)) <= 200 < len(lines) == workspace.saved("training").count()
    )


def test_training_serving_skew_does_not_shuffle_training_features(
    spark, workspace, as_if_large, monkeypatch, capsys
):
    run_dates = [date(2023, 5, 3), date(2023, 6, 3)]
    expected = training_serving_skew(spark, workspace.data_dir, run_dates).toArrow()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    skew_df = training_serving_skew(spark, workspace.data_dir, run_dates)
    skew_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "trained#" in columns for columns in exchange_inputs
    )
    assert set(expected["n_pairs"].to_pylist()) == {200}
    assert_same_rows(skew_df, expected)


def codecs(directory):
    files = directory.rglob("part-*.parquet")
    return {pq.read_metadata(file).row_group(0).column(0).compression for file in files}


def test_stages_use_zstd_compression(spark, tmp_path):
    StageStore(spark, str(tmp_path), "build").run("numbers", lambda: spark.range(1_000))
    assert codecs(tmp_path) == {"ZSTD"}


def test_results_use_zstd_compression(spark, tmp_path):
    Workspace(spark, None, str(tmp_path)).result(
        "numbers", "key", lambda: spark.range(1_000)
    )
    assert codecs(tmp_path) == {"ZSTD"}
