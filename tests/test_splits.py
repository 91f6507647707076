"""Tests for out-of-time and stratified random splits."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from duewatch.operators import splits
from duewatch.plans import datasets, datasets_sql
from tests.builders import day, make_df
from tests.compare import assert_matches_sql


def labelled_rows(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "string(id DIV 360) AS company_id",
        "date_add(DATE '2022-01-01', int(id % 360)) AS due_date",
        f"int(id < {positives}) AS label",
    )


def test_rows_due_on_the_cutoff_are_out_of_time(spark):
    rows = [(day(f"2023-01-0{n}"), "early") for n in (1, 2, 3, 4, 5, 6, 6, 7)]
    df = make_df(spark, rows, "due_date date, outcome string")
    assert splits.compute_cutoff_date(df) == day("2023-01-06")
    split_rows = splits.with_split(df, day("2023-01-06")).collect()
    assert [row.split for row in split_rows] == ["dev"] * 5 + ["oot"] * 3
    assert splits.compute_cutoff_date(df.limit(0)) is None


@pytest.mark.parametrize(("negatives", "positives"), [(200_003, 1_001), (3, 1), (7, 0)])
def test_holdout_and_folds_are_exactly_stratified_by_label(spark, negatives, positives):
    df = splits.with_fold(
        splits.with_holdout_side(labelled_rows(spark, negatives, positives))
    )
    sides, folds = Counter(), Counter()
    for label, side, fold, n in df.groupBy("label", "side", "fold").count().collect():
        sides[label, side] += n
        folds[label, fold] += n
    for label, n in enumerate((negatives, positives)):
        assert (sides[label, "train"], sides[label, "val"]) == (n // 2, n - n // 2)
        assert [folds[label, k] for k in range(5)] == [
            n // 5 + (k < n % 5) for k in range(5)
        ]


def test_fold_assignment_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = labelled_rows(spark, 6_000, 1_200)
    assignments = sorted(splits.with_fold(df).collect())
    reordered_df = df.orderBy(desc("due_date")).repartition(3)
    assert assignments == sorted(splits.with_fold(reordered_df).collect())
    assert assignments != sorted(splits.with_fold(df, seed=1).collect())
    q1_fold_counts = Counter(row.fold for row in assignments if row.due_date.month <= 3)
    assert all(
        0.16 < n / q1_fold_counts.total() < 0.24 for n in q1_fold_counts.values()
    )


@pytest.mark.parametrize(
    "job", [datasets.stratified_holdout, datasets.stratified_folds]
)
def test_stratified_jobs_return_all_development_rows(spark, small_data, job):
    dev_sql = f"""SELECT company_id, due_date, label FROM ({datasets_sql.OUT_OF_TIME_SPLIT})
              WHERE split = 'dev'"""
    assert_matches_sql(job(spark, small_data).drop("side", "fold"), dev_sql, small_data)
