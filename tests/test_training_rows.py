"""Test that training rows aggregated in Arrow batches match Spark window function results."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from duewatch.functions.outcomes import PAID_OUTCOMES, UNPAID
from duewatch.operators import features
from duewatch.plans import datasets
from duewatch.plans.workspace import Workspace
from duewatch.schemas import LEDGER, LEDGER_KEY, PROFILES
from duewatch.sources.tables import small_table
from tests.builders import make_invoice, write_inputs

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def ledger(spark):
    """Return a synthetic ledger with date gaps, nulls and amounts exceeding double precision."""
    rng, rows = random.Random(0), []
    for company in range(30):
        due_date = date(1969, 6, 1)
        for _ in range(rng.choice([1, 3, 20, 90])):
            due_date += timedelta(rng.choice([1, 1, 7, 29, 30, 31, 121]))
            is_paid = company != 5 and rng.random() < 0.9
            cents = 10**18 - 1 if company == 7 else rng.randint(-500, 10**7)
            row = {
                "company_id": f"c{company}",
                "due_date": due_date,
                "issue_date": due_date - timedelta(rng.randint(1, 45)),
                "maturity_date": due_date + timedelta(rng.randint(8, 40)),
                "amount": Decimal(cents).scaleb(-2) if rng.random() < 0.9 else None,
                "txn_count": rng.choice([None, 0, 3, 2**31 - 1]),
                "delay": rng.randint(-9, 300) if is_paid else None,
                "outcome": rng.choice(PAID_OUTCOMES) if is_paid else UNPAID,
            }
            rows.append(row)
    return small_table(spark, rows, LEDGER)


@pytest.fixture(scope="module")
def profiles(spark):
    return small_table(
        spark, [{"company_id": f"c{n}", "state": "SP"} for n in range(9)], PROFILES
    )


@pytest.fixture(scope="module")
def by_windows(ledger, profiles):
    training_df = features.build_training_table(
        features.with_features(ledger), profiles
    )
    return training_df.dtypes, sorted(training_df.collect())


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_all_features_match_window_implementation(
    spark, ledger, profiles, by_windows, batch_rows
):
    original_batch_rows = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, batch_rows)
    try:
        training_df = features.build_training_rows(ledger, profiles)
        assert (training_df.dtypes, sorted(training_df.collect())) == by_windows
    finally:
        spark.conf.set(BATCH_ROWS, original_batch_rows)


@pytest.mark.parametrize(
    "wanted",
    [[], ["state", "delay_slope_60d", "share_early_30d", "amount_ratio_early_30_90"]],
)
def test_feature_subset_matches_full_table(ledger, profiles, by_windows, wanted):
    columns = [*LEDGER_KEY, "outcome", *wanted]
    df = features.build_training_rows(ledger, profiles, wanted)
    assert df.columns == columns
    assert sorted(df.collect()) == [
        tuple(row[name] for name in columns) for row in by_windows[1]
    ]


def test_empty_ledger_produces_no_rows(ledger, profiles):
    assert features.build_training_rows(ledger.limit(0), profiles).collect() == []


def test_model_input_plan_has_no_window_or_post_aggregation_shuffle(
    spark, tmp_path, capsys
):
    invoices = [make_invoice("1000100", "2023-01-01", "2023-01-10", "2023-01-11")]
    workspace = Workspace(
        spark, write_inputs(tmp_path, invoices=invoices, fleet_accounts=[])
    )
    datasets.build_split_rows(
        workspace, ["n_early_30d", "delay_median_all", "state"]
    ).explain()
    plan = capsys.readouterr().out
    post_aggregation_plan = plan.partition("MapInArrow")[0]
    assert "Window" not in plan
    assert not any(
        operator in post_aggregation_plan for operator in ("Exchange", "Sort", "Join")
    )
