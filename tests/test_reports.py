"""Tests of profiles, reports and screening on inputs small enough to verify by hand."""

import math
from decimal import Decimal

import pytest

from duewatch.operators import delays, history, metrics, monitoring, portfolio
from duewatch.operators.forecasts import expected_collections
from duewatch.operators.ledger import label_invoices, build_settled_ledger
from duewatch.operators.profiles import build_company_profiles
from duewatch.plans import scoring
from duewatch.schemas import INPUT_TABLES, INVOICES, PROFILES
from duewatch.sources.scratch import checkpoint
from duewatch.sources.tables import small_table
from tests.builders import CALENDAR, day, make_df, make_invoice, write_inputs

# Synthetic companies. The first pays one invoice a day early, pays one seven days late and
# leaves one unpaid. The second pays on time.
SAMPLE_INVOICES = [
    make_invoice(
        "1000100", "2023-01-02", "2023-01-10", "2023-01-09", 100, 1, invoice_id=1
    ),
    make_invoice(
        "1000100", "2023-02-24", "2023-03-01", "2023-03-10", 200, 2, invoice_id=2
    ),
    make_invoice("1000100", "2023-03-20", "2023-03-30", None, 400, 4, invoice_id=3),
    make_invoice(
        "2000100", "2023-01-02", "2023-01-20", "2023-01-20", 50, 5, invoice_id=4
    ),
]
JANUARY = day("2023-01-01")
MARCH = day("2023-03-01")


def make_ledger(spark, invoices):
    return checkpoint(
        build_settled_ledger(small_table(spark, invoices, INVOICES), CALENDAR)
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return make_ledger(spark, SAMPLE_INVOICES)


@pytest.fixture(scope="module")
def profiles(spark):
    return small_table(spark, [{"company_id": "00.000.001", "state": "SP"}], PROFILES)


def test_profile_mode_breaks_ties_by_smallest_value_and_ignores_nulls(spark):
    states_by_company = {
        1: ["SP", "MG"],
        2: ["SP", "SP", "MG"],
        3: [None, None, "SP"],
        4: [None],
    }
    accounts = [
        {"cnpj": f"{company}000100", "modalidade": 1, "estado": state}
        for company, states in states_by_company.items()
        for state in states
    ]
    profiles_df = build_company_profiles(
        small_table(spark, accounts, INPUT_TABLES["fleet_accounts"])
    )
    assert [row.state for row in sorted(profiles_df.collect())] == [
        "MG",
        "SP",
        "SP",
        None,
    ]


def test_shares_and_ratios_treat_zero_denominator_as_one(ledger):
    first, _, third, _ = sorted(history.with_history(ledger).collect())
    assert {
        first[name] for measure in history.MEASURES for name in measure.features
    } == {0}
    assert (
        third.share_early_all,
        third.share_early_30d,
        third.share_late_major_30d,
    ) == (0.5, 0, 1)
    assert (third.txn_early_60d, third.txn_early_90d, third.txn_late_major_30d) == (
        0,
        1,
        2,
    )
    assert (third.txn_ratio_early_30_60, third.txn_ratio_late_major_30_60) == (0, 1)
    assert (third.amount_ratio_early_30_90, third.amount_ratio_late_major_30_90) == (
        0,
        1,
    )


def test_delay_statistics_exclude_earlier_invoice_until_paid(spark):
    due_and_paid = [
        ("01-03", "01-04"),
        ("01-05", "07-06"),
        ("01-10", "01-13"),
        ("01-17", "01-19"),
    ]
    invoice_dates = [
        ("2023-01-02", f"2023-{due}", f"2023-{paid}") for due, paid in due_and_paid
    ]
    invoice_dates += [
        ("2023-07-03", "2023-07-10", "2023-07-10"),
        ("2023-07-07", "2023-07-11", None),
    ]
    ledger_df = make_ledger(
        spark, [make_invoice("1000100", *dates) for dates in invoice_dates]
    )
    *_, before, after = sorted(delays.compute_leak_free_statistics(ledger_df).collect())
    assert (before.n_hidden, before.delay_median_all, before.delay_slope_all) == (
        1,
        2,
        0.5,
    )
    assert (after.n_known, after.n_hidden, after.delay_median_all) == (4, 1, 2.5)


def test_monthly_outcome_mix(ledger):
    outcome_mix = {
        row[:2]: row[2:] for row in portfolio.monthly_outcome_mix(ledger).collect()
    }
    assert len(outcome_mix) == 10
    assert outcome_mix[MARCH, "late_major"] == (1, 1, 200, 0.5, 7, None)
    assert outcome_mix[JANUARY, "unpaid"] == (0, 0, 0, 0, None, None)


def test_roll_rates_pair_successive_invoices(ledger):
    assert sorted(portfolio.outcome_transitions(ledger).collect()) == [
        (JANUARY, "early", "late_major", 1, 1, 50),
        (JANUARY, "late_major", "unpaid", 1, 1, 29),
    ]


def test_vintage_curves_include_companies_no_longer_billed(ledger):
    assert sorted(portfolio.vintage_default_curves(ledger).collect()) == [
        (JANUARY, 0, 2, 2, 0, 0),
        (JANUARY, 1, 2, 0, 0, 0),
        (JANUARY, 2, 2, 1, 1, 0.5),
    ]


def test_late_rates_have_subtotals(ledger, profiles):
    rates_df = portfolio.late_rate_by_profile(ledger, profiles)
    subtotal_filter = (
        "corporate_email = '(all)' AND owner_role = '(all)' AND in_capital = '(all)'"
    )
    assert {
        row.state: row[4:] for row in rates_df.where(subtotal_filter).collect()
    } == {
        "SP": (3, 1, 2, 1, 2 / 3),
        "(none)": (1, 1, 0, 0, 0),
        "(all)": (4, 2, 2, 1, 0.5),
    }


def test_receivables_aging_deduplicates_open_invoices(spark, profiles):
    labelled_df = label_invoices(
        small_table(spark, SAMPLE_INVOICES * 2, INVOICES), CALENDAR
    )
    for as_of, bucket in [("2023-04-29", "1_30"), ("2023-04-30", "31_60")]:
        aging_df = portfolio.receivables_aging(labelled_df, profiles, day(as_of))
        assert aging_df.collect() == [("SP", bucket, 1, 1, 400)]


def test_backfill_ignores_payments_after_run_date(spark, tmp_path):
    data_dir = write_inputs(tmp_path, invoices=SAMPLE_INVOICES)
    run_dates = [day("2023-03-02"), day("2023-03-21")]
    backfill_rows = sorted(
        scoring.scoring_backfill(spark, data_dir, run_dates=run_dates).collect()
    )
    assert [(str(row.due_date), row.outcome) for row in backfill_rows] == [
        ("2023-03-01", "unpaid"),
        ("2023-03-30", "unpaid"),
    ]


def test_training_serving_skew_ignores_rounding_and_unmatched_rows(spark):
    schema = "company_id string, due_date date, x double"
    serving_df = make_df(spark, [(company, MARCH, 1000.0) for company in "abc"], schema)
    training_df = make_df(
        spark, [("a", MARCH, 1000.0005), ("b", MARCH, 1004.0)], schema
    )
    skew_df = monitoring.compute_training_serving_skew(
        serving_df.selectExpr("*", "due_date AS run_date"), training_df, ["x"]
    )
    assert skew_df.collect() == [(MARCH, "x", 3, 2, 1, 2, 4)]


def test_curves_and_deciles_group_tied_scores(spark):
    scored_df = make_df(
        spark, [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "score double, label int"
    )
    scored_df = scored_df.selectExpr("'m' AS name", "*")
    assert [
        row[1:]
        for row in sorted(metrics.compute_score_curves(scored_df, ["name"]).collect())
    ] == [
        (1, 0.9, 1, 0, 0.5, 0, 1, True),
        (2, 0.5, 2, 1, 1, 0.5, 2 / 3, False),
        (3, 0.1, 2, 2, 1, 1, 0.5, False),
    ]
    gains_df = metrics.build_gains_table(scored_df, ["name"]).select(
        "decile", "n_rows", "lift", "captured"
    )
    assert sorted(gains_df.collect()) == [(1, 1, 2, 0.5), (3, 2, 1, 1), (8, 1, 0, 1)]


def test_open_invoices_lower_payment_probability(spark):
    # At age two days, one of four at-risk invoices was paid; at five days, one of the remaining two.
    dates = [
        ("03-01", "03-03"),
        ("03-01", "03-06"),
        ("03-01", None),
        ("07-27", "08-01"),
    ]
    dates += [("07-30", None), ("03-01", "01-01")]
    invoices = [
        make_invoice(
            "1000100",
            "2023-02-01",
            f"2023-{due}",
            paid and f"2023-{paid}",
            invoice_id=n,
        )
        for n, (due, paid) in enumerate(dates)
    ]
    unpaid_duplicate = {**invoices[0], "data_pagamento": None}
    credit = {"valor_total": Decimal(-5)}
    raw_df = small_table(
        spark,
        [*invoices, invoices[4], unpaid_duplicate, invoices[4] | credit],
        INVOICES,
    )
    forecast_df = expected_collections(
        label_invoices(raw_df, CALENDAR), day("2023-07-31"), [1, 2, 4, 5]
    )
    expected = {1: 0, 2: 25, 4: 25, 5: 100 * (1 - 3 / 4 * 1 / 2)}
    assert {row[1:] for row in forecast_df.collect()} == {
        (n, 2, 200, x) for n, x in expected.items()
    }
    assert expected_collections(
        label_invoices(raw_df.limit(0), CALENDAR), MARCH
    ).isEmpty()
