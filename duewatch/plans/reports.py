"""Jobs that report on the invoice portfolio for the credit and collections teams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import forecasts, ledger, monitoring, portfolio
from duewatch.operators.recency import recently_billed
from duewatch.plans import defaults
from duewatch.plans.workspace import Workspace


def monthly_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice counts and amounts by month and outcome, with the prior month's share."""
    return portfolio.monthly_outcome_mix(Workspace(spark, data_dir).ledger())


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates between the outcomes of each company's consecutive invoices."""
    return portfolio.outcome_transitions(Workspace(spark, data_dir).ledger())


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative default rate by age for each monthly cohort of new companies."""
    return portfolio.vintage_default_curves(Workspace(spark, data_dir).ledger())


def late_rate_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late payment rates for every combination of profile attributes, with subtotals."""
    workspace = Workspace(spark, data_dir)
    return portfolio.late_rate_by_profile(workspace.ledger(), workspace.profiles())


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Group all open invoices into aging buckets by days past due, per state."""
    workspace = Workspace(spark, data_dir)
    return portfolio.receivables_aging(
        _receivables(workspace), workspace.profiles(), as_of
    )


def forecast_collections(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Forecast collections on each company's outstanding balance within 7, 14, 30 and 60 days."""
    return forecasts.expected_collections(
        _receivables(Workspace(spark, data_dir)), as_of
    )


def collection_worklist(
    spark: SparkSession,
    data_dir: str,
    as_of: date = defaults.AS_OF,
    per_state: int = 50,
) -> DataFrame:
    """List the companies with the highest amount at risk for each state's collections team."""
    workspace = Workspace(spark, data_dir)
    extract_df = recently_billed(workspace.input("invoices"), as_of)
    return monitoring.build_collection_worklist(
        ledger.build_open_ledger(extract_df, workspace.calendar),
        workspace.input("live_scores"),
        workspace.profiles(),
        as_of,
        per_state,
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of payment delay per due month and overall."""
    return portfolio.delay_quantiles(_receivables(Workspace(spark, data_dir)))


def approx_billed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed and severely late companies per month and trailing 12 months."""
    return portfolio.billed_company_estimates(_receivables(Workspace(spark, data_dir)))


def _receivables(workspace: Workspace) -> DataFrame:
    labelled_df = ledger.label_invoices(workspace.input("invoices"), workspace.calendar)
    return labelled_df.where(ledger.is_receivable())
