"""Jobs that load CSV exports of the billing and account views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import exports
from duewatch.operators.ledger import build_settled_ledger
from duewatch.operators.profiles import build_company_profiles
from duewatch.plans.workspace import Workspace
from duewatch.sources.csv_files import export_csv

_LAYOUTS = {
    "invoice_csv": exports.BILLING_EXPORT,
    "account_csv": exports.ACCOUNT_EXPORT,
}


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each export file's header and check that the required columns are present."""
    workspace = Workspace(spark, data_dir)
    billing, accounts = (
        exports.check_headers(workspace.input(table), layout)
        for table, layout in _LAYOUTS.items()
    )
    return billing.unionByName(accounts)


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted, skipped, refused and rejected lines in each export file."""
    workspace = Workspace(spark, data_dir)
    billing, accounts = (
        exports.build_load_report(workspace.input(table), layout)
        for table, layout in _LAYOUTS.items()
    )
    return billing.unionByName(accounts)


def read_billing_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the billing exports into typed rows, quarantining invalid lines with a reason."""
    return _load(Workspace(spark, data_dir, out_dir), "invoice_csv")


def read_account_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the account exports into typed rows, quarantining invalid lines with a reason."""
    return _load(Workspace(spark, data_dir, out_dir), "account_csv")


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all exports and list the rejected lines so they can be corrected at the source."""
    workspace = Workspace(spark, data_dir, out_dir)
    billing, accounts = (
        exports.get_rejected_lines(_load_or_parse_lines(workspace, table), layout)
        for table, layout in _LAYOUTS.items()
    )
    return billing.unionByName(accounts)


def ledger_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a cleaned ledger from the billing exports and write it as CSV."""
    workspace = Workspace(spark, data_dir, out_dir)
    ledger = build_settled_ledger(_load(workspace, "invoice_csv"), workspace.calendar)
    return export_csv(ledger, workspace.path("exports", "ledger"))


def profiles_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build company profiles from the account exports and write them as CSV."""
    workspace = Workspace(spark, data_dir, out_dir)
    profiles = build_company_profiles(_load(workspace, "account_csv"))
    return export_csv(profiles, workspace.path("exports", "profiles"))


def _load(workspace: Workspace, table: str) -> DataFrame:
    return exports.get_accepted_rows(_load_or_parse_lines(workspace, table))


def _load_or_parse_lines(workspace: Workspace, table: str) -> DataFrame:
    """Parse lines once and save them partitioned by ``verdict``; accepted rows form the typed table."""
    layout = _LAYOUTS[table]
    validated = exports.validate_lines(workspace.input(table), layout)
    return workspace.save(f"loads/{layout.source}", validated, partition_by=["verdict"])
