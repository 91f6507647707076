"""Fleet account jobs: account traits, company profiles and customer relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duewatch.operators import audits, components, profiles
from duewatch.operators.ledger import get_settled_invoices
from duewatch.plans.workspace import Workspace
from duewatch.sources.inputs import read_input


def account_owner_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each owner's job title and flag corporate email addresses."""
    traits = profiles.derive_account_traits(
        read_input(spark, data_dir, "fleet_accounts")
    )
    return traits.select("account_id", "owner_role", "corporate_email")


def account_location_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group infrequent states into one category and flag accounts located in a capital."""
    traits = profiles.derive_account_traits(
        read_input(spark, data_dir, "fleet_accounts")
    )
    return traits.select("account_id", "state", "in_capital")


def build_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save one profile per company: email type, owner role, state and capital flag."""
    return load_or_build_profiles(Workspace(spark, data_dir, out_dir), rebuild=True)


def load_or_build_profiles(workspace: Workspace, rebuild: bool = False) -> DataFrame:
    """Load the workspace's profile table, building it if necessary."""
    key = workspace.key(["fleet_accounts"])
    return workspace.result("profiles", key, workspace.profiles, rebuild)


def normalized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles that ignore case and accents, and flag companies whose profile changes."""
    return profiles.build_normalized_profiles(
        read_input(spark, data_dir, "fleet_accounts")
    )


def tax_id_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all normalized tax IDs, including branches without invoices or an account."""
    return audits.build_tax_id_directory(
        read_input(spark, data_dir, "invoices"),
        read_input(spark, data_dir, "fleet_accounts"),
    )


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies linked by shared owner email addresses, and count each group's defaults."""
    workspace = Workspace(spark, data_dir)
    # Any settled unpaid invoice implies an unpaid ledger row, so skip building the ledger.
    settled = get_settled_invoices(workspace.input("invoices"), workspace.calendar)
    defaulted = settled.where(col("paid_date").isNull()).select("company_id").distinct()
    return components.build_owner_groups(workspace.input("fleet_accounts"), defaulted)
