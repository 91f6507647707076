"""Jobs that build the ledger from raw invoices and audit the rows dropped during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import audits, ledger
from duewatch.plans.workspace import LEDGER_INPUTS, Workspace


def label_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add company ID, cleaned dates, maturity, delay and payment outcome to each raw invoice."""
    workspace = Workspace(spark, data_dir)
    return ledger.label_invoices(workspace.input("invoices"), workspace.calendar)


def build_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the ledger: the worst settled invoice per company and due date, up to first default."""
    return get_or_build_ledger(Workspace(spark, data_dir, out_dir), rebuild=True)


def get_or_build_ledger(workspace: Workspace, rebuild: bool = False) -> DataFrame:
    """Return the workspace's ledger table, building it if needed."""
    return workspace.result(
        "ledger", workspace.key(LEDGER_INPUTS), workspace.ledger, rebuild
    )


def ledger_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw invoices with the ledger, reporting rows and amounts dropped by each rule."""
    workspace = Workspace(spark, data_dir)
    return audits.build_drop_report(workspace.input("invoices"), workspace.calendar)


def first_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's first unpaid invoice and summarize its subsequent invoices."""
    return audits.find_first_defaults(_settled_invoices(Workspace(spark, data_dir)))


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices that share a company and due date, and what deduplication drops."""
    return audits.find_same_day_conflicts(_settled_invoices(Workspace(spark, data_dir)))


def latest_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest settled invoice and last known payment."""
    return ledger.get_latest_invoices(Workspace(spark, data_dir).ledger())


def sample_companies(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Sample companies deterministically, keeping full histories so features stay correct."""
    return ledger.sample_companies(Workspace(spark, data_dir).ledger(), fraction, seed)


def _settled_invoices(workspace: Workspace) -> DataFrame:
    return ledger.get_settled_invoices(
        workspace.input("invoices"), workspace.calendar, ["invoice_id"]
    )
