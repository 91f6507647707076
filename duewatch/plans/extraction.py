"""Jobs that extract data from the source system and audit the results."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.times import timestamp_ntz_lit
from duewatch.operators import audits
from duewatch.operators.recency import first_recent_day, recently_billed
from duewatch.plans import defaults
from duewatch.plans.workspace import Workspace
from duewatch.schemas import INVOICES, conform_to_schema, require_columns
from duewatch.sources import files
from duewatch.sources.csv_files import read_exported, snapshot_to_csv
from duewatch.sources.database import DatabaseView
from duewatch.sources.inputs import normalize_headers, read_as_found
from duewatch.sources.scratch import scratch_table
from duewatch.sources.tables import COMMIT_MARKER


def extract_billing_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extracted_at: datetime = defaults.EXTRACTED_AT,
    view: DatabaseView | None = None,
) -> DataFrame:
    """Snapshot the billing table, or a database view, to CSV with an extraction timestamp."""
    return _export_snapshot(
        Workspace(spark, data_dir, out_dir), "invoices", extracted_at, view
    )


def extract_account_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extracted_at: datetime = defaults.EXTRACTED_AT,
    view: DatabaseView | None = None,
) -> DataFrame:
    """Snapshot the account table, or a database view, to CSV with an extraction timestamp."""
    return _export_snapshot(
        Workspace(spark, data_dir, out_dir), "fleet_accounts", extracted_at, view
    )


def extract_recent_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extracted_at: datetime = defaults.EXTRACTED_AT,
    view: DatabaseView | None = None,
) -> DataFrame:
    """Write a timestamped CSV snapshot of the history of tax IDs billed in the last seven days.

    Scoring jobs take ``recent_snapshots/DAY`` as their ``invoices_dir``. A rerun for the same day
    and source skips extraction and returns the saved rows with their original timestamp.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    as_of = extracted_at.date()
    csv_dir = workspace.path("recent_snapshots", str(as_of), "invoices.csv")
    source = _view_cache_key(view) if view else files.qualify_path(spark, data_dir)
    marker = {"key": workspace.key([], source)}
    marker_path = files.join(csv_dir, COMMIT_MARKER)
    if files.read_json(spark, marker_path) != marker:
        snapshot_to_csv(
            _read_recent_invoices(workspace, as_of, view), csv_dir, extracted_at
        )
        files.write_json(spark, marker_path, marker)
    return read_exported(spark, csv_dir, INVOICES)


def recent_billing_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    view: DatabaseView | None = None,
) -> DataFrame:
    """Extract and cache the full invoice history of every tax ID billed in the last seven days."""
    return get_or_create_recent_extract(
        Workspace(spark, data_dir, out_dir), as_of, view
    )


def get_or_create_recent_extract(
    workspace: Workspace, as_of: date, view: DatabaseView | None = None
) -> DataFrame:
    """Return the cached extract for ``as_of``, creating it if needed.

    A source table is re-read when it changes; a database view is read only once.
    """
    cache_key = (
        workspace.key([], _view_cache_key(view), as_of)
        if view
        else workspace.key(["invoices"], as_of)
    )
    build = partial(_read_recent_invoices, workspace, as_of, view)
    return workspace.result(f"recent_extracts/{as_of}", cache_key, build)


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the min and max date of every raw timestamp column, to detect typos and gaps."""
    workspace = Workspace(spark, data_dir)
    billing_ranges_df, account_ranges_df = (
        audits.summarize_date_ranges(workspace.input(name), name)
        for name in ("invoices", "fleet_accounts")
    )
    return billing_ranges_df.unionByName(account_ranges_df)


def _export_snapshot(
    workspace: Workspace, table: str, extracted_at: datetime, view: DatabaseView | None
) -> DataFrame:
    spark = workspace.spark
    source_df = (
        view.read(spark) if view else read_as_found(spark, workspace.data_dir, table)
    )
    return snapshot_to_csv(
        source_df, workspace.path("snapshots", f"{table}.csv"), extracted_at
    )


def _read_recent_invoices(
    workspace: Workspace, as_of: date, view: DatabaseView | None
) -> DataFrame:
    if view is None:
        df = read_as_found(workspace.spark, workspace.folder_of("invoices"), "invoices")
    else:
        header_df = view.header(workspace.spark)
        source_names = dict(
            zip(normalize_headers(header_df, INVOICES).columns, header_df.columns)
        )
        require_columns(
            header_df.toDF(*source_names), ["cnpj_frota", "fim_periodo"], view.name
        )
        columns = source_names["cnpj_frota"], source_names["fim_periodo"]
        source_df = view.read_ids_seen_since(
            workspace.spark, *columns, first_recent_day(as_of)
        )
        # Materialize because recently_billed scans its input twice. It also filters out any
        # extra rows the database returned.
        df = scratch_table(source_df)
    df = normalize_headers(df, INVOICES)
    if "data_consulta" not in df.columns:
        df = df.withColumn("data_consulta", timestamp_ntz_lit(as_of))
    return recently_billed(conform_to_schema(df, INVOICES, "invoices"), as_of)


def _view_cache_key(view: DatabaseView) -> tuple[str, str]:
    return view.connection["url"], view.name
