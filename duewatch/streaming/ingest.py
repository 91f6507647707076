"""Streaming ingestion of billing CSV exports and invoice updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators import exports
from duewatch.operators.ledger import label_invoices
from duewatch.plans.refresh import stored_versions
from duewatch.plans.workspace import Workspace
from duewatch.schemas import INVOICES
from duewatch.sources.batch_log import BatchLog
from duewatch.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    for_each_batch,
    read_input_stream,
)


def stream_billing_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each new billing export as a unit, quarantining rejected and malformed lines."""
    workspace = Workspace(spark, data_dir, out_dir)
    layout = exports.BILLING_EXPORT
    log = BatchLog(
        spark, workspace.path("streams", "billing_lines"), layout.judged_schema
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(
            batch_id, exports.validate_lines(batch_df, layout), partition_by=["verdict"]
        )

    csv_stream = read_input_stream(workspace, "invoice_csv", pace)
    for_each_batch(workspace, "billing_lines", csv_stream, ingest_batch, pace)
    return exports.get_accepted_rows(log.read())


def stream_label_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Label incoming invoice versions and append each to a history table exactly once."""
    workspace = Workspace(spark, data_dir, out_dir)
    labelled_stream = labelled_updates(workspace, pace)
    history = BatchLog(
        spark, workspace.path("streams", "invoice_history"), labelled_stream.schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append_unseen(batch_id, batch_df, "update_id")

    for_each_batch(workspace, "invoice_history", labelled_stream, append_batch, pace)
    return history.read()


def stream_invoice_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the stream of daily extracts into the stored invoice table."""
    workspace = Workspace(spark, data_dir, out_dir)
    invoices = stored_versions(workspace, "invoices", "streams")
    update_stream = read_input_stream(workspace, "invoice_updates", pace)
    for_each_batch(
        workspace, "invoices", update_stream, lambda df, _: invoices.upsert(df), pace
    )
    return invoices.read().select(*INVOICES.names)


def labelled_updates(workspace: Workspace, pace: Pace) -> DataFrame:
    """Return the invoice update stream, labelled the same way as a full extract."""
    update_stream = read_input_stream(workspace, "invoice_updates", pace)
    passthrough_columns = ["update_id", "invoice_id", "data_consulta"]
    labelled_stream = label_invoices(
        update_stream, workspace.calendar, passthrough_columns
    )
    return labelled_stream.select(
        *labelled_stream.drop("data_consulta").columns, "data_consulta"
    )
