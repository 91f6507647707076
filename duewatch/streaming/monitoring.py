"""Streaming jobs that monitor scoring workload, overdue invoices and score outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, unix_date

from duewatch.functions.numbers import is_probability
from duewatch.functions.times import timestamp_ntz_lit
from duewatch.operators import ledger, recency
from duewatch.operators.joins import lookup_join
from duewatch.operators.monitoring import (
    match_scores_to_payments,
    filter_candidate_payments,
    filter_candidate_scores,
)
from duewatch.operators.upkeep import VersionTable, distinct_values
from duewatch.plans.workspace import Workspace
from duewatch.schemas import INVOICES, LEDGER_KEY
from duewatch.sources.batch_log import BatchLog
from duewatch.sources.stored_table import PART, StoredTable
from duewatch.sources.tables import small_table
from duewatch.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    for_each_batch,
    read_input_stream,
)
from duewatch.streaming.ingest import labelled_updates

_OVERDUE_COLUMNS = ["invoice_id", *LEDGER_KEY, "maturity_date", "amount"]

# Initial as-of time, used until the first row is processed.
_MIN_TIMESTAMP = "0001-01-01 00:00:00"


def stream_recently_billed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count the invoices, branches and companies eligible for scoring on each day."""
    workspace = Workspace(spark, data_dir, out_dir)
    raw_stream = read_input_stream(workspace, "invoice_updates", pace)
    update_stream = raw_stream.select("invoice_id", "cnpj_frota", "fim_periodo")
    event_log = BatchLog(
        spark, workspace.path("streams", "billed_on"), recency.SIGHTINGS
    )
    increment_log = BatchLog(
        spark, workspace.path("streams", "recent_counts"), recency.DAILY_COUNTS
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        events_by_week = recency.sightings(batch_df).hint("rebalance", "week")
        new_events = event_log.append(batch_id, events_by_week, partition_by=["week"])
        prior_events = recency.sightings_near(event_log.before(batch_id), new_events)
        increment_log.append(
            batch_id, recency.count_increases(prior_events, new_events)
        )

    for_each_batch(workspace, "recent_counts", update_stream, update_counts, pace)
    totals = [F.sum(name).alias(name) for name in recency.DAILY_COUNTS.names[1:]]
    return increment_log.read().groupBy("run_date").agg(*totals)


def stream_overdue_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track unpaid invoices past maturity, removing those that are later paid or extended.

    The as-of time is the latest extraction time seen, so an invoice can become overdue without
    being updated. Open invoices are partitioned by maturity week. The result covers the partitions
    up to the as-of time, so it grows as that time advances, and a micro-batch rewrites only the
    partitions of the invoices it changes.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    calendar = workspace.calendar
    invoice_table = VersionTable(
        spark, workspace.path("streams", "overdue", "invoices"), "invoice_id"
    )
    open_table = StoredTable(spark, workspace.path("streams", "overdue", "open"))

    def get_open_invoices(invoices: DataFrame) -> DataFrame:
        labelled_df = ledger.label_invoices(
            invoices.where(col("data_pagamento").isNull()), calendar
        )
        week = _week_number(col("maturity_date")).alias(PART)
        return labelled_df.where(ledger.is_receivable()).select(*_OVERDUE_COLUMNS, week)

    def apply_changes(old_df: DataFrame, new_df: DataFrame) -> None:
        max_extracted_at = greatest(
            F.max("data_consulta"), timestamp_ntz_lit(open_table.notes["clock"])
        )
        affected_weeks = distinct_values(
            get_open_invoices(old_df.unionByName(new_df)), col(PART)
        )
        existing_df = open_table.read(col(PART).isin(affected_weeks))
        unchanged_df = lookup_join(
            existing_df, new_df.select("invoice_id"), ["invoice_id"], "left_anti"
        )
        merged_df = unchanged_df.withColumn(
            PART, _week_number(col("maturity_date"))
        ).union(get_open_invoices(new_df))
        new_as_of_time = new_df.agg(max_extracted_at.cast("string")).first()[0]
        open_table.replace(
            merged_df.hint("rebalance", PART), affected_weeks, clock=new_as_of_time
        )

    if not open_table.exists:
        invoice_table.start(small_table(spark, [], INVOICES), 0)
        open_table.overwrite(
            get_open_invoices(invoice_table.read()), clock=_MIN_TIMESTAMP
        )
    update_stream = read_input_stream(workspace, "invoice_updates", pace)
    for_each_batch(
        workspace,
        "overdue",
        update_stream,
        lambda df, _: invoice_table.upsert(df, apply_changes),
        pace,
    )
    as_of_time = timestamp_ntz_lit(open_table.notes["clock"])
    as_of_date = as_of_time.cast("date")
    overdue_df = open_table.read(col(PART) <= _week_number(as_of_date)).where(
        ledger.is_mature(as_of_time)
    )
    return overdue_df.withColumn(
        "days_overdue", calendar.days_between(col("due_date"), as_of_date)
    )


def stream_score_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join the score stream to the payment stream, regardless of which side arrives first."""
    workspace = Workspace(spark, data_dir, out_dir)
    score_stream = read_input_stream(workspace, "live_scores", pace).where(
        is_probability(col("score"))
    )
    is_payment = (col("billing_mode") == ledger.CREDIT_BILLING_MODE) & col(
        "paid_date"
    ).isNotNull()
    payment_stream = (
        labelled_updates(workspace, pace)
        .where(is_payment)
        .select(
            "update_id", "invoice_id", *LEDGER_KEY, "delay", "outcome", "data_consulta"
        )
    )
    score_log = BatchLog(
        spark, workspace.path("streams", "sent_scores"), score_stream.schema
    )
    payment_log = BatchLog(
        spark, workspace.path("streams", "payments"), payment_stream.schema
    )
    schema = match_scores_to_payments(score_log.before(0), payment_log.before(0)).schema
    match_log = BatchLog(spark, workspace.path("streams", "score_outcomes"), schema)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_scores = score_log.append_unseen(
            batch_id, batch_df.dropna(subset="score_id"), "score_id"
        )
        new_payments = payment_log.append_unseen(
            batch_id, batch_df.dropna(subset="update_id"), "update_id"
        )
        # Each pair is emitted exactly once, in the micro-batch where its later side arrives.
        all_payments = payment_log.before(batch_id + 1)
        matched_df = match_scores_to_payments(
            new_scores, filter_candidate_payments(all_payments, new_scores)
        )
        if batch_id > 0:
            prior_scores = filter_candidate_scores(
                score_log.before(batch_id), new_payments
            )
            matched_df = matched_df.unionByName(
                match_scores_to_payments(prior_scores, new_payments)
            )
        match_log.append(batch_id, matched_df)

    combined_stream = score_stream.unionByName(payment_stream, allowMissingColumns=True)
    for_each_batch(workspace, "score_outcomes", combined_stream, join_batch, pace)
    return match_log.read()


def _week_number(date_col: Column) -> Column:
    return floor(unix_date(date_col) / 7).cast("int")
