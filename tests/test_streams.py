"""Test streaming jobs against batch SQL with out-of-order, overlapping batches and crashes."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from duewatch.modelling.boosting import RiskModel
from duewatch.operators import features
from duewatch.operators.ledger import build_open_ledger
from duewatch.plans import csv_loads_sql
from duewatch.plans.workspace import Workspace
from duewatch.streaming import ingest, monitoring, rescoring, results_sql
from duewatch.streaming.feeds import Pace
from tests.builders import (
    copy_inputs,
    append_input_file,
    make_invoice,
    shuffled_parts,
    write_inputs,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

EXPECTED = {
    ingest.stream_billing_csv: csv_loads_sql.BILLING_ROWS,
    ingest.stream_label_invoices: results_sql.LABELLED_UPDATES,
    ingest.stream_invoice_upserts: results_sql.CURRENT_INVOICES,
    monitoring.stream_recently_billed: results_sql.RECENTLY_BILLED_BY_DAY,
    monitoring.stream_overdue_invoices: results_sql.OVERDUE_INVOICES,
    monitoring.stream_score_outcomes: results_sql.SCORES_WITH_PAYMENTS,
    rescoring.stream_scoring_features: results_sql.CURRENT_FEATURES,
}


@contextmanager
def crash_before_the_checkpoint():
    """Fail a micro-batch after its writes but before its commit, so a restart replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("made-up crash")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


def make_input_batches(source_dir):
    """Split each streamed table into two batches.

    CSV export files are kept whole, and the later files go in the first batch.
    """
    lines = pq.read_table(Path(source_dir, "invoice_csv.parquet"))
    file_ids = sorted(set(lines["file_id"].to_pylist()))
    is_later_file = pc.field("file_id") >= file_ids[len(file_ids) // 2]
    parts_by_table = {
        "invoice_csv": [lines.filter(is_later_file), lines.filter(~is_later_file)],
        "invoice_updates": shuffled_parts(source_dir, "invoice_updates", 2),
        "live_scores": shuffled_parts(source_dir, "live_scores", 2),
    }
    return [dict(zip(parts_by_table, parts)) for parts in zip(*parts_by_table.values())]


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_stream_matches_batch_sql_after_reordering_and_replay(
    spark, small_data, tmp_path, job
):
    data_dir = copy_inputs(small_data, tmp_path / "data", "invoices", "holidays")
    out_dir = str(tmp_path / "out")
    first_batch, second_batch = make_input_batches(small_data)
    for name, part in first_batch.items():
        append_input_file(data_dir, name, part)
    job(spark, data_dir, out_dir)
    for name, part in second_batch.items():
        append_input_file(data_dir, name, part)
    with crash_before_the_checkpoint():
        job(spark, data_dir, out_dir)
    assert_matches_sql(job(spark, data_dir, out_dir), EXPECTED[job], small_data)


def test_invoice_becomes_overdue_as_event_time_advances(spark, tmp_path):
    def make_update(update_id, invoice_id, extracted_at, paid=None):
        fields = {
            "update_id": update_id,
            "invoice_id": invoice_id,
            "data_consulta": extracted_at,
        }
        return make_invoice("1000100", "2023-07-20", "2023-08-01", paid, **fields)

    steps = [
        (make_update(1, 1, "2023-08-09 00:00"), []),
        (make_update(2, 2, "2023-08-10 06:00", paid="2023-08-01"), [(1, 7)]),
        (make_update(3, 1, "2023-08-09 12:00", paid="2023-08-09"), []),
    ]
    data_dir = write_inputs(tmp_path / "data")
    for row, expected in steps:
        staging_dir = write_inputs(tmp_path / "staged", invoice_updates=[row])
        append_input_file(
            data_dir,
            "invoice_updates",
            pq.read_table(Path(staging_dir, "invoice_updates.parquet")),
        )
        overdue_df = monitoring.stream_overdue_invoices(
            spark, data_dir, str(tmp_path / "out")
        )
        assert overdue_df.select("invoice_id", "days_overdue").collect() == expected


def test_running_stream_ingests_new_files(spark, small_data, tmp_path):
    data_dir = copy_inputs(small_data, tmp_path / "data", "holidays")
    first_batch, second_batch = shuffled_parts(small_data, "invoice_updates", 2)
    append_input_file(data_dir, "invoice_updates", first_batch)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "checkpoints" / "invoice_history" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(
            ingest.stream_label_invoices, spark, data_dir, str(tmp_path), trigger
        )
        try:
            wait_for_batch(0)
            append_input_file(data_dir, "invoice_updates", second_batch)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), results_sql.LABELLED_UPDATES, small_data)


def test_streamed_scores_equal_batch_scores(spark, small_data, tmp_path):
    tables = ("invoices", "holidays", "fleet_accounts", "feature_lists")
    data_dir = copy_inputs(small_data, tmp_path / "data", *tables)
    for part in shuffled_parts(small_data, "invoice_updates", 2):
        append_input_file(data_dir, "invoice_updates", part)
    streamed_df = rescoring.stream_model_scores(
        spark, data_dir, str(tmp_path), Pace(files_per_batch=1)
    )

    workspace = Workspace(spark, small_data)
    invoices_df = spark.createDataFrame(
        run_sql(results_sql.CURRENT_INVOICES, small_data)
    )
    features_df = features.compute_latest_features(
        build_open_ledger(invoices_df, workspace.calendar)
    )
    (model_dir,) = (tmp_path / "models").iterdir()
    model = RiskModel.load(spark, str(model_dir))
    expected_df = model.score(features.with_profile(features_df, workspace.profiles()))
    assert_same_rows(streamed_df, expected_df.select(streamed_df.columns))
