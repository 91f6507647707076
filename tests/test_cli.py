"""Tests for the command-line interface."""

import inspect
from datetime import date

from duewatch import cli
from duewatch.plans import extraction_sql
from tests.compare import assert_matches_sql


def test_job_runs_and_reuses_saved_extract(spark, small_data, tmp_path):
    argv = [
        "recent_billing_extract",
        "--data-dir",
        small_data,
        "--out-dir",
        str(tmp_path),
    ]
    cli.main([*argv, "--as-of", "2023-06-01"])
    extract_files = set((tmp_path / "recent_extracts").rglob("*.parquet"))
    cli.main([*argv, "--as-of", "2023-06-01", "--result", str(tmp_path / "rows")])
    assert extract_files and extract_files == set(
        (tmp_path / "recent_extracts").rglob("*.parquet")
    )
    expected_sql = extraction_sql.recent_extract_sql("invoices", date(2023, 6, 1))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "rows")), expected_sql, small_data
    )
