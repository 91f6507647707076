"""Jobs that build scoring tables with one row per recently billed company.

Saved tables have one column per feature; returned DataFrames pack history features into one array.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.functions.tax_ids import company_id
from duewatch.operators import features
from duewatch.operators.ledger import build_open_ledger
from duewatch.operators.monitoring import compute_training_serving_skew
from duewatch.operators.recency import recently_billed, replay_extracts
from duewatch.operators.tasks import estimate_task_count
from duewatch.plans import defaults
from duewatch.plans.extraction import get_or_create_recent_extract
from duewatch.plans.workspace import FEATURE_INPUTS, LEDGER_INPUTS, Workspace
from duewatch.schemas import LEDGER, LEDGER_KEY, conform_to_schema
from duewatch.sources.scratch import checkpoint
from duewatch.sources.tables import replace_partitions

# Number of replayed invoices that use as much memory as one full feature row.
_INVOICES_PER_FEATURE_ROW = 8


def scoring_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Save the ledger for recently billed branches, including unsettled invoices."""
    return _get_or_build_scoring_ledger(
        Workspace(spark, data_dir, out_dir), as_of, rebuild=True
    )


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    invoices_dir: str | None = None,
) -> DataFrame:
    """Save features for each recently billed company's oldest open invoice (latest if none)."""
    workspace = Workspace(spark, data_dir, out_dir, invoices_dir)
    return features.pack_history(
        get_or_build_scoring_table(workspace, as_of, rebuild=True)
    )


def company_scoring_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Save scoring features from all branches of each recently billed company, as in training."""
    workspace = Workspace(spark, data_dir, out_dir)
    extract_df = recently_billed(
        workspace.input("invoices"), as_of, customer=company_id
    )
    scoring_df = _build_scoring_table(
        workspace, build_open_ledger(extract_df, workspace.calendar)
    )
    return features.pack_history(workspace.save("company_scoring", scoring_df))


def scoring_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = defaults.BACKFILL_DATES,
) -> DataFrame:
    """Backfill point-in-time scoring features, using only data known before each run date."""
    workspace = Workspace(spark, data_dir, out_dir)
    backfill_df = checkpoint(_replay_scoring_tables(workspace, run_dates))
    path = workspace.path("scoring_backfill")
    return features.pack_history(
        replace_partitions(backfill_df, path, "run_date", run_dates)
    )


def training_serving_skew(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = defaults.BACKFILL_DATES,
) -> DataFrame:
    """Compare each feature's serving value on past run dates with its later training value."""
    workspace = Workspace(spark, data_dir)
    serving_df = _replay_scoring_tables(workspace, run_dates)
    training_df = features.with_features(workspace.ledger(), workspace.n_invoices)
    return compute_training_serving_skew(
        serving_df, features.drop_warm_up_rows(training_df), features.HISTORY_FEATURES
    )


def get_or_build_scoring_table(
    workspace: Workspace, as_of: date, rebuild: bool = False
) -> DataFrame:
    """Return the workspace's scoring table for ``as_of``, building it if needed."""
    return workspace.result(
        "scoring",
        workspace.key(FEATURE_INPUTS, as_of),
        lambda: _build_scoring_table(
            workspace, _get_or_build_scoring_ledger(workspace, as_of)
        ),
        rebuild,
    )


def _get_or_build_scoring_ledger(
    workspace: Workspace, as_of: date, rebuild: bool = False
) -> DataFrame:
    ledger_df = workspace.result(
        "scoring_ledger",
        workspace.key(LEDGER_INPUTS, as_of),
        lambda: build_open_ledger(
            get_or_create_recent_extract(workspace, as_of), workspace.calendar
        ),
        rebuild,
    )
    return conform_to_schema(ledger_df, LEDGER, "the scoring ledger")


def _build_scoring_table(workspace: Workspace, ledger_df: DataFrame) -> DataFrame:
    return features.with_profile(
        features.compute_latest_features(ledger_df), workspace.profiles()
    )


def _replay_scoring_tables(
    workspace: Workspace, run_dates: Sequence[date]
) -> DataFrame:
    extracts_df = replay_extracts(workspace.input("invoices"), run_dates)
    max_invoices = workspace.n_invoices * len(run_dates)
    num_tasks = estimate_task_count(
        workspace.spark, max_invoices // _INVOICES_PER_FEATURE_ROW
    )
    if num_tasks:
        extracts_df = extracts_df.repartition(num_tasks, "invoice_id")
    ledgers_df = build_open_ledger(
        extracts_df, workspace.calendar, within=["run_date"], tasks=num_tasks
    )
    return features.compute_latest_features(ledgers_df, within=["run_date"]).selectExpr(
        "run_date", *LEDGER_KEY, "issue_date", "outcome", *features.HISTORY_FEATURES
    )
