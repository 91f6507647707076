"""Streaming jobs that refresh each company's features or score when its invoices change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duewatch.modelling.boosting import RiskModel
from duewatch.modelling.settings import LEAFCAPPED, DEFAULT_HYPERPARAMETERS
from duewatch.operators import features
from duewatch.operators.ledger import build_open_ledger
from duewatch.operators.upkeep import CompanyTable
from duewatch.plans import defaults
from duewatch.plans.accounts import load_or_build_profiles
from duewatch.plans.models import fit_on_development_rows, model_path
from duewatch.plans.refresh import stored_versions
from duewatch.plans.workspace import Workspace
from duewatch.schemas import LEDGER_KEY
from duewatch.sources import files
from duewatch.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    for_each_batch,
    read_input_stream,
)


def stream_scoring_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each company's scoring features as invoices and payments arrive."""
    columns = [*LEDGER_KEY, "issue_date", "outcome", *features.HISTORY_FEATURES]
    workspace = Workspace(spark, data_dir, out_dir)
    features_df = _maintain_feature_table(
        workspace, "live_features", lambda df: df.selectExpr(*columns), pace
    )
    return features.pack_history(features_df)


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore a company with a saved model whenever the stream changes its payment history.

    Uses the model in ``model_dir``, defaulting to the workspace's leaf-capped model, which is
    fitted only once. Restarting after the model, accounts or holidays change rescores all companies.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model_dir = model_dir or _default_model(workspace)
    model = RiskModel.load(spark, model_dir)
    profiles = load_or_build_profiles(workspace)

    def score(features_df: DataFrame) -> DataFrame:
        return model.score(features.with_profile(features_df, profiles)).select(
            *LEDGER_KEY, "score"
        )

    cache_key = workspace.key(["fleet_accounts"], files.fingerprint(spark, model_dir))
    return _maintain_feature_table(workspace, "live_scores", score, pace, cache_key)


def _maintain_feature_table(
    workspace: Workspace,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    pace: Pace,
    recipe: str = "",
) -> DataFrame:
    """Maintain the table ``name`` by applying ``transform`` to each company's latest features."""
    invoices = stored_versions(workspace, "invoices", f"streams/{name}")
    table = CompanyTable(workspace.spark, workspace.path("streams", name, "companies"))
    recipe += workspace.calendar.fingerprint

    def build_output(invoices_df: DataFrame) -> DataFrame:
        return transform(
            features.compute_latest_features(
                build_open_ledger(invoices_df, workspace.calendar)
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        invoices.upsert(batch_df, table.note_versions)
        table.catch_up(lambda companies: build_output(invoices.rows_of(companies)))

    table.start(lambda: build_output(invoices.read()), invoices, recipe=recipe)
    for_each_batch(
        workspace,
        name,
        read_input_stream(workspace, "invoice_updates", pace),
        process_batch,
        pace,
    )
    return table.read()


def _default_model(workspace: Workspace) -> str:
    path = model_path(workspace, "models", LEAFCAPPED, defaults.FEATURE_SET)
    if RiskModel.folder(workspace.spark, path) is None:
        model, _ = fit_on_development_rows(
            workspace, defaults.FEATURE_SET, DEFAULT_HYPERPARAMETERS[LEAFCAPPED]
        )
        model.save(workspace.spark, path)
    return path
