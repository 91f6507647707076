"""Jobs that compute invoice features from each company's payment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duewatch.operators import delays, features, history
from duewatch.operators.tasks import in_order
from duewatch.plans import defaults
from duewatch.plans.accounts import load_or_build_profiles
from duewatch.plans.invoices import get_or_build_ledger
from duewatch.plans.workspace import FEATURE_INPUTS, LEDGER_INPUTS, Workspace
from duewatch.schemas import LEDGER_KEY
from duewatch.session import meanwhile
from duewatch.sources.csv_files import export_csv
from duewatch.sources.stages import StageStore

TRAINING_TABLE = "training"


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes known as of each invoice's issue date, with shares and ratios."""
    return _build_feature_family(Workspace(spark, data_dir), history.COUNTS)


def history_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts by outcome and horizon as of each invoice's issue date, with ratios."""
    return _build_feature_family(Workspace(spark, data_dir), history.AMOUNTS)


def history_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transactions by outcome and horizon as of each invoice's issue date."""
    return _build_feature_family(Workspace(spark, data_dir), history.TRANSACTIONS)


def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenure and the mean, median, spread and trend of prior delays for each invoice."""
    features_df = delays.with_delay_features(Workspace(spark, data_dir).ledger())
    return features_df.selectExpr(*LEDGER_KEY, *delays.DELAY_FEATURES)


def leak_free_delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay statistics using only payments made before each invoice was issued."""
    return delays.compute_leak_free_statistics(Workspace(spark, data_dir).ledger())


def monthly_company_history(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Snapshot every company's payment counts at each month start, including unbilled months."""
    return history.compute_monthly_counts(
        Workspace(spark, data_dir).ledger(), lit(as_of)
    )


def training_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the training table: each settled invoice with its outcome, history and profile.

    The table has one column per feature; the returned rows pack the history into one array.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return features.pack_history(
        build_training_table_in_stages(workspace, rebuild=True)
    )


def resume_feature_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted feature build and report which stages were reused."""
    workspace = Workspace(spark, data_dir, out_dir)
    stages = features.build_in_stages(
        get_or_build_ledger(workspace), feature_stage_store(workspace)
    )
    return features.build_stage_report(stages)


def export_training_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the training table as CSV sorted by company and due date, for use in other tools."""
    workspace = Workspace(spark, data_dir, out_dir)
    sorted_df = in_order(get_or_build_training_table(workspace), *LEDGER_KEY)
    return features.pack_history(
        export_csv(sorted_df, workspace.path("exports", TRAINING_TABLE))
    )


def build_training_table_in_stages(
    workspace: Workspace, rebuild: bool = False
) -> DataFrame:
    """Build the training table with checkpoints, so a restart loses at most one feature family."""
    stage_store = feature_stage_store(workspace)

    def build() -> DataFrame:
        with meanwhile(
            workspace.spark, lambda: load_or_build_profiles(workspace)
        ) as profiles_future:
            *_, last_stage = features.build_in_stages(
                get_or_build_ledger(workspace), stage_store
            )
        return features.build_training_table(last_stage.rows, profiles_future.result())

    training_df = workspace.result(
        TRAINING_TABLE, workspace.key(FEATURE_INPUTS), build, rebuild
    )
    stage_store.discard()
    return training_df


def feature_stage_store(workspace: Workspace) -> StageStore:
    """Return the feature stage store for the workspace's current ledger."""
    return StageStore(
        workspace.spark, workspace.path("stages"), workspace.key(LEDGER_INPUTS)
    )


def get_or_build_training_table(workspace: Workspace) -> DataFrame:
    """Return the workspace's training table, building it in a single pass on a cache miss."""
    cache_key = workspace.key(FEATURE_INPUTS)
    return workspace.result(
        TRAINING_TABLE, cache_key, lambda: build_lazy_training_table(workspace)
    )


def build_lazy_training_table(workspace: Workspace) -> DataFrame:
    """Build the training table as a single lazy plan so that Spark can prune unused features."""
    features_df = features.with_features(workspace.ledger(), workspace.n_invoices)
    return features.build_training_table(features_df, workspace.profiles())


def _build_feature_family(workspace: Workspace, measure: history.Measure) -> DataFrame:
    features_df = history.with_history(
        workspace.ledger(), [measure], workspace.n_invoices
    )
    return features_df.selectExpr(*LEDGER_KEY, *measure.features)
