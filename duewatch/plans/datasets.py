"""Jobs that split the training table and screen its features before model training."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, nvl2, struct

from duewatch.modelling import design
from duewatch.modelling.categories import (
    SMOOTHING,
    CategoryRates,
    rate_name,
    fill_missing_text,
)
from duewatch.operators import screening, splits
from duewatch.operators.delays import with_tenure
from duewatch.operators.features import (
    FEATURES,
    HISTORY_FEATURES,
    TEXT_FEATURES,
    drop_warm_up_rows,
    build_training_rows,
)
from duewatch.operators.tasks import in_order, estimate_task_count
from duewatch.plans import defaults
from duewatch.plans.features import TRAINING_TABLE, get_or_build_training_table
from duewatch.plans.workspace import Workspace
from duewatch.schemas import LEDGER_KEY
from duewatch.sources.scratch import checkpoint, scratch_table


def out_of_time_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label the training table and save it as development and out-of-time splits by due date."""
    workspace = Workspace(spark, data_dir, out_dir)
    get_or_build_training_table(workspace)
    dev_df, oot_df = load_or_build_splits(workspace, rebuild=True)
    return dev_df.unionByName(oot_df).select(
        *LEDGER_KEY, "status", "label", "split", "cutoff_date"
    )


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and status distribution of the development and out-of-time splits."""
    return splits.build_split_report(_build_split_keys(Workspace(spark, data_dir)))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the development rows into two halves, stratified by label."""
    dev_df = filter_dev_rows(_build_split_keys(Workspace(spark, data_dir)))
    return splits.with_holdout_side(dev_df.select(*LEDGER_KEY, "label"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the development rows to five folds, stratified by label."""
    dev_df = filter_dev_rows(_build_split_keys(Workspace(spark, data_dir)))
    return splits.with_fold(dev_df.select(*LEDGER_KEY, "label"))


def detect_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature on the development split and flag the categorical ones."""
    dev_df = build_split_rows(Workspace(spark, data_dir), FEATURES, dev_only=True)
    return screening.describe_features(dev_df, FEATURES)


def design_matrix(
    spark: SparkSession, data_dir: str, feature_set: str = defaults.FEATURE_SET
) -> DataFrame:
    """Build the design matrix for one feature set from the training table, with nulls filled."""
    workspace = Workspace(spark, data_dir)
    features = load_feature_list(workspace, feature_set)
    return design.build_design_matrix(build_split_rows(workspace, features), features)


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Save each category's smoothed late rate and return every training row's target encodings.

    Rates are fitted on the development split, whose rows are encoded out-of-fold. Out-of-time rows
    use the saved rates, falling back to the overall rate for unseen categories.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    fold = col("fold")
    df = scratch_table(build_split_rows(workspace, TEXT_FEATURES))
    dev_df = splits.with_fold(filter_dev_rows(df))
    path = workspace.path("category_rates")
    encoder = CategoryRates.learn(dev_df, TEXT_FEATURES, fold, smoothing)
    encoder.save(path)

    df = dev_df.unionByName(df.where(col("split") == "oot"), allowMissingColumns=True)
    df = CategoryRates.load(spark, path).apply(df, TEXT_FEATURES)
    df = df.withColumnsRenamed(
        {rate_name(name): f"saved_{name}" for name in TEXT_FEATURES}
    )
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            fill_missing_text(name).alias("value"),
            *["split", "label", "fold"],
            col(f"saved_{name}").alias("saved_rate"),
            nvl2(fold, rate_name(name), f"saved_{name}").alias("encoded"),
        )
        for name in TEXT_FEATURES
    ]
    encoded_df = encoder.apply_out_of_fold(df, TEXT_FEATURES, fold)
    return encoded_df.select(*LEDGER_KEY, inline(array(*feature_structs)))


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history feature's univariate AUC and KS for late versus current invoices."""
    dev_df = build_split_rows(
        Workspace(spark, data_dir), HISTORY_FEATURES, dev_only=True
    )
    return screening.single_feature_metrics(dev_df, HISTORY_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each history feature's drift (PSI) between the development and out-of-time splits."""
    df = build_split_rows(Workspace(spark, data_dir), HISTORY_FEATURES)
    return screening.feature_drift(df, HISTORY_FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between history features to find redundant ones."""
    dev_df = build_split_rows(
        Workspace(spark, data_dir), HISTORY_FEATURES, dev_only=True
    )
    return screening.feature_correlations(scratch_table(dev_df), HISTORY_FEATURES)


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decile edges of every history feature, for binning and monitoring."""
    dev_df = build_split_rows(
        Workspace(spark, data_dir), HISTORY_FEATURES, dev_only=True
    )
    return screening.decile_edges(dev_df, HISTORY_FEATURES)


def load_or_build_splits(
    workspace: Workspace, rebuild: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the saved training table's development and out-of-time splits, sorted by due date."""
    cache_key = workspace.key_of_saved([TRAINING_TABLE])
    training_df = workspace.required(TRAINING_TABLE)
    df = splits.with_split(training_df, splits.compute_cutoff_date(training_df))

    def load_or_build(split: str) -> DataFrame:
        build = partial(
            in_order, df.where(col("split") == split), "due_date", "company_id"
        )
        return workspace.result(split, cache_key, build, rebuild)

    return load_or_build("dev"), load_or_build("oot")


def build_split_rows(
    workspace: Workspace, features: Sequence[str], dev_only: bool = False
) -> DataFrame:
    """Build training rows with label, split and ``features``, which are recomputed on each read."""
    n_tasks = estimate_task_count(workspace.spark, workspace.n_invoices)
    tenure_df = checkpoint(with_tenure(workspace.ledger(n_tasks)))
    ledger_df = tenure_df.drop("tenure_days")
    cutoff = splits.compute_cutoff_date(drop_warm_up_rows(tenure_df))
    if dev_only:
        # Filtering early is safe: an invoice never affects the features of those due before it.
        ledger_df = ledger_df.where(col("due_date") < cutoff)
    training_df = build_training_rows(ledger_df, workspace.profiles(), features)
    return splits.with_split(training_df, cutoff).selectExpr(
        *LEDGER_KEY, "label", "split", *features
    )


def filter_dev_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the development split."""
    return df.where(col("split") == "dev")


def load_feature_list(workspace: Workspace, feature_set: str) -> list[str]:
    """Return the names of the usable features in ``feature_set``."""
    row = (
        workspace.input("feature_lists")
        .where(col("feature_set") == feature_set)
        .first()
    )
    if row is None:
        raise LookupError(f"feature_lists has no feature set {feature_set!r}")
    return design.filter_usable_features(row.features)


def _build_split_keys(workspace: Workspace) -> DataFrame:
    """Build the same rows as ``build_split_rows`` without features, reading only the ledger."""
    df = checkpoint(
        drop_warm_up_rows(with_tenure(workspace.ledger())).select(
            *LEDGER_KEY, "outcome"
        )
    )
    return splits.with_split(df, splits.compute_cutoff_date(df))
