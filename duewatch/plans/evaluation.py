"""Jobs that evaluate experiments from their stored predictions and hyperparameter tuning logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duewatch.functions.numbers import is_probability
from duewatch.operators import calibration, estimates, metrics, monitoring, trials
from duewatch.plans.workspace import Workspace
from duewatch.schemas import EXPERIMENT_KEY
from duewatch.sources.inputs import read_input

_SPLIT_KEY = [*EXPERIMENT_KEY, "split"]


def leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save every experiment's exact AUC, KS and average precision on its held-out predictions."""
    return _load_or_build_leaderboard(Workspace(spark, data_dir, out_dir), rebuild=True)


def approx_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC, KS and average precision without sorting, for very large prediction sets."""
    scored_df = _load_predictions(spark, data_dir, *metrics.HELD_OUT_SPLITS)
    metrics_df = estimates.approximate_metrics(scored_df, _SPLIT_KEY)
    return metrics_df.select(*_SPLIT_KEY, "n_rows", "n_positive", *metrics.METRICS)


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's full ROC and precision-recall curves, and flag the KS cutoff."""
    return metrics.compute_score_curves(_load_predictions(spark, data_dir), _SPLIT_KEY)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each experiment's gains table: late rate, lift and cumulative recall per decile."""
    return metrics.build_gains_table(_load_predictions(spark, data_dir), _SPLIT_KEY)


def score_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each out-of-time score occurs, to detect models with few distinct scores."""
    scored_df = read_input(spark, data_dir, "scored_rows")
    oot_df = scored_df.where((col("split") == "oot") & is_probability(col("score")))
    return metrics.compute_score_frequencies(oot_df, EXPERIMENT_KEY)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's out-of-time metrics by due month, state and owner role."""
    profiles_df = Workspace(spark, data_dir).profiles()
    return monitoring.compute_metrics_by_segment(
        _load_predictions(spark, data_dir, "oot"), profiles_df
    )


def auc_confidence(
    spark: SparkSession, data_dir: str, draws: int = 1000, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each out-of-time AUC.

    The intervals help assess whether the champion's lead is significant.
    """
    scored_df = _load_predictions(spark, data_dir, "oot")
    return estimates.bootstrap_auc_intervals(scored_df, EXPERIMENT_KEY, draws, seed)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probability calibration per experiment and evaluate it on the out-of-time split."""
    scored_df = _load_predictions(spark, data_dir, *metrics.HELD_OUT_SPLITS)
    return calibration.build_calibration_report(scored_df, EXPERIMENT_KEY)


def live_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest live scores against actual payment outcomes, by due month."""
    workspace = Workspace(spark, data_dir)
    return monitoring.backtest_live_scores(
        workspace.ledger(), workspace.input("live_scores")
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tuning trial's five folds, setting its objective to zero if it overfits."""
    summary_df = trials.summarise_folds(read_input(spark, data_dir, "tuning_trials"))
    return summary_df.drop("params", "train_auc", "test_auc", "overfit")


def best_parameters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the hyperparameters of each experiment's best trial, for refitting."""
    best_trials_df = _load_or_build_best_trials(
        Workspace(spark, data_dir, out_dir), rebuild=True
    )
    return trials.flatten_settings(best_trials_df)


def pick_champion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the best experiment by out-of-time AUC, with its hyperparameters and features."""
    return trials.flatten_settings(load_champion(Workspace(spark, data_dir, out_dir)))


def load_champion(workspace: Workspace) -> DataFrame:
    """Return the top experiment on the saved leaderboard, with its saved hyperparameters.

    The leaderboard is computed from the stored predictions.
    """
    leaderboard_df = _load_or_build_leaderboard(workspace)
    best_trials_df = _load_or_build_best_trials(workspace)
    return trials.champion(
        leaderboard_df, best_trials_df, workspace.input("feature_lists")
    )


def _load_or_build_leaderboard(
    workspace: Workspace, rebuild: bool = False
) -> DataFrame:
    return workspace.result(
        "leaderboard",
        workspace.key(["scored_rows"]),
        lambda: metrics.build_leaderboard(workspace.input("scored_rows")).drop(
            "n_val", "n_oot"
        ),
        rebuild,
    )


def _load_or_build_best_trials(
    workspace: Workspace, rebuild: bool = False
) -> DataFrame:
    return workspace.result(
        "best_parameters",
        workspace.key(["tuning_trials"]),
        lambda: trials.best_trials(
            trials.summarise_folds(workspace.input("tuning_trials"))
        ),
        rebuild,
    )


def _load_predictions(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Load the valid stored predictions for ``splits``, or for all splits if none are given."""
    scored_df = metrics.filter_valid_scores(read_input(spark, data_dir, "scored_rows"))
    return scored_df.where(col("split").isin(*splits)) if splits else scored_df
