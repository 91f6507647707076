"""Jobs that fit, cross-validate, backtest and explain individual models on one feature set."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrays_zip, col, dense_rank, posexplode

from duewatch.functions.outcomes import risk_label
from duewatch.modelling import experiments, racing, tuning
from duewatch.modelling.boosting import RiskModel, TrainingSet
from duewatch.modelling.explain import explain, feature_effects
from duewatch.modelling.settings import (
    DEPTHWISE,
    FULL_BUDGET,
    LEAFCAPPED,
    DEFAULT_HYPERPARAMETERS,
    Effort,
    Settings,
)
from duewatch.operators import features as feature_tables
from duewatch.operators.splits import with_holdout_side
from duewatch.operators.trials import (
    best_trials,
    flatten_settings,
    is_best,
    trial_report,
)
from duewatch.plans import defaults
from duewatch.plans.datasets import filter_dev_rows, load_feature_list, build_split_rows
from duewatch.plans.scoring import get_or_build_scoring_table
from duewatch.plans.workspace import FEATURE_INPUTS, Workspace
from duewatch.schemas import LEDGER_KEY, MODEL_SETTINGS
from duewatch.sources.scratch import scratch_table
from duewatch.sources.stages import StageStore

# Each family's maximum tree count in the search space, using small trees, and the evaluation step.
LONGEST = (
    replace(DEFAULT_HYPERPARAMETERS[DEPTHWISE], trees=600, max_depth=2),
    replace(DEFAULT_HYPERPARAMETERS[LEAFCAPPED], trees=500, max_leaves=4),
)
CURVE_STEP = 10


def fit_boosted_depthwise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = defaults.FEATURE_SET,
    settings: Settings = DEFAULT_HYPERPARAMETERS[DEPTHWISE],
) -> DataFrame:
    """Fit and save a depth-limited model with late invoices upweighted; score out-of-time rows."""
    return _score_out_of_time(
        Workspace(spark, data_dir, out_dir), feature_set, settings
    )


def fit_boosted_leafcapped(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = defaults.FEATURE_SET,
    settings: Settings = DEFAULT_HYPERPARAMETERS[LEAFCAPPED],
) -> DataFrame:
    """Fit and save a model with a maximum leaf count per tree; score out-of-time rows."""
    return _score_out_of_time(
        Workspace(spark, data_dir, out_dir), feature_set, settings
    )


def guarded_cv(
    spark: SparkSession, data_dir: str, feature_set: str = defaults.FEATURE_SET
) -> DataFrame:
    """Cross-validate each family's default hyperparameters; zero the objective if they overfit."""
    train = _build_cv_training_set(Workspace(spark, data_dir), feature_set)
    trials = [
        tuning.Trial(trial_id, settings, feature_set, train.encoding.features)
        for trial_id, settings in enumerate(DEFAULT_HYPERPARAMETERS.values(), start=1)
    ]
    folds = posexplode(arrays_zip("n_fit", "n_test", "train_auc", "test_auc"))
    return (
        experiments.judge_trials(tuning.cross_validate(train, trials))
        .select("model_name", folds.alias("fold", "result"), "objective")
        .select("model_name", "fold", "result.*", "objective")
    )


def tune_parameters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = defaults.FEATURE_SET,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Tune each family's hyperparameters on the overfit-penalized objective and save the trials.

    Rerunning with the same ``out_dir`` resumes an interrupted search, skipping saved trials.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    cache_key = workspace.key([*FEATURE_INPUTS, "feature_lists"], feature_set, effort)
    stages = StageStore(spark, workspace.path("stages"), cache_key)

    def run_search() -> DataFrame:
        train = _build_cv_training_set(workspace, feature_set)
        return experiments.search(
            train, {feature_set: train.encoding.features}, effort, stages
        )

    trials_df = workspace.result(f"tuning/{feature_set}/trials", cache_key, run_search)
    workspace.result(
        f"tuning/{feature_set}/best", cache_key, lambda: best_trials(trials_df)
    )
    stages.discard()
    summary_cols = [
        "train_mean",
        "test_mean",
        "train_std",
        "test_std",
        "objective",
        "is_best",
    ]
    return trial_report(trials_df).select(
        "model_name", "trial_no", *MODEL_SETTINGS.names, *summary_cols
    )


def race_parameters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = defaults.FEATURE_SET,
    effort: Effort = FULL_BUDGET,
) -> DataFrame:
    """Tune each family in rounds, pruning unpromising trials, and save the best trials.

    Returns one row per round (``heat``), trial and evaluated number of ``trees``. ``is_best`` marks
    each family's best trial in the final round, which one trial reaches unless ``effort`` sets more
    finalists. Rerunning with the same ``out_dir`` resumes an interrupted run, skipping saved fits.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    effort = replace(effort, finalists=effort.finalists or 1)
    cache_key = workspace.key([*FEATURE_INPUTS, "feature_lists"], feature_set, effort)
    stages = StageStore(spark, workspace.path("stages"), cache_key)

    def run_search() -> DataFrame:
        train = _build_cv_training_set(workspace, feature_set)
        trials = tuning.plan_search({feature_set: train.encoding.features}, effort)
        return racing.race(train, trials, effort.finalists, stages)

    rounds_df = workspace.result(f"racing/{feature_set}/heats", cache_key, run_search)
    final_round_df = experiments.judge_trials(racing.final_of(rounds_df))
    workspace.result(
        f"racing/{feature_set}/best", cache_key, lambda: best_trials(final_round_df)
    )
    stages.discard()
    trial_no = dense_rank().over(Window.partitionBy("model_name").orderBy("starter_id"))
    is_best_trial = (col("heat") == racing.FINAL) & is_best(
        ["model_name", "heat"], "trial_id"
    )
    return flatten_settings(rounds_df).select(
        "model_name",
        "heat",
        trial_no.alias("trial_no"),
        "drawn_trees",
        *MODEL_SETTINGS.names,
        "n_folds",
        "train_mean",
        "test_mean",
        "objective",
        is_best_trial.alias("is_best"),
    )


def tree_count_curves(
    spark: SparkSession, data_dir: str, feature_set: str = defaults.FEATURE_SET
) -> DataFrame:
    """Compute each family's training and validation AUC by tree count and flag the best count."""
    workspace = Workspace(spark, data_dir)
    features = load_feature_list(workspace, feature_set)
    dev_df = scratch_table(build_split_rows(workspace, features, dev_only=True))
    return experiments.auc_by_tree_count(dev_df, features, LONGEST, CURVE_STEP)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    feature_set: str = defaults.FEATURE_SET,
    settings: Settings = DEFAULT_HYPERPARAMETERS[LEAFCAPPED],
) -> DataFrame:
    """Retrain on invoices settled by the start of each quarter and evaluate on that quarter."""
    workspace = Workspace(spark, data_dir)
    features = load_feature_list(workspace, feature_set)
    features_df = feature_tables.with_features(workspace.ledger(), workspace.n_invoices)
    eligible_df = feature_tables.drop_warm_up_rows(features_df)
    labelled_df = feature_tables.with_profile(eligible_df, workspace.profiles()).select(
        *LEDGER_KEY,
        "maturity_date",
        risk_label(col("outcome")).alias("label"),
        *features,
    )
    return experiments.walk_forward(scratch_table(labelled_df), features, settings)


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = defaults.AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Decompose each recently billed company's score into additive feature contributions.

    Loads the model from ``model_dir`` if given; otherwise fits a new leaf-capped model.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if model_dir:
        model = RiskModel.load(spark, model_dir)
    else:
        model, _ = fit_on_development_rows(
            workspace, defaults.FEATURE_SET, DEFAULT_HYPERPARAMETERS[LEAFCAPPED]
        )
    return explain(model, get_or_build_scoring_table(workspace, as_of), ["company_id"])


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    feature_set: str = defaults.FEATURE_SET,
    settings: Settings = DEFAULT_HYPERPARAMETERS[LEAFCAPPED],
) -> DataFrame:
    """Measure each feature's effect on a model's out-of-time scores and performance."""
    model, out_of_time_df = fit_on_development_rows(
        Workspace(spark, data_dir), feature_set, settings
    )
    return feature_effects(model, out_of_time_df)


def fit_on_development_rows(
    workspace: Workspace, feature_set: str, settings: Settings
) -> tuple[RiskModel, DataFrame]:
    """Fit a model on the development split and return it with the held-out out-of-time rows."""
    features = load_feature_list(workspace, feature_set)
    split_df = scratch_table(build_split_rows(workspace, features))
    model = TrainingSet.prepare(filter_dev_rows(split_df), features).fit(settings)
    return model, split_df.where(col("split") == "oot")


def model_path(workspace: Workspace, subdir: str, family: str, feature_set: str) -> str:
    """Return a model's path. Its name comes from the data, so it is escaped as one path segment."""
    return workspace.path(subdir, quote(f"{family}_{feature_set}", safe=""))


def _score_out_of_time(
    workspace: Workspace, feature_set: str, settings: Settings
) -> DataFrame:
    model, out_of_time_df = fit_on_development_rows(workspace, feature_set, settings)
    model.save(
        workspace.spark, model_path(workspace, "models", settings.family, feature_set)
    )
    return model.score(out_of_time_df).select(*LEDGER_KEY, "label", "score")


def _build_cv_training_set(workspace: Workspace, feature_set: str) -> TrainingSet:
    features = load_feature_list(workspace, feature_set)
    split_df = with_holdout_side(
        scratch_table(build_split_rows(workspace, features, dev_only=True))
    )
    return experiments.folded_train_side(split_df, features)
