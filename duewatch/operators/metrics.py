"""Exact ranking metrics and curves for any number of groups of scored rows.

Rows are first counted per distinct score, which collapses tied scores before the shuffle. The
counts are then accumulated with ``with_running_totals``, so no group has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct, try_divide, when

from duewatch.functions.numbers import is_probability
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordering import with_running_totals, with_position
from duewatch.operators.tallies import running_counts
from duewatch.schemas import EXPERIMENT_KEY
from duewatch.sources.scratch import checkpoint

METRICS = ("auc", "ks", "aucpr")
HELD_OUT_SPLITS = ("val", "oot")


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score that is a valid probability."""
    return scored.where(col("label").isin(0, 1) & is_probability(col("score")))


def count_classes(scored: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` for each combination of ``keys``."""
    return scored.groupBy(*keys).agg(
        F.sum("label").alias("positives"), F.sum(1 - col("label")).alias("negatives")
    )


def compute_roc_points(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count classes per group and score, with running (by descending score) and group totals."""
    counts = count_classes(scored, [*group_keys, "score"])
    return with_running_totals(
        counts, group_keys, [desc("score")], ["positives", "negatives"]
    )


def compute_ranking_metrics(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute counts, mean score, ROC AUC, KS and average precision for each group."""
    return metrics_from_points(compute_roc_points(scored, group_keys), group_keys)


def compute_metrics_per_score(df: DataFrame, score_cols: Sequence[Column]) -> DataFrame:
    """Compute ranking metrics for each of ``score_cols``, keyed by its ``index`` in that list."""
    class_indicators = {"positives": col("label"), "negatives": 1 - col("label")}
    points = running_counts(df, score_cols, class_indicators, descending=True)
    return metrics_from_points(points.withColumnRenamed("value", "score"), ["index"])


def metrics_from_points(points: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate ``compute_roc_points`` output into metrics, null for a group missing a class.

    Ties get half credit in ``auc``. ``ks`` is one-sided and ``ks_either_way`` two-sided. ``aucpr``
    is the step-wise average precision, without interpolation.
    """
    positives = col("positives")
    negatives = col("negatives")
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    concordant_pairs = F.sum(negatives * (col("positives_running") - positives / 2))
    separation = _rate("positives") - _rate("negatives")
    metrics = {
        "auc": concordant_pairs / n_positive / n_negative,
        "ks": F.max(separation),
        "ks_either_way": F.max(F.abs(separation)),
        "aucpr": F.sum(positives * _precision()) / n_positive,
    }
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    n_rows = n_positive + n_negative
    return points.groupBy(*group_keys).agg(
        n_rows.alias("n_rows"),
        n_positive.alias("n_positive"),
        count("*").alias("n_distinct_scores"),
        try_divide(F.sum(col("score") * (positives + negatives)), n_rows).alias(
            "mean_score"
        ),
        *[when(has_both_classes, value).alias(name) for name, value in metrics.items()],
    )


def build_leaderboard(scored: DataFrame) -> DataFrame:
    """Return one row per experiment with its validation and out-of-time row counts and metrics."""
    held_out = filter_valid_scores(scored).where(col("split").isin(*HELD_OUT_SPLITS))
    source_cols = {"n": "n_rows", **{metric: metric for metric in METRICS}}
    pivot_exprs = [
        F.max(when(col("split") == split, col(source_col))).alias(f"{name}_{split}")
        for split in HELD_OUT_SPLITS
        for name, source_col in source_cols.items()
    ]
    metrics = compute_ranking_metrics(held_out, [*EXPERIMENT_KEY, "split"])
    return metrics.groupBy(*EXPERIMENT_KEY).agg(*pivot_exprs)


def compute_score_curves(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute every point of the ROC and precision-recall curves, flagging the best KS cutoff."""
    counts = count_classes(scored, [*group_keys, "score"]).withColumn("points", lit(1))
    count_cols = ["positives", "negatives", "points"]
    curve = checkpoint(
        with_running_totals(counts, group_keys, [desc("score")], count_cols)
    )
    # Put TPR and FPR over a common denominator, so that ties compare as exactly equal.
    separation = expr(
        "CAST(positives_running AS decimal(18)) * CAST(negatives_total AS decimal(18))"
        " - CAST(negatives_running AS decimal(18)) * CAST(positives_total AS decimal(18))"
    )
    cutoffs = (
        curve.where((col("positives_total") > 0) & (col("negatives_total") > 0))
        .groupBy(*group_keys)
        .agg(F.max(struct(separation, "score"))["score"].alias("cutoff"))
    )
    return lookup_join(curve, cutoffs, group_keys, "left").select(
        *group_keys,
        col("points_running").alias("position"),
        col("score").alias("threshold"),
        col("positives_running").alias("tp"),
        col("negatives_running").alias("fp"),
        _rate("positives").alias("tpr"),
        _rate("negatives").alias("fpr"),
        _precision().alias("ppv"),
        col("score").eqNullSafe(col("cutoff")).alias("is_ks_cutoff"),
    )


def compute_score_frequencies(
    scored: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count each distinct score within its group and rank the scores by descending frequency."""
    counts = scored.groupBy(*group_keys, "score").agg(
        count("*").alias("n_rows"), lit(1).alias("scores")
    )
    ranked = with_running_totals(
        counts, group_keys, [desc("n_rows"), "score"], ["n_rows", "scores"]
    )
    return ranked.select(
        *group_keys,
        col("scores_running").alias("position"),
        "score",
        "n_rows",
        (col("n_rows") / col("n_rows_total")).alias("share"),
    )


def build_gains_table(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute late rate, lift and cumulative capture rate per score decile. Ties share a decile."""
    n_rows = col("positives") + col("negatives")
    decile = expr(
        "int(1 + 10 * (positives_running + negatives_running - positives - negatives)"
        " DIV (positives_total + negatives_total))"
    )
    deciles = (
        compute_roc_points(scored, group_keys)
        .groupBy(*group_keys, decile.alias("decile"))
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum("positives").alias("n_positive"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            (F.sum(col("score") * n_rows) / F.sum(n_rows)).alias("mean_score"),
            (F.sum("positives") / F.sum(n_rows)).alias("late_rate"),
        )
    )
    window = Window.partitionBy(*group_keys)
    total_late = F.sum("n_positive").over(window)
    return deciles.withColumns(
        {
            "lift": try_divide("late_rate", total_late / F.sum("n_rows").over(window)),
            "captured": try_divide(
                F.sum("n_positive").over(window.orderBy("decile")), total_late
            ),
        }
    )


def rank_by_risk(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` by descending score, breaking ties by ascending company ID."""
    return with_position(scores, [], [desc("score"), "company_id"])


def _rate(label_class: str) -> Column:
    return try_divide(f"{label_class}_running", f"{label_class}_total")


def _precision() -> Column:
    predicted_positives = col("positives_running") + col("negatives_running")
    return try_divide("positives_running", predicted_positives)
