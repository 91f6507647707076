"""Platt scaling: convert class-weighted scores to probabilities with a linear fit on the log-odds.

All groups are fitted together using Newton's method. Each iteration makes one pass over the class
counts per distinct score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    expr,
    greatest,
    hypot,
    least,
    lit,
    log,
    when,
)

from duewatch.operators.joins import lookup_join
from duewatch.operators.metrics import count_classes
from duewatch.sources.scratch import checkpoint

# Clip scores this far from 0 and 1, where the log-odds are infinite.
_CLIP_EPSILON = 1e-6

# Newton's method converges quadratically, so the error is negligible after a step this small.
_STEP_TOLERANCE = 1e-5
_MAX_ITERATIONS = 200


def fit_calibration(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit ``slope`` and ``intercept`` per group, minimising log loss plus half their squared L2 norm."""
    counts_df = checkpoint(
        count_classes(scored_df, [*group_cols, _log_odds().alias("x")])
    )
    coefficients_df = (
        counts_df.select(*group_cols)
        .distinct()
        .selectExpr(
            "*",
            "0D AS slope",
            "0D AS intercept",
            "0D AS slope_step",
            "0D AS intercept_step",
            "double('inf') AS best_loss",
        )
    )
    for _ in range(_MAX_ITERATIONS):
        coefficients_df = checkpoint(
            _newton_step(counts_df, coefficients_df, group_cols)
        )
        if coefficients_df.where(
            hypot("slope_step", "intercept_step") > _STEP_TOLERANCE
        ).isEmpty():
            return coefficients_df.select(*group_cols, "slope", "intercept")
    raise ArithmeticError(
        f"calibration did not converge in {_MAX_ITERATIONS} iterations"
    )


def calibrated_score() -> Column:
    """Compute the calibrated probability from the ``score``, ``slope`` and ``intercept`` columns."""
    return 1 / (1 + exp(-(col("slope") * _log_odds() + col("intercept"))))


def build_calibration_report(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Calibrate on each group's validation split and compare Brier scores on its out-of-time split."""
    is_val = col("split") == "val"
    is_oot = col("split") == "oot"

    def brier_score(score: Column) -> Column:
        return avg(when(is_oot, (score - col("label")) ** 2))

    return (
        lookup_join(
            scored_df, fit_calibration(scored_df.where(is_val), group_cols), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            count_if(is_val).alias("n_val"),
            count_if(is_oot).alias("n_oot"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            brier_score(col("score")).alias("brier_before"),
            brier_score(calibrated_score()).alias("brier_after"),
        )
    )


def _newton_step(
    counts_df: DataFrame, coefficients_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Take a Newton step, or backtrack by half the previous step if it increased the loss."""
    terms_df = lookup_join(counts_df, coefficients_df, group_cols).selectExpr(
        "*",
        "slope * x + intercept AS z",
        "1 / (1 + exp(-z)) AS p",
        "(positives + negatives) * p - positives AS error",
        "(positives + negatives) * p * (1 - p) AS weight",
        "(positives + negatives) * (greatest(z, 0) + log1p(exp(-abs(z)))) - positives * z AS cost",
    )
    agg_exprs = [
        "sum(cost) + (slope * slope + intercept * intercept) / 2 AS loss",
        "sum(error * x) + slope AS g_slope",
        "sum(error) + intercept AS g_intercept",
        "sum(weight * x * x) + 1 AS h_slope",
        "sum(weight * x) AS h_both",
        "sum(weight) + 1 AS h_intercept",
    ]
    steps_df = (
        terms_df.groupBy(*coefficients_df.columns)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "*",
            "loss > best_loss * (1 + 1e-12) AS overshot",
            "h_slope * h_intercept - h_both * h_both AS determinant",
            "(h_both * g_intercept - h_intercept * g_slope) / determinant AS slope_newton",
            "(h_both * g_slope - h_slope * g_intercept) / determinant AS intercept_newton",
        )
    )
    update_exprs = [
        sql
        for name in ("slope", "intercept")
        for sql in (
            f"{name} + if(overshot, -{name}_step / 2, {name}_newton) AS {name}",
            f"if(overshot, {name}_step / 2, {name}_newton) AS {name}_step",
        )
    ]
    return steps_df.selectExpr(
        *group_cols, *update_exprs, "least(loss, best_loss) AS best_loss"
    )


def _log_odds() -> Column:
    clipped_score = least(greatest("score", lit(_CLIP_EPSILON)), lit(1 - _CLIP_EPSILON))
    return log(clipped_score / (1 - clipped_score))
