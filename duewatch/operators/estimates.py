"""Approximate ranking metrics and bootstrap confidence intervals with bounded error.

Both group adjacent scores into a bounded number of bins. Each bin holds either one distinct score
or a small fraction of the positive rows, which bounds the error for any score distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    floor,
    get,
    lit,
    percentile,
    posexplode,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from duewatch.operators.joins import lookup_join
from duewatch.operators.metrics import (
    count_classes,
    metrics_from_points,
    compute_roc_points,
)
from duewatch.schemas import LONG
from duewatch.sources.scratch import checkpoint

# With 2 ** 9 - 1 cut points, at most 0.25% of the positives fall between adjacent cuts. This bounds
# the error at 0.0013 for AUC, 0.0025 for KS and 0.013 for average precision.
_SEARCH_STEPS = 9
_SKETCH_ACCURACY = 5_000

# Binning changes a bootstrap sample's AUC by at most about 1 / (2 * bins).
_BOOTSTRAP_BINS = 128

# CDF of the Poisson distribution with mean 1. Values above 12 have probability below 1e-10.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def approximate_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate ``compute_ranking_metrics`` in two scans, shuffling only sketches and bin counts."""
    num_bins = 2**_SEARCH_STEPS
    percentiles_sql = ", ".join(f"{k / num_bins}D" for k in range(1, num_bins))
    quantiles = expr(
        f"percentile_approx(score, array({percentiles_sql}), {_SKETCH_ACCURACY})"
    )
    cut_points_df = (
        scored_df.where(col("label") == 1)
        .groupBy(*group_cols)
        .agg(quantiles.alias("cuts"))
    )

    # Count the cut points below each score with a binary search unrolled into column expressions.
    binned_df = lookup_join(scored_df, cut_points_df, group_cols, "left").withColumn(
        "below", lit(0)
    )
    cuts_below, score = col("below"), col("score")
    for power in reversed(range(_SEARCH_STEPS)):
        is_above_cut = get("cuts", cuts_below + (2**power - 1)) < score
        binned_df = binned_df.withColumn(
            "below", cuts_below + when(is_above_cut, 2**power).otherwise(0)
        )
    is_on_cut = get("cuts", cuts_below).eqNullSafe(score).cast("int")
    counts_df = count_classes(
        binned_df, [*group_cols, (2 * cuts_below + is_on_cut).alias("score")]
    )
    return _binned_metrics(counts_df, group_cols)


def bootstrap_auc_intervals(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    draws: int,
    seed: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each group's exact AUC and a Poisson bootstrap confidence interval.

    Invoices from the same company are not independent, so resampling is clustered by company. Each
    company gets the same weights in every group, which keeps experiments comparable.
    """
    roc_points_df = checkpoint(compute_roc_points(scored_df, group_cols))
    exact_metrics_df = metrics_from_points(roc_points_df, group_cols).where(
        col("auc").isNotNull()
    )

    # A score whose positives span a bin edge gets its own bin between those of adjacent scores.
    cumulative_positives = col("positives_running")
    bin_bounds = [
        floor(try_divide(count * _BOOTSTRAP_BINS, col("positives_total")))
        for count in (cumulative_positives - col("positives"), cumulative_positives)
    ]
    bins_df = roc_points_df.select(
        *group_cols, "score", (-sum(bin_bounds)).alias("bin")
    )
    predictions_df = scored_df.select(*group_cols, "score", "company_id", "label")
    resampled_df = _resample(
        lookup_join(predictions_df, bins_df, [*group_cols, "score"]),
        group_cols,
        draws,
        seed,
    )
    tail_probability = (1 - confidence) / 2
    intervals_df = (
        _binned_metrics(resampled_df, [*group_cols, "draw"])
        .groupBy(*group_cols)
        .agg(
            percentile("auc", tail_probability).alias("auc_low"),
            percentile("auc", 1 - tail_probability).alias("auc_high"),
        )
    )
    company_counts_df = scored_df.groupBy(*group_cols).agg(
        count_distinct("company_id").alias("n_companies")
    )
    join_keys = list(group_cols)
    return company_counts_df.join(
        exact_metrics_df.select(*join_keys, "auc"), join_keys
    ).join(intervals_df, join_keys)


def _binned_metrics(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute metrics from binned class counts small enough for one window partition per group."""
    score_window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    frames = {
        "running": score_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": score_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sum_exprs = {
        f"{name}_{suffix}": F.sum(name).over(frame)
        for name in ("positives", "negatives")
        for suffix, frame in frames.items()
    }
    return metrics_from_points(counts_df.withColumns(sum_exprs), group_cols)


def _resample(
    binned_df: DataFrame, group_cols: Sequence[str], draws: int, seed: int
) -> DataFrame:
    """Return class counts per bin and bootstrap ``draw``, with the bin aliased as ``score``.

    Each task sums its rows' weights for all draws at once, which avoids exploding the input rows.
    """
    agg_keys = [*group_cols, "bin", "label"]
    thresholds = (np.array(_POISSON_CDF) * 2**32).astype(np.uint32)
    multipliers = (
        np.random.default_rng(seed).integers(2**63, size=draws, dtype=np.uint64) * 2 + 1
    )

    def sum_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Multiply-shift hashing maps each company hash to one uniform value per draw.
            products = batch["lot"].to_numpy().view(np.uint64)[:, None] * multipliers
            uniform = (products >> np.uint64(32)).astype(np.uint32)
            weights = sum(
                (uniform > threshold).view(np.uint8) for threshold in thresholds
            )
            group_starts = np.flatnonzero(~batch.duplicated(agg_keys))
            totals = np.add.reduceat(weights, group_starts, axis=0, dtype=np.int64)
            yield batch.iloc[group_starts][agg_keys].assign(totals=list(totals))

    hashed_df = binned_df.select(
        *agg_keys, xxhash64(lit(seed), "company_id").alias("lot")
    )
    schema = StructType(
        [*hashed_df.drop("lot").schema, StructField("totals", ArrayType(LONG))]
    )
    total, label = col("total"), col("label")
    return (
        hashed_df.sortWithinPartitions(*agg_keys)
        .mapInPandas(sum_weights, schema)
        .select(*agg_keys, posexplode("totals").alias("draw", "total"))
        .groupBy(*group_cols, "draw", col("bin").alias("score"))
        .agg(
            F.sum(total * label).alias("positives"),
            F.sum(total * (1 - label)).alias("negatives"),
        )
    )
