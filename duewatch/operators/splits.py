"""Training table splits: development/out-of-time by date, then stratified holdout and folds.

All splits are exact and avoid sorting or shuffling the table. Each derives a few boundary values
from aggregated counts, then assigns rows by comparing them with those boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from duewatch.functions.outcomes import payment_status, risk_label
from duewatch.schemas import LEDGER_KEY

DEV_PERCENT = 75
FOLDS = 5
HOLDOUT_SEED = 42
FOLD_SEED = 0

# Rows are counted in 2 ** 16 equal-width hash buckets.
_BUCKET_BITS = 16


def compute_cutoff_date(df: DataFrame, dev_percent: int = DEV_PERCENT) -> date | None:
    """Return the due date of the row after the earliest ``dev_percent`` of rows; None if empty."""
    # Collects at most one count per calendar day to the driver.
    counts = dict(sorted(df.groupBy("due_date").count().collect()))
    position = sum(counts.values()) * dev_percent // 100
    return next(
        (day for day, n in zip(counts, accumulate(counts.values())) if n > position),
        None,
    )


def with_split(training: DataFrame, cutoff: date | None) -> DataFrame:
    """Add ``status``, ``label`` and ``split`` (``dev`` before the cutoff, otherwise ``oot``)."""
    boundary = lit(cutoff).cast("date")
    return training.withColumns(
        {
            "status": payment_status(col("outcome")),
            "label": risk_label(col("outcome")),
            "split": when(col("due_date") < boundary, "dev").otherwise("oot"),
            "cutoff_date": boundary,
        }
    )


def build_split_report(df: DataFrame) -> DataFrame:
    """Report the row count and due date range of each split, overall and by status."""
    counts = df.groupBy("split", "status").agg(
        count("*").alias("n"),
        F.min("due_date").alias("first"),
        F.max("due_date").alias("last"),
    )
    summary = (
        counts.withColumn("status", explode(array("status", lit("all"))))
        .groupBy("split", "status")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("first").alias("first_due"),
            F.max("last").alias("last_due"),
        )
    )
    # These windows process at most eight rows.
    scaled_count = 100 * col("n_rows")
    total = F.sum(when(col("status") == "all", col("n_rows")))
    return summary.select(
        "split",
        "status",
        "n_rows",
        (scaled_count / total.over(Window.partitionBy("split"))).alias("pct_of_split"),
        (scaled_count / total.over(Window.partitionBy())).alias("pct_of_total"),
        "first_due",
        "last_due",
    )


def with_holdout_side(df: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Add ``side``: ``train`` for a random half of each label, rounded down, else ``val``."""
    split_index = _assign_stratified_split(df, seed, lambda n: [floor(n / 2)])
    return df.withColumn("side", when(split_index == 0, "train").otherwise("val"))


def with_fold(df: DataFrame, n_folds: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold``, stratified by label, with any remainder assigned to the first folds."""

    def get_start_ranks(n: Column) -> list[Column]:
        return [
            floor(n / n_folds) * k + least(lit(k), n % n_folds)
            for k in range(1, n_folds)
        ]

    return df.withColumn("fold", _assign_stratified_split(df, seed, get_start_ranks))


def _assign_stratified_split(
    df: DataFrame, seed: int, get_start_ranks: Callable[[Column], list[Column]]
) -> Column:
    """Return each row's 0-based split index for a random split stratified by label.

    ``get_start_ranks`` maps a label's row count to the starting rank of each split after the first.
    The row order depends only on the seed and the keys.
    """
    key_hash = xxhash64(lit(seed), *LEDGER_KEY)
    hashed_keys = df.select(
        "label",
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
        key_hash.alias("lot"),
        *LEDGER_KEY,
    )
    label_window = Window.partitionBy("label")
    bucket_counts = hashed_keys.groupBy("label", "bucket").count()
    cumulative_counts = bucket_counts.withColumns(
        {
            "before": F.sum("count").over(label_window.orderBy("bucket"))
            - col("count"),
            "n": F.sum("count").over(label_window),
        }
    )
    # One row per label and split boundary, so it is always small enough to broadcast.
    boundary_buckets = (
        cumulative_counts.select(
            "*", posexplode(array(*get_start_ranks(col("n")))).alias("cut", "start")
        )
        .withColumn("offset", col("start") - col("before"))
        .where(col("offset").between(0, col("count") - 1))
    )
    bucket_window = Window.partitionBy("label", "cut").orderBy("lot", *LEDGER_KEY)
    boundary_rows = (
        hashed_keys.join(broadcast(boundary_buckets), ["label", "bucket"])
        .withColumn("rank", row_number().over(bucket_window) - 1)
        .where(col("rank") == col("offset"))
        .select("label", "lot", *LEDGER_KEY)
        .collect()
    )
    split_index = lit(0)
    for label, *boundary_key in boundary_rows:
        reaches_boundary = _random_sort_key(
            key_hash, *map(col, LEDGER_KEY)
        ) >= _random_sort_key(*map(lit, boundary_key))
        split_index += ((col("label") == label) & reaches_boundary).cast("int")
    return split_index


def _random_sort_key(key_hash: Column, company_id: Column, due_date: Column) -> Column:
    return struct(
        key_hash.cast("long").alias("lot"),
        company_id.alias("company"),
        due_date.alias("due"),
    )
