"""Partition sizing for sorts, keeping per-task memory bounded as the table grows.

Spark sizes shuffle tasks by compressed bytes and caps their number at
``spark.sql.shuffle.partitions``. A ledger row takes about 25 bytes in a shuffle, but over a
kilobyte once its features are added.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# About 300 MB per task with all feature columns.
ROWS_PER_TASK = 250_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a task count that is a multiple of the core count; None if ``n_rows`` fit one task."""
    if n_rows <= ROWS_PER_TASK:
        return None
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK / n_cores) * n_cores
    # Spark removes a repartition that matches its own shuffle and may then coalesce the partitions.
    return (
        n_tasks + n_cores
        if n_tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
        else n_tasks
    )


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort a wide, materialized table by ``keys``, running a count to size the partitions."""
    n_tasks = estimate_task_count(rows.sparkSession, rows.count())
    if not n_tasks:
        return rows.orderBy(*keys)
    return rows.repartitionByRange(n_tasks, *keys).sortWithinPartitions(*keys)
