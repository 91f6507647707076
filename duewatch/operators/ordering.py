"""Distributed running totals and row numbers for arbitrarily large groups.

A window function processes each group in a single task, which fails for an experiment with
billions of scores. Instead, rows are range-partitioned into similar sizes, each partition is summed
independently, and only one subtotal per group and partition is combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, first, lit, spark_partition_id

from duewatch.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive ``<name>_running`` sum and the group's ``<name>_total`` per value column.

    ``order_cols`` should be unique within each group; aggregate ties beforehand.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses below.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *group_cols,
            "_range",
            lit(True).alias("_opens_range"),
            *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(asc_nulls_last("_opens_range"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {}
    for name in value_cols:
        totals[f"{name}_running"] = F.sum(name).over(running_window)
        totals[f"{name}_total"] = first(f"{name}_total").over(running_window)
    return (
        partitioned.unionByName(partition_offsets, allowMissingColumns=True)
        .repartitionById(max(partitioned.rdd.getNumPartitions(), 1), "_range")
        .withColumns(totals)
        .where(col("_opens_range").isNull())
        .drop("_range", "_opens_range")
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, ordered by ``order_cols``."""
    numbered = with_running_totals(
        df.withColumn("_row", lit(1)), group_cols, order_cols, ["_row"]
    )
    return numbered.select(*df.columns, col("_row_running").alias("position"))
