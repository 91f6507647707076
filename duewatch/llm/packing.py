"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. ``packing_plan`` turns it into slots, and the
k-th piece of each length is assigned to the k-th slot position for that length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duewatch.llm.frames import shuffle_partitions
from duewatch.llm.packing_plan import PackingPlan, Slot, plan_packing
from duewatch.schemas import LONG, build_schema
from duewatch.sources.scratch import scratch_table
from duewatch.sources.tables import small_table

_SLOT_SCHEMA = build_schema(
    **dict.fromkeys([*Slot._fields, "first_rank", "end_rank"], LONG)
)
_SALT_OFFSET_SCHEMA = build_schema(length=LONG, share=LONG, ranks_before=LONG)


def pack_pieces(
    pieces: DataFrame, capacity: int, max_pieces: int = 6, seed: int = 0
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within the sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; a null or
    out-of-range length raises ValueError. Every row, including duplicates, gets its own position,
    and pieces of equal length are assigned in a seeded order. Existing ``sequence_id`` and ``offset``
    columns are replaced, and other columns pass through. Empty input produces empty output.
    """
    materialized = scratch_table(pieces.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    counts = dict(
        materialized.groupBy(when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    hashable_cols = [
        materialized[i]
        for i, (_, dtype) in enumerate(materialized.dtypes)
        if "map<" not in dtype
    ]
    keyed_pieces = materialized.select(
        length.alias("length"),
        xxhash64(lit(seed), "doc_id", "piece").alias("draw"),
        xxhash64(*hashable_cols).alias("tie_break"),
        struct("*").alias("row"),
    )
    slots = _build_slot_table(keyed_pieces, plan_packing(histogram, max_pieces, seed))
    slot_position = col("rank") - col("first_rank")
    return (
        _rank_within_length(keyed_pieces, histogram)
        .join(broadcast(slots), "length")
        .where((slot_position >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) DIV copies").alias(
                "sequence_id"
            ),
            (col("offset") + slot_position % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based rank within each length, salting frequent lengths to avoid skew.

    There is at most one salted group per distinct length, plus two per shuffle partition.
    """
    rows_per_salt = max(1, histogram.sum() // (2 * shuffle_partitions(df)))
    salt_counts = ",".join(map(str, -(-histogram // rows_per_salt)))
    salt = pmod(
        "draw", from_json(lit(f"[{salt_counts}]"), "array<long>")[col("length")]
    )
    salted = df.withColumn("share", salt)
    next_rank, salt_offsets = Counter(), []
    for length, salt_value, size in sorted(
        salted.groupBy("length", "share").count().collect()
    ):
        salt_offsets.append(
            {"length": length, "share": salt_value, "ranks_before": next_rank[length]}
        )
        next_rank[length] += size
    salt_window = Window.partitionBy("length", "share").orderBy("draw", "tie_break")
    return (
        salted.withColumn("rank", row_number().over(salt_window) - 1)
        .join(
            broadcast(small_table(df.sparkSession, salt_offsets, _SALT_OFFSET_SCHEMA)),
            ["length", "share"],
        )
        .withColumn("rank", col("rank") + col("ranks_before"))
    )


def _build_slot_table(df: DataFrame, plan: PackingPlan) -> DataFrame:
    """Return the plan's slots with their piece rank ranges. The capacity bounds the slot count."""
    next_rank, slots = Counter(), []
    for slot in plan.slots:
        first_rank = next_rank[slot.length]
        next_rank[slot.length] += slot.n_sequences * slot.copies
        slots.append(
            {
                **slot._asdict(),
                "first_rank": first_rank,
                "end_rank": next_rank[slot.length],
            }
        )
    return small_table(df.sparkSession, slots, _SLOT_SCHEMA)
