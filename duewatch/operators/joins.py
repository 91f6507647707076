"""Skew-tolerant joins using broadcasting, key salting and Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from duewatch.sources.scratch import checkpoint

# Maximum number of hot keys to salt. The sketch's counts are accurate to 0.1% of the total rows.
_MAX_HOT_KEYS = 500
_SKETCH_KEYS = 4000

# A key with fewer rows than this cannot overload a task, regardless of its share of the data.
_MIN_ROWS_PER_SALT = 500

# Each Bloom filter block has eight 64-bit words. This many keys per block gives a false positive
# rate of about 1%. At the maximum block count, the filter takes 64 MB and fits 50 million keys.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 48
_MAX_BLOCKS = 2**20


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a smaller ``table``; ``how`` is inner, left, left_semi or left_anti.

    The table is checkpointed and its size estimated. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``rows`` is not shuffled.
    Otherwise both sides are shuffled with hot keys salted, and a semi join first prefilters
    ``rows`` with a Bloom filter.
    """
    table = checkpoint(table)
    return join_by_size(rows, table, on, how, is_broadcastable(table))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's in-memory size is within the broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _size_in_bytes(table) <= threshold


def join_by_size(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, can_broadcast: bool
) -> DataFrame:
    """Join like ``lookup_join``, given a materialized table and its ``is_broadcastable`` result."""
    if can_broadcast:
        return rows.join(broadcast(table), list(on), how)
    if how == "left_semi":
        rows = bloom_prefilter(rows, table, on)
    return salted_join(rows, table, on, how)


def bloom_prefilter(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the ``rows`` whose key may be in the materialized ``table``, without shuffling them.

    Uses a blocked Bloom filter in which each key sets one bit in every word of its block (Putze,
    Sanders and Singler, 2007). The block count is capped so the filter can be broadcast; exceeding
    its capacity only raises the false positive rate and never drops a matching row.
    """
    return rows.join(*_build_bloom_filter(rows, table, on), "left_semi")


def bloom_anti_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], can_broadcast: bool
) -> DataFrame:
    """Anti join two materialized tables with minimal shuffling of ``rows``.

    Rows that the Bloom filter rules out are kept directly. For the rest, only the keys are shuffled
    to find the false positives. ``can_broadcast`` is the result of ``is_broadcastable(table)``.
    """
    if can_broadcast:
        return join_by_size(rows, table, on, "left_anti", can_broadcast)
    bloom = _build_bloom_filter(rows, table, on)
    candidates = rows.select(*on).join(*bloom, "left_semi").distinct()
    false_positives = lookup_join(
        rows, candidates.join(table, list(on), "left_anti"), on, "left_semi"
    )
    return rows.join(*bloom, "left_anti").unionByName(false_positives)


def _build_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return Bloom filter blocks for the keys of ``table`` and the join condition to probe them."""
    n_blocks = min(table.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    key_hash = _key_hash(rows, on)
    block_id = pmod(key_hash, lit(n_blocks))
    bit_hash = xxhash64(key_hash)
    one = lit(1).cast("long")
    masks = {
        f"_word_{i}": call_function("shiftleft", one, _extract_six_bits(bit_hash, i))
        for i in range(_BLOCK_WORDS)
    }
    words = [bit_or(mask).alias(word) for word, mask in masks.items()]
    blocks = table.groupBy(block_id.alias("_block")).agg(*words)
    bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    null_checks = [col(name).isNotNull() for name in on]
    return broadcast(blocks), reduce(
        and_, bit_checks + null_checks, block_id == col("_block")
    )


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Shuffle join, salting hot keys in ``rows`` and replicating only their ``table`` matches."""
    key_hash = _key_hash(rows, on)
    hot_keys = compute_salt_counts(rows, key_hash)
    if not hot_keys:
        return rows.join(table, list(on), how)
    salt_map = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    n_salts = when(key_hash.isin(*hot_keys), salt_map[key_hash]).otherwise(1)
    # A key too large for one task spans many partitions. Salting by partition ID reads no column
    # and, unlike a random salt, is deterministic across task retries.
    salted_rows = rows.withColumn("_salt", spark_partition_id() % n_salts)
    salted_table = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(salted_table, [*on, "_salt"], how).drop("_salt")


def compute_salt_counts(rows: DataFrame, key: Column) -> dict[int, int]:
    """Return the salt count for each key with more than half an average partition's rows."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = expr(f"approx_top_k(key, {_MAX_HOT_KEYS}, {_SKETCH_KEYS})")
    n_rows, top_keys = rows.select(key.alias("key")).agg(count("*"), sketch).first()
    rows_per_salt = max(n_rows / n_partitions / 2, _MIN_ROWS_PER_SALT)
    return {
        item: math.ceil(n / rows_per_salt) for item, n in top_keys if n > rows_per_salt
    }


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, casting to the types in ``rows`` so that both sides hash identically."""
    return xxhash64(*[col(name).cast(rows.schema[name].dataType) for name in on])


def _extract_six_bits(number: Column, index: int) -> Column:
    return shiftright(number, 6 * index).bitwiseAND(63).cast("int")


def _size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of numeric, date, string, binary and numeric array columns."""
    row_size = lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_size += zeroifnull(array_size(field.name)) * 8
    return table.agg(F.sum(row_size)).first()[0] or 0
