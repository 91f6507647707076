"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

# Below this many bytes per core, a table has too few row groups to use all cores.
_SPLIT_BYTES = 4 * 2**20


def select_id_and_text(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` as UTF-8 bytes and any extras, to avoid name collisions."""
    text = col("text").cast("string").cast("binary")
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it differs from every column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. A large table already has enough splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.repartition(n_cores) if size_bytes < n_cores * _SPLIT_BYTES else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining text to a narrow table that grows with the corpus.

    The table is never broadcast because its compressed size is a poor estimate of its memory use.
    Each task builds a hash table from its own partition instead, which also avoids sorting the text.
    """
    return df.hint("shuffle_hash")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) determined only by ``seed`` and ``keys``."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53


def collect_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the lowest ``draw``, in deterministic order."""
    return sample_to_single_partition(df, limit).toArrow()


def sample_to_single_partition(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``collect_sample`` rows as a single partition, for processing in one task."""
    return df.orderBy("draw", *df.drop("draw").columns).limit(limit)
