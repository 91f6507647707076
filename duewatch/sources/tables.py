"""Read and write Parquet tables with a commit marker so they can be reused safely.

The commit marker is written after the last data file. It records the schema and a cache key that
identifies the table's inputs, so an incomplete or stale table is never loaded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.sources import files
from duewatch.sources.buckets import BucketSpec

COMMIT_MARKER = "_receipt.json"

# For temporary feature tables: writes take 40% less time but use 25% more space.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# For long-lived feature tables, several of which are kept on disk at once.
COMPACT_WRITE_OPTIONS = {"compression": "zstd"}


def small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, with size statistics for the optimiser."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def save_table(
    rows: DataFrame,
    path: str,
    key: str | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Overwrite the entire table at ``path`` and read it back."""
    if buckets and partition_by:
        raise ValueError("a saved table has either partitions or buckets")
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options or {}
    )
    if buckets:
        buckets.write(spark, writer, path)
    else:
        writer.partitionBy(*partition_by).parquet(path)
    bucket_metadata = asdict(buckets) if buckets else None
    metadata = {
        "key": key,
        "schema": rows.schema.jsonValue(),
        "buckets": bucket_metadata,
    }
    files.write_json(spark, files.join(path, COMMIT_MARKER), metadata)
    return read_table(spark, path, rows.schema, buckets)


def load_table(
    spark: SparkSession, path: str, key: str | None = None
) -> DataFrame | None:
    """Load the table at ``path``, or return None if it is uncommitted or a given key differs."""
    metadata = files.read_json(spark, files.join(path, COMMIT_MARKER))
    if metadata is None or key not in (None, metadata["key"]):
        return None
    buckets = BucketSpec(**metadata["buckets"]) if metadata.get("buckets") else None
    return read_table(spark, path, StructType.fromJson(metadata["schema"]), buckets)


def read_saved_key(spark: SparkSession, path: str) -> str | None:
    """Return the cache key of the committed table at ``path``."""
    return files.read_json(spark, files.join(path, COMMIT_MARKER))["key"]


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Sequence
) -> DataFrame:
    """Overwrite the partitions for ``values`` and read them back, leaving the others unchanged.

    ``rows`` is evaluated twice, so materialise it first if it is expensive to compute.
    """
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
    # Dynamic overwrite skips partitions with no new rows, which would leave stale data in them.
    for value in set(values) - set(rows.agg(collect_set(column)).first()[0]):
        empty_df = small_table(spark, [], rows.drop(column).schema)
        empty_df.write.mode("overwrite").parquet(files.join(path, f"{column}={value}"))
    return read_table(spark, path, rows.schema).where(col(column).isin(*values))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Read Parquet files with a known schema and bucketing, with columns in schema order."""
    if buckets:
        return buckets.read(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    # Spark lists partition columns last.
    return df if df.columns == schema.names else df.select(*schema.names)
