"""Read and write bucketed Parquet tables, preserving their partitioning.

Spark only gets bucketing metadata from a catalog. Each folder is registered temporarily while it is
written or opened, so no metastore is needed and any later session can read it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from duewatch.sources import files


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``key``, each sorted by ``key`` then ``order``."""

    count: int
    key: str
    order: Sequence[str] = ()

    @classmethod
    def at_least(
        cls, spark: SparkSession, count: int, key: str, *order: str
    ) -> BucketSpec:
        """Create a spec with at least ``count`` buckets and one per core, up to ``maxBuckets``."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            min(max(count, spark.sparkContext.defaultParallelism), max_buckets),
            key,
            order,
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to write one file per bucket. Data already in this layout is not shuffled."""
        return df.repartition(self.count, self.key)

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed, sorted Parquet to ``path`` using ``writer``."""
        bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(
            self.key, *self.order
        )
        with _temporary_table_name(spark) as table_name:
            bucketed_writer.saveAsTable(
                table_name, format="parquet", path=files.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the bucketed table that ``write`` saved at ``path``."""
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) SORTED BY ({', '.join([self.key, *self.order])})"
                f" INTO {self.count} BUCKETS LOCATION {{path}}",
                path=files.qualify_path(spark, path),
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit.

    Dropping the table does not affect its files or existing DataFrames.
    """
    table_name = f"duewatch_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
