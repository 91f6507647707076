"""Readers for the corpus tables, each stored as ``NAME.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.llm.frames import repartition_if_small
from duewatch.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if needed to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))
