"""Spark session setup and a helper for running concurrent jobs in one session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results: every job also runs on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single feature build generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Ledger shuffles are small but computing features is expensive, so preserve parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Every sort and aggregation first zeroes a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("duewatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def meanwhile(spark: SparkSession, job: Callable[[], object]) -> Iterator[Future]:
    """Run ``job`` on a background thread in the caller's job group, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(job))
