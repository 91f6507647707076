"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.buckets import BucketSpec
from duewatch.sources.files import OwnedFolder, join
from duewatch.sources.tables import TEMP_WRITE_OPTIONS, save_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: a reference count of open scratch spaces, and the cleanup setting to restore.
_active_scratch_counts: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}
_SCRATCH_COUNT_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors must be able to access.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="duewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage. Best for narrow DataFrames read in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet files that are deleted when the application ends.

    Best for wide DataFrames, because later reads benefit from column pruning.
    """
    return _materialize_to_parquet(df, scratch_folder(df.sparkSession))


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the application ends, and return its path."""
    folder = OwnedFolder(spark, shared_folder(spark), "scratch")
    folder.remove_at_exit()
    return folder.path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like ``scratch_table`` whose tables are deleted when the context exits.

    While the context is open, the whole session deletes each query's shuffle files on completion,
    so a multi-step job only needs enough disk space for its largest step.
    """
    folder = OwnedFolder(spark, shared_folder(spark), "scratch")

    def materialize(df: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
        path = join(folder.path, uuid4().hex)
        if buckets:
            return save_table(df, path, options=TEMP_WRITE_OPTIONS, buckets=buckets)
        return _materialize_to_parquet(df, path)

    try:
        with _enable_shuffle_cleanup(spark):
            yield materialize
    finally:
        folder.remove()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Contexts may overlap; the last to exit restores the setting."""
    with _SCRATCH_COUNT_LOCK:
        _original_cleanup_settings.setdefault(
            spark, spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        _active_scratch_counts[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _SCRATCH_COUNT_LOCK:
            _active_scratch_counts[spark] -= 1
            if not _active_scratch_counts[spark]:
                del _active_scratch_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_SETTING, _original_cleanup_settings.pop(spark)
                )


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").options(**TEMP_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
