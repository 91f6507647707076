"""Checkpoint the stages of a long-running build so it can resume after a restart."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duewatch.sources import files
from duewatch.sources.buckets import BucketSpec
from duewatch.sources.tables import (
    COMPACT_WRITE_OPTIONS,
    COMMIT_MARKER,
    load_table,
    save_table,
)

log = logging.getLogger(__name__)

# Tombstone marker: a folder containing this file is never read again and is safe to delete.
DISCARDED = "_discarded"

# Stages are always read in full, so skip the per-value cost of collecting Parquet statistics.
_FILE_OPTIONS = {
    **COMPACT_WRITE_OPTIONS,
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


@dataclass(frozen=True)
class Stage:
    """The saved output of a completed stage, and whether it was reused from an earlier run."""

    name: str
    rows: DataFrame
    reused: bool


class StageStore:
    """Stage checkpoints for one build. ``build_key`` must change whenever the input changes.

    Each stage attempt writes to its own folder, so a run never has to clean up partial output
    from an interrupted run.
    """

    def __init__(self, spark: SparkSession, folder: str, build_key: str):
        self._spark = spark
        self._build_key = build_key
        self._written: list[files.OwnedFolder] = []
        self.folder = files.join(folder, build_key)

    def run(
        self,
        name: str,
        build: Callable[[], DataFrame],
        buckets: BucketSpec | None = None,
    ) -> Stage:
        """Reuse the stage if a previous attempt completed; otherwise build and save it."""
        for attempt_path in self._attempts(f"{name}-"):
            df = load_table(self._spark, attempt_path, self._build_key)
            if df is not None:
                return Stage(name, df, reused=True)
        output_folder = files.OwnedFolder(self._spark, self.folder, name)
        self._written.append(output_folder)
        key = self._build_key
        df = save_table(
            build(), output_folder.path, key, options=_FILE_OPTIONS, buckets=buckets
        )
        return Stage(name, df, reused=False)

    def discard(self) -> None:
        """Discard all checkpoints so the next build starts from scratch.

        Stages saved by this run are deleted. A run never deletes another run's output, so stages
        left by interrupted runs are marked as discarded instead.
        """
        while self._written:
            self._written.pop().remove(first=COMMIT_MARKER)
        for attempt_path in self._attempts():
            files.write_bytes(self._spark, files.join(attempt_path, DISCARDED), b"")
            log.info("%s is no longer needed", attempt_path)

    def _attempts(self, prefix: str = "") -> list[str]:
        names = files.list_names(self._spark, self.folder)
        paths = [
            files.join(self.folder, name) for name in names if name.startswith(prefix)
        ]
        return [
            x for x in paths if not files.exists(self._spark, files.join(x, DISCARDED))
        ]
