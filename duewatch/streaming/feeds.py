"""Read input tables as streams and process them in micro-batches."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duewatch.plans.workspace import Workspace
from duewatch.schemas import INPUT_TABLES
from duewatch.sources import files
from duewatch.sources.inputs import parquet_path
from duewatch.sources.scratch import shared_folder


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the trigger interval, such as ``"5 minutes"``.

    Without an interval, the job processes the data available at startup and then stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_input_stream(
    workspace: Workspace, table: str, trigger_config: Pace
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    reader = workspace.spark.readStream.schema(INPUT_TABLES[table])
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # By default, a file that arrives with a modification time over a week old would be skipped.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob pattern so the path can be either a single file or a directory.
    path = re.sub(r"([\\*?\[\]{}])", r"\\\1", parquet_path(workspace.data_dir, table))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def for_each_batch(
    workspace: Workspace,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` with each batch and its ID. The last is replayed after a crash."""
    spark = workspace.spark

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Staging reads the source only once and gives the optimiser size statistics. It also
        # moves the batch into the caller's session, where adaptive query execution is available.
        staging_dir = files.OwnedFolder(spark, shared_folder(spark), "batch")
        try:
            batch_df.write.mode("append").parquet(staging_dir.path)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(staging_dir.path), batch_id
            )
        finally:
            staging_dir.remove()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(stage_and_process)
        .option("checkpointLocation", workspace.path("checkpoints", checkpoint_name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
