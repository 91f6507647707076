"""A shuffle for billions of small records that are only read from Python.

Records are serialized as compressed Arrow blocks, so each Spark row holds thousands of records. A
task writes blocks for at most ``FAN_OUT`` destinations, which keeps them large enough to compress.
With more shards than that, each destination is a range of shards, which the receiving task splits
with a local sort. A range is only reshuffled if it is too wide for one task: one shuffle supports
32,768 shards, and two support 33 million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from duewatch.llm.batches import MB, Tables, coalesce_tables, map_tables, iter_key_runs
from duewatch.llm.frames import shuffle_partitions

FAN_OUT = 1024
_BUFFER_BYTES = 16 * MB

# Bounds the task size even when the session has too few shuffle partitions for its data.
SHARDS_PER_TASK = 32

_BLOCK_SCHEMA = "destination int, block binary"


def shuffle_write(
    df: DataFrame, map_fn: Callable[[Tables], Tables], n_shards: int
) -> DataFrame:
    """Apply ``map_fn`` to ``df`` and pack the output into blocks. Each record needs a ``shard``."""
    width = _shards_per_destination(n_shards)[0]
    return map_tables(df, lambda tables: _pack(map_fn(tables), width), _BLOCK_SCHEMA)


def shuffle_read(
    blocks_df: DataFrame,
    reduce_fn: Callable[[Tables], Tables],
    schema: str,
    n_shards: int,
) -> DataFrame:
    """Shuffle the blocks and stream each shard's records through one call to ``reduce_fn``."""
    widths = _shards_per_destination(n_shards)
    target_tasks = max(
        shuffle_partitions(blocks_df), math.ceil(n_shards / SHARDS_PER_TASK)
    )
    tasks = min(target_tasks, math.ceil(n_shards / widths[-1]))
    for prev_width, width in pairwise(widths):
        n_salts = math.ceil(tasks * prev_width / n_shards)
        salted_key = col("destination") * n_salts + spark_partition_id() % n_salts
        blocks_df = map_tables(
            _repartition_blocks(blocks_df, salted_key, tasks),
            partial(_repack, width=width),
            _BLOCK_SCHEMA,
        )
    blocks_df = _repartition_blocks(blocks_df, col("destination"), tasks)
    if widths[-1] > 1:
        shard_blocks_df = map_tables(
            blocks_df, partial(_repack, width=1), _BLOCK_SCHEMA
        )
        blocks_df = shard_blocks_df.sortWithinPartitions("destination")

    def reduce_shards(tables: Tables) -> Tables:
        for _, shard_blocks in groupby(_unpack(tables), itemgetter(0)):
            yield from reduce_fn(
                records.drop_columns("shard") for _, records in shard_blocks
            )

    return map_tables(blocks_df, reduce_shards, schema)


def _shards_per_destination(n_shards: int) -> list[int]:
    """Return the number of shards per destination for each shuffle stage, in order."""
    widths = [min(math.ceil(n_shards / FAN_OUT), SHARDS_PER_TASK)]
    while widths[0] * FAN_OUT < n_shards:
        widths.insert(0, widths[0] * FAN_OUT)
    return widths


def _repartition_blocks(
    blocks_df: DataFrame, partition_key: Column, tasks: int
) -> DataFrame:
    keyed_df = blocks_df.withColumn("task", (partition_key % tasks).cast("int"))
    return keyed_df.repartitionById(tasks, "task").sortWithinPartitions("destination")


def _pack(tables: Tables, width: int) -> Tables:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for table in coalesce_tables(tables, _BUFFER_BYTES):
        destinations = table["shard"].to_numpy() // width
        order = np.argsort(destinations, kind="stable")
        for destination, records in iter_key_runs(
            table.take(order), destinations[order]
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
                writer.write_table(records)
            yield pa.table(
                {"destination": [destination], "block": [sink.getvalue().to_pybytes()]}
            )


def _unpack(tables: Tables) -> Iterator[tuple[int, pa.Table]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for table in tables:
        for destination, block in zip(table["destination"].to_pylist(), table["block"]):
            yield destination, pa.ipc.open_stream(
                block.as_buffer(), options=options
            ).read_all()


def _repack(tables: Tables, width: int) -> Tables:
    for _, blocks in groupby(_unpack(tables), itemgetter(0)):
        yield from _pack((records for _, records in blocks), width)
