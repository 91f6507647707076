"""Helpers for processing size-bounded Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import duewatch
from duewatch.llm import arrays
from duewatch.sources import files
from duewatch.sources.scratch import shared_folder

Tables = Iterable[pa.Table]

MB = 2**20

# Kernels allocate a row of counts or registers per text, so even an empty text uses memory.
_MIN_TEXT_BYTES = 1024

# Estimated memory overhead of a small table, excluding its data.
_TABLE_OVERHEAD_BYTES = 1024

_contexts_with_library: WeakSet = WeakSet()


def map_tables(
    df: DataFrame, func: Callable[[Tables], Tables], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` and cast the output to ``schema`` by column name."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = (pa.Table.from_batches([batch]) for batch in batches if batch.num_rows)
        for table in coalesce_tables(func(tables), 4 * MB):
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Tables],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Group rows by the integer column ``key`` and apply ``func`` to each group.

    The caller must bound the group size. Small groups share an Arrow batch, which is much cheaper
    than ``applyInArrow``. Groups are hash-partitioned by default. If ``n_partitions`` is set, they
    are assigned by key modulo ``n_partitions``, so consecutive keys go to different partitions.
    """

    def process_partition(tables: Tables) -> Tables:
        runs = (
            run
            for table in tables
            for run in iter_key_runs(table, table[key].to_numpy())
        )
        for _, group in groupby(runs, itemgetter(0)):
            yield from func(pa.concat_tables(table for _, table in group))

    if n_partitions:
        partitioned_df = df.repartitionById(
            n_partitions, pmod(key, lit(n_partitions)).cast("int")
        )
    else:
        partitioned_df = df.repartition(key)
    return map_tables(
        partitioned_df.sortWithinPartitions(key), process_partition, schema
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as a scalar Arrow UDF, in chunks of about 1 MB."""
    ship_library(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = split_tables([pa.table({"text": texts})])
        return pa.concat_arrays(
            [func(arrays.to_contiguous(chunk["text"])) for chunk in chunks]
        )

    return arrow_udf(process_batch, return_type)(text)


def iter_key_runs(table: pa.Table, keys: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    """Yield the key and table slice for each run of consecutive equal keys."""
    for start, end in pairwise(arrays.run_bounds(keys).tolist()):
        yield int(keys[start]), table.slice(start, end - start)


def split_tables(tables: Tables, max_bytes: int = MB, column: str = "text") -> Tables:
    """Split tables into chunks whose ``column`` data exceeds ``max_bytes`` by less than one row."""
    for table in tables:
        sizes = pc.binary_length(table[column]).fill_null(0).to_numpy()
        starts = arrays.sizes_to_offsets(np.maximum(sizes, _MIN_TEXT_BYTES))[:-1]
        for _, chunk in iter_key_runs(table, starts // max_bytes):
            yield chunk


def coalesce_tables(tables: Tables, min_bytes: int) -> Tables:
    """Concatenate consecutive tables until they reach ``min_bytes``, skipping empty tables."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes + _TABLE_OVERHEAD_BYTES
        if buffered_bytes >= min_bytes:
            buffer = [pa.concat_tables(buffer).combine_chunks()]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, unless it was imported from an archive."""
    # Disable huge pages: tasks create many large, short-lived arrays, and huge page allocation
    # is slow on virtual machines.
    spark.sparkContext.environment.setdefault("NUMPY_MADVISE_HUGEPAGE", "0")
    package_dir = Path(duewatch.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    staging_dir = files.OwnedFolder(spark, shared_folder(spark), "library")
    staging_dir.remove_at_exit()
    zip_path = files.join(staging_dir.path, f"{staging_dir.name}.zip")
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _contexts_with_library.add(spark.sparkContext)
