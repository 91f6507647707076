"""Histogram-based gradient boosting for large datasets, cached in blocks with one byte per value.

MLlib traverses about 300 bytes of objects per row at every tree level. Here each task aggregates
its blocks into histograms with NumPy and emits only those. The trees match what ``GBTClassifier``
produces from the same rows and seed, unless rounding changes which of two splits is chosen.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from duewatch.modelling import draws, histograms
from duewatch.modelling.design import Encoding
from duewatch.modelling.ensembles import Ensemble
from duewatch.modelling.histograms import (
    Block,
    Recipe,
    Tree,
    advanced,
    find_best_splits,
    grow_on_partition,
    build_histograms_with_pending,
)
from duewatch.modelling.settings import Settings

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(draws)
cloudpickle.register_pickle_by_value(histograms)

# As in MLlib, bin edges come from a sample of about this size. All rows are then binned and fitted.
_BINS = 32
_SAMPLE_ROWS = 10_000

_BLOCK_ROWS = 120_000

# Per-row overhead on top of the bins: a label, a margin and a sampling bit per upcoming tree.
_BYTES_PER_ROW = 10

# Data up to the minimum size is not worth splitting. Larger data gets one or more partitions
# per core.
_MIN_PARTITION_BYTES = 32 * 2**20
_MAX_PARTITION_BYTES = 256 * 2**20

# Every _LEVELS_PER_CACHE levels, margins are updated from the previous cache and cached again.
# Every _CACHES_PER_LINEAGE caches they are recomputed from scratch, which keeps the lineage short
# without checkpointing to disk.
_LEVELS_PER_CACHE = 18
_CACHES_PER_LINEAGE = 40

# For wider levels, histogram merging and split finding run on executors instead of the driver.
_NARROW_LEVEL = 8


def edge_sample(
    rated: DataFrame, encoding: Encoding, n_rows: int, seed: int
) -> pa.Table:
    """Return the label and features of the rows that MLlib would sample to compute bin edges."""
    df = rated.select("label", *encoding.columns())
    spark = rated.sparkSession
    if n_rows > _SAMPLE_ROWS:
        # Sample the Java RDD, as sampling a DataFrame or a Python RDD would select different rows.
        sampled = df._jdf.javaRDD().sample(
            False, _SAMPLE_ROWS / n_rows, draws.sample_seed(seed)
        )
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled, df._jdf.schema()), spark
        )
    return df.toArrow()


def fit(
    rated: DataFrame,
    encoding: Encoding,
    class_counts: tuple[int, int],
    sample: pa.Table,
    settings: Settings,
    seed: int,
) -> Ensemble:
    """Fit an ensemble on all ``rated`` rows, given their class counts and a sample for bin edges."""
    n_rows = sum(class_counts)
    late_weight = float(settings.late_weight)
    if not 0 <= late_weight < math.inf:
        raise ValueError("the weight of a late invoice must be finite and not negative")
    total_weight = class_counts[0] + late_weight * class_counts[1]
    weights = np.where(sample["label"].to_numpy() == 1, late_weight, 1.0)
    expected_weight = min(1.0, _SAMPLE_ROWS / n_rows) * total_weight
    bin_edges = [
        (
            np.nextafter([1.0], 0)
            if name in encoding.binary
            else _compute_bin_edges(
                sample[name].to_numpy(), weights, expected_weight, min(_BINS, n_rows)
            )
        )
        for name in encoding.features
    ]
    recipe = Recipe(
        **settings.params,
        seed=seed,
        depth=settings.depth,
        late_weight=late_weight,
        min_weight=settings.min_leaf_share * settings.row_fraction * total_weight,
        is_binary=np.array([name in encoding.binary for name in encoding.features]),
        width=max(map(len, bin_edges)) + 1,
        # A squared residual is at most 16, so fixed-point sums in this unit fit in 62 bits.
        unit=2.0 ** (math.ceil(math.log2(total_weight)) - 58),
    )
    spark = rated.sparkSession
    total_bytes = n_rows * (_BYTES_PER_ROW + len(bin_edges))
    if total_bytes <= _MIN_PARTITION_BYTES:
        blocks = _build_binned_blocks(rated, encoding, bin_edges, n_rows, 1)
        trees = blocks.mapPartitions(
            lambda part: grow_on_partition(list(part), recipe)
        ).collect()
    else:
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = math.ceil(total_bytes / _MAX_PARTITION_BYTES / n_cores) * n_cores
        trees = _grow_trees(
            _build_binned_blocks(rated, encoding, bin_edges, n_rows, n_partitions),
            recipe,
        )
    padded_edges = [
        np.pad(edges, (0, recipe.width - len(edges))) for edges in bin_edges
    ]
    return Ensemble(spark, trees, np.array(padded_edges), recipe)


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Compute edges for bins of roughly equal weight.

    The weight of the value zero is inferred as ``expected_weight`` minus that of all other values.
    """
    distinct, inverse = np.unique(values[values != 0], return_inverse=True)
    value_weights = np.bincount(inverse, weights[values != 0])
    if expected_weight - value_weights.sum() > np.finfo(float).eps * len(inverse) * 100:
        idx = distinct.searchsorted(0)
        value_weights = np.insert(
            value_weights, idx, expected_weight - value_weights.sum()
        )
        distinct = np.insert(distinct, idx, 0)
    candidates = (distinct[:-1] + distinct[1:]) / 2
    if len(candidates) < n_bins:
        return candidates
    cum_weights = value_weights.cumsum()
    midpoints = (cum_weights[:-1] + cum_weights[1:]) / 2
    selected = [-1]
    target = expected_weight / n_bins
    while (idx := max(selected[-1] + 1, midpoints.searchsorted(target, "right"))) < len(
        candidates
    ):
        selected.append(idx)
        target += expected_weight / n_bins
    return candidates[selected[1:]]


def _build_binned_blocks(
    rated: DataFrame,
    encoding: Encoding,
    bin_edges: Sequence[np.ndarray],
    n_rows: int,
    n_partitions: int,
) -> RDD:
    """Bin the rows into blocks. Each records its source partition and offset for row sampling."""
    block_rows = _BLOCK_ROWS
    n_source_partitions = rated.rdd.getNumPartitions()

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def serialize_block() -> pa.RecordBatch:
            matrix = np.hstack(buffer)
            block = Block(
                partition=partition, start=start, labels=matrix[0], bins=matrix[1:]
            )
            # Assign blocks by their position in the whole dataset to keep partitions balanced.
            target = int(
                (partition / n_source_partitions + (start + end) / 2 / n_rows)
                * n_partitions
            )
            return pa.record_batch({"block": [pickle.dumps(block)], "target": [target]})

        buffer, start, end = [], 0, 0
        for batch in filter(len, batches):
            partition_ids, labels, *features = (
                column.to_numpy() for column in batch.columns
            )
            buffer.append(
                np.array([labels, *map(np.searchsorted, bin_edges, features)], np.uint8)
            )
            partition, end = int(partition_ids[0]), end + len(batch)
            if end - start >= block_rows:
                yield serialize_block()
                buffer, start = [], end
        if buffer:
            yield serialize_block()

    def deserialize_block(row: tuple[bytes, int]) -> Block:
        block = pickle.loads(row[0])
        return Block(**vars(block), margins=np.zeros(len(block.labels)))

    df = rated.select(
        spark_partition_id().alias("_origin"), "label", *encoding.columns()
    )
    blocks = df.mapInArrow(build_blocks, "block binary, target long")
    return blocks.repartitionById(n_partitions, col("target").cast("int")).rdd.map(
        deserialize_block
    )


def _grow_trees(blocks: RDD, recipe: Recipe) -> list[Tree]:
    trees = []
    caches = []
    trees_per_cache = math.ceil(_LEVELS_PER_CACHE / max(recipe.depth, 1))
    try:
        for cache_idx, start in enumerate(range(0, recipe.trees, trees_per_cache)):
            upcoming = range(start, min(start + trees_per_cache, recipe.trees))
            reuse_cache = cache_idx % _CACHES_PER_LINEAGE > 0
            source, n_applied = (
                (caches[-1], start - trees_per_cache) if reuse_cache else (blocks, 0)
            )
            update_block = partial(
                advanced, trees=trees[n_applied:], recipe=recipe, upcoming=upcoming
            )
            caches.append(
                source.map(update_block).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            for tree_idx in upcoming:
                trees.append(
                    _grow_next_tree(caches[-1], trees[start:], tree_idx, recipe)
                )
                if len(caches) > 1:
                    caches.pop(0).unpersist()
        return trees
    finally:
        for cache in caches:
            cache.unpersist()


def _grow_next_tree(
    blocks: RDD, pending_trees: Sequence[Tree], number: int, recipe: Recipe
) -> Tree:
    """Grow a tree with one Spark job per level. Cached margins do not include ``pending_trees``."""

    def build_histograms(tree: Tree, nodes: np.ndarray) -> RDD:
        def aggregate_partition(
            partition: Iterable[Block],
        ) -> Iterable[tuple[int, np.ndarray]]:
            total = None
            for block in partition:
                hists = build_histograms_with_pending(
                    block, pending_trees, tree, nodes, recipe
                )
                total = hists if total is None else total + hists
            return () if total is None else enumerate(total)

        return blocks.mapPartitions(aggregate_partition)

    @histograms.by_subtraction
    def collect_histograms(tree: Tree, nodes: np.ndarray) -> np.ndarray:
        hists = build_histograms(tree, nodes).reduceByKeyLocally(add)
        return np.array([hists[idx] for idx in range(len(nodes))])

    def find_level_splits(tree: Tree, level: np.ndarray) -> np.ndarray:
        if all(2 * len(parents) <= _NARROW_LEVEL for parents in tree.levels):
            return find_best_splits(collect_histograms(tree, level), recipe)
        hists = build_histograms(tree, level).reduceByKey(
            add, math.ceil(len(level) / 128), int
        )
        splits = hists.mapValues(
            lambda hist: find_best_splits(hist[None], recipe)[0]
        ).collectAsMap()
        return np.array([splits[idx] for idx in range(len(level))])

    return histograms.grow_tree(number, recipe, find_level_splits)
