"""Mine hard negatives for contrastive training: similar to an anchor, but less so than its positive.

Vectors are quantised to integers, so scores and ties are exact. Anchors and candidates are
hash-partitioned into blocks of bounded size. Each pair of an anchor block and a candidate block
forms a tile, which is scored with ``bit_planes`` and emits only its top-k rows per anchor. The
first pass finds the positives, and the second finds the negatives in each positive's score band.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from duewatch.llm import arrays, bit_planes
from duewatch.llm.batches import Tables, map_tables, iter_key_runs, ship_library
from duewatch.llm.frames import shuffle_partitions
from duewatch.sources.scratch import scratch_space, scratch_table

# Approximate number of vector components on each side of a tile. Every vector counts as at least
# _MIN_COMPONENTS, which also bounds the number of rows per side.
BLOCK_COMPONENTS = 2**21
_MIN_COMPONENTS = 64

_ANCHOR_BATCH_SIZE = 64

# The inner product of two vectors fits in 64 bits if their squared norms are below this limit.
_MAX_SQUARED_LENGTH = 2.0**62
_EXCLUDED_SCORE = np.iinfo(np.int64).min

_CANDIDATE_SCHEMA = "vec_id long, label string, dimensions int, planes binary"
_MATCH_COLUMNS = ("anchor_id", "band", "vec_id", "score")

# Maps an anchor batch, its scores and a same-label mask to one candidate eligibility mask per band.
BandMaskFn = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score;
    anything higher is more likely mislabelled than hard. Vector components are multiplied by
    ``scale`` and rounded down.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(
                "positives, negatives and the scale must each be at least 1"
            )
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the band must lie within 0 to 100 percent")


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find positives for the rows matching ``is_anchor``, and the hardest negatives for each.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores.
    Positives are the top-scoring other rows with the anchor's ``label``. Negatives are the
    top-scoring rows with a different label within the score band, bounds included. Rows are ranked
    by descending score, with ties broken by the smaller ``vec_id``. A positive with an empty band,
    for example one with a score below 0, produces no rows.

    Rows with a null ID, label or vector, or with a null or non-finite component, are dropped.
    Vectors of different dimensions are not compared; zero and empty vectors score 0. Rows are
    deduplicated by ID, keeping the first by label and vector. Other columns are ignored. Empty
    input produces empty output. The job fails if a vector is too large for 64-bit scores.
    """
    with scratch_space(embeddings.sparkSession) as materialize:
        vectors = materialize(_quantise_embeddings(embeddings, is_anchor, config.scale))
        tiling = Tiling.sized(
            vectors, materialize(map_tables(vectors, _pack_vectors, _CANDIDATE_SCHEMA))
        )
        anchors = vectors.where("is_anchor")

        nearest_df = tiling.search(
            anchors, _positive_masks, config.positives, own_labels_only=True
        )
        positives_df = materialize(_with_score_bands(nearest_df, config))
        anchor_bands_df = anchors.join(positives_df, col("vec_id") == col("anchor_id"))
        negatives_df = tiling.search(anchor_bands_df, _negative_masks, config.negatives)
        positive = col("positives")[col("band")]
        return scratch_table(
            negatives_df.join(positives_df, "anchor_id").select(
                "anchor_id",
                positive["vec_id"].alias("positive_id"),
                "rank",
                col("vec_id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                col("score").alias("negative_score"),
            )
        )


@dataclass(frozen=True)
class Tiling:
    """The packed candidates and the block counts used to partition anchors and candidates."""

    candidates: DataFrame
    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def sized(cls, vectors: DataFrame, candidates: DataFrame) -> Tiling:
        """Create a tiling with blocks that fit in a task and at least one tile per core."""
        row_cost = greatest("dimensions", lit(_MIN_COMPONENTS))
        total_costs = vectors.agg(
            F.sum(when(col("is_anchor"), row_cost)), F.sum(row_cost)
        ).first()
        n_anchor_blocks, n_candidate_blocks = (
            math.ceil((total or 1) / BLOCK_COMPONENTS) for total in total_costs
        )
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        return cls(
            candidates,
            n_anchor_blocks,
            max(n_candidate_blocks, math.ceil(n_cores / n_anchor_blocks)),
        )

    def search(
        self,
        anchors: DataFrame,
        bands: BandMaskFn,
        k: int,
        own_labels_only: bool = False,
    ) -> DataFrame:
        """Return ``vec_id``, ``score`` and ``rank`` of the top k per ``anchor_id`` and ``band``."""
        ship_library(anchors.sparkSession)

        def search_tile(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            matches = list(
                _top_k_in_tile(anchor_block, candidate_block, bands, k, own_labels_only)
            )
            columns = np.hstack(
                [np.empty((len(_MATCH_COLUMNS), 0), np.int64), *matches]
            )
            return pa.table(dict(zip(_MATCH_COLUMNS, columns)))

        n_rows = self.anchor_blocks
        n_columns = self.candidate_blocks
        tiled_anchors_df = self._in_tiles(
            anchors, _hash_block_id(n_rows), _explode_block_ids(n_columns)
        )
        tiled_candidates_df = self._in_tiles(
            self.candidates, _explode_block_ids(n_rows), _hash_block_id(n_columns)
        )
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "vec_id"
        )
        return (
            tiled_anchors_df.groupBy("tile", "dimensions")
            .cogroup(tiled_candidates_df.groupBy("tile", "dimensions"))
            .applyInArrow(
                search_tile, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
            )
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= k)
        )

    def _in_tiles(self, vectors: DataFrame, row: Column, column: Column) -> DataFrame:
        assigned_df = vectors.select("*", row.alias("row"), column.alias("column"))
        tile_id = col("row").cast("long") * self.candidate_blocks + col("column")
        # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
        n_partitions = shuffle_partitions(vectors)
        return assigned_df.select(*vectors.columns, tile_id.alias("tile")).repartition(
            n_partitions, "tile", "dimensions"
        )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, quantise the vectors to integers and deduplicate by ID."""
    input_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("label").cast("string").alias("label"),
        col("embedding").cast("array<double>").alias("values"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid_df = input_df.dropna().where(forall("values", lambda x: F.abs(x) < math.inf))
    squared_norm = aggregate("values", lit(0.0), lambda acc, x: acc + x * x)
    vector = when(
        squared_norm * scale**2 < _MAX_SQUARED_LENGTH,
        transform("values", lambda x: floor(x * scale)),
    ).otherwise(raise_error("a vector is too large for 64-bit scores; lower the scale"))
    first_record = F.min(struct("label", vector.alias("vector"), "is_anchor"))
    deduplicated_df = (
        valid_df.groupBy("vec_id")
        .agg(first_record.alias("first"))
        .select("vec_id", "first.*")
    )
    return deduplicated_df.withColumn("dimensions", size("vector"))


def _pack_vectors(vectors: Tables) -> Tables:
    for table in vectors:
        table = table.sort_by("dimensions")
        for _, same_dim_rows in iter_key_runs(table, table["dimensions"].to_numpy()):
            yield same_dim_rows.append_column(
                "planes", bit_planes.pack(_to_matrix(same_dim_rows))
            )


def _with_score_bands(nearest_df: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect each anchor's ``positives`` in rank order, with ``low`` and ``high`` band bounds."""
    one_percent = col("score").cast("decimal(19)") / 100
    low = ceil(one_percent * config.min_percent)
    high = floor(one_percent * config.max_percent)
    bounds = [low.cast("long").alias("low"), high.cast("long").alias("high")]
    positives = sort_array(collect_list(struct("rank", "vec_id", "score", *bounds)))
    return nearest_df.groupBy("anchor_id").agg(positives.alias("positives"))


def _positive_masks(
    _: pa.Table, __: np.ndarray, same: np.ndarray
) -> Iterator[np.ndarray]:
    yield same


def _negative_masks(
    anchors: pa.Table, scores: np.ndarray, same: np.ndarray
) -> Iterator[np.ndarray]:
    positives = arrays.to_contiguous(anchors["positives"])
    counts = positives.value_lengths().to_numpy()[:, None]
    offsets = arrays.sizes_to_offsets(counts)[:-1, None]
    lows, highs = (
        positives.flatten().field(name).to_numpy() for name in ("low", "high")
    )
    for band in range(counts.max()):
        low, high = (
            bounds.take(offsets + band, mode="clip") for bounds in (lows, highs)
        )
        yield (band < counts) & ~same & (low <= scores) & (scores <= high)


def _top_k_in_tile(
    anchors: pa.Table,
    candidates: pa.Table,
    bands: BandMaskFn,
    k: int,
    own_labels_only: bool,
) -> Iterator[np.ndarray]:
    """Yield the top-k matches per anchor and band as matrices whose rows are ``_MATCH_COLUMNS``."""
    if not (len(anchors) and len(candidates)):
        return
    anchors = anchors.sort_by("label")
    candidates = candidates.sort_by("vec_id")
    planes = bit_planes.align_planes(
        candidates["planes"], candidates["dimensions"][0].as_py()
    )
    all_labels = pa.chunked_array(
        [*anchors["label"].chunks, *candidates["label"].chunks]
    )
    anchor_labels, candidate_labels = np.split(
        arrays.factorize(all_labels), [len(anchors)]
    )
    for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        batch = anchors.slice(start, _ANCHOR_BATCH_SIZE)
        batch_labels = anchor_labels[start : start + len(batch)]
        candidate_filter = (
            np.isin(candidate_labels, batch_labels) if own_labels_only else slice(None)
        )
        anchor_ids = batch["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()[candidate_filter]
        scores = bit_planes.inner_products(
            _to_matrix(batch), planes[:, :, candidate_filter]
        )
        scores[anchor_ids[:, None] == candidate_ids] = _EXCLUDED_SCORE
        same_label = batch_labels[:, None] == candidate_labels[candidate_filter]
        for band, is_eligible in enumerate(bands(batch, scores, same_label)):
            for rows, best_cols in _iter_top_k(
                np.where(is_eligible, scores, _EXCLUDED_SCORE), k
            ):
                matches = (
                    anchor_ids[rows],
                    np.full(len(rows), band),
                    candidate_ids[best_cols],
                    scores[rows, best_cols],
                )
                yield np.stack(matches)


def _iter_top_k(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of each row's next-highest score, up to ``k`` times.

    Exhausted rows are skipped and ties resolve to the first column. Modifies ``scores`` in place.
    """
    for _ in range(min(k, scores.shape[1])):
        best_cols = scores.argmax(axis=1)
        rows = np.flatnonzero(
            scores[np.arange(len(scores)), best_cols] != _EXCLUDED_SCORE
        )
        scores[rows, best_cols[rows]] = _EXCLUDED_SCORE
        yield rows, best_cols[rows]


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    components = arrays.to_contiguous(vectors["vector"]).flatten().to_numpy()
    return components.reshape(len(vectors), vectors["dimensions"][0].as_py())


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
