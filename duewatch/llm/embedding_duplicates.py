"""Cluster near-duplicate embeddings by cosine similarity using an inverted multi-index.

Each vector is assigned to one index cell and probes its nearest cells. The number of probes is
calibrated to a target recall against a brute-force search. Query vectors and indexed vectors are
grouped into tiles of bounded size, where each candidate pair is verified by its exact cosine
similarity. Only the vector with the smaller ID acts as the query for a pair, so each link is found
once and can be counted without deduplication.

Large groups of duplicates take linear time. Identical vectors are deduplicated before the search.
Each dense region forms a *clique*: the vectors within half the threshold angle of its centre. By
the triangle inequality they are all linked and need no pairwise comparison. Dense regions are
detected in both the sample and the largest cells, so a group is found even if it is a tiny
fraction of the table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from duewatch.llm import arrays
from duewatch.llm.batches import Tables, map_groups, map_tables, iter_key_runs
from duewatch.llm.frames import collect_sample, uniform
from duewatch.llm.linking import EDGE_SCHEMA, find_component_roots, to_star_edges
from duewatch.llm.multi_index import MultiIndex, resize_vectors
from duewatch.operators.joins import lookup_join, salted_join
from duewatch.sources.scratch import scratch_space, scratch_table

logger = logging.getLogger(__name__)

# Approximate maximum number of vectors on each side (query and indexed) of a tile.
TILE_VECTORS = 2048

_VECTORS_PER_CELL = 8
_MIN_CODEWORDS = 8
_SAMPLES_PER_CODEWORD = 32

# Number of brute-force queries and of synthetic neighbours used to measure recall.
_RECALL_QUERIES = 256
_SYNTHETIC_NEIGHBOURS = 2048

# A clique requires _CLIQUE_MEMBERS nearby vectors in a sample of up to _CLIQUE_SAMPLE.
_CLIQUE_MEMBERS, _CLIQUE_SAMPLE = 32, 2048
_NO_CLIQUE = -1

# Maximum number of cells larger than a tile to search for cliques, and the approximate sample size
# per cell. Any remaining cells fall back to full pairwise comparison.
_MAX_CROWDS, _CROWD_SAMPLE = 512, 64


@dataclass(frozen=True)
class SearchPlan:
    """A fitted index with its probe count (``visits``), measured recall and clique centres.

    A tile covers ``strip`` consecutive cells. Denser cells get shorter strips, which avoids
    replicating a query to indexed vectors in cells that it does not probe.
    """

    index: MultiIndex
    threshold: float
    visits: int
    recall: float
    centres: np.ndarray
    strip: int

    def locate(self, tables: Tables) -> Tables:
        """Add each vector's cell and clique, and the cells and other cliques that it must probe."""
        max_angle = math.acos(self.threshold)
        for table, vectors in _iter_unit_vectors(tables):
            angles = np.arccos(np.clip(self._centre_cosines(vectors), -1, 1))
            in_clique = np.column_stack(
                [angles <= max_angle / 2 - 1e-6, np.ones(len(table), bool)]
            )
            clique = np.append(np.arange(angles.shape[1]), _NO_CLIQUE)[
                in_clique.argmax(axis=1)
            ]
            is_near = (angles <= 1.5 * max_angle + 1e-6) & (
                np.arange(angles.shape[1]) != clique[:, None]
            )
            probed_cells = self.index.nearest_cells(vectors, self.visits)
            new_columns = {
                "cell": self.index.cells(vectors),
                "clique": clique,
                "cells": arrays.rows_as_lists(probed_cells),
                "cliques": arrays.as_lists(np.nonzero(is_near)[1], is_near.sum(axis=1)),
            }
            yield pa.table(dict(zip(table.column_names, table.columns)) | new_columns)

    def verify(self, tile: pa.Table) -> Tables:
        """Yield link counts and edges to the component roots for the tile's linked vectors."""
        vectors = _normalize_embeddings(tile["embedding"])
        ids, copies, is_query = (
            tile[name].to_numpy() for name in ("id", "copies", "visits")
        )
        cell_lists = arrays.to_contiguous(tile["cells"])
        cells = cell_lists.flatten().to_numpy()
        rows = arrays.parent_indices(cell_lists.value_lengths().to_numpy())
        n_links = np.zeros(len(tile), np.int64)
        links = [np.empty((2, 0), np.int64)]
        for cell in np.unique(cells[~is_query[rows]]):
            cell_rows = rows[cells == cell]
            query_rows = cell_rows[is_query[cell_rows]]
            indexed_rows = cell_rows[~is_query[cell_rows]]
            is_linked = vectors[query_rows] @ vectors[indexed_rows].T >= self.threshold
            is_linked &= ids[query_rows, None] < ids[indexed_rows]
            n_links[query_rows] += is_linked @ copies[indexed_rows]
            n_links[indexed_rows] += copies[query_rows] @ is_linked
            query_pos, indexed_pos = np.nonzero(is_linked)
            links.append(
                np.stack([ids[query_rows][query_pos], ids[indexed_rows][indexed_pos]])
            )
        yield pa.table({"high": ids, "low": ids, "n_links": n_links}).filter(
            n_links > 0
        )
        star_edges = to_star_edges(*np.concatenate(links, axis=1))
        yield star_edges.append_column("n_links", pa.repeat(0, len(star_edges)))

    def _centre_cosines(self, vectors: np.ndarray) -> np.ndarray:
        if vectors.shape[1] != self.centres.shape[1]:
            return np.empty((len(vectors), 0))
        return vectors @ self.centres.T


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.99,
    max_sample: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (smallest ID
    in the connected component) and ``kept`` for each row. Every row is indexed and searched; only
    the codebooks are fitted on a sample, of at most ``max_sample`` distinct vectors. There are no
    false positives.

    A row has no links if its ID or label is null, or if its vector is null, empty, zero or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, and each gets an output row. Other columns are ignored. Empty input
    produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("the threshold and the target recall must lie in (0, 1]")
    input_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    has_keys = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = (
        has_keys & is_finite & exists("embedding", lambda x: x != 0)
    ).eqNullSafe(True)
    with scratch_space(embeddings.sparkSession) as materialize:
        points_df = materialize(
            input_df.where(is_valid)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
            .withColumn("space", xxhash64("label", size("embedding")))
        )
        unlabelled_df = points_df.drop("label")
        edges_df = points_df.selectExpr(
            "id AS high", "id AS low", "copies - 1 AS n_links"
        )
        if plan := fit_search_plan(
            unlabelled_df, threshold, target_recall, max_sample, seed
        ):
            added_fields = "cell int, clique int, cells array<int>, cliques array<int>"
            schema = f"{unlabelled_df.schema.toNullable().toDDL()}, {added_fields}"
            assigned_df = materialize(map_tables(unlabelled_df, plan.locate, schema))
            tiled_df = _split_skewed_tiles(_assign_tiles(assigned_df, plan.strip))
            verified_df = map_groups(
                tiled_df, "tile", plan.verify, f"{EDGE_SCHEMA}, n_links long"
            )
            edges_df = materialize(
                edges_df.union(verified_df).union(_clique_links(assigned_df))
            )
        roots_df = find_component_roots(edges_df.where(col("high") != col("low"))).toDF(
            "id", "root"
        )
        link_counts_df = edges_df.groupBy(col("high").alias("id")).agg(
            F.sum("n_links").alias("n_links")
        )
        clustered_df = points_df.join(link_counts_df, "id").join(roots_df, "id", "left")
        matched_df = salted_join(
            input_df.where(is_valid), clustered_df, ["label", "embedding"], "inner"
        )
        component_id = coalesce("root", "id", "vec_id")
        return scratch_table(
            matched_df.unionByName(
                input_df.where(~is_valid), allowMissingColumns=True
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def fit_search_plan(
    points_df: DataFrame,
    threshold: float,
    target_recall: float,
    max_sample: int,
    seed: int,
) -> SearchPlan | None:
    """Fit the index and tune the probe count to ``target_recall``. Return None for empty input.

    The target must be met both on the true links of sampled queries, found by brute force over all
    rows, and on synthetic neighbours exactly at the threshold, which are the hardest to find.
    """
    space_counts_df = points_df.groupBy("space").agg(count("*").alias("n"))
    n_points, n_spaces, n_pairs = space_counts_df.agg(
        F.sum("n"), count("*"), F.sum(F.pow("n", 2))
    ).first()
    if not n_points:
        return None
    randomized_df = points_df.withColumn("draw", uniform(seed, "id"))
    sample_table = collect_sample(
        randomized_df.where(col("draw") < 2 * max_sample / n_points), max_sample
    )
    dims = pc.list_value_length(sample_table["embedding"])
    sample_table = sample_table.filter(pc.equal(dims, pc.mode(dims)[0]["mode"]))
    sample = _normalize_embeddings(sample_table["embedding"])
    rng = np.random.default_rng(seed)
    target_codewords = round(math.sqrt(n_points / n_spaces / _VECTORS_PER_CELL))
    n_codewords = max(
        _MIN_CODEWORDS, min(target_codewords, max_sample // _SAMPLES_PER_CODEWORD)
    )
    training_vectors = resize_vectors(sample, max(sample.shape[1], 2))
    index = MultiIndex.fit(training_vectors, n_codewords, rng)

    queries = sample_table.take(np.arange(min(len(sample_table), _RECALL_QUERIES)))
    count_links = partial(
        _count_links_by_probe_depth, queries=queries, index=index, threshold=threshold
    )
    depth_counts_df = (
        map_tables(points_df, count_links, "steps long, n long")
        .groupBy("steps")
        .sum("n")
    )
    depths, n_links = (
        column.to_numpy() for column in depth_counts_df.toArrow().columns
    )
    synthetic_depths = _synthetic_probe_depths(index, training_vectors, threshold, rng)
    n_probes = np.quantile(synthetic_depths, target_recall, method="inverted_cdf")
    recall = np.mean(synthetic_depths <= n_probes)
    if len(depths):
        required_probes = np.quantile(
            depths, target_recall, weights=n_links, method="inverted_cdf"
        )
        n_probes = max(n_probes, required_probes)
        recall = np.average(depths <= n_probes, weights=n_links)
    logger.info(
        "visiting %d of %d cells gives a recall of %.4f",
        n_probes,
        index.size**2,
        recall,
    )
    centres = _find_dense_centres(sample[:_CLIQUE_SAMPLE], threshold)
    for cell_sample in _sample_dense_cells(
        randomized_df.where(size("embedding") == sample.shape[1]), index
    ):
        cell_centres = _find_dense_centres(cell_sample, threshold)
        centres = np.vstack(
            [centres, cell_centres[(cell_centres @ centres.T < threshold).all(axis=1)]]
        )
    expected_cell_size = n_pairs / n_points / index.size**2
    cells_per_strip = min(index.size, math.ceil(TILE_VECTORS / 2 / expected_cell_size))
    return SearchPlan(
        index, threshold, int(n_probes), float(recall), centres, cells_per_strip
    )


def _count_links_by_probe_depth(
    tables: Tables, queries: pa.Table, index: MultiIndex, threshold: float
) -> Tables:
    """Compare the queries with every vector and count the links by required probe depth."""
    query_vectors = _normalize_embeddings(queries["embedding"])
    query_ids = queries["id"].to_numpy()[:, None]
    query_spaces = queries["space"].to_numpy()[:, None]
    for table, vectors in _iter_unit_vectors(tables):
        if vectors.shape[1] != query_vectors.shape[1]:
            continue
        is_comparable = (query_spaces == table["space"].to_numpy()) & (
            query_ids != table["id"].to_numpy()
        )
        is_linked = is_comparable & (query_vectors @ vectors.T >= threshold)
        assigned_cells = index.cells(vectors)
        for query_row in np.flatnonzero(is_linked.any(axis=1)):
            cells, counts = np.unique(
                assigned_cells[is_linked[query_row]], return_counts=True
            )
            yield pa.table(
                {"steps": index.steps_to(query_vectors[query_row], cells), "n": counts}
            )


def _synthetic_probe_depths(
    index: MultiIndex, sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    queries = sample[np.arange(_SYNTHETIC_NEIGHBOURS) % len(sample)]
    noise = rng.standard_normal(queries.shape)
    orthogonal = arrays.normalize_rows(
        noise - (noise * queries).sum(axis=1, keepdims=True) * queries
    )
    neighbour_cells = index.cells(
        threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
    )
    return np.concatenate(
        [index.steps_to(*pair) for pair in zip(queries, neighbour_cells[:, None])]
    )


def _sample_dense_cells(drawn: DataFrame, index: MultiIndex) -> Iterator[np.ndarray]:
    """Count the vectors per cell and yield a sample from each of the largest oversized cells."""

    def assign_cells(tables: Tables) -> Tables:
        for table, vectors in _iter_unit_vectors(tables):
            yield table.append_column("cell", pa.array(index.cells(vectors)))

    cell_key = xxhash64("space", "cell").alias("crowd")
    cell_counts_df = (
        map_tables(drawn, assign_cells, "space long, cell long")
        .groupBy(cell_key)
        .count()
    )
    oversized_df = cell_counts_df.where(col("count") > TILE_VECTORS)
    largest_cells = (
        oversized_df.orderBy(desc("count"), "crowd").limit(_MAX_CROWDS).toArrow()
    )
    if not len(largest_cells):
        return
    samples = (
        map_tables(
            drawn, assign_cells, f"{drawn.schema.toNullable().toDDL()}, cell long"
        )
        .select(cell_key, "draw", "embedding")
        .join(broadcast(drawn.sparkSession.createDataFrame(largest_cells)), "crowd")
        .where(col("draw") * col("count") < _CROWD_SAMPLE)
        .toArrow()
        .sort_by(
            [("count", "descending"), ("crowd", "ascending"), ("draw", "ascending")]
        )
    )
    for _, cell_sample in iter_key_runs(samples, samples["crowd"].to_numpy()):
        yield _normalize_embeddings(cell_sample["embedding"])


def _find_dense_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    is_close = sample @ sample.T >= math.cos(math.acos(threshold) / 2)
    centres = []
    while (counts := is_close.sum(axis=1)).max() >= _CLIQUE_MEMBERS:
        members = np.flatnonzero(is_close[counts.argmax()])
        centres.append(sample[members].mean(axis=0))
        is_close[:, members] = False
    return arrays.normalize_rows(np.reshape(centres, (-1, sample.shape[1])))


def _assign_tiles(assigned_df: DataFrame, cells_per_strip: int) -> DataFrame:
    """Emit each vector as an indexed row in its own tile and a query row in each tile it probes."""
    vector_columns = ["id", "copies", "embedding"]

    def get_strip_id(cell: Column) -> Column:
        return floor(cell / cells_per_strip)

    indexed_df = assigned_df.select(
        xxhash64("space", get_strip_id(col("cell")), "clique").alias("tile"),
        *vector_columns,
        array("cell").alias("cells"),
        lit(False).alias("visits"),
    )
    queries_df = (
        assigned_df.withColumn(
            "strip", explode(array_distinct(transform("cells", get_strip_id)))
        )
        .withColumn("clique", explode(array_append("cliques", _NO_CLIQUE)))
        .select(
            xxhash64("space", "strip", "clique"),
            *vector_columns,
            F.filter("cells", lambda cell: get_strip_id(cell) == col("strip")),
            lit(True),
        )
    )
    return indexed_df.union(queries_df)


def _split_skewed_tiles(tiled_df: DataFrame) -> DataFrame:
    """Split both sides of each oversized tile into blocks and create one tile per block pair."""
    is_query = col("visits")
    other_block = col("other")
    block_count_exprs = [
        ceil(count_if(side) / TILE_VECTORS) for side in (is_query, ~is_query)
    ]
    block_counts_df = (
        tiled_df.groupBy("tile").agg(*block_count_exprs).toDF("tile", "guests", "hosts")
    )
    skewed_df = block_counts_df.where(greatest("guests", "hosts") > 1)
    n_query_blocks, n_indexed_blocks = (
        coalesce(side, lit(1)) for side in ("guests", "hosts")
    )
    own_block = pmod(
        xxhash64("id"), when(is_query, n_query_blocks).otherwise(n_indexed_blocks)
    )
    n_other_blocks = when(is_query, n_indexed_blocks).otherwise(n_query_blocks)
    block_pair = when(is_query, array(own_block, other_block)).otherwise(
        array(other_block, own_block)
    )
    return (
        lookup_join(tiled_df, skewed_df, ["tile"], "left")
        .where(n_other_blocks > 0)
        .withColumn("other", explode(sequence(lit(0), n_other_blocks - 1)))
        .withColumn("tile", xxhash64("tile", block_pair))
        .select(*tiled_df.columns)
    )


def _clique_links(assigned_df: DataFrame) -> DataFrame:
    members_df = assigned_df.where(col("clique") != _NO_CLIQUE).select(
        "space", "clique", "id", "copies"
    )
    cliques_df = members_df.groupBy("space", "clique").agg(
        F.min("id").alias("first"), F.sum("copies").alias("size")
    )
    return lookup_join(members_df, cliques_df, ["space", "clique"]).selectExpr(
        "id", "first", "size - copies"
    )


def _iter_unit_vectors(tables: Tables) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of rows with the same dimension, along with their L2-normalized vectors."""
    for table in tables:
        dims = pc.list_value_length(table["embedding"]).to_numpy()
        for dim in np.unique(dims):
            same_dim_rows = table.filter(dims == dim)
            for start in range(0, len(same_dim_rows), TILE_VECTORS):
                batch = same_dim_rows.slice(start, TILE_VECTORS)
                yield batch, _normalize_embeddings(batch["embedding"])


def _normalize_embeddings(embeddings: pa.ChunkedArray) -> np.ndarray:
    vectors = arrays.rows_from_lists(embeddings).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return arrays.normalize_rows(np.ldexp(vectors, -exponents))
