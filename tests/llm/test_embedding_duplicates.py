"""Tests for embedding deduplication against a brute-force cosine similarity matrix."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from duewatch.llm import embedding_duplicates
from duewatch.llm.arrays import normalize_rows
from duewatch.llm.embedding_duplicates import embedding_groups, fit_search_plan
from duewatch.llm.multi_index import MultiIndex
from tests.llm.corpora import reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def vectors_at_cosine_similarity(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compare(spark, vectors, labels, **kwargs):
    """Return the `embedding_groups` output sorted by ID and the exact adjacency matrix."""
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    actual = (
        embedding_groups(table(spark, rows, SCHEMA), **kwargs)
        .orderBy("vec_id")
        .toPandas()
    )
    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return actual, adjacency & ~np.eye(len(labels), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((1000, 64)))
    above = vectors_at_cosine_similarity(rng, base, 0.931)
    below = vectors_at_cosine_similarity(rng, base, 0.929)
    vectors = np.vstack([base, 7 * above, below])
    actual, adjacency = compare(spark, vectors, np.tile(np.arange(1000) % 2, 3))
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert actual.n_links.sum() >= 0.97 * adjacency.sum()


def test_large_cluster_border_points_and_chain_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE_VECTORS", 64)
    rng = np.random.default_rng(1)
    background = normalize_rows(rng.standard_normal((300, 16)))
    centre = np.repeat(background[:1], 150, axis=0)
    chain = [background[1:2]]
    for _ in range(20):
        chain.append(vectors_at_cosine_similarity(rng, chain[-1], 0.96))
    neighbours = [
        vectors_at_cosine_similarity(rng, centre, cosine)
        for cosine in (0.999, 0.985, 0.95)
    ]
    vectors = rng.permutation(np.vstack([background, centre, *neighbours, *chain]))
    actual, adjacency = compare(
        spark, vectors, (rng.random(len(vectors)) < 0.1) * 1, target_recall=1
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert actual.component_id.tolist() == list(roots.values())
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_dense_cells_use_short_strips_to_reduce_replication(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE_VECTORS", 32)
    vectors = np.random.default_rng(3).standard_normal((4096, 4)).tolist()
    points = table(spark, enumerate(vectors), "id long, embedding array<double>")
    points = points.selectExpr("*", "1L AS copies", "0L AS space")
    plan = fit_search_plan(points, 0.99, target_recall=0.99, max_sample=512, seed=0)
    indexed_df = spark.createDataFrame(
        pa.concat_tables(plan.locate([points.toArrow()]))
    )
    count_by_strip, count_by_row = (
        embedding_duplicates._split_skewed_tiles(
            embedding_duplicates._assign_tiles(indexed_df, n_cells)
        ).count()
        for n_cells in (plan.strip, plan.index.size)
    )
    assert (plan.strip, plan.index.size) == (1, 16)
    assert 3 * count_by_strip < count_by_row


def test_undersampled_clique_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE_VECTORS", 64)
    rng = np.random.default_rng(4)
    background = normalize_rows(rng.standard_normal((30_000, 16)))
    clique = vectors_at_cosine_similarity(
        rng, np.repeat(background[:1], 250, axis=0), 0.9999
    )
    vectors = np.vstack([clique, background[1:]]).tolist()
    points = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "embedding": vectors})
    )
    points = points.selectExpr("*", "1L AS copies", "0L AS space")
    plan = fit_search_plan(points, 0.93, target_recall=0.9, max_sample=2048, seed=0)
    members = pa.concat_tables(plan.locate([points.where("id < 250").toArrow()]))
    assert len(plan.centres) == 1 and set(members["clique"].to_pylist()) == {0}
    indexed_df = spark.createDataFrame(members)
    tiles = (
        embedding_duplicates._assign_tiles(indexed_df, plan.strip)
        .select("tile", "visits")
        .distinct()
    )
    assert tiles.count() == tiles.select("tile").distinct().count()
    assert set(embedding_duplicates._clique_links(indexed_df).collect()) == {
        (n, 0, 249) for n in range(250)
    }


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid + invalid)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [1e300, 1e300], 0),
        (32, [1.0, 1.0], 1),
    ]
    rows += [(40, [1.0, 1.0, 0.0], 0), (41, [2.0, 2.0, 0.1], 0)]
    linked = [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 0, 32, True),
    ]
    linked += [(40, 1, 40, True), (41, 1, 40, False)]
    actual = embedding_groups(table(spark, rows, SCHEMA))
    assert Counter(actual.collect()) == Counter(singletons + linked)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, [], SCHEMA)).isEmpty()


def test_multi_index_probes_cells_in_distance_order():
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.standard_normal((200, 9)))
    index = MultiIndex.fit(vectors, 6, rng)
    row_codebook, column_codebook = index.codebooks
    centroids = np.array(
        [[*row, *column] for row in row_codebook for column in column_codebook]
    )
    order = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2))
    for n_probes in (1, 4, 36):
        assert np.array_equal(
            index.nearest_cells(vectors, n_probes), order[:, :n_probes]
        )
    assert np.array_equal(index.cells(vectors), order[:, 0])
    assert index.steps_to(vectors[0], order[0]).tolist() == list(range(1, 37))
