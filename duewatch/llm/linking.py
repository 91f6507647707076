"""Group near duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duewatch.llm.batches import Tables, coalesce_tables, map_tables
from duewatch.operators.components import connected_components

EDGE_SCHEMA = "high long, low long"
LINKS_PER_TASK = 2_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialised and match ``EDGE_SCHEMA``. Edges are first contracted within each
    partition, so the distributed passes only need to merge components that span partitions.
    """
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    contracted = map_tables(
        edges.select("high", "low").coalesce(n_partitions), _contract_edges, EDGE_SCHEMA
    )
    return connected_components(contracted).toDF("node", "root")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce a graph to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    high, low = np.split(endpoints, 2)
    while len(high):
        np.minimum.at(root, np.maximum(high, low), np.minimum(high, low))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[high] != root[low]
        high = root[high[unmerged]]
        low = root[low[unmerged]]
    non_root = root != np.arange(len(nodes))
    return pa.table({"high": nodes[non_root], "low": nodes[root[non_root]]})


def _contract_edges(tables: Tables) -> Tables:
    for edges in coalesce_tables(tables, 16 * LINKS_PER_TASK):
        yield to_star_edges(edges["high"].to_numpy(), edges["low"].to_numpy())
