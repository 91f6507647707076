"""Tests that each tree level processes only the rows that contribute to its histograms."""

import numpy as np
import pytest

from duewatch.modelling import histograms
from duewatch.modelling.histograms import NODE_DTYPE, Block, Recipe, Tree


@pytest.mark.parametrize("cut", [1, 7])
def test_computes_residuals_only_for_contributing_rows_without_changing_histograms(
    cut, monkeypatch
):
    rng = np.random.default_rng(0)
    nodes = np.zeros(3, NODE_DTYPE)
    nodes["cut"][0], nodes["low"][0], nodes["value"] = cut, 1, [0, -0.5, 0.25]
    tree = Tree(number=2, weight=0.1, nodes=nodes, levels=[np.zeros(1, np.intp)])
    is_sampled = rng.random(5_000) < 0.8
    block = Block(
        bins=rng.integers(0, 8, (3, 5_000), np.uint8),
        labels=rng.integers(0, 2, 5_000, np.uint8),
        margins=rng.normal(size=5_000),
        drawn={2: np.packbits(is_sampled)},
    )
    config = Recipe(width=8, late_weight=2.0, unit=2.0**-40)
    right_nodes = np.array([2])
    original_residuals = histograms.residuals
    row_counts = []
    targets = original_residuals(block, histograms.compute_margins(block, [tree]), 2)
    expected = histograms.build_histograms(
        block, histograms.locate(block, tree), targets, tree, right_nodes, config
    )

    monkeypatch.setattr(
        histograms,
        "residuals",
        lambda *args: row_counts.append(len(args[1])) or original_residuals(*args),
    )
    actual = histograms.build_histograms_with_pending(
        block, [tree], tree, right_nodes, config
    )
    np.testing.assert_array_equal(actual, expected)
    assert row_counts == [(is_sampled & (block.bins[0] > cut)).sum()]
