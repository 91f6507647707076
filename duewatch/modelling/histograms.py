"""Histogram-based gradient-boosted trees (Friedman, 2001; Ke et al., 2017).

The loss, splits and random sampling match MLlib's ``GBTClassifier``. Per-block sums are quantized
to integers, so the merged histograms are identical in any aggregation order and on any cluster.

This module holds the NumPy routines for row blocks and histograms; ``binned`` runs them on Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import islice
from types import SimpleNamespace

import numpy as np

from duewatch.modelling.draws import (
    sample_feature_subsets,
    generate_node_seeds,
    generate_row_uniforms,
)

# Plain namespaces, so executors can deserialize them without this package installed.
# A Block holds the `bins` (one array row per feature), `labels` and `margins` of one `partition`
# from row offset `start`. A Tree holds its `nodes`; `levels` lists the split nodes at each depth.
# A Route is a fitted tree stored as one array per node field; leaves point to themselves.
Block = Tree = Route = Recipe = SimpleNamespace

# Rows with bin index <= `cut` go to node `low`; the rest go to node `low + 1`.
NODE_DTYPE = np.dtype(
    [(name, np.intp) for name in ("feature", "cut", "low", "n_rows")]
    + [(name, float) for name in ("weight", "value", "gain")]
)

# Up to this many nodes per level, testing all rows against each node beats a per-row node lookup.
_SMALL_NODE_COUNT = 16
_PURE_VARIANCE = 1e-10


def advanced(
    block: Block, trees: Sequence[Tree], recipe: Recipe, upcoming: range
) -> Block:
    """Return the block with margins updated by ``trees`` and sample masks for ``upcoming`` trees."""
    margins = compute_margins(block, trees)
    sample_masks = {}
    for number in upcoming if recipe.row_fraction < 1 else ():
        uniforms = generate_row_uniforms(
            recipe.seed + number + block.partition + 1, block.start, len(margins)
        )
        sample_masks[number] = np.packbits(uniforms < recipe.row_fraction)
    return Block(**{**vars(block), "margins": margins, "drawn": sample_masks})


def compute_margins(block: Block, trees: Sequence[Tree]) -> np.ndarray:
    """Return each row's margin (half the log-odds) after adding the predictions of ``trees``."""
    margins = block.margins
    for tree in trees:
        margins = margins + (tree.weight * tree.nodes["value"]).take(
            locate(block, tree)
        )
    return margins


def residuals(block: Block, margins: np.ndarray, number: int) -> np.ndarray:
    """Return the targets for tree ``number``: -1/+1 labels for tree 0, else the negative gradient."""
    signs = block.labels * 2.0 - 1
    with np.errstate(over="ignore"):
        return 4 * signs / (1 + np.exp(2 * signs * margins)) if number else signs


def locate(
    block: Block, tree: Tree, prev_node_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's leaf ID. Given ``prev_node_ids``, apply only the last level of splits."""
    n_rows, nodes = len(block.labels), tree.nodes
    node_ids = np.zeros(n_rows, np.int32 if len(nodes) >= 2**15 else np.int16)
    node_ids += 0 if prev_node_ids is None else prev_node_ids
    for level in tree.levels if prev_node_ids is None else tree.levels[-1:]:
        if len(level) <= _SMALL_NODE_COUNT:
            for node, (feature, threshold, low, *_) in zip(
                level.tolist(), nodes[level].tolist()
            ):
                child_offsets = (block.bins[feature] > threshold) + node_ids.dtype.type(
                    low - node
                )
                node_ids += (node_ids == node) * child_offsets
        else:
            current_ids = node_ids.astype(np.intp)
            bins = block.bins.take(
                (nodes["feature"] * n_rows).take(current_ids) + np.arange(n_rows)
            )
            is_split = np.isin(np.arange(len(nodes)), level)
            low = np.where(is_split, nodes["low"], np.arange(len(nodes))).astype(
                node_ids.dtype
            )
            thresholds = np.where(is_split, nodes["cut"], 255).astype(np.uint8)
            node_ids = low.take(current_ids) + (bins > thresholds.take(current_ids))
    return node_ids


def build_histograms_with_pending(
    block: Block,
    pending_trees: Sequence[Tree],
    tree: Tree,
    wanted: np.ndarray,
    recipe: Recipe,
) -> np.ndarray:
    """Run ``build_histograms`` on a block whose margins do not yet include ``pending_trees``.

    Below the root, most rows do not contribute, so they are filtered out before applying those trees.
    """
    node_ids = locate(block, tree)
    if tree.levels:
        row_indices, _ = _select_sampled_rows(block, node_ids, tree, wanted)
        subset = {
            x: getattr(block, x).take(row_indices, axis=-1)
            for x in ("bins", "labels", "margins")
        }
        block, node_ids = Block(**subset, drawn={}), node_ids.take(row_indices)
    targets = residuals(block, compute_margins(block, pending_trees), tree.number)
    return build_histograms(block, node_ids, targets, tree, wanted, recipe)


def build_histograms(
    block: Block,
    node_ids: np.ndarray,
    targets: np.ndarray,
    tree: Tree,
    wanted: np.ndarray,
    recipe: Recipe,
) -> np.ndarray:
    """Build one flattened histogram for each node in ``wanted``.

    Each holds the row count of each class and the weighted sum of ``targets`` per feature and bin,
    followed by the node's weighted sum of squared targets.
    """
    row_indices, slots = _select_sampled_rows(block, node_ids, tree, wanted)
    groups = (2 * slots + block.labels).take(row_indices).astype(np.intp)
    targets = targets.take(row_indices)
    n_groups, n_bins = 2 * len(wanted), recipe.width

    # When rows far outnumber histogram cells, count two features per pass using a joint histogram.
    stride = 2 if len(row_indices) > 4 * n_groups * n_bins**2 else 1
    histograms = np.empty((2, len(block.bins), n_groups, n_bins))
    offsets = groups * n_bins**stride
    for first in range(0, len(block.bins), stride):
        last = min(first + stride, len(block.bins)) - 1
        bins = block.bins[first]
        if stride > 1:
            bins = bins * np.uint16(n_bins) + block.bins[last]
        cells = offsets + (
            bins.take(row_indices) if len(row_indices) < len(bins) else bins
        )
        for sums, weights in zip(histograms, (None, targets)):
            joint = np.bincount(cells, weights, n_groups * n_bins**stride).reshape(
                n_groups, n_bins, -1
            )
            if stride > 1:
                sums[first], sums[last] = joint.sum(axis=2), joint.sum(axis=1)
            else:
                sums[first] = joint[..., 0]

    def quantize_sum(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
        return np.rint((negative + recipe.late_weight * positive) / recipe.unit)

    counts, sums = histograms.swapaxes(1, 2)
    sum_squares = np.bincount(groups, targets * targets, n_groups)
    parts = (
        counts[::2],
        counts[1::2],
        *(quantize_sum(x[::2], x[1::2]) for x in (sums, sum_squares)),
    )
    return np.hstack([part.reshape(len(wanted), -1) for part in parts]).astype(np.int64)


def find_best_splits(histograms: np.ndarray, recipe: Recipe) -> np.ndarray:
    """Find the best split for each node and feature.

    Each result holds the gain, bin threshold, and row count, weight and mean of the low and high child.
    The gain is 0 if no split is valid, and -1 if the node is pure.
    """
    bin_stats = (
        histograms[:, :-1].reshape(len(histograms), 3, -1, recipe.width).swapaxes(0, 1)
    )
    low_sums = (bin_stats * (bin_stats[0] + bin_stats[1] > 0)).cumsum(axis=3)
    totals = low_sums[..., -1:]

    def summarize(
        n_negative: np.ndarray, n_positive: np.ndarray, target_sum: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weight = n_negative + recipe.late_weight * n_positive
        return (
            n_negative + n_positive,
            weight,
            target_sum * recipe.unit / np.where(weight > 0, weight, 1),
        )

    _, low_weight, low_mean, _, high_weight, high_mean = stats = *summarize(
        *low_sums
    ), *summarize(*totals - low_sums)
    _, weight, mean = summarize(*totals)
    weight = np.where(weight > 0, weight, 1)
    gains = low_weight * high_weight * ((low_mean - high_mean) / weight) ** 2
    gains *= (np.minimum(low_weight, high_weight) >= recipe.min_weight) & (
        gains >= recipe.min_gain
    )
    variance = histograms[:, -1] * recipe.unit / weight[:, 0, 0] - mean[:, 0, 0] ** 2
    gains[variance < _PURE_VARIANCE] = -1
    thresholds = gains.argmax(axis=2, keepdims=True)
    gain, *best_stats = (
        np.take_along_axis(values, thresholds, axis=2) for values in (gains, *stats)
    )
    return np.concatenate([gain, thresholds, *best_stats], axis=2)


def by_subtraction(count: Callable[[Tree, np.ndarray], np.ndarray]) -> Callable:
    """Wrap ``count`` to use histogram subtraction across successive levels of a tree.

    Only the smaller sibling is counted; the larger is derived from the parent's histogram.
    """
    by_node = {}

    def build_level_histograms(tree: Tree, level: np.ndarray) -> np.ndarray:
        nonlocal by_node
        if tree.levels:
            parents, row_counts = tree.levels[-1], tree.nodes["n_rows"]
            low = tree.nodes["low"][parents]
            low_is_larger = row_counts[low] > row_counts[low + 1]
            smaller = count(tree, low + low_is_larger)
            larger = [
                by_node[parent] - sibling for parent, sibling in zip(parents, smaller)
            ]
            by_node = dict(
                [*zip(low + low_is_larger, smaller), *zip(low + ~low_is_larger, larger)]
            )
        else:
            by_node = dict(zip(level, count(tree, level)))
        return np.array([by_node[node] for node in level])

    return build_level_histograms


def grow_tree(
    number: int, recipe: Recipe, find_splits: Callable[..., np.ndarray]
) -> Tree:
    """Grow a tree level by level. ``find_splits`` returns ``find_best_splits`` for the current level."""
    weight = recipe.learning_rate if number else 1.0
    tree = Tree(number=number, weight=weight, nodes=np.zeros(1, NODE_DTYPE), levels=[])
    level = np.zeros(1, np.intp)
    seeds = generate_node_seeds(recipe.seed + number)
    n_features = len(recipe.is_binary)
    subset_size = math.ceil(recipe.column_fraction * n_features)
    while len(level):
        splits = find_splits(tree, level)
        if tree.levels:
            is_impure = splits[:, 0, 0] >= 0
            level = level[is_impure]
            splits = splits[is_impure]
        else:
            row_counts, weights, means = splits[0, 0, 2:].reshape(2, 3).T
            mean = weights @ means / (weights.sum() or 1)
            tree.nodes[0] = 0, 0, 0, row_counts.sum(), weights.sum(), mean, 0
        subsets = sample_feature_subsets(
            list(islice(seeds, len(level))), n_features, subset_size
        )
        indices = np.arange(len(level))
        features = subsets[indices, splits[indices[:, None], subsets, 0].argmax(axis=1)]
        can_split = (splits[indices, features, 0] > 0) & (recipe.depth > 0)
        level = _split_nodes(
            tree,
            level[can_split],
            features[can_split],
            splits[indices, features][can_split],
            recipe,
        )
        if len(tree.levels) >= recipe.depth:
            break
    return tree


def is_flipped(tree: Tree, parents: np.ndarray, recipe: Recipe) -> np.ndarray:
    """Check whether the high child is on the left. Categorical splits put the lower mean left."""
    low = tree.nodes["low"][parents]
    values = tree.nodes["value"]
    return recipe.is_binary[tree.nodes["feature"][parents]] & (
        values[low + 1] < values[low]
    )


def grow_on_partition(blocks: Sequence[Block], recipe: Recipe) -> list[Tree]:
    """Train all trees locally on single-partition data, avoiding distributed aggregation per level."""
    trees = []
    for number in range(recipe.trees):
        blocks = [
            advanced(x, trees[-1:], recipe, range(number, number + 1)) for x in blocks
        ]
        trees.append(_grow_next_tree(blocks, number, recipe))
    return trees


def compute_staged_margins(
    routes: Sequence[Route],
    values: np.ndarray,
    is_binary: np.ndarray,
    counts: Sequence[int],
) -> list[np.ndarray]:
    """Return the margins of the rows in ``values`` at each tree count in ``counts``."""
    indicators = values[:, is_binary].repeat(2, axis=1) != np.tile(
        [0, 1], is_binary.sum()
    )
    values = np.ascontiguousarray(np.hstack([values, indicators]))
    row_offsets = np.arange(len(values)) * values.shape[1]
    margins = 0.0
    staged_margins = {}
    for count, route in enumerate(routes[: max(counts)], start=1):
        node_ids = np.zeros(len(values), np.intp)
        for _ in range(route.depth):
            feature_values = values.take(row_offsets + route.columns.take(node_ids))
            node_ids = route.children.take(
                2 * node_ids + (feature_values > route.bounds.take(node_ids))
            )
        margins = margins + route.margins.take(node_ids)
        if count in counts:
            staged_margins[count] = margins
    return [staged_margins[count] for count in counts]


def _select_sampled_rows(
    block: Block, node_ids: np.ndarray, tree: Tree, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of sampled rows in ``wanted`` nodes, and each row's slot in ``wanted`` (or -1)."""
    slot_by_node = np.full(len(tree.nodes), -1, np.int32)
    slot_by_node[wanted] = np.arange(len(wanted))
    slots = slot_by_node.take(node_ids)
    is_selected = slots >= 0
    if block.drawn:
        is_selected &= np.unpackbits(block.drawn[tree.number], count=len(slots)).view(
            bool
        )
    return np.flatnonzero(is_selected), slots


def _grow_next_tree(blocks: Sequence[Block], number: int, recipe: Recipe) -> Tree:
    targets = [residuals(block, block.margins, number) for block in blocks]
    node_ids = [None] * len(blocks)

    @by_subtraction
    def sum_histograms(tree: Tree, wanted: np.ndarray) -> np.ndarray:
        node_ids[:] = [
            locate(block, tree, prev_ids) for block, prev_ids in zip(blocks, node_ids)
        ]
        return sum(
            build_histograms(*args, tree, wanted, recipe)
            for args in zip(blocks, node_ids, targets)
        )

    return grow_tree(
        number,
        recipe,
        lambda tree, level: find_best_splits(sum_histograms(tree, level), recipe),
    )


def _split_nodes(
    tree: Tree,
    parents: np.ndarray,
    features: np.ndarray,
    splits: np.ndarray,
    recipe: Recipe,
) -> np.ndarray:
    """Split ``parents`` in place and return the child node IDs in feature-sampling order."""
    low = len(tree.nodes) + 2 * np.arange(len(parents))
    for name, values in zip(
        ("feature", "low", "gain", "cut"), (features, low, *splits.T)
    ):
        tree.nodes[name][parents] = values
    children = np.zeros(2 * len(parents), NODE_DTYPE)
    children["n_rows"], children["weight"], children["value"] = (
        splits[:, 2:].reshape(-1, 3).T
    )
    tree.nodes = np.concatenate([tree.nodes, children])
    tree.levels.append(parents)
    flipped = is_flipped(tree, parents, recipe)
    return np.column_stack([low + flipped, low + ~flipped]).ravel()[::-1]
