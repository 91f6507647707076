"""Sample a corpus to a token budget so that its subsets match target weights.

The subsets form a tree, such as domain, language and source. Each node splits its budget among its
children by weight. A child's shortfall is reallocated to its siblings first, and propagates to the
parent's siblings only once those are all exhausted. Each leaf is then sampled epoch by epoch, with
a separate seeded order per epoch, until its budget is used up.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from duewatch.llm.batches import map_texts
from duewatch.llm.frames import hint_shuffle_join
from duewatch.llm.texts import WordUnits
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordering import with_running_totals
from duewatch.sources.scratch import scratch_space, scratch_table


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that names its nodes, and their weights among siblings.

    If set, ``groups`` maps column values to nodes; unmapped values share a null node.
    Weights are looked up by path, such as ``web/de``, then by name, falling back to ``default``.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    groups: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")

    def node(self) -> Column:
        """Return the name of a document's node at this level."""
        value = col(self.column).cast("string")
        return (
            value if self.groups is None else _map_literal(self.groups, "string")[value]
        )

    def weight(self, path: Column) -> Column:
        """Return the weight of the last node in ``path``."""
        weights = _map_literal(self.weights, "double")
        by_path = weights[array_join(path, "/", "")]
        by_name = weights[element_at(path, -1)]
        return coalesce(by_path, by_name, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: the tree levels from the top down, and the token budget.

    The budget is ``tokens`` if given, and otherwise ``share`` of the corpus. Each document is
    sampled at most ``max_epochs`` times.
    """

    levels: Sequence[Level]
    share: float = 1.0
    tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.tokens or 0) < 0
        ):
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )

    def leaf(self) -> Column:
        """Return the path of node names from the top level to a document's leaf."""
        return array(*[level.node() for level in self.levels])


def allocate_leaf_budgets(leaf_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to a DataFrame of ``leaf`` and ``leaf_tokens``.

    The budgets sum to the mixture's budget, capped at the total capacity. Nodes with weight 0 are
    never allocated tokens, even to cover a shortfall, and their leaves are dropped.
    """
    paths = [F.slice("leaf", 1, depth) for depth in range(len(mixture.levels) + 1)]
    eligible = leaf_totals
    for level, path in zip(mixture.levels, paths[1:]):
        eligible = eligible.where(level.weight(path) > 0)
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (leaf_totals.agg(F.sum("leaf_tokens")).first()[0] or 0)
        )
    capacity = (F.sum("leaf_tokens") * mixture.max_epochs).alias("capacity")
    budgets = None
    for level, parent, path in zip(mixture.levels, paths, paths[1:]):
        nodes = eligible.groupBy(parent.alias("parent"), path.alias("node")).agg(
            capacity
        )
        if budgets is None:
            nodes = nodes.withColumn("to_share", lit(total_budget))
        else:
            nodes = nodes.join(budgets.toDF("parent", "to_share"), "parent")
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("weight", level.weight(col("node")))
        )
    return leaf_totals.join(budgets.toDF("leaf", "budget"), "leaf")


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    token_count: Column | None = None,
    to_the_token: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``epoch``, ``n_tokens`` and ``leaf_budget`` for each sample.

    Each leaf takes the longest prefix of whole documents that fits its budget. ``to_the_token``
    fills the remainder with the next document, truncated to ``n_tokens`` and flagged ``is_cut``.

    ``token_count`` defaults to the word count plus one end token, so null or empty text counts as
    1. Counts that are null or below 1 are treated as 1. A null name is a regular node. Rows in a
    leaf that share an ID, including null, are sampled as one document. Ties in the seeded order are
    broken by ascending ID. Extra columns are ignored; empty input produces empty output.
    """
    if token_count is None:
        token_count = word_count(col("text")) + 1
    sizes = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        mixture.leaf().alias("leaf"),
        greatest(token_count.cast("long"), lit(1)).alias("n_tokens"),
    )
    with scratch_space(docs.sparkSession) as store:
        sizes = store(
            sizes.groupBy("leaf", "doc_id").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        leaf_totals = store(
            sizes.groupBy("leaf").agg(F.sum("n_tokens").alias("leaf_tokens"))
        )
        # Ordering only matters for a leaf's final, partial epoch.
        last_epoch = expr("budget DIV leaf_tokens")
        keyed = lookup_join(
            sizes, allocate_leaf_budgets(leaf_totals, mixture), ["leaf"]
        ).withColumns(
            {
                "leaf_key": xxhash64(to_json("leaf")),
                "draw": xxhash64(lit(mixture.seed), last_epoch, "doc_id"),
            }
        )
        cumulative = with_running_totals(
            store(keyed), ["leaf_key"], ["draw", "doc_id"], ["n_tokens"]
        )
        size = col("n_tokens")
        remaining = col("budget") % col("leaf_tokens") - col("n_tokens_running") + size
        n_epochs = (
            last_epoch + (remaining >= (1 if to_the_token else size)).cast("int")
        ).cast("int")
        sampled = cumulative.where(n_epochs > 0).withColumn(
            "epoch", explode(sequence(lit(0), n_epochs - 1))
        )
        is_truncated = (col("epoch") == last_epoch) & (remaining < size)
        return scratch_table(
            sampled.select(
                *["doc_id", "leaf", "epoch"],
                when(is_truncated, remaining).otherwise(size).alias("n_tokens"),
                col("budget").alias("leaf_budget"),
                is_truncated.alias("is_cut"),
            )
        )


def mix_documents(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return the full rows of ``docs``, once for each time ``sample_mixture`` selects them."""
    sampled = sample_mixture(docs, mixture, token_count).select(
        struct("doc_id", "leaf").alias("key")
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), mixture.leaf().alias("leaf")
    )
    keyed = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return keyed.join(hint_shuffle_join(sampled), "key").select("row.*")


def word_count(text: Column) -> Column:
    """Count words, returning 0 for null. ``regexp_count`` would allocate a string per word."""
    text_bytes = text.cast("string").cast("binary")
    return map_texts(
        text_bytes, lambda texts: pa.array(WordUnits.of(texts).sizes), "long"
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: each node gets ``weight * level`` tokens, capped at its capacity.

    Siblings are sorted in saturation order. Assuming all preceding siblings are saturated gives a
    lower bound on the level, which is exact for the first unsaturated sibling.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "node")
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_tokens = col("to_share") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    fair_share = least(capacity, weight * F.max("level").over(full_window))
    # Round the running sum rather than each share to preserve the token total.
    budget = col("given") - lag("given", default=0).over(sibling_window)
    return (
        nodes.withColumn("level", remaining_tokens / remaining_weight)
        .withColumn("fair", fair_share)
        .withColumn("given", floor(F.sum("fair").over(running_window) + 0.5))
        .select("node", least(budget, capacity).alias("budget"))
    )


def _map_literal(mapping: Mapping[str, object], value_type: str) -> Column:
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return create_map(*entries).cast(f"map<string, {value_type}>")
