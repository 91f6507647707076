"""Hyperparameters and tuning search spaces for the two model families."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql.types import StructType

from duewatch.schemas import DOUBLE, MODEL_SETTINGS, build_schema

DEPTHWISE = "depthwise"
LEAFCAPPED = "leafcapped"

# Required hyperparameters for each model family.
_SHARED_PARAMS = (
    "trees",
    "max_depth",
    "learning_rate",
    "row_fraction",
    "column_fraction",
)
_REQUIRED_PARAMS = {
    DEPTHWISE: (*_SHARED_PARAMS, "positive_weight"),
    LEAFCAPPED: (*_SHARED_PARAMS, "max_leaves"),
}
FAMILIES = tuple(_REQUIRED_PARAMS)

_TREE_COUNTS = {DEPTHWISE: range(100, 601, 100), LEAFCAPPED: range(50, 501)}
_LEARNING_RATES = {DEPTHWISE: (0.001, 0.3), LEAFCAPPED: (0.0001, 1.0)}

PARAMS_SCHEMA = StructType(
    [*MODEL_SETTINGS, *build_schema(min_leaf_share=DOUBLE, min_gain=DOUBLE)]
)


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for training one tree ensemble.

    ``depthwise`` limits tree depth and weights late invoices by ``positive_weight``. ``leafcapped``
    weights all rows equally and limits each tree to ``max_leaves`` leaves. A split must leave at
    least ``min_leaf_share`` of the rows in each child and reduce residual variance by ``min_gain``.
    """

    family: str
    trees: int | None = None
    max_depth: int | None = None
    max_leaves: int | None = None
    learning_rate: float | None = None
    row_fraction: float | None = None
    column_fraction: float | None = None
    positive_weight: float | None = None
    min_leaf_share: float = 0.002
    min_gain: float = 0.0

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(
                f"unknown model family {self.family!r}; choose from {FAMILIES}"
            )
        missing = [
            name
            for name in _REQUIRED_PARAMS[self.family]
            if getattr(self, name) is None
        ]
        if missing:
            raise ValueError(
                f"{self.family} settings are missing: {', '.join(missing)}"
            )

    @property
    def params(self) -> Mapping[str, Any]:
        """The hyperparameters excluding ``family``, as recorded in the search log."""
        return {name: value for name, value in asdict(self).items() if name != "family"}

    @property
    def depth(self) -> int:
        """The effective maximum depth. MLlib grows trees level-wise, so a leaf limit caps depth."""
        if self.family == LEAFCAPPED:
            return min(self.max_depth, self.max_leaves.bit_length() - 1)
        return self.max_depth

    @property
    def late_weight(self) -> float:
        """The sample weight for rows with label 1. All other rows have weight 1."""
        return self.positive_weight if self.family == DEPTHWISE else 1.0

    def shortened(self, share: float) -> Settings:
        """Return a copy with the tree count scaled by ``share``, keeping at least two trees."""
        return replace(self, trees=max(2, round(self.trees * share)))


# Defaults used without tuning: points in the search space that perform well on payment histories.
DEFAULT_HYPERPARAMETERS = {
    DEPTHWISE: Settings(
        DEPTHWISE,
        trees=100,
        max_depth=3,
        learning_rate=0.03,
        row_fraction=0.8,
        column_fraction=0.8,
        positive_weight=2.0,
        min_leaf_share=0.02,
    ),
    LEAFCAPPED: Settings(
        LEAFCAPPED,
        trees=50,
        max_depth=3,
        max_leaves=8,
        learning_rate=0.05,
        row_fraction=1.0,
        column_fraction=0.8,
        min_leaf_share=0.02,
    ),
}


def generate_search_candidates(
    family: str, rng: random.Random, trials_per_fit: int
) -> Iterator[Settings]:
    """Yield the defaults, then random samples, each with ``trials_per_fit`` distinct tree counts."""
    for multiplier in range(1, trials_per_fit + 1):
        yield replace(
            DEFAULT_HYPERPARAMETERS[family],
            trees=multiplier * DEFAULT_HYPERPARAMETERS[family].trees,
        )
    while True:
        hyperparameters = sample_hyperparameters(family, rng)
        for num_trees in rng.sample(_TREE_COUNTS[family], trials_per_fit):
            yield replace(hyperparameters, trees=num_trees)


def sample_hyperparameters(family: str, rng: random.Random) -> Settings:
    """Sample a random configuration from the model family's search space."""
    if family == DEPTHWISE:
        return Settings(
            family,
            trees=rng.choice(_TREE_COUNTS[family]),
            max_depth=rng.randint(2, 10),
            learning_rate=_log_uniform(rng, *_LEARNING_RATES[family]),
            row_fraction=rng.uniform(0.3, 1.0),
            column_fraction=rng.uniform(0.3, 1.0),
            positive_weight=rng.uniform(1.0, 10.0),
            min_leaf_share=_log_uniform(rng, 0.0001, 0.05),
            min_gain=_log_uniform(rng, 1e-7, 1e-3),
        )
    return Settings(
        family,
        trees=rng.choice(_TREE_COUNTS[family]),
        max_depth=rng.randint(1, 10),
        max_leaves=rng.randint(2, 256),
        learning_rate=_log_uniform(rng, *_LEARNING_RATES[family]),
        row_fraction=rng.randint(1, 10) / 10,
        column_fraction=rng.randint(1, 10) / 10,
        min_leaf_share=_log_uniform(rng, 0.0001, 0.05),
    )


@dataclass(frozen=True)
class Effort:
    """Compute budget for the model search. The defaults correspond to a full retraining.

    An experiment's ``trials`` come in batches of ``trials_per_fit`` that differ only in tree count
    and so share one fit per fold. Each trial trains ``tree_share`` of its sampled tree count. The
    budget never changes other hyperparameters or skips rows, folds, features or experiments.

    If ``finalists`` is set, trials are first screened with a few trees on one or two folds, and
    only that many per experiment are cross-validated and logged.
    """

    trials: int = 60
    trials_per_fit: int = 2
    tree_share: float = 1.0
    elimination_steps: int = 50
    selection_trees: int = 600
    finalists: int | None = None

    def __post_init__(self) -> None:
        if min(self.trials, self.elimination_steps, self.selection_trees) < 2:
            raise ValueError(
                "trials, trees and elimination steps must each be at least 2"
            )
        if not 1 <= self.trials_per_fit <= min(map(len, _TREE_COUNTS.values())):
            raise ValueError(
                "a fit serves from one trial to as many as there are tree counts"
            )
        if not 0 < self.tree_share <= 1:
            raise ValueError("the share of trees must lie in (0, 1]")
        if self.finalists is not None and self.finalists < 1:
            raise ValueError("a race needs at least one finalist")


FULL_BUDGET = Effort()


def _log_uniform(rng: random.Random, low: float, high: float) -> float:
    return math.exp(rng.uniform(math.log(low), math.log(high)))
