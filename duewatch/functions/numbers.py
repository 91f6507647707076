"""Small numeric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, signum, when

from duewatch.schemas import MONEY_TOTAL

# Magnitudes below this are floating-point noise.
EPSILON = 1e-9


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column exactly, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def is_probability(score: Column) -> Column:
    """Check that ``score`` is in [0, 1]. NaN fails because Spark orders it above every number."""
    return score.between(0.0, 1.0)


def zero_if_negligible(value: Column) -> Column:
    """Replace values whose magnitude is below ``EPSILON`` with 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double half away from zero.

    ``F.round`` allocates a BigDecimal per value, which would dominate a pass over all features.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    rounded = signum(value) * floor(scaled + 0.5) / scale
    return when(scaled < 0.5, 0.0).when(scaled < 2.0**52, rounded).otherwise(value)
