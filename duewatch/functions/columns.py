"""Helpers to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(**columns: Column) -> Column:
    """Add ``columns`` in a ``select`` so that downstream filters reuse their values.

    Catalyst pushes a filter below a projection by inlining the expression at every reference.
    Wrapping the columns in a single-row generator blocks this predicate pushdown.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
