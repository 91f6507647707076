"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00",
    "12 + 34",
    "é 日本語 😀",
    "a\n\nb\r\na\n",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score spans kept component_id draw row key leaf words lines stratum length piece ids budget "
    "label first bucket start end tile trains symbols n_words n_tokens"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = make_df(spark, list(rows), schema)
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a test ``table`` from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string")


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace (naive reference implementation)."""
    data = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0D]+", (data.lower() if lower else data).decode())


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a string of random words, each two to seven letters long."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component (naive reference implementation)."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
