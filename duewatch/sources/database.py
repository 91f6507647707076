"""Read relational database views in parallel over JDBC using partition predicates."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim

# Limits on IDs fetched explicitly, in total and per IN list. Some databases reject longer lists.
MAX_LISTED_IDS = 100_000
_MAX_IDS_PER_BATCH = 1000

# Each reader's partition is built from at least this many chunks.
_CHUNKS_PER_READER = 4

# Ranges larger than a chunk are subdivided: split points per range, and maximum refinement passes.
_NUM_SPLIT_POINTS = 16
_MAX_REFINEMENTS = 8


class _RangeStats(NamedTuple):
    """The minimum value, maximum value and row count for a range of the split column."""

    low: Any
    high: Any
    n_rows: int


@dataclass(frozen=True)
class DatabaseView:
    """A table, view or parenthesised subquery in a source database.

    ``connection`` holds the caller's Spark JDBC options (``url``, ``user``, ``password``, etc.).
    ``split_column`` is an integer, date or timestamp column, written in the database's syntax and
    ideally indexed. It is used to partition rows evenly across ``connections`` readers, even when
    its distribution is skewed.
    """

    name: str
    split_column: str
    connection: Mapping[str, str] = field(repr=False)
    connections: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full view. Filters and projections are pushed down to the database."""
        return self._load(spark, self.name, self._even_ranges(spark, self.connections))

    def header(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the view's schema, without fetching any rows."""
        return self._load(spark, self.name).limit(0)

    def read_ids_seen_since(
        self, spark: SparkSession, id_column: str, time_column: str, day: date
    ) -> DataFrame:
        """Read all rows for digit-only IDs seen on or after ``day``, ignoring leading zeros.

        The database computes the matching IDs once. They are then listed explicitly in predicates
        that can use an index on ``id_column``. If there are too many to list, this falls back to a
        full read, so the caller must still apply its own filter.
        """
        ids = _quote_identifier(id_column)
        time = _quote_identifier(time_column)
        counts = self._ids_seen_since(spark, ids, time, day)
        if len(counts) > MAX_LISTED_IDS:
            return self.read(spark)
        chunk_size = math.ceil(
            sum(n for _, n in counts) / self.connections / _CHUNKS_PER_READER
        )
        chunks = [
            (n_rows, f"{ids} IN ({', '.join(map(_sql_literal, batch))})")
            for batch, n_rows in _batch_ids(
                [(key, n) for key, n in counts if n <= chunk_size], chunk_size
            )
        ]
        for key, n in counts:
            if n > chunk_size:
                ranges = self._even_ranges(
                    spark, math.ceil(n / chunk_size), f"{ids} = {_sql_literal(key)}"
                )
                chunks += [(n / len(ranges), predicate) for predicate in ranges]
        return self._load(
            spark,
            self.name,
            _balance_reader_predicates(chunks, self.connections) or ["1 = 0"],
        )

    def _ids_seen_since(
        self, spark: SparkSession, ids: str, time: str, day: date
    ) -> list[Row]:
        """Return row counts for up to ``MAX_LISTED_IDS + 1`` stored variants of the recent IDs."""
        # Append a dot so an all-zero ID does not become an empty string, which some databases
        # treat as null.
        trimmed_id = f"TRIM(LEADING '0' FROM {ids}) || '.'"
        start = datetime(day.year, day.month, day.day)
        recent_ids_sql = f"SELECT {trimmed_id} FROM {self.name} WHERE {time} >= {_sql_literal(start)}"
        counts_sql = f"SELECT {ids}, COUNT(*) AS n FROM {self.name} WHERE {trimmed_id} IN ({recent_ids_sql})"
        counts_df = self._load(spark, f"({counts_sql} GROUP BY {ids}) recent_ids").toDF(
            "id", "n"
        )
        # Some databases ignore trailing spaces. Only digits are ever interpolated back into SQL.
        valid_df = counts_df.withColumn("id", rtrim("id")).where(
            col("id").rlike(r"\A[0-9]+\z")
        )
        totals_df = valid_df.groupBy("id").agg(F.sum("n").cast("long"))
        return totals_df.orderBy("id").limit(MAX_LISTED_IDS + 1).collect()

    def _even_ranges(
        self, spark: SparkSession, parts: int, within: str = "1 = 1"
    ) -> list[str]:
        """Build balanced range predicates that cover each row matching ``within`` exactly once.

        Rows with the same split column value stay in one partition, as do nulls.
        """
        bins = self._histogram(spark, parts, within)
        column = self.split_column
        totals = [0, *accumulate(stats.n_rows for stats in bins)]
        # Assign each bin to the partition that contains its middle row.
        partition_ids = [
            (start + end) * parts // (2 * totals[-1]) for start, end in pairwise(totals)
        ]
        upper_bounds = {
            partition_id: stats.high for partition_id, stats in zip(partition_ids, bins)
        }
        bounds = list(map(_sql_literal, upper_bounds.values()))[:-1]
        if not bounds:
            return [within]
        ranges = [
            f"({column} <= {bounds[0]} OR {column} IS NULL)",
            *[
                f"{column} > {low} AND {column} <= {high}"
                for low, high in pairwise(bounds)
            ],
            f"{column} > {bounds[-1]}",
        ]
        return [f"{within} AND {predicate}" for predicate in ranges]

    def _histogram(
        self, spark: SparkSession, parts: int, within: str
    ) -> list[_RangeStats]:
        """Return sorted histogram bins, refined until each fits in a chunk or holds one value."""
        column = self.split_column
        bins = self._cells(spark, f"{within} AND {column} IS NOT NULL", [])
        chunk_size = sum(stats.n_rows for stats in bins) / parts / _CHUNKS_PER_READER
        for _ in range(_MAX_REFINEMENTS):
            oversized = [
                stats
                for stats in bins
                if stats.n_rows > chunk_size and stats.low < stats.high
            ]
            if not oversized:
                break
            cuts = {
                low + (high - low) * n // _NUM_SPLIT_POINTS
                for low, high, _ in oversized
                for n in range(_NUM_SPLIT_POINTS)
            }
            cuts.update(stats.high for stats in oversized)
            predicates = [
                f"{column} BETWEEN {_sql_literal(low)} AND {_sql_literal(high)}"
                for low, high, _ in oversized
            ]
            refined = self._cells(
                spark, f"{within} AND ({' OR '.join(predicates)})", sorted(cuts)
            )
            bins = sorted({*bins} - {*oversized} | {*refined})
        return bins

    def _cells(
        self, spark: SparkSession, within: str, cuts: Sequence
    ) -> list[_RangeStats]:
        """Compute statistics for the bins bounded by ``cuts`` in the database, in portable SQL."""
        bin_sql = _range_index_sql(self.split_column, cuts, 0, len(cuts))
        values_sql = f"SELECT {self.split_column} AS v, {bin_sql} AS cell FROM {self.name} WHERE {within}"
        stats_sql = f"SELECT MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n FROM ({values_sql}) numbered"
        stats_rows = self._load(spark, f"({stats_sql} GROUP BY cell) cells").collect()
        return [_RangeStats(low, high, int(n)) for low, high, n in stats_rows if n]

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.connection,
        }
        properties = {
            name: str(value) for name, value in options.items() if name != "url"
        }
        return spark.read.jdbc(
            options["url"], table, predicates=predicates, properties=properties
        )


def _batch_ids(
    counts: Sequence[tuple[str, int]], max_rows: int
) -> Iterator[tuple[list[str], int]]:
    """Yield batches of consecutive IDs with their total row counts.

    A batch ends once it has at least ``max_rows`` rows or reaches the IN list limit.
    """
    batch, n_rows = [], 0
    for key, n in counts:
        batch.append(key)
        n_rows += n
        if n_rows >= max_rows or len(batch) == _MAX_IDS_PER_BATCH:
            yield batch, n_rows
            batch, n_rows = [], 0
    if batch:
        yield batch, n_rows


def _balance_reader_predicates(
    chunks: Sequence[tuple[float, str]], n_readers: int
) -> list[str]:
    """Build one predicate per reader, assigning chunks largest first to the least loaded reader."""
    loads = [0.0] * n_readers
    assignments = [[] for _ in range(n_readers)]
    for n_rows, predicate in sorted(chunks, reverse=True):
        least_loaded = loads.index(min(loads))
        loads[least_loaded] += n_rows
        assignments[least_loaded].append(f"({predicate})")
    return [" OR ".join(predicates) for predicates in assignments if predicates]


def _range_index_sql(column: str, cuts: Sequence, first: int, last: int) -> str:
    """Build a CASE expression that binary-searches ``cuts`` for the first bound >= ``column``."""
    if first == last:
        return str(first)
    middle = (first + last) // 2
    left_sql, right_sql = (
        _range_index_sql(column, cuts, *x)
        for x in [(first, middle), (middle + 1, last)]
    )
    return f"CASE WHEN {column} <= {_sql_literal(cuts[middle])} THEN {left_sql} ELSE {right_sql} END"


def _sql_literal(value: Any) -> str:
    # Use JDBC escape syntax for portable date and timestamp literals.
    if isinstance(value, date):
        return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
