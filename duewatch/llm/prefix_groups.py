"""Partition the sampled suffixes of a corpus into groups that each fit in a task's memory.

Suffixes are grouped by prefix. A heavy prefix, one that accounts for too much text, is extended until
its partitions are small enough, as in the vertical partitioning of Mansour et al. (2011). Identical
windows share their full seed, so they always land in the same group. If even a full seed is too heavy,
as with a passage quoted by a third of the corpus, each of its windows is partitioned by its full text.

Partitioning affects only where work runs, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from duewatch.llm import arrays, exchange
from duewatch.llm.batches import MB, Tables, coalesce_tables, map_tables
from duewatch.llm.fragments import (
    FRAGMENT_SCHEMA,
    DuplicateFragmentFilter,
    FragmentBatch,
    Windows,
    duplicate_spans,
)
from duewatch.llm.frames import select_id_and_text, shuffle_partitions

# A heavy prefix covers at least this fraction of the text, so there are at most a million per length.
_MIN_HEAVY_SHARE = 1e-6

# A prefix is heavy from an eighth of a group's size; any above a quarter is always detected.
_HEAVY_GROUP_FRACTION = 1 / 8

# Number of heavy fragments to split into single windows per batch.
_SPLIT_BATCH_SIZE = 1024

# Once a group buffers this many bytes, it is deduplicated incrementally during the shuffle read.
OVERFLOW_BYTES = 32 * MB

# Target table size for computing prefix weights and routing fragments.
_TABLE_BYTES = 6 * MB


@dataclass(frozen=True)
class FragmentSource:
    """A DataFrame with a binary ``text`` column and a function that converts its rows to fragments."""

    rows: DataFrame
    read: Callable[[Tables], Tables]

    @classmethod
    def of_documents(cls, docs: DataFrame, windows: Windows) -> FragmentSource:
        """Build a source from documents with an ID, sorted so that task retries are deterministic."""
        sorted_docs = select_id_and_text(docs).dropna().sortWithinPartitions("doc_id")
        return cls(sorted_docs, windows.fragments_of)


def search_groups(
    sources: Sequence[FragmentSource],
    windows: Windows,
    prefix_lengths: Sequence[int],
    group_bytes: int,
    search: Callable[[FragmentBatch], Tables],
    schema: str,
    shape: Callable[[pa.Table], pa.Table] = lambda spans: spans,
) -> DataFrame:
    """Call ``search`` on each fragment group, which covers about ``group_bytes`` of text.

    Exact duplicate fragments are emitted directly as spans, which ``shape`` converts to ``schema``.
    """
    source_bytes = [
        source.rows.agg(F.sum(octet_length("text"))).first()[0] for source in sources
    ]
    total = sum(filter(None, source_bytes))
    n_partitions = shuffle_partitions(sources[0].rows)
    n_groups = n_partitions * max(1, math.ceil(total / group_bytes / n_partitions))
    share = max(_HEAVY_GROUP_FRACTION / n_groups, _MIN_HEAVY_SHARE)
    heavy_prefixes = _find_heavy_prefixes(
        sources, windows, prefix_lengths, share, total
    )
    partitioner = PrefixPartitioner(windows, prefix_lengths, heavy_prefixes, n_groups)
    blocks = [
        exchange.shuffle_write(
            source.rows, partial(partitioner.route, read=source.read), n_groups
        )
        for source in sources
    ]
    overflow_bytes = OVERFLOW_BYTES

    def process_group(tables: Tables) -> Tables:
        buffer = FRAGMENT_SCHEMA.empty_table()
        limit = overflow_bytes
        for table in coalesce_tables(tables, overflow_bytes // 4):
            is_duplicate = pc.equal(pc.binary_length(table["text"]), 0)
            yield shape(duplicate_spans(table.filter(is_duplicate)))
            buffer = pa.concat_tables([buffer, table.filter(pc.invert(is_duplicate))])
            if buffer.nbytes >= limit:
                buffer, duplicates = DuplicateFragmentFilter(windows).split(buffer)
                limit = max(limit, 2 * buffer.nbytes)
                yield shape(duplicate_spans(duplicates))
        buffer = buffer.combine_chunks()
        yield from search(FragmentBatch(buffer, windows))

    return exchange.shuffle_read(
        reduce(DataFrame.union, blocks), process_group, schema, n_groups
    )


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions each suffix by its shortest prefix whose hash is not in ``heavy``."""

    windows: Windows
    lengths: Sequence[int]
    heavy: np.ndarray
    groups: int

    def route(self, tables: Tables, read: Callable[[Tables], Tables]) -> Tables:
        """Convert a task's rows to fragments and assign each a ``shard``."""
        fragment_filter = DuplicateFragmentFilter(self.windows)
        window_filter = DuplicateFragmentFilter(self.windows)
        for table in coalesce_tables(read(tables), _TABLE_BYTES):
            table, duplicates = fragment_filter.split(table)
            yield self._anywhere(duplicates)
            fragments = FragmentBatch(table, self.windows)
            keys, unassigned = self._light_prefixes(fragments)
            is_assigned = np.ones(len(table), bool)
            is_assigned[unassigned] = False
            yield self._with_shard(table, keys).filter(is_assigned)
            yield from self._window_by_window(fragments, unassigned, window_filter)

    def _window_by_window(
        self,
        fragments: FragmentBatch,
        rows: np.ndarray,
        window_filter: DuplicateFragmentFilter,
    ) -> Tables:
        batches = np.split(rows, range(_SPLIT_BATCH_SIZE, len(rows), _SPLIT_BATCH_SIZE))
        for table in coalesce_tables(
            map(fragments.single_windows, batches), _TABLE_BYTES
        ):
            table, duplicates = window_filter.split(table)
            yield self._anywhere(duplicates)
            data, offsets = arrays.flatten_strings(table["text"])
            keys = arrays.substring_hashes(data, offsets[:-1], np.diff(offsets))
            yield self._with_shard(table, keys)

    def _light_prefixes(
        self, fragments: FragmentBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-heavy prefix hash, and the indices of those with none."""
        keys = np.zeros(len(fragments.anchors), np.uint64)
        unassigned = np.arange(len(keys))
        for length in self.lengths:
            keys[unassigned] = prefixes = fragments.units.hashes(
                fragments.anchors[unassigned], length
            )
            left, right = (
                self.heavy.searchsorted(prefixes, side) for side in ("left", "right")
            )
            unassigned = unassigned[right > left]
        return keys, unassigned

    def _anywhere(self, duplicates: pa.Table) -> pa.Table:
        return self._with_shard(
            duplicates, arrays.mix64(duplicates["doc_id"].to_numpy().view(np.uint64))
        )

    def _with_shard(self, table: pa.Table, keys: np.ndarray) -> pa.Table:
        return table.append_column(
            "shard", pa.array((keys % self.groups).astype(np.int32))
        )


def _find_heavy_prefixes(
    sources: Sequence[FragmentSource],
    windows: Windows,
    lengths: Sequence[int],
    share: float,
    total: int,
) -> np.ndarray:
    """Return the sorted hashes of prefixes that account for at least ``share`` of the text.

    There are at most 1 / share per length. Tasks report only prefixes that reach this fraction
    locally, so no prefix is underestimated by more than that fraction of the text.
    """
    compute_weights = partial(
        _compute_prefix_weights, windows=windows, lengths=lengths, share=share
    )
    weights = [
        map_tables(
            source.rows,
            partial(compute_weights, read=source.read),
            "prefix long, bytes double",
        )
        for source in sources
    ]
    totals = (
        reduce(DataFrame.union, weights)
        .groupBy("prefix")
        .agg(F.sum("bytes").alias("bytes"))
    )
    heavy_prefixes = (
        totals.where(col("bytes") >= share * total).select("prefix").toArrow()
    )
    return np.sort(heavy_prefixes["prefix"].to_numpy().view(np.uint64))


def _compute_prefix_weights(
    tables: Tables,
    read: Callable[[Tables], Tables],
    windows: Windows,
    lengths: Sequence[int],
    share: float,
) -> Tables:
    for table in coalesce_tables(read(tables), _TABLE_BYTES):
        fragments = FragmentBatch(table, windows)
        units = fragments.units
        anchors = fragments.anchors
        _, weights = units.byte_ranges(units.offsets[:-1], fragments.n_windows)
        threshold = share * weights.sum()
        for length in lengths:
            prefixes = pa.array(
                units.hashes(anchors, length).view(np.int64)
            ).dictionary_encode()
            codes = prefixes.indices.to_numpy()
            prefix_bytes = np.bincount(codes, weights)
            is_heavy = prefix_bytes >= threshold
            yield pa.table(
                {
                    "prefix": prefixes.dictionary.filter(is_heavy),
                    "bytes": prefix_bytes[is_heavy],
                }
            )
            anchors = anchors[is_heavy[codes]]
            weights = weights[is_heavy[codes]]
