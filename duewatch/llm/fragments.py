"""Minimizer-based suffix sampling for finding every repeated window in a corpus.

A window is a fixed number of consecutive units (bytes or words). Its *seed* is the short n-gram
within it that has the smallest hash (a minimizer; Roberts et al., 2004), and its *anchor* is the
seed's start position. The seed depends only on the window's content, so identical windows have
their anchors at the same offset, and indexing only the anchored suffixes finds every repeat.

Consecutive windows usually share an anchor. A *fragment* is the text of such a run of windows: one
sampled suffix with all the context needed to compare its windows exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
)

from duewatch.llm import arrays
from duewatch.llm.batches import Tables, split_tables
from duewatch.llm.frames import hint_shuffle_join
from duewatch.llm.texts import TextUnits

# start: the fragment's offset in its document, in units. lead: number of units before the anchor.
# stretch: extra units covered by consecutive duplicates. level: the fragment's index level, or 0.
# text: empty once the whole fragment is known to be a duplicate from an earlier document.
FRAGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "lead": pa.int16(),
        "stretch": pa.int32(),
        "level": pa.int32(),
        "text": pa.binary(),
    }
)
SPAN_SCHEMA = "doc_id long, start int, end int"

# Process text in chunks of about this size, since in the worst case every window is a fragment.
_BYTES_PER_STEP = 2**18

_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, each anchored at a minimizer of ``seed`` units."""

    units: type[TextUnits]
    length: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.length < 2**15:
            raise ValueError("a window needs 1 <= seed <= length < 32768")

    def fragments_of(self, documents: Tables) -> Tables:
        """Split tables of ``doc_id`` and ``text`` into fragments that cover each window once."""
        for batch in split_tables(documents):
            units = self.units.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            n_units = int(units.offsets[-1])
            n_windows = n_units - self.length + 1
            step = _BYTES_PER_STEP * n_units // (len(units.data) + 1) + 1
            for start in range(0, n_windows, step):
                yield self._cut(units, doc_ids, start, min(step, n_windows - start))

    def _anchors(self, units: TextUnits, start: int, count: int) -> np.ndarray:
        """Return the anchors of ``count`` consecutive windows, relative to ``start``.

        Ties resolve to the leftmost position.
        """
        seeds_per_window = self.length - self.seed + 1
        minimizers = units.sliding_hashes(
            start, count + seeds_per_window - 1, self.seed
        )
        minimizers &= _HIGH_32_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        n_covered = 1
        while n_covered < seeds_per_window:
            step = min(n_covered, seeds_per_window - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        return minimizers.astype(np.uint32)

    def _cut(
        self, units: TextUnits, doc_ids: np.ndarray, start: int, count: int
    ) -> pa.Table:
        anchors = self._anchors(units, start, count)
        is_boundary = np.ones(count + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        doc_bounds = (
            np.concatenate([units.offsets, units.offsets - self.length + 1]) - start
        )
        is_boundary[doc_bounds[(doc_bounds >= 0) & (doc_bounds < count)]] = True
        boundaries = np.flatnonzero(is_boundary) + start
        starts = boundaries[:-1]
        ends = boundaries[1:] - 1 + self.length
        doc_indices = np.searchsorted(units.offsets, starts, "right") - 1
        within_doc = ends <= units.offsets[doc_indices + 1]
        starts = starts[within_doc]
        ends = ends[within_doc]
        doc_indices = doc_indices[within_doc]
        text = units.substrings(starts, ends - starts)

        # Text with a short period produces runs of identical fragments; keep one row per run.
        is_run_start = np.ones(len(starts) + 1, bool)
        is_run_start[1:-1] = np.asarray(pc.not_equal(text[1:], text[:-1])) | (
            np.diff(doc_indices) > 0
        )
        run_bounds = np.flatnonzero(is_run_start)
        first_starts = starts[run_bounds[:-1]]
        last_starts = starts[run_bounds[1:] - 1]
        doc_indices = doc_indices[run_bounds[:-1]]
        columns = {
            "doc_id": doc_ids[doc_indices],
            "start": first_starts - units.offsets[doc_indices],
            "lead": anchors[first_starts - start] - (first_starts - start),
            "stretch": last_starts - first_starts,
            "level": np.zeros(len(first_starts), np.int32),
            "text": text.filter(is_run_start[:-1]),
        }
        return pa.table(columns).cast(FRAGMENT_SCHEMA)


class FragmentBatch:
    """A table of fragments, with positions given as unit offsets into their concatenated text."""

    def __init__(self, table: pa.Table, windows: Windows):
        self.table, self.windows = table, windows
        self.units = windows.units(table["text"])
        self.doc_ids = table["doc_id"].to_numpy()
        self.leads = table["lead"].to_numpy().astype(np.int64)
        self.anchors = self.units.offsets[:-1] + self.leads
        self.suffix_sizes = self.units.offsets[1:] - self.anchors
        self.n_windows = self.units.sizes - windows.length + 1

    def single_windows(self, rows: np.ndarray) -> pa.Table:
        """Explode the given fragments into one fragment per window."""
        parent_rows = np.repeat(rows, self.n_windows[rows])
        window_offsets = arrays.positions_in_list(self.n_windows[rows])
        columns = {
            name: self.table[name].take(parent_rows)
            for name in FRAGMENT_SCHEMA.names
            if name != "text"
        }
        columns["start"] = columns["start"].to_numpy() + window_offsets
        columns["lead"] = self.leads[parent_rows] - window_offsets
        columns["text"] = self.units.substrings(
            self.units.offsets[parent_rows] + window_offsets, self.windows.length
        )
        return pa.table(columns).cast(FRAGMENT_SCHEMA)


class RepeatTracker:
    """Tracks which windows in a fragment batch also occur in a document with a smaller ID."""

    def __init__(self, fragments: FragmentBatch):
        self._fragments = fragments
        self._longest_lead = np.full(len(fragments.leads), -1)
        self._shortest_lead = fragments.leads.copy()

    def note(self, rows: np.ndarray, lead: int, group_ids: np.ndarray) -> None:
        """Record duplicates among the windows that start ``lead`` units before their anchors.

        Windows with the same group ID are identical.
        """
        doc_ids = self._fragments.doc_ids[rows]
        duplicate_rows = rows[doc_ids > _min_doc_id_by_group(doc_ids, group_ids)]
        self._longest_lead[duplicate_rows] = np.maximum(
            self._longest_lead[duplicate_rows], lead
        )
        self._shortest_lead[duplicate_rows] = np.minimum(
            self._shortest_lead[duplicate_rows], lead
        )

    def spans(self) -> pa.Table:
        """Return the spans of repeated windows. A fragment's windows overlap and form one span."""
        rows = np.flatnonzero(self._longest_lead >= 0)
        table = self._fragments.table.drop_columns("text").take(rows)
        anchors = table["start"].to_numpy() + self._fragments.leads[rows]
        covered_lengths = self._fragments.windows.length + table["stretch"].to_numpy()
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "start": anchors - self._longest_lead[rows],
                "end": anchors - self._shortest_lead[rows] + covered_lengths,
            }
        )


class DuplicateFragmentFilter:
    """Separates fragments to search from exact duplicates of an earlier document's fragments.

    Duplicates skip the search. Their text is cleared and ``stretch`` is set to the total length
    they cover. An original stays cached as long as each new table contains duplicates of it, so a
    task emits a frequent passage only once while using little memory.
    """

    def __init__(self, windows: Windows):
        self._windows = windows
        self._originals = FRAGMENT_SCHEMA.empty_table()

    def split(self, table: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return the fragments to search and the duplicates."""
        combined = pa.concat_tables([table, self._originals])
        doc_ids = combined["doc_id"].to_numpy()
        group_ids = arrays.factorize(combined["text"])
        is_duplicate = doc_ids > _min_doc_id_by_group(doc_ids, group_ids)
        original_by_group = np.zeros(len(group_ids), np.int64)
        original_by_group[group_ids[~is_duplicate]] = np.flatnonzero(~is_duplicate)
        is_duplicate = is_duplicate[: len(table)]
        group_ids = group_ids[: len(table)]
        self._originals = combined.take(
            original_by_group[np.unique(group_ids[is_duplicate])]
        )
        duplicates = table.filter(is_duplicate)
        columns = dict(zip(duplicates.column_names, duplicates.columns))
        sizes = self._windows.units(duplicates["text"]).sizes
        columns["stretch"] = duplicates["stretch"].to_numpy() + sizes
        columns["text"] = pa.repeat(b"", len(duplicates))
        return table.filter(~is_duplicate), pa.table(columns).cast(FRAGMENT_SCHEMA)


def duplicate_spans(duplicates: pa.Table) -> pa.Table:
    """Return the spans covered by the duplicates from a ``DuplicateFragmentFilter``."""
    start = duplicates["start"].to_numpy().astype(np.int64)
    end = start + duplicates["stretch"].to_numpy()
    return pa.table({"doc_id": duplicates["doc_id"], "start": start, "end": end})


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def with_spans(docs_df: DataFrame, spans_df: DataFrame, output_col: str) -> DataFrame:
    """Add each document's ``merge_spans`` result as ``output_col``, or an empty array if none."""
    spans_or_empty = coalesce(
        spans_df["spans"], array().cast(spans_df.schema["spans"].dataType)
    )
    joined_df = docs_df.join(
        hint_shuffle_join(spans_df), docs_df["doc_id"] == spans_df["doc_id"], "left"
    )
    return joined_df.select(docs_df["*"], spans_or_empty.alias(output_col))


def find_gaps(spans: list[dict[str, int]], size: int) -> list[tuple[int, int]]:
    """Return the ranges not covered by the sorted ``spans`` in a text of ``size`` units."""
    boundaries = [
        0,
        *(min(span[key], size) for span in spans for key in ("start", "end")),
        size,
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def _min_doc_id_by_group(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids]
