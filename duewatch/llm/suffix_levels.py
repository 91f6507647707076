"""Exact byte-level substring deduplication across documents, using multi-level suffix arrays.

Documents arrive in batches. Each batch gets a suffix array, which is merge-scanned against every
existing level for long matches and then becomes a level of size 1. Two levels of equal size merge
into one of twice that size (the logarithmic method of Bentley and Saxe, 1980). After n batches
there are at most log n + 1 levels, and no suffix has been rewritten more than log n times.

The arrays contain only the suffixes sampled by ``fragments`` (Grabowski and Raniszewski, 2015), so
a final step extends each match to the left. Every level is sharded by ``prefix_groups``, and each
task processes one shard across all levels. Bytes are compared exactly, never by hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    octet_length,
    when,
    zeroifnull,
)

from duewatch.llm import arrays
from duewatch.llm.batches import MB, Tables
from duewatch.llm.fragments import (
    FRAGMENT_SCHEMA,
    SPAN_SCHEMA,
    FragmentBatch,
    RepeatTracker,
    Windows,
    find_gaps,
    merge_spans,
    with_spans,
)
from duewatch.llm.frames import select_id_and_text, unique_column_name
from duewatch.llm.prefix_groups import FragmentSource, search_groups
from duewatch.llm.texts import WORD, ByteUnits
from duewatch.sources import files
from duewatch.sources.scratch import scratch_space, scratch_table

_STORED_FRAGMENT_SCHEMA = (
    "doc_id long, start int, lead short, stretch int, level int, text binary"
)
_SPAN_OR_FRAGMENT_SCHEMA = FRAGMENT_SCHEMA.append(pa.field("end", pa.int32()))


def find_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    seed: int = 16,
    batches: int = 4,
    shard_bytes: int = 4 * MB,
) -> DataFrame:
    """Find and remove every ``length``-byte window that also occurs in a document with a lower ID.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, end-exclusive UTF-8
    offsets) and the remaining bytes (``kept``) for each row. Matching uses the original input, and
    repeats within a single document are preserved. Documents are indexed in ID order in
    ``batches`` batches. ``batches``, ``seed`` and ``shard_bytes`` do not affect the result.

    Null text is treated as empty, and long text is never truncated. Rows with a null ID are
    excluded from matching and left unchanged. Rows that share an ID count as one document, whose
    spans are removed from each of them. Other columns are ignored; empty input gives empty output.
    """
    return _remove_spans(docs, _find_spans(docs, length, seed, batches, shard_bytes))


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    seed: int = 16,
    batches: int = 4,
    shard_bytes: int = 4 * MB,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_bytes`` from ``text``, preserving all columns.

    Characters split by a span boundary are removed entirely, and ``n_chars`` is recomputed if
    present. Documents left with no words after removal are dropped. Documents with no spans to
    remove are unchanged, even if null or empty.
    """
    spans_col = unique_column_name(docs, "spans")
    deduped_col = unique_column_name(docs, "kept")
    docs_with_spans = with_spans(
        docs, _find_spans(docs, length, seed, batches, shard_bytes), spans_col
    )
    has_spans = F.size(spans_col) > 0
    text_bytes = when(has_spans, col("text").cast("binary"))
    # Wrap the UDF in a generator so downstream steps reuse its result instead of re-evaluating it.
    deduped_text = explode(
        array(arrow_udf(_remove_char_spans, "string")(text_bytes, spans_col))
    )
    new_values = {"text": col(deduped_col), "n_chars": F.length(deduped_col)}
    update_cols = [name for name in new_values if name in docs.columns]
    updates = {
        name: when(has_spans, new_values[name]).otherwise(col(name))
        for name in update_cols
    }
    return (
        docs_with_spans.withColumn(deduped_col, deduped_text)
        .where(~has_spans | col(deduped_col).rlike(WORD))
        .withColumns(updates)
        .drop(spans_col, deduped_col)
    )


class SuffixIndex:
    """A persistent suffix index for incrementally deduplicating documents against earlier loads."""

    def __init__(
        self, spark: SparkSession, index_dir: str, length: int = 50, seed: int = 16
    ):
        self._spark = spark
        self._folder = index_dir
        self._states = files.join(index_dir, "states")
        self._windows = Windows(ByteUnits, length, min(seed, length))

    def levels(self) -> dict[int, str]:
        """Return the directory of each level, keyed by its size in batches."""
        return {int(size): path for size, path in self._state()["levels"].items()}

    def add(
        self, docs: DataFrame, batches: int = 1, shard_bytes: int = 4 * MB
    ) -> DataFrame:
        """Index ``docs`` and return their ``find_repeated_bytes`` results over all loads so far.

        New IDs must be greater than all indexed IDs. Only new and merged levels are written, and
        they are committed by writing the state file, so an interrupted call is safe to retry.
        """
        state, levels = self._state(), self.levels()
        min_id, max_id = (
            select_id_and_text(docs).agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        if None not in (min_id, state["last_id"]) and min_id <= state["last_id"]:
            raise ValueError(
                f"doc_id {min_id} does not follow the indexed {state['last_id']}"
            )
        sources = [FragmentSource.of_documents(docs, self._windows)]
        if levels:
            stored = self._spark.read.schema(_STORED_FRAGMENT_SCHEMA).parquet(
                *levels.values()
            )
            sources.append(
                FragmentSource(
                    stored, lambda tables: (t.cast(FRAGMENT_SCHEMA) for t in tables)
                )
            )
        total_batches = sum(levels) + batches
        sizes = [
            1 << bit
            for bit in range(total_batches.bit_length())
            if total_batches >> bit & 1
        ]
        sizes_to_write = [size for size in sizes if size <= total_batches ^ sum(levels)]
        search = partial(
            _scan_and_store, sizes=list(levels), batches=batches, wanted=sizes_to_write
        )
        with scratch_space(self._spark) as materialize:
            prefix_lengths = [self._windows.seed]
            schema = f"{_STORED_FRAGMENT_SCHEMA}, end int"
            results = materialize(
                search_groups(
                    sources,
                    self._windows,
                    prefix_lengths,
                    shard_bytes,
                    search,
                    schema,
                    _to_union_schema,
                )
            )
            for size in sizes_to_write:
                levels[size] = files.join(self._folder, f"level-{size}-{uuid4().hex}")
                results.where(col("level") == size).drop("end").write.parquet(
                    levels[size]
                )
            spans = scratch_table(
                merge_spans(results.select("doc_id", "start", "end").dropna())
            )
        state["levels"] = {size: levels[size] for size in sizes}
        state["last_id"] = state["last_id"] if max_id is None else max_id
        files.write_json(
            self._spark, files.join(self._states, f"{total_batches:012}.json"), state
        )
        return _remove_spans(docs, spans)

    def _state(self) -> dict:
        state_dir = self._states
        window_config = [self._windows.length, self._windows.seed]
        names = [
            name
            for name in files.list_names(self._spark, state_dir)
            if name.endswith(".json")
        ]
        if not names:
            return {"windows": window_config, "levels": {}, "last_id": None}
        state = files.read_json(self._spark, files.join(state_dir, names[-1]))
        if state["windows"] != window_config:
            raise ValueError(
                f"the index was built with length and seed {state['windows']}"
            )
        return state


class LevelFamily:
    """All levels of a single shard. Each is an array of fragment indices sorted by suffix."""

    def __init__(self, shard: FragmentBatch, sizes: Sequence[int]):
        length = shard.windows.length
        self._shard = shard
        self._text_at = sliding_window_view(
            arrays.zero_pad(shard.units.data, length), length
        )
        self._heads = self._text_at[shard.anchors]
        self._level_of = shard.table["level"].to_numpy()
        self.levels = {
            size: self._sort(np.flatnonzero(self._level_of == size)) for size in sizes
        }
        self.repeats = RepeatTracker(shard)

    def add_new_fragments(self, batches: int) -> None:
        """Index the fragments not yet assigned to a level, in document ID order."""
        new_rows = np.flatnonzero(self._level_of == 0)
        for batch in np.array_split(
            new_rows[np.argsort(self._shard.doc_ids[new_rows])], batches
        ):
            suffix_array, size = self._sort(batch), 1
            self._extend_matches(self._merge_scan(suffix_array))
            while size in self.levels:
                suffix_array = self._merge(self.levels.pop(size), suffix_array)
                size *= 2
            self.levels[size] = suffix_array

    def _sort(self, rows: np.ndarray) -> np.ndarray:
        """Sort suffixes by their window-length prefix, since no match needs more bytes."""
        prefixes = (
            self._heads.take(rows, axis=0).view(f"S{self._heads.shape[1]}").ravel()
        )
        return rows[np.argsort(prefixes, kind="stable")]

    def _merge(self, older: np.ndarray, newer: np.ndarray) -> np.ndarray:
        # The stable sort finds the two sorted runs and merges them in one pass.
        return self._sort(np.concatenate([older, newer]))

    def _merge_scan(self, suffix_array: np.ndarray) -> np.ndarray:
        """Return an upper bound on each suffix's longest common prefix (LCP) with another suffix.

        The bound covers pairs in which at least one suffix belongs to ``suffix_array``.
        """
        length = self._shard.windows.length
        seed = self._shard.windows.seed
        max_lcp = np.zeros(len(self._heads), np.int64)
        is_new = np.zeros(len(self._heads), bool)
        is_new[suffix_array] = True
        for level in self.levels.values() or [suffix_array[:0]]:
            merged = self._merge(level, suffix_array)
            prefixes = self._heads.take(merged, axis=0)
            mismatches = np.ones((len(merged) + 1, length + 1), bool)
            mismatches[1:-1, :-1] = prefixes[1:] != prefixes[:-1]
            lcp = mismatches.argmax(axis=1)
            seed_group_ids = np.cumsum(lcp[:-1] < seed)
            group_has_new = (
                np.bincount(seed_group_ids, is_new[merged])[seed_group_ids] > 0
            )
            match_lengths = np.maximum(lcp[:-1], lcp[1:]) * group_has_new
            max_lcp[merged] = np.maximum(max_lcp[merged], match_lengths)
        return max_lcp

    def _extend_matches(self, max_lcp: np.ndarray) -> None:
        """Extend candidate matches left of their anchors and compare the full windows."""
        shard = self._shard
        length = self._shard.windows.length
        min_lead = length - np.minimum(max_lcp, shard.suffix_sizes)
        rows = np.flatnonzero(min_lead <= shard.leads)
        min_lead = min_lead[rows]
        max_lead = shard.leads[rows]
        for lead in range(length - shard.windows.seed + 1):
            candidates = rows[(min_lead <= lead) & (lead <= max_lead)]
            texts = arrays.rows_as_binary(
                self._text_at[shard.anchors[candidates] - lead]
            )
            self.repeats.note(candidates, lead, arrays.factorize(texts))


def _find_spans(
    docs: DataFrame, length: int, seed: int, batches: int, shard_bytes: int
) -> DataFrame:
    windows = Windows(ByteUnits, length, min(seed, length))
    sources = [FragmentSource.of_documents(docs, windows)]
    search = partial(_scan, batches=batches)
    with scratch_space(docs.sparkSession):
        matches = search_groups(
            sources, windows, [windows.seed], shard_bytes, search, SPAN_SCHEMA
        )
        return scratch_table(merge_spans(matches))


def _scan(shard: FragmentBatch, batches: int) -> Tables:
    index = LevelFamily(shard, [])
    index.add_new_fragments(batches)
    yield index.repeats.spans()


def _scan_and_store(
    shard: FragmentBatch, sizes: Sequence[int], batches: int, wanted: Sequence[int]
) -> Tables:
    index = LevelFamily(shard, sizes)
    index.add_new_fragments(batches)
    yield _to_union_schema(index.repeats.spans())
    for size in wanted:
        level = shard.table.take(index.levels[size]).drop_columns("level")
        yield _to_union_schema(
            level.append_column("level", pa.repeat(size, len(level)))
        )


def _to_union_schema(table: pa.Table) -> pa.Table:
    """Cast spans or stored fragments to a common schema, filling missing columns with nulls."""
    existing = dict(zip(table.column_names, table.columns))
    columns = {
        name: existing.get(name, pa.nulls(len(table)))
        for name in _SPAN_OR_FRAGMENT_SCHEMA.names
    }
    return pa.table(columns).cast(_SPAN_OR_FRAGMENT_SCHEMA)


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return with_spans(select_id_and_text(docs), spans, "spans").select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "spans",
        arrow_udf(_remove_byte_spans, "binary")("text", "spans").alias("kept"),
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.fill_null(b""), spans.to_pylist())
    return pa.array(
        (
            b"".join(_slices_outside_spans(text.as_py(), doc_spans))
            for text, doc_spans in pairs
        ),
        pa.binary(),
    )


def _remove_char_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_and_decode(
        text: bytes | None, doc_spans: list[dict[str, int]]
    ) -> str | None:
        if text is None:
            return None
        return "".join(
            segment.decode(errors="ignore")
            for segment in _slices_outside_spans(text, doc_spans)
        )

    pairs = zip(texts, spans.to_pylist())
    return pa.array(
        (remove_and_decode(text.as_py(), doc_spans) for text, doc_spans in pairs),
        pa.string(),
    )


def _slices_outside_spans(text: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    return [text[start:end] for start, end in find_gaps(spans, len(text))]
